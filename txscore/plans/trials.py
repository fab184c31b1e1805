"""Short runs of the perceptron jobs, for smoke testing a dataset before training for 500 epochs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txscore.plans import perceptrons
from txscore.plans.perceptrons import FEW_EPOCHS

# Batch training updates the weights only once per epoch.
_BATCH_EPOCHS = 10


def perceptron_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `perceptrons.perceptron_fit` for five epochs."""
    return perceptrons.perceptron_fit(spark, data_dir, output_dir, epochs=FEW_EPOCHS)


def perceptron_fit_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `perceptrons.perceptron_fit_per_file` for five epochs."""
    return perceptrons.perceptron_fit_per_file(spark, data_dir, epochs=FEW_EPOCHS)


def perceptron_fit_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `perceptrons.perceptron_fit_batch` for ten epochs."""
    return perceptrons.perceptron_fit_batch(spark, data_dir, epochs=_BATCH_EPOCHS)


def perceptron_warm_start(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `perceptrons.perceptron_warm_start` for five epochs."""
    return perceptrons.perceptron_warm_start(
        spark, data_dir, output_dir, epochs=FEW_EPOCHS
    )
