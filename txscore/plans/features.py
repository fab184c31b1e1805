"""Jobs that turn transactions into model inputs and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from txscore.operators import columns
from txscore.operators import folds as folding
from txscore.operators.encoding import (
    Vocabulary,
    find_unseen_categories,
    find_vocabulary_gaps,
    build_vocabulary_table,
)
from txscore.operators.label_audit import fold_leakage
from txscore.perceptron.inputs import INPUT_COLUMNS, InputLayout
from txscore.runtime import run_in_parallel, create_local_df
from txscore.schema import CATEGORICALS, LABEL, TEST, TREE_FEATURES
from txscore.sources.data_folder import DataFolder
from txscore.sources.outputs import Outputs
from txscore.tree.binning import quantile_bins
from txscore.tree.validation import FOLDS


def feature_label_split(
    spark: SparkSession, data_dir: str, *, features: tuple[str, ...] = TREE_FEATURES
) -> DataFrame:
    """Build the tree's training table: a feature array and the label for every enriched row."""
    train_df = DataFolder(spark, data_dir).training_rows("row_no", *features)
    return columns.feature_label_split(train_df, features, keep=["row_no"])


def parse_timestamp(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse the training timestamps as UTC, failing on malformed values if ``strict`` is set."""
    train_df = DataFolder(spark, data_dir).train("row_no", "tx_ts")
    return columns.parse_timestamps(train_df, strict=strict).drop("tx_ts")


def numeric_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the enriched test transactions' numeric columns to double, and then to long."""
    test_df = DataFolder(spark, data_dir).enriched(TEST, "tx_id", *TREE_FEATURES)
    doubles_df = columns.numeric_to_double(test_df).withColumn(
        "as_double", array(*TREE_FEATURES)
    )
    return columns.numeric_to_long(doubles_df).select(
        "tx_id", "as_double", array(*TREE_FEATURES).alias("as_long")
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categories of all training files, with their ordinals and indicator names."""
    return build_vocabulary_table(
        DataFolder(spark, data_dir).train(*CATEGORICALS), CATEGORICALS
    )


def vocabulary_gaps_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each training file's missing categories, which would make per-file encodings differ."""
    train_df = DataFolder(spark, data_dir).train("source_file", *CATEGORICALS)
    return find_vocabulary_gaps(train_df, CATEGORICALS, "source_file")


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the test categories absent from the training data, which encode as all zeros."""
    data = DataFolder(spark, data_dir)
    return find_unseen_categories(
        data.train(*CATEGORICALS), data.test(*CATEGORICALS), CATEGORICALS
    )


def one_hot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the test transactions with the training vocabulary.

    The first category of each column is dropped. The indicator names are stored in order under
    ``names`` in the array column's metadata.
    """
    data = DataFolder(spark, data_dir)
    vocabulary = Vocabulary.fit(data.train(*CATEGORICALS), CATEGORICALS).drop_first()
    indicators = vocabulary.indicators().alias(
        "indicators", metadata={"names": vocabulary.names}
    )
    return data.test("tx_id", *CATEGORICALS).select("tx_id", indicators)


def perceptron_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the perceptron's inputs for all training files, in one shared layout.

    Writes the rows as ``features`` and the name of each slot as ``feature_names``.
    """
    outputs = Outputs(spark, output_dir)
    data = DataFolder(spark, data_dir, outputs)
    train_df = data.training_rows("source_file", "row_no", "tx_ts", *INPUT_COLUMNS)
    layout = InputLayout.fit(data.train(*CATEGORICALS))
    features_df = columns.parse_timestamps(train_df).select(
        "source_file",
        "row_no",
        "tx_time",
        layout.dense().alias("inputs"),
        col(LABEL).alias("label"),
    )
    feature_names_df = create_local_df(
        spark, enumerate(layout.names), "slot int, feature string"
    )
    written_df, _ = run_in_parallel(
        spark,
        lambda: outputs.write_table(features_df, "features"),
        lambda: outputs.write_table(feature_names_df, "feature_names"),
    )
    return written_df


def feature_quantile_bins(
    spark: SparkSession, data_dir: str, *, max_bins: int = 256
) -> DataFrame:
    """Split each tree feature into quantile bins of roughly equal size, with exact class counts."""
    train_df = DataFolder(spark, data_dir).training_rows(*TREE_FEATURES)
    return quantile_bins(train_df, TREE_FEATURES, max_bins)


def random_kfold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folds: int = 2,
    seed: int = 1,
) -> DataFrame:
    """Split each training file into seeded random folds, assigning the remainder to the last fold.

    Files with fewer rows than folds get a null fold and are reported as ``files_too_small``.
    """
    train_df = DataFolder(spark, data_dir).train("row_no", "source_file")
    folds_df = folding.assign_random_folds(
        train_df, "row_no", folds, seed, within=["source_file"]
    )
    undersized_df = folding.find_undersized_groups(train_df, "source_file", folds)
    Outputs(spark, output_dir).write_report(undersized_df, "files_too_small")
    return folds_df.select("row_no", "source_file", "fold")


def stratified_kfold(
    spark: SparkSession, data_dir: str, *, folds: int = FOLDS
) -> DataFrame:
    """Assign the enriched training rows to unshuffled stratified folds.

    ``copy_no`` numbers the copies of a row produced by join fan-out, ordered by their features.
    The features are not needed here, because the fold of copy n does not depend on their values.
    """
    train_df = DataFolder(spark, data_dir).training_rows("row_no")
    folds_df = folding.assign_stratified_folds(
        train_df, "row_no", folds, copy_no="copy_no"
    )
    return folds_df.select("row_no", "copy_no", LABEL, "fold")


def holdout_splits(
    spark: SparkSession, data_dir: str, *, folds: int = FOLDS
) -> DataFrame:
    """Lay out all cross-validation splits, with the labels of held-out rows hidden."""
    splits_df = folding.holdout_splits(
        stratified_kfold(spark, data_dir, folds=folds), folds
    )
    return splits_df.select(
        "held_out_fold", "row_no", "copy_no", "side", col(LABEL).alias("label")
    )


def fold_leakage_audit(
    spark: SparkSession, data_dir: str, *, folds: int = FOLDS
) -> DataFrame:
    """Count each stratified fold's held-out rows whose payment is also among its training rows."""
    train_df = DataFolder(spark, data_dir).training_rows("row_no", "tx_id")
    return fold_leakage(folding.assign_stratified_folds(train_df, "row_no", folds))
