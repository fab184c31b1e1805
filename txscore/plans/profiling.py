"""Jobs that profile the data before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txscore.operators.balance import (
    class_balance_by_group,
    count_classes,
    with_class_weights,
)
from txscore.operators.encoding import category_fraud_rates
from txscore.operators.label_audit import find_label_conflicts
from txscore.operators.profile import (
    describe,
    distinct_counts,
    feature_shift,
    missing_values,
    profile_by_class,
    timestamp_quality,
)
from txscore.schema import (
    CATEGORICALS,
    LABEL,
    LABELLED_PAYMENT_SCHEMA,
    TEST,
    TRAIN,
    TREE_FEATURES,
)
from txscore.sources.data_folder import DataFolder


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enriched training transactions per label, to show the class imbalance."""
    return count_classes(DataFolder(spark, data_dir).enriched(TRAIN, LABEL))


def file_class_balance(
    spark: SparkSession, data_dir: str, *, folds: int = 2
) -> DataFrame:
    """Return each training file's row count, fraud rate and whether it can be evaluated."""
    train_df = DataFolder(spark, data_dir).train("source_file", LABEL)
    return class_balance_by_group(train_df, "source_file", folds)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight every enriched training row so that both classes have the same total weight."""
    return with_class_weights(DataFolder(spark, data_dir).training_rows("row_no"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the features of the enriched test transactions, with exact quartiles."""
    return describe(DataFolder(spark, data_dir).enriched(TEST, *TREE_FEATURES))


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the features of the full training set in one pass, with approximate quartiles."""
    return describe(
        DataFolder(spark, data_dir).enriched(TRAIN, *TREE_FEATURES), exact=False
    )


def feature_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's mean, standard deviation and median by fraud label."""
    train_df = DataFolder(spark, data_dir).training_rows(*TREE_FEATURES)
    return profile_by_class(train_df, TREE_FEATURES, LABEL)


def train_test_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training and test transactions."""
    data = DataFolder(spark, data_dir)
    train_df, test_df = (
        data.enriched(table, *TREE_FEATURES) for table in (TRAIN, TEST)
    )
    return feature_shift(train_df, test_df, TREE_FEATURES)


def missing_values_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values of every column in every training file."""
    train_df = DataFolder(spark, data_dir).train(
        "source_file", *LABELLED_PAYMENT_SCHEMA
    )
    return missing_values(train_df, list(LABELLED_PAYMENT_SCHEMA), by=["source_file"])


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality, to show which can be one-hot encoded."""
    string_columns = [
        name
        for name, sql_type in LABELLED_PAYMENT_SCHEMA.items()
        if sql_type == "string"
    ]
    return distinct_counts(
        DataFolder(spark, data_dir).train(*string_columns), string_columns
    )


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate and lift of every category, to show which indicators are predictive."""
    train_df = DataFolder(spark, data_dir).train(*CATEGORICALS, LABEL)
    return category_fraud_rates(train_df, CATEGORICALS)


def timestamp_quality_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training file's unparseable and missing timestamp counts and its time range."""
    train_df = DataFolder(spark, data_dir).train("source_file", "tx_ts")
    return timestamp_quality(train_df, by=["source_file"])


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions labelled as both fraud and genuine in the training files."""
    return find_label_conflicts(
        DataFolder(spark, data_dir).train("tx_id", "row_no", LABEL)
    )
