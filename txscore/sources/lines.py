"""Read text files into a DataFrame of numbered lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from txscore.files import Folder, escape_glob
from txscore.operators.enrich import lookup_join
from txscore.runtime import create_local_df, materialize, materialize_summary
from txscore.schema import TABLE_SCHEMAS, to_ddl


def read_lines(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Read files whose names start with ``prefix`` as ``file_name``, ``line_no``, ``line_text``."""
    return read_named_files(spark, folder, Folder(spark, folder).file_names(prefix))


def read_named_files(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> DataFrame:
    """Read the given files in ``folder`` as numbered lines.

    A large file is split across tasks, each of which numbers the lines in its own block. Per-block
    line counts then convert those to line numbers within the file. Every file also gets a
    placeholder line 0 with null text, so that empty files still appear in the result.
    """
    placeholders_df = create_local_df(
        spark,
        [(name, 0, None) for name in file_names],
        to_ddl(TABLE_SCHEMAS["csv_lines"]),
    )
    if not file_names:
        return placeholders_df

    source_folder = Folder(spark, folder)
    text_df = spark.read.text(
        [escape_glob(source_folder.child(name)) for name in file_names], lineSep="\n"
    )
    lines_df = materialize(
        text_df.select(
            decoded_file_name().alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line_text"),
        ),
        "lines",
    )
    cumulative_line_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = (
        lines_df.groupBy("file_name", "block")
        .agg(count("*").alias("size"), F.max("place").alias("last"))
        .select(
            "file_name", "block", (cumulative_line_count - col("last")).alias("shift")
        )
    )
    joined_df = lookup_join(
        lines_df, materialize_summary(offsets_df), "file_name", "block"
    )
    return joined_df.selectExpr(
        "file_name", "place + shift AS line_no", "line_text"
    ).union(placeholders_df)


def decoded_file_name() -> Column:
    """Return the decoded name of each row's source file. Spark reports it URL-encoded."""
    return expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
