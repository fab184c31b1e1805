"""Jobs that run each operator on a full table in the data directory, with production settings.

Jobs return the data needed to audit a corpus and compare runs: counts, filter results and
checksums. The operators themselves return the texts, spans and token ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    asc_nulls_last,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    get,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from txscore.files import join_path
from txscore.llm.curriculum import (
    MixConfig,
    assign_positions,
    assign_schedules_round_robin,
)
from txscore.llm.expressions import word_count
from txscore.llm.licenses import scan_licenses
from txscore.llm.neighbours import build_index
from txscore.llm.packing import pack_best_fit, tokenize_and_split
from txscore.llm.pii import find_pii
from txscore.llm.pii_kinds import BASE_KINDS
from txscore.llm.quality_classifier import fit_quality_classifier
from txscore.llm.quality_rules import apply_rules
from txscore.llm.simhash import SimHashConfig, cluster_near_duplicates
from txscore.llm.token_counts import count_tokens, line_sections
from txscore.llm.token_ids import ID_TYPE, Encoder, resolve_vocabulary_path
from txscore.llm.token_store import read_token_store, write_token_store
from txscore.operators.ranking import range_partition_and_sort
from txscore.runtime import estimate_size_bytes, materialize
from txscore.sources.outputs import Outputs

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 2048
SIMHASH_CONFIG = SimHashConfig(shingle_words=3, max_distance=2)
MIX_CONFIG = MixConfig(share=1.0, max_epochs=3)

# Weights at the start and the end of the run. They average 1, 2 and 3, and diverge over time.
SCHEDULES = [[1.5, 0.5], [2.0, 2.0], [2.5, 3.5]]

# On-disk sizes at which a table benefits from multiple tasks but may be a single row group.
_REPARTITION_BYTE_RANGE = range(1 << 20, 24 << 20)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(join_path(data_dir, f"{table_name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if it is too small for Spark to split."""
    docs = read_table(spark, data_dir, "documents")
    if estimate_size_bytes(docs) in _REPARTITION_BYTE_RANGE:
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def quality_classifier(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Train on ``labels.quality`` with 20% of the ids held out, then score every document."""
    docs = read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    scores = fit_quality_classifier(docs, labels.filter(~held_out)).score(docs)
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each line, tokenizing each document as a whole."""
    vocab_path = resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    counts = count_tokens(
        read_documents(spark, data_dir), line_sections("text"), vocab_path, "majority"
    )
    return counts.drop("name").withColumnRenamed("section", "line")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_documents(spark, data_dir), SIMHASH_CONFIG)
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_id_output(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a new ``token_store``, then read it back for per-document stats."""
    store_path = Outputs(spark, output_dir).child("token_store")
    encoder = Encoder.load(
        spark, resolve_vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    )
    write_token_store(
        read_table(spark, data_dir, "documents"), store_path, encoder, end_id=1
    )
    return read_token_store(spark, store_path).select(
        "doc_id",
        "start",
        (length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
        "n_bytes",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by word count and report words sampled per document, sorted by first position."""
    docs = read_documents(spark, data_dir)
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("words")), "sizes"
    )
    assignments = assign_positions(
        doc_sizes,
        col("words"),
        assign_schedules_round_robin(doc_sizes, SCHEDULES),
        MIX_CONFIG,
    )
    report = assignments.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        "row.source",
        get("positions", 0).alias("first_position"),
    )
    return range_partition_and_sort(
        report, [asc_nulls_last("first_position"), "doc_id"]
    )


def build_packing_plan(
    docs: DataFrame, tokenizer_dir: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    encoder = Encoder.load(
        docs.sparkSession, resolve_vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    )
    chunks = tokenize_and_split(docs, encoder, SEQUENCE_TOKENS, end_id=0, keep=keep)
    return pack_best_fit(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing."""
    return build_packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def nearest_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 10, relaxation: float = 1.5
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(
        vectors.filter("vec_id % 100 = 0"), k, relaxation
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a SHA-256 digest for the base kinds."""

    def filter_spans(*kind_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kind_names))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    base_kinds = [kind.name for kind in BASE_KINDS]
    return find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        array_max("spans.score").alias("top_score"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document, if any, and the highest containment score."""
    matches = (
        scan_licenses(read_documents(spark, data_dir))
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_licenses"),
            array_join(sort_array(collect_list("license")), ",").alias("licenses"),
            F.max("containment").alias("containment"),
        )
    )
    doc_ids = read_table(spark, data_dir, "documents").select("doc_id")
    defaults = {"n_licenses": 0, "licenses": "", "containment": 0.0}
    return doc_ids.join(matches, "doc_id", "left").fillna(defaults)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules line by line, and report each document's result and counts."""
    results = apply_rules(read_documents(spark, data_dir)).drop("clean_text")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return results.select(
        *leading_cols, *(name for name in results.columns if name not in leading_cols)
    )
