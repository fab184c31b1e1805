"""Sharded binary storage for token ids, compressed per document with a shared dictionary.

A store is a folder containing:

- ``shard-NNNNNN.bin``: one zstandard frame per document, in ascending ``doc_id`` order;
- ``index.parquet``: the shard, byte offset, byte size and token count of each document;
- ``manifest.json``, written last: the dictionary, its SHA-256, the id dtype and the shard sizes.

Short documents compress poorly on their own, so the shared dictionary improves their compression
ratio. Fetching a document takes a single range read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from txscore.errors import InputError
from txscore.files import Folder
from txscore.llm.tasks import bounded_sample, iter_text_batches, select_utf8_texts
from txscore.llm.token_ids import BATCH_BYTES, ID_TYPE, Encoder
from txscore.operators.ranking import range_partition_and_sort

MANIFEST, INDEX = "manifest.json", "index.parquet"

_INDEX_SCHEMA = (
    "doc_id long, shard int, offset long, n_bytes long, first_token long, n_tokens long"
)
_TOKENS_PER_READ = 1 << 20


@dataclass(frozen=True)
class CompressionConfig:
    """Dictionary training and compression settings. The sample limits only affect training.

    Attributes:
        sample_documents: maximum number of documents used to train the dictionary.
        sample_text_bytes: maximum size of a sampled text. Longer ones gain little from a dictionary.
        dictionary_bytes: maximum dictionary size.
        level: the zstandard compression level.
    """

    sample_documents: int = 2000
    sample_text_bytes: int = 16_384
    dictionary_bytes: int = 65_536
    level: int = 3


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    end_id: int,
    compression: CompressionConfig = CompressionConfig(),
) -> None:
    """Tokenize each document in full, append ``end_id`` and write a new store at ``path``.

    A null text is stored as just ``end_id``. Documents are sorted by id (nulls first), then by
    text. Empty input produces an empty store. Each task attempt writes its shard to a temporary
    file and then renames it, so retries never leave the index pointing at a partial file.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise InputError(
            f"{path} is not empty; a token store needs a folder of its own"
        )
    texts_df = select_utf8_texts(docs)
    uri = folder.uri
    storage_dtype = (
        "<u2" if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
    )

    def encode_texts(texts: list[bytes]) -> list[np.ndarray]:
        encoded = encoder.encode(texts, end_id)
        return [np.frombuffer(ids, ID_TYPE).astype(storage_dtype) for ids in encoded]

    short_text = when(length("text") <= compression.sample_text_bytes, col("text"))
    sample_df = bounded_sample(
        texts_df.withColumn("text", short_text), compression.sample_documents, "doc_id"
    )
    sample_texts = sorted(
        bytes(row.text) for row in sample_df.collect() if row.text is not None
    )
    dictionary = _train_dictionary(
        [ids.tobytes() for ids in encode_texts(sample_texts)], compression
    )

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_batches = iter_text_batches(batches, BATCH_BYTES)
        if (first_batch := next(text_batches, None)) is None:
            return
        task = TaskContext.get()
        fs, shard_path = _resolve_shard_path(uri, task.partitionId())
        temp_path = f"{shard_path}.{task.taskAttemptId()}.draft"
        fs.create_dir(shard_path.rpartition("/")[0])
        compressor = zstandard.ZstdCompressor(
            compression.level,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
        )
        total_written = np.zeros(2, np.int64)
        with fs.open_output_stream(temp_path, compression=None) as out:
            for doc_ids, texts in chain([first_batch], text_batches):
                encoded_docs = encode_texts(texts)
                frames = [compressor.compress(ids) for ids in encoded_docs]
                out.write(b"".join(frames))
                sizes = np.array(
                    [(len(f), len(ids)) for f, ids in zip(frames, encoded_docs)]
                )
                offsets = total_written + np.cumsum(sizes, axis=0) - sizes
                total_written += sizes.sum(axis=0)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "shard": np.full(len(frames), task.partitionId(), np.int32),
                        "offset": offsets[:, 0],
                        "n_bytes": sizes[:, 0],
                        "first_token": offsets[:, 1],
                        "n_tokens": sizes[:, 1],
                    }
                )
        fs.move(temp_path, shard_path)

    index_df = range_partition_and_sort(texts_df, ["doc_id"], ["text"]).mapInArrow(
        write_shard, _INDEX_SCHEMA
    )
    index_df.write.parquet(folder.child(INDEX))
    shard_tokens = _read_index(spark, folder).groupBy("shard").sum("n_tokens").collect()
    manifest = {
        "id_type": storage_dtype,
        "end_id": end_id,
        "shard_tokens": sorted(map(list, shard_tokens)),
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "dictionary": base64.b64encode(dictionary).decode(),
    }
    folder.create_text(MANIFEST, json.dumps(manifest))


def read_token_store(
    spark: SparkSession, path: str, where: Column | None = None
) -> DataFrame:
    """Read documents from a store, optionally filtering its index with ``where``.

    Only the byte ranges of the selected documents are read. The read fails on a dictionary hash
    mismatch or a frame checksum mismatch.

    Returns:
        ``doc_id``, ``start`` (global token offset), ``n_bytes`` (compressed size), and
        ``ids`` (little-endian unsigned 32-bit integers).
    """
    folder = Folder(spark, path)
    if not folder.has(MANIFEST):
        raise InputError(f"{path} holds no finished token store")
    manifest = json.loads(folder.read_text(MANIFEST))
    dictionary = base64.b64decode(manifest["dictionary"])
    storage_dtype = manifest["id_type"]
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise InputError(
            f"the dictionary of {path} is not the one that it was written with"
        )
    shard_tokens = dict(manifest["shard_tokens"])
    shard_starts = dict(zip(shard_tokens, accumulate(shard_tokens.values(), initial=0)))
    uri = folder.uri

    def read_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        ).decompress
        for entries in chain.from_iterable(map(_coalesce_reads, batches)):
            shard, sizes = entries["shard"][0].as_py(), entries["n_bytes"].to_pylist()
            fs, shard_path = _resolve_shard_path(uri, shard)
            with fs.open_input_file(shard_path) as source:
                data = source.read_at(sum(sizes), entries["offset"][0].as_py())
            frames = (
                data[end - size : end] for size, end in zip(sizes, accumulate(sizes))
            )
            ids = [
                np.frombuffer(decompress(f), storage_dtype).astype(ID_TYPE).tobytes()
                for f in frames
            ]
            yield pa.record_batch(
                {
                    "doc_id": entries["doc_id"],
                    "start": entries["first_token"].to_numpy() + shard_starts[shard],
                    "n_bytes": entries["n_bytes"],
                    "ids": pa.array(ids, pa.binary()),
                }
            )

    index_df = _read_index(spark, folder)
    selected_df = index_df if where is None else index_df.filter(where)
    return selected_df.mapInArrow(
        read_documents, "doc_id long, start long, n_bytes long, ids binary"
    )


def _read_index(spark: SparkSession, folder: Folder) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(folder.child(INDEX))


def _train_dictionary(samples: list[bytes], compression: CompressionConfig) -> bytes:
    """Train a dictionary, falling back to a raw-content one if there are too few samples."""
    try:
        dictionary = zstandard.train_dictionary(
            compression.dictionary_bytes, samples, k=256, d=8, level=compression.level
        )
    except zstandard.ZstdError:
        # The leading zeros keep raw content from being mistaken for a trained dictionary.
        return (bytes(8) + b"".join(samples))[: compression.dictionary_bytes]
    return dictionary.as_bytes()


def _resolve_shard_path(uri: str, shard: int) -> tuple[FileSystem, str]:
    """Return a shard's filesystem and path, mapping Hadoop's ``s3a``/``s3n`` to Arrow's ``s3``."""
    fs, root = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return fs, f"{root}/shard-{shard:06d}.bin"


def _coalesce_reads(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield groups of contiguous index entries, each covered by one range read of bounded size."""
    shard, offset, n_bytes, n_tokens = (
        entries[name].to_numpy() for name in ("shard", "offset", "n_bytes", "n_tokens")
    )
    is_group_start = np.ones(len(entries), bool)
    is_group_start[1:] = (
        (shard[1:] != shard[:-1])
        | (offset[1:] != offset[:-1] + n_bytes[:-1])
        | (np.diff(np.cumsum(n_tokens) // _TOKENS_PER_READ) > 0)
    )
    group_starts = np.flatnonzero(is_group_start)
    for start, count in zip(group_starts, np.diff(group_starts, append=len(entries))):
        yield entries.slice(start, count)
