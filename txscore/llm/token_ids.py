"""Encode full texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import struct
from dataclasses import dataclass
from itertools import accumulate, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import Model

from txscore.errors import InputError
from txscore.llm.tasks import iter_text_chunks

# Token ids are passed between operators as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Bytes of text to encode per batch. Each call scans the whole word cache, so large batches
# amortize that cost.
BATCH_BYTES = 8 << 20

# Maximum number of words in each Python worker's token id cache, at about 40 bytes each.
REMEMBERED_WORDS = 1_500_000

_WORDS_PER_CALL = 1000
_PLAIN_WORD_PATTERN = re.compile("([A-Za-z]*)([.,]?)")
_PROBE_TEXT = (
    "  New York's 12 3,\tcafé .\n\n'll go, McKinley.\r\nof THE\x0b!\x0c? xqzwv end "
)


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer for use in Spark tasks. Only the driver needs the vocabulary file.

    Many tokenizers drop whitespace and never merge across it. For these, a text's ids are the
    concatenated ids of its words, so each worker encodes a word once and caches the result, which
    is several times faster. Other tokenizers encode each text whole.

    Attributes:
        by_word: whether the tokenizer supports this word-by-word encoding.
        takes_plain_words: whether preprocessing a word of ASCII letters with an optional trailing
            period or comma only lowercases it and splits off the punctuation, so that such words
            can be passed directly to the tokenizer's model.
    """

    shared: Broadcast
    vocabulary_size: int
    by_word: bool
    takes_plain_words: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encoder:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        text_ids, *ids_per_word = _encode_batch(
            tokenizer, [_PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        # Workers retain broadcast values between tasks, so the word cache persists too.
        cache = dict.fromkeys(("words", "ids"), pa.array([], pa.binary()))
        broadcast = spark.sparkContext.broadcast((tokenizer, cache))
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        takes_plain_words = not any(
            map(_PLAIN_WORD_PATTERN.fullmatch, added_tokens)
        ) and all(
            _try_encode_plain_word(tokenizer.model, word) in (None, ids)
            for word, ids in zip(_PROBE_TEXT.split(), ids_per_word)
        )
        return cls(
            broadcast,
            tokenizer.get_vocab_size(),
            text_ids == b"".join(ids_per_word),
            takes_plain_words,
        )

    def encode(self, texts: list[bytes], end_id: int) -> list[bytes]:
        """Encode each UTF-8 text and append ``end_id``, adding no other special tokens."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        end_bytes = np.array([end_id], ID_TYPE).tobytes()
        if not self.by_word:
            ids = _encode_batch(
                self.shared.value[0], [text.decode(errors="replace") for text in texts]
            )
        else:
            short_text_ids = iter(
                self._from_words([text for text in texts if len(text) <= BATCH_BYTES])
            )
            ids = [
                next(short_text_ids) if len(t) <= BATCH_BYTES else self._in_parts(t)
                for t in texts
            ]
        return [text_ids + end_bytes for text_ids in ids]

    def _in_parts(self, text: bytes) -> bytes:
        return b"".join(
            self._from_words([chunk])[0]
            for chunk in iter_text_chunks(text, BATCH_BYTES)
        )

    def _from_words(self, texts: list[bytes]) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        dict_encoded = word_lists.values.view(pa.binary()).dictionary_encode()
        ids_per_word = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids_per_word), b""
        ).to_pylist()

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words in the cache, encoding and caching any misses."""
        _, cache = self.shared.value
        matches = pc.index_in(cache["words"], distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(matches) + np.arange(len(misses))

        batches = (
            misses.slice(offset, _WORDS_PER_CALL)
            for offset in range(0, len(misses), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([cache["ids"], *map(self._learn, batches)])
        # Frequent words tend to appear early, so evict the newest entries first.
        cache_size = (
            len(ids) if len(ids) <= REMEMBERED_WORDS else REMEMBERED_WORDS * 3 // 4
        )
        cache.update(
            words=pa.concat_arrays([cache["words"], misses])[:cache_size],
            ids=ids[:cache_size],
        )
        return ids.take(cache_indices)

    def _learn(self, new_words: pa.Array) -> pa.Array:
        tokenizer, _ = self.shared.value
        model = tokenizer.model
        words = [word.decode(errors="replace") for word in new_words.to_pylist()]
        fast_path_ids = [
            _try_encode_plain_word(model, word) if self.takes_plain_words else None
            for word in words
        ]
        fallback_words = [
            word for word, ids in zip(words, fast_path_ids) if ids is None
        ]
        fallback_ids = iter(_encode_joined_words(tokenizer, fallback_words))
        return pa.array(
            [next(fallback_ids) if ids is None else ids for ids in fast_path_ids],
            pa.binary(),
        )


def _encode_batch(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    encodings = (tokenizer.encode(text, add_special_tokens=False) for text in texts)
    return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


def _try_encode_plain_word(model: Model, word: str) -> bytes | None:
    if not (match := _PLAIN_WORD_PATTERN.fullmatch(word)):
        return None
    ids = [
        token.id
        for part in match.groups()
        if part
        for token in model.tokenize(part.lower())
    ]
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_joined_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """Encode all words in one tokenizer call, then split the ids by word using token offsets."""
    prefixed_words = [f" {word}" for word in words]
    encoding = tokenizer.encode("".join(prefixed_words), add_special_tokens=False)
    token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
    word_bounds = np.searchsorted(
        token_starts, list(accumulate(map(len, prefixed_words), initial=0))
    )
    ids = np.array(encoding.ids, ID_TYPE).tobytes()
    return [
        ids[start:end]
        for start, end in pairwise((word_bounds * ID_TYPE.itemsize).tolist())
    ]
