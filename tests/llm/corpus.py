"""Helpers for building small edge-case corpora. All texts, addresses and numbers are synthetic."""

import os
import random
from functools import cache
from pathlib import Path

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from txscore.runtime import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "size",
    "key",
    "kind",
    "start",
    "length",
    "offset",
    "position",
    "score",
    "spans",
    "kept",
    "verdict",
    "fingerprint",
    "component_id",
    "copy",
    "origin",
    "target",
    "sections",
    "shingles",
    "label",
    "shard",
    "rank",
    "width",
)


def vocabulary(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def tokenizer(name):
    return Tokenizer.from_file(vocabulary(name))


def token_ids(text, name="word_bpe_49k.json"):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def prose(seed, n_words=80):
    """Generate deterministic text from synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "co",
        "dé",
        "fu",
        "gli",
        "ho",
        "ist",
        "ku",
        "lo",
        "mün",
        "ra",
    ]

    def generate_word():
        synthetic_word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        return rng.choice(["the", "of", "and", *[synthetic_word] * 6])

    separators = [" "] * 20 + [", ", ". ", ". ", ".\n"]
    return (
        "".join(generate_word() + rng.choice(separators) for _ in range(n_words - 1))
        + "end."
    )


def edge_case_texts():
    """Return null, empty, whitespace-only, short, duplicate, unusual Unicode and very long texts."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two WORDS",
        "two\twords",
        prose(1),
        prose(1),
        "É\N{NO-BREAK SPACE}é e\N{COMBINING ACUTE ACCENT} İ ΟΔΟΣ 語\x1c\x85\x00 \x01 it's",
        "\N{GRINNING FACE} \N{ZERO WIDTH NO-BREAK SPACE}a@b.cc\n\n<|endoftext|>x\r\n",
        "a" * 3000,
        prose(2, 100_000),
    ]


def make_documents_df(spark, texts, ids=None, sources=None):
    ids = range(len(texts)) if ids is None else ids
    sources = sources or [None] * len(texts)
    rows = [
        (doc_id, text, None, source, None if text is None else len(text))
        for doc_id, text, source in zip(ids, texts, sources, strict=True)
    ]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def records(df):
    return df.toArrow().to_pylist()


def collect_by_doc_id(df):
    rows = records(df)
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}
