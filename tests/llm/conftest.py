"""Test data fixtures for the text operators."""

import pytest

from tests.llm.corpus import (
    make_documents_df,
    edge_case_texts,
    vocabulary,
    with_conflicting_columns,
)
from tests.support.tables import read_table
from txscore.llm.token_ids import Encoder
from txscore.runtime import create_local_df


def write_corpus(spark, output_dir, texts, labels):
    sources = [[None, "b", "é", "a", "b", "B"][n % 6] for n in range(len(texts))]
    docs = with_conflicting_columns(make_documents_df(spark, texts, sources=sources))
    docs.coalesce(2).write.parquet(str(output_dir / "documents.parquet"))
    labels_df = create_local_df(spark, labels, "doc_id long, quality int")
    labels_df.coalesce(1).write.parquet(str(output_dir / "labels.parquet"))
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    labels = [
        (0, 0),
        (1, None),
        (3, 0),
        (4, 7),
        (6, 1),
        (7, 1),
        (10, 0),
        (11, 1),
        (999, 1),
    ]
    return write_corpus(
        spark, tmp_path_factory.mktemp("odd_corpus"), edge_case_texts(), labels
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"), [], [])


@pytest.fixture(params=["small_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def texts(corpus_dir):
    return {row["doc_id"]: row["text"] for row in read_table(corpus_dir, "documents")}


@pytest.fixture(scope="session")
def encoder(spark):
    return Encoder.load(spark, vocabulary("word_bpe_49k.json"))
