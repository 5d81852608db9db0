"""Tests for the dataset preparation jobs, run through the CLI."""

from collections import Counter

import pytest

from mizzle import cli
from mizzle.llm.__main__ import JOBS
from mizzle.llm.datasets import parse_weights
from mizzle.sources.stores import VersionedTable
from tests.llm.corpus import DOCS_SCHEMA, table

# The email address and the chat are synthetic test data.
TEXTS = [(1, "ask jo@example.org", "web"), (2, "a b", "web"), (3, "A  b", "books")]
TURNS = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello")]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (
            [(*row, 0) for row in TEXTS],
            f"{DOCS_SCHEMA}, source string, n_chars long",
        ),
        "labels": (
            [(1, 0, 0), (2, 1, 0), (3, 1, 0)],
            "doc_id long, quality int, toxic int",
        ),
        "conversations": (TURNS, "conv_id long, turn int, role string, text string"),
    }
    for name, (rows, schema) in tables.items():
        table(spark, rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def written(spark, corpus_dir, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)

    def run_job(*args):
        cli.main(
            [*args, "--input", corpus_dir, "--output", output.path, "--show", "0"], JOBS
        )
        return VersionedTable(output / "result").read().collect()

    return run_job


def test_formatted_chats_include_loss_mask(written):
    (chat,) = written("formatted_chats", "--learn-turn-end")
    assert [chat.text[start:end] for start, end in chat.loss_mask] == [
        "hello<|im_end|>\n"
    ]


@pytest.mark.parametrize(
    "job, kept", [("good_documents", [2, 3]), ("deduplicated_documents", [1, 2])]
)
def test_filters_preserve_all_columns(written, job, kept):
    assert sorted(written(job)) == [(*row, 0) for row in TEXTS if row[0] in kept]


def test_redaction_updates_document_length(written):
    assert min(written("redacted_documents")) == (1, "ask [EMAIL]", "web", 11)


def test_mix_follows_source_weights(written):
    mixed = written("mixed_documents", "--weights", "web=1", "books=2")
    assert Counter(row.source for row in mixed) == {"web": 1, "books": 2}


def test_sequences_contain_all_documents_and_are_padded(written):
    (row,) = written(
        "training_sequences", "--sequence-length", "30", "--end-id", "50256"
    )
    assert sorted(row.doc_ids) == [1, 2, 3] and row.input_ids.count(50256) == 3
    assert row.input_ids[row.n_tokens :] == [0] * (30 - row.n_tokens)


def test_parse_weights_requires_source_name():
    assert parse_weights(["web=6", "a=b=0.5"]) == {"web": 6, "a=b": 0.5}
    with pytest.raises(ValueError, match="source=weight"):
        parse_weights(["6"])
