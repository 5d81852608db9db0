"""Tests for the corpus jobs and pipeline on the sample tables."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mizzle.llm import queries, queries_sql
from mizzle.llm.mtree import exact_top_k
from mizzle.llm.pii import find_spans
from mizzle.llm.vector_search import recall
from tests.comparison import assert_same_rows
from tests.llm.corpus import DOCS_SCHEMA, collect_by_key, run_corpus_sql, table


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    labels_df = queries.read_corpus_table(spark, small_dir, "labels")
    docs_df = queries.read_corpus_table(spark, small_dir, "documents")
    return collect_by_key(docs_df.join(labels_df, "doc_id", "left"))


def held_out_accuracy(predictions_df, documents, prediction_col, label_col):
    rows = predictions_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    pairs = [
        (row[prediction_col], documents[row.doc_id][label_col])
        for row in rows
        if row.held_out
    ]
    return np.mean(
        [prediction == label for prediction, label in pairs if label is not None]
    )


@pytest.mark.parametrize(
    "name", ["chat_digests", "quantised_top_k", "near_copy_groups"]
)
def test_jobs_match_reference_sql(spark, tiny_dir, name):
    expected = run_corpus_sql(getattr(queries_sql, name.upper()), tiny_dir)
    assert_same_rows(getattr(queries, name)(spark, tiny_dir), expected)


@pytest.mark.parametrize(
    "job, found, truth, least",
    [
        (queries.quality_grades, "keep", "quality", 0.95),
        (queries.document_languages, "lang_pred", "lang", 0.98),
        (queries.toxicity_scores, "predicted", "toxic", 0.9),
    ],
)
def test_classifiers_meet_minimum_held_out_accuracy(
    spark, small_dir, documents, job, found, truth, least
):
    assert held_out_accuracy(job(spark, small_dir), documents, found, truth) >= least


def test_approximate_neighbours_meet_minimum_recall(spark, small_dir):
    vectors_df = queries.read_corpus_table(spark, small_dir, "embeddings")
    queries_df = vectors_df.filter("vec_id % 20 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    neighbours_df = queries.embedding_neighbours(spark, small_dir)
    assert neighbours_df.count() == 20 * queries_df.count()
    assert recall(neighbours_df, exact_top_k(vectors_df, queries_df, 20)) >= 0.95


def test_pii_report_lists_and_hashes_spans(spark, small_dir, documents):
    for row in queries.personal_data_report(spark, small_dir).collect():
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in find_spans(documents[row[0]].text)
        ]
        base_spans = [
            span
            for span in spans
            if span.startswith(("email:", "ip:", "card:", "phone:"))
        ]
        assert row.spans == ",".join(spans) and sum(row[1:5]) == len(base_spans)
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()


def test_source_mix_is_within_tolerance_of_targets(spark, small_dir):
    rows = queries.source_mix(spark, small_dir).collect()
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source, row.target] += row.taken
    assert all(row.taken <= 3 * row.size for row in rows)
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert all(
        count == pytest.approx(target, rel=0.1)
        for (_, target), count in sampled_words.items()
    )


def test_packed_pieces_preserve_token_counts(spark, tiny_dir):
    pieces_df = queries.packed_pieces(spark, tiny_dir)
    totals = (
        pieces_df.groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length").alias("packed"))
        .collect()
    )
    assert len(totals) == 200 and all(row.packed == row.doc_tokens for row in totals)


def test_pipeline_applies_every_stage(spark, small_dir, documents, output, monkeypatch):
    pieces_df = corpus_pipeline.run(spark, small_dir, output.path)
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    stage_dfs = [spark.read.parquet((output / name).path) for name in stage_names[:-1]]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs
    )
    filtered, deduped, redacted, mixed = [df.collect() for df in stage_dfs]

    counts_before = Counter(row.quality for row in documents.values())
    counts_after = Counter(documents[row.doc_id].quality for row in filtered)
    assert (
        counts_after[1] >= 0.98 * counts_before[1]
        and counts_after[0] <= 0.1 * counts_before[0]
    )
    assert (
        len({row.text for row in deduped})
        == len(deduped)
        < len({row.text for row in filtered})
    )
    assert len(redacted) == len(deduped) and any(
        "[EMAIL]" in row.text for row in redacted
    )
    assert all(
        not find_spans(row.text) and row.n_chars == len(row.text) for row in redacted
    )
    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) < set(redacted) and max(copy_counts.values()) == 3
    assert (
        Counter(row.doc_id for row in pieces_df.filter("start = 0").collect())
        == copy_counts
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name in stage_names]
    )
    assert (
        corpus_pipeline.run(spark, small_dir, output.path).count() == pieces_df.count()
    )


def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    long_text = "word " * 100_000
    # The email address is synthetic.
    rows = [
        (1, "jo@example.org", 14),
        (1, "jo@example.org", 14),
        (2, "JO@example.org", 14),
    ]
    rows += [
        (3, None, None),
        (4, "", 0),
        (None, "no id", None),
        (5, long_text, len(long_text)),
    ]
    schema = f"{DOCS_SCHEMA}, n_chars long, lang string, source string, keep int, row int, copy int"
    edge_case_df = table(spark, [(*row, None, None, 7, 8, 9) for row in rows], schema)
    labels_df = table(
        spark, [(1, None, None), (None, 0, 1)], "doc_id long, quality int, toxic int"
    )

    def run_pipeline(name, docs_df):
        docs_df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels_df.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        return corpus_pipeline.run(spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}")

    assert {row.doc_id for row in run_pipeline("odd", edge_case_df).collect()} == {
        1,
        3,
        4,
        5,
        None,
    }
    mixed = spark.read.parquet(f"{tmp_path}/odd/mixing").collect()
    expected = [
        (1, "[EMAIL]", 7),
        (3, None, None),
        (4, "", 0),
        rows[-1],
        (None, "no id", 5),
    ]
    assert sorted(map(tuple, mixed), key=str) == [
        (*row, None, None, 7, 8, 9) for row in expected
    ]
    assert run_pipeline("empty", edge_case_df.limit(0)).collect() == []
