"""Tests for the corpus queries and pipeline, run against the stored tables."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardpulse.llm import queries, queries_sql
from cardpulse.llm.scratch import Scratch
from cardpulse.sources.tables import read_input_table
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    to_sorted_dicts,
    to_sorted_rows,
)
from tests.llm import test_personal_data, test_quality, test_secret_scan
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df


@pytest.fixture(scope="module")
def texts(spark, tables):
    return to_sorted_rows(
        read_input_table(spark, tables, "documents"), "doc_id", "text"
    )


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicates, queries.nearest_vectors, queries.passages_removed],
)
def test_queries_match_reference_sql(spark, tables, query):
    assert_matches_sql(
        query(spark, tables), getattr(queries_sql, query.__name__.upper()), tables
    )


@pytest.mark.parametrize(
    "query, plain",
    [
        (queries.personal_data_report, test_personal_data),
        (queries.secrets_report, test_secret_scan),
    ],
)
def test_span_reports_match_reference_regexes(spark, tables, texts, query, plain):
    expected = []
    for doc_id, text in texts:
        spans = plain.plain_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in plain.PLAIN]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_rows_equal(to_sorted_rows(query(spark, tables)), expected)


def test_quality_decisions_keep_good_documents_and_drop_bad_ones(spark, tables, texts):
    decisions_df = queries.quality_decisions(spark, tables)
    assert_rows_equal(
        to_sorted_rows(decisions_df, *test_quality.BASE_COLUMNS),
        [test_quality.compute_base_metrics(*row) for row in texts],
    )
    labels_df = read_input_table(spark, tables, "labels")
    labelled_df = decisions_df.where("NOT base_failed AND factor IS NOT NULL").join(
        labels_df, "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.2


def test_toxicity_scores_predict_held_out_labels(spark, large_tables):
    scores_df = queries.toxicity_scores(spark, large_tables).where("held_out")
    labelled_df = scores_df.join(
        read_input_table(spark, large_tables, "labels"), "doc_id"
    )
    flag_rates = dict(labelled_df.groupBy("toxic").avg("predicted").collect())
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01


def test_low_quality_documents_have_higher_cross_entropy_difference(spark, tables):
    scores_df = queries.quality_cross_entropy_difference(spark, tables).join(
        read_input_table(spark, tables, "labels"), "doc_id"
    )
    good_scores, bad_scores = (
        [row.score for row in scores_df.where(f"quality = {label}").collect()]
        for label in (1, 0)
    )
    assert sum(good < bad for good in good_scores for bad in bad_scores) > 0.8 * len(
        good_scores
    ) * len(bad_scores)


def test_language_mix_matches_target_shares_by_true_language(spark, tables):
    mix_df = queries.language_mix(spark, tables).join(
        read_input_table(spark, tables, "documents"), "doc_id"
    )
    tokens_by_lang = dict(
        mix_df.groupBy("lang").agg(F.sum(F.col("rate") * F.col("n_tokens"))).collect()
    )
    shares = {
        lang: count / sum(tokens_by_lang.values())
        for lang, count in tokens_by_lang.items()
    }
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.01)


def test_packing_overhead_is_under_one_percent(spark, tables):
    packed_df = queries.packed_pieces(spark, tables)
    num_sequences, num_tokens = packed_df.agg(
        F.count_distinct("sequence_id"), F.sum("length")
    ).first()
    assert num_tokens / 2048 <= num_sequences < 1.01 * num_tokens / 2048


def test_each_pipeline_stage_applies_its_transformation(spark, tables):
    documents_df = read_input_table(spark, tables, "documents")
    with Scratch(spark, "stages") as scratch:
        stage_dfs = [documents_df]
        for _, stage in corpus_pipeline.STAGES:
            stage_dfs.append(scratch.keep(stage(spark, stage_dfs[-1], tables)))
        assert all(df.dtypes == documents_df.dtypes for df in stage_dfs[:-1])
        raw, non_toxic, deduplicated, masked, mixed, packed = (
            {row["doc_id"]: row for row in to_sorted_dicts(df)} for df in stage_dfs
        )
    labels = dict(
        to_sorted_rows(read_input_table(spark, tables, "labels"), "doc_id", "toxic")
    )
    assert sum(
        (doc_id in non_toxic) == bool(toxic) for doc_id, toxic in labels.items()
    ) < 0.03 * len(labels)
    assert (
        raw.keys()
        > non_toxic.keys()
        > deduplicated.keys()
        == masked.keys()
        > mixed.keys()
        == packed.keys()
    )
    assert len({row["text"] for row in deduplicated.values()}) == len(deduplicated)
    for doc_id, row in masked.items():
        assert (row != raw[doc_id]) == bool(
            test_personal_data.plain_spans(raw[doc_id]["text"])
        )
        assert not test_personal_data.plain_spans(row["text"]) and row[
            "n_chars"
        ] == len(row["text"])


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *enumerate(EDGE_CASE_TEXTS),
            (3, "one"),
            (None, "no id"),
            (7, "long " * 50_000),
        ],
    ],
)
def test_pipeline_handles_edge_case_rows_and_empty_tables(spark, tmp_path, rows):
    null_columns = dict.fromkeys(["lang", "source"], F.lit(None).cast("string"))
    make_documents_df(spark, rows).withColumns(null_columns).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([(1, None)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_rows_equal(
        to_sorted_rows(packed_df.where("piece = 0"), "doc_id"),
        [(doc_id,) for doc_id, _ in rows],
    )
