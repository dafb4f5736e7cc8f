"""Tests for the corpus jobs and pipeline, using the sample tables and a small synthetic corpus."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from senseweave.llm import jobs, jobs_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, has_same_rows, generate_text


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.near_duplicate_groups, jobs_sql.NEAR_DUPLICATE_GROUPS_SQL),
        (jobs.archive_pages, jobs_sql.ARCHIVED_PAGES_SQL),
        (jobs.benchmark_overlap, jobs_sql.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["near_duplicates", "archives", "benchmark"],
)
def test_jobs_match_reference_sql(spark, data_root, job, sql):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "benchmark"):
            conn.read_parquet(str(data_dir / f"{name}.parquet")).to_view(name)
        expected = conn.sql(sql)
        actual_df = job(spark, str(data_dir))
        assert actual_df.columns == expected.columns
        assert has_same_rows(actual_df.collect(), expected.fetchall())


def test_detects_toxicity_in_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = jobs.read_corpus_table(spark, data_dir, "labels")
    held_out_df = (
        jobs.compute_toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01


def write_inputs(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    for name, row in (
        ("labels", {"doc_id": 1, "toxic": 0}),
        ("benchmark", {"item_id": 1}),
    ):
        df = spark.createDataFrame([row | {"text": generate_text(99, 20)}])
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 100), "ab"[n % 2]) for n in range(30)]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, start=100),
        (None, "no id", None),
        (200, generate_text(50, 30_000)),
    ]
    # The insult is synthetic test data.
    rows_to_drop = [
        (40, "You stupid idiot"),
        (41, clean_rows[0][1] + " too"),
        (42, generate_text(99, 12)),
    ]
    data_dir = write_inputs(
        spark,
        tmp_path / "in",
        [*clean_rows, clean_rows[5], *edge_case_rows, *rows_to_drop],
    )
    shards_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.columns == documents(spark, []).columns for df in stage_dfs[:-1])
    retained_ids = [row[:1] for row in clean_rows + edge_case_rows]
    for df, extra_ids in zip(stage_dfs, ([(5,), (41,), (42,)], [(42,)], [])):
        assert has_same_rows(df.select("doc_id").collect(), retained_ids + extra_ids)
    assert stage_dfs[3].filter("source IN ('a', 'b')").count() == 3 * len(clean_rows)
    assert has_same_rows(
        *(df.select("doc_id", "text").collect() for df in stage_dfs[3:])
    )
    assert shards_df.select("shard", "slot").distinct().count() == shards_df.count()


def test_pipeline_resumes_after_completed_stages(spark, tmp_path, monkeypatch):
    def run_pipeline(**conditions):
        stages = [
            (
                name,
                lambda spark, docs_df, data_dir, condition=condition: docs_df.filter(
                    condition
                ),
            )
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(
            spark, str(tmp_path), str(tmp_path), resume=True
        ).collect()

    spark.range(6).write.parquet(f"{tmp_path}/documents.parquet")
    run_pipeline(even="id % 2 = 0")
    assert has_same_rows(run_pipeline(even="false", positive="id > 0"), [(2,), (4,)])

    (tmp_path / "unfinished").mkdir()
    with pytest.raises(AnalysisException, match="unfinished"):
        run_pipeline(even="true", unfinished="true")
    with pytest.raises(AnalysisException, match="positive"):
        run_pipeline(even="true", inserted="id < 4", positive="true")


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [])).collect() == []
