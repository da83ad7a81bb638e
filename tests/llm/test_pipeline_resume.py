"""Tests that an interrupted pipeline resumes after its last completed stage."""

import pytest

import corpus_pipeline
from tests.comparison import assert_rows
from tests.llm.samples import documents


def test_resume_reruns_only_incomplete_stages(spark, tmp_path, monkeypatch):
    documents(spark, [(n, "text") for n in range(12)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    output_dir = f"{tmp_path}/output"
    started_stages = []

    def filter_even_ids(spark, docs, sf_dir):
        started_stages.append("even")
        return docs.where("doc_id % 2 = 0")

    def filter_low_ids(spark, docs, sf_dir):
        started_stages.append("low")
        return docs.where(
            "doc_id < 5"
            if started_stages.count("low") > 1
            else "assert_true(doc_id < 5, 'stopped') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", filter_even_ids), ("low", filter_low_ids)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.write_stages(spark, str(tmp_path), output_dir)
    # Simulate partial output from an interrupted attempt: data files without a _SUCCESS marker.
    no_marker_writer = documents(spark, [(-1, "stale")]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(f"{output_dir}/low/attempt-0")

    for _ in range(2):
        results = corpus_pipeline.write_stages(spark, str(tmp_path), output_dir)
        assert results["even"].count() == 6
        assert_rows(results["low"].select("doc_id"), [(0,), (2,), (4,)])
    assert started_stages == ["even", "low", "low"]


def test_restores_session_arrow_batch_size(spark, tmp_path, monkeypatch, configure):
    documents(spark, [(1, "text")]).write.parquet(f"{tmp_path}/documents.parquet")
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    observed_values = []

    def record_batch_size(spark, docs, sf_dir):
        observed_values.append(spark.conf.get(conf_key))
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("look", record_batch_size)])
    configure(conf_key, "1234567")
    corpus_pipeline.run(spark, str(tmp_path))
    assert spark.conf.get(conf_key) == "1234567"
    spark.conf.unset(conf_key)
    corpus_pipeline.run(spark, str(tmp_path))
    corpus_pipeline.write_stages(spark, str(tmp_path), f"{tmp_path}/output")
    assert spark.conf.get(conf_key, None) is None and observed_values == [
        "1234567",
        "8000000",
        "8000000",
    ]
