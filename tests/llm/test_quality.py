"""Test quality metrics against a reference implementation, and outlier thresholds per language and source."""

import re
from collections import Counter

import numpy as np
import pytest

from affinity.llm import quantiles
from affinity.llm.corpus import read_table
from affinity.llm.quality import COUNT_FIELDS, assess_quality, filter_quality
from tests.comparison import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)


def expected_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def generate_symbol_heavy_text(seed):
    return generate_text(seed, 100).replace(" ", "| ")


def get_passing_doc_ids(spark, rows):
    return {
        row.doc_id
        for row in assess_quality(documents(spark, rows)).where("kept").collect()
    }


def test_base_metrics_match_reference(spark):
    half_repeated = (
        f"{generate_text('a', 25)} {generate_text('b', 50)} {generate_text('a', 25)}"
    )
    texts = ["a a a a", "a b c", "a b c", "x\n \nx\n \nx \nx\r\n<#>"]
    texts += [
        generate_text(1, 49),
        generate_text(1, 50),
        half_repeated,
        f"{half_repeated} z z z z",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_TEXTS]
    assessed_df = assess_quality(with_clashing_columns(documents(spark, rows)))
    assert [expected_base_metrics(text)[-1] for text in texts[4:]] == [
        True,
        False,
        False,
        True,
    ]
    assert_rows(
        assessed_df.select("doc_id", *COUNT_FIELDS[:5], "base_failed"),
        [(n, *expected_base_metrics(text)) for n, text in rows],
    )
    assert assessed_df.where("kept IS NULL OR kept AND base_failed").count() == 0


def test_outlier_thresholds_are_computed_per_source(spark):
    rows = [(n, generate_text(n, 100), "en", "news") for n in range(40)]
    rows += [(n, generate_symbol_heavy_text(n), "en", None) for n in range(40, 80)]
    rows += [
        (100, generate_symbol_heavy_text(100), "en", "news"),
        (101, generate_symbol_heavy_text(100), "en", None),
    ]
    assert get_passing_doc_ids(spark, rows) == {*range(80), 101}


def test_filtering_matches_exact_quantile_thresholds(spark):
    # Symbol counts per 1,000 words. All sources share the same median and outlier candidates but differ in spread.
    def make_symbol_counts(spread):
        return (
            [100 + spread * step // 20 for step in range(-40, 41)]
            + [0] * 12
            + list(range(230, 990, 65))
        )

    rows, expected = [], set()
    for source, spread in (("narrow", 18), ("middling", 30), ("wide", 48)):
        q1, median, q3 = np.quantile(make_symbol_counts(spread), [0.25, 0.5, 0.75])
        for index, n_symbols in enumerate(make_symbol_counts(spread)):
            if n_symbols <= median + 8 * min(median - q1, q3 - median):
                expected.add(len(rows))
            rows.append(
                (
                    len(rows),
                    generate_text(index, 1_000).replace(" ", "| ", n_symbols),
                    "en",
                    source,
                )
            )
    assert len(set(Counter(rows[doc_id][-1] for doc_id in expected).values())) == 3
    assert get_passing_doc_ids(spark, rows) == expected
    assert (
        get_passing_doc_ids(spark, [(*row[:3], "one source for all") for row in rows])
        != expected
    )


def test_small_group_falls_back_to_language_then_corpus_thresholds(spark):
    rows = [(n, generate_text(n, 100), "en", "news") for n in range(100)]
    rows += [
        (n, generate_symbol_heavy_text(n), "sh", "scripts") for n in range(100, 135)
    ]
    rows += [
        (200, generate_symbol_heavy_text(200), "sh", "rare"),
        (201, generate_symbol_heavy_text(201), None, "rare"),
    ]
    assert get_passing_doc_ids(spark, rows) == {*range(135), 200}


def test_thresholds_are_robust_to_duplicated_outliers(spark):
    rows = [
        (n, generate_text(n, 100) if n < 60 else generate_symbol_heavy_text(0))
        for n in range(100)
    ]
    assert get_passing_doc_ids(spark, rows) == set(range(60))


def test_filter_returns_passing_rows_unchanged(spark, any_scale):
    passing_rows = [(n, generate_text(n, 100)) for n in range(35)] + [
        row for row in EDGE_CASE_TEXTS if len(split_words(row[1])) >= 50
    ]
    failing_rows = [
        (99, generate_symbol_heavy_text(0)),
        *(row for row in EDGE_CASE_TEXTS if row not in passing_rows),
    ]
    filtered_df = filter_quality(
        with_clashing_columns(documents(spark, passing_rows + failing_rows))
    )
    assert_rows(
        filtered_df, with_clashing_columns(documents(spark, passing_rows)).collect()
    )


def test_empty_input(spark):
    assert (
        assess_quality(documents(spark, [])).count()
        == filter_quality(documents(spark, [])).count()
        == 0
    )


def test_merged_sketches_preserve_error_bound(spark):
    values = [0.0] * 200 + np.random.default_rng(0).lognormal(0, 3, 1_800).tolist()
    rows = [("all", n % 7, value) for n, value in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, part int, value double")
    merged_df = quantiles.merge(quantiles.build_sketches(df, ["g", "part"]), ["g"])
    assert_rows(merged_df, quantiles.build_sketches(df, ["g"]).collect())
    estimated = quantiles.estimate_quantiles(
        merged_df, ["g"], low=0.05, middle=0.5, high=0.99
    ).first()
    exact = np.quantile(values, [0.05, 0.5, 0.99])
    assert estimated[2:] == pytest.approx(exact, rel=quantiles.RELATIVE_ERROR)


def test_filtering_agrees_with_quality_labels(spark, data_root):
    labels_df = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    assessed_df = assess_quality(
        read_table(spark, f"{data_root}/sf0.01", "documents")
    ).join(labels_df, "doc_id")
    assert (
        assessed_df.where("NOT base_failed")
        .selectExpr("avg(int(kept = (quality = 1)))")
        .first()[0]
        > 0.99
    )
