"""Test substring deduplication by prefix doubling against a brute-force index of all word windows."""

import random

import pytest

from affinity.llm import substrings
from affinity.llm.substrings import (
    DIRECT_RANGES,
    remove_repeated_passages,
    repeated_lengths,
)
from tests.comparison import assert_rows, track_shuffle_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)


def deduplicate_brute_force(rows, window_size):
    docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, words in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(words) - window_size + 1):
            first_seen.setdefault(tuple(words[start : start + window_size]), sort_key)
    for doc_id, sort_key, words in docs:
        starts = (
            s
            for s in range(len(words) - window_size + 1)
            if first_seen[tuple(words[s : s + window_size])] < sort_key
        )
        removed_indices = {
            start + offset for start in starts for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed_indices), [
            word for index, word in enumerate(words) if index not in removed_indices
        ]


def summary(result_df):
    return [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result_df.collect()
    ]


@pytest.mark.parametrize(
    "window, first_length, block_bytes",
    [(13, 4, 2**22), (13, 1, 999), (8, 2, 500), (3, 4, 900)],
)
@pytest.mark.parametrize(
    "direct_ranges", [DIRECT_RANGES.default, 1], ids=["direct", "through relays"]
)
def test_deduplication_matches_brute_force(
    spark, configure, window, first_length, block_bytes, direct_ranges
):
    configure(DIRECT_RANGES.key, direct_ranges)
    # A two-word vocabulary produces many windows that repeat at one length but not at the next.
    rng = random.Random(window)
    rows = [
        (rng.randrange(60), " ".join(rng.choices("ab", k=rng.randrange(50))))
        for _ in range(80)
    ]
    rows += [
        *EDGE_CASE_TEXTS,
        (1_000, generate_text("no id", 70)),
        (1_001, f"start {generate_text('long', 200)} end"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    assert_rows(
        summary(remove_repeated_passages(docs_df, window, first_length, block_bytes)),
        deduplicate_brute_force(rows, window),
    )


def test_relays_reduce_shuffle_rows_with_many_ranges(spark, configure, monkeypatch):
    monkeypatch.setattr(substrings, "_RANGE_BYTES", 4_000)
    rows = [
        (
            n,
            f"{generate_text(n, 300)} {generate_text(n % 100, 20)} {generate_text('everywhere', 20)}",
        )
        for n in range(400)
    ]
    shuffle_rows = []
    for direct_ranges in (DIRECT_RANGES.default, 16):
        configure(DIRECT_RANGES.key, direct_ranges)
        with track_shuffle_rows(spark) as counts:
            actual = summary(
                remove_repeated_passages(documents(spark, rows), block_bytes=3_000)
            )
        assert_rows(actual, deduplicate_brute_force(rows, 13))
        shuffle_rows.append(sum(counts))
    assert shuffle_rows[1] < shuffle_rows[0] / 2


def test_preserves_whitespace_and_reports_removed_spans(spark):
    rows = [(2, " x\n\na  b\tc\ny a b c"), (1, "a b c"), (3, "a b c \n"), (4, "A b c")]
    assert_rows(
        remove_repeated_passages(documents(spark, rows, 1), 3, 2).select(
            "doc_id", "text", "removed"
        ),
        [
            (1, "a b c", []),
            (2, " x\n\ny ", [(1, 4), (5, 8)]),
            (3, "", [(0, 3)]),
            (4, "A b c", []),
        ],
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(n, generate_text(n, 30)) for n in range(5)]],
    ids=["no rows", "no survivors"],
)
def test_input_without_duplicates(spark, rows):
    assert_rows(
        summary(remove_repeated_passages(documents(spark, rows))),
        deduplicate_brute_force(rows, 13),
    )


def test_doubling_stops_when_no_candidates_remain(spark):
    rows = [
        (n, f"{generate_text(n, 40)} before{n} {generate_text('shared', 31)} after{n}")
        for n in range(3)
    ]
    assert repeated_lengths(documents(spark, rows), block_bytes=300) == [4, 8, 16]


def test_avoids_shuffling_text_and_cleans_up_catalog(spark):
    result_df = remove_repeated_passages(
        documents(spark, [(n, generate_text(0, 40)) for n in range(9)]), block_bytes=300
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("affinity")
    ]
