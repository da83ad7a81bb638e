"""Tests for best-two-fit packing against a naive implementation, and for packed sequences against tokenizer output."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from affinity.llm import packing
from affinity.llm.packing import (
    assemble_sequences,
    best_two_fit,
    pack_documents,
    plan_packing,
)
from affinity.plans.stored import store
from tests.comparison import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


def pack_naively(lengths, capacity, min_swap_length):
    unpacked, sequences = sorted(lengths, reverse=True), []
    while unpacked:
        sequence = []
        for length in list(unpacked):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                unpacked.remove(length)
        swap_capacity = capacity - sum(sequence[:-1])
        pairs = [
            (a, b)
            for a, b in combinations(unpacked, 2)
            if sequence[-1] < a + b <= swap_capacity and b >= min_swap_length
        ]
        if pairs and len(sequence) > 1:
            best_pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            unpacked = sorted(
                (Counter([*unpacked, sequence.pop()]) - Counter(best_pair)).elements(),
                reverse=True,
            )
            sequence += best_pair
        sequences.append(tuple(sorted(sequence, reverse=True)))
    return sequences


@given(st.lists(st.integers(1, 24), max_size=70), st.integers(1, 6))
@settings(deadline=None, max_examples=300)
def test_histogram_packing_matches_naive_packing(lengths, min_swap_length):
    plan = best_two_fit(Counter(lengths), 24, min_swap_length)
    assert [pattern for pattern, count in plan for _ in range(count)] == pack_naively(
        lengths, 24, min_swap_length
    )


def test_swap_uses_fewer_sequences_than_greedy_packing():
    # First-fit decreasing gives 5+4, 4+3+2 and 2. Swapping the first 4 for 3+2 leaves 4+4+2.
    assert plan_packing(Counter([5, 4, 4, 3, 2, 2]), 10) == [
        ((5, 3, 2), 1),
        ((4, 4, 2), 1),
    ]


def test_plan_size_is_bounded_regardless_of_piece_count():
    histogram = {
        length: random.Random(length).randrange(10**12 // length) + 1
        for length in range(1, 1025)
    }
    plan = plan_packing(histogram, 1024)
    assert len(plan) < 4 * 1024
    assert (
        sum(count for _, count in plan)
        < 1.001 * sum(length * n for length, n in histogram.items()) / 1024
    )


def test_every_token_is_packed_once(spark, encoder, plain_ids):
    rows = [
        *((n, generate_text(n, n % 40)) for n in range(150)),
        (150, "a" + " a" * 62),
        (151, "a" + " a" * 63),
        *EDGE_CASE_TEXTS,
    ]
    pieces = pack_documents(with_clashing_columns(documents(spark, rows)), encoder, 64)
    expected = []
    for doc_id, token_ids in ((doc_id, plain_ids(text)) for doc_id, text in rows):
        ends = range(len(token_ids) % 64 or 64, len(token_ids) + 1, 64)
        expected += [
            (doc_id, n, max(end - 64, 0), token_ids[max(end - 64, 0) : end])
            for n, end in enumerate(ends)
        ]
    packed_rows = pieces.collect()
    assert_rows(
        [(row.doc_id, row.piece, row.start, row.ids) for row in packed_rows], expected
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces).collect()
    }
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length] == row.ids
        for row in packed_rows
    )
    assert max(map(len, sequences.values())) <= 64
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= math.ceil(sum(row.length for row in packed_rows) / 64) + 3
    assert_rows(
        pack_documents(documents(spark, rows[::-1], 1), encoder, 64), packed_rows
    )


def test_heavily_duplicated_piece_does_not_skew_buckets(spark, monkeypatch):
    monkeypatch.setattr(packing, "_LANE_PIECES", 100)
    pieces = store(
        spark.range(6_000).selectExpr(
            "xxhash64(IF(id % 3 = 0, 0, id)) AS content", "id AS serial"
        )
    )
    bucket_sizes = [
        count
        for _, count in packing._assign_buckets(pieces)
        .groupBy("lane")
        .count()
        .collect()
    ]
    assert sum(bucket_sizes) == 6_000 and max(bucket_sizes) < 150


def test_packing_of_duplicates_is_independent_of_partitioning(
    spark, encoder, plain_ids, monkeypatch
):
    monkeypatch.setattr(packing, "_LANE_PIECES", 10)
    rows = [
        (n, generate_text(n, n % 9)) if n % 3 else (None, "the same row")
        for n in range(300)
    ]
    packed_rows = pack_documents(documents(spark, rows), encoder, 32).collect()
    token_positions = {
        (row.sequence_id, row.offset + pos)
        for row in packed_rows
        for pos in range(row.length)
    }
    assert len(token_positions) == sum(len(plain_ids(text)) for _, text in rows)
    assert all(
        pos < 32 and (sequence_id, max(pos - 1, 0)) in token_positions
        for sequence_id, pos in token_positions
    )
    assert_rows(
        pack_documents(documents(spark, rows[::-1], 1), encoder, 32), packed_rows
    )


def test_handles_empty_input_and_rejects_zero_capacity(spark, encoder):
    assert pack_documents(documents(spark, []), encoder, 8).count() == 0
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), encoder, 0)
