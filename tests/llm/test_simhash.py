"""Test SimHash fingerprints, near-duplicate pairs and groups against brute-force implementations."""

import random
from itertools import combinations

import pytest
import xxhash

from affinity.llm import pigeonring
from affinity.llm.pigeonring import close_pairs
from affinity.llm.simhash import drop_near_duplicates, simhash_groups
from affinity.plans.stored import store
from tests import naive
from tests.comparison import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_text,
    with_clashing_columns,
    split_words,
)


def to_signed_int64(value):
    return value - 2**64 * (value >> 63)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << 63 - position
            for position, bits in enumerate(zip(*hashes))
            if 2 * bits.count("1") > len(hashes)
        )
    )


def groups(rows):
    """Yield the expected ``(doc_id, fingerprint, component_id, component_size)`` for each row."""
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    distinct_values = {value for _, value in fingerprints}
    labels = naive.components(
        [pair for pair in combinations(distinct_values, 2) if distance(*pair) <= 2],
        distinct_values,
    )
    for doc_id, value in fingerprints:
        members = [
            other_id
            for other_id, other_value in fingerprints
            if labels[other_value] == labels[value]
        ]
        yield doc_id, value, min(
            (member for member in members if member is not None), default=None
        ), len(members)


# Each text adds one word to the previous one, so near-duplicate pairs transitively connect distant fingerprints.
ROWS = [(100 - n, generate_text("drift", 600 + n)) for n in range(60)] + [
    (1, "One  TWO"),
    (2, "one\ntwo"),
    *EDGE_CASE_TEXTS,
]


@pytest.mark.parametrize(
    "max_distance, bucket_size",
    [(0, 128), (1, 20), (2, 128), (2, 25), (3, 60), (5, 1_000)],
)
def test_close_pairs_match_brute_force(spark, max_distance, bucket_size):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(600)
    )
    values = sorted(
        {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    )
    table = store(
        spark.createDataFrame([(value,) for value in values], "fingerprint bigint")
    )
    expected = [
        pair for pair in combinations(values, 2) if distance(*pair) <= max_distance
    ]
    assert_rows(close_pairs(table, max_distance, bucket_size).df, expected)


def test_chains_above_broadcast_limit_are_joined_without_broadcast(spark, tight, watch):
    values = [0, *(1 << bit for bit in range(40))]
    table = store(
        spark.createDataFrame([(value,) for value in values], "fingerprint bigint")
    )
    calls = watch(pigeonring, "_pairs_within")
    assert_rows(close_pairs(table, 2, 20).df, combinations(values, 2))
    assert len(calls) > 1 and not any(
        "broadcast" in str(call[1]._jdf.queryExecution().logical()) for call in calls
    )


def test_groups_match_brute_force(spark, any_scale):
    expected = list(groups(ROWS))
    assert any(
        a[2] == b[2] and distance(a[1], b[1]) > 2
        for a, b in combinations(expected[:60], 2)
    )
    assert_rows(simhash_groups(with_clashing_columns(documents(spark, ROWS))), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    representatives = {
        (value, doc_id): row
        for row, (doc_id, value, component_id, _) in zip(ROWS, groups(ROWS))
        if doc_id == component_id
    }
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, ROWS))
    )
    assert_rows(
        deduplicated_df,
        with_clashing_columns(
            documents(spark, list(representatives.values()))
        ).collect(),
    )


def test_empty_input(spark):
    assert (
        simhash_groups(documents(spark, [])).count()
        == drop_near_duplicates(documents(spark, [])).count()
        == 0
    )
