"""Tests for MinHash, LSH banding and the Jaccard similarity operators."""

import pytest

from affinity.functions.hashing import AFFINE_MULTIPLIERS
from affinity.operators import similarity
from affinity.operators.minhash import Signatures, minhash
from affinity.operators.sets import build_sets
from affinity.plans import limits
from tests import naive
from tests.comparison import assert_rows, track_shuffle_rows, stage_figures

ROWS = naive.skewed_rows(seed=3)
ROWS += [
    (f"{id_} copy {n}", member)
    for id_, member in ROWS
    if id_ in ("i4", "i9")
    for n in range(3)
]
SETS = naive.group_into_sets(ROWS)
SIMILAR_PAIRS = [pair for pair in naive.pairwise_overlaps(ROWS) if pair[3] >= 0.5]


def affine_signature(id_):
    members = sorted({member for _, member in ROWS})
    return [
        min((a * members.index(member) + 3) % len(members) for member in SETS[id_])
        for a in AFFINE_MULTIPLIERS
    ]


def count_matching_bands(a, b, band_size):
    sig_a = affine_signature(a)
    sig_b = affine_signature(b)
    return sum(
        sig_a[i : i + band_size] == sig_b[i : i + band_size]
        for i in range(0, 102, band_size)
    )


@pytest.fixture
def sets(spark):
    return build_sets(spark.createDataFrame(ROWS, "a string, b string"), "a", "b")


def test_affine_signatures_and_candidates_match_reference(sets, any_scale):
    signatures = Signatures.of(sets, family="affine")
    assert_rows(signatures.table.df, [(id_, affine_signature(id_)) for id_ in SETS])
    pairs = [
        (a, b) for a in SETS for b in SETS if a < b and count_matching_bands(a, b, 6)
    ]
    candidates_df = signatures.candidates(rows=6)
    expected = [
        (a, b, count_matching_bands(a, b, 6), count_matching_bands(a, b, 1) / 102)
        for a, b in pairs
    ]
    assert_rows(
        candidates_df.select("id_1", "id_2", "shared_bands", "signature_agreement"),
        expected,
    )
    assert_rows(
        signatures.agreement(candidates_df.drop("signature_agreement")).select(
            *candidates_df.columns
        ),
        expected,
    )


def test_skewed_bucket_is_split_without_shuffling_pairs(spark, configure):
    configure(limits.SLICE_PAIRS.key, 200**2)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    signatures = Signatures.of(
        build_sets(spark.range(700).selectExpr("id", "0 AS member"), "id", "member"),
        num_hashes=4,
    )
    with track_shuffle_rows(spark) as shuffle_rows:
        totals = (
            signatures.candidates()
            .selectExpr("count(*)", "sum(id_2 - id_1)", "min(shared_bands)")
            .first()
        )
    assert totals == (700 * 699 // 2, 701 * 700 * 699 // 6, 2)
    assert max(shuffle_rows) == 700 * 4


def test_salted_signatures_estimate_jaccard(spark, sets):
    exact_df = spark.createDataFrame(
        naive.pairwise_overlaps(ROWS),
        "id_1 string, id_2 string, shared int, exact double",
    )
    mae = (
        Signatures.of(sets)
        .agreement(exact_df)
        .selectExpr("avg(abs(signature_agreement - exact))")
        .first()[0]
    )
    assert mae < 0.06


def test_lsh_finds_similar_pairs(sets, any_scale):
    assert_rows(similarity.lsh_similar_pairs(sets), SIMILAR_PAIRS)


def test_rejects_invalid_hash_family_and_band_size(sets):
    with pytest.raises(ValueError, match="family"):
        minhash(sets, family="other")
    with pytest.raises(ValueError, match="bands of 3"):
        Signatures.of(sets, num_hashes=4).bands(3)


def test_jaccard_handles_duplicate_pairs_and_unknown_ids(spark, sets, any_scale):
    a, b, shared, jaccard = SIMILAR_PAIRS[0]
    pairs_df = spark.createDataFrame(
        [(a, b), (a, b), (b, a), (a, "x"), ("x", "y")], "id_1 string, id_2 string"
    )
    expected = [
        (a, b, shared, jaccard),
        (a, b, shared, jaccard),
        (b, a, shared, jaccard),
    ]
    expected += [(a, "x", 0, 0.0), ("x", "y", 0, None)]
    assert_rows(
        similarity.jaccard(pairs_df, sets).select(
            "id_1", "id_2", "shared", "similarity"
        ),
        expected,
    )


def test_lookalike_groups(sets, any_scale):
    groups = naive.components(
        [pair[:2] for pair in naive.pairwise_overlaps(ROWS) if pair[3] >= 0.6]
    )
    expected = [
        (id_, group, list(groups.values()).count(group))
        for id_, group in groups.items()
    ]
    assert_rows(similarity.lookalike_groups(sets, 0.6), expected)


def test_duplicate_sets_are_grouped_without_pairwise_comparison(spark):
    duplicate_sets = build_sets(
        spark.range(100_000).selectExpr("id AS a", "explode(array(1, 2)) AS b"),
        "a",
        "b",
    )
    groups_df = (
        similarity.lookalike_groups(duplicate_sets)
        .groupBy("group_id", "group_size")
        .count()
    )
    assert_rows(groups_df, [(0, 100_000, 100_000)])


def test_banding_quality_counts_duplicate_sets(sets, any_scale):
    candidates = {
        (a, b) for a in SETS for b in SETS if a < b and count_matching_bands(a, b, 17)
    }
    hits = len(candidates & {pair[:2] for pair in SIMILAR_PAIRS})
    expected = (
        17,
        6,
        len(candidates),
        len(SIMILAR_PAIRS),
        hits,
        hits / len(candidates),
        hits / len(SIMILAR_PAIRS),
    )
    assert_rows(similarity.banding_quality(sets, [17], family="affine"), [expected])


def test_candidates_sharing_only_a_frequent_member_are_not_materialized(spark):
    df = spark.range(400).selectExpr(
        "id AS a", "explode(array(-1, id DIV 2, id DIV 2 + 200, id DIV 2 + 400)) AS b"
    )
    with stage_figures(spark, "outputRecords") as output_records:
        pairs = similarity.lsh_similar_pairs(build_sets(df, "a", "b")).collect()
    assert_rows(pairs, [(id_, id_ + 1, 4, 1.0) for id_ in range(0, 400, 2)])
    assert max(output_records) <= 400 * 51


def test_computing_signatures_shuffles_only_input_rows(spark):
    sets = build_sets(
        spark.range(30_000).selectExpr("id % 100 AS a", "id AS b"), "a", "b"
    )
    with track_shuffle_rows(spark) as shuffle_rows:
        Signatures.of(sets, num_hashes=4)
    assert sum(shuffle_rows) == sets.rows


def test_labelled_candidates_match_reference(sets, any_scale, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    signatures = Signatures.of(sets, family="affine")
    expected = [
        (a, b, matches)
        for a in SETS
        for b in SETS
        if a < b and (matches := count_matching_bands(a, b, 3))
    ]
    assert_rows(
        signatures.candidates(3, labels=signatures.numbered.select("id", "serial")),
        expected,
    )


def test_banding_quality_excludes_signature_column_from_buckets(sets, watch):
    calls = watch(type(sets.df), "mapInArrow")
    similarity.banding_quality(sets, [2], num_hashes=8)
    assert calls and all("signature" not in df.columns for df, *_ in calls)
