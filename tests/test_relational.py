"""Tests for relational operators and dictionary encoding of IDs."""

from affinity.operators import relational
from affinity.operators.dictionary import (
    Dictionaries,
    decode_ids,
    encode_ids,
    id_dictionary,
)
from affinity.plans.stored import store
from tests.comparison import assert_rows

VISITS = [
    tuple(visit.split(":"))
    for visit in "b:x b:x b:y a:x a:z C:y C:b 0x10:x 0x2:x".split()
]


def visits(spark):
    return spark.createDataFrame(VISITS, "user_id string, business_id string")


def test_conform_to_schema_selects_reorders_and_casts_columns(spark):
    df = relational.conform_to_schema(
        spark.sql("SELECT '4' AS stars, 7 AS user_id, 0 AS extra"),
        "user_id string, stars double",
    )
    assert_rows(df, [("7", 4.0)])


def test_filter_groups_counts_duplicate_rows(spark, any_scale):
    filtered = relational.filter_groups(visits(spark), ["user_id"], 3)
    assert_rows(filtered, [("b", "x", 3), ("b", "x", 3), ("b", "y", 3)])


def test_lookup_uses_default_for_unmatched_and_null_keys(spark):
    keys = spark.sql("SELECT explode(array('a', 'z', NULL)) AS key")
    lookup_table = store(spark.sql("SELECT 'a' AS key, 1.5D AS value"))
    actual = relational.lookup_or_default(keys, lookup_table, ["key"], {"value": 3.0})
    assert_rows(actual, [("a", 1.5), ("z", 3.0), (None, 3.0)])


def test_top_by_count_breaks_ties_by_lowest_id(spark):
    top = relational.top_by_count(visits(spark), "user_id", 4)
    assert_rows(top, [("b", 3, 1), ("C", 2, 2), ("a", 2, 3), ("0x10", 1, 4)])


def test_integer_id_encoding_round_trips(spark):
    df = spark.sql("SELECT explode(array(30, -2, 30, 7)) AS key")
    dictionary = id_dictionary(df, "key")
    assert_rows(dictionary.df, [(-2, 0), (7, 1), (30, 2)])
    assert_rows(
        decode_ids(encode_ids(df, dictionary, "key", "n"), dictionary, "n", "key"),
        df.collect(),
    )


def test_user_and_business_ids_are_zero_indexed_and_round_trip(
    spark, any_scale, tmp_path
):
    dictionaries = Dictionaries.of(visits(spark))
    expected = [
        ("user", id_, idx) for idx, id_ in enumerate(["0x10", "0x2", "C", "a", "b"])
    ]
    expected += [("business", id_, idx) for idx, id_ in enumerate("bxyz")]
    assert_rows(dictionaries.entries().drop("row_count"), expected)
    dictionaries.save(str(tmp_path))
    decoded = Dictionaries.load(spark, str(tmp_path)).decode(
        dictionaries.encode(visits(spark))
    )
    assert_rows(decoded.select("user_id", "business_id"), VISITS)
