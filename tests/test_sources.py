"""Tests for line parsing, strict readers and versioned tables. All lines are synthetic, many deliberately corrupt."""

import pytest
from pyspark.sql.functions import expr

from affinity.sources import lines
from affinity.sources.reports import write_csv
from affinity.sources.tables import read_table, restore_delivery
from affinity.sources.versioned import AppendTable, KeyedTable
from tests.comparison import assert_rows

JSON_ID_FIELDS = '"user_id":"u","business_id":"b"'

JSON_STATUSES = {
    f"{{{JSON_ID_FIELDS}}}": "ok",
    f' {{ {JSON_ID_FIELDS}, "stars": null, "reply": {{"text": 1, "text": 2}} }} ': "ok",
    f'{{{JSON_ID_FIELDS},"stars":1e0,"useful":-1}}': "ok",
    '{"user_id":"","business_id":""}': "ok",
    "": "malformed",
    "null": "malformed",
    "7": "malformed",
    f"{{{JSON_ID_FIELDS}": "malformed",
    f"{{{JSON_ID_FIELDS},}}": "malformed",
    f"{{{JSON_ID_FIELDS}}} x": "malformed",
    f"{{{JSON_ID_FIELDS}}}]}}": "malformed",
    f"{{{JSON_ID_FIELDS}}}{{{JSON_ID_FIELDS}}}": "malformed",
    f"{{{JSON_ID_FIELDS}}},{{{JSON_ID_FIELDS}}}": "malformed",
    f"[{{{JSON_ID_FIELDS}}}]": "malformed",
    f'{{{JSON_ID_FIELDS},"stars":NaN}}': "malformed",
    f'{{{JSON_ID_FIELDS},"text":"\\q"}}': "malformed",
    "{'user_id':'u','business_id':'b'}": "malformed",
    f'{{{JSON_ID_FIELDS}}}],"x":[1': "malformed",
    f'{{{JSON_ID_FIELDS}}}],"closed":true}} junk': "malformed",
    f'{{{JSON_ID_FIELDS}}},{{"x":': "malformed",
    f'{{{JSON_ID_FIELDS},"text":{{"k":1,"k":2}}}} junk': "malformed",
    '{"user_id":{"k":1,"k":2},"business_id":"b"}': "missing_id",
    '{"text":{"k":1,"k":2},"user_id":7,"business_id":"b"}': "missing_id",
    f'{{{JSON_ID_FIELDS},"text":{{"k":1,"k":2}}}}': "bad_value",
    f'{{"stars":[{{"k":1,"k":2}}],{JSON_ID_FIELDS}}}': "bad_value",
    "{}": "missing_id",
    '{"user_id":7,"business_id":"b","stars":"five"}': "missing_id",
    '{"USER_ID":"u","business_id":"b"}': "missing_id",
    f'{{"reply":{{{JSON_ID_FIELDS}}}}}': "missing_id",
    f'{{{JSON_ID_FIELDS},"stars":"4"}}': "bad_value",
    f'{{{JSON_ID_FIELDS},"stars":true}}': "bad_value",
    f'{{{JSON_ID_FIELDS},"useful":2.0}}': "bad_value",
    f'{{{JSON_ID_FIELDS},"text":["a"]}}': "bad_value",
}

CSV_STATUSES = {
    "007,B,4": "ok",
    " u,b ,4.50,extra,more": "ok",
    "user_id,business_id,stars": "header",
    "user_id": "header",
    "": "missing_id",
    "u": "missing_id",
    "u,,4": "missing_id",
    ",b,junk": "missing_id",
    "u,b": "bad_stars",
    "u,b,4.": "bad_stars",
    "u,b, 4": "bad_stars",
    "u,b,NaN": "bad_stars",
    "u,b,4 ": "bad_stars",
}


def make_lines_df(spark, raw_lines):
    return spark.createDataFrame(
        [("file", line) for line in raw_lines], "file_name string, line string"
    )


def test_json_statuses(spark):
    parsed_df = lines.parse_json_lines(
        make_lines_df(spark, JSON_STATUSES), lines.REVIEW_SCHEMA
    )
    assert dict(parsed_df.select("line", "status").collect()) == JSON_STATUSES


def test_json_values_are_decoded_but_not_altered(spark):
    line = (
        '{"text":" a\\n\\u00e9\\ud83d\\ude00 ","useful":3,"stars":4,'
        + JSON_ID_FIELDS
        + ',"user_id":"007"}'
    )
    parsed_df = lines.parse_json_lines(
        make_lines_df(spark, [line]), lines.REVIEW_SCHEMA
    )
    assert_rows(lines.accepted(parsed_df), [("007", "b", 4.0, 3, " a\né😀 ")])


def test_csv_statuses_and_values(spark):
    parsed_df = lines.parse_csv_lines(
        make_lines_df(spark, CSV_STATUSES), lines.RATING_SCHEMA
    )
    assert dict(parsed_df.select("line", "status").collect()) == CSV_STATUSES
    assert_rows(lines.accepted(parsed_df), [("007", "B", 4.0), (" u", "b ", 4.5)])


def test_strict_readers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "user_id,business_id\nu,b\nuser_id,business_id\nv,b\n"
    )
    (tmp_path / "a.json").write_text('{"business_id":"b","state":"AZ"}\n')
    assert_rows(
        lines.read_csv(spark, f"{tmp_path}/*.csv", lines.VISIT_SCHEMA),
        [("u", "b"), ("v", "b")],
    )
    assert_rows(
        lines.read_json_lines(spark, f"{tmp_path}/a.json", lines.BUSINESS_SCHEMA),
        [("b", "AZ")],
    )
    with pytest.raises(lines.InvalidLineError, match="a.csv: bad_stars"):
        lines.read_csv(spark, f"{tmp_path}/a.csv", lines.RATING_SCHEMA)
    with pytest.raises(lines.InvalidLineError, match="a.json: missing_id"):
        lines.read_json_lines(spark, f"{tmp_path}/a.json", lines.REVIEW_SCHEMA)


@pytest.mark.parametrize(
    "rest", ['}],"x":[1', '}],"closed":true} junk', ',"text":{"k":1,"k":2}}']
)
def test_strict_reader_rejects_invalid_json_lines(spark, tmp_path, rest):
    (tmp_path / "a.json").write_text("{" + JSON_ID_FIELDS + rest)
    with pytest.raises(lines.InvalidLineError):
        lines.read_json_lines(spark, str(tmp_path), lines.REVIEW_SCHEMA)


def test_csv_round_trip(spark, tmp_path):
    rows = [('a"b', '"c"', 4.5), ("#d", "e\\f", 1e22), (" g ", "'h'", 1.25e-9)]
    df = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    write_csv(
        df.withColumn("stars", expr(lines.format_csv_number("stars"))),
        str(tmp_path),
        df.columns,
    )
    assert sorted(
        lines.read_csv(spark, f"{tmp_path}/result", lines.RATING_SCHEMA).collect()
    ) == sorted(rows)


def test_restore_delivery_preserves_file_names(spark, data_root):
    restored_df = lines.read_lines(
        spark, restore_delivery(spark, f"{data_root}/sf0.001", "rating_lines")
    )
    assert_rows(
        restored_df,
        read_table(spark, f"{data_root}/sf0.001", "rating_lines")
        .drop("line_id")
        .collect(),
    )


def test_uncommitted_batch_is_ignored_and_replay_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert_rows(table.read(), [])
    table.write(spark.range(2), 0)
    no_marker_writer = spark.range(7, 9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(f"{tmp_path}/batch=1")
    assert_rows(table.read(), [(0,), (1,)])
    for _ in range(2):
        table.write(spark.range(2, 3), 1)
    assert_rows(table.read(), [(0,), (1,), (2,)])


def test_append_table_reads_compacted_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(18):
        table.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert_rows(table.read(), [(n,) for n in range(18)])
    assert_rows(table.read(before=11), [(n,) for n in range(11)])
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        f"batch={n}" for n in (7, 15, 16, 17)
    }


def test_expiry_retains_batches_needed_for_replay(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint", ["id"], snapshot_every=2, expire=True
    )
    for batch_id in (0, 1, 2, 3, 4, 4):
        table.upsert(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows(table.read(), [(n,) for n in range(5)])
    assert {batch_dir.name for batch_dir in tmp_path.iterdir()} == {
        "batch=2",
        "batch=3",
        "batch=4",
    }


@pytest.mark.parametrize("kind", ["appended", "keyed"])
def test_expired_paths_lists_previous_writer_batches_once_obsolete(
    spark, tmp_path, kind
):
    def open_table():
        if kind == "appended":
            return AppendTable(spark, str(tmp_path), "id bigint", expire=True)
        return KeyedTable(
            spark, str(tmp_path), "id bigint", ["id"], snapshot_every=7, expire=True
        )

    old_writer = open_table()
    new_writer = open_table()
    expired_per_batch = []
    for batch_id in range(9):
        table = old_writer if batch_id < 3 else new_writer
        (table.write if kind == "appended" else table.upsert)(
            spark.range(batch_id, batch_id + 1), batch_id
        )
        expired_per_batch.append(new_writer.expired_paths())
    # Batch 7 compacts all earlier batches, but may itself be replayed until batch 8 is committed.
    assert expired_per_batch == [[]] * 8 + [[f"{tmp_path}/batch={n}" for n in range(3)]]
    assert {batch_dir.name for batch_dir in tmp_path.iterdir()} == {
        f"batch={n}" for n in (0, 1, 2, 7, 8)
    }
    assert {path.split("/")[-2] for path in new_writer.read().inputFiles()} == {
        "batch=7",
        "batch=8",
    }


def test_snapshots_preserve_upserts(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key bigint, value bigint", ["key"], snapshot_every=2
    )
    for batch_id in range(4):
        table.upsert(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id AS key", f"{batch_id}L AS value"
            ),
            batch_id,
        )
    assert_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)])
    assert_rows(table.read(before=2), [(0, 0), (1, 1), (2, 1)])
    assert not any(
        "batch=0" in path or "batch=1" in path for path in table.read().inputFiles()
    )
