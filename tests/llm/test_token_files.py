"""Test that token files round-trip tokenizer output in order and support zero-copy reads."""

import shutil
from itertools import accumulate

import pyarrow as pa
import pytest

from affinity.llm.token_files import (
    TokenFile,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.comparison import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

ROWS = [*((n * 37 % 101, generate_text(n, n)) for n in range(101)), *EDGE_CASE_TEXTS]


@pytest.fixture
def path(spark, encoder, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    output_dir = str(tmp_path / "token files")
    docs_df = with_clashing_columns(documents(spark, ROWS))
    write_token_files(docs_df, encoder, output_dir, sequence_length=32, file_tokens=600)
    return output_dir


def test_documents_round_trip_in_order(spark, path, plain_ids):
    actual = read_token_files(spark, path).orderBy("start").collect()
    assert_rows(
        [(row.doc_id, row.ids) for row in actual],
        [(doc_id, plain_ids(text)) for doc_id, text in ROWS],
    )
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]


def test_sequences_are_fixed_length_zero_copy_views_with_masks(spark, path):
    manifest = read_manifest(spark, path).orderBy("first_sequence").collect()
    files = [TokenFile(f"{path}/data/{row.file}") for row in manifest]
    assert len(files) > 8
    assert [row.first_sequence for row in manifest] == [
        0,
        *accumulate(map(len, files[:-1])),
    ]

    allocated_bytes = pa.total_allocated_bytes()
    sequences = [file[index] for file in files for index in range(len(file))]
    assert pa.total_allocated_bytes() <= allocated_bytes
    assert {(len(ids), len(mask)) for ids, mask in sequences} == {(32, 32)}
    unpadded = [
        token for ids, mask in sequences for token in ids.filter(mask).to_pylist()
    ]
    assert unpadded == [
        token
        for row in read_token_files(spark, path).orderBy("start").collect()
        for token in row.ids
    ]


def test_manifest_is_source_of_truth(spark, path, encoder):
    first_path, second_path = (
        f"{path}/data/{row.file}"
        for row in read_manifest(spark, path).orderBy("tokens").tail(2)
    )
    shutil.copy(first_path, f"{path}/data/tokens-of-a-lost-attempt.arrow")
    assert read_token_files(spark, path).count() == len(ROWS)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ROWS), encoder, path)

    # Simulate corruption by overwriting one data file with another.
    shutil.copy(first_path, second_path)
    with pytest.raises(Exception, match="does not hold what the manifest lists"):
        read_token_files(spark, path).count()


def test_identical_rows_are_written_by_multiple_tasks(
    spark, encoder, plain_ids, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = spark.range(800, numPartitions=8).selectExpr(
        "bigint(NULL) AS doc_id", "'the same row' AS text"
    )
    write_token_files(docs_df, encoder, str(tmp_path))
    assert (
        max(row.documents for row in read_manifest(spark, str(tmp_path)).collect())
        <= 200
    )
    ids = plain_ids("the same row")
    assert_rows(
        read_token_files(spark, str(tmp_path)),
        [(None, n * len(ids), ids) for n in range(800)],
    )


def test_empty_input(spark, encoder, tmp_path):
    write_token_files(documents(spark, []), encoder, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0
