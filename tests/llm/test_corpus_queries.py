"""Tests of the built-in corpus queries and the pipeline on the sample tables, against Python and SQL references."""

import hashlib
import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from affinity.llm import queries, queries_sql
from affinity.llm.corpus import SCHEMAS, read_table
from affinity.llm.tokenizing import tokenizer_path
from tests.comparison import assert_rows
from tests.llm.samples import documents
from tests.llm.test_quality import expected_base_metrics
from tests.llm.test_scoring import expected_unigram_scores
from tests.llm.test_simhash import groups

QUERIES = (
    "secret_findings sequence_packing quality_verdicts shard_assignment passage_removal language_model_scores "
    "benchmark_contamination near_duplicate_groups token_file_contents page_texts language_predictions"
).split()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def leaking(data_dir, texts):
    items = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    normalized = [
        " ".join(re.findall(r"\w+", text.lower())) for text in (*items, *texts.values())
    ]
    return {
        doc_id
        for doc_id, text in zip(texts, normalized[len(items) :])
        if any(i in text for i in normalized[: len(items)])
    }


@pytest.fixture(scope="module")
def results(spark, data_dir):
    with ThreadPoolExecutor(5) as pool:
        return dict(
            zip(
                QUERIES,
                pool.map(
                    lambda name: getattr(queries, name)(spark, data_dir).collect(),
                    QUERIES,
                ),
            )
        )


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_sequence_packing(results, texts, plain_ids):
    chunks = results["sequence_packing"]
    ids = {doc_id: plain_ids(text) for doc_id, text in texts.items()}
    assert all(
        row.ids_crc32 == checksum(ids[row.doc_id][row.start :][: row.length])
        for row in chunks
    )
    assert sum(row.length for row in chunks) == sum(map(len, ids.values()))
    assert (
        len({row.sequence_id for row in chunks})
        < 1.01 * sum(row.length for row in chunks) / 1024
    )


def test_quality_verdicts(results, texts):
    expected = [
        (doc_id, *expected_base_metrics(text)) for doc_id, text in texts.items()
    ]
    assert_rows([row[:7] for row in results["quality_verdicts"]], expected)


def test_shard_assignment(results, texts):
    rows = results["shard_assignment"]
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_rows([row[:4] for row in rows], expected)
    shard_sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert shard_sizes / shard_sizes.mean() == pytest.approx([1] * 8, abs=0.05)


def test_passage_removal(results, data_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
    )
    assert_rows(
        results["passage_removal"],
        connection.execute(queries_sql.PASSAGE_REMOVAL).fetchall(),
    )


def test_language_model_scores(results, texts):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    expected = expected_unigram_scores(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], texts.items()
    )
    expected = [(doc_id, held_out[doc_id], *rest) for doc_id, *rest in expected]
    assert_rows([row[:6] for row in results["language_model_scores"]], expected)


def test_benchmark_contamination(results, texts, leaking):
    assert_rows(
        [row[:2] for row in results["benchmark_contamination"]],
        [(n, n in leaking) for n in texts],
    )


def test_near_duplicate_groups(results, texts):
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", *rest)
        for doc_id, fingerprint, *rest in groups(texts.items())
    ]
    assert_rows(results["near_duplicate_groups"], expected)


def test_token_file_contents(results, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    ids = [
        [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1]
        for doc_id in sorted(texts)
    ]
    offsets = accumulate(map(len, ids), initial=0)
    assert_rows(
        results["token_file_contents"],
        zip(sorted(texts), offsets, map(len, ids), map(checksum, ids)),
    )


def test_page_texts(results, data_dir):
    def build_expected_row(page):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    assert_rows(
        [row[:4] for row in results["page_texts"]], map(build_expected_row, pages)
    )


def test_language_predictions(results, data_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    rows = results["language_predictions"]
    assert_rows(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in labels],
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


@pytest.mark.parametrize("query", [queries.secret_findings, queries.shard_assignment])
def test_query_plan_has_no_python_udfs(spark, data_root, query):
    plan = (
        query(spark, f"{data_root}/sf0.001")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Pandas|Arrow", plan)


def test_pipeline_handles_empty_tables(spark, data_dir, tmp_path):
    for name in SCHEMAS:
        pq.write_table(
            pq.read_table(f"{data_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
