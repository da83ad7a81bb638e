"""Detect verbatim or paraphrased benchmark items in training documents using latent semantic retrieval.

A single latent space is fitted to the whole benchmark and all documents. Document passages are looked up in an index of
benchmark passages by cosine similarity. A passage that shares an n-gram with a benchmark passage is also a candidate,
so detecting verbatim copies never depends on cosine similarity.

Candidates are verified by their longest common subsequence with the benchmark passage, weighted by IDF so that shared
function words cannot cause a match. The overlap threshold is lower when the item's answer appears nearby, and a long
contiguous match is sufficient on its own. The benchmark is broadcast in bounded blocks, so no text is shuffled.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from affinity.llm import arrays
from affinity.llm.corpus import document_key, text_or_empty, exclude_documents
from affinity.llm.latent import PASSAGE_TERMS, fit_latent_space, term_hashes
from affinity.llm.passage_search import STRIDE, PassageIndex, Settings
from affinity.plans.limits import BROADCAST_BYTES
from affinity.plans.ordering import with_position
from affinity.plans.skew import skew_join
from affinity.plans.stored import Table, store
from affinity.plans.workspace import tidy

_PASSAGES_SCHEMA = "item_id bigint, terms array<bigint>, answer array<bigint>"


@tidy
def find_matches(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> Table:
    """Return one ``(key, item_id, is_leak, evidence)`` row per matching pair of document and benchmark item.

    The benchmark has ``item_id``, ``text`` and optionally ``answer``. ``key`` is the ``document_key``, and ``evidence``
    is a struct of the best match's ``overlap``, ``answer_found`` and ``cosine``. Case and punctuation are ignored. An
    item of over 64 terms is leaked if any of its passages is. An answer of over 32 terms, such as a worked solution,
    counts as a leak even without its question. An item of under 5 terms must match verbatim. It is a leak if its answer
    follows or the document contains nothing else, and otherwise only a mention.

    Null texts, empty texts and empty tables on either side produce no matches. Texts are never truncated. Duplicate
    rows produce one result. Other columns are ignored.
    """
    answer_expr = "string(answer)" if "answer" in benchmark.columns else "string(NULL)"
    items_df = benchmark.selectExpr(
        "bigint(item_id)",
        "coalesce(text, '') AS text",
        f"coalesce({answer_expr}, '') AS answer",
    )
    exploded_df = items_df.mapInArrow(
        partial(_explode_item_passages, settings), _PASSAGES_SCHEMA
    )
    passages = with_position(exploded_df.distinct(), exploded_df.columns)

    texts_df = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    template_df = texts_df.selectExpr(
        "key",
        "0L item_id",
        "true is_leak",
        "0D overlap",
        "true answer_found",
        "0D cosine",
    )
    scan_results = [
        _scan(texts_df, index, template_df.schema.toNullable())
        for index in _build_passage_indexes(docs, passages, settings)
    ]
    best_match = F.max(
        struct("is_leak", struct("overlap", "answer_found", "cosine").alias("evidence"))
    ).alias("best")
    matches_df = (
        reduce(DataFrame.union, scan_results, template_df.limit(0))
        .groupBy("key", "item_id")
        .agg(best_match)
    )
    return store(matches_df.select("key", "item_id", "best.*"))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> Table:
    """Return ``(key, item_id, evidence)`` for the ``find_matches`` rows flagged as leaks."""
    return (
        find_matches(docs, benchmark, settings)
        .where("is_leak")
        .select("key", "item_id", "evidence")
    )


@tidy
def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, sorted ``item_ids`` and the strongest evidence for each input row.

    ``mentioned_ids`` lists very short items that appear in the document but are not leaks. A clean document has empty
    ``item_ids``, an ``overlap`` and ``cosine`` of 0, and ``answer_found`` set to false. See ``find_matches``.
    """
    matches_by_doc = find_matches(docs, benchmark, settings).aggregate(
        "key",
        item_ids="sort_array(collect_list(item_id) FILTER (WHERE is_leak))",
        mentioned_ids="sort_array(collect_list(item_id) FILTER (WHERE NOT is_leak))",
        best="max(evidence) FILTER (WHERE is_leak)",
    )
    joined_df = skew_join(
        docs.select(document_key().alias("key")), matches_by_doc, ["key"], "left"
    )
    return joined_df.selectExpr(
        "key.doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(best.overlap, 0) AS overlap",
        "coalesce(best.cosine, 0) AS cosine",
        "coalesce(best.answer_found, false) AS answer_found",
        "coalesce(mentioned_ids, array()) AS mentioned_ids",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all input columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, settings).select("key"))


def _build_passage_indexes(
    docs: DataFrame, passages: Table, settings: Settings
) -> Iterator[PassageIndex]:
    """Yield one index per block of benchmark passages, all in the same latent space.

    A block is split in half if its term vectors would exceed the broadcast limit.
    """
    if not passages.rows:
        return
    latent_space = fit_latent_space(docs, passages, settings.rank)
    common_terms = latent_space.common_terms(settings.common_terms)
    max_terms = BROADCAST_BYTES.of(docs.sparkSession) // (4 * settings.rank)
    for offset in range(0, passages.rows, settings.block_passages):
        blocks = [
            passages.df.where(
                col("position").between(offset + 1, offset + settings.block_passages)
            ).toArrow()
        ]
        while blocks:
            block = blocks.pop()
            terms = np.unique(arrays.from_lists(block["terms"])[0].view(np.uint64))
            if len(terms) > max_terms and len(block) > 1:
                blocks += [block[: len(block) // 2], block[len(block) // 2 :]]
            else:
                yield PassageIndex(
                    block,
                    latent_space.fetch(np.append(terms, common_terms)),
                    common_terms,
                    settings,
                )


def _scan(texts_df: DataFrame, index: PassageIndex, schema: StructType) -> DataFrame:
    broadcast_index = texts_df.sparkSession.sparkContext.broadcast(index)
    matches_df = store(
        texts_df.mapInArrow(lambda batches: broadcast_index.value.scan(batches), schema)
    ).df
    broadcast_index.destroy()
    return matches_df


def _explode_item_passages(
    settings: Settings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode ``(item_id, text, answer)`` rows into one ``(item_id, terms, answer)`` row per passage."""
    for items in (
        batch[row_slice]
        for batch in batches
        for row_slice in arrays.slices(batch["text"])
    ):
        hashed_columns = map(term_hashes, items.columns[1:])
        texts, answers = (
            np.split(hashes.view(np.int64), bounds[1:-1])
            for hashes, bounds in hashed_columns
        )
        rows = [
            (item_index, *passage)
            for item_index, (text, answer) in enumerate(zip(texts, answers))
            for passage in _split_passages(text, answer, settings)
        ]
        if rows:
            item_indices, terms, answer_suffixes = map(list, zip(*rows))
            yield pa.record_batch(
                {
                    "item_id": items["item_id"].take(item_indices),
                    "terms": terms,
                    "answer": answer_suffixes,
                }
            )


def _split_passages(
    text: np.ndarray, answer: np.ndarray, settings: Settings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield an item's overlapping passages, each with the term sequence that the answer check looks for nearby.

    An answer longer than ``STRIDE`` terms is also split into its own passages, and the check uses only its suffix.
    """
    answer_suffix = (
        answer[-STRIDE:]
        if len(answer)
        else text[-min(settings.closing_terms, STRIDE) :]
    )
    sequences = [text]
    if 0 < len(text) < settings.min_item_terms and len(answer):
        sequences.append(np.concatenate((text, answer)))
    if len(answer) > STRIDE:
        sequences.append(answer)
    for terms in filter(len, sequences):
        for start in (
            *range(0, len(terms) - PASSAGE_TERMS, STRIDE),
            max(0, len(terms) - PASSAGE_TERMS),
        ):
            yield terms[start : start + PASSAGE_TERMS], answer_suffix
