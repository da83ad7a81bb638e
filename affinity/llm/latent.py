"""Latent semantic analysis of passages: TF-IDF weights and a randomised SVD (Halko, Martinsson and Tropp, 2011).

The matrix has one row per passage and one column per term in the query passages, since no other term can contribute to
a match. Both the matrix and its factor stay distributed: passages are partitioned into panels (row blocks) and terms
into strips (column blocks). Each panel fetches the vectors for its terms, multiplies, and sends a partial product to
each strip. Only square matrices on the order of the rank are collected, so every term has its own weight and vector
regardless of vocabulary size.

Every corpus passage contributes a row. A single scan aggregates these rows into ``term_pairs`` tiles, which are then
used in place of panels. Corpus passages are partitioned into panels only if the vocabulary is too large to broadcast.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from affinity.functions.expressions import named
from affinity.llm import arrays, term_pairs
from affinity.llm.corpus import text_or_empty
from affinity.llm.key_sums import partial_counts
from affinity.plans.skew import task_count
from affinity.plans.stored import Table, store
from affinity.plans.workspace import discard, tidy

PASSAGE_TERMS = 64

_TERM_BYTES = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
_OVERSAMPLING = 10
_PASSES = 3
_ROWS_PER_BATCH = 512
_PANEL_PASSAGES = 4_000
_STRIP_TERMS = 4_000

# Target number of vector lookups per strip replica. Strips are replicated (one ``lane`` each) to spread higher loads.
_SERVED_TERMS = 32_000

# Eigenvalues below this fraction of the largest are treated as rounding noise.
_EPSILON = 1e-11

# Sentinel keys for counting documents and passages in the same aggregation as the terms.
_DOCUMENT_KEY, _PASSAGE_KEY = 0, 1

_STRIPS_SCHEMA = (
    "strip long, terms binary, documents binary, vectors binary, gram binary"
)
_PIECES_SCHEMA = (
    "panel long, strip long, terms binary, documents binary, vectors binary"
)


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return term hashes and each text's bounds. A term is a lowercased alphanumeric run or a single ideograph."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]|([\p{Han}\p{Hiragana}])", r" \1 "
    )
    words = arrays.WordBatch.of(cleaned, _TERM_BYTES)
    return words.hashes(), words.bounds


def lookup_term_ids(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Map hashes to 1-based indices into the sorted ``known`` hashes. ID 0 is used for unknown terms and padding."""
    if len(known) < len(hashes):
        return pc.index_in(hashes, pa.array(known)).fill_null(-1).to_numpy() + 1
    unique_hashes, indices = arrays.dictionary_encode(hashes)
    return (
        arrays.find_sorted_indices(unique_hashes.to_numpy(), known).astype(np.int32)[
            indices
        ]
        + 1
    )


def to_padded_matrix(
    values: np.ndarray, bounds: np.ndarray, width: int, pad_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text's values into rows of ``width``, padding the last. Return the matrix and per-text row bounds."""
    row_bounds = arrays.lengths_to_bounds(-(-np.diff(bounds) // width))
    matrix = np.full(row_bounds[-1] * width, pad_value, values.dtype)
    matrix[
        np.arange(len(values))
        + np.repeat(row_bounds[:-1] * width - bounds[:-1], np.diff(bounds))
    ] = values
    return matrix.reshape(-1, width), row_bounds


def sum_selected_rows(dense: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``dense`` selected by each row of ``indices``, equivalent to a sparse matrix product."""
    sums = np.zeros((len(indices), dense.shape[1]), dense.dtype)
    for start in range(0, len(indices), _ROWS_PER_BATCH):
        batch_slice = slice(start, start + _ROWS_PER_BATCH)
        for rows in indices[batch_slice].T:
            sums[batch_slice] += dense.take(rows, axis=0)
    return sums


@dataclass(frozen=True)
class TermVectors:
    """Sorted term ``hashes``, with ``idf`` weights and ``vectors`` indexed by term ID.

    Each vector is the contribution of one occurrence of the term to a passage embedding.
    """

    hashes: np.ndarray
    idf: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class LatentSpace:
    """Distributed latent semantic analysis model.

    ``frequencies`` holds ``(term, documents)`` rows, ``documents`` is the corpus document count, and ``strips`` holds
    the term vectors. Stored vectors must be multiplied by ``rotation`` before use.
    """

    frequencies: Table
    documents: int
    strips: DataFrame
    rotation: np.ndarray

    @property
    def strip_count(self) -> int:
        return _strip_count(self.frequencies)

    def common_terms(self, max_terms: int) -> np.ndarray:
        """Return terms with over ``1 / max_terms`` of the total document frequency. At most ``max_terms`` qualify."""
        common_df = self.frequencies.df.where(
            f"documents > {self.frequencies.stats['total']} / {max_terms}"
        )
        return np.sort(common_df.toArrow()["term"].to_numpy().view(np.uint64))

    def fetch(self, hashes: np.ndarray) -> TermVectors:
        """Collect the vectors for the given term hashes to the driver, skipping out-of-vocabulary terms."""
        requests_df = self.strips.sparkSession.createDataFrame(
            _split_terms_by_strip(0, np.unique(hashes), self.strip_count)
        )
        terms, documents, vectors = _unpack_vectors(
            _lookup_vectors(self, requests_df).toArrow(), self.rotation.shape[1]
        )
        idf = _idf(documents, self.documents)
        return TermVectors(terms, idf, idf[:, None] * np.pad(vectors, ((1, 0), (0, 0))))


@dataclass(frozen=True)
class _Panels:
    """Matrix rows, or their aggregated tiles, grouped into ``count`` panels, with the terms each panel requires."""

    groups: GroupedData
    count: int
    needs: Table
    multiply: Callable[[pa.Table, pa.Table], pa.Table]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        count: int,
        num_strips: int,
        get_terms: Callable,
        multiply: Callable,
    ) -> "_Panels":
        def build_term_requests(panel: pa.Table) -> pa.Table:
            return _split_terms_by_strip(
                panel["panel"][0].as_py(), arrays.distinct(get_terms(panel)), num_strips
            )

        groups = _repartition_and_group(rows, "panel", count)
        term_requests = store(
            groups.applyInArrow(build_term_requests, _PIECES_SCHEMA),
            terms="nvl(sum(length(terms)), 0) DIV 8",
        )
        return cls(groups, count, term_requests, multiply)

    def products(self, space: LatentSpace) -> DataFrame:
        """Compute each panel's partial product of ``A^T A`` and the term vectors, as ``_PIECES_SCHEMA`` rows."""
        multiply = self.multiply
        num_replicas = (
            self.needs.stats["terms"] // (space.strip_count * _SERVED_TERMS) + 1
        )
        cogrouped = self.groups.cogroup(
            _repartition_and_group(
                _lookup_vectors(space, self.needs.df, num_replicas), "panel", self.count
            )
        )
        return cogrouped.applyInArrow(
            lambda panel, pieces: multiply(panel, pieces), _PIECES_SCHEMA
        )


@tidy
def fit_latent_space(docs: DataFrame, wanted: Table, rank: int) -> LatentSpace:
    """Compute document frequencies over ``docs`` and factorise the TF-IDF matrix of the query and corpus passages.

    ``wanted`` holds the query passages, each an array of hashed ``terms``. Rows are L2-normalised, and the total corpus
    weight is capped at that of the query passages. Otherwise, the space would capture only frequent words and lose the
    terms that distinguish the queries.
    """
    frequencies = _document_frequencies(
        docs, store(wanted.df.selectExpr("explode(terms) AS term").distinct())
    )
    num_documents = frequencies.stats["documents"]
    num_strips = _strip_count(frequencies)
    width = rank + _OVERSAMPLING

    texts = docs.select(text_or_empty().alias("text"))
    weight = min(1.0, wanted.rows / max(1, frequencies.stats["passages"]))
    if frequencies.is_small:
        corpus_panels = _build_tile_panels(texts, weight, frequencies, width)
    else:
        corpus_panels = _build_passage_panels(
            store(texts.mapInArrow(_split_into_passages, "terms array<bigint>")),
            weight,
            frequencies,
            width,
        )
    query_panels = _build_passage_panels(wanted, 1.0, frequencies, width)

    by_strip = frequencies.df.selectExpr(
        "*", f"pmod(term, {num_strips}) AS strip"
    ).groupBy("strip")
    initial_strips_df = by_strip.applyInArrow(
        lambda terms: _random_strip(terms, width), _STRIPS_SCHEMA
    )
    space = LatentSpace(
        frequencies,
        num_documents,
        store(initial_strips_df).df,
        np.eye(width, dtype=np.float32),
    )
    for _ in range(_PASSES):
        product_df = store(
            _sum_partial_strips(
                query_panels.products(space).union(corpus_panels.products(space)),
                num_strips,
                width,
            )
        ).df
        gram_matrices = (
            np.frombuffer(row.gram).reshape(width, width)
            for row in product_df.select("gram").toLocalIterator()
        )
        eigenvalues, eigenvectors = np.linalg.eigh(sum(gram_matrices))
        # The product's singular values are the squares of the TF-IDF matrix's. The rotation makes it orthonormal.
        singular_values = np.sqrt(
            np.where(eigenvalues > _EPSILON * eigenvalues[-1], eigenvalues, np.inf)
        )
        discard(space.strips)
        space = LatentSpace(
            frequencies,
            num_documents,
            product_df,
            (eigenvectors / singular_values).astype(np.float32),
        )
    # A component unique to one passage has a singular value near 1. Scale widely shared components down to match.
    rotation = (space.rotation / np.sqrt(np.maximum(singular_values, 1)))[:, -rank:]
    return LatentSpace(
        frequencies, num_documents, space.strips, rotation.astype(np.float32)
    )


def _build_passage_panels(
    passages: Table, weight: float, frequencies: Table, width: int
) -> _Panels:
    def get_terms(panel: pa.Table) -> np.ndarray:
        return arrays.from_lists(panel["terms"])[0].view(np.uint64)

    num_panels = passages.rows // _PANEL_PASSAGES + 1
    panels_df = (
        passages.df.groupBy("terms")
        .count()
        .selectExpr("*", f"pmod(xxhash64(terms), {num_panels}) AS panel")
    )
    multiply = partial(
        _multiply_by_gram_matrix,
        weight=weight,
        all_documents=frequencies.stats["documents"],
        width=width,
    )
    return _Panels.of(
        passages.derive(panels_df).df,
        num_panels,
        _strip_count(frequencies),
        get_terms,
        multiply,
    )


def _build_tile_panels(
    texts: DataFrame, weight: float, frequencies: Table, width: int
) -> _Panels:
    sorted_frequencies = frequencies.df.toArrow().sort_by(
        [("documents", "descending"), ("term", "ascending")]
    )
    idf = _idf(
        sorted_frequencies["documents"].to_numpy(), frequencies.stats["documents"]
    )
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        (sorted_frequencies["term"].to_numpy().view(np.uint64), idf)
    )

    def compute_partial_stripes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return term_pairs.partial_stripes(
            _normalized_tfidf_rows(
                _split_into_passages(batches), *broadcast_vocab.value
            )
        )

    def get_terms(tile: pa.Table) -> np.ndarray:
        return broadcast_vocab.value[0][
            np.concatenate(term_pairs.tile_matrix(tile)[:2])
        ]

    def multiply(tile: pa.Table, pieces: pa.Table) -> pa.Table:
        (terms, _, vectors), (*term_indices, matrix) = _unpack_vectors(
            pieces, width
        ), term_pairs.tile_matrix(tile)
        rows, columns = (
            np.searchsorted(terms, broadcast_vocab.value[0][indices])
            for indices in term_indices
        )
        product = np.zeros_like(vectors)
        product[rows] += weight * (matrix @ vectors[columns])
        product[columns] += weight * (matrix.T @ vectors[rows])
        return _replace_vectors(pieces, terms, product)

    stripes_df = term_pairs.sum_stripes(
        texts.mapInArrow(compute_partial_stripes, term_pairs.STRIPES_SCHEMA)
    )
    tiles = store(
        stripes_df.withColumnRenamed("tile", "panel"), count="nvl(max(panel), 0) + 1"
    )
    return _Panels.of(
        tiles.df, tiles.stats["count"], _strip_count(frequencies), get_terms, multiply
    )


def _normalized_tfidf_rows(
    batches: Iterator[pa.RecordBatch], known: np.ndarray, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield L2-normalised TF-IDF entries as ``(row, column, value)`` arrays per batch. Columns index into ``known``."""
    order = np.argsort(known)
    sorted_hashes = known[order]
    original_ids = np.append(0, order + 1)
    for batch in batches:
        hashes, bounds = arrays.from_lists(batch["terms"])
        term_ids = original_ids[lookup_term_ids(hashes.view(np.uint64), sorted_hashes)]
        row, column, count = arrays.count_distinct_cells(
            arrays.row_indices(bounds), term_ids, len(idf)
        )
        tfidf = count * idf[column]
        yield row, column - 1, tfidf / np.sqrt(np.bincount(row, tfidf**2))[row]


def _strip_count(terms: Table) -> int:
    return terms.rows // _STRIP_TERMS + 1


def _repartition_and_group(rows: DataFrame, key: str, num_groups: int) -> GroupedData:
    """Repartition and group by ``key``. Parallelism follows the group count, as small groups can be compute-heavy."""
    return rows.repartition(
        task_count(rows.sparkSession, num_groups, 1, 4), key
    ).groupBy(key)


def _idf(documents: np.ndarray, all_documents: int) -> np.ndarray:
    """Compute smoothed inverse document frequencies, with a leading 0 for term ID 0."""
    return np.append(0, 1 + np.log((all_documents + 1) / (documents + 1))).astype(
        np.float32
    )


def _document_frequencies(docs: DataFrame, vocabulary: Table) -> Table:
    """Compute document frequencies as ``(term, documents)`` rows in a single scan.

    ``stats`` holds the ``total`` of the frequencies and the corpus counts of ``documents`` and ``passages``. If the
    vocabulary is small enough to broadcast, out-of-vocabulary terms are skipped during counting.
    """
    known = (
        np.sort(vocabulary.df.toArrow()["term"].to_numpy().view(np.uint64))
        if vocabulary.is_small
        else None
    )

    def iter_document_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in arrays.slices(batch["text"])
        ):
            hashes, bounds = term_hashes(texts)
            terms = arrays.distinct(hashes) if known is None else known
            _, term_ids, _ = arrays.count_distinct_cells(
                arrays.row_indices(bounds),
                lookup_term_ids(hashes, terms),
                len(terms) + 1,
            )
            sentinel_keys = np.repeat(
                [_DOCUMENT_KEY, _PASSAGE_KEY],
                [len(texts), -(-np.diff(bounds) // PASSAGE_TERMS).sum()],
            )
            yield np.append(terms[term_ids - 1].view(np.int64), sentinel_keys)

    texts = docs.select(text_or_empty().alias("text"))
    partial_counts_df = texts.mapInArrow(
        lambda batches: partial_counts(iter_document_terms(batches)),
        "key bigint, n bigint",
    )
    counts_df = (
        partial_counts_df.groupBy("key")
        .agg(*named(documents="sum(n)"))
        .withColumnRenamed("key", "term")
    )
    joined_df = counts_df.join(
        vocabulary.select("term", "true AS known").df, "term", "full"
    )
    frequencies_df = joined_df.fillna({"documents": 0, "known": False})
    table = store(
        frequencies_df.where(f"known OR term IN ({_DOCUMENT_KEY}, {_PASSAGE_KEY})"),
        total="sum(IF(known, documents, 0))",
        documents=f"sum(IF(term = {_DOCUMENT_KEY}, documents, 0))",
        passages=f"sum(IF(term = {_PASSAGE_KEY}, documents, 0))",
    )
    return Table(table.df.where("known").drop("known"), vocabulary.rows, table.stats)


def _split_into_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch["text"][rows]
        for batch in batches
        for rows in arrays.slices(batch["text"])
    ):
        hashes, bounds = term_hashes(texts)
        starts = to_padded_matrix(np.arange(len(hashes)), bounds, PASSAGE_TERMS, 0)[0][
            :, 0
        ]
        yield pa.record_batch(
            {
                "terms": arrays.to_lists(
                    hashes.view(np.int64), np.append(starts, len(hashes))
                )
            }
        )


def _split_terms_by_strip(panel: int, terms: np.ndarray, num_strips: int) -> pa.Table:
    """Group terms by strip into lookup requests: ``_PIECES_SCHEMA`` rows with empty ``documents`` and ``vectors``."""
    strip_ids = terms.view(np.int64) % num_strips
    unique_strips, sizes = np.unique(strip_ids, return_counts=True)
    packed_terms = arrays.to_binary(
        terms[np.argsort(strip_ids, kind="stable")], arrays.lengths_to_bounds(sizes)
    )
    empty_columns = dict.fromkeys(
        ("documents", "vectors"), pa.repeat(b"", len(unique_strips))
    )
    return pa.table(
        {
            "panel": np.full(len(unique_strips), panel),
            "strip": unique_strips,
            "terms": packed_terms,
        }
        | empty_columns
    )


def _pack_vectors(
    terms: np.ndarray, documents: np.ndarray, vectors: np.ndarray, bounds: np.ndarray
) -> dict[str, pa.Array]:
    return {
        "terms": arrays.to_binary(terms, bounds),
        "documents": arrays.to_binary(documents, bounds),
        "vectors": arrays.to_binary(vectors.ravel(), bounds * vectors.shape[1]),
    }


def _unpack_vectors(
    rows: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode strip or piece rows into term hashes, document frequencies and vectors, sorted by term hash."""
    terms, _ = arrays.from_binary(rows["terms"], np.uint64)
    order = np.argsort(terms, kind="stable")
    vectors = arrays.from_binary(rows["vectors"], np.float32)[0].reshape(-1, width)
    return (
        terms[order],
        arrays.from_binary(rows["documents"], np.int64)[0][order],
        vectors[order],
    )


def _random_strip(terms: pa.Table, width: int) -> pa.Table:
    terms, strip_id = terms.sort_by("term"), terms["strip"][0].as_py()
    vectors = np.random.default_rng(strip_id).standard_normal(
        (len(terms), width), np.float32
    )
    packed = _pack_vectors(
        terms["term"].to_numpy(),
        terms["documents"].to_numpy(),
        vectors,
        np.array([0, len(terms)]),
    )
    return pa.table({"strip": [strip_id]} | packed | {"gram": [b""]})


def _lookup_vectors(
    space: LatentSpace, requests_df: DataFrame, num_replicas: int = 1
) -> DataFrame:
    """Populate lookup requests with document frequencies and rotated vectors, dropping out-of-vocabulary terms."""
    rotation = space.rotation
    num_strips = space.strip_count

    def lookup_in_strip(pieces: pa.Table, strip: pa.Table) -> pa.Table:
        terms, documents, vectors = _unpack_vectors(strip, len(rotation))
        requested_terms, bounds = arrays.from_binary(pieces["terms"], np.uint64)
        indices = arrays.find_sorted_indices(requested_terms, terms)
        matched = indices[indices >= 0]
        bounds = arrays.lengths_to_bounds(indices >= 0)[bounds]
        packed = _pack_vectors(
            terms[matched], documents[matched], (vectors @ rotation)[matched], bounds
        )
        return pa.table({"panel": pieces["panel"], "strip": pieces["strip"]} | packed)

    def group_by_replica(rows: DataFrame, salt_expr: str) -> GroupedData:
        salted_df = rows.selectExpr("*", f"{salt_expr} AS lane").selectExpr(
            "*", f"strip * {num_replicas} + lane AS copy"
        )
        return _repartition_and_group(salted_df, "copy", num_strips * num_replicas)

    strip_replicas = group_by_replica(
        space.strips.drop("gram"), f"explode(sequence(0, {num_replicas - 1}))"
    )
    return (
        group_by_replica(requests_df, f"panel % {num_replicas}")
        .cogroup(strip_replicas)
        .applyInArrow(lookup_in_strip, _PIECES_SCHEMA)
    )


def _multiply_by_gram_matrix(
    panel: pa.Table, pieces: pa.Table, weight: float, all_documents: int, width: int
) -> pa.Table:
    """Multiply the vectors in ``pieces`` by ``A^T A``, where ``A`` is the TF-IDF matrix of the panel's passages."""
    terms, documents, vectors = _unpack_vectors(pieces, width)
    hashes, bounds = arrays.from_lists(panel["terms"])
    term_ids = lookup_term_ids(hashes.view(np.uint64), terms)
    idf = _idf(documents, all_documents)
    row, column, count = arrays.count_distinct_cells(
        arrays.row_indices(bounds), term_ids, len(idf)
    )
    tfidf = count * idf[column]
    weights = (
        weight
        * panel["count"].to_numpy()
        / np.maximum(np.bincount(row, tfidf**2, len(panel)), 1)
    )

    passages, _ = to_padded_matrix(term_ids, bounds, PASSAGE_TERMS, 0)
    projections = (
        sum_selected_rows(idf[:, None] * np.pad(vectors, ((1, 0), (0, 0))), passages)
        * weights[:, None]
    )
    product = np.empty((width, len(idf)), np.float32)
    for sums, values in zip(product, projections.T.copy()):
        sums[:] = np.bincount(column, tfidf * values[row], len(idf))
    return _replace_vectors(pieces, terms, product.T[1:])


def _replace_vectors(
    pieces: pa.Table, terms: np.ndarray, vectors: np.ndarray
) -> pa.Table:
    """Return ``pieces`` with its vectors replaced. ``vectors`` must be aligned with the sorted ``terms``."""
    piece_terms, bounds = arrays.from_binary(pieces["terms"], np.uint64)
    packed_vectors = arrays.to_binary(
        vectors[np.searchsorted(terms, piece_terms)].ravel(), bounds * vectors.shape[1]
    )
    return pieces.drop_columns("vectors").append_column("vectors", packed_vectors)


def _sum_partial_strips(
    partial_products_df: DataFrame, num_strips: int, width: int
) -> DataFrame:
    """Sum the panels' partial products by strip, streaming each batch into a running total."""

    def aggregate_strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = np.zeros(0, np.uint64)
        documents = np.zeros(0, np.int64)
        sums = np.zeros((0, width))
        for pieces in (
            batch[rows] for batch in batches for rows in arrays.slices(batch["vectors"])
        ):
            terms, documents, sums = map(
                np.concatenate,
                zip((terms, documents, sums), _unpack_vectors(pieces, width)),
            )
            order = np.argsort(terms, kind="stable")
            run_starts = np.flatnonzero(arrays.run_start_mask(terms[order]))
            terms = terms[order[run_starts]]
            documents = documents[order[run_starts]]
            sums = np.add.reduceat(sums[order], run_starts)
        vectors = sums.astype(np.float32)
        packed = _pack_vectors(terms, documents, vectors, np.array([0, len(terms)]))
        gram_matrix = (vectors.T.astype(float) @ vectors).tobytes()
        yield pa.record_batch(
            {"strip": pieces["strip"][:1]} | packed | {"gram": [gram_matrix]}
        )

    return _repartition_and_group(
        partial_products_df, "strip", num_strips
    ).applyInArrow(aggregate_strip, _STRIPS_SCHEMA)
