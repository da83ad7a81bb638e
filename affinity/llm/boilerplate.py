"""Extract the main text of web pages by detecting content repeated across pages of the same host.

Menus, notices and footers repeat across a site's pages, while articles do not. The token streams of a host's pages are
concatenated, and a suffix array finds long n-grams shared by distinct pages. This gives a page count for each block,
which ``page_story`` uses to locate the article and remove its boilerplate.

A host too large for one suffix array is partitioned into slices, so a repeated n-gram may occur only once per slice.
Slices first compare short fingerprints of anchors, the minimum-hash subwindow of each n-gram (winnowing; Schleimer,
Wilkerson and Aiken, 2003). Equal n-grams have equal anchors, so only n-grams whose fingerprint also occurs in another
slice need a cross-slice count by full hash. Pages are parsed, compressed and shuffled once, and all three steps reuse
that shuffle.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import coalesce, lit, lower, nullif, regexp_extract, xxhash64

from affinity.functions.expressions import named
from affinity.llm import arrays, tallies
from affinity.llm.html_blocks import Block, parse_page
from affinity.llm.page_story import CountedBlock, MainContentRules
from affinity.llm.suffix_array import ngram_page_counts
from affinity.plans.limits import shuffle_partitions
from affinity.plans.skew import skew_join
from affinity.plans.stored import Table, store

_HOST_PATTERN = r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)"

# Target bytes of HTML per shuffle partition.
_TASK_BYTES = 256 * 2**20

# Number of candidate subwindows per n-gram. On average, 2.5 consecutive n-grams then share an anchor.
_ANCHOR_CHOICES = 4


@dataclass(frozen=True)
class Settings:
    """Boilerplate detection thresholds and the target slice size for each suffix array."""

    # N-gram length in tokens (words and block tags), and the fraction of a block that shared n-grams must cover.
    run_tokens: int = 8
    covered_share: float = 0.8
    story: MainContentRules = MainContentRules()
    # Target slice size. Does not affect the result.
    slice_pages: int = 1_000
    slice_bytes: int = 32 * 2**20

    def template_pages(self, host_pages: int) -> float:
        """Return the page count at which a block is treated as template content rather than a quotation.

        The threshold is half of a host's pages, or all of them for a small host.
        """
        return max(2, min(host_pages, 2 * self.story.notice_pages), host_pages / 2)


def extract_main_text(
    pages_df: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Map each ``(page_id, url, html)`` row to ``(page_id, url, text, n_blocks, n_repeated_blocks)``.

    ``text`` holds the retained blocks in page order, separated by blank lines. ``n_blocks`` counts all blocks, and
    ``n_repeated_blocks`` those covered by n-grams found on other pages. Outside the main content, a block is dropped if
    even one other page contains it. An article that appears on several pages is retained on each of them.

    Ties between equally weighted articles go to the first. If exactly half of the main content's words are repeated, it
    is treated as a duplicate article and they are retained. Null or empty HTML yields an empty string, and pages are
    never truncated. A page whose URL has no host is processed in isolation. Rows with the same host and HTML count as
    one page, and each receives its text. Empty input yields no rows, and other columns are ignored.
    """
    row_hash = xxhash64("page_id", "url", "html")
    host = coalesce(
        nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit("")),
        row_hash.cast("string"),
    )
    keyed_df = pages_df.select("page_id", "url", "html").withColumns(
        {"row": row_hash, "host": host, "page": xxhash64("html")}
    )
    page_aggs = named(
        copies="count(*)",
        bytes="coalesce(sum(octet_length(html)), 0)",
        first_row="min(row)",
    )
    page_stats = store(
        keyed_df.groupBy("host", "page").agg(*page_aggs),
        bytes="coalesce(sum(bytes), 0)",
    )
    large_hosts = _find_large_hosts(page_stats, settings)
    num_partitions = max(
        shuffle_partitions(pages_df.sparkSession),
        page_stats.stats["bytes"] // _TASK_BYTES,
    )

    def repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
        return rows.repartition(num_partitions, *keys).groupBy(*keys)

    def resolve_requests(requests_df: DataFrame) -> DataFrame:
        return repartition_and_group(requests_df, "host", "key_range").applyInArrow(
            tallies.answer, tallies.RESPONSES_SCHEMA
        )

    output_schema = keyed_df.selectExpr(
        "page_id", "url", "'' text", "0L n_blocks", "0L n_repeated_blocks"
    ).schema.toNullable()
    small_host_pages_df = _parse_pages(
        skew_join(keyed_df, large_hosts, ["host"], "left_anti").drop("row")
    )
    texts_df = repartition_and_group(small_host_pages_df, "host").applyInArrow(
        lambda rows: _Slice(rows, settings).texts_of_host(), output_schema
    )
    if not large_hosts.rows:
        return texts_df

    slices = repartition_and_group(
        _parse_pages(_assign_slices(keyed_df, page_stats, large_hosts, settings)),
        "host",
        "slice",
    )

    def apply_with_responses(
        responses_df: DataFrame,
        step: Callable[[_Slice, pa.Table], pa.Table],
        schema: object,
    ) -> DataFrame:
        cogrouped = slices.cogroup(repartition_and_group(responses_df, "host", "slice"))
        return cogrouped.applyInArrow(
            lambda rows, responses: step(_Slice(rows, settings), responses), schema
        )

    anchor_counts_df = resolve_requests(
        slices.applyInArrow(
            lambda rows: _Slice(rows, settings).ask_for_anchors(),
            tallies.REQUESTS_SCHEMA,
        )
    )
    ngram_counts_df = resolve_requests(
        apply_with_responses(
            anchor_counts_df, _Slice.ask_for_runs, tallies.REQUESTS_SCHEMA
        )
    )
    all_counts_df = anchor_counts_df.withColumn("of_runs", lit(False)).union(
        ngram_counts_df.withColumn("of_runs", lit(True))
    )
    return texts_df.union(
        apply_with_responses(all_counts_df, _Slice.texts_of_slice, output_schema)
    )


def _find_large_hosts(page_stats: Table, settings: Settings) -> Table:
    """Return hosts that need multiple ``slices``, with their ``host_pages``, key ``ranges`` and fingerprint ``bits``.

    There are at least four possible fingerprints per byte of HTML, so about one anchor in 150 is a false positive.
    """
    slices_by_bytes = f"sum(bytes) / {settings.slice_bytes}"
    slices_by_pages = f"sum(copies) / {settings.slice_pages}"
    host_aggs = named(
        slices=f"ceil(greatest({slices_by_bytes}, {slices_by_pages}))",
        host_pages="count(*)",
        ranges=f"ceil(greatest({slices_by_bytes}, {slices_by_pages} / 4))",
        bits="ceil(log2(sum(bytes) + 1)) + 2",
    )
    return store(page_stats.df.groupBy("host").agg(*host_aggs).where("slices > 1"))


def _assign_slices(
    keyed_df: DataFrame, page_stats: Table, large_hosts: Table, settings: Settings
) -> DataFrame:
    """Return the pages of large hosts, each assigned to a ``slice``.

    Duplicates of a page share a slice. If they exceed its page limit, they are spread across slices and only one is
    marked ``is_counted``.
    """
    skewed_pages = store(
        page_stats.df.where(f"copies > {settings.slice_pages}").select(
            "host", "page", "first_row"
        )
    )
    joined_df = skew_join(
        skew_join(keyed_df, large_hosts, ["host"]),
        skewed_pages,
        ["host", "page"],
        "left",
        keys_from=keyed_df,
    )
    return joined_df.selectExpr(
        "* EXCEPT (row, first_row, slices)",
        "pmod(nvl2(first_row, row, page), slices) AS slice",
        "nvl(row = first_row, true) AS is_counted",
    )


def _parse_pages(pages_df: DataFrame) -> DataFrame:
    """Replace ``html`` with its parsed ``blocks``, serialized as compressed columnar JSON."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in arrays.slices(batch["html"])
        ):
            block_columns = (
                list(zip(*parse_page(html or ""))) for html in rows["html"].to_pylist()
            )
            blocks = [
                compress(json.dumps(page, ensure_ascii=False, separators=",:").encode())
                for page in block_columns
            ]
            yield rows.drop_columns("html").append_column(
                "blocks", pa.array(blocks, pa.binary())
            )

    return pages_df.mapInArrow(
        parse_batches,
        pages_df.selectExpr("* EXCEPT (html)", "X'' AS blocks").schema.toNullable(),
    )


class _Slice:
    """The concatenated token streams of the distinct pages in a host or in one of its slices.

    Each block is tokenized as its tag, its words and an end marker.
    """

    def __init__(self, rows: pa.Table, settings: Settings):
        self._rows, self._settings = rows, settings
        _, first_indices, self._page_of_row = np.unique(
            rows["page"].to_numpy(), return_index=True, return_inverse=True
        )
        decompressed = map(
            zstandard.ZstdDecompressor().decompress,
            rows["blocks"].take(first_indices).to_pylist(),
        )
        self._pages = [json.loads(page) or [[], []] for page in decompressed]
        lines = [
            f"<{tag}> {text} </>"
            for texts, tags, *_ in self._pages
            for text, tag in zip(texts, tags)
        ]
        self._tokens = arrays.WordBatch.of(pa.array(lines, pa.large_string()))
        self._first_blocks = arrays.lengths_to_bounds(
            [len(texts) for texts, *_ in self._pages]
        )
        self._page_bounds = self._tokens.bounds[self._first_blocks]

    def texts_of_host(self) -> pa.Table:
        return self._texts(
            self._sharing(np.ones(len(self._pages), bool)), len(self._pages)
        )

    def ask_for_anchors(self) -> pa.Table:
        fingerprints = arrays.distinct(self._runs()[2])
        return tallies.build_requests(
            self._rows,
            fingerprints,
            np.ones(len(fingerprints)),
            self._of_host("ranges"),
        )

    def ask_for_runs(self, anchor_counts: pa.Table) -> pa.Table:
        starts, hashes, ngram_indices = self._met_runs(anchor_counts)
        page_indices = np.searchsorted(self._page_bounds, starts, "right") - 1
        num_pages = len(self._pages)
        occurrences = arrays.distinct(
            (ngram_indices * num_pages + page_indices)[
                self._counted_pages()[page_indices]
            ]
        )
        counts = np.bincount(occurrences // num_pages, minlength=len(hashes))
        return tallies.build_requests(
            self._rows, hashes, counts, self._of_host("ranges")
        )

    def texts_of_slice(self, responses: pa.Table) -> pa.Table:
        starts, _, ngram_indices = self._met_runs(
            responses.filter(pc.invert(responses["of_runs"]))
        )
        page_counts = self._sharing(self._counted_pages())
        page_counts[starts] += tallies.counts_from_other_slices(
            responses.filter(responses["of_runs"])
        )[ngram_indices]
        return self._texts(page_counts, self._of_host("host_pages"))

    def _of_host(self, column: str) -> int:
        return self._rows[column][0].as_py()

    def _counted_pages(self) -> np.ndarray:
        return np.bincount(self._page_of_row, self._rows["is_counted"].to_numpy()) > 0

    def _sharing(self, is_counted: np.ndarray) -> np.ndarray:
        _, token_ids = arrays.dictionary_encode(self._tokens.values)
        return ngram_page_counts(
            token_ids, self._page_bounds, self._settings.run_tokens, is_counted
        )

    def _runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offsets, hashes and anchor fingerprints of all n-grams that fit within a page."""
        ngram_size = self._settings.run_tokens
        hashes = self._tokens.hashes()
        starts = arrays.window_starts(self._page_bounds, ngram_size)
        num_subwindows = min(ngram_size, _ANCHOR_CHOICES)
        subwindow_hashes = arrays.window_hashes(hashes, ngram_size - num_subwindows + 1)
        # The high bytes of a minimum hash are biased toward zero, so swap in the low bytes.
        anchors = np.minimum.reduce(
            [subwindow_hashes[starts + offset] for offset in range(num_subwindows)]
        ).byteswap()
        unused_bits = np.uint64(64 - self._of_host("bits"))
        return (
            starts,
            arrays.window_hashes(hashes, ngram_size)[starts],
            anchors >> unused_bits << unused_bits,
        )

    def _met_runs(
        self, anchor_counts: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return start offsets, distinct hashes and inverse indices for n-grams that may occur in another slice."""
        starts, hashes, fingerprints = self._runs()
        is_new_anchor = arrays.run_start_mask(fingerprints)
        _, request_indices = np.unique(fingerprints[is_new_anchor], return_inverse=True)
        is_candidate = (tallies.counts_from_other_slices(anchor_counts) > 0)[
            request_indices
        ][np.cumsum(is_new_anchor) - 1]
        return starts[is_candidate], *np.unique(
            hashes[is_candidate], return_inverse=True
        )

    def _texts(self, page_counts: np.ndarray, host_pages: int) -> pa.Table:
        pages_per_block = _block_page_counts(
            page_counts, self._tokens.bounds, self._settings
        )
        columns = (
            np.diff(self._tokens.bounds) - 2,
            pages_per_block,
            pages_per_block >= self._settings.template_pages(host_pages),
        )
        block_stats = zip(*(column.tolist() for column in columns))
        texts = []
        for page in self._pages:
            counted_blocks = [
                CountedBlock(Block(*block), position, *next(block_stats))
                for position, block in enumerate(zip(*page))
            ]
            texts.append(
                "\n\n".join(
                    main_block.block.text
                    for main_block in self._settings.story.main_blocks(counted_blocks)
                )
            )
        output_columns = {
            "text": pa.array(texts, pa.string()).take(self._page_of_row),
            "n_blocks": np.diff(self._first_blocks)[self._page_of_row],
            "n_repeated_blocks": arrays.row_sums(
                pages_per_block > 1, self._first_blocks
            )[self._page_of_row],
        }
        return pa.table(
            {"page_id": self._rows["page_id"], "url": self._rows["url"]}
            | output_columns
        )


def _block_page_counts(
    page_counts: np.ndarray, bounds: np.ndarray, settings: Settings
) -> np.ndarray:
    """For each block, return the largest k such that n-grams on at least k pages cover ``covered_share`` of it."""
    max_page_counts = page_counts.copy()
    for offset in range(1, settings.run_tokens):
        np.maximum(
            max_page_counts[offset:],
            page_counts[:-offset],
            out=max_page_counts[offset:],
        )
    radix = page_counts.max(initial=0) + 1
    sorted_keys = np.sort(arrays.row_indices(bounds) * radix + max_page_counts)
    required_tokens = np.ceil(settings.covered_share * np.diff(bounds)).astype(int)
    return sorted_keys[bounds[1:] - required_tokens.clip(1, np.diff(bounds))] % radix
