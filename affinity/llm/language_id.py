"""Language identification with bit-sliced Bloom filters of byte n-grams (Bloom, 1970; Jacob and Gokhale, 2007).

Each language has a Bloom filter of its characteristic n-grams. The filters share the same hash functions and store one
bit per language in every slot, so the bitwise AND of an n-gram's slots is a mask of all matching languages. Matches are
counted per text and language. Fuller filters produce more false positives, so each count is corrected for its filter's
false-positive rate before the top language is selected.

In a large corpus, quotations and mislabelled texts cause nearly every n-gram to appear in every language. N-grams are
therefore assigned to a language by their relative frequency across all its training texts, rather than by presence.

Long texts are processed in chunks, eight languages at a time. Apart from a few copies of the text itself, task memory
is therefore independent of both text length and the number of languages.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, desc

from affinity.functions.expressions import named
from affinity.llm import arrays
from affinity.llm.corpus import pack_row_struct
from affinity.llm.key_sums import partial_counts
from affinity.plans.stored import store
from affinity.plans.workspace import tidy

UNDETERMINED = "und"

# N-grams are packed into little-endian integers. During counting, the bits above this width hold the language ID.
_GRAM_BITS = 48

_SPACE = ord(" ")
_LETTER_OR_SPACE = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else _SPACE for byte in range(256)
)

_WINDOWS_AT_ONCE = 2**20

# Maximum number of scores (texts x languages) a task holds in memory at once.
_SHARES_PER_BATCH = 2**20

# Lookup table that expands each mask bit to a byte, so one addition updates the counts of eight languages.
_BITS_AS_BYTES = np.unpackbits(np.arange(256, dtype=np.uint8), bitorder="little").view(
    "<u8"
)

# The multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Settings:
    """Configuration for n-gram selection and Bloom filter sizing."""

    # N-gram lengths in UTF-8 bytes, at most 6. N-grams are extracted from lowercased, space-padded words.
    gram_bytes: tuple[int, ...] = (2, 3, 4, 5)
    # An n-gram is assigned to a language if its relative frequency there is at least min_rate, and at least min_share
    # times its highest relative frequency in any language.
    min_rate: float = 2e-6
    min_share: float = 0.25
    # Hashes per n-gram and slots per language. With many languages, slots are reduced to fit max_filter_bytes.
    probes: int = 3
    slots: int = 2**22
    max_filter_bytes: int = 32 * 2**20
    # Training rejects input with more distinct labels than this as a likely mistake.
    max_languages: int = 4_096

    def __post_init__(self):
        if (
            not 0 < min(self.gram_bytes) <= max(self.gram_bytes) <= _GRAM_BITS // 8
            or self.max_languages > 2**15
        ):
            raise ValueError(
                "An n-gram has 1 to 6 bytes, and there can be 32,768 languages at most"
            )

    def shape(self, num_languages: int) -> tuple[int, int]:
        """The bytes in a slot for this many languages, and the number of slots."""
        bytes_per_slot = max(1, -(-num_languages // 8))
        return bytes_per_slot, max(
            1, min(self.slots, self.max_filter_bytes // bytes_per_slot)
        )


@dataclass(frozen=True)
class LanguageFilter:
    """Language classifier with a Bloom filter and a false-positive rate for each language.

    ``languages`` is sorted by descending training document count. Language ``n`` uses bit ``n % 8`` of every slot in
    row ``n // 8`` of ``masks``.
    """

    settings: Settings
    languages: tuple[str, ...]
    masks: np.ndarray
    false_positives: np.ndarray

    @classmethod
    def of(
        cls, settings: Settings, languages: Sequence[str], filters: Sequence[bytes]
    ) -> LanguageFilter:
        """Build a bit-sliced filter from per-language Bloom filters packed eight slots per byte."""
        bytes_per_slot, slots = settings.shape(len(languages))
        masks = np.zeros((bytes_per_slot, slots), np.uint8)
        fill_ratios = np.zeros(len(languages))
        for lang_id, packed in enumerate(filters):
            bits = np.unpackbits(
                np.frombuffer(packed, np.uint8), count=slots, bitorder="little"
            )
            masks[lang_id // 8] |= bits << lang_id % 8
            fill_ratios[lang_id] = bits.mean()
        return cls(settings, tuple(languages), masks, fill_ratios**settings.probes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageFilter:
        """Load a model written by ``save``, so it can be applied to other corpora without retraining."""
        row = spark.read.parquet(path).first()
        settings = json.loads(row.settings)
        return cls.of(
            Settings(**settings | {"gram_bytes": tuple(settings["gram_bytes"])}),
            *row[1:],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the settings, languages and filters as a single Parquet row to a new directory."""
        bitsets = (
            self.masks[lang_id // 8] >> lang_id % 8 & 1
            for lang_id in range(len(self.languages))
        )
        filters = [
            np.packbits(bitset, bitorder="little").tobytes() for bitset in bitsets
        ]
        schema = "settings string, languages array<string>, filters array<binary>"
        row = (json.dumps(asdict(self.settings)), self.languages, filters)
        spark.createDataFrame([row], schema).write.parquet(path)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, lang_pred, score, margin)`` for each input row, based only on its full ``text``.

        ``score`` is the fraction of the text's n-grams that match the language (0 to 1), corrected for false positives.
        ``margin`` is the difference from the second-best score. Ties are broken by most training documents, then by
        language name. Null texts and texts without letters get ``und`` with a score and margin of 0, as do all texts if
        the model has no languages. Duplicate rows get the same prediction, empty input returns no rows, and other
        columns are ignored.
        """
        prediction = self.identify(docs.sparkSession, "text").alias("found")
        return docs.select("doc_id", prediction).select("doc_id", "found.*")

    def keep(
        self, docs: DataFrame, languages: Sequence[str], min_score: float = 0.0
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` with at least ``min_score``, preserving all columns."""
        scored_df = pack_row_struct(
            docs, found=self.identify(docs.sparkSession, "text")
        )
        is_match = col("found.lang_pred").isin(*languages) & (
            col("found.score") >= min_score
        )
        return scored_df.where(is_match).select("row.*")

    def evaluate(self, docs: DataFrame) -> DataFrame:
        """Compute ``(lang, labelled, predicted, precision, recall)`` over the rows with a non-null ``lang``.

        Precision and recall are null when their denominator is zero.
        """
        scored_df = docs.dropna(subset="lang").select(
            "lang", self.identify(docs.sparkSession, "text").alias("found")
        )
        confusion_df = scored_df.groupBy(
            *named(label="string(lang)", guess="found.lang_pred")
        ).count()
        unpivoted_df = confusion_df.selectExpr(
            "*",
            "stack(2, label, count, 0L, guess, 0L, count) AS (lang, labelled, predicted)",
        )
        true_positives = "sum(IF(label = guess, labelled, 0))"
        metrics = named(
            precision=f"try_divide({true_positives}, sum(predicted))",
            recall=f"try_divide({true_positives}, sum(labelled))",
        )
        return unpivoted_df.groupBy("lang").agg(
            *named(labelled="sum(labelled)", predicted="sum(predicted)"), *metrics
        )

    def identify(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the ``predict`` result for a text column as a struct, for use in a filter or a projection."""
        broadcast_masks = spark.sparkContext.broadcast(self.masks)
        model_without_masks = replace(self, masks=None)
        result_schema = "lang_pred string, score double, margin double"
        slice_bytes = min(
            arrays.SLICE_BYTES,
            arrays.ROW_BYTES * _SHARES_PER_BATCH // max(1, len(self.languages)),
        )

        def predict_batch(texts: pa.Array) -> pa.Array:
            return replace(model_without_masks, masks=broadcast_masks.value)._decide(
                texts
            )

        return arrays.make_text_udf(predict_batch, result_schema, slice_bytes)(text)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that match each language, corrected for false positives."""
        data, bounds = _normalize_texts(texts)
        popcounts = np.zeros((len(texts), 8 * len(self.masks)))
        for rows, windows, lengths in _iter_byte_windows(
            data, bounds, max(self.settings.gram_bytes)
        ):
            popcounts[rows] += self._popcounts(windows, lengths)
        ngram_counts = sum(
            np.maximum(np.diff(bounds) - length + 1, 0)
            for length in self.settings.gram_bytes
        )
        match_rates = (
            popcounts[:, : len(self.languages)] / np.maximum(ngram_counts, 1)[:, None]
        )
        return np.clip(
            (match_rates - self.false_positives)
            / np.maximum(1 - self.false_positives, 1e-9),
            0,
            1,
        )

    def _popcounts(self, windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count n-gram matches per language bit for consecutive runs of windows with the given ``lengths``."""
        # Each window encodes its prefix n-grams. Deduplicate the windows so each is looked up only once.
        unique_windows, indices = arrays.dictionary_encode(windows)
        unique_windows, indices, gram_bytes = (
            unique_windows.to_numpy(),
            indices.astype(np.intp),
            self.settings.gram_bytes,
        )
        probe_slots = [
            _slots(
                unique_windows & (256**n - 1), self.masks.shape[1], self.settings.probes
            )
            for n in gram_bytes
        ]
        is_complete = [unique_windows >= 256 ** (n - 1) for n in gram_bytes]

        # Sum matches in 8-bit counters over segments short enough to avoid overflow, then sum the segments as int32.
        starts = arrays.lengths_to_bounds(lengths)[:-1]
        segment_starts = arrays.distinct(
            np.append(starts, np.arange(0, len(windows), 255 // len(gram_bytes)))
        )
        first_segments = np.searchsorted(segment_starts, starts)
        counts = []
        for row in self.masks:
            masks = (
                reduce(np.bitwise_and, map(row.take, slots)) * complete
                for slots, complete in zip(probe_slots, is_complete)
            )
            packed_counts = np.add.reduceat(
                sum(map(_BITS_AS_BYTES.take, masks)).take(indices), segment_starts
            )
            counts.append(
                np.add.reduceat(
                    packed_counts.view(np.uint8).reshape(-1, 8),
                    first_segments,
                    dtype=np.int32,
                )
            )
        return np.hstack(counts)

    def _decide(self, texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        scores = np.pad(
            self.shares(texts) * has_letter[:, None], ((0, 0), (0, 2))
        ).round(9)
        predicted_ids = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        second_best, best = np.sort(scores, axis=1)[:, -2:].T
        labels = pa.array([*self.languages, UNDETERMINED])
        return arrays.to_struct(
            lang_pred=labels.take(predicted_ids), score=best, margin=best - second_best
        )


@tidy
def train_language_filter(
    docs: DataFrame, settings: Settings = Settings()
) -> LanguageFilter:
    """Train a language filter on the full ``text`` of every row with a non-null ``lang``, without sampling.

    Other columns are ignored. Null and empty texts contribute no n-grams, and rows are not deduplicated.
    """
    labelled = docs.selectExpr("string(lang)", "text").dropna()
    doc_counts_df = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = tuple(
        row.lang for row in doc_counts_df.take(settings.max_languages + 1)
    )
    if len(languages) > settings.max_languages:
        raise ValueError(
            f"The column lang has more than {settings.max_languages} distinct values"
        )

    _, slots = settings.shape(len(languages))
    ngrams_df = _select_language_ngrams(labelled, languages, settings)
    bits_df = ngrams_df.mapInArrow(
        lambda batches: _encode_filter_bits(batches, slots, settings.probes),
        "word long, bits long",
    )
    # The collected result is bounded: at most one row per 64-bit word of the filters.
    word_indices, bits = (
        column.to_numpy()
        for column in bits_df.groupBy("word").agg(bit_or("bits")).toArrow()
    )
    filters = np.zeros((len(languages), _bitset_word_count(slots)), "<i8")
    filters.flat[word_indices] = bits
    return LanguageFilter.of(
        settings, languages, [bitset.tobytes() for bitset in filters]
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of the lowercased, space-padded words and each text's bounds. Every text has at least 1 byte."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM]+", " "
    )
    space = pa.scalar(" ", cleaned.type)
    empty = pa.scalar("", cleaned.type)
    data, bounds = arrays.from_binary(
        pc.binary_join_element_wise(empty, cleaned, empty, space)
    )
    data = np.frombuffer(data.tobytes().translate(_LETTER_OR_SPACE), np.uint8)
    is_repeated_space = (data == _SPACE) & ~arrays.run_start_mask(data)
    is_repeated_space[bounds[:-1]] = False
    return data[~is_repeated_space], bounds - np.searchsorted(
        np.flatnonzero(is_repeated_space), bounds
    )


def _iter_byte_windows(
    data: np.ndarray, bounds: np.ndarray, length: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield sliding windows of ``length`` bytes, truncated at the end of each text, in chunks of bounded size.

    Each chunk is ``(slice of texts covered, windows, window count per text)``. N-grams that span a chunk boundary are
    preserved.
    """
    data, size = np.pad(data, (0, 8)), int(bounds[-1])
    num_chunks = max(1, round(size / _WINDOWS_AT_ONCE))
    for start, end in pairwise(
        np.unique(np.arange(num_chunks + 1) * size // num_chunks)
    ):
        rows = slice(
            np.searchsorted(bounds, start, "right") - 1, np.searchsorted(bounds, end)
        )
        local_bounds = bounds[rows.start : rows.stop + 1] - start
        windows = np.ndarray(end - start, "<i8", data, start, strides=1) & (
            256**length - 1
        )
        for remaining in range(1, length):
            tail_indices = (
                local_bounds[1:][np.diff(local_bounds) >= remaining] - remaining
            )
            windows[
                tail_indices[(tail_indices >= 0) & (tail_indices < len(windows))]
            ] &= (256**remaining - 1)
        yield rows, windows, np.diff(local_bounds.clip(0, len(windows)))


def _slots(ngrams: np.ndarray, slots: int, probes: int) -> list[np.ndarray]:
    """Compute the Bloom filter slot indices of n-grams using double hashing (Kirsch and Mitzenmacher, 2006)."""
    hashes = ngrams.astype(np.uint64)
    for multiplier in _HASH_MULTIPLIERS:
        hashes *= multiplier
        hashes ^= hashes >> np.uint64(31)
    base = (hashes >> np.uint64(32)).astype(np.uint32)
    step = hashes.astype(np.uint32)
    return [
        (base + np.uint32(probe) * step).astype(np.int64) * slots >> 32
        for probe in range(probes)
    ]


def _bitset_word_count(slots: int) -> int:
    return -(-slots // 64)


def _encode_filter_bits(
    batches: Iterator[pa.RecordBatch], slots: int, probes: int
) -> Iterator[pa.RecordBatch]:
    """Map ``(language, gram)`` rows to the ``bits`` to set in each 64-bit ``word`` of the concatenated filters."""
    for batch in batches:
        word_offsets = batch["language"].to_numpy().astype(
            np.int64
        ) * _bitset_word_count(slots)
        for slot in _slots(batch["gram"].to_numpy(), slots, probes):
            yield pa.record_batch(
                {"word": word_offsets + slot // 64, "bits": 1 << slot % 64}
            )


def _select_language_ngrams(
    labelled: DataFrame, languages: tuple[str, ...], settings: Settings
) -> DataFrame:
    """Return the ``(language, gram)`` pairs that meet the frequency thresholds. Only partial counts are shuffled."""

    def iter_labelled_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for docs in (
            batch[rows] for batch in batches for rows in arrays.slices(batch["text"])
        ):
            lang_ids = (
                pc.index_in(docs["lang"], pa.array(languages, pa.string()))
                .to_numpy()
                .astype(np.int64)
            )
            for rows, windows, lengths in _iter_byte_windows(
                *_normalize_texts(docs["text"]), max(settings.gram_bytes)
            ):
                yield windows | np.repeat(lang_ids[rows] << _GRAM_BITS, lengths)

    partial_counts_df = labelled.mapInArrow(
        lambda batches: partial_counts(iter_labelled_windows(batches)),
        "key bigint, n bigint",
    )
    counts_df = partial_counts_df.groupBy("key").agg(
        *named(n="sum(n)", language=f"int(key >> {_GRAM_BITS})")
    )
    windows_df = store(counts_df).df
    language_totals = store(
        windows_df.groupBy("language").agg(*named(positions="sum(n)"))
    )

    prefix_masks = ", ".join(
        f"({256**length - 1}L, {255 * 256 ** (length - 1)}L)"
        for length in settings.gram_bytes
    )
    ngrams_df = (
        windows_df.selectExpr(
            "*", f"inline(array({prefix_masks})) AS (bytes, last_byte)"
        )
        .where("(key & last_byte) != 0")
        .groupBy("language", *named(gram="key & bytes"))
        .agg(*named(n="sum(n)"))
    )
    # Subtract one standard error when computing the highest rate. Otherwise, noisy rates from a language with little
    # training data would exclude its n-grams from all other languages.
    rate_columns = named(
        rate="n / positions",
        highest="max((n - sqrt(n)) / positions) OVER (PARTITION BY gram)",
    )
    rates_df = ngrams_df.join(language_totals.joinable, "language").select(
        "language", "gram", *rate_columns
    )
    selected_df = rates_df.where(
        f"rate >= greatest({settings.min_rate}D, {settings.min_share}D * highest)"
    )
    return selected_df.select("language", "gram")
