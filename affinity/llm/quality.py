"""Quality rules whose thresholds adapt to each language and source.

Typical values vary by group: German has long words, and source code has many symbols. Each signal is therefore
sketched per language and source, and a document fails if it lies far outside its own group's quartiles.
Unlike a percentile cutoff, an outlier fence at a distance from the median drops nothing from a group without outliers.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from affinity.llm import arrays, quantiles
from affinity.llm.corpus import pack_row_struct
from affinity.plans.skew import skew_join
from affinity.plans.stored import Table, store
from affinity.plans.workspace import tidy


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts. ``resolution`` is its minimum spread, since most signals are 0 in most documents."""

    name: str
    part: str
    whole: str
    resolution: float
    may_be_too_low: bool = False


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.25, may_be_too_low=True),
    Signal("symbols", "n_symbols", "n_words", 0.015),
    Signal("capitals", "n_capitals", "word_chars", 0.04),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.06),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.06),
)

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# The base rule applies to every group: a minimum word count and a maximum percentage of words in repeated n-grams.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOL_BYTES = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WORDS = 3


def count_features(text: Column | str) -> Column:
    """Return a struct of the ``COUNT_FIELDS``, all 0 for null or empty text.

    ``word_chars`` counts code points in words, ``n_symbols`` counts ``#*$%&|<>`` and ``n_capitals`` counts A-Z.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a word trigram that occurs more than once in the text.
    """
    return arrays.make_text_udf(
        _count_features, ", ".join(f"{name} bigint" for name in COUNT_FIELDS)
    )(text)


@tidy
def assess_quality(
    docs: DataFrame, width: float = 8.0, min_documents: int = 30
) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_FIELDS``, ``base_failed``, ``kept`` and ``failed_signals`` for each input row.

    A null language or source forms its own group. Duplicate rows are each counted and get the same result.
    Fences are inclusive. Other columns are ignored. See ``fit_fences`` for the parameters.
    """
    features = store(
        docs.select(
            "doc_id",
            _group_key().alias("group"),
            count_features("text").alias("counts"),
        )
    )
    assessed = _apply_quality_rules(
        features.df, fit_fences(sketch_signals(features.df), width, min_documents)
    )
    return assessed.select(
        "doc_id", "counts.*", "base_failed", "kept", "failed_signals"
    )


@tidy
def filter_quality(
    docs: DataFrame, width: float = 8.0, min_documents: int = 30
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns. Text is read twice but never shuffled."""
    features = pack_row_struct(docs, group=_group_key(), counts=count_features("text"))
    fences = fit_fences(sketch_signals(features), width, min_documents)
    return _apply_quality_rules(features, fences).where("kept").select("row.*")


def sketch_signals(features: DataFrame) -> DataFrame:
    """Build a quantile sketch per ``(group, signal)`` from the ``(group, counts)`` rows that pass the base rule."""
    return quantiles.build_sketches(
        features.where(~_fails_base_rule()).select("group", inline(_signal_values())),
        ["group", "signal"],
    )


def fit_fences(sketches: DataFrame, width: float, min_documents: int) -> Table:
    """Return ``(group, fences)``, where ``fences`` maps each signal to the group's ``low`` and ``high`` bounds.

    The fences lie ``width`` spreads from the median. The spread is the distance to the nearer quartile, which is robust
    to one-sided outliers. Groups smaller than ``min_documents`` fall back to the merged sketches for their language,
    or for the whole corpus if the language also has too few documents.
    """
    group_sketches = store(sketches)
    with_language = group_sketches.df.withColumn("lang", col("group.lang"))

    def compute_fences(keys: list[str], output_col: str, min_count: int) -> DataFrame:
        quartiles = quantiles.estimate_quantiles(
            quantiles.merge(with_language, keys),
            keys,
            lower=0.25,
            median=0.5,
            upper=0.75,
        )
        median = col("median")
        settings = _signal_settings()[col("signal")]
        margin = width * greatest(
            least(median - col("lower"), col("upper") - median), settings["resolution"]
        )
        low = when(settings["may_be_too_low"], median - margin).otherwise(0.0)
        fence = struct(low.alias("low"), (median + margin).alias("high"))
        return quartiles.select(
            *keys, when(col("n") >= min_count, fence).alias(output_col)
        )

    candidate_fences = (
        compute_fences(["group", "lang", "signal"], "own", min_documents)
        .join(
            compute_fences(["lang", "signal"], "language", min_documents),
            ["lang", "signal"],
            "left",
        )
        .join(broadcast(compute_fences(["signal"], "corpus", 0)), "signal")
    )
    entry = struct("signal", coalesce("own", "language", "corpus"))
    return store(
        candidate_fences.groupBy("group").agg(
            map_from_entries(collect_list(entry)).alias("fences")
        )
    )


def _apply_quality_rules(features: DataFrame, fences: Table) -> DataFrame:
    def is_outlier(measurement: Column) -> Column:
        fence = try_element_at("fences", measurement["signal"])
        return ~measurement["value"].between(fence["low"], fence["high"])

    checks = {
        "base_failed": _fails_base_rule(),
        "failed_signals": F.filter(_signal_values(), is_outlier)["signal"],
    }
    assessed = skew_join(features, fences, ["group"], "left").withColumns(checks)
    return assessed.withColumn(
        "kept", ~col("base_failed") & (size("failed_signals") == 0)
    )


def _group_key() -> Column:
    return struct("lang", "source")


def _fails_base_rule() -> Column:
    n_words = col("counts.n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("counts.n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _signal_values() -> Column:
    ratios = {
        signal.name: try_divide(f"counts.{signal.part}", f"counts.{signal.whole}")
        for signal in SIGNALS
    }
    return array(
        *(
            struct(lit(name).alias("signal"), ratio.alias("value"))
            for name, ratio in ratios.items()
        )
    )


def _signal_settings() -> Column:
    def to_struct(signal: Signal) -> Column:
        return struct(*(lit(value).alias(name) for name, value in vars(signal).items()))

    return map_from_arrays(
        lit([signal.name for signal in SIGNALS]), array(*map(to_struct, SIGNALS))
    )


def _count_features(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.from_binary(texts)
    words = arrays.WordBatch.of(texts)

    def count_matching_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    n_lines, n_distinct_lines = _count_lines(texts)
    return arrays.to_struct(
        n_words=np.diff(words.bounds),
        word_chars=arrays.row_sums(
            pc.utf8_length(words.values.view(pa.string())).to_numpy(), words.bounds
        ),
        n_symbols=count_matching_bytes(_SYMBOL_BYTES.take(data)),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=arrays.row_sums(_repeated_ngram_mask(words), words.bounds),
        n_lines=n_lines,
        n_capitals=count_matching_bytes((data >= ord("A")) & (data <= ord("Z"))),
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines per text."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines_per_text).to_numpy()[has_word]
    line_ids = arrays.dictionary_encode(lines)[1][has_word]
    distinct_line_text_indices = np.unique(text_indices * len(lines) + line_ids) // len(
        lines
    )
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        distinct_line_text_indices, minlength=len(texts)
    )


def _repeated_ngram_mask(words: arrays.WordBatch) -> np.ndarray:
    starts = arrays.window_starts(words.bounds, _REPEAT_WORDS)
    text_indices = arrays.row_indices(words.bounds)[starts].astype(np.uint64)
    _, ngram_ids = arrays.dictionary_encode(
        arrays.window_hashes(words.hashes(), _REPEAT_WORDS)[starts] + text_indices
    )
    return arrays.window_coverage_mask(
        starts[np.bincount(ngram_ids)[ngram_ids] > 1], _REPEAT_WORDS, len(words.starts)
    )
