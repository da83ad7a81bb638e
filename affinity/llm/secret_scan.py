"""Detect credentials in text using regex rules and a likelihood-ratio test, entirely in Spark SQL.

Two first-order character-level Markov chains are trained on labelled samples, one on random strings and one on
ordinary identifiers. A long token is flagged as a secret if it is clearly more likely under the first chain. Unlike
an entropy threshold, this does not flag ``AbstractSingletonProxyFactory``. The scan is one projection, with no shuffle.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    get,
    greatest,
    inline,
    length,
    lit,
    position,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from affinity.llm.corpus import array_literal, sample_texts, pack_row_struct


@dataclass(frozen=True)
class SecretRule:
    """A regex whose ``group`` captures a secret of at least ``min_length`` characters. The group must end the match."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Built-in rules: a value assigned to a credential-like name, a cloud access key id, and a long hexadecimal string.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The kind assigned to spans detected only by the model.
RANDOM_KIND = "random"

# Markov states: state 0 is the start of a token or any unlisted character, followed by these characters in class order.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_CHAR_CLASS_BY_STATE = [
    "",
    *(char_class for char_class in _CHAR_CLASSES for _ in char_class),
]
_NUM_STATES = len(_CHAR_CLASS_BY_STATE)

# Interpolation weight of the class-level transition probability, which smooths unseen character pairs.
_CLASS_SHARE = 0.5

_CUMSUM_CHUNK_SIZE = 256
_CHUNK_CHARACTERS = 128


@dataclass(frozen=True)
class RandomnessModel:
    """The log2 likelihood ratio of each state transition, random strings versus ordinary strings."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame) -> RandomnessModel:
        """Fit the model from transition counts in ``(sample, is_random)`` rows. Rows with a null are skipped.

        If either label is missing, the model is neutral and classifies nothing as random.
        """
        transitions = samples.dropna(subset="is_random").select(
            "is_random", explode(_transitions(col("sample")))
        )
        counts = {True: Counter(), False: Counter()}
        for is_random, transition, count in (
            transitions.groupBy("is_random", "col").count().collect()
        ):
            counts[is_random][divmod(transition, _NUM_STATES)] = count
        if not all(counts.values()):
            return cls((0.0,) * _NUM_STATES**2)
        return cls(
            tuple(
                round(math.log2(p / q), 3)
                for p, q in zip(
                    _transition_probabilities(counts[True]),
                    _transition_probabilities(counts[False]),
                )
            )
        )

    def score(self, token: Column) -> Column:
        """Return the log-likelihood ratio in bits per character. Above 0, the token is more likely to be random."""
        log_ratios = array_literal(self.log_ratios, "double")
        bits = aggregate(
            _transitions(token),
            lit(0.0),
            lambda acc, transition: acc + log_ratios[transition],
        )
        return bits / greatest(length(token), lit(1))


def labelled_samples(
    docs: DataFrame,
    max_documents: int = 2_000,
    max_phrases: int = 5_000,
    max_characters: int = 200,
) -> DataFrame:
    """Generate ``(sample, is_random)`` training rows from up to ``max_documents`` texts of an unlabelled corpus.

    Ordinary samples are up to ``max_phrases`` corpus phrases, formatted in common identifier naming styles. Random
    samples are their digests in common key encodings, plus up to ``max_phrases`` keys matched by the regex rules.
    Phrases and keys longer than ``max_characters`` are skipped.
    """
    texts = sample_texts(docs, max_documents)

    def sample_matches(pattern: str) -> DataFrame:
        matches = texts.select(
            explode(regexp_extract_all("text", lit(pattern), 0)).alias("words")
        )
        return (
            matches.where(length("words") <= max_characters)
            .orderBy(xxhash64("words"))
            .limit(max_phrases)
        )

    phrases = sample_matches(r"\b[a-z]+ [a-z]+ [a-z]+\b")
    ordinary_exprs = (
        "replace(words, ' ', '_')",
        "replace(words, ' ', '-')",
        "replace(words, ' ', '')",
        "replace(initcap(words), ' ', '')",
        "upper(replace(words, ' ', '_'))",
        "concat(replace(words, ' ', '/'), '/', crc32(words) % 1000000)",
    )
    base64 = "base64(unhex(sha1(words)))"
    random_exprs = (
        "sha1(words)",
        "upper(md5(words))",
        base64,
        f"translate({base64}, '+/', '-_')",
        f"upper({base64})",
    )
    rows = [f"{expr}, false" for expr in ordinary_exprs] + [
        f"{expr}, true" for expr in random_exprs
    ]
    synthetic_samples = phrases.selectExpr(
        f"stack({len(rows)}, {', '.join(rows)}) AS (sample, is_random)"
    )
    keys = sample_matches("|".join(rule.pattern for rule in RULES if not rule.group))
    return synthetic_samples.union(keys.withColumn("is_random", lit(True)))


def secret_spans(
    text: Column,
    model: RandomnessModel,
    min_length: int = 20,
    min_bits: float = 0.5,
    whole_matches: bool = False,
) -> Column:
    """Return an array of ``(kind, start, end)`` secret spans, with 0-based, end-exclusive code point offsets.

    Each rule independently finds its leftmost non-overlapping matches. The model adds tokens of at least
    ``min_length`` characters that score at least ``min_bits``, unless the preceding span contains them. Spans are
    sorted by start, then by kind in ``RULES`` order. Null or empty text has no spans. A rule's span covers only the
    secret, or with ``whole_matches`` the full regex match, such as the name before an assigned value.
    """
    text = coalesce(text, lit(""))
    tokens = _matches(
        text,
        SecretRule(RANDOM_KIND, f"[{_ALPHABET}]{{{min_length},}}={{0,2}}"),
        len(RULES),
    )
    span_arrays = [
        _matches(text, rule, rank, whole_matches) for rank, rule in enumerate(RULES)
    ]
    span_arrays.append(
        F.filter(tokens, lambda token: model.score(token["value"]) >= min_bits)
    )

    def drop_nested_random_spans(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            return (span["kind"] != RANDOM_KIND) | (
                span["end"] > zeroifnull(get(spans, index - 1)["end"])
            )

        return F.filter(spans, should_keep)

    spans = _let(sort_array(concat(*span_arrays)), drop_nested_random_spans)
    return transform(
        spans,
        lambda span: _struct(kind=span["kind"], start=span["start"], end=span["end"]),
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, whole_matches: bool = False
) -> DataFrame:
    """Add or replace a ``secrets`` column with each row's ``secret_spans``. Duplicate rows and null ids are kept."""
    return docs.withColumn(
        "secrets", secret_spans(col("text"), model, whole_matches=whole_matches)
    )


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder`` and update ``n_chars`` if present.

    Overlapping secrets share one placeholder. All rows and columns are preserved. Rows without secrets, including
    those with null text, are unchanged.
    """
    text = col("text")

    def redact(spans: Column) -> Column:
        return when(
            size(spans) > 0, array_join(_text_outside_spans(text, spans), placeholder)
        )

    redacted = pack_row_struct(docs, new=_let(secret_spans(text, model), redact))
    row = col("row").withField("text", coalesce("new", "row.text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            coalesce(
                length("new").cast(docs.schema["n_chars"].dataType), "row.n_chars"
            ),
        )
    return redacted.select(inline(array(row)))


def _text_outside_spans(text: Column, spans: Column) -> Column:
    """Return the text before, between and after spans sorted by start, with null where two spans overlap.

    Once the ends are sorted too, each gap runs exactly from one end to the next start. Spark scans a string from the
    beginning to reach an offset, so each gap is extracted from just the short chunks that contain it.
    """
    gap_starts = array_prepend(sort_array(spans["end"]), 0)
    gap_ends = array_append(spans["start"], length(text))

    def extract_gaps(chunks: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            chunk_indices = sequence(
                (start / _CHUNK_CHARACTERS).cast("int"),
                (end / _CHUNK_CHARACTERS).cast("int"),
            )
            chunk_text = array_join(
                transform(chunk_indices, lambda index: get(chunks, index)), ""
            )
            return when(
                start <= end,
                substr(chunk_text, start % _CHUNK_CHARACTERS + 1, end - start),
            )

        return zip_with(gap_starts, gap_ends, extract_gap)

    return _let(
        regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARACTERS}}}"), 0),
        extract_gaps,
    )


def _matches(
    text: Column, rule: SecretRule, rank: int, whole_matches: bool = False
) -> Column:
    """Return the secrets matched by a rule as ``(start, rank, kind, end, value)`` structs.

    Spark does not return match offsets, so they are computed from cumulative lengths.
    """

    def with_length(match: Column, value: Column) -> Column:
        return _struct(length=length(match if whole_matches else value), value=value)

    def to_span(match: Column, end: Column) -> Column:
        start = end - match["length"]
        return _struct(
            start=start,
            rank=lit(rank),
            kind=lit(rule.kind),
            end=end,
            value=match["value"],
        )

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        ends = _let(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            _cumulative_sums,
        )
        values = (
            regexp_extract_all(text, lit(rule.pattern), rule.group)
            if rule.group
            else matches
        )
        spans = zip_with(zip_with(matches, values, with_length), ends, to_span)
        spans = F.filter(spans, lambda span: length(span["value"]) >= rule.min_length)
        return when(size(matches) > 0, spans).otherwise(array())

    return _let(regexp_extract_all(text, lit(rule.pattern), 0), build_spans)


def _cumulative_sums(values: Column) -> Column:
    """Compute the cumulative sums of a non-empty array, in chunks because each append copies the array."""

    def add_value(acc: Column, value: Column) -> Column:
        return array_append(acc, element_at(acc, -1) + value)

    def add_chunk(acc: Column, start: Column) -> Column:
        chunk_sums = aggregate(
            F.slice(values, start, _CUMSUM_CHUNK_SIZE), F.slice(acc, -1, 1), add_value
        )
        return concat(acc, F.slice(chunk_sums, 2, _CUMSUM_CHUNK_SIZE))

    chunk_starts = sequence(lit(1), size(values), lit(_CUMSUM_CHUNK_SIZE))
    return F.slice(aggregate(chunk_starts, array(lit(0)), add_chunk), 2, size(values))


def _struct(**fields: Column) -> Column:
    return struct(*(field.alias(name) for name, field in fields.items()))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if the body's lambdas reference it repeatedly."""
    return transform(array(value), lambda bound: body(bound))[0]


def _transitions(token: Column) -> Column:
    """Return the index of the state transition into each character of the token."""

    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, index: zeroifnull(get(states, index - 1)) * _NUM_STATES
            + state,
        )

    return _let(
        transform(split(token, ""), lambda char: position(char, lit(_ALPHABET))),
        encode_transitions,
    )


def _transition_probabilities(counts: Counter) -> list[float]:
    """Estimate each transition's probability by interpolating character-level and class-level frequencies."""
    state_totals = Counter()
    class_pair_counts = Counter()
    class_totals = Counter()
    for (from_state, to_state), count in counts.items():
        state_totals[from_state] += count
        class_totals[_CHAR_CLASS_BY_STATE[from_state]] += count
        class_pair_counts[
            _CHAR_CLASS_BY_STATE[from_state], _CHAR_CLASS_BY_STATE[to_state]
        ] += count

    def estimate_probability(from_state: int, to_state: int) -> float:
        from_class = _CHAR_CLASS_BY_STATE[from_state]
        to_class = _CHAR_CLASS_BY_STATE[to_state]
        class_prob = (class_pair_counts[from_class, to_class] + 1) / (
            class_totals[from_class] + len(_CHAR_CLASSES) + 1
        )
        backoff_prob = class_prob / (len(to_class) or 1)
        char_prob = (counts[from_state, to_state] + backoff_prob) / (
            state_totals[from_state] + 1
        )
        return _CLASS_SHARE * backoff_prob + (1 - _CLASS_SHARE) * char_prob

    return [
        estimate_probability(from_state, to_state)
        for from_state, to_state in product(range(_NUM_STATES), repeat=2)
    ]
