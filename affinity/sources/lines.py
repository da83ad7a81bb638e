"""Read and validate raw JSON Lines and CSV files, and quarantine invalid lines.

Lines are read as text and parsed with Spark expressions, so that invalid lines can be preserved verbatim.
Each parser keeps its input columns and adds ``status`` and the schema's fields. The first matching status applies:

``header``      a CSV header at any position in a file; neither accepted nor rejected
``malformed``   not exactly one JSON object
``missing_id``  an id is missing, is not a JSON string, or is an empty CSV field
``bad_value``   a non-id JSON field has the wrong type, or is required and missing
``bad_stars``   the CSV stars value is not digits with an optional fractional part
``ok``          the fields hold the parsed values; for every other status they are null
"""

import secrets
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession

from affinity.functions.expressions import named
from affinity.plans.concurrency import run_concurrently, meanwhile
from affinity.plans.stored import store

_REJECTED_CONDITION = "status NOT IN ('ok', 'header')"

# Maps each supported field type to the JSON types it accepts, as reported by schema_of_variant.
_JSON_TYPES = {
    "string": "'STRING'",
    "bigint": "'BIGINT'",
    "double": "'BIGINT', 'DECIMAL', 'DOUBLE'",
}
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"
_SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"
_MAX_DECIMAL_PLACES = 325
_CSV_NUMBER_PATTERN = r"r'^[0-9]+(\.[0-9]+)?\z'"


class InvalidLineError(ValueError):
    """Raised when a strict read encounters an invalid line."""


@dataclass(frozen=True)
class Field:
    """A schema field of type ``string``, ``bigint`` or ``double``. Fields named ``*_id`` are treated as ids.

    A JSON field that is not ``strict`` is read as null on a type mismatch and never invalidates its line.
    """

    name: str
    type: str = "string"
    required: bool = True
    strict: bool = True

    @property
    def is_id(self) -> bool:
        return self.name.endswith("_id")


Schema = tuple[Field, ...]

REVIEW_SCHEMA = (
    Field("user_id"),
    Field("business_id"),
    Field("stars", "double", required=False),
    Field("useful", "bigint", required=False),
    Field("text", required=False),
)
REVIEW_STARS_SCHEMA = (Field("business_id"), Field("stars", "double"))
BUSINESS_SCHEMA = (Field("business_id"), Field("state"))
VISIT_SCHEMA = (Field("user_id"), Field("business_id"))
RATING_SCHEMA = (*VISIT_SCHEMA, Field("stars", "double"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob pattern as ``(file_name, line)`` rows.

    A file may also be split into part files under a partition directory ``file_name=<name>``.
    """
    text_df = spark.read.text(path)
    file_name_expr = (
        "string(file_name)" if "file_name" in text_df.columns else "_metadata.file_name"
    )
    return text_df.selectExpr(f"{file_name_expr} AS file_name", "value AS line")


def parse_json_lines(lines_df: DataFrame, schema: Schema) -> DataFrame:
    """Parse and validate one JSON object per line. Keys outside the schema are ignored regardless of their values."""
    # A variant cannot hold an object with duplicate keys. Fall back to parsing each field separately, so that only
    # the affected field is invalid and the line is not marked malformed.
    field_exprs = (
        f"coalesce({_parse_json_object_sql([f])}.{f.name}, parse_json('{{}}')) AS {f.name}"
        for f in schema
    )
    fallback_expr = f"IF({_parse_json_object_sql([])} IS NULL, NULL, struct(true AS {_SENTINEL_KEY}, {', '.join(field_exprs)}))"
    parsed = _with_column_evaluated_once(
        lines_df,
        f"coalesce({_parse_json_object_sql(schema)}, {fallback_expr})",
        "_json",
    )
    status_rules = [("_json IS NULL", "malformed")]
    value_exprs = {}
    for field in schema:
        value = f"_json.{field.name}"
        json_type = (
            f"substring_index(coalesce(schema_of_variant({value}), 'VOID'), '(', 1)"
        )
        allowed_types = _JSON_TYPES[field.type] + ("" if field.required else ", 'VOID'")
        if field.strict:
            status_rules.append(
                (
                    f"{json_type} NOT IN ({allowed_types})",
                    "missing_id" if field.is_id else "bad_value",
                )
            )
        else:
            value = f"IF({json_type} IN ({allowed_types}), {value}, NULL)"
        value_exprs[field.name] = f"CAST({value} AS {field.type})"
    return _with_status(parsed, status_rules, value_exprs).drop("_json")


def _parse_json_object_sql(fields: Sequence[Field]) -> str:
    """Build SQL that parses the fields into a struct of variants, or null if the line is not exactly one JSON object.

    Variants preserve the original JSON types. Spark's parser stops after the first value, so the line is wrapped as
    the first element of a two-element array. The array's name and its second element use a random sentinel key that
    the input cannot forge, so a line that breaks out of its array element fails the sentinel check.
    """
    record_ddl = ", ".join(
        [f"{_SENTINEL_KEY} boolean", *(f"{field.name} variant" for field in fields)]
    )
    wrapped_line = (
        f"""concat('{{"{_SENTINEL_KEY}":[', line, ',{{"{_SENTINEL_KEY}":true}}]}}')"""
    )
    envelope = f"from_json({wrapped_line}, '{_SENTINEL_KEY} array<struct<{record_ddl}>>, corrupt string', {_STRICT_JSON_OPTIONS})"
    sentinel_check = f"parsed.corrupt IS NULL AND size(parsed.{_SENTINEL_KEY}) = 2 AND get(parsed.{_SENTINEL_KEY}, 1).{_SENTINEL_KEY}"
    return f"transform(array({envelope}), parsed -> IF({sentinel_check}, parsed.{_SENTINEL_KEY}[0], NULL))[0]"


def parse_csv_lines(lines_df: DataFrame, schema: Schema) -> DataFrame:
    """Parse and validate comma-separated fields by position, without quote handling or trimming.

    All schema fields are required, and extra fields are ignored.
    """
    parsed = _with_column_evaluated_once(
        lines_df, f"split(line, ',', {len(schema) + 1})", "_fields"
    )
    status_rules = [(f"_fields[0] = '{schema[0].name}'", "header")]
    value_exprs = {}
    for index, field in enumerate(schema):
        value = f"coalesce(get(_fields, {index}), '')"
        invalid_condition = (
            f"{value} = ''"
            if field.type == "string"
            else f"{value} NOT RLIKE {_CSV_NUMBER_PATTERN}"
        )
        status_rules.append(
            (invalid_condition, "missing_id" if field.is_id else f"bad_{field.name}")
        )
        value_exprs[field.name] = f"CAST({value} AS {field.type})"
    return _with_status(parsed, status_rules, value_exprs).drop("_fields")


def parse_csv_files(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the lines under ``path`` and parse them with ``parse_csv_lines``."""
    return parse_csv_lines(read_lines(spark, path), schema)


def format_csv_number(value: str) -> str:
    """Build SQL that formats a non-negative double for ``parse_csv_lines``: full precision, no scientific notation."""
    return f"format_number({value}, '0.0{'#' * _MAX_DECIMAL_PLACES}')"


def _with_column_evaluated_once(
    df: DataFrame, expression: str, column_name: str
) -> DataFrame:
    """Add an expensive column through a generator, so that pushed-down filters do not re-evaluate it."""
    return df.selectExpr("*", f"explode_outer(array({expression})) AS {column_name}")


def _with_status(
    parsed: DataFrame, status_rules: list[tuple[str, str]], value_exprs: dict[str, str]
) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{status}'" for condition, status in status_rules
    )
    return parsed.selectExpr(
        "*", f"CASE {when_clauses} ELSE 'ok' END AS status"
    ).selectExpr(
        "*",
        *(
            f"IF(status = 'ok', {value}, NULL) AS {name}"
            for name, value in value_exprs.items()
        ),
    )


def parsed_once(parsed: DataFrame) -> DataFrame:
    """Materialize parsed lines for reuse, keeping the raw text only for rejected lines."""
    columns = [
        f"IF({_REJECTED_CONDITION}, line, NULL) AS line" if name == "line" else name
        for name in parsed.columns
    ]
    return store(parsed.selectExpr(*columns)).df


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed fields of the valid lines."""
    return parsed.where("status = 'ok'").drop("file_name", "line", "status")


def set_aside(output_path: str, *parsed: DataFrame) -> int:
    """Write invalid lines verbatim, with file name and status, to ``<output_path>/rejected`` and return their count."""
    rejected_df = reduce(
        DataFrame.union,
        (
            df.where(_REJECTED_CONDITION).select("file_name", "line", "status")
            for df in parsed
        ),
    )
    observation = Observation()
    rejected_df.observe(observation, *named(lines="count(*)")).write.parquet(
        f"{output_path}/rejected", mode="overwrite"
    )
    return observation.get["lines"]


@contextmanager
def sifted(output_path: str, *parsed: DataFrame) -> Iterator[tuple]:
    """Materialize each parsed input and quarantine invalid lines in the background while the ``with`` block runs.

    Yields the ``accepted`` rows of each input, followed by a future for the number of invalid lines.
    """
    spark = parsed[0].sparkSession
    materialized_dfs = run_concurrently(
        spark, *(partial(parsed_once, df) for df in parsed)
    )
    with meanwhile(spark, partial(set_aside, output_path, *materialized_dfs)) as (
        rejected_count_future,
    ):
        yield *map(accepted, materialized_dfs), rejected_count_future


def require_valid(parsed: DataFrame) -> None:
    """Raise ``InvalidLineError`` if any line is invalid."""
    invalid_row = (
        parsed.where(_REJECTED_CONDITION).select("file_name", "line", "status").first()
    )
    if invalid_row:
        raise InvalidLineError(
            f"{invalid_row.file_name}: {invalid_row.status}: {invalid_row.line!r}"
        )


def read_json_lines(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the schema's fields from JSON Lines files. Raise ``InvalidLineError`` on any invalid line."""
    parsed = parsed_once(parse_json_lines(read_lines(spark, path), schema))
    require_valid(parsed)
    return accepted(parsed)


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the schema's fields from CSV files, dropping all headers. Raise ``InvalidLineError`` on any invalid line."""
    parsed = parsed_once(parse_csv_files(spark, path, schema))
    require_valid(parsed)
    return accepted(parsed)
