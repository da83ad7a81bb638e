"""Synthetic texts and edge-case rows shared by the operator tests."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from affinity.llm.corpus import SCHEMAS

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for their output and intermediate columns.
CLASHING_COLUMN_NAMES = (
    "row key group counts fences kept base_failed n_words size shard slot range position secrets new fingerprint "
    "component_id block piece length ids start offset score item_id overlap host slice slices count first"
).split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic pseudo-words. Texts from different seeds share only short n-grams."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 2, 3, 3))))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


# Nulls, blanks, unusual whitespace, non-BMP characters, duplicate ids and rows, a very long text and a very long word.
EDGE_CASE_TEXTS = [
    (-5, None),
    (900, ""),
    (901, " \t\r\n\x0b\x0c "),
    (902, "one"),
    (903, "  Ünï\xa0CODE 😀😀  é x\x1c\x00 漢字\r\n\r\nend\n"),
    (None, generate_text("no id", 70)),
    (None, None),
    (904, generate_text("twice", 80)),
    (904, generate_text("twice", 80)),
    (904, generate_text("same id", 60)),
    (2**62, generate_text("long", 30_000)),
    (905, "z" * 50_000),
]


def documents(spark, rows, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` rows, with optional trailing language and source fields."""
    records = [
        (
            *row,
            *("en", "web")[len(row) - 2 :],
            len(row[1]) if row[1] is not None else None,
        )
        for row in rows
    ]
    schema = StructType.fromDDL(SCHEMAS["documents"])
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table).coalesce(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMN_NAMES, lit("theirs")))
