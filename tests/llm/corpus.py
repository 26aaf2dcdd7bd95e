"""Synthetic test documents: artificial languages, low-quality text and edge cases."""

import re
from collections.abc import Iterable, Sequence
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ta ne ri so lu mi ka do pe hu".split(),
    "bb": "schö ung berg keit zwi stra ßen pfl ach ver".split(),
    "cc": "eau oui çon ère aux ien ois gne ête qui".split(),
    "unknown": "да же ство при ово ник ёж щи лю бы".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two  WORDS",
    " leading and trailing \n",
    "ÀÉ İ ß 漢字 😀 no break 　 x  ▁ y\x00z",
    "a <|endoftext|> b<s> </s>\r\n\r\nc;\r\n  it's 1234",
    "12 34 !?",
    "x" * 20_000,
]

_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace (reference implementation)."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def prose(random: Random, words: int, language: str = "aa") -> str:
    """Generate sentences and paragraphs in a synthetic language."""

    def generate_word() -> str:
        stem = "".join(random.choices(SYLLABLES[language], k=random.randint(1, 3)))
        return stem + random.choices([" ", ", ", ". ", ".\n"], [40, 2, 2, 1])[0]

    return "".join(generate_word() for _ in range(words)).strip()


def junk(random: Random, words: int) -> str:
    """Generate low-quality text: all caps, a single repeated word or excessive symbols."""
    clean_words = prose(random, words).split()
    variants = [
        [f"{w.upper()}!!" for w in clean_words],
        clean_words[:1] * words,
        [f"{w}###" for w in clean_words],
    ]
    return " ".join(random.choice(variants))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from `rows` with at most three partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's output or temporary columns."""
    return df.withColumns(dict.fromkeys(names, F.lit("clash")))


def edge_case_rows(first_id: int = 1_000) -> list[tuple]:
    """Return rows covering the edge-case texts, a text over 1 MB, a duplicate and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(Random(0), 1_000) * 220], first_id))
    return [*rows, rows[4], (None, "a text that has no id")]
