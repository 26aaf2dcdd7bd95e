"""Homomorphic fingerprints of a document's paragraphs, using only Spark built-in functions.

Each paragraph hashes to a vector of 64 lanes, and a fingerprint is the sum of those vectors modulo
2^32. It ignores paragraph order but counts duplicates, and can be updated incrementally after an
insertion or deletion. Lane values are small and centred on zero, so the sum is also a random
projection: inner products estimate how many paragraphs two documents share.

Fingerprints detect accidental changes. They are not resistant to deliberate collision attacks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantilla.operators.joins import lookup

LANES = 64

_MODULUS = 2**32
_LANES_PER_HASH = 8


def fingerprint(text: Column) -> Column:
    """Return the fingerprint of a text as an array of integers.

    A paragraph is a non-empty line. A null text has no paragraphs and an all-zero fingerprint.
    """
    lines = F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")
    salts = F.sequence(F.lit(1), F.lit(LANES // _LANES_PER_HASH))

    def sum_lanes(hashes: Column) -> Column:
        return F.array(
            *(_lane_sum(hashes, 8 * byte) for byte in range(_LANES_PER_HASH))
        )

    def hash_paragraphs(paragraphs: Column) -> Column:
        hashes = F.transform(
            salts, lambda s: F.transform(paragraphs, lambda p: F.xxhash64(s, p))
        )
        return F.flatten(F.transform(hashes, sum_lanes))

    # Wrap the paragraphs in a one-element array so the text is split once, not once per salt.
    return F.transform(F.array(F.array_remove(lines, "")), hash_paragraphs)[0]


def add(left: Column, right: Column) -> Column:
    """Return the fingerprint of the combined paragraphs of `left` and `right`."""
    return F.zip_with(left, right, lambda a, b: _to_signed_residue(a.cast("long") + b))


def subtract_fingerprints(left: Column, right: Column) -> Column:
    """Return the fingerprint of `left` with the paragraphs of `right` removed."""
    return F.zip_with(left, right, lambda a, b: _to_signed_residue(a.cast("long") - b))


def tanimoto_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs that two documents have in common, from 0 to 1.

    This is the Tanimoto coefficient of the fingerprints. It is 1 if they are equal, and about 0.03
    on average for unrelated documents.
    """
    dot = _total(F.zip_with(left, right, lambda a, b: a.cast("double") * b))
    squared_dist = _total(
        F.zip_with(left, right, lambda a, b: (a.cast("double") - b) ** 2)
    )
    return F.when(left == right, 1.0).otherwise(
        F.greatest(dot / (dot + squared_dist), F.lit(0.0))
    )


def as_hex(lanes: Column) -> Column:
    """Format a fingerprint as eight lower-case hexadecimal digits per lane."""
    digits = F.transform(
        lanes, lambda lane: F.lpad(F.hex(F.pmod(lane, F.lit(_MODULUS))), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint of `text_col` as `output_col`, replacing any column with that name.

    Rows are processed independently, so there is no shuffle and duplicate rows get equal results.
    """
    return docs.withColumn(output_col, fingerprint(F.col(text_col)))


def combine_fingerprints(fingerprints: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Group by `key_cols` and return one `fingerprint` covering all paragraphs in each group.

    Use it to compare sources or corpora regardless of order or document boundaries. Lanes are
    partially aggregated before the shuffle, so groups can be any size. Nulls count as zeros.
    """
    sums = (F.zeroifnull(F.sum(F.col("fingerprint")[lane])) for lane in range(LANES))
    return fingerprints.groupBy(*key_cols).agg(
        F.transform(F.array(*sums), _to_signed_residue).alias("fingerprint")
    )


def apply_edits(fingerprints: DataFrame, edits: DataFrame) -> DataFrame:
    """Update stored fingerprints incrementally, without reading their documents.

    `edits` has any number of rows per `doc_id`, with the `inserted` and `deleted` paragraphs;
    either may be null. Edits with no matching `doc_id` are ignored.
    """
    delta = subtract_fingerprints(
        fingerprint(F.col("inserted")), fingerprint(F.col("deleted"))
    )
    deltas = combine_fingerprints(
        edits.select("doc_id", delta.alias("fingerprint")), ["doc_id"]
    )
    rows = fingerprints.select("doc_id", F.struct("*").alias("row"))
    updated = F.coalesce(
        add(F.col("row.fingerprint"), F.col("fingerprint")), "row.fingerprint"
    )
    updated_row = F.col("row").withField("fingerprint", updated).alias("row")
    return lookup(rows, deltas, "doc_id", "left").select(updated_row).select("row.*")


def _lane_sum(hashes: Column, shift: int) -> Column:
    """Sum one byte of every hash, mapping each byte to an odd number from -255 to 255."""
    zero = F.lit(0).cast("long")
    total = F.aggregate(
        hashes, zero, lambda acc, h: acc + F.shiftright(h, shift).bitwiseAND(255)
    )
    return _to_signed_residue(total * 2 - F.size(hashes).cast("long") * 255)


def _to_signed_residue(value: Column) -> Column:
    """Reduce a value modulo 2^32 to the signed 32-bit integer range."""
    return (F.pmod(value + _MODULUS // 2, F.lit(_MODULUS)) - _MODULUS // 2).cast("int")


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
