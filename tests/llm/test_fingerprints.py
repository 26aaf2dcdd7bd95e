"""Test multiset fingerprint arithmetic and compare values with a plain Python reference."""

from random import Random

import xxhash
from pyspark.sql import functions as F

from plantilla.llm import fingerprints
from plantilla.llm.fingerprints import with_fingerprints
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_df, edge_case_rows, with_conflicting_columns
from tests.plan_checks import assert_distributed

PARAGRAPHS = [f"Paragraph {i} of a made-up text." for i in range(40)]


def expected_lanes(text):
    lanes = [0] * 64
    for paragraph in filter(None, (text or "").split("\n")):
        seeds = (
            xxhash.xxh64_intdigest(salt.to_bytes(4, "little"), 42)
            for salt in range(1, 9)
        )
        digest = b"".join(
            xxhash.xxh64_digest(paragraph.encode(), seed)[::-1] for seed in seeds
        )
        lanes = [
            lane + 2 * byte - 255 for lane, byte in zip(lanes, digest, strict=True)
        ]
    return lanes


def test_edge_case_fingerprints_equal_sum_of_paragraph_hashes(spark):
    fingerprinted = with_fingerprints(
        with_conflicting_columns(make_df(spark, edge_case_rows()), "fingerprint")
    )
    assert_distributed(fingerprinted)
    expected = [
        (doc_id, "".join(f"{lane % 2**32:08x}" for lane in expected_lanes(text)))
        for doc_id, text in edge_case_rows()
    ]
    actual = fingerprinted.select("doc_id", fingerprints.as_hex(F.col("fingerprint")))
    assert_same_rows(actual.collect(), expected)
    assert with_fingerprints(make_df(spark, [])).collect() == []


def test_similarity_ignores_order_and_decreases_as_paragraphs_change(spark):
    base, unrelated = PARAGRAPHS[:20], PARAGRAPHS[20:]
    variants = [
        Random(0).sample(base, 20),
        [*base, base[0]],
        PARAGRAPHS[5:25],
        unrelated,
        [],
    ]
    rows = [("\n".join(base), "\n\n".join(variant)) for variant in variants] + [
        (None, "")
    ]
    pairs = with_fingerprints(
        make_df(spark, rows, "text string, other string"), "other", "other"
    )
    similarity = fingerprints.tanimoto_similarity(F.col("fingerprint"), F.col("other"))
    scores = [
        value for (value,) in with_fingerprints(pairs).select(similarity).collect()
    ]
    assert (
        1
        == scores[0]
        > scores[1]
        > 0.8
        > scores[2]
        > 0.4
        > 0.2
        > scores[3]
        >= scores[4]
        == 0
    )
    assert scores[5] == 1


def test_updates_and_combines_fingerprints_without_original_text(spark):
    fingerprinted = with_fingerprints(make_df(spark, [(1, "a\nb\nb"), (2, "c")]))
    rows = [(1, "d\ne", "b"), (1, None, "a"), (9, "z", None)]
    edits = make_df(spark, rows, "doc_id long, inserted string, deleted string")
    edited = fingerprints.apply_edits(fingerprinted, edits).select(
        "doc_id", "fingerprint"
    )
    assert dict(edited.collect()) == {
        1: expected_lanes("e\nb\nd"),
        2: expected_lanes("c"),
    }
    combined = fingerprints.combine_fingerprints(fingerprinted, []).first().fingerprint
    assert combined == expected_lanes("b\nc\na\nb")


def test_lanes_wrap_on_overflow_and_underflow(spark):
    total = fingerprints.add(F.lit([2**31 - 1]), F.lit([2]))
    row = (
        spark.range(1)
        .select(total, fingerprints.subtract_fingerprints(total, F.lit([2])))
        .first()
    )
    assert tuple(row) == ([1 - 2**31], [2**31 - 1])
