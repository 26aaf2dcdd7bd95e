"""Test the pipeline end to end on a synthetic corpus with injected data quality issues."""

from collections import Counter
from random import Random

import corpus_pipeline
from plantilla.llm.jobs import DOCUMENT_COLUMNS
from plantilla.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_df,
    junk,
    edge_case_rows,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.llm.test_packing import sequence_lengths

CLEAN = range(150)
JUNK = range(200, 240)
FOREIGN = range(300, 303)
COPIES = range(400, 410)


def write_corpus(spark, data_dir, documents, labels):
    make_df(spark, documents, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    rng, languages = Random(0), ["aa", "bb", "cc"]
    rows = [
        (n, prose(rng, rng.randint(60, 200), languages[n % 3]), languages[n % 3])
        for n in CLEAN
    ]
    rows += [(n, rows[n % 100][1].replace(". ", ".  "), None) for n in COPIES] + rows[
        :1
    ]
    rows += [(n, junk(rng, 80), "aa") for n in JUNK]
    rows += [(n, prose(rng, 80, "unknown"), None) for n in FOREIGN]
    rows += [
        (doc_id, text, None)
        for doc_id, text in edge_case_rows()
        if len(text or "") < 1_000
    ]
    documents = [(*row, rng.choice(["x", "y", None]), None) for row in rows]
    labels = [(n, 1) for n in (*CLEAN[::2], *FOREIGN)] + [(n, 0) for n in JUNK[::2]]
    data_dir = write_corpus(spark, tmp_path, documents, labels)

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == DOCUMENT_COLUMNS
        docs = materialize(
            stage(
                spark,
                with_conflicting_columns(docs, "score", "accepted", "row"),
                data_dir,
            )
        )
        results.append(docs.collect())
    quality_filtered, lang_filtered, deduplicated, mixed = (
        Counter(row.doc_id for row in output) for output in results[:4]
    )

    assert {
        *CLEAN,
        *FOREIGN,
        *COPIES,
    } <= quality_filtered.keys() and quality_filtered.keys().isdisjoint(JUNK)
    assert {
        *CLEAN,
        *COPIES,
    } <= lang_filtered.keys() and lang_filtered.keys().isdisjoint(
        [*FOREIGN, 1_000, 1_008]
    )
    assert set(CLEAN) <= deduplicated.keys() and deduplicated.keys().isdisjoint(COPIES)
    assert max(deduplicated.values()) == 1 and max(mixed.values()) == 2
    words_before, words_after = (
        sum(len(words_of(row.text)) for row in output) for output in results[2:4]
    )
    assert (
        set(results[3]) <= set(results[2])
        and abs(words_after - 1.5 * words_before) <= 300
    )
    assert Counter(row.doc_id for row in results[4] if row.piece == 0) == mixed
    assert max(sequence_lengths(results[4])) <= 1_024


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
