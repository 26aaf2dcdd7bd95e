"""Test exact unigram scores and that the language model is valid and outperforms them."""

from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest

from plantilla.llm import jobs
from plantilla.llm.scoring import fit_corpus_model, score_documents
from tests.comparison import assert_same_rows, query
from tests.llm.corpus import (
    make_df,
    edge_case_rows,
    prose,
    with_conflicting_columns,
    words_of,
)


def expected_unigrams(rows, train_rows):
    counts = Counter(
        token for _, text in train_rows for token in [*words_of(text), None]
    )
    denominator = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*words_of(text), None]]
        base_score = sum(log10((count + 1) / denominator) for count in token_counts)
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), base_score


def extract_unigram_scores(scored):
    return [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scored = jobs.text_likelihoods(spark, sample_dir).collect()
    rows = query(sample_dir, "SELECT doc_id, text FROM documents")
    held_out = {row.doc_id: row for row in scored if row.held_out}
    train_rows = [row for row in rows if row[0] not in held_out]
    assert_same_rows(
        extract_unigram_scores(scored), list(expected_unigrams(rows, train_rows))
    )
    assert {row.train_tokens for row in scored} == {
        sum(len(words_of(t)) + 1 for _, t in train_rows)
    }
    assert np.mean([row.score > row.base_score for row in held_out.values()]) >= 0.95


@pytest.mark.usefixtures("many_partitions")
def test_rare_token_scores_match_between_join_and_broadcast(spark):
    train_rows = edge_case_rows()[2:]
    rows = [
        *edge_case_rows(),
        (1, prose(Random(1), 100)),
        (2, prose(Random(2), 100, "bb")),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows), "score", "row", "rare", "n_tokens"
    )

    capped_model, full_model = (
        fit_corpus_model(make_df(spark, train_rows), 1, hash_bits=8, max_frequent=limit)
        for limit in (100, 10**7)
    )
    assert (
        len(capped_model.frequent_counts)
        <= 100
        < len(full_model.frequent_counts)
        == capped_model.vocabulary_size
    )
    joined, broadcast = (
        score_documents(docs, model).orderBy("doc_id").collect()
        for model in (
            capped_model,
            full_model._replace(cells=capped_model.cells, weights=capped_model.weights),
        )
    )
    assert_same_rows(
        extract_unigram_scores(joined), list(expected_unigrams(rows, train_rows))
    )
    assert [row.score for row in joined] == pytest.approx(
        [row.score for row in broadcast]
    )
    assert {row.row for row in joined} == {"clash"}


def test_word_order_affects_scores_and_probabilities_sum_to_at_most_one(spark):
    model = fit_corpus_model(
        make_df(spark, [(n, "a b") for n in range(60_000)]), 1, hash_bits=8
    )
    tokens = ["", "a", "b", "unknown"]
    texts = {
        " ".join(f"{x} {y} {z}".split()) for x in tokens for y in tokens for z in tokens
    }
    docs = make_df(spark, [(text, text) for text in texts], "said string, text string")
    probabilities = {
        row.said: 10**row.score for row in score_documents(docs, model).collect()
    }
    assert probabilities["a b"] > 0.9 and probabilities["b a"] < 0.001
    assert 0.98 < sum(probabilities.values()) <= 1


def test_empty_model_returns_zero_log_likelihood(spark):
    model = fit_corpus_model(make_df(spark, []), steps=1, hash_bits=4)
    assert score_documents(make_df(spark, []), model).collect() == []
    assert score_documents(make_df(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
