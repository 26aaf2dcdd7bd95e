"""Test the quality and language models on held-out data and against reference formulas."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from plantilla.llm import jobs, kneser_ney
from plantilla.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from plantilla.llm.language import fit_language_models, identify_languages
from plantilla.llm.quality import fit_quality_model, score_quality
from plantilla.llm.samples import sample_labelled_documents
from tests.comparison import query
from tests.llm.corpus import (
    TEXT_SCHEMA,
    make_df,
    junk,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.plan_checks import assert_distributed, get_physical_plan

LABEL_SCHEMA = "doc_id long, quality int"
TEXT_WITH_LANG_SCHEMA = f"{TEXT_SCHEMA}, lang string"


def to_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseRows(len(matrix), rows, columns, matrix[rows, columns])


def test_sample_respects_limits_and_keeps_rare_labels_regardless_of_partitioning(spark):
    docs = make_df(spark, [(n, f"{n:010}") for n in range(300)] * 2)
    labels = make_df(
        spark, [(n, int(n < 3)) for n in range(300)] * 2, "doc_id long, label int"
    )
    sample, repartitioned_sample = (
        sorted(
            sample_labelled_documents(df, labels, 20, 10_000, per_label=True).collect()
        )
        for df in (docs, docs.repartition(4))
    )
    assert [row.label for row in sample] == [0] * 20 + [
        1
    ] * 3 and sample == repartitioned_sample
    assert sample_labelled_documents(docs, labels, 20, 75).count() == 7


@pytest.mark.parametrize("per_label", [False, True])
def test_sampling_avoids_cross_join(spark, per_label):
    docs = make_df(spark, [(n, f"{n}") for n in range(10)])
    labels = make_df(spark, [(n, n % 2) for n in range(10)], "doc_id long, label int")
    assert_distributed(sample_labelled_documents(docs, labels, 4, 100, per_label))


class TestQuality:
    def test_linear_time_score_matches_pairwise_sum(self):
        rng = np.random.default_rng(0)
        weights = rng.normal(0, 0.5, (4, 6))
        x = rng.normal(size=6)
        factors = weights[1:].T
        interactions = (
            factors[i] @ factors[j] * x[i] * x[j] for i, j in combinations(range(6), 2)
        )
        actual = FactorisationMachine(weights).probabilities(to_sparse_rows(x[None]))
        assert actual == pytest.approx(
            1 / (1 + np.exp(-(weights[0] @ x + sum(interactions))))
        )

    def test_factorisation_machine_learns_nonlinear_interactions(self):
        features = to_sparse_rows(
            np.array([[1.0, 0, 1, 0], [1, 0, 0, 1], [0, 1, 1, 0], [0, 1, 0, 1]])
        )
        labels = np.array([1, 0, 0, 1])
        model = fit_factorisation_machine(
            [(features, labels)], width=4, rank=4, steps=400
        )
        assert model.probabilities(features) == pytest.approx(labels, abs=0.1)

    def test_held_out_recall_is_high_for_both_classes(self, spark, sample_dir):
        labels = dict(query(sample_dir, "SELECT doc_id, quality FROM labels"))
        scores = jobs.quality_scores(spark, sample_dir)
        assert "Exchange" not in get_physical_plan(scores)
        rows = [row for row in scores.collect() if row.held_out]
        for label in (0, 1):
            assert (
                np.mean(
                    [r.predicted == label for r in rows if labels.get(r[0]) == label]
                )
                >= 0.9
            )

    def test_edge_case_rows_and_labels_produce_scores_between_0_and_1(self, spark):
        rng = Random(0)
        rows = [(n, (junk, prose)[n % 2](rng, 60)) for n in range(120)]
        labels = [(n, n % 2) for n in range(80)] + [
            (0, 0),
            (80, None),
            (None, 1),
            (81, 7),
            (-1, 1),
        ]
        docs = with_conflicting_columns(
            make_df(spark, rows + edge_case_rows()), "score", "label", "metadata"
        )
        model = fit_quality_model(
            docs, make_df(spark, labels, LABEL_SCHEMA), ["label"], steps=150
        )
        scored = score_quality(docs, model).collect()
        assert len(scored) == docs.count() and all(
            0 <= row.score <= 1 for row in scored
        )
        scores = {row.doc_id: row.score for row in scored}
        assert [round(scores[n]) for n in range(80, 120)] == [0, 1] * 20
        assert scores[1_000] == scores[1_001]

    def test_empty_labels_produce_neutral_scores(self, spark):
        docs = make_df(spark, [(1, "some words"), (2, None)])
        model = fit_quality_model(docs, make_df(spark, [], LABEL_SCHEMA))
        assert [row.score for row in score_quality(docs, model).collect()] == [0.5, 0.5]


class TestLanguage:
    @pytest.mark.parametrize("context", ["   ", "tan", "xne", "qqq"])
    def test_probabilities_sum_to_one_for_any_context(self, context):
        model = kneser_ney.fit_character_model(pa.array([prose(Random(0), 200), "ta"]))
        ngrams = np.array(
            [[*map(ord, context), code_point] for code_point in range(4_096)], np.uint32
        )
        assert kneser_ney.compute_ngram_probabilities(
            [model], ngrams
        ).sum() == pytest.approx(1)

    def test_continuation_count_outweighs_frequency_in_unseen_context(self):
        model = kneser_ney.fit_character_model(pa.array(["xy " * 50 + "az bz cz dz"]))
        ngrams = np.array(
            [list(map(ord, ngram)) for ngram in ("qqqy", "qqqz")], np.uint32
        )
        ((frequent_prob, multi_context_prob),) = kneser_ney.compute_ngram_probabilities(
            [model], ngrams
        )
        assert multi_context_prob > 3 * frequent_prob

    def test_cross_entropy_is_independent_of_batching(self):
        rng = Random(0)
        models = [kneser_ney.fit_character_model(pa.array([prose(rng, 200)]))]
        texts = [prose(rng, 1_000) * 220, "", "Ta, NE 12 ri!", "ta ne ri"]
        batched, lengths = kneser_ney.compute_cross_entropies(models, pa.array(texts))
        unbatched = [
            kneser_ney.compute_cross_entropies(models, pa.array([text]))[0]
            for text in texts
        ]
        assert batched == pytest.approx(np.vstack(unbatched))
        assert batched[2] == batched[3] and lengths[1:].tolist() == [0, 9, 9]

    def test_held_out_documents_are_classified_correctly_and_accepted(
        self, spark, sample_dir
    ):
        expected = dict(query(sample_dir, "SELECT doc_id, lang FROM documents"))
        rows = [
            row
            for row in jobs.document_languages(spark, sample_dir).collect()
            if row.held_out
        ]
        assert np.mean([row.lang_pred == expected[row.doc_id] for row in rows]) >= 0.98
        assert np.mean([row.accepted for row in rows]) >= 0.98

    def test_unknown_languages_and_texts_without_letters_are_rejected(self, spark):
        rng, languages = Random(0), ["aa", "bb", "cc"]
        train_rows = [
            (n, prose(rng, 60, languages[n % 3]), languages[n % 3]) for n in range(150)
        ]
        train_rows += [(200, None, "aa"), (201, "123", "digits"), (202, "да же", None)]
        models = fit_language_models(make_df(spark, train_rows, TEXT_WITH_LANG_SCHEMA))
        assert models.names == languages

        test_rows = [
            (n, prose(rng, 40, lang)) for n, lang in enumerate([*languages, "unknown"])
        ]
        docs = with_conflicting_columns(
            make_df(spark, test_rows + edge_case_rows()), "score", "accepted", "lang"
        )
        rows = identify_languages(docs, models).collect()
        assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
        actual = {
            row.doc_id: (row.lang_pred, round(row.score), row.accepted) for row in rows
        }
        assert [actual[n] for n in range(3)] == [(lang, 1, True) for lang in languages]
        assert actual[3][0] in languages and actual[3][1:] == (0, False)
        assert {actual[n] for n in (1_000, 1_001, 1_002, 1_008)} == {("und", 0, False)}

    def test_empty_model_rejects_only_texts_without_letters(self, spark):
        docs = make_df(
            spark, [(1, "words", None), (2, "12", None)], TEXT_WITH_LANG_SCHEMA
        )
        rows = identify_languages(docs, fit_language_models(docs)).collect()
        assert [(row.lang_pred, row.accepted) for row in rows] == [
            ("und", True),
            ("und", False),
        ]
