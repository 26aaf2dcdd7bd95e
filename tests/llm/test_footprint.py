"""Test the driver-side resource usage of the corpus operators on synthetic texts."""

import pickle
from random import Random
from unittest.mock import Mock

import pytest
from tokenizers import Tokenizer

from plantilla.llm import jobs, tokens
from plantilla.llm.language import fit_language_models
from plantilla.llm.packing import tokenize_into_pieces
from plantilla.llm.quality import fit_quality_model
from tests.llm.corpus import make_df, junk, prose
from tests.llm.test_classifiers import LABEL_SCHEMA, TEXT_WITH_LANG_SCHEMA
from tests.llm.test_tokens import tokenizer_file
from tests.traffic import measured


def test_language_model_training_runs_few_spark_jobs(spark):
    rng, languages = Random(0), ["aa", "bb", "cc"]
    rows = [(n, prose(rng, 60, languages[n % 3]), languages[n % 3]) for n in range(150)]
    docs = make_df(spark, rows, TEXT_WITH_LANG_SCHEMA).localCheckpoint()
    with measured(spark) as metrics:
        assert fit_language_models(docs).names == languages
    assert metrics.jobs <= 11


def test_rejects_more_languages_than_sample_rows(spark):
    docs = make_df(
        spark, [(n, "words", f"l{n}") for n in range(5)], TEXT_WITH_LANG_SCHEMA
    )
    with pytest.raises(ValueError, match="cannot learn"):
        fit_language_models(docs, max_rows=4)


def test_quality_model_omits_weights_for_unseen_features(spark):
    rng = Random(0)
    docs = make_df(spark, [(n, (junk, prose)[n % 2](rng, 60)) for n in range(40)])
    labels = make_df(spark, [(n, n % 2) for n in range(40)], LABEL_SCHEMA)
    assert len(pickle.dumps(fit_quality_model(docs, labels, steps=10))) < 2**21


def test_packing_tokenizer_is_loaded_only_on_executors(spark, monkeypatch):
    loader_spy = Mock(wraps=tokens._library)
    monkeypatch.setattr(tokens, "_library", loader_spy)
    text = "One, two. Three"
    (piece,) = tokenize_into_pieces(
        make_df(spark, [(1, text)]), jobs.PACKING_TOKENIZER, 2, 64
    ).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file(jobs.PACKING_TOKENIZER))
    assert piece.length == len(tokenizer.encode(text, add_special_tokens=False)) + 1
    assert loader_spy.call_count == 0


def test_vocabulary_validation_matches_on_executor_and_driver(spark, tmp_path):
    for name in (jobs.PACKING_TOKENIZER, jobs.COUNTING_TOKENIZER):
        assert tokens.read_vocabulary(name, spark) == tokens.read_vocabulary(name)
    tokenizer = Tokenizer.from_file(tokenizer_file(jobs.PACKING_TOKENIZER))
    tokenizer.add_tokens(["new york"])
    tokenizer.save(str(tmp_path / "phrases.json"))
    with pytest.raises(ValueError, match="word by word"):
        tokenize_into_pieces(make_df(spark, []), str(tmp_path / "phrases.json"), 2, 64)
