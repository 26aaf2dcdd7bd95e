"""Test cached tokenization and token counts against reference tokenizers run on full texts."""

import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plantilla.llm import jobs
from plantilla.llm.token_counts import count_tokens
from plantilla.llm.tokens import CachingEncoder, read_vocabulary
from tests.comparison import assert_same_rows, query
from tests.llm.corpus import make_df, edge_case_rows, prose, with_conflicting_columns
from tests.plan_checks import get_physical_plan

TEXT_FRAGMENTS = [*" \n\t\r\x0b\x1c\x85  　▁", "  ", *"a1.,;é漢😀", "'s", "the", "<s>"]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]), max_size=25
).map("".join)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_counts(rows):
    tokenizer = SentencePieceProcessor(
        model_file=tokenizer_file(jobs.COUNTING_TOKENIZER)
    )
    return [
        (i, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for i, text in rows
    ]


@pytest.fixture(
    scope="module",
    params=["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"],
)
def encoder(request):
    """Return an encoder with a cache small enough to force frequent resets."""
    return CachingEncoder(read_vocabulary(request.param), capacity=64)


@settings(deadline=None, max_examples=150)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=6))
def test_pre_token_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.ids(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == list(map(encoder.library.encode_text, texts))


def test_rejects_vocabulary_with_multi_word_token(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file(jobs.PACKING_TOKENIZER))
    tokenizer.add_tokens(["new york"])
    tokenizer.save(str(tmp_path / "phrases.json"))
    with pytest.raises(ValueError, match="word by word"):
        read_vocabulary(str(tmp_path / "phrases.json"))


def test_counts_sample_corpus_tokens_exactly_without_shuffle(spark, sample_dir):
    totals = jobs.token_totals(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(totals)
    expected = expected_counts(query(sample_dir, "SELECT doc_id, text FROM documents"))
    assert_same_rows(totals.collect(), [(*row, row[2] > 4_096) for row in expected])


@pytest.mark.parametrize(
    "rows", [[], [*edge_case_rows(), (1, prose(Random(1), 500, "bb"))]], ids=len
)
def test_counts_tokens_in_edge_case_rows_across_both_tiers(spark, rows):
    docs = with_conflicting_columns(make_df(spark, rows), "n_tokens")
    actual = count_tokens(docs, jobs.COUNTING_TOKENIZER, table_size=20)
    assert_same_rows(actual.drop("text").collect(), expected_counts(rows))
