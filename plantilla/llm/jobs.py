"""Corpus jobs that run each operator with its production settings on a source directory.

The directory holds the Parquet tables `documents` (doc_id, text, lang, source, n_chars), `labels`
(doc_id, quality) and `embeddings` (vec_id, embedding, label). Each model excludes one fold of the
documents from training, flagged as `held_out`, for evaluation.
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm.embeddings import find_near_duplicate_vectors
from plantilla.llm.language import (
    LanguageModels,
    fit_language_models,
    identify_languages,
)
from plantilla.llm.mixing import Mix, Source, mix_sources
from plantilla.llm.packing import pack_pieces, tokenize_into_pieces
from plantilla.llm.quality import QualityModel, fit_quality_model, score_quality
from plantilla.llm.scoring import fit_corpus_model, score_documents
from plantilla.llm.simhash import find_near_duplicate_groups
from plantilla.llm.token_counts import count_tokens

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

MIN_QUALITY = 0.3
QUALITY_METADATA = ["floor(log2(n_chars))"]

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_PASSES = 2

COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4_096

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_LENGTH = 1_024


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def is_in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string maps to `fold`. Null ids return false."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold).alias("held_out")


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, source_dir))
    hex_digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_digits.alias("fingerprint"), "component_id")


def build_production_mix(docs: DataFrame) -> Mix:
    """Build a mix of 150% of the corpus, cycling source weights 5, 2 and 1, in at most two passes."""

    def assign_weights(sources: Sequence[Source]) -> dict[Source, float]:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return mix_sources(docs, assign_weights, MIX_VOLUME, MAX_PASSES)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words that the production mix takes from each document."""
    return build_production_mix(read_table(spark, source_dir, "documents")).documents


def quality_model(spark: SparkSession, source_dir: str) -> QualityModel:
    """Fit the quality model on the labelled documents, excluding the holdout fold."""
    labels = read_table(spark, source_dir, "labels").where(~_is_quality_holdout())
    return fit_quality_model(
        read_table(spark, source_dir, "documents"), labels, QUALITY_METADATA
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality, and predict 1 if the score is at least 0.3."""
    docs = read_table(spark, source_dir, "documents")
    scored = score_quality(docs, quality_model(spark, source_dir))
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", _is_quality_holdout(), "score", predicted)


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Within each label, group the vectors connected by a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))


def text_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's log10 probability under the corpus model and a unigram baseline."""
    docs = _read_texts(spark, source_dir).select("*", is_in_fold(7, 2))
    model = fit_corpus_model(docs.where(~F.col("held_out")))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over 4,096 tokens."""
    token_counts = count_tokens(
        _read_texts(spark, source_dir), COUNTING_TOKENIZER
    ).drop("text")
    return token_counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each piece of `docs` to a sequence, replacing its token ids with a checksum."""
    pieces = tokenize_into_pieces(docs, PACKING_TOKENIZER, END_ID, SEQUENCE_LENGTH)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences, heuristically minimising their number."""
    return build_packing_plan(_read_texts(spark, source_dir))


def train_language_models(docs: DataFrame) -> LanguageModels:
    """Fit the language models on `docs`, excluding the holdout fold."""
    return fit_language_models(docs.where(~_is_language_holdout()))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, with its probability and an `accepted` flag."""
    docs = read_table(spark, source_dir, "documents")
    predictions = identify_languages(docs, train_language_models(docs))
    return predictions.select(
        "doc_id", _is_language_holdout(), "lang_pred", "score", "accepted"
    )


def _read_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents").select("doc_id", "text")


def _is_quality_holdout() -> Column:
    return is_in_fold(5, 0)


def _is_language_holdout() -> Column:
    return is_in_fold(4, 2)
