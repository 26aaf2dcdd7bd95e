"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the source directory. Its output is
checkpointed to the shared directory as Parquet, so a failure recomputes at most one stage. All
stages except the last return only the five `documents` columns. Every stage supports empty input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm import jobs
from plantilla.llm.jobs import DOCUMENT_COLUMNS
from plantilla.llm.language import identify_languages
from plantilla.llm.mixing import select_mixed_documents
from plantilla.llm.quality import score_quality
from plantilla.llm.simhash import drop_near_duplicates
from plantilla.sources.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scoring below 0.3, using a model trained on the labelled documents in `sf_dir`.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    scored = score_quality(docs, jobs.quality_model(spark, sf_dir))
    return scored.where(F.col("score") >= jobs.MIN_QUALITY).select(DOCUMENT_COLUMNS)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain no letters or match none of the language models trained on `docs`.

    The filter does not check a row's own `lang` value, null or otherwise. Duplicate rows are either
    all kept or all dropped.
    """
    identified = identify_languages(docs, jobs.train_language_models(docs))
    return identified.where("accepted").select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster.

    Exact duplicates share a cluster, as do all texts without words.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting each row zero, one or two times.

    A null source is treated as a separate source. Rows without words are never sampled.
    """
    return select_mixed_documents(
        docs.select(DOCUMENT_COLUMNS), jobs.build_production_mix(docs)
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's chunks into sequences. Duplicate rows are packed once per occurrence."""
    return jobs.build_packing_plan(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
