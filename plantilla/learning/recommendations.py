"""Recommend courses to employees using item-based collaborative filtering."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.concurrency import run_concurrently
from plantilla.model.periods import MID_YEAR
from plantilla.model.source import ENROLMENTS
from plantilla.operators.cooccurrence import count_cooccurrences
from plantilla.operators.groups import top_n_per_key
from plantilla.operators.joins import lookup, union_all
from plantilla.operators.numbering import number_rows
from plantilla.session import get_shuffle_partitions
from plantilla.sources.exports import read_source
from plantilla.sources.scratch import materialize

# Added to a course's enrolment count to shrink similarity scores with low support.
SHRINKAGE = 5

_ENROLMENT_KEY = list(ENROLMENTS.key)
# Scores are fixed-point integers in this unit, so their sums do not depend on row order.
_SCORE_UNIT = 1e-12
# A course's score for itself. It dominates any sum, so courses already taken are never recommended.
_TAKEN_SENTINEL = -(2**62)
_LANE_COLUMNS = [f"lane_{i}" for i in range(32)]


def recommend_courses(enrolments: DataFrame, top_n: int) -> DataFrame:
    """Recommend to every enrolled employee `top_n` courses that they have not taken.

    Uses an item-based model on all co-enrolments. The similarity of course A to course B is the
    smoothed fraction of A's learners who also took B. An employee's `score` for B is the sum of
    those similarities over the courses they took. All other courses score 0 and are ranked by
    popularity, so everyone gets a full list unless there are no courses left.
    """
    taken = materialize(enrolments.select(_ENROLMENT_KEY))
    popularity = taken.groupBy("capacitacion_id").count()
    similarities, ranking = run_concurrently(
        taken.sparkSession,
        lambda: materialize(_compute_neighbour_scores(taken)),
        lambda: number_rows(
            popularity, [F.desc("count"), "capacitacion_id"], "rank"
        ).rows,
    )
    top_scores = _get_top_scores(
        taken, materialize(_pivot_scores_into_bands(similarities, ranking)), top_n
    )
    scored = materialize(lookup(top_scores, ranking.drop("count"), "rank"))
    candidates = union_all(
        [scored, _get_popular_fallbacks(taken, scored, ranking, top_n)]
    )
    order_by = [F.desc("score"), "rank", "capacitacion_id"]
    return top_n_per_key(candidates, ["empleado_id"], order_by, top_n).select(
        "empleado_id",
        "place",
        "capacitacion_id",
        (F.col("score") * _SCORE_UNIT).alias("score"),
    )


def course_recommendations(
    spark: SparkSession,
    source_dir: str,
    top_n: int = 5,
    holdout_start: date = MID_YEAR.date(),
) -> DataFrame:
    """Recommend courses, holding out enrolments completed on or after `holdout_start`.

    Mandatory courses, defined as those taken by over half of all learners, are excluded because
    they carry no preference signal.
    """
    enrolments = read_source(spark, source_dir, ENROLMENTS)
    learner_count = enrolments.agg(F.count_distinct("empleado_id")).scalar()
    enrolment_counts = enrolments.groupBy("capacitacion_id").count()
    mandatory = materialize(enrolment_counts.where(F.col("count") * 2 > learner_count))
    completion_date = F.col("fecha_completado")
    training = enrolments.where(
        completion_date.isNull() | (completion_date < holdout_start)
    )
    return recommend_courses(
        lookup(training, mandatory, "capacitacion_id", "left_anti"), top_n
    )


def _compute_neighbour_scores(taken: DataFrame) -> DataFrame:
    """Return the similarity `score` of each course to every `neighbour` sharing a learner."""
    directed_pairs = F.array(
        [
            F.struct(
                F.col(f"item_{src}").alias("capacitacion_id"),
                F.col(f"item_{dst}").alias("neighbour"),
                F.expr(
                    f"ceil(shared / (holders_{src} + {SHRINKAGE}) / {_SCORE_UNIT})"
                ).alias("score"),
            )
            for src, dst in ("ab", "ba")
        ]
    )
    return count_cooccurrences(taken, *_ENROLMENT_KEY, minimum=1).select(
        F.inline(directed_pairs)
    )


def _pivot_scores_into_bands(similarities: DataFrame, ranking: DataFrame) -> DataFrame:
    """Pivot neighbour scores into lane columns, one row per course and `band` of consecutive ranks.

    Aggregating a wide row costs little more than aggregating one score. Empty bands are omitted.
    """
    ranks = ranking.select(F.col("capacitacion_id").alias("neighbour"), "rank")
    self_scores = ranks.selectExpr(
        "neighbour AS capacitacion_id", "neighbour", f"{_TAKEN_SENTINEL} AS score"
    )
    lane = F.col("rank") % len(_LANE_COLUMNS)
    scores = (
        F.when(lane == i, F.col("score")).otherwise(0)
        for i in range(len(_LANE_COLUMNS))
    )
    return (
        lookup(union_all([similarities, self_scores]), ranks, "neighbour")
        .groupBy("capacitacion_id", (F.col("rank") - lane).alias("band"))
        .agg(
            *(
                F.sum(score).alias(name)
                for score, name in zip(scores, _LANE_COLUMNS, strict=True)
            )
        )
    )


def _get_top_scores(taken: DataFrame, bands: DataFrame, top_n: int) -> DataFrame:
    """Return the `rank` of up to `top_n` untaken courses per employee with a positive `score`."""
    # An employee has at most one row per course. Repartitioning by employee before the join fans
    # out lets the scores be summed and ranked without another shuffle. The partition count is
    # explicit to prevent AQE from coalescing partitions that are about to grow.
    band_sums = (
        taken.repartition(get_shuffle_partitions(taken.sparkSession), "empleado_id")
        .transform(lookup, bands, "capacitacion_id")
        .groupBy("empleado_id", "band")
        .agg(F.array([F.sum(name) for name in _LANE_COLUMNS]).alias("scores"))
    )
    # The top N scores must lie in the N bands with the highest maximum score.
    scores = (
        top_n_per_key(
            band_sums, ["empleado_id"], [F.array_max("scores").desc(), "band"], top_n
        )
        .select("empleado_id", "band", F.posexplode("scores").alias("lane", "score"))
        .where(F.col("score") > 0)
        .select("empleado_id", (F.col("band") + F.col("lane")).alias("rank"), "score")
    )
    return top_n_per_key(
        scores, ["empleado_id"], [F.desc("score"), "rank"], top_n
    ).drop("place")


def _get_popular_fallbacks(
    taken: DataFrame, scored: DataFrame, ranking: DataFrame, top_n: int
) -> DataFrame:
    """Return popular fallback courses for employees with fewer than `top_n` recommendations.

    Each of an employee's first `top_n` available ranks lies within `top_n` positions of the top or
    of a course already taken or recommended, so only those positions are checked.
    """
    excluded_courses = union_all([taken, scored]).select(_ENROLMENT_KEY)
    full_lists = scored.groupBy("empleado_id").count().where(F.col("count") == top_n)
    excluded_ranks = (
        lookup(excluded_courses, full_lists, "empleado_id", "left_anti")
        .transform(lookup, ranking, "capacitacion_id")
        .select("empleado_id", F.col("rank").alias("occupied"))
    )
    excluded = F.col("occupied")
    candidates = F.concat(
        F.sequence(F.lit(1), F.lit(top_n)), F.sequence(excluded, excluded + top_n)
    )
    return (
        excluded_ranks.withColumn("rank", F.explode(candidates))
        .groupBy("empleado_id", "rank")
        .agg(F.every(F.col("rank") != excluded).alias("free"))
        .where("free")
        .transform(lookup, ranking, "rank")
        .select(*_ENROLMENT_KEY, "rank", F.lit(0).alias("score"))
    )
