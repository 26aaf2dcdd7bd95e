"""Performance review reports on employees and reviewers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantilla.functions.measures import exact_mean, exact_sum, ratio
from plantilla.model.periods import YEAR_END
from plantilla.model.source import EMPLOYEES, REVIEWS
from plantilla.operators.groups import top_n_per_key
from plantilla.operators.joins import lookup
from plantilla.reports.common import (
    exclude_self_reviews,
    deduplicate_daily_scores,
    read_employee_records,
)
from plantilla.sources.exports import read_source, read_snapshot, make_source_reader


def review_scores_by_half_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute review score statistics by department and half-year.

    Grouping sets count each group's reviews per employee and per score in one pass. Scores have at
    most 1,999 distinct values, so a small histogram gives the exact median and standard deviation.
    """
    review_date = F.col("fecha_evaluacion")
    score = F.col("calificacion")
    count = F.col("count")
    group_cols = ["departamento_id", "anio", "semestre"]
    histogram_cols = ["empleado_id", "calificacion"]
    histograms = (
        read_employee_records(
            make_source_reader(spark, source_dir), REVIEWS, "departamento_id"
        )
        .withColumns(
            {
                "anio": F.year(review_date),
                "semestre": F.when(F.month(review_date) <= 6, 1).otherwise(2),
            }
        )
        .groupingSets(
            [[*group_cols, name] for name in histogram_cols],
            *group_cols,
            *histogram_cols
        )
        .count()
    )
    review_count = F.sum(F.when(score.isNotNull(), count))
    score_sum = F.sum(score * count)
    variance_numerator = (
        review_count * F.sum(score * score * count) - score_sum * score_sum
    )
    return histograms.groupBy(group_cols).agg(
        review_count.alias("reviews"),
        F.count("empleado_id").alias("employees"),
        ratio(score_sum, review_count).alias("mean_score"),
        F.percentile(score, 0.5, frequency=count).alias("median_score"),
        F.sqrt(ratio(variance_numerator, review_count - 1) / review_count).alias(
            "score_stddev"
        ),
    )


def review_score_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each employee's score change between review dates and count consecutive declines.

    Scores are deduplicated to one row per employee and day, which bounds the window partition size.
    """
    review_date = F.col("fecha_evaluacion")
    score = F.col("calificacion")
    employee_window = Window.partitionBy("empleado_id").orderBy(review_date)
    no_decline = F.zeroifnull("score_change") >= 0
    streak_start = F.max(F.when(no_decline, F.col("position"))).over(employee_window)
    return (
        deduplicate_daily_scores(read_source(spark, source_dir, REVIEWS))
        .withColumns(
            {
                "score_change": score - F.lag(score).over(employee_window),
                "days_since": F.datediff(
                    review_date, F.lag(review_date).over(employee_window)
                ),
                "position": F.row_number().over(employee_window),
            }
        )
        .withColumn("declines", F.col("position") - streak_start)
        .drop("position")
    )


def top_performers(spark: SparkSession, source_dir: str, top_n: int = 5) -> DataFrame:
    """Return the `top_n` employees by mean score per department and year, excluding self-reviews.

    Ties are broken by review count, then by employee ID.
    """
    read_table = make_source_reader(spark, source_dir)
    scaled_score_sum = (exact_sum("calificacion") * 100).cast("decimal(16,0)")
    yearly_scores = (
        exclude_self_reviews(read_table(REVIEWS))
        .groupBy("empleado_id", F.year("fecha_evaluacion").alias("anio"))
        .agg(
            F.count("*").alias("reviews"),
            exact_mean("calificacion").alias("mean_score"),
            (scaled_score_sum / F.count("*")).alias("decimal_mean"),
        )
        .join(
            read_table(EMPLOYEES).select("empleado_id", "departamento_id"),
            "empleado_id",
        )
    )
    # Rank on the decimal mean (scale 21), since floating-point error could make equal means differ.
    rank_order = [F.desc("decimal_mean"), F.desc("reviews"), "empleado_id"]
    return top_n_per_key(
        yearly_scores, ["departamento_id", "anio"], rank_order, top_n
    ).select("departamento_id", "anio", "place", "empleado_id", "reviews", "mean_score")


def reviewer_leniency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each reviewer's mean score with other reviewers' mean for the same employees.

    The peer mean subtracts this reviewer's totals from the employee's, avoiding a pairwise join.
    """
    reviews = exclude_self_reviews(read_source(spark, source_dir, REVIEWS))
    reviewer_employee_totals = reviews.groupBy("evaluador_id", "empleado_id").agg(
        F.count("*").alias("own_count"), exact_sum("calificacion").alias("own_sum")
    )
    employee_totals = reviewer_employee_totals.groupBy("empleado_id").agg(
        F.sum("own_count").alias("all_count"), F.sum("own_sum").alias("all_sum")
    )
    own_count = F.col("own_count")
    own_sum = F.col("own_sum")
    peer_score = ratio(F.col("all_sum") - own_sum, F.col("all_count") - own_count)
    has_peers = F.col("all_count") > own_count
    comparable_count = F.sum(F.when(has_peers, own_count).otherwise(0))
    return (
        lookup(reviewer_employee_totals, employee_totals, "empleado_id")
        .groupBy("evaluador_id")
        .agg(
            F.sum(own_count).alias("reviews"),
            F.count("*").alias("employees"),
            comparable_count.alias("comparable_reviews"),
            ratio(F.sum(F.when(has_peers, own_sum)), comparable_count).alias(
                "own_mean"
            ),
            ratio(F.sum(peer_score * own_count), comparable_count).alias("peer_mean"),
        )
    )


def overdue_reviews(
    spark: SparkSession, source_dir: str, as_of: date = YEAR_END.date()
) -> DataFrame:
    """Return current employees with no review in the year before `as_of`, ignoring self-reviews.

    `days_waiting` counts from the last review, or from the hire date if there is none.
    """
    last_reviews = (
        exclude_self_reviews(read_source(spark, source_dir, REVIEWS))
        .where(F.col("fecha_evaluacion") < as_of)
        .groupBy("empleado_id")
        .agg(F.max("fecha_evaluacion").alias("last_review"))
    )
    last_review = F.col("last_review")
    return (
        read_snapshot(spark, source_dir, EMPLOYEES)
        .join(last_reviews, "empleado_id", "left")
        .where(last_review.isNull() | (last_review < F.add_months(F.lit(as_of), -12)))
        .select(
            "empleado_id",
            "jefe_id",
            "departamento_id",
            last_review,
            F.datediff(
                F.lit(as_of), F.coalesce(last_review, "fecha_contratacion")
            ).alias("days_waiting"),
        )
    )
