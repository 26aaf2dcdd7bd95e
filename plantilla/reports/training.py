"""Reports on training cost, completion rates and effect on review scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.functions.measures import exact_mean, exact_sum, money_total, ratio
from plantilla.functions.text import is_completed
from plantilla.model.source import COURSES, ENROLMENTS, REVIEWS
from plantilla.operators.cooccurrence import count_cooccurrences
from plantilla.operators.intervals import with_surrounding_values
from plantilla.operators.joins import lookup
from plantilla.reports.common import deduplicate_daily_scores, read_employee_records
from plantilla.sources.exports import read_source, make_source_reader


def course_completion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report completion rate, mean score and median days to complete for every course.

    Enrolments are pre-aggregated by course and completion date, so the exact median processes at
    most one value per date, however large the course is.
    """
    read_table = make_source_reader(spark, source_dir)
    daily_totals = (
        read_table(ENROLMENTS)
        .groupBy("capacitacion_id", "fecha_completado")
        .agg(
            F.count("*").alias("enrolments"),
            F.count_if(is_completed("estado")).alias("completed"),
            F.count("fecha_completado").alias("dated"),
            F.count("calificacion").alias("scored"),
            exact_sum("calificacion").alias("score_sum"),
        )
    )
    count_cols = ["enrolments", "completed", "dated"]
    days_to_complete = F.datediff("fecha_completado", "fecha_inicio")
    return (
        read_table(COURSES)
        .join(daily_totals, "capacitacion_id", "left")
        .fillna(0, count_cols)
        .groupBy("capacitacion_id", "nombre")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            ratio(F.sum("completed"), F.sum("enrolments")).alias("completion_rate"),
            ratio(F.sum("score_sum"), F.sum("scored")).alias("mean_score"),
            F.percentile(days_to_complete, 0.5, frequency=F.col("dated")).alias(
                "median_days"
            ),
        )
    )


def training_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate enrolment cost and training days by employee department, provider and year.

    Incomplete enrolments are charged in full. Courses with a null price add no cost.
    """
    read_table = make_source_reader(spark, source_dir)
    return (
        read_employee_records(read_table, ENROLMENTS, "departamento_id")
        .transform(lookup, read_table(COURSES), "capacitacion_id")
        .groupBy("departamento_id", "proveedor", F.year("fecha_inicio").alias("anio"))
        .agg(
            F.count("*").alias("enrolments"),
            F.count_distinct("empleado_id").alias("employees"),
            F.sum("duracion_dias").alias("training_days"),
            F.count_if(F.col("costo").isNull()).alias("unpriced"),
            money_total("costo").alias("total_cost"),
            money_total(F.when(~is_completed("estado"), F.col("costo"))).alias(
                "unfinished_cost"
            ),
        )
    )


def training_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the review scores immediately before and after completion, per course."""
    read_table = make_source_reader(spark, source_dir)
    completions = (
        read_table(ENROLMENTS)
        .where(F.col("fecha_completado").isNotNull())
        .select(
            "capacitacion_id", "empleado_id", F.col("fecha_completado").alias("day")
        )
    )
    scores = deduplicate_daily_scores(read_table(REVIEWS)).withColumnRenamed(
        "fecha_evaluacion", "day"
    )
    return (
        with_surrounding_values(
            completions, scores, ["empleado_id", "day"], "calificacion"
        )
        .dropna(subset=["before", "after"])
        .groupBy("capacitacion_id")
        .agg(
            F.count("*").alias("pairs"),
            exact_mean("before").alias("mean_before"),
            exact_mean("after").alias("mean_after"),
            F.count_if(F.col("after") > F.col("before")).alias("improved"),
            F.count_if(F.col("after") < F.col("before")).alias("worsened"),
        )
    )


def course_pairs(
    spark: SparkSession, source_dir: str, min_support: int = 5
) -> DataFrame:
    """Return course pairs with at least `min_support` employees enrolled in both.

    A `lift` above 1 means the courses co-occur more often than expected under independence.
    """
    enrolments = read_source(spark, source_dir, ENROLMENTS)
    learner_count = enrolments.agg(F.count_distinct("empleado_id")).scalar()
    share_of_a = F.col("shared") / F.col("holders_a")
    return count_cooccurrences(
        enrolments, "empleado_id", "capacitacion_id", min_support
    ).select(
        F.col("item_a").alias("course_a"),
        F.col("item_b").alias("course_b"),
        "shared",
        share_of_a.alias("share_of_a"),
        (F.col("shared") / F.col("holders_b")).alias("share_of_b"),
        (share_of_a * learner_count / F.col("holders_b")).alias("lift"),
    )
