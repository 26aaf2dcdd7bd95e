"""Estimate expected salary by regression on position and tenure."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.functions.measures import ratio
from plantilla.model.periods import SNAPSHOT_TIME
from plantilla.model.source import EMPLOYEES
from plantilla.operators.joins import lookup
from plantilla.sources.exports import read_source
from plantilla.sources.scratch import materialize


def expected_salary(
    spark: SparkSession, source_dir: str, as_of: date = SNAPSHOT_TIME.date()
) -> DataFrame:
    """Fit log salary by least squares and compare each positive salary with its fitted value.

    The model has an intercept per position and one slope for tenure. That slope is the pooled
    within-position slope, so a single aggregation computes it for any number of positions.
    """
    paid_employees = (
        read_source(spark, source_dir, EMPLOYEES)
        .where(F.col("salario_actual") > 0)
        .withColumn("tenure", F.datediff(F.lit(as_of), "fecha_contratacion"))
        .withColumn("log_salary", F.ln("salario_actual"))
    )
    position_stats = materialize(
        paid_employees.groupBy("puesto_id").agg(
            F.avg("tenure").alias("mean_tenure"),
            F.avg("log_salary").alias("mean_log_salary"),
            F.regr_sxx("log_salary", "tenure").alias("spread"),
            F.regr_sxy("log_salary", "tenure").alias("joint_spread"),
        )
    )
    slope = position_stats.agg(
        F.zeroifnull(ratio(F.sum("joint_spread"), F.sum("spread")))
    ).scalar()
    fitted = F.col("mean_log_salary") + slope * (F.col("tenure") - F.col("mean_tenure"))
    return (
        lookup(paid_employees, position_stats, "puesto_id")
        .select(
            "empleado_id",
            "puesto_id",
            "salario_actual",
            F.exp(fitted).alias("expected"),
        )
        .withColumn("pay_ratio", ratio(F.col("salario_actual"), F.col("expected")))
    )
