"""Forecast monthly absences by department."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantilla.functions.measures import ratio
from plantilla.model.periods import MID_YEAR, REPORT_PERIOD, Period
from plantilla.reports.absences import department_months
from plantilla.sources.exports import make_source_reader
from plantilla.sources.scratch import materialize


def absence_forecast(
    spark: SparkSession,
    source_dir: str,
    period: Period = REPORT_PERIOD,
    forecast_from: date = MID_YEAR.date(),
) -> DataFrame:
    """Return forecast and actual monthly absences per department from `forecast_from` onwards.

    Only the earlier months of `period` are used for training. Most departments are too small to
    estimate their own seasonality, so the forecast is top-down: the company total is the mean of
    the same month in earlier years (or of all months, if there is none), and is allocated to
    departments by their historical share.
    """
    monthly = materialize(
        department_months(make_source_reader(spark, source_dir), period)
    )
    is_history = F.col("month_start") < forecast_from
    history = monthly.where(is_history)
    monthly_mean = (F.sum("absences") / F.count_distinct("month_start")).alias(
        "per_month"
    )
    seasonal_means = history.groupBy(F.month("month_start").alias("season")).agg(
        monthly_mean
    )
    company_total = history.agg(F.sum("absences")).scalar()

    department_window = Window.partitionBy("departamento_id")
    past_absences = F.when(is_history, F.col("absences"))
    seasonal_forecast = ratio(F.col("past_total"), company_total) * F.col("per_month")
    return (
        monthly.withColumns(
            {
                "past_total": F.sum(past_absences).over(department_window),
                "past_mean": F.avg(past_absences).over(department_window),
                "season": F.month("month_start"),
            }
        )
        .where(~is_history)
        .join(seasonal_means, "season", "left")
        .select(
            "departamento_id",
            "month_start",
            F.col("absences").alias("actual"),
            F.coalesce(seasonal_forecast, "past_mean", F.lit(0.0)).alias("forecast"),
        )
    )
