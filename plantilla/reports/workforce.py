"""Workforce reports on headcount, demographics, hires, transfers and turnover."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantilla.functions.dates import completed_years, month_start
from plantilla.functions.logic import first_matching_label
from plantilla.functions.measures import exact_mean, money_total, ratio
from plantilla.functions.text import normalize_text
from plantilla.model.periods import FEED_PERIOD, SNAPSHOT_TIME, Period
from plantilla.model.source import ABSENCES, COURSES, EMPLOYEES, ENROLMENTS, REVIEWS
from plantilla.operators.changes import (
    CHANGE_ORDER,
    get_first_deletion_dates,
    is_deletion,
    get_latest_changes,
)
from plantilla.operators.intervals import per_month
from plantilla.operators.joins import lookup
from plantilla.operators.ordering import (
    find_skewed_keys,
    slice_skewed_keys,
    with_previous,
)
from plantilla.sources.exports import (
    read_changes,
    read_employee_events,
    read_source,
    make_source_reader,
)

_MOVEMENT_COLUMNS = ("joiners", "leavers", "moved_in", "moved_out")


def get_column_changes(
    spark: SparkSession, source_dir: str, column: str, *extra_cols: str
) -> DataFrame:
    """Return employee events that change `column`, excluding hires, rehires and deletions.

    The `previous` struct holds the prior values of `column` and `extra_cols`. Skewed keys stay
    split into ordered slices, so `with_previous` can be applied to the result again.
    """
    events = read_employee_events(spark, source_dir, [column, *extra_cols])
    skewed_keys = find_skewed_keys(events, "empleado_id")
    sliced_events = slice_skewed_keys(
        events.distinct(), "empleado_id", CHANGE_ORDER, skewed_keys
    )
    transitions = with_previous(
        sliced_events, "empleado_id", CHANGE_ORDER, ["operacion", column, *extra_cols]
    )
    remains_employed = ~is_deletion() & ~is_deletion("previous.operacion")
    return transitions.where(
        remains_employed & (F.col(column) != F.col("previous")[column])
    )


def turnover_monthly(
    spark: SparkSession, source_dir: str, period: Period = FEED_PERIOD
) -> DataFrame:
    """Report each department's monthly headcount, joiners, leavers, transfers and turnover.

    Only each month's opening and closing states are compared. Headcounts are running sums of
    the movements, which avoids generating a row per employee per month.
    """
    movements = _get_month_end_movements(
        read_employee_events(spark, source_dir, ["departamento_id"]), period
    )
    origin = F.col("origin")
    destination = F.col("destination")

    def build_flow(
        department: Column,
        other_department: Column,
        hire_or_exit_label: str,
        transfer_label: str,
    ) -> Column:
        flow_type = F.when(other_department.isNull(), hire_or_exit_label).otherwise(
            transfer_label
        )
        return F.struct(department.alias("departamento_id"), flow_type.alias("flow"))

    flow_structs = F.array(
        build_flow(destination, origin, "joiners", "moved_in"),
        build_flow(origin, destination, "leavers", "moved_out"),
    )
    flow_counts = (
        movements.select("month_start", F.inline(flow_structs))
        .where(F.col("departamento_id").isNotNull())
        .groupBy("departamento_id", F.col("month_start").alias("flow_month"), "flow")
        .count()
    )
    net_change = F.when(F.col("flow").isin("joiners", "moved_in"), 1).otherwise(
        -1
    ) * F.col("count")
    flow_month = F.col("flow_month")
    month = F.col("month_start")

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    return (
        per_month(flow_counts, period)
        .groupBy("month_start", "departamento_id")
        .agg(
            sum_if(flow_month < month, net_change).alias("opening"),
            *(
                sum_if(
                    (flow_month == month) & (F.col("flow") == name), F.col("count")
                ).alias(name)
                for name in _MOVEMENT_COLUMNS
            ),
            sum_if(flow_month <= month, net_change).alias("closing"),
        )
        .where(F.col("opening") + F.col("closing") > 0)
        .withColumn(
            "turnover", ratio(F.col("leavers") * 2, F.col("opening") + F.col("closing"))
        )
    )


def hire_cohort_retention(
    spark: SparkSession, source_dir: str, period: Period = FEED_PERIOD
) -> DataFrame:
    """Compute monthly retention by hire-year cohort. Rehires do not count as retained."""
    departures = get_first_deletion_dates(
        read_changes(spark, source_dir, EMPLOYEES), EMPLOYEES.key
    )
    cohorts = (
        read_source(spark, source_dir, EMPLOYEES)
        .join(departures, "empleado_id", "left")
        .groupBy(
            F.year("fecha_contratacion").alias("hire_year"),
            month_start("deleted_on").alias("left_in"),
        )
        .count()
    )
    departure_month = F.col("left_in")
    month = F.col("month_start")
    employee_count = F.col("count")
    return (
        per_month(cohorts, period)
        .groupBy("hire_year", "month_start")
        .agg(
            F.sum(employee_count).alias("cohort_size"),
            F.sum(F.when(departure_month == month, employee_count).otherwise(0)).alias(
                "leavers"
            ),
            F.sum(F.when(departure_month <= month, 0).otherwise(employee_count)).alias(
                "retained"
            ),
        )
        .withColumn("retention", F.col("retained") / F.col("cohort_size"))
    )


def department_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the transfer count and net flow for each origin and destination department."""
    department_cols = ("from_department", "to_department")
    bidirectional_total = F.sum("transfers").over(
        Window.partitionBy(F.least(*department_cols), F.greatest(*department_cols))
    )
    return (
        get_column_changes(spark, source_dir, "departamento_id")
        .groupBy(
            F.col("previous.departamento_id").alias("from_department"),
            F.col("departamento_id").alias("to_department"),
        )
        .agg(
            F.count("*").alias("transfers"),
            F.count_distinct("empleado_id").alias("employees"),
        )
        .withColumn("net_flow", F.col("transfers") * 2 - bidirectional_total)
    )


def workforce_demographics(
    spark: SparkSession, source_dir: str, as_of: date = SNAPSHOT_TIME.date()
) -> DataFrame:
    """Build a cube of headcount, payroll and tenure by department, gender and age group.

    A null in a dimension column marks a subtotal over all of its values.
    """
    age = completed_years("fecha_nacimiento", as_of)
    employees = read_source(spark, source_dir, EMPLOYEES).withColumns(
        {
            "gender": F.coalesce(
                F.nullif(normalize_text("genero"), F.lit("")), F.lit("unknown")
            ),
            "age_group": first_matching_label(
                {"under_30": age < 30, "30_to_49": age < 50}, "50_plus"
            ),
        }
    )
    dimensions = ["departamento_id", "gender", "age_group"]
    # Pre-aggregate to the cube's finest grain, since it expands each input row into eight.
    base_totals = employees.groupBy(dimensions).agg(
        F.count("*").alias("headcount"),
        F.sum("salario_actual").alias("payroll"),
        F.sum(F.datediff(F.lit(as_of), "fecha_contratacion")).alias("tenure_days"),
    )
    return base_totals.cube(dimensions).agg(
        F.sum("headcount").alias("headcount"),
        money_total("payroll").alias("payroll"),
        ratio(F.sum("tenure_days"), F.sum("headcount")).alias("mean_tenure_days"),
    )


def with_record_totals(
    employees: DataFrame,
    absences: DataFrame,
    reviews: DataFrame,
    enrolments: DataFrame,
    *training_measures: Column,
) -> DataFrame:
    """Add per-employee absence, review and enrolment aggregates, plus any `training_measures`.

    Each input is aggregated before joining, which avoids fan-out and lets the joins share one
    partitioning. Employees with no records get zero counts and null scores.
    """
    absence_totals = absences.groupBy("empleado_id").agg(
        F.count("*").alias("absences"),
        F.sum("dias_totales").alias("absence_days"),
        F.count_if(~F.col("justificada")).alias("unjustified"),
    )
    review_totals = reviews.groupBy("empleado_id").agg(
        F.count("*").alias("reviews"),
        exact_mean("calificacion").alias("mean_score"),
        F.max_by("calificacion", F.struct("fecha_evaluacion", "evaluacion_id")).alias(
            "last_score"
        ),
    )
    training_totals = enrolments.groupBy("empleado_id").agg(
        F.count("*").alias("enrolments"),
        F.count("fecha_completado").alias("completions"),
        *training_measures,
    )
    for totals in (absence_totals, review_totals, training_totals):
        employees = employees.join(totals, "empleado_id", "left")
    return employees.fillna(
        0,
        [
            "absences",
            "absence_days",
            "unjustified",
            "reviews",
            "enrolments",
            "completions",
        ],
    )


def employee_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per employee with absence, review and training metrics."""
    read_table = make_source_reader(spark, source_dir)
    prices = read_table(COURSES).select("capacitacion_id", "costo")
    return with_record_totals(
        read_table(EMPLOYEES).select("empleado_id", "departamento_id"),
        read_table(ABSENCES),
        read_table(REVIEWS),
        lookup(read_table(ENROLMENTS), prices, "capacitacion_id", "left"),
        money_total("costo").alias("training_cost"),
    ).fillna(0, ["training_cost"])


def _get_month_end_movements(events: DataFrame, period: Period) -> DataFrame:
    """Return changes in each employee's month-end department, from `origin` to `destination`.

    Null means not employed. All events before `period` are assigned to the month preceding it.
    """
    baseline_month = F.add_months(month_start(F.lit(period.first)), -1)
    events_with_month = events.withColumn(
        "month_start",
        F.greatest(month_start(F.col("fecha_cambio").cast("date")), baseline_month),
    )
    employee_window = Window.partitionBy("empleado_id").orderBy("month_start")
    return (
        get_latest_changes(events_with_month, ["empleado_id", "month_start"])
        .withColumn("destination", F.when(~is_deletion(), F.col("departamento_id")))
        .withColumn("origin", F.lag("destination").over(employee_window))
        .where(~F.col("origin").eqNullSafe(F.col("destination")))
    )
