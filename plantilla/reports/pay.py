"""Pay reports: salary changes, salary band position and gender pay gap."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.functions.logic import first_matching_label
from plantilla.functions.measures import ratio
from plantilla.functions.text import normalize_text
from plantilla.model.source import EMPLOYEES, OFFICES, POSITIONS
from plantilla.operators.changes import CHANGE_ORDER
from plantilla.operators.joins import lookup
from plantilla.operators.ordering import with_previous
from plantilla.operators.running import compute_mean_and_median, compute_value_ranks
from plantilla.reports.workforce import get_column_changes
from plantilla.sources.exports import make_source_reader


def salary_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return salary changes with the new-to-old ratio and days since the employee's last change."""
    changes = get_column_changes(spark, source_dir, "salario_actual", "puesto_id")
    old_salary = F.col("old.salario_actual")
    new_salary = F.col("salario_actual")
    change_date = F.col("fecha_cambio").cast("date")
    previous_change_date = F.col("previous.fecha_cambio").cast("date")
    return (
        changes.withColumnRenamed("previous", "old")
        .transform(with_previous, "empleado_id", CHANGE_ORDER, ["fecha_cambio"])
        .select(
            "cambio_id",
            "empleado_id",
            "fecha_cambio",
            old_salary.alias("old_salary"),
            new_salary.alias("new_salary"),
            ratio(new_salary, old_salary).alias("ratio"),
            (F.col("puesto_id") != F.col("old.puesto_id")).alias("new_position"),
            F.datediff(change_date, previous_change_date).alias("days_since_last"),
        )
    )


def salary_band_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each salary with its position's band and with peers in the same position.

    `peer_share` is the exact fraction of employees in that position who earn the same or less.
    """
    read = make_source_reader(spark, source_dir)
    salary = F.col("salario_actual")
    band_min = F.col("salario_minimo")
    band_max = F.col("salario_maximo")
    employees = read(EMPLOYEES).select("empleado_id", "puesto_id", salary)
    ranks = compute_value_ranks(
        employees, ["puesto_id"], "salario_actual", _salary_bin()
    )
    statuses = {
        "unknown": band_min.isNull(),
        "below": salary < band_min,
        "above": salary > band_max,
    }
    distance_from_band = (
        F.when(salary < band_min, band_min - salary)
        .when(salary > band_max, salary - band_max)
        .when(band_min.isNotNull(), 0)
    )
    return (
        employees.transform(lookup, ranks, ["puesto_id", "salario_actual"])
        .transform(lookup, read(POSITIONS), "puesto_id", "left")
        .select(
            *employees.columns,
            first_matching_label(statuses, "within").alias("band_status"),
            distance_from_band.cast("decimal(11,2)").alias("outside_by"),
            ratio(salary * 2, band_min + band_max).alias("midpoint_ratio"),
            ratio(F.col("below") + F.col("equal"), F.col("group_size")).alias(
                "peer_share"
            ),
        )
    )


def pay_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the exact median and mean pay of women and men, by country and salary level."""
    read = make_source_reader(spark, source_dir)
    gender = normalize_text("genero")
    groups = {"women": gender == "femenino", "men": gender == "masculino"}
    employees = (
        read(EMPLOYEES)
        .transform(
            lookup, read(OFFICES).select("codigo_oficina", "pais"), "codigo_oficina"
        )
        .transform(
            lookup, read(POSITIONS).select("puesto_id", "nivel_salarial"), "puesto_id"
        )
        .withColumn("group", first_matching_label(groups, "other_staff"))
    )
    group_keys = ["pais", "nivel_salarial", "group"]
    salary_stats = compute_mean_and_median(
        employees, group_keys, "salario_actual", _salary_bin()
    )

    def get_stat(group: str, statistic: str) -> Column:
        return F.max(F.when(F.col("group") == group, F.col(statistic)))

    return salary_stats.groupBy("pais", "nivel_salarial").agg(
        *(
            F.zeroifnull(get_stat(group, "size")).alias(group)
            for group in (*groups, "other_staff")
        ),
        get_stat("women", "median").alias("women_median"),
        get_stat("men", "median").alias("men_median"),
        ratio(get_stat("women", "median"), get_stat("men", "median")).alias(
            "median_ratio"
        ),
        ratio(get_stat("women", "mean"), get_stat("men", "mean")).alias("mean_ratio"),
    )


def _salary_bin() -> Column:
    """Split the salary type's range into 200,000 bins of 100,000 possible values each."""
    return F.floor(F.col("salario_actual") / 1000)
