"""Fast approximate aggregations using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.model.schema import Field, Table, text
from plantilla.model.source import ABSENCES, EMPLOYEES, REVIEWS
from plantilla.operators.joins import union_all
from plantilla.reports.common import read_employee_records
from plantilla.sources.exports import read_source, make_source_reader
from plantilla.sources.store import open_store

ABSENTEE_SKETCHES = Table(
    "resumen_ausentes",
    (
        text("departamento_id"),
        Field("anio", "int"),
        Field("mes", "int"),
        Field("absences", "bigint"),
        Field("absentees", "binary"),
    ),
    key=("departamento_id", "anio", "mes"),
)

# HyperLogLog with 2**14 registers takes about 8 kB and has a standard error of 0.8%.
_HLL_BITS = 14

PERCENTILES = (10, 25, 50, 75, 90)
# The relative rank error is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 2_000

# Maps each role to the (table, column) that references an employee id.
ID_ROLES = {
    "absentee": (ABSENCES, "empleado_id"),
    "reviewer": (REVIEWS, "evaluador_id"),
    "manager": (EMPLOYEES, "jefe_id"),
}
# With this many counters, the count error for a frequent id is under 0.03% of all rows.
_MAX_TRACKED_IDS = 10_000


def approx_absent_employees(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store an HLL sketch per department and month, and estimate distinct absent employees.

    Sketches merge without double counting, so the department-year, monthly and grand totals are
    computed from the stored table alone. Columns outside a row's grouping set are null.
    """
    sketches = (
        read_employee_records(
            make_source_reader(spark, source_dir), ABSENCES, "departamento_id"
        )
        .withColumns({"anio": F.year("fecha_inicio"), "mes": F.month("fecha_inicio")})
        .groupBy(*ABSENTEE_SKETCHES.key)
        .agg(
            F.count("*").alias("absences"),
            F.hll_sketch_agg(F.xxhash64("empleado_id"), _HLL_BITS).alias("absentees"),
        )
    )
    store = open_store(spark, warehouse_dir)
    store.replace(ABSENTEE_SKETCHES, sketches)
    grouping_sets = [
        list(ABSENTEE_SKETCHES.key),
        ["departamento_id", "anio"],
        ["anio", "mes"],
        [],
    ]
    return (
        store.read(ABSENTEE_SKETCHES)
        .groupingSets(grouping_sets, *ABSENTEE_SKETCHES.key)
        .agg(
            F.sum("absences").alias("absences"),
            F.hll_sketch_estimate(F.hll_union_agg("absentees")).alias("employees"),
        )
    )


def approx_salary_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate salary percentiles per position, plus an overall row with a null position."""
    quantiles = [percent / 100 for percent in PERCENTILES]
    return (
        read_source(spark, source_dir, EMPLOYEES)
        .rollup("puesto_id")
        .agg(
            F.count("*").alias("employees"),
            F.percentile_approx(
                "salario_actual", quantiles, _PERCENTILE_ACCURACY
            ).alias("salaries"),
        )
        .select(
            "puesto_id",
            "employees",
            *(
                F.col("salaries")[i].alias(f"p{percent}")
                for i, percent in enumerate(PERCENTILES)
            ),
        )
    )


def approx_overused_ids(
    spark: SparkSession, source_dir: str, share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: ids that account for at least `share` of the rows in one of `ID_ROLES`.

    These are likely catch-all ids. The threshold is 10% below `share`, so that sketch error cannot
    cause false negatives.
    """
    read = make_source_reader(spark, source_dir)
    id_references = union_all(
        read(table)
        .select(F.lit(role).alias("id_role"), F.col(column).alias("id"))
        .dropna()
        for role, (table, column) in ID_ROLES.items()
    )
    threshold = share * 0.9
    k = int(1 / threshold) + 1
    max_tracked = max(_MAX_TRACKED_IDS, k * 40)
    top_ids = F.call_function("approx_top_k", F.col("id"), F.lit(k), F.lit(max_tracked))
    return (
        id_references.groupBy("id_role")
        .agg(top_ids.alias("frequent"), F.count("*").alias("total"))
        .select(
            "id_role", F.inline("frequent").alias("empleado_id", "estimate"), "total"
        )
        .where(F.col("estimate") >= F.col("total") * threshold)
    )
