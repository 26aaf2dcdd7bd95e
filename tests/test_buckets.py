"""Tests that multi-bucket tables give the same results as small ones without shuffling facts."""

import shutil
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from plantilla.definitions import load_sql_definition
from plantilla.model.periods import LOAD_TIMES, Period
from plantilla.model.warehouse import DIM_EMPLOYEE, FACT_ABSENCES, FACT_TRAINING
from plantilla.operators import buckets
from plantilla.operators.constraints import IntegrityError
from plantilla.plans.marts import absence_mart
from plantilla.plans.publishing import publish_tables
from plantilla.plans.refresh import Sources, refresh_store, refresh_warehouse
from plantilla.plans.repairs import (
    drop_reloaded_facts,
    erase_employees,
    remove_reloaded_facts,
)
from plantilla.plans.single_loads import load_table
from plantilla.quality.warehouse import count_integrity_violations
from plantilla.reports.indicators import quarterly_indicators
from plantilla.session import get_shuffle_partitions
from plantilla.sources.store import TableStore
from tests.builders import absence, change, employee, enrolment, review, write_source
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.odd_company import generate_edge_case_company
from tests.traffic import measured

STAFF, EACH = 20, 300
RECORD_COUNT = STAFF * EACH
MANY_BUCKETS = {"ROWS_PER_BUCKET": 1_000, "MIN_ROWS_PER_BUCKET": 10}


def day(offset):
    return date(2023, 11, 1) + timedelta(days=offset % 60)


@pytest.fixture(scope="module", autouse=True)
def small_buckets():
    with pytest.MonkeyPatch.context() as patch:
        for name, row_count in MANY_BUCKETS.items():
            patch.setattr(buckets, name, row_count)
        yield


@pytest.fixture(autouse=True)
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write a few employees with many absences and enrolments each. Half get a salary increase."""
    employee_ids = [f"E{index}" for index in range(STAFF)]
    salary_update = {"salario_actual": Decimal(250)}
    pairs = [
        (employee_id, index) for employee_id in employee_ids for index in range(EACH)
    ]
    early_dates = {
        "fecha_fin": date(2023, 12, 31),
        "fecha_registro": datetime(2023, 12, 31),
    }
    tables = {
        "empleados": [employee(employee_id) for employee_id in employee_ids],
        "empleados_cambios": [
            change(
                index, datetime(2024, 3, 1), "U", employee(employee_id, **salary_update)
            )
            for index, employee_id in enumerate(employee_ids[::2])
        ],
        "ausencias": [
            absence(
                absence_id,
                employee_id,
                fecha_inicio=day(index),
                tipo_ausencia=f"T{index}",
                **early_dates,
            )
            for absence_id, (employee_id, index) in enumerate(pairs)
        ],
        "empleados_capacitaciones": [
            enrolment(employee_id, index, fecha_completado=day(index))
            for employee_id, index in pairs
        ],
    }
    return write_source(tmp_path_factory.mktemp("busy"), tables)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write edge-case data skewed to one employee with duplicate records and a salary increase."""
    tables = generate_edge_case_company(seed=2)
    tables["empleados"].append(employee("ALL"))
    updated_employee = employee("ALL", salario_actual=Decimal(250))
    tables["empleados_cambios"].append(
        change(90_000, datetime(2024, 9, 1), "U", updated_employee)
    )
    for record_id in range(10_000, 12_500):
        registration = {
            "fecha_registro": datetime(2023, 12, 1) + timedelta(days=record_id % 390)
        }
        tables["ausencias"].append(
            absence(record_id, "ALL", fecha_inicio=day(record_id), **registration)
        )
        tables["evaluaciones"].append(
            review(
                record_id, "ALL", "E7", fecha_evaluacion=day(record_id), **registration
            )
        )
        tables["empleados_capacitaciones"].append(
            enrolment(
                "ALL", record_id, fecha_completado=registration["fecha_registro"].date()
            )
        )
    return write_source(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture(scope="module")
def original(spark, busy_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    refresh_warehouse(spark, busy_dir, warehouse_dir, LOAD_TIMES[:2])
    return warehouse_dir


@pytest.fixture
def kept(spark, original, tmp_path):
    return TableStore(spark, str(shutil.copytree(original, tmp_path / "warehouse")))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_bucketed_join_handles_skewed_and_null_keys(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    df = spark.range(6_000).selectExpr("id", key_expr)
    lookup_df = spark.range(3_000).selectExpr("id AS key", "-id AS value")
    bucketed = buckets.bucket_by_key(df, "key")
    assert set(bucketed.heavy) == {7, None}
    expected_df = df.join(lookup_df, "key", how).select("id", "key", "value")
    assert_same_rows(bucketed.lookup(lookup_df, how).collect(), expected_df.collect())
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_bucketing_limits_rows_per_task_to_bucket_size(spark):
    num_partitions = 2 * max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    df = spark.range(
        num_partitions * buckets.ROWS_PER_BUCKET, numPartitions=num_partitions
    )
    task_id = F.regexp_extract(F.input_file_name(), r"/part-(\d+)", 1)
    rows_per_task = (
        buckets.bucket_by_key(df, "id").rows.groupBy(task_id).count().collect()
    )
    assert [row_count for _, row_count in rows_per_task] == [
        buckets.ROWS_PER_BUCKET
    ] * num_partitions


def test_wide_rows_get_smaller_buckets(spark):
    parallelism = spark.sparkContext.defaultParallelism
    narrow_df = spark.range(parallelism * buckets.ROWS_PER_BUCKET, numPartitions=1)
    wide_df = narrow_df.withColumns(
        {f"value{index}": F.col("id") + index for index in range(15)}
    )
    bucketed = buckets.bucket_by_key(wide_df, "id")
    assert (buckets.bucket_by_key(narrow_df, "id").count, bucketed.count) == (
        parallelism,
        2 * parallelism,
    )
    assert_same_rows(bucketed.rows.collect(), wide_df.collect())


def test_remove_reloaded_facts_matches_sql_on_skewed_data(spark, crowded_dir):
    result_df = remove_reloaded_facts(spark, crowded_dir)
    assert_matches_sql(
        result_df, load_sql_definition("remove_reloaded_facts"), crowded_dir
    )


def test_repair_avoids_shuffling_facts_and_preserves_orphans(spark, kept):
    kept.replace(DIM_EMPLOYEE, kept.read(DIM_EMPLOYEE).where("empleado_id <> 'E0'"))
    with measured(spark) as metrics:
        (removed_count,) = (
            drop_reloaded_facts(spark, kept.root).agg(F.sum("rows_removed")).first()
        )
    assert removed_count == RECORD_COUNT - 2 * EACH
    assert kept.read(FACT_ABSENCES).count() == RECORD_COUNT + EACH
    assert metrics.shuffled_rows < RECORD_COUNT / 2


def test_repeated_refresh_avoids_shuffling_stored_facts(spark, busy_dir, kept):
    sources = Sources.read(spark, busy_dir)
    with measured(spark) as metrics:
        report = refresh_store(kept, sources, LOAD_TIMES[1]).collect()
    assert not any(row.rows_added or row.rows_closed for row in report)
    assert metrics.shuffled_rows < RECORD_COUNT * 1.5


def test_absence_mart_avoids_shuffling_facts(spark, busy_dir, kept):
    with measured(spark) as metrics:
        mart_df = absence_mart(spark, busy_dir, warehouse_dir=kept.root)
    assert mart_df.count() == RECORD_COUNT * 1.5
    assert metrics.shuffled_rows < RECORD_COUNT / 2


def test_publish_counts_keys_without_shuffling_every_key(spark, kept, tmp_path):
    kept.append(FACT_ABSENCES, kept.read(FACT_ABSENCES).where("emp_sk = 1"))
    with measured(spark) as metrics:
        totals = publish_tables(spark, kept.root, str(tmp_path / "published")).collect()
    monthly_totals = [
        row[2:5] for row in totals if row.table_name == FACT_ABSENCES.name
    ]
    assert list(map(sum, zip(*monthly_totals))) == [
        RECORD_COUNT * 1.5 + EACH,
        RECORD_COUNT * 1.5,
        RECORD_COUNT,
    ]
    assert metrics.shuffled_rows < RECORD_COUNT * 4


def test_load_table_validates_keys_without_shuffling_them(
    spark, busy_dir, kept, make_source
):
    with measured(spark) as metrics:
        load_table(spark, busy_dir, kept.root, FACT_TRAINING.name, LOAD_TIMES[2])
    assert metrics.shuffled_rows < RECORD_COUNT / 2
    undated_enrolments = [enrolment(f"E{index % 99}", 1) for index in range(100)]
    with pytest.raises(IntegrityError, match="null or repeated"):
        source_dir = make_source(empleados_capacitaciones=undated_enrolments)
        load_table(spark, source_dir, kept.root, FACT_TRAINING.name, LOAD_TIMES[2])


def test_erasing_few_employees_rewrites_facts_without_shuffle(spark, kept, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    with measured(spark) as metrics:
        erase_employees(
            spark, kept.root, spark.sql("SELECT 'E0' AS empleado_id")
        ).collect()
    assert kept.read(FACT_ABSENCES).count() == RECORD_COUNT * 1.5 - 2 * EACH
    assert metrics.shuffled_rows < RECORD_COUNT / 2


def test_foreign_keys_are_checked_per_distinct_value_and_counted_per_fact(spark, kept):
    kept.replace(DIM_EMPLOYEE, kept.read(DIM_EMPLOYEE).where("emp_sk <> 1"))
    with measured(spark) as metrics:
        violations = count_integrity_violations(kept).where("occurrences > 0").collect()
    expected = [
        (fact_table.name, "unknown_version", EACH)
        for fact_table in (FACT_ABSENCES, FACT_TRAINING)
    ]
    assert_same_rows(violations, expected)
    assert metrics.shuffled_rows < RECORD_COUNT * 6


def test_indicators_count_distinct_employees_without_shuffling_facts(spark, kept):
    with measured(spark) as metrics:
        (row,) = quarterly_indicators(kept).collect()
    assert row[:5] == ("D1", 2023, 4, STAFF, RECORD_COUNT * 1.5)
    assert metrics.shuffled_rows < RECORD_COUNT / 2


def test_successive_refreshes_avoid_shuffling_source_records(spark, busy_dir, store):
    calendar = Period(day(0), day(59))
    with measured(spark) as metrics:
        sources = Sources.read(spark, busy_dir)
        report_dfs = [
            refresh_store(store, sources, load_time, calendar=calendar)
            for load_time in LOAD_TIMES[:2]
        ]
    absence_report_dfs = [
        df.where(F.col("table_name") == FACT_ABSENCES.name) for df in report_dfs
    ]
    assert [df.first().rows_added for df in absence_report_dfs] == [
        RECORD_COUNT,
        RECORD_COUNT / 2,
    ]
    assert metrics.shuffled_rows < RECORD_COUNT * 2
