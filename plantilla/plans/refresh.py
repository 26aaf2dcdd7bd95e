"""Refresh the warehouse: calendar first, then dimensions, then facts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantilla.concurrency import Action, run_concurrently
from plantilla.functions.dates import timestamp_literal
from plantilla.model.periods import CALENDAR_PERIOD, LOAD_TIMES, Period
from plantilla.model.schema import Field, Table, text
from plantilla.model.source import change_feed
from plantilla.model.warehouse import (
    DIM_EMPLOYEE,
    DIMENSIONS,
    FACTS,
    IS_CURRENT,
    WAREHOUSE_TABLES,
    Dimension,
    Fact,
)
from plantilla.operators.buckets import Bucketed, bucket_by_key
from plantilla.operators.changes import build_event_log, get_state_before
from plantilla.operators.constraints import require_key, require_values
from plantilla.operators.joins import union_all
from plantilla.plans.calendar import extend_calendar
from plantilla.plans.dimensions import load_dimension
from plantilla.plans.facts import (
    Matching,
    by_employee,
    existed_before,
    load_facts,
    resolve_match_strategy,
)
from plantilla.sources.exports import read_changes, read_source
from plantilla.sources.store import TableStore, open_store

# Row counts for each table after each completed refresh.
REFRESH_LOG = Table(
    "registro_cargas",
    (
        Field("load_ts", "timestamp_ntz"),
        text("table_name"),
        Field("rows_total", "bigint"),
        Field("closed_total", "bigint"),
    ),
)


@dataclass(frozen=True)
class Sources:
    """Validated inputs for a set of warehouse tables, reusable across loads.

    Inputs are bucketed once by join key to avoid a shuffle on each load.

    Attributes:
        dimensions: Each dimension's event log, combining exported rows and timestamped changes.
        facts: Each fact table's source records.
    """

    dimensions: dict[Dimension, Bucketed]
    facts: dict[Fact, Bucketed]

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        source_dir: str,
        dimensions: Sequence[Dimension] = DIMENSIONS,
        facts: Sequence[Fact] = FACTS,
    ) -> "Sources":
        """Read the inputs, raising `IntegrityError` if a key is null or repeated."""
        source_dfs = {
            t: read_source(spark, source_dir, t.source) for t in (*dimensions, *facts)
        }
        feeds = {t: read_changes(spark, source_dir, t.source) for t in dimensions}
        bucketed_inputs = run_concurrently(
            spark,
            *(
                partial(_bucket_events_by_key, table, source_dfs[table], feeds[table])
                for table in dimensions
            ),
            *(partial(by_employee, table, source_dfs[table]) for table in facts),
        )
        inputs = dict(zip((*dimensions, *facts), bucketed_inputs, strict=True))
        for fact in facts:
            # If the key includes the employee ID, duplicates can only occur within a bucket.
            if inputs[fact].key in fact.source.key and not inputs[fact].heavy:
                source_dfs[fact] = inputs[fact].rows
        run_concurrently(
            spark,
            *(
                partial(require_key, source_dfs[table], table.source)
                for table in source_dfs
            ),
            *(
                partial(
                    require_values, feed, change_feed(table.source), table.source.key
                )
                for table, feed in feeds.items()
            ),
        )
        return cls({t: inputs[t] for t in dimensions}, {t: inputs[t] for t in facts})

    def dimension_loads(self, store: TableStore, load_time: datetime) -> list[Action]:
        """Return one action per dimension that loads its source snapshot as of `load_time`."""

        def load(dimension: Dimension) -> None:
            events = self.dimensions[dimension]
            snapshot = get_state_before(events.rows, dimension.source.key, load_time)
            load_dimension(
                store,
                dimension,
                snapshot,
                load_time,
                keys_checked=True,
                buckets=events.count,
            )

        return [partial(load, dimension) for dimension in self.dimensions]

    def fact_loads(
        self, store: TableStore, matching: Matching | None, cutoff: datetime | None
    ) -> list[Action]:
        """Return one load action per fact table, limited to records before `cutoff` if given.

        Facts reference the employee dimension as of this call, regardless of when the actions run.
        """
        versions = store.read(DIM_EMPLOYEE)

        def load(fact: Fact) -> None:
            records = self.facts[fact]
            eligible_records = (
                records.where(existed_before(fact, cutoff)) if cutoff else records
            )
            load_facts(store, fact, eligible_records, versions, matching)

        return [partial(load, fact) for fact in self.facts]


def refresh(
    spark: SparkSession,
    source_dir: str | Sources,
    warehouse_dir: str,
    load_time: datetime,
    matching: Matching | None = None,
    calendar: Period = CALENDAR_PERIOD,
    historical: bool = False,
) -> DataFrame:
    """Refresh the warehouse in `warehouse_dir`; see `refresh_store`.

    Refreshes from the same directory can share a `Sources` instance to validate keys only once.

    Raises:
        IntegrityError: If a source key is null or duplicated. Nothing is written in that case.
    """
    sources = (
        source_dir
        if isinstance(source_dir, Sources)
        else Sources.read(spark, source_dir)
    )
    store = TableStore(spark, warehouse_dir)
    return refresh_store(
        store,
        sources,
        load_time,
        historical=historical,
        matching=matching,
        calendar=calendar,
    )


def refresh_store(
    store: TableStore,
    sources: Sources,
    load_time: datetime,
    *,
    historical: bool = False,
    matching: Matching | None = None,
    calendar: Period = CALENDAR_PERIOD,
) -> DataFrame:
    """Load all seven warehouse tables with the same load time, creating any that are missing.

    Each table's load is atomic and detects changes by comparing the source with the stored data.
    After a failure, retry with the same arguments.

    Args:
        historical: Whether to exclude records that did not exist yet at `load_time`.
        matching: Fact match strategy, needed only for the first refresh. A strategy that differs
            from the warehouse's is rejected.

    Returns:
        Per table, the number of rows added and closed by this call, and the total row count.
    """
    for fact in sources.facts:
        resolve_match_strategy(store, fact, matching)
    counts_before = count_table_rows(store)
    extend_calendar(store, *calendar)
    run_concurrently(store.spark, *sources.dimension_loads(store, load_time))
    cutoff = load_time if historical else None
    run_concurrently(store.spark, *sources.fact_loads(store, matching, cutoff))
    for table in WAREHOUSE_TABLES:
        store.create(table)
    counts_after = count_table_rows(store)
    load_ts = timestamp_literal(load_time).alias("load_ts")
    store.append(
        REFRESH_LOG, counts_after.select(load_ts, "*"), _format_load_label(load_time)
    )
    return diff_table_counts(counts_before, counts_after).select(load_ts, "*")


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_times: Sequence[datetime] = LOAD_TIMES,
) -> DataFrame:
    """Backfill a series of refreshes and report row count changes per refresh and table.

    Each refresh reads the source as of its load time, and the last includes all records. Completed
    refreshes are skipped, so retrying after a failure resumes the series.
    """
    store = open_store(spark, warehouse_dir)
    completed_times = [
        timestamp_literal(load_time)
        for load_time in iter_refreshes(store, source_dir, load_times)
    ]

    def compute_delta(total_column: str) -> Column:
        window = Window.partitionBy("table_name").orderBy("load_ts")
        return F.col(total_column) - F.lag(total_column, default=0).over(window)

    report = store.read(REFRESH_LOG).select(
        "load_ts",
        "table_name",
        compute_delta("rows_total").alias("rows_added"),
        compute_delta("closed_total").alias("rows_closed"),
        "rows_total",
    )
    return report.where(F.col("load_ts").isin(completed_times))


def iter_refreshes(
    store: TableStore,
    source_dir: str,
    load_times: Sequence[datetime],
    matching: Matching | None = None,
) -> Iterator[datetime]:
    """Run the refreshes for `refresh_warehouse`, yielding each load time once it is complete."""
    sources = Sources.read(store.spark, source_dir)
    for load_time in load_times:
        if not store.has_batch(REFRESH_LOG, _format_load_label(load_time)):
            historical = load_time != load_times[-1]
            refresh(
                store.spark,
                sources,
                store.root,
                load_time,
                matching,
                historical=historical,
            )
        yield load_time


def count_table_rows(store: TableStore) -> DataFrame:
    """Count the rows and closed versions currently in each table, using only file footers."""

    def read_closed_flags(table: Table) -> DataFrame:
        closed_expr = f"NOT {IS_CURRENT}" if isinstance(table, Dimension) else "false"
        return store.read(table).selectExpr(
            f"'{table.name}' AS table_name", f"{closed_expr} AS closed"
        )

    table_name_col = F.explode(F.lit([table.name for table in WAREHOUSE_TABLES])).alias(
        "table_name"
    )
    table_names_df = store.spark.range(1, numPartitions=1).select(table_name_col)
    flagged_dfs = run_concurrently(
        store.spark, *(partial(read_closed_flags, table) for table in WAREHOUSE_TABLES)
    )
    return (
        union_all([table_names_df, *flagged_dfs])
        .groupBy("table_name")
        .agg(
            F.count("closed").alias("rows_total"),
            F.count_if("closed").alias("closed_total"),
        )
    )


def diff_table_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute the rows added and closed between two `count_table_rows` results."""
    return after.join(
        before.toDF("table_name", "had_rows", "had_closed"), "table_name"
    ).selectExpr(
        "table_name",
        "rows_total - had_rows AS rows_added",
        "closed_total - had_closed AS rows_closed",
        "rows_total",
    )


def _bucket_events_by_key(
    dimension: Dimension, exported: DataFrame, feed: DataFrame
) -> Bucketed:
    columns = [dimension.natural_key, *dimension.tracked, *dimension.carried]
    events = build_event_log(exported, feed.where(F.isnotnull("fecha_cambio")), columns)
    bucketed = bucket_by_key(events, dimension.natural_key)
    # Skip bucketing for skewed keys: a shuffle can reduce their changes across many tasks.
    return Bucketed(events, bucketed.key) if bucketed.heavy else bucketed


def _format_load_label(load_time: datetime) -> str:
    return f"{load_time:%Y%m%d-%H%M%S-%f}"
