"""Command-line interface. See `python -m plantilla --help`."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from plantilla.functions.draws import DEFAULT_SEED
from plantilla.generate.database import seed_source_database
from plantilla.model.periods import CALENDAR_PERIOD, Period
from plantilla.model.source import EMPLOYEES, SHEETS
from plantilla.plans.facts import Matching
from plantilla.plans.imports import import_all
from plantilla.plans.publishing import publish_tables
from plantilla.plans.refresh import refresh
from plantilla.plans.repairs import drop_reloaded_facts, erase_employees
from plantilla.plans.single_loads import LOADABLE_TABLE_NAMES, load_table
from plantilla.plans.source_tables import create_source_tables
from plantilla.quality.warehouse import count_integrity_violations
from plantilla.reports.warehouse import write_reports
from plantilla.session import build_session
from plantilla.sources.database import Database, extract_snapshot
from plantilla.sources.exports import read_source
from plantilla.sources.store import TableStore
from plantilla.sources.views import register_views
from plantilla.streaming.live_tables import update_all
from plantilla.streaming.runner import Inbox

Job = Callable[[SparkSession, str], DataFrame]
Command = Callable[[SparkSession, Namespace], DataFrame]

_JOB_PACKAGES = (
    "plans",
    "quality",
    "generate",
    "reports",
    "learning",
    "streaming",
    "steps",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show the first rows of its result or write the full result to Parquet."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    result = options.command(
        SparkSession.getActiveSession() or build_session(), options
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def discover_jobs() -> dict[str, Job]:
    """Return the public job functions that require only `spark` and `source_dir`, keyed by name."""
    packages = [import_module(f"plantilla.{name}") for name in _JOB_PACKAGES]
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in packages
        for module in iter_modules(package.__path__)
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        required == ["spark", "source_dir"] and signature.return_annotation is DataFrame
    )


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Refresh a warehouse. After a failure, rerun with the same --time."""
    calendar = Period.of_years(*options.calendar_years)
    refresh_args = options.time, options.matching, calendar, options.historical
    return refresh(spark, options.source, options.warehouse, *refresh_args)


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load one table of an existing warehouse."""
    load_args = options.time, options.matching, options.historical
    return load_table(
        spark, options.source, options.warehouse, options.table, *load_args
    )


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the standard reports for a warehouse."""
    return write_reports(spark, options.warehouse, options.source, options.target)


def _publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """Export warehouse tables to directories compatible with any Parquet reader."""
    return publish_tables(spark, options.warehouse, options.target)


def _repair(spark: SparkSession, options: Namespace) -> DataFrame:
    """Remove duplicate facts that were reloaded for new employee versions."""
    return drop_reloaded_facts(spark, options.warehouse)


def _erase(spark: SparkSession, options: Namespace) -> DataFrame:
    """Erase the employees listed in a Parquet table from a warehouse."""
    employees = spark.read.parquet(options.employees)
    return erase_employees(spark, options.warehouse, employees, options.holding)


def _verify(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count the integrity violations in a warehouse."""
    return count_integrity_violations(TableStore(spark, options.warehouse))


def _extract(spark: SparkSession, options: Namespace) -> DataFrame:
    """Extract a consistent snapshot of the operational database to a new directory."""
    lines = options.properties.read_text().splitlines() if options.properties else []
    properties = dict(line.split("=", 1) for line in lines if "=" in line)
    database = Database(options.url, options.schema, properties)
    return extract_snapshot(TableStore(spark, options.target), database)


def _create(spark: SparkSession, options: Namespace) -> DataFrame:
    """Create the source tables from exports, quarantining rows that violate a constraint."""
    return create_source_tables(spark, options.source, options.target)


def _seed(spark: SparkSession, options: Namespace) -> DataFrame:
    """Generate a synthetic source database using the catalog tables of an existing one."""
    return seed_source_database(
        spark, options.source, options.target, options.size, options.seed
    )


def _import(spark: SparkSession, options: Namespace) -> DataFrame:
    """Import spreadsheet rows from a directory into the stored source tables."""
    sheets = read_source(spark, options.source, SHEETS)
    return import_all(TableStore(spark, options.target), sheets, options.time)


def _stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update the streaming tables with new files from an inbox directory."""
    inbox = Inbox(spark, options.inbox)
    store = TableStore(spark, options.warehouse)
    return update_all(inbox, store, read_source(spark, options.source, EMPLOYEES))


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a Spark SQL query over the source and warehouse tables."""
    register_views(spark, options.source, options.warehouse)
    return spark.sql(options.query)


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a report, check, model or other job on a source directory."""
    job = discover_jobs()[options.job]
    dir_options = {"warehouse_dir": options.warehouse, "target_dir": options.target}
    job_kwargs = {name: path for name, path in dir_options.items() if path}
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{options.job} takes no {' or '.join(sorted(unsupported))}")
    return job(spark, options.source, **job_kwargs)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="plantilla", description="An HR warehouse on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("jobs", help="List what `run` can run.").set_defaults(
        command=None
    )

    def add_command(name: str, command: Command, *positionals: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        subparser.add_argument(
            "--output", help="save the result as Parquet in this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=40, help="rows to print otherwise"
        )
        return subparser

    time_kwargs = {
        "type": datetime.fromisoformat,
        "default": datetime.now(),
        "help": "default: now",
    }
    refresh_parser = add_command("refresh", _refresh, "source", "warehouse")
    load_parser = add_command("load", _load, "source", "warehouse")
    load_parser.add_argument("table", choices=LOADABLE_TABLE_NAMES)
    for command_parser in (refresh_parser, load_parser):
        command_parser.add_argument("--time", **time_kwargs)
        command_parser.add_argument(
            "--matching",
            type=Matching,
            choices=[*Matching],
            help="default: as before, or version",
        )
        command_parser.add_argument(
            "--historical",
            action="store_true",
            help="leave out records from after --time",
        )
    years = [day.year for day in CALENDAR_PERIOD]
    refresh_parser.add_argument(
        "--calendar-years", type=int, nargs=2, default=years, metavar="YEAR"
    )
    add_command("verify", _verify, "warehouse")
    add_command("report", _report, "source", "warehouse", "target")
    add_command("publish", _publish, "warehouse", "target")
    add_command("repair", _repair, "warehouse")
    add_command("erase", _erase, "warehouse", "employees", "holding")
    extract_parser = add_command("extract", _extract, "url", "target")
    extract_parser.add_argument("--schema", default=Database.schema)
    extract_parser.add_argument(
        "--properties", type=Path, help="file of name=value JDBC properties"
    )
    add_command("create", _create, "source", "target")
    seed_parser = add_command("seed", _seed, "source", "target")
    seed_parser.add_argument(
        "--size", type=int, help="employees to make; default: as in the source"
    )
    seed_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    add_command("import", _import, "source", "target").add_argument(
        "--time", **time_kwargs
    )
    add_command("stream", _stream, "source", "inbox", "warehouse")
    sql_parser = add_command("sql", _sql, "query")
    sql_parser.add_argument("--source")
    sql_parser.add_argument("--warehouse")
    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("source")
    run_parser.add_argument(
        "--warehouse", help="use this warehouse instead of loading a new one"
    )
    run_parser.add_argument("--target", help="where the job stores its table")
    return parser
