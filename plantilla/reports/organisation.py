"""Reports on the management hierarchy, which may have any depth and may contain cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.functions.logic import first_matching_label
from plantilla.functions.measures import MONEY_TOTAL_TYPE
from plantilla.model.source import ABSENCES, EMPLOYEES, REVIEWS
from plantilla.operators.forest import Forest
from plantilla.operators.joins import lookup
from plantilla.operators.running import with_running_max
from plantilla.sources.exports import read_source, make_source_reader
from plantilla.sources.scratch import materialize

_TEAM_MEASURES = ("team_size", "team_payroll", "team_absence_days")
_CYCLE_BLOCK_SIZE = 65_536


def build_management_forest(employees: DataFrame) -> Forest:
    """Build the employee-to-manager forest. Employees with a null or unknown manager are roots."""
    edges = employees.select(
        F.col("empleado_id").alias("node"), F.col("jefe_id").alias("above")
    )
    employee_ids = employees.select(F.col("empleado_id").alias("above"))
    return Forest.from_links(lookup(edges, employee_ids, "above", "left_semi"))


def org_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each employee's root manager, depth and top-down reporting line.

    `status` indicates where the line ends: 'top', 'unknown_manager' or 'cycle'. For a cycle, the
    root, depth and reporting line are null.
    """
    employees = read_source(spark, source_dir, EMPLOYEES)
    forest = build_management_forest(employees)
    nodes = employees.select(F.col("empleado_id").alias("node"), "jefe_id")
    paths = forest.paths(nodes.select("node")).withColumn("root_id", F.col("path")[0])
    roots = nodes.join(forest.links, "node", "left_anti").toDF("root_id", "jefe_id")
    statuses = {"cycle": F.isnull("path"), "top": F.isnull("jefe_id")}
    return lookup(paths, roots, "root_id", "left").select(
        F.col("node").alias("empleado_id"),
        first_matching_label(statuses, "unknown_manager").alias("status"),
        "root_id",
        (F.array_size("path") - 1).alias("depth"),
        F.array_join("path", ">").alias("reporting_line"),
    )


def manager_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return employees whose reporting line reaches a cycle, with the cycle's entry node.

    Each cycle is identified by its lowest employee id.
    """
    forest = build_management_forest(read_source(spark, source_dir, EMPLOYEES))
    cycle_entries = forest.locate(forest.trapped)
    return lookup(
        cycle_entries, forest.loops.withColumnRenamed("node", "root"), "root"
    ).select(
        F.col("node").alias("empleado_id"),
        F.col("loop_id").alias("cycle_id"),
        F.col("loop_length").alias("cycle_length"),
        F.col("root").alias("entry_id"),
        F.col("depth").alias("steps_to_cycle"),
    )


def org_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum headcount, payroll and absence days over each manager's direct and indirect reports.

    `levels` is the distance to the furthest team member. Managers in a cycle count towards each
    other's teams, but never towards their own.
    """
    read = make_source_reader(spark, source_dir)
    employees = read(EMPLOYEES)
    absence_days = (
        read(ABSENCES).groupBy("empleado_id").agg(F.sum("dias_totales").alias("days"))
    )
    node_measures = employees.join(absence_days, "empleado_id", "left").select(
        F.col("empleado_id").alias("node"),
        F.lit(1).alias("team_size"),
        F.col("salario_actual").alias("team_payroll"),
        F.zeroifnull("days").alias("team_absence_days"),
    )
    forest = build_management_forest(employees)
    descendant_totals = materialize(forest.totals_below(node_measures))
    teams = descendant_totals.join(forest.loops, "node", "left_anti").unionByName(
        _aggregate_cycle_teams(forest.loops, node_measures, descendant_totals)
    )
    direct_reports = (
        employees.where(F.col("jefe_id") != F.col("empleado_id"))
        .groupBy(F.col("jefe_id").alias("node"))
        .agg(F.count("*").alias("direct_reports"))
    )
    return teams.join(direct_reports, "node").select(
        F.col("node").alias("empleado_id"),
        "direct_reports",
        "team_size",
        F.col("height").alias("levels"),
        F.col("team_payroll").cast(MONEY_TOTAL_TYPE),
        "team_absence_days",
    )


def reviewer_org_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each review's reviewer-employee relationship by their lowest common ancestor."""
    read = make_source_reader(spark, source_dir)
    reviews = read(REVIEWS).select(
        "evaluacion_id",
        F.col("empleado_id").alias("first"),
        F.col("evaluador_id").alias("second"),
    )
    managers = read(EMPLOYEES).select(F.col("empleado_id").alias("first"), "jefe_id")
    common_ancestors = build_management_forest(read(EMPLOYEES)).meeting_points(
        reviews.select("first", "second").distinct(),
        managers.select(F.col("first").alias("node")),
    )
    relations = {
        "unrelated": F.col("common").isNull(),
        "self": F.col("first") == F.col("second"),
        "manager": F.col("jefe_id") == F.col("second"),
        "higher_manager": F.col("second_steps") == 0,
        "subordinate": F.col("first_steps") == 0,
    }
    return lookup(
        reviews, lookup(common_ancestors, managers, "first"), ["first", "second"]
    ).select(
        "evaluacion_id",
        F.col("common").alias("common_id"),
        F.col("first_steps").alias("employee_steps"),
        F.col("second_steps").alias("reviewer_steps"),
        first_matching_label(relations, "colleague").alias("relation"),
    )


def _aggregate_cycle_teams(
    cycles: DataFrame, node_measures: DataFrame, descendant_totals: DataFrame
) -> DataFrame:
    """For each manager in a cycle, aggregate the cycle and its subtrees, excluding that manager."""
    subtrees = descendant_totals.select(
        "node", "height", F.struct(*_TEAM_MEASURES).alias("tree")
    )
    members = materialize(
        cycles.join(node_measures, "node").join(subtrees, "node", "left")
    )
    sum_exprs = [
        F.sum(F.col(name) + F.zeroifnull(F.col("tree")[name])).alias(name)
        for name in _TEAM_MEASURES
    ]
    cycle_totals = members.groupBy("loop_id").agg(F.struct(*sum_exprs).alias("ring"))

    # Measure the distance from each subtree's deepest node to the cycle's lowest id. Subtrees that
    # enter the cycle after a manager must wrap around it to reach that manager.
    offset = F.col("to_lowest")
    distance = F.zeroifnull("height") + offset
    team_height = (
        F.greatest("group_max", F.col("earlier_max") + F.col("loop_length")) - offset
    )
    return (
        with_running_max(
            members,
            ["loop_id"],
            "to_lowest",
            F.floor(offset / _CYCLE_BLOCK_SIZE),
            distance,
        )
        .transform(lookup, cycle_totals, "loop_id")
        .select(
            "node",
            team_height.alias("height"),
            *(
                (F.col("ring")[name] - F.col(name)).alias(name)
                for name in _TEAM_MEASURES
            ),
        )
    )
