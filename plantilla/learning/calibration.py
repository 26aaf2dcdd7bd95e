"""Calibrate review scores by removing reviewer bias.

A score is modelled as the global mean plus an employee effect plus a reviewer effect, with a ridge
penalty of 1 on every effect. Given the reviewer effects, each employee effect has a closed form.
Substituting it leaves a linear system in the reviewer effects alone, which is solved by conjugate
gradients. The solver is matrix-free: a matrix-vector product takes two joins over the
employee-reviewer pairs, and only scalars are collected to the driver.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.functions.measures import exact_mean, exact_sum
from plantilla.model.source import REVIEWS
from plantilla.operators.joins import lookup
from plantilla.reports.common import exclude_self_reviews
from plantilla.sources.exports import read_source
from plantilla.sources.scratch import materialize

_MAX_ITERATIONS = 500
# Absolute error floor, since a score of exactly zero can never meet a relative tolerance.
_EPSILON = 1e-12


def calibrated_review_scores(
    spark: SparkSession, source_dir: str, tolerance: float = 1e-3
) -> DataFrame:
    """Estimate the score that each reviewed employee would get from an average reviewer.

    `tolerance` bounds both the absolute and the relative error of every `calibrated_score` against
    the model's exact solution. The relative bound is the stricter one for scores near zero.
    """
    reviews = exclude_self_reviews(read_source(spark, source_dir, REVIEWS))
    mean = reviews.agg(exact_mean("calificacion")).first()[0] or 0.0
    pair_totals = reviews.groupBy("empleado_id", "evaluador_id").agg(
        F.count("*").alias("times"), exact_sum("calificacion").alias("points")
    )
    employee_totals = pair_totals.groupBy("empleado_id").agg(
        F.sum("times").alias("reviews"),
        F.sum("points").cast("decimal(18,2)").alias("score_sum"),
    )
    pairs = materialize(lookup(pair_totals, employee_totals, "empleado_id"))
    residual_sum = F.col("score_sum") - F.sum(F.col("times") * (mean + F.col("effect")))
    error_threshold = tolerance
    for reviewer_effects, error_bound in _iterate_reviewer_effects(pairs, mean):
        if error_bound > error_threshold:
            continue
        scores = materialize(
            lookup(pairs, reviewer_effects, "evaluador_id")
            .groupBy("empleado_id", "reviews", "score_sum")
            .agg(
                (mean + residual_sum / (F.col("reviews") + 1)).alias("calibrated_score")
            )
        )
        # The error bound on the reviewer effects also bounds the error of each score.
        min_abs_score = scores.agg(F.min(F.abs("calibrated_score"))).first()[0] or 0.0
        if error_bound <= max(tolerance * (min_abs_score - error_bound), _EPSILON):
            return scores
        error_threshold = max(tolerance * (min_abs_score + error_bound), _EPSILON)
    raise RuntimeError(
        f"the reviewer effects did not settle in {_MAX_ITERATIONS} iterations"
    )


def _iterate_reviewer_effects(
    pairs: DataFrame, mean: float
) -> Iterator[tuple[DataFrame, float]]:
    """Yield the reviewer effects and their error bound at each conjugate gradient iteration.

    Uses a Jacobi preconditioner. Each matrix row is diagonally dominant by its `margin`, so the
    error of any effect is at most the largest ratio of absolute residual to margin.
    """
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")

    def preconditioned_dot(left: Column, right: Column) -> Column:
        return F.sum(left * right / F.col("diagonal"))

    state = _build_linear_system(pairs, mean).withColumns(
        {"effect": F.lit(0.0), "direction": residual / F.col("diagonal")}
    )
    state = materialize(state)
    for _ in range(_MAX_ITERATIONS):
        error_bound = (
            state.agg(F.max(F.abs(residual) / F.col("margin"))).first()[0] or 0.0
        )
        yield state.select("evaluador_id", "effect"), error_bound
        state = materialize(_with_matrix_vector_product(state, pairs))
        residual_sq, curvature, cross_term, matvec_sq = state.agg(
            preconditioned_dot(residual, residual),
            F.sum(direction * matvec),
            preconditioned_dot(residual, matvec),
            preconditioned_dot(matvec, matvec),
        ).first()
        alpha = residual_sq / curvature
        beta = (
            residual_sq - 2 * alpha * cross_term + alpha**2 * matvec_sq
        ) / residual_sq
        state = state.withColumns(
            {
                "effect": F.col("effect") + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        )
        state = state.withColumn(
            "direction", residual / F.col("diagonal") + beta * direction
        )
    raise RuntimeError(
        f"the reviewer effects did not settle in {_MAX_ITERATIONS} iterations"
    )


def _build_linear_system(pairs: DataFrame, mean: float) -> DataFrame:
    """Return each reviewer's `diagonal` and `margin`, and the `residual` when all effects are 0."""
    pair_residual = F.col("points") - F.col("times") * mean
    employee_residual = F.col("score_sum") - F.col("reviews") * mean
    return pairs.groupBy("evaluador_id").agg(
        (F.sum(F.col("times") * (1 - _share())) + 1).alias("diagonal"),
        (F.sum(_share()) + 1).alias("margin"),
        F.sum(pair_residual - _share() * employee_residual).alias("residual"),
    )


def _with_matrix_vector_product(state: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the `image` column, the product of the system matrix and `direction`.

    Only employees with more than one reviewer contribute off-diagonal terms.
    """
    multi_reviewer = pairs.where(F.col("reviews") > F.col("times"))
    terms = lookup(
        multi_reviewer, state.select("evaluador_id", "direction"), "evaluador_id"
    ).withColumn("pull", F.col("times") * F.col("direction"))
    employee_totals = terms.groupBy("empleado_id").agg(F.sum("pull").alias("all_pulls"))
    coupling = (
        lookup(terms, employee_totals, "empleado_id")
        .groupBy("evaluador_id")
        .agg(F.sum(_share() * (F.col("all_pulls") - F.col("pull"))).alias("coupling"))
    )
    matvec = F.col("diagonal") * F.col("direction") - F.zeroifnull("coupling")
    return (
        state.join(coupling, "evaluador_id", "left")
        .withColumn("image", matvec)
        .drop("coupling")
    )


def _share() -> Column:
    """Return the fraction of a reviewer effect absorbed by the employee effect."""
    return F.col("times") / (F.col("reviews") + 1)
