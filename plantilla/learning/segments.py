"""Segment employees with k-means clustering."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.concurrency import run_concurrently
from plantilla.functions.draws import DEFAULT_SEED
from plantilla.model.periods import YEAR_END
from plantilla.model.source import (
    ABSENCES,
    EMPLOYEES,
    ENROLMENTS,
    NEUTRAL_SCORE,
    REVIEWS,
)
from plantilla.reports.workforce import with_record_totals
from plantilla.sources.exports import make_source_reader
from plantilla.sources.scratch import materialize

Point = list[float]

_RESTARTS = 3
# Iteration stops once no centre moves further than this many standard deviations.
_TOLERANCE = 0.02
# Standard deviations and distances up to this value are treated as floating-point error.
_EPSILON = 1e-12


def employee_segments(
    spark: SparkSession,
    source_dir: str,
    num_segments: int = 5,
    as_of: date = YEAR_END.date(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster employees with k-means on their tenure, absences, enrolments and mean review score.

    Counts are log-transformed so that an outlier such as a catch-all id does not dominate the
    scale. The lowest-cost restart is used, and segments are numbered by ascending tenure.
    """
    read = make_source_reader(spark, source_dir)
    totals = with_record_totals(*map(read, (EMPLOYEES, ABSENCES, REVIEWS, ENROLMENTS)))
    profiles = materialize(
        totals.select(
            "empleado_id",
            F.datediff(F.lit(as_of), "fecha_contratacion").alias("tenure_days"),
            "absences",
            "enrolments",
            F.ifnull("mean_score", F.lit(NEUTRAL_SCORE)).alias("mean_score"),
        )
    )
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))

    features = [
        F.col("tenure_days"),
        F.log1p("absences"),
        F.log1p("enrolments"),
        F.col("mean_score"),
    ]
    points = profiles.withColumn("point", _standardise_features(profiles, features))
    centres = _reseed_empty_clusters(
        points, _fit_centres(points, num_segments, seed), num_segments
    )
    return points.select(
        *profiles.columns, _nearest_centre(centres)["segment"].alias("segment")
    )


def _fit_centres(points: DataFrame, k: int, seed: int) -> list[Point]:
    vectors = points.select(array_to_vector(F.col("point")).alias("features"))
    estimators = [
        KMeans(k=k, seed=seed + restart, tol=_TOLERANCE, maxIter=50)
        for restart in range(_RESTARTS)
    ]
    models = run_concurrently(
        points.sparkSession, *(partial(kmeans.fit, vectors) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centre.tolist() for centre in best_model.clusterCenters())


def _reseed_empty_clusters(
    points: DataFrame, centres: list[Point], k: int
) -> list[Point]:
    """Reseed missing and empty clusters with the points farthest from their nearest centre.

    Stops early if every point already coincides with a centre.
    """
    while True:
        nonempty_clusters = (
            points.select("point", _nearest_centre(centres).alias("nearest"))
            .groupBy("nearest.segment")
            .agg(F.max(F.struct("nearest.distance", "point")).alias("furthest"))
            .collect()
        )
        centres = sorted(centres[row.segment] for row in nonempty_clusters)
        distance, point = max(row.furthest for row in nonempty_clusters)
        if len(centres) == k or distance <= _EPSILON:
            return centres
        centres.append(point)


def _nearest_centre(centres: list[Point]) -> Column:
    """Return a struct with the `distance` and `segment` of the centre nearest the row's point."""

    def distance_to_centre(segment: int, centre: Point) -> Column:
        squared_distance = sum(
            (F.col("point")[i] - coord) ** 2 for i, coord in enumerate(centre)
        )
        return F.struct(
            F.sqrt(squared_distance).alias("distance"), F.lit(segment).alias("segment")
        )

    return F.array_min(
        F.array([distance_to_centre(*entry) for entry in enumerate(centres)])
    )


def _standardise_features(df: DataFrame, features: list[Column]) -> Column:
    """Return `features` as an array, each scaled to mean 0 and variance 1, or 0 if constant."""
    means, stddevs = df.agg(
        F.array([F.avg(col) for col in features]),
        F.array([F.stddev_pop(col) for col in features]),
    ).first()
    return F.array(
        [
            (col - mean) / stddev if stddev > _EPSILON else F.lit(0.0)
            for col, mean, stddev in zip(features, means, stddevs, strict=True)
        ]
    )
