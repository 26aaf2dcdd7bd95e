"""Employee attrition risk prediction."""

from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.concurrency import run_concurrently
from plantilla.functions.draws import DEFAULT_SEED, DeterministicRandom
from plantilla.functions.measures import ratio
from plantilla.model.periods import FEED_PERIOD, Period
from plantilla.model.source import (
    ABSENCES,
    EMPLOYEES,
    ENROLMENTS,
    NEUTRAL_SCORE,
    POSITIONS,
    REVIEWS,
)
from plantilla.operators.changes import is_deletion
from plantilla.operators.joins import flag_matches, lookup
from plantilla.reports.workforce import with_record_totals
from plantilla.sources.exports import TableReader, read_changes, make_source_reader
from plantilla.sources.scratch import materialize

_REG_PARAM = 1e-3
_TOLERANCE = 1e-5
# Partial sums are merged in nondeterministic order. Round coefficients to keep scores reproducible.
_COEFFICIENT_PLACES = 6


def build_attrition_features(read: TableReader, as_of: date) -> DataFrame:
    """Build per-employee features from records dated before `as_of`.

    Gender, marital status and age are intentionally excluded.
    """
    totals = with_record_totals(
        lookup(read(EMPLOYEES), read(POSITIONS).drop("nombre"), "puesto_id", "left"),
        read(ABSENCES).where(F.col("fecha_inicio") < as_of),
        read(REVIEWS).where(F.col("fecha_evaluacion") < as_of),
        read(ENROLMENTS).where(F.col("fecha_completado") < as_of),
    )
    compa_ratio = ratio(
        F.col("salario_actual") * 2, F.col("salario_minimo") + F.col("salario_maximo")
    )
    tenure_years = (
        F.greatest(F.datediff(F.lit(as_of), "fecha_contratacion"), F.lit(0)) / 365.25
    )
    features = {
        # Clamp outliers: a salary of zero or ten times the band is a data entry error.
        "pay_level": F.least(
            F.greatest(F.ifnull(compa_ratio, F.lit(1)), F.lit(0.5)), F.lit(1.5)
        ),
        "tenure": F.log1p(tenure_years),
        "newcomer": (tenure_years < 2).cast("double"),
        "absences": F.log1p("absences"),
        "unjustified": F.log1p("unjustified"),
        "score": F.ifnull("mean_score", F.lit(NEUTRAL_SCORE)),
        "unreviewed": (F.col("reviews") == 0).cast("double"),
        "courses": F.log1p("completions"),
    }
    return totals.withColumns(features).select("empleado_id", *features)


def predict_out_of_fold_risk(
    examples: DataFrame,
    feature_cols: list[str],
    label_col: str,
    folds: int,
    draws: DeterministicRandom,
) -> DataFrame:
    """Add `risk`, the out-of-fold probability of `label_col` predicted by logistic regression."""
    fold = F.col("fold")
    with_folds = materialize(examples.withColumn("fold", draws.below("fold", folds)))
    label_counts = with_folds.groupBy(fold, label_col).count().collect()
    training = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        with_folds.withColumn("label", F.col(label_col).cast("double"))
    )

    def fit_fold(holdout_fold: int) -> Column:
        classes = {row[label_col] for row in label_counts if row.fold != holdout_fold}
        if len(classes) < 2:
            return F.lit(float(classes.pop()) if classes else 0.5)
        estimator = LogisticRegression(
            family="binomial", regParam=_REG_PARAM, tol=_TOLERANCE
        )
        model = estimator.fit(training.where(fold != holdout_fold))
        terms = zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
        log_odds = round(model.intercept, _COEFFICIENT_PLACES) + sum(
            F.col(name) * round(weight, _COEFFICIENT_PLACES) for name, weight in terms
        )
        return 1 / (1 + F.exp(-log_odds))

    risk_by_fold = run_concurrently(
        examples.sparkSession, *(partial(fit_fold, i) for i in range(folds))
    )
    return with_folds.withColumn("risk", F.array(risk_by_fold)[fold]).drop("fold")


def attrition_risk(
    spark: SparkSession,
    source_dir: str,
    period: Period = FEED_PERIOD,
    folds: int = 4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict attrition during `period` from earlier records, returning risk and actual outcome.

    Predictions are out-of-fold, so no employee is scored by a model trained on their own label.
    """
    features = build_attrition_features(
        make_source_reader(spark, source_dir), period.first
    )
    leavers = (
        read_changes(spark, source_dir, EMPLOYEES)
        .where(is_deletion() & F.col("fecha_cambio").cast("date").between(*period))
        .select("empleado_id")
        .distinct()
    )
    examples = flag_matches(features, leavers, "departed")
    feature_cols = features.drop("empleado_id").columns
    scored = predict_out_of_fold_risk(
        examples,
        feature_cols,
        "departed",
        folds,
        DeterministicRandom(seed, "empleado_id"),
    )
    return scored.select("empleado_id", "departed", "risk")
