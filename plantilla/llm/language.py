"""Language identification by selecting the character model with the lowest cross-entropy.

Even the best model may fit poorly, for example on a language missing from the training data.
Held-out texts calibrate how much excess cross-entropy is tolerated before a text is rejected, and
how differences in cross-entropy map to probabilities.
"""

import pickle
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantilla.llm.kneser_ney import (
    CharacterModel,
    compute_cross_entropies,
    fit_character_model,
)
from plantilla.llm.samples import count_ids_per_label, sample_labelled_documents
from plantilla.llm.tasks import (
    Columns,
    annotate,
    map_groups,
    temporary_broadcast,
    sanitized_text,
)
from plantilla.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_LETTER_PATTERN = r"\p{L}"
_CALIBRATION_STRIDE = 4
_MIN_CALIBRATION_SAMPLES = 20
# Text length at which sampling noise adds as much variance to cross-entropy as the topic does.
_NOISY_LENGTH = 100


class Calibration(NamedTuple):
    """Per-language baseline cross-entropy, tolerated excess and softmax inverse temperature."""

    usual: np.ndarray
    tolerance: float
    sharpness: float

    def limits(self, language_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum accepted cross-entropy for each text, given its language and length."""
        return self.usual[language_ids] + self.tolerance * _length_noise_scale(lengths)

    def probabilities(self, entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return probabilities by text and language. The remaining mass is for unknown languages."""
        class_entropies = np.column_stack(
            [entropies, self.limits(entropies.argmin(axis=1), lengths)]
        )
        margins = class_entropies.min(axis=1, keepdims=True) - class_entropies
        odds = np.exp(self.sharpness * margins / _length_noise_scale(lengths)[:, None])
        return (odds / odds.sum(axis=1, keepdims=True))[:, :-1]


class LanguageModels(NamedTuple):
    """The language names in code point order, with their fitted models and calibration."""

    names: Sequence[str]
    models: Sequence[CharacterModel]
    calibration: Calibration


def fit_language_models(
    docs: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 2**23,
    false_rejection_rate: float = 0.001,
) -> LanguageModels:
    """Fit one model per `docs.lang` on rows with an id, a language and at least one letter.

    Training uses a sample of at most `max_rows` documents and `max_bytes` of text, split equally
    across languages, which bounds the model size. The tolerance rejects at most a fraction
    `false_rejection_rate` of the calibration texts, and is at least half the median excess
    cross-entropy under the best incorrect language. Too few calibration texts disable rejection.
    """
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label")).dropna()
    max_languages = min(MAX_LANGUAGES, max_rows)
    id_counts = dict(
        count_ids_per_label(labels).orderBy("label_hash").take(max_languages + 1)
    )
    num_languages = max(len(id_counts), 1)
    if num_languages > max_languages:
        raise ValueError(f"cannot learn over {max_languages} languages")
    texts = docs.select("doc_id", sanitized_text())
    sample = sample_labelled_documents(
        texts,
        labels,
        max_rows // num_languages,
        max_bytes // num_languages,
        per_label=True,
        id_counts=id_counts,
    )
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    with_letters = sample.where(F.col("text").rlike(_LETTER_PATTERN))
    sample = materialize(
        with_letters.withColumn("spare", row_number % _CALIBRATION_STRIDE == 0)
    )

    def fit(group: pa.Table) -> Columns:
        model = fit_character_model(group["text"].combine_chunks())
        return [group["label"][0].as_py()], [pickle.dumps(model)]

    fitted = map_groups(
        sample.where("NOT spare"), ["label"], fit, "label string, model binary"
    )
    pickled = zip(*fitted.toArrow().columns, strict=True)
    models = dict(
        sorted((name.as_py(), pickle.loads(data.as_buffer())) for name, data in pickled)
    )
    uncalibrated = Calibration(np.zeros(len(models)), np.inf, 4.0)
    language_models = LanguageModels([*models], [*models.values()], uncalibrated)
    return _with_calibration(
        language_models, sample.where("spare"), false_rejection_rate
    )


def identify_languages(docs: DataFrame, language_models: LanguageModels) -> DataFrame:
    """Add the predicted language `lang_pred`, its `score` and an `accepted` flag to each row.

    `lang_pred` is the best language even if it is rejected, and ties go to the first. Texts that
    are null or have no letters are `und`, with score 0, and rejected. If there are no models, all
    other texts are also `und`, but accepted. Rows are processed independently, so there is no
    shuffle and duplicate rows get equal results. Existing output columns are overwritten.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(language_models)

    def predict(texts: pa.Array) -> Columns:
        names, models, calibration = broadcast_models.value
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        if not names:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), has_letter
        entropies, lengths = compute_cross_entropies(models, texts)
        predicted_ids = entropies.argmin(axis=1)
        return (
            pa.array([*names, UNDETERMINED]).take(
                np.where(has_letter, predicted_ids, len(names))
            ),
            has_letter * calibration.probabilities(entropies, lengths).max(axis=1),
            has_letter
            & (entropies.min(axis=1) <= calibration.limits(predicted_ids, lengths)),
        )

    return annotate(docs, predict, "lang_pred string, score double, accepted boolean")


def _with_calibration(
    language_models: LanguageModels, holdout: DataFrame, false_rejection_rate: float
) -> LanguageModels:
    with temporary_broadcast(
        holdout.sparkSession, language_models.models
    ) as broadcast_models:

        def score_texts(texts: pa.Array) -> Columns:
            entropies, lengths = compute_cross_entropies(broadcast_models.value, texts)
            return entropies.tolist(), lengths

        scored = annotate(holdout, score_texts, "entropies array<double>, length long")
        rows = sorted(scored.select("entropies", "length", "label").collect())
    if len(rows) < _MIN_CALIBRATION_SAMPLES:
        return language_models
    entropies, lengths, labels = map(np.array, zip(*rows, strict=True))
    label_ids = np.searchsorted(language_models.names, labels)
    return language_models._replace(
        calibration=_calibrate(entropies, lengths, label_ids, false_rejection_rate)
    )


def _calibrate(
    entropies: np.ndarray,
    lengths: np.ndarray,
    label_ids: np.ndarray,
    false_rejection_rate: float,
) -> Calibration:
    """Calibrate on held-out texts, masking each text's true language to simulate an unknown one."""
    rows = np.arange(len(label_ids))
    noise_scale = _length_noise_scale(lengths)
    label_mask = label_ids[:, None] == np.arange(entropies.shape[1])
    label_entropies = entropies[rows, label_ids]
    other_entropies = np.where(label_mask, np.inf, entropies)
    baselines = np.array(
        [
            np.median(label_entropies[mask]) if mask.any() else label_entropies.max()
            for mask in label_mask.T
        ]
    )
    tolerance = np.quantile(
        (label_entropies - baselines[label_ids]) / noise_scale,
        1 - false_rejection_rate,
        method="higher",
    )
    if len(baselines) > 1:
        unknown_excess = (
            other_entropies.min(axis=1) - baselines[other_entropies.argmin(axis=1)]
        ) / noise_scale
        tolerance = max(tolerance, np.median(unknown_excess) / 2)

    def log_loss(calibration: Calibration) -> float:
        # As in Platt scaling, smoothed targets prevent overconfidence on a sample with no errors.
        label_probs = calibration.probabilities(entropies, lengths)[
            rows, label_ids
        ].clip(1e-12, 1 - 1e-12)
        return -np.mean((len(rows) + 1) * np.log(label_probs) + np.log1p(-label_probs))

    candidates = (
        Calibration(baselines, tolerance, sharpness)
        for sharpness in np.geomspace(0.5, 64, 29)
    )
    return min(candidates, key=log_loss)


def _length_noise_scale(lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(1 + _NOISY_LENGTH / np.maximum(lengths, 1))
