"""Identify a text's language by selecting the character model with the lowest cross-entropy."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    greatest,
    lit,
    pmod,
    sqrt,
    substr,
    when,
    xxhash64,
)

from tillflow.llm.batches import add_columns, sanitize_utf8
from tillflow.llm.kneser_ney import (
    SLICE_BYTES,
    CharacterModel,
    count_ngrams,
    compute_cross_entropies,
    estimate_models,
)
from tillflow.storage import materialize

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 5
_TEMPERATURES = (1, 2, 4, 8, 16, 32, 64, 128)
# Text length at which sampling noise and topic contribute equally to cross-entropy variance.
_STABLE_ENTROPY_LENGTH = 200

Calibration = dict[str | None, tuple[float, float]]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language character models with calibration statistics from held-out texts.

    ``temperature`` softens the posterior. ``usual`` maps each calibrated language to the mean and standard
    deviation of its cross-entropy, with the overall statistics under the key None.
    """

    models: dict[str, CharacterModel]
    temperature: float
    usual: Calibration


def fit_languages(
    docs: DataFrame,
    *,
    max_ngrams: int | None = None,
    text_col: str = "text",
    lang_col: str = "lang"
) -> LanguageModel:
    """Train on the full text of every row with a non-null text and language. Rows are not deduplicated.

    Each language's model keeps all its n-grams unless limited by ``max_ngrams``. Models are stored in the shared
    directory, which must be accessible to Arrow, and remain valid as long as those files exist. A second set of
    models is trained with 10% of the texts held out, then calibrated on that holdout. The split is by text hash,
    so duplicates cannot leak between the training and holdout sets.
    """
    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"),
        sanitize_utf8(text_col).alias("text"),
    ).dropna()
    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    corpus = concat(when(is_holdout, "-").otherwise("+"), "lang")
    counts = materialize(
        count_ngrams(labelled.withColumn("corpus", corpus)), "ngram-counts"
    )

    def fit_models(subset: DataFrame) -> dict[str, CharacterModel]:
        merged = subset.groupBy(substr("corpus", lit(2)).alias("corpus"), "gram").agg(
            F.sum("count").alias("count")
        )
        return estimate_models(merged, max_ngrams)

    calibration_models = fit_models(counts.filter(col("corpus").startswith("+")))
    return LanguageModel(
        fit_models(counts), *_calibrate(labelled.filter(is_holdout), calibration_models)
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    false_rejections: float = 0.05,
    text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its posterior ``score``, its ``cross_entropy`` in bits per character, and ``rejected``.

    A text is rejected if its lowest cross-entropy is far above that of held-out texts in the predicted language.
    Cantelli's inequality bounds the false rejection rate by ``false_rejections``. A language with too few held-out
    texts falls back to the overall statistics; if there are too few overall as well, no threshold is applied.

    Null texts, texts without letters, and all texts scored by a model with no languages are labelled ``und``,
    scored 0 and rejected. Ties go to the language that sorts first. Rows are scored independently, so duplicates
    get identical results. Other columns pass through, but any named like an output column are overwritten.
    """
    languages = np.array([*model.models, UNDETERMINED], object)
    models = list(model.models.values())
    overall_stats = model.usual.get(None, (math.inf, 0))
    means, stddevs = np.array(
        [model.usual.get(lang, overall_stats) for lang in languages]
    ).T
    margins = stddevs * math.sqrt(1 / false_rejections - 1)

    def predict_batch(texts: pa.Array) -> list:
        entropies, lengths = compute_cross_entropies(texts, models)
        if not models:
            entropies = np.zeros((len(texts), 1))
            lengths = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_scorable = has_letter & (lengths > 0)
        best = np.where(is_scorable, entropies.argmin(axis=1), -1)
        min_entropy = entropies.min(axis=1)
        score = np.exp2(
            _log_posteriors(entropies, lengths, model.temperature).max(axis=1)
        )
        is_outlier = min_entropy > means[best] + margins[best] * np.sqrt(
            1 + _STABLE_ENTROPY_LENGTH / np.maximum(lengths, 1)
        )
        return [
            languages[best],
            score * is_scorable,
            pa.array(min_entropy, mask=~is_scorable),
            is_outlier | ~is_scorable,
        ]

    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return add_columns(
        docs, predict_batch, [sanitize_utf8(text_col)], schema, SLICE_BYTES
    )


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    logits = (
        (entropies.min(axis=1, keepdims=True) - entropies)
        * lengths[:, None]
        / temperature
    )
    return logits - np.log2(np.exp2(logits).sum(axis=1, keepdims=True))


def _calibrate(
    holdout: DataFrame, models: dict[str, CharacterModel]
) -> tuple[float, Calibration]:
    """Return the temperature that minimizes squared error, and each language's cross-entropy mean and stddev."""
    languages = list(models)

    def score_batch(texts: pa.Array, labels: pa.Array) -> list:
        entropies, lengths = compute_cross_entropies(texts, list(models.values()))
        label_idx = (
            np.arange(len(texts)),
            pc.index_in(labels, pa.array(languages)).to_numpy(),
        )
        errors = [
            (1 - np.exp2(_log_posteriors(entropies, lengths, t)[label_idx])) ** 2
            for t in _TEMPERATURES
        ]
        return [
            entropies[label_idx],
            lengths / (lengths + _STABLE_ENTROPY_LENGTH),
            np.transpose(errors).tolist(),
        ]

    schema = "entropy double, weight double, errors array<double>"
    scored = add_columns(
        holdout.filter(col("lang").isin(languages)),
        score_batch,
        [col("text"), col("lang")],
        schema,
    )
    entropy = col("entropy")
    weight = col("weight")
    mean = F.sum(weight * entropy) / F.sum(weight)
    variance = (F.sum(weight * entropy**2) - F.sum(weight) * mean**2) / greatest(
        count("*") - 1, lit(1)
    )
    summary = (
        scored.filter(weight > 0)
        .rollup("lang")
        .agg(
            count("*").alias("texts"),
            F.round(mean, 6).alias("mean"),
            F.round(sqrt(greatest(variance, lit(0.0))), 6).alias("spread"),
            array(
                *(
                    F.round(F.sum(col("errors")[i]), 6)
                    for i in range(len(_TEMPERATURES))
                )
            ).alias("errors"),
        )
    )
    stats = {
        row.lang: row
        for row in summary.collect()
        if row.texts >= _MIN_CALIBRATION_TEXTS and row.spread > 0
    }
    temperature = _TEMPERATURES[np.argmin(stats[None].errors) if stats else 0]
    return temperature, {lang: (row.mean, row.spread) for lang, row in stats.items()}
