"""Identify a text's language by selecting the character model with the lowest cross-entropy.

The models are fitted on a bounded sample of labelled documents. Every fifth document is held out to
calibrate the confidence score and the rejection margin, which is how far a text's cross-entropy may
exceed its language's baseline before the text is rejected.

Every language's baseline is estimated the same way, however few texts it has: its median
cross-entropy is shrunk towards the pooled median of all languages, then capped at the entropy of a
uniform distribution over its alphabet.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, octet_length, row_number, xxhash64

from tidepanel.llm.kneser_ney import NgramModel, cross_entropies, train_models
from tidepanel.llm.words import map_texts
from tidepanel.scaling.joins import attach
from tidepanel.scaling.workspace import pin

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "cross_entropy": pa.float64(),
        "rejected": pa.bool_(),
    }
)
_CALIBRATION_STRIDE = 5
# Each document counts as at least this many sample bytes, which also caps the document count.
_MIN_TEXT_BYTES = 100
# Below about this many characters, sampling noise affects cross-entropy more than topic does.
_STABLE_ENTROPY_LENGTH = 100
# Bounds on the rejection margin in bits per character, regardless of the calibration data.
_LEAST_MARGIN, _WIDEST_MARGIN = 1.0, 3.0
# Shrinkage weight of the pooled median, measured in calibration characters of one language.
_POOLED_CHARACTERS = 200
_SHARPNESS_GRID = 2.0 ** np.arange(-4, 3.5, 0.5)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted character models and their calibration parameters; see `fit_identifier`."""

    languages: list[str]
    models: Broadcast[list[NgramModel]]
    order: int
    usual_entropy: np.ndarray
    margin: float = _LEAST_MARGIN
    sharpness: float = 1.0

    def predict(self, text: Column | str) -> Column:
        """Return a struct of `lang_pred`, `score`, `cross_entropy` and `rejected` for the full text.

        `score` is the calibrated probability of the prediction among the trained languages; ties
        are broken by language name. A text is rejected if even its best language fits too poorly. A
        null text or one without letters is `und`, scores 0 and is rejected. If no languages were
        trained, all other texts are also `und`, but are not rejected.
        """
        return map_texts(self._predicted, _PREDICTION_TYPE, text)

    def _predicted(self, texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        valid_mask = has_letter.to_numpy(zero_copy_only=False)
        if not self.languages:
            rows = [(UNDETERMINED, 0.0, None, not is_valid) for is_valid in valid_mask]
            return pa.array(rows, _PREDICTION_TYPE)
        entropies, lengths = cross_entropies(texts, self.models.value, self.order)
        best_index = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        excess = _normalize_excess_entropy(
            min_entropy - self.usual_entropy[best_index], lengths
        )
        fields = [
            pa.array(
                np.where(
                    valid_mask,
                    np.array(self.languages, object)[best_index],
                    UNDETERMINED,
                )
            ),
            pa.array(
                _posteriors(entropies, lengths, self.sharpness).max(axis=1) * valid_mask
            ),
            pa.array(min_entropy, mask=~valid_mask),
            pa.array(~valid_mask | (excess > self.margin)),
        ]
        return pa.StructArray.from_arrays(fields, fields=list(_PREDICTION_TYPE))


def fit_identifier(
    labelled_df: DataFrame,
    order: int = 4,
    sample_bytes: int = 8 * 2**20,
    false_rejection_rate: float = 0.005,
) -> LanguageIdentifier:
    """Fit a language identifier on `labelled_df` (lang, text) with n-grams of `order` characters.

    Uses at most `sample_bytes` of whole texts, plus one text per language. The budget is split
    equally between languages, and texts are sampled by hash, so duplicates count once. Rows with a
    null `lang` or no letters are skipped, an empty input trains no languages, and other columns are
    ignored. The margin accepts all but the fraction `false_rejection_rate` of the calibration
    texts, excluding outliers so far from every language that they must be mislabelled.
    """
    if order < 2:
        raise ValueError("The order must be at least 2")
    sample = _sample_per_language(labelled_df, sample_bytes)
    is_holdout = col("number") % _CALIBRATION_STRIDE == 0
    models = dict(sorted(train_models(sample.filter(~is_holdout), order).items()))
    models_broadcast = labelled_df.sparkSession.sparkContext.broadcast(
        list(models.values())
    )
    uniform_entropy = np.log2([alphabet_size for *_, alphabet_size in models.values()])
    identifier = LanguageIdentifier(
        list(models), models_broadcast, order, uniform_entropy
    )
    return _calibrate(identifier, sample.filter(is_holdout), false_rejection_rate)


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Drop rows of `docs` whose `text` is rejected, preserving duplicates and all columns."""
    return docs.filter(~identifier.predict("text")["rejected"])


def _sample_per_language(labelled_df: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample the first distinct texts of each language in hash order, with their row `number`."""
    texts = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    ).select(
        col("lang").cast("string"),
        "text",
        greatest(octet_length("text"), lit(_MIN_TEXT_BYTES)).alias("bytes"),
        (xxhash64("text") / 2.0**64 + 0.5).alias("draw"),
    )
    lang_stats = pin(
        texts.select("lang", "draw", "bytes")
        .distinct()
        .groupBy("lang")
        .agg(F.sum("bytes").alias("all_bytes"), F.min("draw").alias("first_draw"))
    )
    bytes_per_lang = sample_bytes / max(lang_stats.count(), 1)
    # Pre-filter to about twice each language's budget to limit the data shuffled for sorting.
    prefilter = col("draw") <= greatest(
        2 * bytes_per_lang / col("all_bytes"), "first_draw"
    )
    lang_window = Window.partitionBy("lang").orderBy("draw")
    shuffle_partitions = int(
        labelled_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return pin(
        attach(texts, lang_stats, ["lang"], spread_by=["draw"])
        .filter(prefilter)
        .dropDuplicates(["lang", "draw"])
        .withColumn("before", F.sum("bytes").over(lang_window) - col("bytes"))
        .withColumn("number", row_number().over(lang_window))
        .filter(col("before") < bytes_per_lang)
        .repartition(min(shuffle_partitions, 1 + sample_bytes // 2**20), "draw")
        .select("lang", "text", "number")
    )


def _calibrate(
    identifier: LanguageIdentifier, holdout_df: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    def score_batch(texts: pa.Array) -> pa.Array:
        entropies_and_lengths = cross_entropies(
            texts, identifier.models.value, identifier.order
        )
        return pa.array(
            np.column_stack(entropies_and_lengths).tolist(), pa.list_(pa.float64())
        )

    scores = map_texts(score_batch, pa.list_(pa.float64()), "text")
    rows = sorted(holdout_df.select("lang", scores).collect())
    if not rows:
        return identifier
    labels = np.array([identifier.languages.index(lang) for lang, _ in rows])
    score_matrix = np.array([values for _, values in rows])
    entropies = score_matrix[:, :-1]
    lengths = score_matrix[:, -1]
    label_index = (np.arange(len(rows)), labels)

    baseline = np.full(len(identifier.languages), np.median(entropies[label_index]))
    char_counts = np.bincount(labels, lengths)
    for label in np.unique(labels):
        weight = char_counts[label] / (char_counts[label] + _POOLED_CHARACTERS)
        baseline[label] += weight * (
            np.median(entropies[labels == label, label]) - baseline[label]
        )
    baseline = np.minimum(baseline, identifier.usual_entropy)
    # Score a mislabelled text under its predicted language, as at inference time.
    excess = _normalize_excess_entropy(
        entropies.min(axis=1) - baseline[entropies.argmin(axis=1)], lengths
    )
    excess = np.where(
        (excess < _LEAST_MARGIN) | (excess > _WIDEST_MARGIN), _LEAST_MARGIN, excess
    )

    def log_loss(sharpness: float) -> float:
        return -np.log(
            _posteriors(entropies, lengths, sharpness)[label_index] + 1e-3
        ).sum()

    return replace(
        identifier,
        usual_entropy=baseline,
        margin=float(np.quantile(excess, 1 - false_rejection_rate, method="higher")),
        sharpness=float(min(_SHARPNESS_GRID, key=log_loss)),
    )


def _normalize_excess_entropy(
    excess_entropy: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return excess_entropy / np.sqrt(1 + _STABLE_ENTROPY_LENGTH / np.maximum(lengths, 1))


def _posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Convert cross-entropy gaps to probabilities; their noise scales as 1 / sqrt(length)."""
    entropy_gaps = entropies - entropies.min(axis=1, keepdims=True)
    odds = np.exp2(-sharpness * np.sqrt(lengths)[:, None] * entropy_gaps)
    return odds / odds.sum(axis=1, keepdims=True)
