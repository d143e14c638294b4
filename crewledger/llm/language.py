"""Language identification by selecting the character model with the lowest cross-entropy."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.llm.batches import slice_batches
from crewledger.llm.columns import (
    sanitize_text,
    restore_input_columns,
    with_working_columns,
)
from crewledger.llm.kneser_ney import (
    CharacterModel,
    Ngrams,
    count_ngrams,
    estimate_models,
)
from crewledger.runtime import freeze

UNDETERMINED = "und"

_RESULT_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)
_SLICE_BYTES = 1 << 19
_CALIBRATION_FOLDS = 10
_ODDS_AT_MEDIAN = 99.0
# Language label prefixes that distinguish held-out, trial and final counts and models.
_HELD, _TRIAL, _FINAL = "h", "t", "f"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and their ``calibration``: median entropy and rejection threshold."""

    order: int
    models: Mapping[str, CharacterModel]
    calibration: Mapping[str, tuple[float, float]] = field(default_factory=dict)

    def judge(self, texts: list[str]) -> dict[str, pa.Array]:
        """Compute the result columns of ``identify_languages`` for a batch of texts."""
        ngrams = Ngrams(texts, self.order)
        languages = sorted(self.models)
        entropies = np.zeros((max(len(languages), 1), len(texts)))
        for lang_idx, language in enumerate(languages):
            probs = self.models[language].probabilities(ngrams.distinct)
            entropies[lang_idx] = ngrams.means(-np.log2(probs))
        scorable = ngrams.has_letter & bool(languages)
        entropy = entropies.min(axis=0)
        best_matches = zip(entropies.argmin(axis=0), scorable)
        labels = [
            languages[lang_idx] if is_scorable else UNDETERMINED
            for lang_idx, is_scorable in best_matches
        ]

        median, threshold = np.array(
            [self.calibration.get(label, (np.nan,) * 2) for label in labels]
        ).T
        excess = np.nan_to_num((entropy - threshold) / (threshold - median), nan=-1)
        fit_score = 1 / (1 + _ODDS_AT_MEDIAN ** excess.clip(max=100))
        posterior = 1 / np.exp2((entropy - entropies) * ngrams.lengths).sum(axis=0)
        return {
            "lang_pred": pa.array(labels, pa.string()),
            "score": pa.array(fit_score * posterior * scorable),
            "cross_entropy": pa.array(entropy, mask=~scorable),
            "rejected": pa.array(~ngrams.has_letter | (excess > 0)),
        }


def train_identifier(
    docs: DataFrame,
    order: int = 4,
    max_ngrams: int = 1 << 21,
    false_rejection: float = 0.001,
    min_margin: float = 1.5,
) -> LanguageIdentifier:
    """Train a language identifier on the full text of each row with a ``text`` and a ``lang``.

    For calibration, 10% of the texts are held out and scored by trial models trained on the rest.
    The split is hash-based so duplicates stay together. A language's rejection threshold is the
    cross-entropy exceeded by a ``false_rejection`` fraction of its own texts. It is at least
    ``min_margin`` bits above their median, because small samples estimate the tail poorly. A
    language with no calibration texts has no threshold. The final models are trained on all texts.
    Trial and final models keep at most ``max_ngrams`` in total, limiting the data sent to tasks.

    Duplicate rows are counted each time. No models are trained if no labeled text has letters.
    """
    if order < 2 or min_margin <= 0:
        raise ValueError("The order must be at least 2 and the margin positive")
    labeled = docs.select("lang", sanitize_text("text").alias("text")).dropna()
    is_held_out = F.pmod(F.xxhash64("text"), _CALIBRATION_FOLDS) == 0
    label = F.concat(F.when(is_held_out, _HELD).otherwise(_TRIAL), "lang")
    counts = freeze(count_ngrams(labeled.withColumn("label", label), order))
    final_groups = counts.groupBy(
        F.overlay("label", F.lit(_FINAL), 1).alias("label"), "gram"
    )
    training_counts = counts.filter(F.col("label").startswith(_TRIAL)).union(
        final_groups.sum("count")
    )
    models = estimate_models(training_counts, order, max_ngrams)
    trial_models, final_models = (
        {label[1:]: model for label, model in models.items() if label[0] == prefix}
        for prefix in (_TRIAL, _FINAL)
    )

    # Round to reduce cardinality so the exact percentiles use little memory.
    percentiles = F.percentile(F.round("cross_entropy", 2), [0.5, 1 - false_rejection])
    scored = identify_languages(
        labeled.filter(is_held_out), LanguageIdentifier(order, trial_models)
    )
    correct = scored.filter(
        (F.col("lang_pred") == F.col("lang")) & F.isnotnull("cross_entropy")
    )
    calibration = {
        language: (median, max(upper_quantile, median + min_margin))
        for language, (median, upper_quantile) in correct.groupBy("lang")
        .agg(percentiles)
        .collect()
    }
    return LanguageIdentifier(order, final_models, calibration)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Predict each row's language using only its full ``text``, without a shuffle.

    Adds ``lang_pred``, its ``cross_entropy`` in bits per symbol, ``rejected`` and ``score``. A text
    is rejected if its cross-entropy exceeds the language's threshold, which suggests a language not
    seen in training. The score ranges from 0 to 1 and is the predicted language's posterior times
    a fit score, which is 0.99 at the median cross-entropy and 0.5 at the threshold.

    Null texts and texts without letters are labeled ``und``, scored 0 and rejected. If there are no
    models, all other texts are also ``und`` but are not rejected. Ties go to the first language by
    name. Returns one row per input row. Input columns are preserved unless an output column has
    the same name.
    """

    @F.arrow_udf(_RESULT_SCHEMA)
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = slice_batches(
                [pa.record_batch({"text": texts})], size=_SLICE_BYTES
            )
            predictions = (
                pa.record_batch(identifier.judge(chunk["text"].to_pylist()))
                for chunk in chunks
            )
            yield pa.concat_arrays([chunk.to_struct_array() for chunk in predictions])

    # The inline generator blocks predicate pushdown, which would evaluate the scoring UDF again.
    scored = with_working_columns(docs, verdict=predict_language(sanitize_text("text")))
    result_columns = scored.schema["verdict"].dataType.names
    return restore_input_columns(
        scored.select("*", F.inline(F.array("verdict"))), *result_columns
    )
