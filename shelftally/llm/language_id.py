"""Language identification by selecting the character model with the lowest cross-entropy.

Spark counts n-grams over a bounded sample of labelled texts, and a held-out split of that sample
calibrates the scores and the rejection threshold. Inference is a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    desc,
    floor,
    get,
    lit,
    log2,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelftally.llm.batches import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    build_record_batch,
    iter_slices,
    with_arrow_columns,
)
from shelftally.llm.columns import sanitize_text
from shelftally.llm.kneser_ney import (
    CharacterModel,
    NormalizedTexts,
    compute_cross_entropies,
)
from shelftally.workspace import (
    repartition_across_cores,
    materialize,
    materialize_summary,
)

UNDETERMINED = "und"

_HOLDOUT_MODULUS = 4
_LEVELS_PER_DOUBLING = 32
# Below roughly this many characters, sampling noise affects a text's entropy more than its topic.
_SMOOTHING_LENGTH = 100
# Minimum rejection margin in bits per character, even if the held-out texts have low variance.
_MIN_MARGIN = 1.0
_TEMPERATURES = np.geomspace(0.25, 16, 25)

_COUNTS = pa.schema({"language": pa.int32(), "ngram": pa.binary(), "count": pa.int64()})
# Calibration statistics for a held-out text. ``fits`` holds its log-likelihood per temperature.
_CALIBRATION_SCHEMA = pa.schema(
    {
        "best": pa.int32(),
        "lowest": pa.float64(),
        "own": pa.float64(),
        "length": pa.int64(),
        "fits": pa.list_(pa.float64()),
    }
)
_PREDICTION_SCHEMA = pa.schema(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "cross_entropy": pa.float64(),
        "rejected": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one model per language and held-out baselines in ``usual_entropies``.

    A text is rejected if its entropy exceeds its language's baseline by more than ``margin``, which
    is widened for short texts. ``temperature`` scales the softmax from entropies to probabilities.
    """

    order: int
    languages: list[str]
    models: list[CharacterModel]
    usual_entropies: np.ndarray
    margin: float = _MIN_MARGIN
    temperature: float = 1.0

    def __call__(self, texts: pa.Array) -> tuple:
        normalized = NormalizedTexts(texts, self.order)
        has_no_letters = ~normalized.has_letter
        if not self.models:
            count = len(texts)
            return (
                [UNDETERMINED] * count,
                np.zeros(count),
                [None] * count,
                has_no_letters,
            )
        entropies = compute_cross_entropies(self.models, normalized)
        predictions = entropies.argmin(axis=1)
        min_entropies = entropies.min(axis=1)
        scores = np.exp(
            _log_posteriors(entropies, normalized.lengths, self.temperature).max(axis=1)
        )
        excess = _excess_entropy(
            min_entropies, self.usual_entropies[predictions], normalized.lengths
        )
        names = pa.array([*self.languages, UNDETERMINED])
        return (
            names.take(np.where(has_no_letters, len(self.languages), predictions)),
            np.where(has_no_letters, 0.0, scores),
            pa.array(min_entropies, mask=has_no_letters),
            has_no_letters | (excess > self.margin),
        )


def train_identifier(
    labelled_df: DataFrame,
    order: int = 5,
    texts_per_language: int = 4000,
    max_languages: int = 500,
    max_ngrams: int = 2_000_000,
    false_rejection_rate: float = 0.001,
    text: str = "text",
    label: str = "lang",
) -> LanguageIdentifier:
    """Train on the ``max_languages`` most frequent labels, with up to ``texts_per_language`` each.

    Texts are deduplicated and sampled whole by hash, so training is deterministic. Rows with a null
    label or no letters are ignored. Each language keeps its most frequent n-grams, up to an equal
    share of ``max_ngrams``. This caps collected and broadcast data at ``24 * order * max_ngrams`` bytes.

    Every fourth text is held out, and the margin rejects at most ``false_rejection_rate`` of those.
    A language with too few texts for a held-out split never rejects a text.
    """
    texts_df = labelled_df.select(
        col(label).cast("string").alias("label"), sanitize_text(text).alias("text")
    )
    texts_df = texts_df.where(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    distinct_count = approx_count_distinct("text").alias("texts")
    label_counts = (
        texts_df.groupBy("label").agg(distinct_count).orderBy(desc("texts"), "label")
    )
    text_counts = dict(sorted(label_counts.take(max_languages)))
    identifier = LanguageIdentifier(
        order, [*text_counts], [], np.full(len(text_counts), np.inf)
    )
    if not text_counts:
        return identifier

    sample_df = _sample_per_language(texts_df, text_counts, texts_per_language)
    ngrams_per_language = max(1, max_ngrams // len(text_counts))
    models = _fit_character_models(
        sample_df.where(~col("held_out")), order, len(text_counts), ngrams_per_language
    )
    held_out_df = sample_df.where("held_out")
    return _calibrate(
        replace(identifier, models=models), held_out_df, false_rejection_rate
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` (in bits) and ``rejected``.

    Uses the full text and no other column. Rejected texts still get the closest language, with ties
    broken by name. Texts that are null or have no letters are rejected as ``und`` with score 0. An
    identifier with no languages labels all texts ``und``, but rejects only those cases. Duplicates
    get the same prediction, existing output columns are overwritten, and empty input stays empty.
    """
    return with_arrow_columns(
        documents, identifier, _PREDICTION_SCHEMA, sanitize_text(text)
    )


def _sample_per_language(
    df: DataFrame, text_counts: dict[str, int], texts_per_language: int
) -> DataFrame:
    """Sample up to ``texts_per_language`` texts per ``language`` id and flag the ``held_out`` split."""
    language_id = array_position(lit([*text_counts]), col("label")).cast("int") - 1
    # Prefilter with slight oversampling, so the window input is small but still has enough rows.
    fraction = get(
        lit([1.25 * texts_per_language / size for size in text_counts.values()]),
        language_id,
    )
    sample_hash = xxhash64("text") / 2.0**64 + 0.5
    candidates_df = (
        df.where(sample_hash <= fraction)
        .select(language_id.alias("language"), "text")
        .distinct()
    )
    rank = row_number().over(
        Window.partitionBy("language").orderBy(sample_hash, "text")
    )
    sample_df = candidates_df.withColumn("place", rank).where(
        col("place") <= texts_per_language
    )
    flagged_df = sample_df.withColumn("held_out", col("place") % _HOLDOUT_MODULUS == 0)
    return materialize(repartition_across_cores(flagged_df, "place"))


def _fit_character_models(
    train_df: DataFrame, order: int, num_languages: int, limit: int
) -> list[CharacterModel]:
    partial_counts = train_df.mapInArrow(
        partial(_count_ngrams, order), from_arrow_schema(_COUNTS)
    )
    ngram_counts = partial_counts.groupBy("language", "ngram").agg(
        F.sum("count").alias("count")
    )
    table = _select_top_ngrams(ngram_counts, num_languages, limit).toArrow()
    table = table.sort_by([("level", "descending"), ("ngram", "ascending")])
    ngrams = (
        flatten_bytes(table["ngram"].combine_chunks())[0]
        .view(np.uint32)
        .reshape(-1, order)
    )
    language_ids = table["language"].to_numpy()
    counts = table["count"].to_numpy()
    rows_by_language = (
        np.flatnonzero(language_ids == language)[:limit]
        for language in range(num_languages)
    )
    return [CharacterModel(ngrams[rows], counts[rows]) for rows in rows_by_language]


def _select_top_ngrams(
    ngram_counts: DataFrame, num_languages: int, limit: int
) -> DataFrame:
    """Select each language's n-grams by descending count bucket (``level``) until ``limit`` is met.

    Cutoffs come from a histogram of the levels, so no task has to sort an entire language.
    """
    tie_break = xxhash64("ngram") / 2.0**64 + 0.5
    level = floor(_LEVELS_PER_DOUBLING * log2(col("count") + tie_break))
    bucketed_df = materialize_summary(ngram_counts.withColumn("level", level))
    histogram = sorted(
        bucketed_df.groupBy("language", "level").count().collect(), reverse=True
    )
    selected_counts = [0] * num_languages
    cutoffs = [0] * num_languages
    for language, bucket_level, size in histogram:
        if selected_counts[language] < limit:
            selected_counts[language], cutoffs[language] = (
                selected_counts[language] + size,
                bucket_level,
            )
    return bucketed_df.where(col("level") >= get(lit(cutoffs), col("language")))


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            language_ids = batch["language"][chunk].to_numpy().astype(np.int64)
            for text_indices, codes, distinct in NormalizedTexts(
                batch["text"][chunk], order
            ).ngrams():
                packed_keys, counts = np.unique(
                    language_ids[text_indices] << 32 | codes, return_counts=True
                )
                offsets = 4 * order * np.arange(len(packed_keys) + 1)
                ngrams = binary_array(
                    distinct[packed_keys & 0xFFFFFFFF].ravel(), offsets
                )
                yield build_record_batch(_COUNTS, packed_keys >> 32, ngrams, counts)


def _calibrate(
    identifier: LanguageIdentifier, held_out_df: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    def compute_stats(texts: pa.Array, language_ids: pa.Array) -> tuple:
        normalized = NormalizedTexts(texts, identifier.order)
        entropies = compute_cross_entropies(identifier.models, normalized)
        lengths = normalized.lengths
        label_indices = np.arange(len(texts)), language_ids.to_numpy()
        log_likelihoods = np.stack(
            [
                _log_posteriors(entropies, lengths, t)[label_indices]
                for t in _TEMPERATURES
            ],
            1,
        )
        log_likelihood_lists = list_array(
            log_likelihoods.ravel(), len(_TEMPERATURES) * np.arange(len(texts) + 1)
        )
        return (
            entropies.argmin(axis=1),
            entropies.min(axis=1),
            entropies[label_indices],
            lengths,
            log_likelihood_lists,
        )

    stats_df = with_arrow_columns(
        held_out_df, compute_stats, _CALIBRATION_SCHEMA, col("text"), col("language")
    )
    stats = stats_df.select("language", *_CALIBRATION_SCHEMA.names).toArrow()
    if not len(stats):
        return identifier
    labels, predictions, min_entropies, label_entropies, lengths = (
        column.to_numpy() for column in stats.columns[:-1]
    )
    log_likelihoods = flatten_lists(stats["fits"].combine_chunks())[0].reshape(
        len(stats), -1
    )

    baselines = identifier.usual_entropies.copy()
    for language in np.unique(labels):
        baselines[language] = np.median(label_entropies[labels == language])
    excess = _excess_entropy(min_entropies, baselines[predictions], lengths)
    margin = max(
        _MIN_MARGIN, np.quantile(excess, 1 - false_rejection_rate, method="higher")
    )
    temperature = _TEMPERATURES[np.sort(log_likelihoods, axis=0).sum(axis=0).argmax()]
    return replace(
        identifier, usual_entropies=baselines, margin=margin, temperature=temperature
    )


def _excess_entropy(
    entropies: np.ndarray, baselines: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return (entropies - baselines) / np.sqrt(
        1 + _SMOOTHING_LENGTH / np.maximum(lengths, 1)
    )


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    # Characters are not independent, so assume evidence grows with the square root of the length.
    logits = -entropies * np.sqrt(lengths)[:, None] / temperature
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
