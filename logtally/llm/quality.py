"""Text quality filtering based on tokenizer fertility.

Prose in a given language has fairly consistent tokenization statistics. Menus, symbol-heavy text,
all caps, repetition and broken encodings are outliers: they need more tokens per character,
trigger byte fallback, or have low token entropy.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm import text_measures
from logtally.llm.batches import language_column, text_column, with_computed_columns
from logtally.scale.joins import LookupTable
from logtally.schema import make_unique_column_name
from logtally.sources.scratch import materialize

_CHUNK_BYTES = 3 << 20

# Between these token counts, metric noise scales as 1 / sqrt(token count).
_NOISY_TOKENS, _STEADY_TOKENS = 128, 1024


@dataclass(frozen=True)
class Band:
    """The accepted range for one metric."""

    # Minimum half-width of a learned band, even when its documents have very low variance.
    least_reach: float
    # Fallback limits for when neither the language nor the script has enough documents.
    low: float
    high: float
    # Whether a learned band enforces a lower bound as well as an upper bound.
    two_sided: bool = True


DEFAULT_BANDS = {
    "chars_per_token": Band(least_reach=0.3, low=0.5, high=8.0),
    "byte_fallback_share": Band(least_reach=0.05, low=0.0, high=0.5, two_sided=False),
    "token_entropy": Band(least_reach=0.03, low=0.6, high=1.0),
}


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 20
    max_repeat_percent: int = 30
    # Half-width of a learned band, in robust standard deviations from the median.
    deviations: float = 5.0
    min_band_documents: int = 30
    bands: Mapping[str, Band] = field(default_factory=DEFAULT_BANDS.copy)


DEFAULT_RULES = QualityRules()


def evaluate_quality(
    docs: DataFrame, vocabulary_path: str, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Replace ``text`` with its metrics, ``base_failed``, ``reason`` and the ``kept`` flag.

    ``vocabulary_path`` points to a SentencePiece model. The metrics are those from
    :mod:`logtally.llm.text_measures`, plus ``chars_per_token`` and ``byte_fallback_share``.

    Texts that are too short or repetitive are marked ``base_failed``. The rest are checked against
    bands learned from them per ``lang`` and script. If a group is too small, or ``lang`` is null
    or missing, the check falls back to the script's bands, then to the fixed limits in ``rules``.
    ``reason`` names the first failed rule, and is null for kept texts.

    Null or empty texts have zero counts and null ratios, and fail as too short. There is one output
    row per input row; duplicates get the same result and count once towards a band. Band limits
    are inclusive. Other columns are preserved unless they share a name with an output column.
    """
    docs = docs.withColumn("lang", language_column(docs))
    calculator = text_measures.TextMetricsCalculator(vocabulary_path)
    metrics_df = with_computed_columns(
        docs, text_column(), calculator, text_measures.SCHEMA, _CHUNK_BYTES
    )
    too_short = F.col("n_words") < rules.min_words
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    metrics_df = materialize(metrics_df.drop("text")).withColumns(
        {
            "chars_per_token": F.try_divide("word_chars", "n_tokens"),
            "byte_fallback_share": F.try_divide("n_fallback_tokens", "n_tokens"),
            "base_failed": too_short | repetitive,
        }
    )

    language_bands_col = make_unique_column_name("_language_bands", docs)
    script_bands_col = make_unique_column_name("_script_bands", docs)
    result_df = metrics_df
    for bands_col, keys in (
        (language_bands_col, ["lang", "script"]),
        (script_bands_col, ["script"]),
    ):
        bands = learn_bands(metrics_df, keys, rules)
        nested_bands = bands.select(
            *keys, F.struct("typical_tokens", *rules.bands).alias(bands_col)
        )
        result_df = LookupTable(nested_bands, keys).join(result_df)

    learned_bands = F.coalesce(language_bands_col, script_bands_col)
    reason = F.when(too_short, "too_short").when(repetitive, "repetitive")
    for metric, band in rules.bands.items():
        reason = reason.when(_is_outside_band(metric, learned_bands, band), metric)
    result_df = result_df.withColumn("reason", reason).withColumn(
        "kept", F.col("reason").isNull()
    )
    return result_df.drop(language_bands_col, script_bands_col)


def learn_bands(
    metrics_df: DataFrame, keys: list[str], rules: QualityRules
) -> DataFrame:
    """Compute ``typical_tokens`` and each metric's median and half-width per large enough group.

    Values are rounded and counted first, reducing a group of any size to a small histogram.
    """
    samples = metrics_df.filter(~F.col("base_failed")).dropna(subset=keys)
    samples = samples.select(*keys, "n_tokens", *rules.bands).distinct()
    values = [F.round(metric, 3).alias(metric) for metric in rules.bands]
    values.append(_clamped_token_count().cast("double").alias("typical_tokens"))
    histograms = samples.unpivot(keys, values, "measure", "value")
    histograms = histograms.groupBy(*keys, "measure", "value").count()

    def compute_quartiles(metric: str) -> Column:
        value = F.when(F.col("measure") == metric, F.col("value"))
        return F.percentile(value, [0.25, 0.5, 0.75], F.col("count"))

    def fit_band(metric: str, band: Band) -> Column:
        q1, median, q3 = (compute_quartiles(metric)[i] for i in range(3))
        # The interquartile range of a normal distribution is 1.349 standard deviations.
        half_width = F.greatest(
            rules.deviations * (q3 - q1) / 1.349, F.lit(band.least_reach)
        )
        return F.struct(median.alias("median"), half_width.alias("reach")).alias(metric)

    group_stats = histograms.groupBy(*keys).agg(
        F.sum(F.when(F.col("measure") == "typical_tokens", F.col("count"))).alias(
            "documents"
        ),
        compute_quartiles("typical_tokens")[1].alias("typical_tokens"),
        *(fit_band(metric, band) for metric, band in rules.bands.items()),
    )
    return group_stats.filter(F.col("documents") >= rules.min_band_documents)


def _is_outside_band(metric: str, learned_bands: Column, band: Band) -> Column:
    """Flag outliers. Learned bands widen for shorter-than-median texts and narrow for longer ones."""
    value = F.col(metric)
    half_width = learned_bands[metric]["reach"] * F.sqrt(
        learned_bands["typical_tokens"] / _clamped_token_count()
    )
    deviation = value - learned_bands[metric]["median"]
    outside_learned_band = (
        F.abs(deviation) if band.two_sided else deviation
    ) > half_width
    return F.coalesce(outside_learned_band, ~value.between(band.low, band.high))


def _clamped_token_count() -> Column:
    return F.least(F.greatest("n_tokens", F.lit(_NOISY_TOKENS)), F.lit(_STEADY_TOKENS))
