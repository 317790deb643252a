"""Document quality rules based on tokenizer fertility.

Pretrained vocabularies are fitted to natural text. Symbol noise and encoded data have few characters per token,
mojibake triggers byte fallback, and lists or repetitive text have low token entropy. Typical values depend on language
and text length, so each document is checked against a tolerance band around the median of its peer group.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swarmlens.llm.batches import (
    MeasureFn,
    TokenizedTexts,
    matches,
    measure_text,
    count_pairs,
)
from swarmlens.llm.corpus import KeepColumns, join_lookup, materialize_with_size
from swarmlens.llm.text_statistics import (
    TextStatistics,
    fails_basic_rule,
    compute_text_statistics,
)
from swarmlens.llm.text_tokens import Tokenizer
from swarmlens.llm.vocabularies import Vocabulary
from swarmlens.workspace import materialize

STANDARD_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")

# Unicode scripts to detect. Any other script is labelled "Other", and text without letters is labelled "Common".
SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Thai",
    "Hangul",
    "Hiragana",
    "Han",
)
_SCRIPT_PATTERNS = {**{name: rf"\p{{{name}}}" for name in SCRIPTS}, "Other": r"\pL"}

# The distance from the median to a quartile of a normal distribution, in standard deviations.
_QUARTILE_DEVIATIONS = 0.6745


@dataclass(frozen=True)
class QualityRule:
    """Tolerance band settings for one metric.

    ``below`` and ``above`` set the minimum margin on each side as a fraction of the peer median, plus ``slack``, so
    that a uniform or heavily duplicated corpus can't collapse the band. ``per_doubling`` is the maximum increase in
    the metric when the text length doubles. Scripts with no fitted band fall back to fixed limits: ``latin`` for Latin
    text or text without letters, and ``other`` for the rest.
    """

    metric: str
    below: float
    above: float
    latin: tuple[float, float]
    other: tuple[float, float]
    slack: float = 0.0
    per_doubling: float = 0.0


RULES = (
    QualityRule(
        "byte_fallback_share",
        below=1.0,
        above=0.5,
        slack=0.1,
        latin=(0.0, 0.3),
        other=(0.0, 1.0),
    ),
    QualityRule(
        "chars_per_token", below=0.3, above=0.5, latin=(1.25, 8.0), other=(0.25, 8.0)
    ),
    QualityRule(
        "token_entropy",
        below=0.08,
        above=0.25,
        latin=(3.0, 16.0),
        other=(2.5, 16.0),
        per_doubling=1.0,
    ),
)
_METRICS = ("chars_per_token", "byte_fallback_share", "token_entropy")


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary] | None = None,
    *,
    rules: Sequence[QualityRule] = RULES,
    deviations: float = 4.0,
    min_peers: int = 20,
    keep: KeepColumns = ("doc_id",),
) -> DataFrame:
    """Evaluate the quality rules for each row of ``text, lang``.

    Returns ``<keep>``, the :class:`TextStatistics`, ``base_failed, kept, reason, script, band`` and the three
    metrics. ``reason`` names the first rule that failed. ``band`` gives the source of the limits: ``language`` by
    default, ``script`` if the script has ``min_peers`` texts closer in length, or ``fixed`` if the script has no band
    at any length.

    A null text is treated as empty, scores 0 on every metric and fails the basic rule. A null ``lang`` uses the script
    band. Texts are never truncated, band limits are inclusive, duplicate rows get the same result, and empty input
    produces empty output. Other columns are ignored, regardless of their names.
    """
    profiles = measure_fertility(
        docs,
        vocabularies,
        [F.struct(*keep).alias("row"), F.expr("string(lang) AS lang")],
    )
    size_class = F.floor(2 * F.log2(F.col("n_tokens") + 1))
    profiles = materialize(
        profiles.withColumns(
            {"base_failed": fails_basic_rule(), "size_class": size_class}
        )
    )
    bands = materialize_with_size(fit_bands(profiles, rules, deviations, min_peers))

    language_bands = bands.rows.filter("lang IS NOT NULL").withColumnRenamed(
        "band", "of_language"
    )
    script_bands = (
        bands.rows.filter("lang IS NULL")
        .drop("lang")
        .withColumnRenamed("band", "of_script")
    )
    profiles = join_lookup(
        profiles,
        language_bands,
        bands.metrics["bytes"],
        ["lang", "script", "size_class"],
        "left",
    )
    profiles = join_lookup(
        profiles, script_bands, bands.metrics["bytes"], ["script", "size_class"], "left"
    )

    language_is_nearest = F.col("of_language.distance") <= F.col("of_script.distance")
    nearest_band = F.when(language_is_nearest, F.col("of_language")).otherwise(
        F.col("of_script")
    )
    limits = F.coalesce(nearest_band["limits"], F.struct(*map(_fixed_limits, rules)))
    reason = F.when(F.col("base_failed"), "basic_rule")
    for rule in rules:
        reason = reason.when(
            F.col(rule.metric) < limits[rule.metric]["low"], f"low_{rule.metric}"
        )
        reason = reason.when(
            F.col(rule.metric) > limits[rule.metric]["high"], f"high_{rule.metric}"
        )
    band_source = F.when(language_is_nearest, "language").when(
        F.isnotnull("of_script"), "script"
    )
    return profiles.withColumn("reason", reason).select(
        "row.*",
        *TextStatistics._fields,
        "base_failed",
        F.isnull("reason").alias("kept"),
        "reason",
        "script",
        F.coalesce(band_source, F.lit("fixed")).alias("band"),
        *_METRICS,
    )


def measure_fertility(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary] | None = None,
    keep: KeepColumns = ("doc_id",),
) -> DataFrame:
    """Return ``<keep>``, :class:`TextStatistics`, the dominant ``script``, ``n_tokens`` and the metrics per ``text``.

    Token metrics are averaged over the vocabularies, each of which encodes the full text, including whitespace.
    Entropy is computed from each text's own token frequencies, in bits.
    """
    vocabularies = vocabularies or [
        Vocabulary.load(name) for name in STANDARD_VOCABULARIES
    ]
    count_fields = [f"{name} bigint" for name in TextStatistics._fields]
    schema = ", ".join(
        [
            *count_fields,
            "script string",
            *(f"{name} double" for name in ("n_tokens", *_METRICS)),
        ]
    )
    profile = measure_text(partial(_make_profiler, vocabularies), schema)
    return docs.select(F.struct(*keep).alias("kept"), profile.alias("profile")).select(
        "kept.*", "profile.*"
    )


def fit_bands(
    profiles: DataFrame, rules: Sequence[QualityRule], deviations: float, min_peers: int
) -> DataFrame:
    """Return ``lang, script, size_class, band`` for every size class of each group that has a band.

    A null ``lang`` covers all languages. A size class is fitted if at least ``min_peers`` of its texts pass the basic
    rule. ``band`` holds the ``limits`` of the nearest fitted class (the shorter one on a tie) and the ``distance`` to
    it. Limits extrapolated from another class are widened to account for the length difference.

    Quartiles are exact over all rows after rounding to three decimals, so each group's aggregation state is a bounded
    histogram. The spread is estimated from the narrower side of the median, since outliers usually skew only one side.
    """

    def fit_limits(rule: QualityRule) -> Column:
        quartiles = F.percentile(
            F.when(~F.col("base_failed"), F.round(rule.metric, 3)), [0.25, 0.5, 0.75]
        )
        q1, median, q3 = (quartiles[index] for index in range(3))
        margin = deviations * F.least(median - q1, q3 - median) / _QUARTILE_DEVIATIONS
        low = median - F.greatest(margin, rule.below * median + rule.slack)
        high = median + F.greatest(margin, rule.above * median + rule.slack)
        return F.struct(low.alias("low"), high.alias("high")).alias(rule.metric)

    fitted_class = F.struct(
        "size_class", F.struct(*map(fit_limits, rules)).alias("limits")
    )
    size_window = Window.partitionBy("lang", "script").orderBy("size_class")
    shorter = F.last("filled", ignorenulls=True).over(
        size_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    longer = F.first("filled", ignorenulls=True).over(
        size_window.rowsBetween(0, Window.unboundedFollowing)
    )
    longer_is_nearer = F.expr(
        "longer.size_class - size_class < size_class - shorter.size_class"
    )
    return (
        profiles.filter(F.col("script") != "Common")
        .withColumn("lang", F.expr("explode(array_distinct(array(lang, NULL)))"))
        .groupBy("lang", "script", "size_class")
        .agg(
            F.when(
                F.count_if(~F.col("base_failed")) >= max(min_peers, 1), fitted_class
            ).alias("filled")
        )
        .withColumns({"shorter": shorter, "longer": longer})
        .withColumn(
            "nearest",
            F.coalesce(F.when(longer_is_nearer, F.col("longer")), "shorter", "longer"),
        )
        .filter("nearest IS NOT NULL")
        .select(
            "lang",
            "script",
            "size_class",
            _extrapolate_band(F.col("nearest"), rules).alias("band"),
        )
    )


def _extrapolate_band(fitted_class: Column, rules: Sequence[QualityRule]) -> Column:
    """Extrapolate a fitted band to ``size_class``, raising ``high`` for longer texts or lowering ``low`` for shorter."""
    doublings = (F.col("size_class") - fitted_class["size_class"]) / 2

    def widen_limits(rule: QualityRule) -> Column:
        fitted = fitted_class["limits"][rule.metric]
        offset = rule.per_doubling * doublings
        low = fitted["low"] + F.least(offset, F.lit(0))
        high = fitted["high"] + F.greatest(offset, F.lit(0))
        return F.struct(low.alias("low"), high.alias("high")).alias(rule.metric)

    return F.struct(
        F.abs(doublings).alias("distance"),
        F.struct(*map(widen_limits, rules)).alias("limits"),
    )


def _fixed_limits(rule: QualityRule) -> Column:
    is_latin = F.col("script").isin("Latin", "Common")
    low, high = (
        F.when(is_latin, latin).otherwise(other)
        for latin, other in zip(rule.latin, rule.other)
    )
    return F.struct(low.alias("low"), high.alias("high")).alias(rule.metric)


def _make_profiler(vocabularies: Sequence[Vocabulary]) -> MeasureFn:
    encoders = [vocabulary.encoder() for vocabulary in vocabularies]
    tokenizer = Tokenizer([encoder.encode for encoder in encoders])

    def profile_batch(texts: pa.Array) -> dict[str, Sequence]:
        streams = zip(tokenizer.encode(texts), encoders)
        token_stats = [
            _compute_token_stats(*stream, encoder.is_fallback, len(texts))
            for stream, encoder in streams
        ]
        token_counts, fallback_counts, entropy = np.stack(token_stats, axis=1)
        words = TokenizedTexts.of(texts)
        return {
            **dict(
                zip(TextStatistics._fields, zip(*compute_text_statistics(texts, words)))
            ),
            "script": _detect_dominant_scripts(words),
            "n_tokens": token_counts.mean(axis=0),
            "chars_per_token": (
                pc.utf8_length(texts).to_numpy() / np.maximum(token_counts, 1)
            ).mean(axis=0),
            "byte_fallback_share": (fallback_counts / np.maximum(token_counts, 1)).mean(
                axis=0
            ),
            "token_entropy": entropy.mean(axis=0),
        }

    return profile_batch


def _compute_token_stats(
    text_ids: np.ndarray, tokens: np.ndarray, is_fallback: np.ndarray, n_texts: int
) -> np.ndarray:
    """Compute the token count, byte fallback count and token entropy of each text."""
    text_ids, token_ids, counts = count_pairs(text_ids, tokens)
    totals = np.bincount(text_ids, counts, n_texts)
    probs = counts / totals[text_ids]
    fallback_counts = np.bincount(text_ids, counts * is_fallback[token_ids], n_texts)
    return np.stack(
        [
            totals,
            fallback_counts,
            np.bincount(text_ids, -probs * np.log2(probs), n_texts),
        ]
    )


def _detect_dominant_scripts(words: TokenizedTexts) -> np.ndarray:
    """Return the most common script in each text, weighting words by their length."""
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    script_ids = np.zeros(len(lengths), np.int64)
    for script_id, pattern in enumerate(_SCRIPT_PATTERNS.values(), 1):
        unassigned = np.flatnonzero(script_ids == 0)
        script_ids[unassigned[matches(words.vocabulary.take(unassigned), pattern)]] = (
            script_id
        )
    script_names = np.array(["Common", *_SCRIPT_PATTERNS])
    flat_indices = words.owners * len(script_names) + script_ids[words.ids]
    char_counts = np.bincount(
        flat_indices,
        (lengths * (script_ids > 0))[words.ids],
        words.n_texts * len(script_names),
    )
    return script_names[char_counts.reshape(-1, len(script_names)).argmax(axis=1)]
