"""License detection with a trained paragraph classifier, using only DataFrame operations.

A multinomial logistic regression over sparse word n-grams predicts the license family of each paragraph. Grants of
unlisted licenses are classified as ``other``, and everything else, including mere license mentions, as ``unknown``.
Probabilities are calibrated on held-out phrasings and licenses. A prediction is confirmed only if the paragraph
contains the distinctive n-grams of one of the family's templates. Each document is assigned the family with the most
evidence across its paragraphs.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swarmlens.llm.corpus import (
    KeepColumns,
    document_key,
    literal_rows,
    literal_table,
    null_to_empty,
    sample_per_label,
)
from swarmlens.llm.license_examples import (
    get_reference_phrases,
    generate_labelled_paragraphs,
)
from swarmlens.llm.license_notices import (
    FAMILIES,
    OTHER,
    PROPRIETARY,
    UNKNOWN,
    LicenseFamily,
)
from swarmlens.operators.joins import attach
from swarmlens.workspace import materialize

# Split on a blank line or a line break after the end of a sentence, so that line-wrapped notices stay together.
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"
_WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F -¿ -⁯]+"
# Matches a negation word. The pattern starts with a literal character to keep the regex search fast.
_NEGATION_PATTERN = (
    r"n(?:(?<=\bn)(?:ot|ever|either|or|one|othing|o\s+longer)|(?<=cann)ot|['’]t)\b"
)
# A negated clause grants no license. The negation's scope ends at punctuation or a conjunction such as "but".
_CLAUSE_BREAK = r"(?<=[.,;:!?()])\s|\s(?=\(|(?:but|except|unless|and)\b)"
_MAX_FAMILIES = 128
_CALIBRATION_SHARE = 5
# Clip intercepts, which are infinite when the training data has only one family.
_MAX_INTERCEPT = 30.0
_TEMPERATURES = (0.5, 0.625, 0.75, 0.875, 1.0, 1.25, 1.5, 2.0, 3.0)
_UNKNOWN_SHIFTS = (-3.0, -2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0, 3.0)


@dataclass(frozen=True)
class LicenseModel:
    """A fitted license classifier with its templates and calibration parameters.

    ``weights`` has one ``gram, weights`` row per vocabulary n-gram, with one weight per family. ``templates`` has
    ``family, templates`` rows with the text and weighted n-grams of each template. The first family is ``unknown``;
    calibration adds ``unknown_shift`` to its logit and divides all logits by ``temperature``.
    """

    families: Sequence[str]
    weights: DataFrame
    intercepts: Sequence[float]
    templates: DataFrame
    temperature: float = 1.0
    unknown_shift: float = 0.0


def fit_licenses(
    spark: SparkSession,
    examples: DataFrame | None = None,
    families: Mapping[str, LicenseFamily] = FAMILIES,
    *,
    rows_per_family: int = 2000,
    max_features: int = 20_000,
) -> LicenseModel:
    """Fit a model on ``examples`` (``text, family``), defaulting to synthetic paragraphs generated from ``families``.

    At most ``rows_per_family`` distinct examples are used per family. Rows where ``calibrates`` is true are held out
    for calibration; if that column is missing, a hash-based 20% sample is held out. The vocabulary is limited to the
    ``max_features`` most frequent unigrams and bigrams that aren't only stop words, which bounds the broadcast size
    during a scan.

    Examples of an unlisted family are labelled ``other``, and those with a null family are ignored. If no training
    data remains, the model detects no licenses.
    """
    if examples is None:
        examples = _generate_synthetic_examples(spark, families)
    if "calibrates" not in examples.columns:
        examples = examples.withColumn(
            "calibrates", F.pmod(F.hash("text"), F.lit(_CALIBRATION_SHARE)) == 0
        )
    class_names = [UNKNOWN, *families, OTHER]
    label = F.pmod(
        F.array_position(F.lit(class_names), F.col("family")) - 1,
        F.lit(len(class_names)),
    ).alias("label")
    grouped_examples = examples.filter("family IS NOT NULL").groupBy(
        null_to_empty("text").alias("text"), label
    )
    deduplicated_df = grouped_examples.agg(
        F.expr("bool_and(calibrates <=> true) AS calibrates")
    )
    sample_df = sample_per_label(
        deduplicated_df, rows_per_family, F.col("text"), _MAX_FAMILIES
    )
    sample_df = materialize(
        sample_df.repartition(1)
        .sortWithinPartitions("draw")
        .withColumn("words", _tokenize_non_negated("text"))
    )

    train_df = sample_df.filter("NOT calibrates").select(
        "label", F.array_distinct(_unigrams_and_bigrams(F.col("words"))).alias("grams")
    )
    weights, intercepts = _fit_logistic_regression(
        train_df, _build_vocabulary(train_df, max_features)
    )
    weights = materialize(
        literal_table(spark, weights, "gram string, weights array<double>")
    )
    model = LicenseModel(
        class_names[: len(intercepts)],
        weights,
        intercepts,
        _build_templates(families, train_df, weights),
    )
    return _calibrate(model, sample_df.filter("calibrates"))


def classify_paragraphs(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Predict the license family of each paragraph in ``text``.

    Returns ``document, paragraph, family, probability, template, similarity, evidence``, where ``paragraph`` is a
    zero-based index and ``template`` is the best-matching template. Negated clauses are ignored.

    Template n-grams are weighted by how distinctive they are of the family. ``similarity`` is the fraction of that
    weight found in the paragraph, and ``evidence`` is that fraction times the number of matched n-grams, so a long
    notice scores higher than a name. Paragraphs with no in-vocabulary n-grams are ``unknown`` and produce no row.
    """
    paragraphs_df = docs.select(
        document_key(),
        F.posexplode(F.split(null_to_empty("text"), _PARAGRAPH_BREAK)).alias(
            "paragraph", "text"
        ),
    )
    scored_df = _compute_logits(
        paragraphs_df.withColumn("words", _tokenize_non_negated("text")),
        ["document", "paragraph"],
        model,
    )
    scored_df = scored_df.withColumn(
        "odds",
        _unnormalized_probabilities(
            len(model.families), F.lit(model.temperature), F.lit(model.unknown_shift)
        ),
    )
    family = F.element_at(
        F.lit(list(model.families)),
        F.array_position("odds", F.array_max("odds")).cast("int"),
    )
    predictions_df = scored_df.withColumns(
        {"family": family, "probability": F.array_max("odds") / _array_sum("odds")}
    )

    def score_template(template: Column) -> Column:
        matched = F.filter(
            template["grams"], lambda entry: F.array_contains("grams", entry["gram"])
        )
        similarity = F.round(
            _array_sum(matched["weight"]) / _array_sum(template["grams"]["weight"]), 6
        ).alias("similarity")
        return F.struct(
            similarity,
            (similarity * F.size(matched)).alias("evidence"),
            template["text"].alias("text"),
        )

    with_templates_df = predictions_df.join(
        F.broadcast(model.templates), "family", "left"
    )
    return with_templates_df.withColumn(
        "matches", F.transform("templates", score_template)
    ).selectExpr(
        "document",
        "paragraph",
        "family",
        "round(probability, 6) AS probability",
        "array_max(matches).text AS template",
        "array_max(matches).similarity AS similarity",
        "round(array_max(matches.evidence), 6) AS evidence",
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    *,
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
    min_share: float = 0.3,
    keep: KeepColumns = ("doc_id",),
) -> DataFrame:
    """Detect the license family of each document.

    Returns ``<keep>, family, evidence, probability, similarity, paragraph, template, families, n_other,
    n_unconfirmed``.

    A paragraph is confirmed if it meets both ``min_probability`` and ``min_similarity``. A family's ``evidence`` is
    the probability-weighted sum over its confirmed paragraphs. ``family`` is the one with the most evidence, and the
    detail columns come from its highest-scoring paragraph; ties go to the earlier paragraph. ``families`` lists every
    family with at least ``min_share`` of that evidence, which excludes licenses only mentioned in a longer license
    text. A text is ``proprietary`` only if it grants no license at all. Two counts flag documents for review:
    ``n_other`` counts paragraphs that likely grant an unlisted license, and ``n_unconfirmed`` counts paragraphs that
    were predicted as a listed family but not confirmed.

    Texts with no confirmed paragraph, including null or empty ones, are ``unknown`` with null details. Long texts are
    not truncated. IDs may be null or duplicated, duplicate rows get the same result, empty input gives empty output,
    and other columns are ignored.
    """
    is_likely = F.col("probability") >= min_probability
    is_confirmed = is_likely & (F.coalesce("similarity", F.lit(-1.0)) >= min_similarity)
    weighted_evidence = F.expr("CAST(probability * evidence AS decimal(20, 6))")
    finding = F.struct(
        weighted_evidence,
        -F.col("paragraph"),
        "paragraph",
        "probability",
        "similarity",
        "template",
    )
    is_other = F.col("family") == OTHER
    family_evidence_df = (
        classify_paragraphs(docs, model)
        .filter(F.col("family") != UNKNOWN)
        .groupBy("document", "family")
        .agg(
            F.sum(F.when(is_confirmed, weighted_evidence))
            .cast("double")
            .alias("evidence"),
            F.max(F.when(is_confirmed, finding)).alias("best"),
            F.count_if(is_other & is_likely).alias("n_other"),
            F.count_if(~is_other & ~is_confirmed).alias("n_unconfirmed"),
        )
    )
    count_columns = ("n_other", "n_unconfirmed")
    confirmed_families = F.collect_list(
        F.when(F.isnotnull("evidence"), F.struct("evidence", "best", "family"))
    ).alias("all")
    grants = F.filter("all", lambda entry: entry["family"] != PROPRIETARY)
    findings_df = (
        family_evidence_df.groupBy("document")
        .agg(confirmed_families, *(F.sum(name).alias(name) for name in count_columns))
        .withColumn(
            "all",
            F.when(F.size(grants) + F.col("n_other") > 0, grants).otherwise(
                F.col("all")
            ),
        )
        .withColumn("main", F.array_max("all"))
    )
    reported_families = F.filter(
        "all", lambda entry: entry["evidence"] >= min_share * F.col("main.evidence")
    )["family"]
    return attach(
        docs.select(document_key(), F.struct(*keep).alias("row")),
        findings_df,
        ["document"],
        "left",
    ).select(
        "row.*",
        F.coalesce("main.family", F.lit(UNKNOWN)).alias("family"),
        "main.evidence",
        *(
            f"main.best.{name}"
            for name in ("probability", "similarity", "paragraph", "template")
        ),
        F.coalesce(F.sort_array(reported_families), F.array()).alias("families"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in count_columns),
    )


def _generate_synthetic_examples(
    spark: SparkSession, families: Mapping[str, LicenseFamily]
) -> DataFrame:
    held_out = generate_labelled_paragraphs(families, per_name=6, held_out=True)
    rows = [
        *generate_labelled_paragraphs(families),
        *({**row, "calibrates": True} for row in held_out),
    ]
    return materialize(
        literal_table(spark, rows, "text string, family string, calibrates boolean")
    )


def _tokenize_non_negated(text_column: str) -> Column:
    """Split the text into lowercase words, skipping negated clauses."""

    def drop_negated_clauses(text: Column) -> Column:
        clauses = F.filter(
            F.split(text, _CLAUSE_BREAK),
            lambda clause: ~clause.rlike(_NEGATION_PATTERN),
        )
        return F.when(
            text.rlike(_NEGATION_PATTERN), F.array_join(clauses, " ")
        ).otherwise(text)

    # A single-element array binds the normalized text to a lambda variable, so it is evaluated only once.
    normalized = F.array(
        F.replace(F.lower(text_column), F.lit("licence"), F.lit("license"))
    )
    return F.split(F.transform(normalized, drop_negated_clauses)[0], _WORD_BREAK)


def _unigrams_and_bigrams(words: Column) -> Column:
    """Return the unigrams and bigrams of ``words`` as a single array."""
    next_words = F.slice(words, 2, F.size(words))
    return F.concat(
        words,
        F.zip_with(
            words, next_words, lambda word, next_word: F.concat_ws(" ", word, next_word)
        ),
    )


def _build_vocabulary(train_df: DataFrame, max_features: int) -> list[str]:
    tokens = F.split("gram", " ")
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    is_informative = (
        F.size(F.array_except(tokens, stop_words)) > 0
    ) & ~F.array_contains(tokens, "")
    ngrams_df = train_df.select(F.explode("grams").alias("gram")).filter(is_informative)
    top_ngrams_df = (
        ngrams_df.groupBy("gram")
        .count()
        .filter("count > 2")
        .orderBy(F.desc("count"), "gram")
        .limit(max_features)
    )
    return [row.gram for row in top_ngrams_df.collect()]


def _fit_logistic_regression(
    train_df: DataFrame, vocabulary: Sequence[str]
) -> tuple[list[dict], list[float]]:
    """Fit a multinomial logistic regression and return the per-n-gram weights and the intercepts."""
    if not vocabulary or train_df.filter("label > 0").isEmpty():
        return [], [0.0]
    features_df = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    ).transform(train_df)
    model = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, tol=1e-3
    ).fit(features_df)
    coefficients = model.coefficientMatrix.toArray().T.round(4).tolist()
    intercepts = model.interceptVector.toArray().clip(-_MAX_INTERCEPT, _MAX_INTERCEPT)
    return [
        {"gram": ngram, "weights": weights}
        for ngram, weights in zip(vocabulary, coefficients)
    ], intercepts.tolist()


def _build_templates(
    families: Mapping[str, LicenseFamily], train_df: DataFrame, weights_df: DataFrame
) -> DataFrame:
    """Build each family's templates with their weighted n-grams.

    An n-gram's weight is ``(rate in the family / sum of rates over all classes) ** 2``, where its rate in a class is
    the fraction of that class's training examples that contain it.
    """
    rows = [
        {"label": label, "family": name, "text": text}
        for label, (name, family) in enumerate(families.items(), 1)
        for text in get_reference_phrases(family)
    ]
    templates_df = literal_table(
        train_df.sparkSession, rows, "label bigint, family string, text string"
    )
    ngrams_df = templates_df.withColumn(
        "gram",
        F.explode(
            F.array_distinct(_unigrams_and_bigrams(_tokenize_non_negated("text")))
        ),
    )
    with_class_size_df = train_df.withColumn(
        "size", F.count("*").over(Window.partitionBy("label"))
    )
    occurrences_df = with_class_size_df.withColumn("gram", F.explode("grams")).join(
        weights_df, "gram", "left_semi"
    )
    rates_df = occurrences_df.groupBy("label", "gram").agg(
        F.expr("count(*) / max(size) AS rate")
    )
    rate_share = F.col("rate") / F.sum("rate").over(Window.partitionBy("gram"))
    return materialize(
        ngrams_df.join(
            rates_df.withColumn("weight", F.round(rate_share**2, 6)).filter(
                "weight > 0"
            ),
            ["label", "gram"],
        )
        .groupBy("family", "text")
        .agg(F.sort_array(F.collect_set(F.struct("gram", "weight"))).alias("grams"))
        .groupBy("family")
        .agg(F.collect_list(F.struct("text", "grams")).alias("templates"))
    )


def _compute_logits(
    paragraphs_df: DataFrame, keys: Sequence[str], model: LicenseModel
) -> DataFrame:
    """Compute ``<keys>, grams, logits`` from the ``words`` column. Only the few in-vocabulary n-grams are shuffled."""
    ngrams_df = paragraphs_df.select(
        *keys, F.explode(_unigrams_and_bigrams(F.col("words"))).alias("gram")
    )
    in_vocabulary_df = ngrams_df.join(
        F.broadcast(model.weights.select("gram")), "gram", "left_semi"
    ).distinct()
    logits = [
        intercept + F.sum(F.col("weights")[index])
        for index, intercept in enumerate(model.intercepts)
    ]
    weighted_df = in_vocabulary_df.join(F.broadcast(model.weights), "gram")
    return weighted_df.groupBy(*keys).agg(
        F.collect_list("gram").alias("grams"), F.array(*logits).alias("logits")
    )


def _unnormalized_probabilities(
    n_families: int, temperature: Column, unknown_shift: Column
) -> Column:
    """Compute the calibrated, unnormalized probability of each family from the ``logits`` column."""
    logits = [
        F.col("logits")[index] - F.array_max("logits") for index in range(n_families)
    ]
    return F.array(
        *(
            F.exp(logit / temperature)
            for logit in (logits[0] + unknown_shift, *logits[1:])
        )
    )


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _calibrate(model: LicenseModel, examples: DataFrame) -> LicenseModel:
    """Grid-search for the temperature and ``unknown`` logit shift that minimize log loss on ``examples``."""
    grid = [
        {"temperature": temp, "unknown_shift": shift}
        for temp, shift in product(_TEMPERATURES, _UNKNOWN_SHIFTS)
    ]
    trials_df = _compute_logits(examples, ["draw", "label"], model).select(
        "label",
        "logits",
        F.inline(literal_rows(grid, "temperature double, unknown_shift double")),
    )
    trials_df = trials_df.withColumn(
        "odds",
        _unnormalized_probabilities(
            len(model.families), F.col("temperature"), F.col("unknown_shift")
        ),
    )
    log_loss = -F.log(
        F.get("odds", F.col("label").cast("int")) / _array_sum("odds") + 1e-12
    )
    losses_df = trials_df.groupBy("temperature", "unknown_shift").agg(
        F.round(F.avg(log_loss), 9).alias("surprise")
    )
    best_params = (
        losses_df.orderBy("surprise", "temperature", "unknown_shift")
        .drop("surprise")
        .first()
    )
    return replace(model, **best_params.asDict()) if best_params else model
