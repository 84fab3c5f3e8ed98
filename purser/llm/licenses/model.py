"""Sparse logistic regression that predicts a paragraph's licence family from its word n-grams."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    collect_set,
    exp,
    greatest,
    lit,
    log,
    percentile,
    pmod,
    transform,
    xxhash64,
)

from purser.llm.columns import bind_once, create_model_table, sanitize_text
from purser.llm.licenses.paragraphs import explode_ngrams
from purser.llm.licenses.templates import TEMPLATES, UNKNOWN
from purser.sources.scratch import checkpoint

# Together with the templates, this bounds the size of the broadcast model.
MAX_NGRAMS = 20_000

_CALIBRATION_FOLDS = 5
_TEMPERATURES = [0.5, 0.7, 1.0, 1.4, 2.0, 2.8, 4.0]
_BASE_THRESHOLD = 0.5


@dataclass(frozen=True)
class LicenseModel:
    """Fitted classifier parameters and templates for licence scanning.

    `weights` maps each `gram` to its per-family `weights`, omitting n-grams with all-zero weights.
    `templates` holds each `template` with its `family` and `shingles` (word bigrams and trigrams).
    Predictions with a probability at or below `threshold` are treated as `unknown`.
    """

    families: list[str]
    intercepts: list[float]
    weights: DataFrame
    templates: DataFrame
    temperature: float
    threshold: float


def fit_license_model(
    labelled_df: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    *,
    max_examples: int = 20_000,
    false_alarm_rate: float = 0.02,
) -> LicenseModel:
    """Fit a model on at most `max_examples` distinct rows of `text` and `family`, sampled by hash.

    Paragraphs that state no known licence should be labelled `unknown`. Rows with no family or no
    words are ignored. A fifth of the sample is held out to fit the temperature and to choose a
    threshold that limits the false positive rate on `unknown` paragraphs to `false_alarm_rate`.
    """
    spark = labelled_df.sparkSession
    deduped_df = (
        labelled_df.select(sanitize_text().alias("text"), "family").dropna().distinct()
    )
    ordered_df = deduped_df.withColumn("digest", xxhash64("text", "family")).orderBy(
        "digest"
    )
    examples_df = checkpoint(
        explode_ngrams(ordered_df.limit(max_examples), col("text"), "digest", "family")
        .groupBy("digest", "family")
        .agg(collect_set(col("gram").cast("string")).alias("grams"))
    )
    is_holdout = pmod("digest", lit(_CALIBRATION_FOLDS)) == 0
    families = sorted(
        examples_df.filter(~is_holdout).agg(collect_set("family")).first()[0]
    )
    if UNKNOWN not in families or len(families) < 2:
        raise ValueError(
            f"the labelled paragraphs must include {UNKNOWN!r} and another family"
        )

    vectorizer = CountVectorizer(
        inputCol="grams",
        outputCol="features",
        binary=True,
        minDF=2,
        vocabSize=MAX_NGRAMS,
    ).fit(examples_df.filter(~is_holdout))
    label = array_position(lit(families), col("family")) - 1
    features_df = (
        vectorizer.transform(examples_df)
        .withColumn("label", label)
        .filter("label >= 0")
    )
    classifier = LogisticRegression(
        family="multinomial",
        regParam=2e-4,
        elasticNetParam=0.3,
        standardization=False,
        maxIter=40,
    ).fit(features_df.filter(~is_holdout))

    holdout_df = classifier.transform(features_df.filter(is_holdout))
    holdout_df = checkpoint(
        holdout_df.select("label", vector_to_array("rawPrediction").alias("logits"))
    )
    temperature = _fit_temperature(holdout_df)
    coefficients = classifier.coefficientMatrix.toArray().T
    weights = [
        (int(g), w.round(5).tolist())
        for g, w in zip(vectorizer.vocabulary, coefficients)
    ]
    return LicenseModel(
        families,
        classifier.interceptVector.toArray().round(5).tolist(),
        create_model_table(
            spark, [w for w in weights if any(w[1])], "gram long, weights array<double>"
        ),
        _build_template_table(spark, templates),
        temperature,
        _calibrate_threshold(
            holdout_df, families.index(UNKNOWN), temperature, false_alarm_rate
        ),
    )


def probability(logit: Column, logits: Column, temperature: float) -> Column:
    """Return the temperature-scaled softmax probability of `logit` among `logits`."""

    def compute_denominator(target_logit: Column) -> Column:
        exp_terms = transform(logits, lambda x: exp((x - target_logit) / temperature))
        return aggregate(exp_terms, lit(0.0), lambda acc, x: acc + x)

    return 1 / bind_once(logit, compute_denominator)


def _fit_temperature(holdout_df: DataFrame) -> float:
    logits = col("logits")
    target_logit = logits[col("label").cast("int")]
    agg_exprs = [
        F.sum(log(probability(target_logit, logits, value) + 1e-12))
        for value in _TEMPERATURES
    ]
    log_likelihoods = holdout_df.agg(*agg_exprs).first()
    return (
        1.0
        if log_likelihoods[0] is None
        else max(zip(log_likelihoods, _TEMPERATURES))[1]
    )


def _calibrate_threshold(
    holdout_df: DataFrame,
    unknown_label: int,
    temperature: float,
    false_alarm_rate: float,
) -> float:
    max_known_logit = array_max(
        F.filter("logits", lambda _, index: index != unknown_label)
    )
    max_known_prob = probability(max_known_logit, col("logits"), temperature)
    threshold = greatest(
        percentile(max_known_prob, 1 - false_alarm_rate), lit(_BASE_THRESHOLD)
    )
    return holdout_df.filter(col("label") == unknown_label).agg(threshold).first()[0]


def _build_template_table(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    rows = [(family, text) for family, texts in templates.items() for text in texts]
    templates_df = create_model_table(spark, rows, "family string, template string")
    ngrams_df = explode_ngrams(
        templates_df, col("template"), "family", "template"
    ).filter(col("size") > 1)
    shingles = collect_set("gram").alias("shingles")
    return checkpoint(ngrams_df.groupBy("family", "template").agg(shingles))
