"""Classify each paragraph and confirm the prediction against the family's templates.

Paragraph n-grams are filtered map-side with a broadcast join against the model. Only matching
n-grams are aggregated into one row per paragraph, so no text is shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from purser.llm.columns import sanitize_text
from purser.llm.licenses.model import LicenseModel, probability
from purser.llm.licenses.paragraphs import paragraphs_of, explode_ngrams
from purser.llm.licenses.templates import UNKNOWN

_DOCUMENT_KEY = ("doc_id", "digest")
_PARAGRAPH_KEY = (*_DOCUMENT_KEY, "paragraph")


def scan_licenses(
    docs_df: DataFrame, model: LicenseModel, *, min_overlap: float = 0.6
) -> DataFrame:
    """Return each document's `doc_id`, `findings`, confirmed `families` and primary `license`.

    A finding is a `paragraph` (zero-based index) with its predicted `family` and calibrated
    `probability`. It is `confirmed` if the paragraph contains at least `min_overlap` of the word
    bigrams and trigrams in one of that family's templates. Each finding also includes the best
    matching `template` and its `overlap`.

    `license` is the family of the most probable confirmed finding, with ties going to the earliest
    paragraph. It is `unknown` if no finding is confirmed, and null if there are no findings (for
    example, for null or empty text). Each input row produces one output row, even with a null or
    duplicate id. Other columns are ignored, and empty input produces no rows.
    """
    texts_df = docs_df.select("doc_id", sanitize_text().alias("text"))
    texts_df = texts_df.withColumn("digest", xxhash64("text"))
    is_confirmed = col("overlap") >= min_overlap
    finding = struct(
        "paragraph",
        "family",
        "probability",
        "template",
        "overlap",
        is_confirmed.alias("confirmed"),
    )
    sort_key = when(is_confirmed, struct("probability", -col("paragraph")))
    findings_df = (
        _match_templates(_classify_paragraphs(texts_df, model), model)
        .groupBy(struct(*_DOCUMENT_KEY).alias("key"))
        .agg(
            coalesce(max_by("family", sort_key), lit(UNKNOWN)).alias("license"),
            sort_array(collect_set(when(is_confirmed, col("family")))).alias(
                "families"
            ),
            sort_array(collect_list(finding)).alias("findings"),
        )
    )
    joined_df = texts_df.select(struct(*_DOCUMENT_KEY).alias("key")).join(
        findings_df, "key", "left"
    )
    array_cols = [
        coalesce(name, array()).alias(name) for name in ("families", "findings")
    ]
    return joined_df.select("key.doc_id", "license", *array_cols)


def _classify_paragraphs(texts_df: DataFrame, model: LicenseModel) -> DataFrame:
    """Return paragraphs assigned a known `family`, with their `probability` and matched `grams`."""
    paragraphs = posexplode(paragraphs_of(col("text"))).alias("paragraph", "body")
    vocabulary_df = model.weights.select("gram").union(
        model.templates.select(explode("shingles"))
    )
    matched_df = (
        explode_ngrams(
            texts_df.select(*_DOCUMENT_KEY, paragraphs), col("body"), *_PARAGRAPH_KEY
        )
        .join(broadcast(vocabulary_df), "gram", "left_semi")
        .groupBy(*_PARAGRAPH_KEY)
        .agg(collect_set("gram").alias("grams"))
    )
    # The rows are still partitioned by paragraph, so summing the weights needs no shuffle.
    logit_exprs = [
        F.sum(col("weights")[index]) + bias
        for index, bias in enumerate(model.intercepts)
    ]
    scored_df = (
        matched_df.withColumn("gram", explode("grams"))
        .join(broadcast(model.weights), "gram")
        .groupBy(*_PARAGRAPH_KEY, "grams")
        .agg(array(*logit_exprs).alias("logits"))
    )
    max_logit = array_max("logits")
    family = element_at(
        lit(model.families), array_position("logits", max_logit).cast("int")
    )
    max_prob = probability(max_logit, col("logits"), model.temperature).alias(
        "probability"
    )
    classified_df = scored_df.select(
        *_PARAGRAPH_KEY, "grams", family.alias("family"), max_prob
    )
    return classified_df.filter(
        (col("family") != UNKNOWN) & (col("probability") > model.threshold)
    )


def _match_templates(classified_df: DataFrame, model: LicenseModel) -> DataFrame:
    """Add each paragraph's best matching `template` in its family and the `overlap` fraction."""
    overlap = size(array_intersect("shingles", "grams")) / size("shingles")
    return (
        classified_df.join(broadcast(model.templates), "family", "left")
        .groupBy(*_PARAGRAPH_KEY, "family", "probability")
        .agg(
            F.max(struct(zeroifnull(overlap).alias("overlap"), "template")).alias(
                "best"
            )
        )
        .select(*_PARAGRAPH_KEY, "family", "probability", "best.*")
    )
