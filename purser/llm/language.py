"""Language identification by averaged subword embeddings and a linear softmax.

Each text is represented as a bag of hashed character n-grams (Joulin et al., "Bag of tricks for
efficient text classification", 2017). The model is fitted on a bounded sample, and its size depends
only on the number of languages. Inference is a single pass over the texts with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, create_map, lit, xxhash64

from purser.llm.columns import sanitize_text
from purser.llm.sharing import broadcast, limit_text_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_BUCKET_BITS = 17
_DIMENSIONS = 16
_MAX_SUBWORD_LENGTH = 4
_HASH_FACTOR = np.uint32(0x9E3779B1)
_SPACE = np.uint32(ord(" "))

# Long texts are processed in chunks of this many characters to bound memory usage.
_CHUNK_SIZE = 1 << 16

# Number of subwords per training example, sampled uniformly from the whole text.
_SUBWORDS_PER_EXAMPLE = 256
_CALIBRATION_EVERY = 5
_STEPS = 600
_EXAMPLES_PER_STEP = 16
_LEARNING_RATE = 0.5
_TEMPERATURES = np.geomspace(0.1, 10, 41)

# A text is out of distribution if its known-subword coverage is below this fraction of the baseline.
_COVERAGE_MARGIN = 0.5

_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    """Subword embeddings, output weights (one column per language) and rejection thresholds."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    is_known: np.ndarray
    temperature: float = 1.0
    min_score: float = 0.0
    min_familiarity: float = 0.0

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Return the most probable language, its calibrated probability and a rejection flag."""
        embedding_sum = np.zeros(_DIMENSIONS)
        subword_count = 0
        known_count = 0
        for subwords in _iter_subword_chunks(text):
            embedding_sum += np.ones(len(subwords), np.float32) @ self.embeddings.take(
                subwords, axis=0
            )
            subword_count += len(subwords)
            known_count += np.count_nonzero(self.is_known.take(subwords))
        if not subword_count or not self.languages:
            return UNDETERMINED, 0.0, not subword_count
        probs = _softmax(
            (embedding_sum / subword_count) @ self.output / self.temperature
        )
        score = float(probs.max())
        coverage = known_count / subword_count
        rejected = bool(score < self.min_score or coverage < self.min_familiarity)
        return self.languages[probs.argmax()], score, rejected


def fit_language_model(
    labelled_df: DataFrame, *, max_examples: int = 8_000, min_score: float = 0.5
) -> LanguageModel:
    """Fit a model on at most `max_examples` rows of `text` and `lang`, balanced across languages.

    Rows with no language or no letters are ignored, and examples are deduplicated. A fifth of the
    sample is held out to calibrate the probabilities and the baseline known-subword coverage. With
    no training data, the model predicts `und` for every text and rejects only those without letters.
    """
    limit_text_batches(labelled_df.sparkSession)
    examples = _sample_examples(labelled_df, max_examples)
    languages, labels = np.unique(
        examples["lang"].to_numpy().astype(object), return_inverse=True
    )
    bags = examples["subwords"].combine_chunks().flatten().to_numpy()
    bags = bags.reshape(-1, _SUBWORDS_PER_EXAMPLE)
    # Examples are sorted by language, so even the rarest keeps its first ones in the training set.
    rank_in_language = np.arange(len(labels)) - np.searchsorted(labels, labels)
    is_holdout = rank_in_language % _CALIBRATION_EVERY == _CALIBRATION_EVERY - 1

    is_known = np.bincount(bags[~is_holdout].ravel(), minlength=1 << _BUCKET_BITS) > 0
    embeddings, output_weights = _train_sgd(
        bags[~is_holdout], labels[~is_holdout], len(languages)
    )
    model = LanguageModel(
        tuple(languages), embeddings, output_weights, is_known, min_score=min_score
    )
    return (
        _calibrate_temperature(model, bags[is_holdout], labels[is_holdout])
        if is_holdout.any()
        else model
    )


def predict_language(
    spark: SparkSession, model: LanguageModel, text: Column | str = "text"
) -> Column:
    """Classify each full text and return a struct column of `lang_pred`, `score` and `rejected`.

    A text is rejected if its score is below the model's `min_score`, or if too few of its subwords
    were seen in training (for example, because it uses another script). Null texts and texts with
    no letters are labelled `und`, score 0 and are rejected. Ties go to the first language by name.
    Rows are scored independently.
    """
    limit_text_batches(spark)
    broadcast_model = broadcast(spark, model)

    @arrow_udf(_PREDICTION_SCHEMA)
    def language(texts: pa.Array) -> pa.Array:
        columns = zip(*(broadcast_model.value.predict(text.as_py()) for text in texts))
        return pa.StructArray.from_arrays(
            list(columns), ["lang_pred", "score", "rejected"]
        )

    return language(sanitize_text(text))


def drop_rejected(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out rows that the model rejects, preserving all columns."""
    return docs_df.filter(~predict_language(docs_df.sparkSession, model)["rejected"])


def _iter_subword_chunks(text: str) -> Iterator[np.ndarray]:
    return (
        _hash_subwords(text[start : start + _CHUNK_SIZE])
        for start in range(0, len(text), _CHUNK_SIZE)
    )


def _sample_subwords(text: str) -> np.ndarray | None:
    """Return a shuffled uniform sample of a text's subwords, or None if it has none."""
    rng = np.random.default_rng(len(text))
    reservoir = np.empty(0, np.intp)
    sort_keys = np.empty(0)
    for subwords in _iter_subword_chunks(text):
        reservoir = np.append(reservoir, subwords)
        sort_keys = np.append(sort_keys, rng.random(len(subwords)))
        selected = np.argsort(sort_keys)[:_SUBWORDS_PER_EXAMPLE]
        reservoir = reservoir[selected]
        sort_keys = sort_keys[selected]
    return np.resize(reservoir, _SUBWORDS_PER_EXAMPLE) if len(reservoir) else None


def _hash_subwords(text: str) -> np.ndarray:
    """Hash all character 2- to 4-grams into buckets, collapsing runs of non-letters to one space."""
    codepoints = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(codepoints.view("<U1"))
    keep_mask = is_letter | np.concatenate([[True], is_letter[:-1]])
    codepoints = np.where(is_letter, codepoints, _SPACE)[keep_mask]
    hashes = [codepoints * _HASH_FACTOR]
    for length in range(1, _MAX_SUBWORD_LENGTH):
        hashes.append((hashes[-1][:-1] + codepoints[length:]) * _HASH_FACTOR)
    return (np.concatenate(hashes[1:]) >> (32 - _BUCKET_BITS)).astype(np.intp)


def _sample_examples(labelled_df: DataFrame, max_examples: int) -> pa.Table:
    """Return `lang` and `subwords` examples, sampled and ordered by text hash within each language."""
    valid_df = labelled_df.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    counts = dict(valid_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")

    def extract_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [_sample_subwords(text.as_py()) for text in batch["text"]]
            subwords = pa.array(bags, pa.list_(pa.int32()))
            yield batch.drop_columns("text").append_column(
                "subwords", subwords
            ).drop_null()

    # Estimate each text's rank within its language when ordered by hash.
    count_map = create_map(*[lit(part) for entry in counts.items() for part in entry])
    group_size = count_map[col("lang")] if counts else lit(0)
    approx_rank = (xxhash64("text") / 2.0**64 + 0.5) * group_size
    sampled_df = valid_df.withColumn("place", approx_rank).filter(
        approx_rank * len(counts) <= max_examples
    )
    examples_df = sampled_df.mapInArrow(
        extract_subwords, "lang string, place double, subwords array<int>"
    )
    sample = (
        examples_df.distinct().orderBy("place", "lang").limit(max_examples).toArrow()
    )
    return sample.sort_by([("lang", "ascending"), ("place", "ascending")])


def _train_sgd(
    bags: np.ndarray, labels: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings and output weights by stochastic gradient descent on cross-entropy loss."""
    rng = np.random.default_rng(0)
    # Initialise embeddings to zero so that unseen subwords do not favour any language.
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
    output_weights = rng.normal(0, 0.5, (_DIMENSIONS, num_classes)).astype(np.float32)
    num_steps = max(_STEPS, 2 * len(labels) // _EXAMPLES_PER_STEP) if len(labels) else 0
    for lr in np.linspace(
        _LEARNING_RATE, 0, num_steps, endpoint=False, dtype=np.float32
    ):
        batch_indices = rng.integers(len(labels), size=_EXAMPLES_PER_STEP)
        # Vary the bag size so that the model also generalises to short texts.
        bag_size = _SUBWORDS_PER_EXAMPLE >> rng.integers(1, 5)
        subwords = bags[
            batch_indices[:, None], rng.integers(_SUBWORDS_PER_EXAMPLE, size=bag_size)
        ]
        hidden = embeddings[subwords].mean(axis=1)
        error = _softmax(hidden @ output_weights)
        error[np.arange(len(batch_indices)), labels[batch_indices]] -= 1
        np.subtract.at(
            embeddings,
            subwords,
            (lr / subwords.shape[1] * error @ output_weights.T)[:, None],
        )
        output_weights -= lr / len(batch_indices) * hidden.T @ error
    return embeddings, output_weights


def _calibrate_temperature(
    model: LanguageModel, bags: np.ndarray, labels: np.ndarray
) -> LanguageModel:
    """Return the model with its temperature and coverage threshold calibrated on held-out bags.

    The temperature minimises the loss across several bag sizes.
    """
    bag_sizes = [_SUBWORDS_PER_EXAMPLE >> shift for shift in range(0, 6, 2)]
    hidden = np.concatenate(
        [model.embeddings[bags[:, :size]].mean(axis=1) for size in bag_sizes]
    )
    logits = (hidden @ model.output).astype(float)
    targets = np.tile(labels, len(bag_sizes))[:, None]
    losses = [
        -np.log(
            np.take_along_axis(_softmax(logits / temperature), targets, 1) + 1e-12
        ).mean()
        for temperature in _TEMPERATURES
    ]
    baseline_coverage = np.quantile(model.is_known[bags].mean(axis=1), 0.01)
    return replace(
        model,
        temperature=float(_TEMPERATURES[np.argmin(losses)]),
        min_familiarity=float(_COVERAGE_MARGIN * baseline_coverage),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
