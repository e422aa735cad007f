"""A weakly supervised text quality classifier that needs no manual labels.

A label model combines the votes of heuristic labelling functions into the probability that a document is good.
These soft labels train a logistic regression on hashed features, which then scores documents on its own. It
evaluates the form of a text, such as spam, lists and repetition, rather than its meaning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rimcast.llm.batches import (
    Words,
    chunk_slices,
    iter_chunks,
    hash_strings,
    splitmix64,
)
from rimcast.llm.columns import text_or_empty
from rimcast.llm.sampling import sample_distinct_texts
from rimcast.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabellingFunctions,
    fit_label_model,
    with_votes,
)
from rimcast.runtime import repartition_small_scan

MAX_TRAINING_DOCS = 10_000
FEATURE_BITS = 16

# Feature counts are normalized by word count. Padding each text with blank words limits the influence of a few words.
_PADDING_WORDS = 20
# The padding and intercept weights are stored after the hashed feature weights.
_PADDING, _INTERCEPT, _N_WEIGHTS = range(1 << FEATURE_BITS, (1 << FEATURE_BITS) + 3)
_SGD_STEPS = 50_000
_LEARNING_RATE = 1.0

_EXAMPLES_SCHEMA = pa.schema(
    {
        "order": pa.int64(),
        "good": pa.float64(),
        "indices": pa.list_(pa.int32()),
        "values": pa.list_(pa.float32()),
    }
)

# A word shape collapses each run of uppercase letters, other letters or digits to a placeholder and keeps the rest.
_WORD_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
    (r"\p{Lu}{2,}", "AA"),
    (r"\p{Lu}", "A"),
    (r"\p{N}+", "0"),
)


@dataclass(frozen=True)
class QualityScorer:
    """A linear model over hashed words, word shapes, shape bigrams and within-document trigram frequencies."""

    weights: np.ndarray

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``quality``, the probability that the text is good, and ``kept``, true if it is at least ``threshold``.

        Each row is scored independently on its full text, so other columns may be null and duplicates are
        preserved. A null text, or one without words, scores 0. Empty input produces an empty result.
        """
        scored = docs.withColumn("quality", self._quality())
        return scored.withColumn("kept", F.col("quality") >= threshold)

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter ``docs`` to the rows that ``score`` marks as kept, leaving the columns unchanged."""
        return docs.where(self._quality() >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(pa.table({"weights": [self.weights]})).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityScorer":
        return cls(np.array(spark.read.parquet(path).first().weights))

    def _quality(self) -> Column:
        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            self._probabilities(texts[row_slice])
                            for row_slice in chunk_slices(texts)
                        ),
                    ]
                )
            )

        return predict_quality(text_or_empty())

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        words = Words.of(texts)
        sums = np.bincount(
            words.rows, self.weights[_hash_features(words)].sum(axis=0), len(texts)
        )
        means = (sums + _PADDING_WORDS * self.weights[_PADDING]) / (
            words.counts + _PADDING_WORDS
        )
        return np.where(
            words.counts > 0, _sigmoid(means + self.weights[_INTERCEPT]), 0.0
        )


def fit_quality_scorer(
    docs: DataFrame,
    labellers: LabellingFunctions = LABELLING_FUNCTIONS,
    max_training_docs: int = MAX_TRAINING_DOCS,
    seed: int = 0,
) -> QualityScorer:
    """Estimate the labelling functions' accuracies on all of ``docs`` and train a scorer on the posterior labels.

    The scorer is trained on up to ``max_training_docs`` distinct, untruncated texts, sampled by seeded hash. Both
    steps deduplicate texts and skip those without words, so the model is unaffected by such rows, partitioning or
    row order. If no text has words, the scorer has all-zero weights and keeps every text that has words.
    """
    label_model = fit_label_model(docs, labellers)
    sample = sample_distinct_texts(docs, max_training_docs, seed)

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            soft_labels = label_model.posterior(np.array(batch["votes"].to_pylist()))
            indices, values = zip(*_vectorize(Words.of(batch["text"])))
            sort_keys = hash_strings(batch["text"]).view(np.int64)
            yield pa.record_batch(
                [sort_keys, soft_labels, list(indices), list(values)],
                schema=_EXAMPLES_SCHEMA,
            )

    def fit_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns_by_batch = (
            (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            for batch in batches
        )
        examples = sorted(
            (example for columns in columns_by_batch for example in zip(*columns)),
            key=itemgetter(0),
        )
        yield pa.record_batch(
            {"weights": [_fit_sgd([example[1:] for example in examples], seed)]}
        )

    examples = with_votes(repartition_small_scan(sample, "lot"), labellers).mapInArrow(
        build_examples, from_arrow_schema(_EXAMPLES_SCHEMA)
    )
    model_rows = (
        examples.repartition(1)
        .mapInArrow(fit_weights, "weights array<double>")
        .collect()
    )
    return QualityScorer(
        np.array(model_rows[0].weights) if model_rows else np.zeros(_N_WEIGHTS)
    )


def _hash_features(words: Words) -> np.ndarray:
    """Return the hashed feature indices of every word, with one row per feature type."""
    shapes = words.distinct
    for pattern, replacement in _WORD_SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    shape_hashes = hash_strings(shapes.dictionary, seed=1)[shapes.indices.to_numpy()][
        words.codes
    ]
    word_hashes = hash_strings(words.distinct)[words.codes]
    doc_trigram_keys = words.runs(word_hashes, 3) + words.rows.view(np.uint64)
    _, trigram_indices, trigram_counts = np.unique(
        doc_trigram_keys, return_inverse=True, return_counts=True
    )
    frequency_hashes = splitmix64(np.log2(2 * trigram_counts).astype(np.uint64))[
        trigram_indices
    ]
    return (
        np.stack(
            [word_hashes, shape_hashes, words.runs(shape_hashes, 2), frequency_hashes]
        )
        >> (64 - FEATURE_BITS)
    ).view(np.int64)


def _vectorize(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse feature vector, as ``(indices, values)``, for each text."""
    for doc_features in np.split(
        _hash_features(words), np.cumsum(words.counts)[:-1], axis=1
    ):
        indices, counts = np.unique(doc_features, return_counts=True)
        frequencies = np.append(counts, _PADDING_WORDS) / (
            doc_features.shape[1] + _PADDING_WORDS
        )
        yield np.append(indices, [_PADDING, _INTERCEPT]).astype(np.int32), np.append(
            frequencies, 1
        ).astype(np.float32)


def _fit_sgd(
    examples: Sequence[tuple[float, np.ndarray, np.ndarray]], seed: int
) -> np.ndarray:
    """Fit a logistic regression to soft labels and sparse feature vectors using stochastic gradient descent."""
    weights = np.zeros(_N_WEIGHTS)
    example_indices = (
        np.random.default_rng(seed).integers(len(examples), size=_SGD_STEPS)
        if examples
        else ()
    )
    for example_index, learning_rate in zip(
        example_indices, np.linspace(_LEARNING_RATE, 0, _SGD_STEPS)
    ):
        soft_label, indices, values = examples[example_index]
        active_weights = weights[indices]
        weights[indices] = (
            active_weights
            + learning_rate * (soft_label - _sigmoid(active_weights @ values)) * values
        )
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
