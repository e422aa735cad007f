"""Train and calibrate the licence classifier on a bounded set of labelled paragraphs.

Every example is derived from a *source text*: a standard passage, a sentence template, or a user-supplied
paragraph. Calibration folds are grouped by source text, so the model is evaluated on unseen wording.
"""

import random
import string
import zlib
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast.llm import licence_texts
from rimcast.llm.columns import create_literal_df, let
from rimcast.llm.licences import (
    CLAUSE_PATTERN,
    UNKNOWN,
    LicenceModel,
    build_ngrams,
    hash_ngrams,
    tokenize_words,
)

MAX_EXTRA_EXAMPLES = 50_000
FOLDS = 4

# Every family fills each template equally often. Multi-licence templates pair each name with a few random ones.
_NAMES = max(map(len, licence_texts.LICENCE_NAMES.values()))
_PARTNERS = 6
_EXAMPLES_PER_TEXT = 24
_EXAMPLES_PER_PASSAGE = 72
_EXCERPT_WORDS = 12
_RANDOM_WORDS = 150
_EPOCHS = 3
_LEARNING_RATE = 0.5
_DROPPED_SHARE = 0.05

# Fraction of each gradient update applied to every family, so that they all learn grant and negation words.
_SHARED_LEARNING_RATE = 0.1

_CALIBRATION_BINS = 10


class TrainingExample(NamedTuple):
    text: str
    families: list[str]
    fold: int


def fit_licence_model(
    spark: SparkSession,
    extra_examples: DataFrame | None = None,
    extra_templates: Mapping[str, Sequence[str]] | None = None,
    max_extra_examples: int = MAX_EXTRA_EXAMPLES,
) -> LicenceModel:
    """Train and calibrate the classifier on built-in and user-supplied texts, with no cap on the n-gram vocabulary.

    ``extra_templates`` maps known or new families to additional standard passages. ``extra_examples`` holds
    paragraphs (``family``, ``text``), of which at most ``max_extra_examples`` are sampled by hash. A text may have
    several rows, the family ``none`` marks a negative example, and rows with nulls are ignored. Words are
    tokenized as runs of ASCII letters, so notices must be in Latin script.
    """
    passage_maps = (licence_texts.PASSAGES, extra_templates or {})
    passages = [
        (family, text)
        for passage_map in passage_maps
        for family, texts in passage_map.items()
        for text in texts
    ]
    records = [example._asdict() for example in generate_builtin_examples(passages)]
    training_df = create_literal_df(
        spark, records, "text: string, families: array<string>, fold: bigint"
    )
    if extra_examples is not None:
        extra_df = (
            extra_examples.dropna(subset=["family", "text"])
            .groupBy("text")
            .agg(F.collect_set("family"))
        )
        sampled_df = extra_df.orderBy(F.xxhash64("text"), "text").limit(
            max_extra_examples
        )
        training_df = training_df.union(
            sampled_df.withColumn("fold", F.crc32("text") % FOLDS)
        )
    rows = training_df.select(
        let(tokenize_words(F.col("text")), _informative_buckets), "families", "fold"
    ).toLocalIterator()
    features, labels, folds = zip(
        *(
            (np.array(buckets, int), row_labels, fold)
            for buckets, row_labels, fold in rows
        )
    )

    families = [
        UNKNOWN,
        *sorted(
            {family for row_labels in labels for family in row_labels}
            - {UNKNOWN, "none"}
        ),
    ]
    buckets = np.unique(np.concatenate(features))
    targets = np.array([np.isin(families, row_labels) for row_labels in labels])
    # The weight matrix has one row per bucket, plus a final row for the intercepts.
    feature_indices = [
        np.append(np.searchsorted(buckets, row_buckets), len(buckets))
        for row_buckets in features
    ]
    weights, calibration_error = _fit_calibrated(
        feature_indices, targets, np.array(folds)
    )
    is_nonzero = weights[:-1].any(axis=1)

    names = [
        (family, name)
        for family, aliases in licence_texts.LICENCE_NAMES.items()
        for name in aliases
    ]
    passage_words, name_words = (
        _tokenize_by_family(spark, texts, families) for texts in (passages, names)
    )
    return LicenceModel(
        families,
        buckets[is_nonzero].tolist(),
        weights[:-1][is_nonzero].tolist(),
        weights[-1].tolist(),
        [
            [
                sorted(set(map(" ".join, pairwise(words))))
                for words in family_passages
                if len(words) > 1
            ]
            for family_passages in passage_words
        ],
        _build_grant_patterns(name_words),
        calibration_error,
    )


def generate_builtin_examples(
    passages: Sequence[tuple[str, str]],
) -> list[TrainingExample]:
    """Generate examples from every source text, appending a same-fold sentence to about half to mimic paragraphs."""
    rng, examples = random.Random(0), []
    sentences = [
        TrainingExample(text, labels, zlib.crc32(source.encode()) % FOLDS)
        for source, text, labels in _generate_sentences(passages)
    ]
    for fold in range(FOLDS):
        fold_sentences = [sentence for sentence in sentences if sentence.fold == fold]
        negatives = [
            sentence
            for sentence in fold_sentences
            if sentence.text in licence_texts.HARD_NEGATIVES
        ]
        positives = [
            sentence
            for sentence in fold_sentences
            if sentence.families and UNKNOWN not in sentence.families
        ]
        for text, families, _ in fold_sentences:
            may_add_licence = (
                families and UNKNOWN not in families and rng.random() < 0.2
            )
            extra_text, extra_families, _ = rng.choice(
                positives if may_add_licence else negatives
            )
            should_append = rng.random() < 0.5
            examples.append(
                TrainingExample(
                    *(
                        (f"{text} {extra_text}", families + extra_families)
                        if should_append
                        else (text, families)
                    ),
                    fold,
                )
            )
    return examples


def _generate_sentences(
    passages: Sequence[tuple[str, str]],
) -> Iterator[tuple[str, str, list[str]]]:
    """Yield (source text, generated sentence, granted families) tuples."""
    rng = random.Random(0)
    fragments = (
        licence_texts.SUBJECTS,
        licence_texts.NEGATIONS,
        licence_texts.ARTICLES,
        licence_texts.ENDINGS,
    )
    known_names = [
        (family, names[i % len(names)])
        for family, names in licence_texts.LICENCE_NAMES.items()
        for i in range(_NAMES)
    ]
    random_words = [
        "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(_RANDOM_WORDS)
    ]

    def render_name(name: str) -> str:
        return name.replace("%s", rng.choice(random_words))

    for family, name in [
        *known_names,
        *((UNKNOWN, name) for name in 3 * licence_texts.OTHER_NAME_TEMPLATES),
    ]:
        yield from (
            (template, template % render_name(name), [family])
            for template in licence_texts.GRANT_TEMPLATES
        )
        yield from (
            (template, template % render_name(name), [])
            for template in licence_texts.MENTION_TEMPLATES
        )
        for verb, is_negated in product(licence_texts.VERBS, (False, False, True)):
            subject, negation, article, ending = map(rng.choice, fragments)
            sentence = f"{subject} {negation * is_negated} {verb} under {article} {render_name(name)}{ending}"
            yield f"{verb} under", sentence, [] if is_negated else [family]
    for (family, name), template, _ in product(
        known_names, licence_texts.MULTI_LICENCE_TEMPLATES, range(_PARTNERS)
    ):
        second_family, second_name = rng.choice(known_names)
        yield template, template % (name, second_name), [family, second_family]
    fixed_examples = [([], text) for text in licence_texts.HARD_NEGATIVES] + [
        ([UNKNOWN], text) for text in licence_texts.CLAUSES
    ]
    yield from (
        (text, text, families)
        for families, text in fixed_examples
        for _ in range(_EXAMPLES_PER_TEXT)
    )
    for family, text in passages:
        # Never truncate a passage that names its licence, as the remaining wording may be shared with other licences.
        words = text.split()
        has_name = any(
            name in text for name in licence_texts.LICENCE_NAMES.get(family, ())
        )
        for i in range(_EXAMPLES_PER_PASSAGE):
            length = (
                len(words) if has_name or i % 2 else min(_EXCERPT_WORDS, len(words))
            )
            start = rng.choice([0, rng.randint(0, len(words) - length)])
            yield text, " ".join(words[start : start + length]), [family]


def _informative_buckets(words: Column) -> Column:
    def is_informative(ngram: Column) -> Column:
        return ~F.forall(
            F.split(ngram, " "), lambda word: word.isin(*licence_texts.FILLER_WORDS)
        )

    return F.array_distinct(hash_ngrams(F.filter(build_ngrams(words), is_informative)))


def _fit_calibrated(
    feature_indices: list[np.ndarray], targets: np.ndarray, folds: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit on all examples and calibrate on out-of-fold margins. Return the weights and expected calibration error."""
    margins = np.zeros(targets.shape)
    for fold in range(FOLDS):
        fold_weights = _fit_sgd(feature_indices, targets, np.flatnonzero(folds != fold))
        margins[folds == fold] = [
            fold_weights[feature_indices[i]].sum(axis=0)
            for i in np.flatnonzero(folds == fold)
        ]
    weights = _fit_sgd(feature_indices, targets, np.arange(len(feature_indices)))
    for classes in (slice(0, 1), slice(1, None)):
        slope, intercept = _fit_platt_scaling(
            margins[:, classes].ravel(), targets[:, classes].ravel()
        )
        margins[:, classes] = slope * margins[:, classes] + intercept
        weights[:, classes] *= slope
        weights[-1, classes] += intercept
    top_class_indices = np.arange(len(margins)), margins.argmax(axis=1)
    confidences = _sigmoid(margins[top_class_indices])
    bin_errors = np.bincount(
        (confidences * _CALIBRATION_BINS).astype(int),
        confidences - targets[top_class_indices],
    )
    return weights.round(2), float(np.abs(bin_errors).sum() / len(confidences))


def _fit_sgd(
    feature_indices: list[np.ndarray], targets: np.ndarray, train_indices: np.ndarray
) -> np.ndarray:
    """Fit one logistic regression per family using stochastic gradient descent with n-gram dropout."""
    rng = np.random.default_rng(0)
    weights = np.zeros((feature_indices[0][-1] + 1, targets.shape[1]))
    sample_order = rng.permutation(np.tile(train_indices, _EPOCHS))
    for i, learning_rate in zip(
        sample_order, np.linspace(_LEARNING_RATE, 0, len(sample_order))
    ):
        keep_mask = rng.random(len(feature_indices[i])) >= _DROPPED_SHARE
        keep_mask[-1] = True
        active_weights = weights[active_indices := feature_indices[i][keep_mask]]
        errors = targets[i] - _sigmoid(active_weights.sum(axis=0))
        weights[active_indices] = active_weights + learning_rate * (
            errors + _SHARED_LEARNING_RATE * errors.sum()
        )
    return weights


def _fit_platt_scaling(margins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the slope and intercept that minimize log loss on the margins, using Newton's method."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = _sigmoid(inputs @ coefficients)
        coefficients += np.linalg.solve(
            inputs.T * (probs * (1 - probs)) @ inputs + np.eye(2),
            inputs.T @ (targets - probs),
        )
    return coefficients


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _tokenize_by_family(
    spark: SparkSession, texts: Sequence[tuple[str, str]], families: list[str]
) -> list[list]:
    records = [{"family": family, "text": text} for family, text in texts]
    tokenized_df = create_literal_df(
        spark, records, "family: string, text: string"
    ).select("family", tokenize_words(F.col("text")))
    rows = tokenized_df.collect()
    return [
        [words for row_family, words in rows if row_family == family]
        for family in families
    ]


def _build_grant_patterns(names_by_family: list[list[list[str]]]) -> list[str]:
    """Build one regex per family, ``unknown`` first, that matches its grant phrases in space-joined words."""

    def any_of(phrases: Sequence[str]) -> str:
        return f"(?:{'|'.join(phrases) or '(?!)'})"

    linking_word = any_of(
        sorted(
            {
                *licence_texts.LINKING_WORDS,
                *(
                    word
                    for aliases in names_by_family
                    for name in aliases
                    for word in name
                ),
            }
        )
    )
    not_negated = "".join(
        rf"(?<!\b{any_of(licence_texts.NEGATION_CUES)} {'[a-z]{1,20} ' * gap})"
        for gap in range(3)
    )
    grant_prefix = rf"\b(?={any_of(licence_texts.GRANT_PREFIXES)} ){not_negated}{any_of(licence_texts.GRANT_PREFIXES)} "
    credit_prefix = (
        rf"(?:: |(?<![a-z]){any_of(licence_texts.CREDIT_KEYWORDS)} (?:[a-z©]+ ){{0,8}})"
    )

    def build_pattern(name_pattern: str) -> str:
        return "|".join(
            [
                rf"{grant_prefix}(?:{linking_word} ){{0,20}}{name_pattern}\b",
                rf"{credit_prefix}{name_pattern}(?: {linking_word}){{0,6}}$",
                rf"\b(?={name_pattern} ){not_negated}{name_pattern} (?:style )?licensed\b",
                rf"^{name_pattern} {any_of(licence_texts.MONTHS)}\b",
            ]
        )

    unknown_pattern = rf"{grant_prefix}(?:[a-z]+ ){{1,10}}(?:license|agreement)\b|\blicense (?:identifier )?: [a-z]|{CLAUSE_PATTERN}"
    return [
        unknown_pattern,
        *(
            build_pattern(any_of(list(map(" ".join, aliases))))
            for aliases in names_by_family[1:]
        ),
    ]
