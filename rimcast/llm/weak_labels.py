"""Estimate the accuracy of heuristic labelling functions from their votes, without ground truth labels.

Each labelling function has an unknown accuracy when it votes, and errs independently of the others (Dawid and
Skene, 1979; Ratner et al., 2016). Expectation-maximisation only needs the count of each vote combination,
so the whole corpus is aggregated into one small table.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.llm.columns import WORD_PATTERN, let, matches, split_words, text_or_empty
from rimcast.llm.measures import Measures, build_measures

LabellingFunctions = Mapping[str, Callable[[Measures], Column]]

GOOD, ABSTAIN, BAD = 1, 0, -1

# Limits the vote combinations collected to the driver to 3 ** 12.
MAX_LABELLING_FUNCTIONS = 12

# Prior accuracy of each labelling function, and the weight of that prior as a pseudo-count.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.7, 4
_MAX_ITERATIONS, _TOLERANCE = 1000, 1e-9

_SENTENCE_PATTERN = r"""^\s*\p{Lu}[\p{L}\p{N} ,;:'’"()-]{15,400}[.!?]$"""

# Anchor on the whitespace after a word so that the search skips letters. Java lookbehind counts UTF-16 code
# units, so the letter or digit is matched from its first unit and may span a surrogate pair.
_MALFORMED_WORD_END = r"""\s(?<=[^a-z\s]\s)(?<![\p{L}\p{N}]{1,2}["')]?[.,;:!?]?\s)"""

# The most common function words in English, German, French and Spanish.
_FUNCTION_WORDS = (
    "the of and to a in is that it for "
    "der die und den von zu das mit sich ist "
    "de la le et les en des un du une "
    "que el y los las se del por con una"
).split()


def vote_by_range(
    value: Column,
    good_range: tuple[float, float],
    acceptable_range: tuple[float, float],
) -> Column:
    """Vote ``GOOD`` inside ``good_range`` and ``BAD`` outside ``acceptable_range``. Abstain otherwise or on null."""
    return let(
        value,
        lambda x: F.when(x.between(*good_range), GOOD)
        .when(~x.between(*acceptable_range), BAD)
        .otherwise(ABSTAIN),
    )


def vote_bad_if(has_defect: Column) -> Column:
    """Vote ``BAD`` if the defect is present. Abstain otherwise, since the text may still have other defects."""
    return F.when(has_defect, BAD).otherwise(ABSTAIN)


def _safe_ratio(numerator: Column, denominator: Column, min_denominator: int) -> Column:
    """Return the ratio, or null if the denominator is too small for it to be reliable."""
    return let(denominator, lambda n: F.when(n >= min_denominator, numerator / n))


def _function_word_share(m: Measures) -> Column:
    return _safe_ratio(
        F.size(F.filter(m["words"], lambda word: word.isin(_FUNCTION_WORDS))),
        m["n_words"],
        30,
    )


def _malformed_word_share(m: Measures) -> Column:
    """Return the fraction of words that do not end in a letter or digit plus optional closing punctuation."""
    return _safe_ratio(
        F.regexp_count(F.concat(m["text"], F.lit(" ")), F.lit(_MALFORMED_WORD_END)),
        m["n_words"],
        5,
    )


def _sentence_share(m: Measures) -> Column:
    """Return the fraction of the text in well-formed sentences, counting duplicate sentences once."""
    sentences = F.filter(
        F.array_distinct(matches(m["text"], r"[^.!?\n]+[.!?]?")),
        lambda s: s.rlike(_SENTENCE_PATTERN),
    )
    return _safe_ratio(F.length(F.concat_ws("", sentences)), F.length(m["text"]), 200)


def _vocabulary_growth(m: Measures) -> Column:
    """Return the distinct word count, normalized for text length using Heaps' law."""
    return _safe_ratio(m["n_distinct_words"], F.pow(m["n_words"], 0.7), 8)


def _type_token_ratio(m: Measures) -> Column:
    """Return the type-token ratio over consecutive 200-word segments."""
    starts = F.sequence(F.lit(1), F.size(m["words"]) + 1, F.lit(200))
    n_distinct = F.aggregate(
        starts,
        F.lit(0),
        lambda acc, start: acc
        + F.size(F.array_distinct(F.slice(m["words"], start, 200))),
    )
    return _safe_ratio(n_distinct, m["n_words"], 20)


LABELLING_FUNCTIONS: LabellingFunctions = {
    "function_words": lambda m: vote_by_range(
        _function_word_share(m), (0.1, 0.6), (0.03, 0.8)
    ),
    "sentences": lambda m: vote_by_range(_sentence_share(m), (0.6, 1), (0.2, 1)),
    "vocabulary": lambda m: vote_bad_if(_vocabulary_growth(m) < 1.3),
    "monotony": lambda m: vote_bad_if(_type_token_ratio(m) < 0.35),
    "repeated_lines": lambda m: vote_bad_if(
        _safe_ratio(m["n_dup_lines"], m["n_lines"], 4) > 0.4
    ),
    "symbols": lambda m: vote_bad_if(
        _safe_ratio(m["n_symbols"], m["n_words"], 5) > 0.2
    ),
    "capitals": lambda m: vote_bad_if(
        _safe_ratio(m["n_capitals"], m["word_chars"], 30) > 0.4
    ),
    "odd_words": lambda m: vote_bad_if(_malformed_word_share(m) > 0.3),
}


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents and each labelling function's accuracy when it does not abstain."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def estimate(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model to ``votes`` (one column per labelling function), weighting its rows by ``counts``."""
        model = cls(0.5, np.full(votes.shape[1], _PRIOR_ACCURACY))
        p_good = np.zeros(len(votes))
        for _ in range(_MAX_ITERATIONS):
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.allclose(p_good, prev_p_good, rtol=0, atol=_TOLERANCE):
                break
            expected_correct = (counts * p_good) @ (votes == GOOD) + (
                counts * (1 - p_good)
            ) @ (votes == BAD)
            accuracies = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
                counts @ (votes != ABSTAIN) + _PRIOR_VOTES
            )
            # Clip accuracies at 0.5: a labelling function may get zero weight, but its votes are never inverted.
            model = cls(
                float((counts @ p_good + 1) / (counts.sum() + 2)),
                np.maximum(accuracies, 0.5),
            )
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each row of votes."""
        log_likelihood_ratio = votes @ np.log(self.accuracies / (1 - self.accuracies))
        return 1 / (1 + (1 / self.good_share - 1) * np.exp(-log_likelihood_ratio))


def with_votes(
    docs: DataFrame, labelling_functions: LabellingFunctions = LABELLING_FUNCTIONS
) -> DataFrame:
    """Return each row's ``text`` and ``votes``, one per labelling function. Null votes become ``ABSTAIN``."""
    if not 0 < len(labelling_functions) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"Give from 1 to {MAX_LABELLING_FUNCTIONS} labellers")
    measures = build_measures(F.col("text"), F.col("words"))
    votes = F.array(
        *(
            F.coalesce(fn(measures), F.lit(ABSTAIN))
            for fn in labelling_functions.values()
        )
    )
    tokenized = docs.select(text_or_empty().alias("text")).withColumn(
        "words", split_words(F.col("text"))
    )
    return tokenized.select("text", votes.alias("votes"))


def fit_label_model(
    docs: DataFrame, labelling_functions: LabellingFunctions = LABELLING_FUNCTIONS
) -> LabelModel:
    """Fit the label model on all distinct texts that contain words. If there are none, it keeps its priors.

    Texts are deduplicated so that one heavily repeated text cannot dominate the accuracy estimates.
    """
    doc_votes = with_votes(
        docs.filter(F.col("text").rlike(WORD_PATTERN)), labelling_functions
    ).select("votes", F.xxhash64("text"))
    vote_counts = (
        doc_votes.distinct().groupBy("votes").count().orderBy("votes").toArrow()
    )
    votes = np.array(vote_counts["votes"].to_pylist(), np.int8).reshape(
        -1, len(labelling_functions)
    )
    return LabelModel.estimate(votes, vote_counts["count"].to_numpy())
