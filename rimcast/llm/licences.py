"""Detect licence notices with a trained paragraph classifier.

A multi-label logistic regression on hashed word unigrams and bigrams gives each paragraph one probability per
licence family. The ``unknown`` class covers licence wording from any other family. A prediction is confirmed
if the paragraph also matches one of the family's templates: most of a standard passage, or a grant phrase
containing the licence name. A name alone is not enough.

The fitted model is embedded as a literal in the query plan, so the scan is one projection of built-in functions:
every paragraph is classified within its document's partition, with no Python UDF and no shuffle.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast.llm.columns import nested_literal, let, matches, text_or_empty
from rimcast.operators.relational import with_column_evaluated_once

UNKNOWN, PROPRIETARY = "unknown", "proprietary"
FEATURE_BITS = 24
MIN_TEMPLATE_SHARE = 0.7

# Matches the self-reference that identifies a clause in the body of a licence.
CLAUSE_PATTERN = r"\bthis license\b"

# Context windows for finding clauses and licences near a notice, in paragraphs on either side.
_CLAUSE_REACH, _LICENCE_REACH = 24, 8

# A paragraph ends at a line without words, or at a line break after a sentence. Other line breaks are just wrapping.
_PARAGRAPH_BREAK = r"\n(?:[\s#*/;-]*\n|(?<=[.!?]\n|[.!?][ \r]\n))"


@dataclass(frozen=True)
class LicenceModel:
    """Fitted licence classifier. ``weights`` has a row per hashed n-gram in ``buckets`` and a column per family.

    For each family, ``passages`` lists the bigrams of its standard texts and ``grants`` holds the regex for its
    grant phrases. ``calibration_error`` is the expected calibration error on held-out wording.
    """

    families: list[str]
    buckets: list[int]
    weights: list[list[float]]
    intercepts: list[float]
    passages: list[list[list[str]]]
    grants: list[str]
    calibration_error: float

    def save(self, spark: SparkSession, path: str) -> None:
        spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(asdict(self)))
        ).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LicenceModel":
        return cls(**json.loads(spark.read.text(path).first().value))

    def probabilities(self, words: Column) -> Column:
        """Return the calibrated probability of each family, or null if no n-gram is in the model's vocabulary."""
        # Spark map lookups are linear scans, so build a hash table of short lists indexed by bucket modulo its size.
        hash_table = [{} for _ in range(len(self.buckets) + 1)]
        for bucket, bucket_weights in zip(self.buckets, self.weights):
            hash_table[bucket % len(hash_table)][bucket] = bucket_weights
        slot_keys = nested_literal(
            [list(slot) for slot in hash_table], "array<array<bigint>>"
        )
        slot_weights = nested_literal(
            [list(slot.values()) for slot in hash_table], "array<array<array<double>>>"
        )

        def add_weights(margins: Column, bucket: Column) -> Column:
            slot = bucket % len(hash_table)
            return F.zip_with(
                margins,
                slot_weights[slot][F.array_position(slot_keys[slot], bucket) - 1],
                lambda a, b: a + b,
            )

        def score_buckets(known_buckets: Column) -> Column:
            margins = F.when(
                F.size(known_buckets) > 0,
                F.aggregate(
                    F.array_distinct(known_buckets), F.lit(self.intercepts), add_weights
                ),
            )
            return F.transform(margins, lambda margin: 1 / (1 + F.exp(-margin)))

        known_buckets = F.filter(
            hash_ngrams(build_ngrams(words)),
            lambda bucket: F.array_contains(
                slot_keys[bucket % len(hash_table)], bucket
            ),
        )
        return let(known_buckets, score_buckets)

    def predictions(self, words: Column) -> Column:
        """Return the families with probability above 0.5, each with its template match results."""
        passages = nested_literal(self.passages, "array<array<array<string>>>")

        def compute_passage_share(family_index: Column, bigrams: Column) -> Column:
            shares = F.transform(
                passages[family_index],
                lambda passage: F.size(F.array_intersect(passage, bigrams))
                / F.size(passage),
            )
            return F.coalesce(F.array_max(shares), F.lit(0.0))

        def build_prediction(probability: Column, family_index: Column) -> Column:
            fields = (
                F.lit(self.families)[family_index].alias("family"),
                probability.alias("probability"),
                let(
                    build_bigrams(words),
                    lambda bigrams: compute_passage_share(family_index, bigrams),
                ).alias("passage_share"),
                F.regexp_like(
                    F.array_join(words, " "), F.lit(self.grants)[family_index]
                ).alias("is_granted"),
            )
            return F.when(probability > 0.5, F.struct(*fields))

        return F.array_compact(F.transform(self.probabilities(words), build_prediction))


def scan_licences(
    docs_df: DataFrame,
    model: LicenceModel,
    min_template_share: float = MIN_TEMPLATE_SHARE,
) -> DataFrame:
    """Add the ``notices`` detected in each text, and ``licences``: the sorted families of the confirmed notices.

    Each notice has a zero-based ``paragraph`` index, a ``family`` whose ``probability`` is strictly above 0.5,
    a ``template_share``, and a ``confirmed`` flag for whether that share is at least ``min_template_share``.
    Two context rules apply: grant phrases inside a licence body only reference other licences, and a reservation
    of rights near a licence is not ``proprietary``. ``licences`` includes ``unknown`` only if it is the sole family.

    Each row is scanned in full and independently, so other columns may be null and duplicate rows are preserved.
    Null or empty text has no notices, and an empty DataFrame gives an empty result.
    """

    def classify_paragraph(words: Column) -> Column:
        is_clause = F.array_contains(words, "license") & F.array_join(words, " ").rlike(
            CLAUSE_PATTERN
        )
        return F.struct(
            F.coalesce(model.predictions(words), F.array()).alias("found"),
            is_clause.alias("is_clause"),
        )

    def is_licence(prediction: Column) -> Column:
        return (prediction["family"] != PROPRIETARY) & (
            prediction["is_granted"]
            | (prediction["passage_share"] >= min_template_share)
        )

    def build_paragraph_notices(paragraphs: Column, index: Column) -> Column:
        def get_preceding(window_size: int) -> Column:
            return F.slice(
                paragraphs,
                F.greatest(index + 1 - window_size, F.lit(1)),
                F.least(index, F.lit(window_size)),
            )

        clause_windows = get_preceding(_CLAUSE_REACH), F.slice(
            paragraphs, index + 2, _CLAUSE_REACH
        )
        in_licence_body = F.array_contains(
            clause_windows[0]["is_clause"], True
        ) & F.array_contains(clause_windows[1]["is_clause"], True)
        nearby_paragraphs = F.concat(
            get_preceding(_LICENCE_REACH),
            F.slice(paragraphs, index + 1, _LICENCE_REACH + 1),
        )
        has_nearby_licence = F.exists(F.flatten(nearby_paragraphs["found"]), is_licence)

        def build_notice(prediction: Column) -> Column:
            template_share = F.when(
                prediction["is_granted"] & ~in_licence_body, 1.0
            ).otherwise(prediction["passage_share"])
            fields = {
                "paragraph": index,
                "family": prediction["family"],
                "probability": prediction["probability"],
                "template_share": template_share,
                "confirmed": (template_share >= min_template_share)
                & ~((prediction["family"] == PROPRIETARY) & has_nearby_licence),
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        return F.transform(paragraphs[index]["found"], build_notice)

    def build_document_notices(paragraphs: Column) -> Column:
        return F.flatten(
            F.transform(
                paragraphs, lambda _, index: build_paragraph_notices(paragraphs, index)
            )
        )

    paragraphs = F.transform(
        F.split(text_or_empty(), _PARAGRAPH_BREAK),
        lambda text: let(tokenize_words(text), classify_paragraph),
    )
    confirmed_families = F.array_distinct(
        F.filter("notices", lambda notice: notice["confirmed"])["family"]
    )
    licences = F.when(
        F.size(confirmed_families) > 1, F.array_remove(confirmed_families, UNKNOWN)
    ).otherwise(confirmed_families)
    return with_column_evaluated_once(
        docs_df, "notices", let(paragraphs, build_document_notices)
    ).withColumn("licences", F.sort_array(licences))


def tokenize_words(text: Column) -> Column:
    """Tokenize into lowercase ASCII words, colons and copyright signs. Drop versions, which don't identify a family."""
    normalized = F.replace(
        F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")),
        F.lit("cc0"),
        F.lit("cc zero"),
    )
    return matches(
        F.regexp_replace(normalized, r"v(?:ersion|\.)?\s*(?=[0-9])", " "), "[a-z]+|[:©]"
    )


def build_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(
        next_words, lambda next_word, i: F.concat_ws(" ", words[i], next_word)
    )


def build_ngrams(words: Column) -> Column:
    return F.concat(words, build_bigrams(words))


def hash_ngrams(ngrams: Column) -> Column:
    return F.transform(ngrams, lambda ngram: F.crc32(ngram) % (1 << FEATURE_BITS))
