"""Heuristic quality rules, run as a cascade that short-circuits at the first rule a document fails.

The rules are profiled on a sample to measure their cost and which documents they reject, then ordered by
rejections per unit cost and chained in a single CASE expression. The order affects the run time and which rule is
reported, but never whether a document is kept. Only built-in Spark functions are used, and no text is shuffled.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.llm.columns import split_words, text_or_empty, unique_column_name
from rimcast.llm.measures import Measures, build_measures
from rimcast.operators.relational import with_column_evaluated_once

log = logging.getLogger(__name__)

SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Rule:
    """A quality rule. It must handle any text, unless ``guard`` names an earlier rule that rejects unsupported input."""

    name: str
    fails: Callable[[Measures], Column]
    guard: str | None = None


@dataclass(frozen=True)
class CascadeStep:
    """A rule in the cascade, with its cost per document and its rejection rate on the sampled rows that reach it."""

    rule: Rule
    nanoseconds: float
    rejected_share: float


TOO_FEW_WORDS = Rule("too_few_words", lambda m: m["n_words"] < 10)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]
)

RULES = (
    TOO_FEW_WORDS,
    REPEATED_PHRASES,
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("symbols", lambda m: 4 * m["n_symbols"] > m["n_words"]),
    Rule(
        "word_length",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"]),
    ),
    Rule("capitals", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    Rule("digits", lambda m: 2 * m["n_digits"] > m["word_chars"]),
    Rule(
        "broken_encoding",
        lambda m: 10 * F.regexp_count(m["text"], F.lit("\ufffd")) > m["n_words"],
    ),
    Rule("placeholder_text", lambda m: m["text"].rlike("(?i)lorem ipsum dolor")),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    output_measures: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``kept`` and ``failed_rule``, the first rule in the cascade that rejects the document (null if none).

    The measures in ``output_measures`` are also added as columns for every row, and the rules reuse them.
    All other measures are computed only when a rule that needs them is reached.

    Each row is evaluated independently on its full text, so other columns may be null and duplicates are preserved.
    A null or empty text has no words, so the default rules reject it. A rule that evaluates to null passes the row.
    Empty input produces an empty result.
    """
    cascade = F.when(F.lit(False), F.lit(None).cast("string"))
    measured, measures, words_col = _with_measures(docs, output_measures)
    for step in plan_cascade(docs, rules, output_measures, sample_rows):
        log.info(
            "Rule %s costs %.0f ns and rejects %.3f",
            step.rule.name,
            step.nanoseconds,
            step.rejected_share,
        )
        cascade = cascade.when(step.rule.fails(measures), step.rule.name)
    return (
        with_column_evaluated_once(measured, "failed_rule", cascade)
        .withColumn("kept", F.isnull("failed_rule"))
        .drop(words_col)
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    output_measures: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Order the rules by profiling them on approximately ``sample_rows`` documents.

    Greedily pick the rule with the most rejections per unit cost among the documents that passed the
    earlier rules, so redundant rejections do not count. Ties go to the cheaper rule.
    A rule is never ordered before its guard or evaluated on documents that its guard rejects.
    """
    if not rules:
        return []
    outcomes = _profile_rules(
        docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0),
        rules,
        output_measures,
    )
    num_sampled = max(sum(outcome.rows for outcome in outcomes), 1)
    costs = {
        i: max(sum(outcome.spent[i] for outcome in outcomes) / num_sampled, 1.0)
        for i in range(len(rules))
    }
    steps = []
    while costs:
        num_remaining = max(sum(outcome.rows for outcome in outcomes), 1)
        rejection_rates = {
            i: sum(outcome.rows for outcome in outcomes if outcome.failed[i])
            / num_remaining
            for i in costs
        }
        pending_names = {rules[i].name for i in costs}
        eligible_indices = (i for i in costs if rules[i].guard not in pending_names)
        best_index = max(
            eligible_indices, key=lambda i: (rejection_rates[i] / costs[i], -costs[i])
        )
        steps.append(
            CascadeStep(
                rules[best_index], costs.pop(best_index), rejection_rates[best_index]
            )
        )
        outcomes = [outcome for outcome in outcomes if not outcome.failed[best_index]]
    return steps


def _profile_rules(
    sample: DataFrame, rules: Sequence[Rule], output_measures: Sequence[str]
) -> list:
    """Return the row count (``rows``) and nanoseconds ``spent`` per rule for each combination of ``failed`` rules."""
    measured, measures, _ = _with_measures(sample.select("text"), output_measures)

    def nano_time() -> Column:
        return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    # Array elements are evaluated in order, so the executor's clock is read before and after every rule.
    trace_exprs = [nano_time()]
    passed = {None: F.lit(True)}
    for rule in rules:
        if rule.guard not in passed:
            raise ValueError(
                f"The guard of {rule.name} has to be a rule that is listed before it"
            )
        fails = F.when(
            passed[rule.guard], F.coalesce(rule.fails(measures), F.lit(False))
        )
        trace_exprs, passed[rule.name] = [
            *trace_exprs,
            fails.cast("long"),
            nano_time(),
        ], ~fails
    trace = F.col("trace")
    result_indices = range(1, len(trace_exprs), 2)
    traced = with_column_evaluated_once(measured, "trace", F.array(*trace_exprs))
    elapsed_ns = F.array(*(F.sum(trace[i + 1] - trace[i - 1]) for i in result_indices))
    outcomes = traced.groupBy(
        F.array(*(trace[i] for i in result_indices)).alias("failed")
    )
    return outcomes.agg(F.count("*").alias("rows"), elapsed_ns.alias("spent")).collect()


def _with_measures(
    docs: DataFrame, output_measures: Sequence[str]
) -> tuple[DataFrame, Measures, str]:
    """Return ``docs`` with words and output measures added, all measure expressions, and the words column name."""
    words_col = unique_column_name(docs, "words")
    measures = build_measures(text_or_empty(), F.col(words_col))
    tokenized = docs.withColumn(words_col, split_words(text_or_empty()))
    measured = tokenized.withColumns({name: measures[name] for name in output_measures})
    return (
        measured,
        measures | {name: F.col(name) for name in output_measures},
        words_col,
    )
