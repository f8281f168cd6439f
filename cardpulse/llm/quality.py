"""Quality rules whose cutoffs provably reject few good documents, with built-in functions alone.

Each rule has a nominal limit, and a stratum scales all limits by one factor. Every factor on a fixed grid is
a hypothesis that too many good documents are rejected. It is tested on labelled documents by an exact binomial
test, and the best of the factors that pass is chosen (Angelopoulos and others, "Learn then Test", 2021).
The error is divided among the strata (Bonferroni). Within one, the factors are tested from the most lenient
to the strictest until one fails, which needs no further correction.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.binomial import binomial_cdf, upper_confidence_bound
from cardpulse.llm.columns import WORD_PATTERN, let, sanitized_text, extract_words
from cardpulse.llm.scratch import written

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Level n stands for the factor 2 ** (n / _LEVELS_PER_DOUBLING).
_LEVELS_PER_DOUBLING = 8
_STRICTEST = -16
_MOST_LENIENT = 48


@dataclass(frozen=True)
class Rule:
    """Rejects a document if the SQL expression ``signal`` over its measures exceeds the scaled ``limit``."""

    name: str
    signal: str
    limit: float


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.1),
    Rule("long_words", "try_divide(word_chars, n_words)", 12.0),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.3),
    Rule("repeated_passages", "try_divide(n_repeat_words, n_words)", 0.2),
    Rule("shouting", "try_divide(n_shouted, n_words)", 0.2),
    Rule("stuttering", "try_divide(n_stuttered, n_words)", 0.1),
)


def measure_documents(documents: DataFrame, stratum: str) -> DataFrame:
    """Each row's ``doc_id``, ``stratum`` and the counts that rules are made of, from one pass over its text.

    ``n_words``, ``word_chars`` and ``n_symbols`` count words, their characters and any of ``#*$%&|<>``.
    ``n_lines`` counts lines with a word, and ``n_dup_lines`` those equal to an earlier one. ``n_repeat_words``
    lie in eight-word windows that occur more than once. ``n_shouted`` counts runs of capitals, and
    ``n_stuttered`` words equal to the one before. ``base_failed`` marks texts too short or too repetitive for
    any stratum. A null text has no words, and other columns are ignored.
    """

    def counts(text: Column, words: Column, lines: Column) -> Column:
        measures = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WINDOW, _repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_shouted": F.regexp_count(text, F.lit(r"\p{Lu}\p{Lu}++")),
            "n_stuttered": F.size(
                F.filter(words, lambda word, at: word == F.get(words, at - 1))
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in measures.items())
        )

    def measured(text: Column) -> Column:
        worded_lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        return let(
            extract_words(text),
            lambda words: let(worded_lines, lambda lines: counts(text, words, lines)),
        )

    rows = documents.select(
        "doc_id",
        F.col(stratum).alias("stratum"),
        F.inline(F.array(let(sanitized_text(), measured))),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return rows.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def risk_controlled_cutoffs(
    measures: DataFrame,
    holdout: DataFrame,
    max_false_rejection: float = 0.05,
    error: float = 0.05,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """One row for each stratum in which the ``holdout`` of ``doc_id`` and ``is_good`` certifies a cutoff.

    With a chance of at least 1 - ``error``, in all strata at once, the rules reject at most
    ``max_false_rejection`` of the good documents that pass the base check. Of the certified factors, the one
    that misjudges the fewest labelled documents is chosen, and on a tie the one nearest to 1, then the more
    lenient. Its row has the ``factor``, the counts behind it and the bound ``false_rejection_bound``.

    Null labels are ignored and repeated ones count once; a document labelled both ways counts as good.
    """
    if not (0 < max_false_rejection < 1 and 0 < error <= 0.5):
        raise ValueError(
            "The false rejection rate must lie between 0 and 1, and the error between 0 and 0.5"
        )
    labels = (
        holdout.groupBy("doc_id").agg(F.bool_or("is_good").alias("is_good")).dropna()
    )
    levels = measures.where("NOT base_failed").select(
        "doc_id", "stratum", _strictest_passing_level(_worst_rule(rules)).alias("level")
    )
    observed = levels.distinct().join(labels, "doc_id").groupBy("stratum", "level")
    observed = written(
        observed.agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good")).alias("bad"),
        ),
        "quality-levels",
    )
    strata = observed.groupBy("stratum").agg(
        F.collect_list(F.struct("level", "good", "bad")).alias("levels"),
        F.sum("good").alias("n_good"),
        F.sum("bad").alias("n_bad"),
    )
    stratum_error = F.lit(error / max(strata.count(), 1))

    def rejected(label: str) -> Column:
        above = F.filter("levels", lambda seen: seen.level > F.col("cutoff"))
        return F.aggregate(
            above[label], F.lit(0).cast("long"), lambda total, count: total + count
        )

    grid = strata.withColumn(
        "cutoff", F.explode(F.sequence(F.lit(_STRICTEST), F.lit(_MOST_LENIENT)))
    )
    grid = grid.withColumns(
        {"good_rejected": rejected("good"), "bad_rejected": rejected("bad")}
    ).drop("levels")
    wronged = F.col("good_rejected")
    n_good = F.col("n_good")
    cutoff = F.col("cutoff")
    # Stricter factors never have smaller p-values, so this keeps just those before the first failure.
    p_value = F.when(
        wronged < max_false_rejection * n_good,
        binomial_cdf(wronged, n_good, F.lit(max_false_rejection)),
    )
    preference = F.struct(wronged - F.col("bad_rejected"), F.abs(cutoff), -cutoff)
    certified = grid.where(p_value <= stratum_error).groupBy("stratum")
    chosen = certified.agg(
        F.min_by(F.struct(*grid.columns), preference).alias("best")
    ).select("best.*")
    return chosen.withColumns(
        {
            "factor": F.pow(2, cutoff / _LEVELS_PER_DOUBLING),
            "false_rejection_bound": upper_confidence_bound(
                wronged, n_good, stratum_error
            ),
        }
    )


def quality_verdicts(
    documents: DataFrame,
    holdout: DataFrame,
    stratum: str,
    max_false_rejection: float = 0.05,
    error: float = 0.05,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """:func:`measure_documents` with each row's verdict ``kept`` under :func:`risk_controlled_cutoffs`.

    ``failed_rule`` names the rule that a rejected row exceeds most. A stratum with too few labels to certify
    anything has a null ``factor`` and loses only what fails the base check. Null is a stratum like any other.
    Repeated rows and rows without an id are judged like the rest.
    """
    measures = written(measure_documents(documents, stratum), "quality-measures")
    cutoffs = written(
        risk_controlled_cutoffs(measures, holdout, max_false_rejection, error, rules),
        "quality-cutoffs",
    )
    joined = measures.join(
        cutoffs, measures["stratum"].eqNullSafe(cutoffs["stratum"]), "left"
    )
    failed_rule = let(
        _worst_rule(rules),
        lambda worst: F.when(
            _strictest_passing_level(worst) > F.col("cutoff"), worst.rule
        ),
    )
    return joined.select(
        measures["*"],
        (~F.col("base_failed") & failed_rule.isNull()).alias("kept"),
        failed_rule.alias("failed_rule"),
        "factor",
        "false_rejection_bound",
    )


def _worst_rule(rules: Sequence[Rule]) -> Column:
    """The greatest ``ratio`` of a signal to its limit, and that ``rule``."""
    ratios = [
        (F.zeroifnull(F.expr(rule.signal)) / float(rule.limit), F.lit(rule.name))
        for rule in rules
    ]
    return F.array_max(
        F.array(
            *(
                F.struct(ratio.alias("ratio"), name.alias("rule"))
                for ratio, name in ratios
            )
        )
    )


def _strictest_passing_level(worst: Column) -> Column:
    """The strictest cutoff that keeps a document, or one beyond the grid."""
    level = F.ceil(F.log2(worst["ratio"]) * _LEVELS_PER_DOUBLING)
    return F.least(F.greatest(level, F.lit(_STRICTEST)), F.lit(_MOST_LENIENT + 1))


def _repeated_words(words: Column) -> Column:
    def twins(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window.words.isin(
                F.get(ordered, at - 1).words, F.get(ordered, at + 1).words
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        fresh = F.transform(
            starts,
            lambda start, at: F.least(
                start - F.get(starts, at - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(fresh, F.lit(0), lambda total, count: total + count)

    def counted(windows: Column) -> Column:
        placed = F.transform(
            windows,
            lambda window, at: F.struct(window.alias("words"), at.alias("start")),
        )
        has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_repeats, let(let(F.sort_array(placed), twins), covered)
        ).otherwise(0)

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    windows = F.transform(
        starts,
        lambda at: F.array_join(
            F.array(*(words[at + n] for n in range(REPEAT_WINDOW))), " "
        ),
    )
    return let(windows, counted)
