"""Score toxicity with a weighted lexicon, and learn its entries and weights from labelled documents."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.arrays import Batches, to_numpy, split_batches
from cardpulse.llm.columns import labelled_sample, sanitized_text
from cardpulse.llm.lexicon import STEM_WILDCARD, Lexicon, Matcher, normalize_words
from cardpulse.llm.near_duplicates import near_duplicate_classes
from cardpulse.llm.scratch import Scratch
from cardpulse.session import get_parallelism

THRESHOLD = 0.7

# Common abusive English terms, followed by words that are abusive only in some contexts.
_ABUSIVE_TERMS = (
    "asshole*, bastard*, bitch*, cretin*, dimwit*, dumbass*, fuck*, go to hell, idiot*, imbecile*, jackass*, "
    "kill yourself, loser, losers, moron*, nobody likes you, piece of shit, scum, scumbag*, shut up, stupid"
)
_MILD_INSULTS = "clown, disgusting, dumb, filth, fool, freak, garbage, jerk, pathetic, shit, trash, ugly, vermin, worthless"
# Benign phrases that contain those terms.
_BENIGN_PHRASES = (
    "april fool*, circus clown*, clown fish, dumb luck, freak accident*, garbage collect*, idiot proof, jerk chicken, "
    "keep it simple stupid, knee jerk, pond scum, soap scum, take out the trash, trash bag*, trash bin*, trash can*"
)
STARTER_LEXICON = Lexicon(
    dict.fromkeys(_ABUSIVE_TERMS.split(", "), 8.0)
    | dict.fromkeys(_MILD_INSULTS.split(", "), 5.0),
    tuple(_BENIGN_PHRASES.split(", ")),
)

_STEM_LENGTHS = range(4, 9)
_MAX_ENTRY_LENGTH = 40
# Thresholds for candidate terms: the toxicity odds ratio, and the log-likelihood ratio against the base rate.
_MIN_ODDS_RATIO, _MIN_SURPRISE = 4, 7
_BATCH_BYTES = 4 << 20
_MAX_ITERATIONS = 200


def score_toxicity(
    documents: DataFrame, lexicon: Lexicon = STARTER_LEXICON
) -> DataFrame:
    """Add or replace the ``toxicity`` column with a score between 0 and 1, based only on the full ``text``.

    All rows are preserved, including duplicates. Null or empty text gets the same score as any other text with
    no matches.
    """
    return documents.withColumn("toxicity", _toxicity(lexicon))


def remove_toxic_documents(
    documents: DataFrame,
    lexicon: Lexicon = STARTER_LEXICON,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows, unchanged, whose :func:`score_toxicity` score is below ``threshold``."""
    return documents.where(_toxicity(lexicon) < threshold)


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = STARTER_LEXICON,
    max_examples: int = 20_000,
    penalty: float = 0.4,
) -> Lexicon:
    """Extend and reweight ``seed_lexicon`` using ``labels``, which has ``doc_id`` and ``is_toxic`` columns.

    At most ``max_examples`` labelled documents are used. All words and stems significantly associated with toxic
    texts become candidates, and a class-balanced logistic regression fits non-negative weights for all entries. An L1
    ``penalty`` on deviations from the seed weights excludes words that merely co-occur with toxic terms.

    Null labels and labels without a matching document are ignored. Exact and near duplicates with the same label
    count as one example in total. Returns ``seed_lexicon`` if either class has no examples.
    """
    spark = documents.sparkSession
    sample = labelled_sample(documents, labels, "is_toxic", max_examples)
    with Scratch(spark, "lexicon") as scratch:
        normalized_df = sample.select(
            "is_toxic", F.arrow_udf(_normalize_texts, "string")("text").alias("text")
        )
        deduplicated_df = normalized_df.distinct().repartition(
            get_parallelism(spark), "text"
        )
        texts = scratch.keep(
            deduplicated_df.withColumn("doc_id", F.xxhash64("is_toxic", "text"))
        )
        if texts.select("is_toxic").distinct().count() < 2:
            return seed_lexicon
        examples = _with_duplicate_groups(texts, scratch)
        entries = list(
            dict.fromkeys(
                [*seed_lexicon.weights, *_find_candidate_terms(examples, scratch)]
            )
        )
        feature_table = _match_examples(examples, entries, seed_lexicon.exceptions)
    prior = np.array(
        [
            *(seed_lexicon.weights.get(entry, 0.0) for entry in entries),
            seed_lexicon.bias,
        ]
    )
    *weights, bias = _fit(feature_table, prior, penalty).tolist()
    return Lexicon(
        {entry: weight for entry, weight in zip(entries, weights) if weight > 0},
        seed_lexicon.exceptions,
        bias,
    )


def _toxicity(lexicon: Lexicon) -> Column:
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon.weights, lexicon.exceptions)
        weights = list(lexicon.weights.values())
        for texts in batches:
            densities = (
                matcher.densities(normalize_words(text.as_py())) for text in texts
            )
            weighted_sums = [
                sum(weights[entry] * density for entry, density in row.items())
                for row in densities
            ]
            yield pa.array(_sigmoid(lexicon.bias + np.array(weighted_sums, float)))

    return F.arrow_udf(score, "double")(sanitized_text())


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pa.array(
        (" ".join(normalize_words(text.as_py())) for text in texts), pa.string()
    )


def _with_duplicate_groups(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Add each text's near-duplicate ``group``, and ``copies``, the number of group members with the same label."""
    components = near_duplicate_classes(texts).select(
        "doc_id", F.col("component_id").alias("group")
    )
    # Safe to broadcast: each table has at most one small row per example, and the example count is capped.
    members = texts.drop("text").join(F.broadcast(components), "doc_id")
    group_sizes = members.groupBy("group", "is_toxic").agg(F.count("*").alias("copies"))
    groups = scratch.keep(
        members.join(F.broadcast(group_sizes), ["group", "is_toxic"]).drop("is_toxic")
    )
    return texts.join(F.broadcast(groups), "doc_id")


def _stems(word: Column) -> list[Column]:
    return [
        F.when(F.length(word) >= n, F.concat(word.substr(1, n), F.lit(STEM_WILDCARD)))
        for n in _STEM_LENGTHS
    ]


def _find_candidate_terms(examples: DataFrame, scratch: Scratch) -> list[str]:
    """Return the words and stems that are significantly overrepresented in toxic texts, using a G-test.

    Each distinct word counts once per group and label, so a stem with many suffixes can be significant even in a
    few texts.
    """

    def expand_word(word: Column) -> Column:
        return F.array(
            F.when(F.length(word).between(1, _MAX_ENTRY_LENGTH), word), *_stems(word)
        )

    words = examples.select(
        "group",
        "is_toxic",
        F.explode(F.array_distinct(F.split("text", " "))).alias("word"),
    )
    word_counts = scratch.keep(
        words.distinct()
        .groupBy("word")
        .agg(F.count_if("is_toxic").alias("toxic"), F.count("*").alias("uses"))
    )
    base_rate = word_counts.agg(F.sum("toxic") / F.sum("uses")).first()[0]
    entries = word_counts.withColumn(
        "entry", F.explode(expand_word(F.col("word")))
    ).dropna()
    entry_counts = entries.groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses")
    )
    toxic, total = F.col("toxic"), F.col("uses")
    clean = total - toxic
    log_likelihood_ratio = toxic * F.ln(toxic / total / base_rate) + F.zeroifnull(
        clean * F.ln(clean / total / (1 - base_rate))
    )
    has_high_odds_ratio = toxic * (1 - base_rate) > _MIN_ODDS_RATIO * base_rate * clean
    is_candidate = (
        has_high_odds_ratio & (toxic >= 2) & (log_likelihood_ratio >= _MIN_SURPRISE)
    )
    candidates = scratch.keep(entry_counts.where(is_candidate))
    # Drop a stem if a longer entry covers all its toxic occurrences: "worthless" should not make "worth" toxic.
    candidate_stems = candidates.withColumn(
        "stem", F.explode(F.array(*_stems(F.col("entry"))))
    )
    redundant_stems = candidate_stems.where("stem != entry").select(
        F.col("stem").alias("entry"), "toxic"
    )
    selected_df = candidates.join(redundant_stems, ["entry", "toxic"], "left_anti")
    return [
        row.entry
        for row in selected_df.orderBy(
            log_likelihood_ratio.desc(), F.desc("entry")
        ).collect()
    ]


def _match_examples(
    examples: DataFrame, entries: Sequence[str], exceptions: Sequence[str]
) -> pa.Table:
    """Return labels, ``copies`` and sparse features (one per matched entry), grouping identical rows with a ``count``."""

    def extract_features(batches: Batches) -> Batches:
        matcher = Matcher(entries, exceptions)
        for batch in split_batches(batches, _BATCH_BYTES):
            # Model the bias as an extra constant feature.
            rows = [
                matcher.densities(text.split()) | {len(entries): 1.0}
                for text in batch["text"].to_pylist()
            ]
            sparse = {
                "features": [list(row) for row in rows],
                "values": [list(row.values()) for row in rows],
            }
            yield pa.record_batch(
                {"is_toxic": batch["is_toxic"], "copies": batch["copies"], **sparse}
            )

    features_df = examples.mapInArrow(
        extract_features,
        "is_toxic boolean, copies long, features array<long>, values array<double>",
    )
    grouped_df = features_df.groupBy(*features_df.columns).count()
    return grouped_df.orderBy(*features_df.columns).toArrow().combine_chunks()


def _fit(examples: pa.Table, prior: np.ndarray, penalty: float) -> np.ndarray:
    """Minimize log loss plus ``penalty`` times the L1 distance from ``prior`` by coordinate descent. The bias is last."""
    labels = to_numpy(examples["is_toxic"]).astype(int)
    dedup_weights = to_numpy(examples["count"]) / to_numpy(examples["copies"])
    sample_weights = (
        dedup_weights
        * (dedup_weights.sum() / 2 / np.bincount(labels, dedup_weights))[labels]
    )
    feature_lists = examples["features"].chunk(0)
    order = np.argsort(features := to_numpy(feature_lists.flatten()), kind="stable")
    rows = to_numpy(feature_lists.value_parent_indices())[order]
    values = to_numpy(examples["values"].chunk(0).flatten())[order]
    offsets = np.searchsorted(features[order], np.arange(len(prior) + 1))
    weights = prior.copy()
    margins = np.bincount(rows, values * prior[features[order]])
    lower_bounds = np.append(np.zeros(len(prior) - 1), -np.inf)
    for _ in range(_MAX_ITERATIONS):
        previous_weights = weights.copy()
        for feature, (start, end) in enumerate(pairwise(offsets)):
            feature_rows = rows[start:end]
            feature_values = values[start:end]
            predicted = _sigmoid(margins[feature_rows])
            gradient = np.dot(
                sample_weights[feature_rows] * feature_values,
                predicted - labels[feature_rows],
            )
            hessian = (
                np.dot(
                    sample_weights[feature_rows] * feature_values**2,
                    predicted * (1 - predicted),
                )
                + 1e-3
            )
            deviation = weights[feature] - gradient / hessian - prior[feature]
            target_weight = max(
                prior[feature]
                + np.sign(deviation) * max(abs(deviation) - penalty / hessian, 0),
                lower_bounds[feature],
            )
            # Clip the Newton step, which can overshoot when predictions are close to 0 or 1.
            step = min(max(target_weight - weights[feature], -1), 1)
            weights[feature] += step
            margins[feature_rows] += step * feature_values
        if np.abs(weights - previous_weights).max() < 1e-3:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
