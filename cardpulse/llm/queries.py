"""Queries that run the corpus operators on a directory of ``documents``, ``labels`` and ``embeddings`` tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm import toxicity
from cardpulse.llm.domains import DomainClassifier, fit_domain_classifier
from cardpulse.llm.lexicon import Lexicon
from cardpulse.llm.lm_scoring import cross_entropy_difference
from cardpulse.llm.mixing import mixing_rates
from cardpulse.llm.near_duplicates import near_duplicate_classes
from cardpulse.llm.packing import pack_pieces
from cardpulse.llm.personal_data import RECOGNIZERS, find_personal_data
from cardpulse.llm.quality import quality_verdicts
from cardpulse.llm.repeated_passages import remove_repeated_passages
from cardpulse.llm.secret_scan import PLAINTEXT_PATTERNS, find_secrets
from cardpulse.llm.spans import format_spans, sort_spans
from cardpulse.llm.tokenizing import token_pieces
from cardpulse.llm.top_k import quantize, top_inner_products
from cardpulse.sources.tables import read_input_table

LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on four-word shingles."""
    return near_duplicate_classes(
        read_input_table(spark, data_dir, "documents"), shingle_words=4
    )


def quality_cross_entropy_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cross-entropy under a model of the good documents minus that under a full-corpus model."""
    good_labels_df = read_input_table(spark, data_dir, "labels").where("quality = 1")
    return cross_entropy_difference(
        read_input_table(spark, data_dir, "documents"), good_labels_df
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = token_pieces(read_input_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and filter decision, using per-language cutoffs calibrated on quality labels."""
    holdout_df = read_input_table(spark, data_dir, "labels").select(
        "doc_id", (F.col("quality") == 1).alias("is_good")
    )
    return quality_verdicts(
        read_input_table(spark, data_dir, "documents"), holdout_df, "lang"
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("failed_rule", "factor", "false_rejection_bound"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained without the held-out third of the labels."""
    documents = read_input_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        documents, corpus_lexicon(documents, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's personal data spans, sorted by kind and then by start."""
    spans_df = find_personal_data(read_input_table(spark, data_dir, "documents"))
    kinds = [recognizer.kind for recognizer in RECOGNIZERS]
    always_reported = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.always
    ]
    return _span_report(
        spans_df,
        always_reported,
        lambda span: [F.array_position(F.lit(kinds), span.kind), span.start],
    )


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets, sorted by start and then by kind, with validated formats after plaintext kinds."""
    spans_df = find_secrets(read_input_table(spark, data_dir, "documents"))
    plaintext_kinds = list(PLAINTEXT_PATTERNS)
    return _span_report(
        spans_df,
        plaintext_kinds,
        lambda span: [
            span.start,
            ~span.kind.isin(plaintext_kinds),
            F.array_position(F.lit(plaintext_kinds), span.kind),
        ],
    )


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give each language its target share of the corpus's tokens."""
    documents = read_input_table(spark, data_dir, "documents")
    rates_df = mixing_rates(
        documents, language_classifier(documents, data_dir), LANGUAGE_WEIGHTS
    )
    posteriors = [
        F.zeroifnull(F.col("posteriors")[language]).alias(f"posterior_{language}")
        for language in LANGUAGE_WEIGHTS
    ]
    return rates_df.select("doc_id", "n_tokens", "rate", "copies", *posteriors)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding, by inner product after quantization."""
    vectors_df = read_input_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_inner_products(vectors_df.where(F.col("vec_id") % 50 == 0), vectors_df)


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents and return word counts and a hash of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_input_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def corpus_lexicon(documents: DataFrame, data_dir: str) -> Lexicon:
    """Learn a toxicity lexicon from the labels that are not held out."""
    labels_df = read_input_table(documents.sparkSession, data_dir, "labels").where(
        ~_is_held_out()
    )
    return toxicity.learn_lexicon(
        documents, labels_df.select("doc_id", (F.col("toxic") == 1).alias("is_toxic"))
    )


def language_classifier(documents: DataFrame, data_dir: str) -> DomainClassifier:
    """Fit a classifier on the declared language of the documents that appear in the labels table."""
    labels_df = read_input_table(documents.sparkSession, data_dir, "labels")
    languages_df = documents.select("doc_id", F.col("lang").alias("domain"))
    return fit_domain_classifier(
        documents, languages_df.join(labels_df, "doc_id", "left_semi")
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _span_report(
    spans_df: DataFrame,
    base_kinds: Sequence[str],
    sort_key: Callable[[Column], list[Column]],
) -> DataFrame:
    """Return counts and a hash of the spans in ``base_kinds``, plus all spans formatted as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return spans_df.select(
        "doc_id", sort_spans(F.col("spans"), sort_key).alias("spans")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
