"""Turn raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains the ``documents`` and ``labels`` tables. Each stage reads the previous stage's output, and all
but the last preserve their input columns. Rows with null or empty text pass the filters, duplicate rows are
treated identically, and empty input produces empty output. See the operators' docstrings for details.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.mixing import resample_documents, mixing_rates
from cardpulse.llm.near_duplicates import remove_near_duplicates
from cardpulse.llm.packing import pack_pieces, training_sequences
from cardpulse.llm.personal_data import mask_personal_data
from cardpulse.llm.queries import LANGUAGE_WEIGHTS, corpus_lexicon, language_classifier
from cardpulse.llm.scratch import Scratch
from cardpulse.llm.tokenizing import token_pieces
from cardpulse.llm.toxicity import remove_toxic_documents
from cardpulse.session import build_session
from cardpulse.sources.tables import read_input_table, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon learned from the labels."""
    return remove_toxic_documents(docs, corpus_lexicon(docs, data_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate at a similarity threshold of 0.8 on five-word shingles, keeping the lowest id in each cluster."""
    return remove_near_duplicates(docs, shingle_words=5, similarity=0.8)


def hide_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Mask personal data (PII) with a placeholder for its type and recompute ``n_chars``."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the largest sample, without replacement, that matches the target language proportions."""
    rates_df = mixing_rates(
        docs, language_classifier(docs, data_dir), LANGUAGE_WEIGHTS, max_rate=1.0
    )
    return resample_documents(docs, rates_df)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 2,048-token sequence."""
    return pack_pieces(token_pieces(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stages on the documents, deleting each intermediate table once the next is written."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_input_table(spark, data_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, data_dir))
        scratch.discard(*previous_outputs)
        previous_outputs = [docs]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents and labels"
    )
    parser.add_argument("output", help="where to write the table of sequences")
    args = parser.parse_args()
    write_table(
        training_sequences(run(build_session("corpus pipeline"), args.data_dir)),
        args.output,
    )


if __name__ == "__main__":
    main()
