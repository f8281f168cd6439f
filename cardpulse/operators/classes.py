"""Class counts, class weights and stratified train/test splitting for binary labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.features import LABEL
from cardpulse.functions.summaries import SumSummary, row_summaries
from cardpulse.functions.values import explode_structs, record
from cardpulse.operators.running import ScanFrame, Scan, with_running_aggregates
from cardpulse.operators.skew import get_max_slices, slice_by
from cardpulse.operators.validation import is_labelled

SEED = 42
TEST_FRACTION = 0.2


def class_summary(frame: DataFrame) -> DataFrame:
    """Return the row count, proportion and training weights of each class present in the data.

    ``boosting_weight`` scales the positives to the total weight of the negatives; ``balanced_weight``
    gives each class a total weight of half the row count.
    """
    counts_df = frame.agg(
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
        F.count_if(F.col(LABEL) == 1).alias("positives"),
    )
    negatives = F.col("negatives")
    positives = F.col("positives")
    n_rows = F.col("n_rows")
    pos_weight = negatives / F.greatest(positives, F.lit(1))
    classes = [
        record(
            **{LABEL: F.lit(0)},
            class_name=F.lit("Legitimate"),
            n_rows=negatives,
            boosting_weight=F.lit(1.0),
        ),
        record(
            **{LABEL: F.lit(1)},
            class_name=F.lit("Fraud"),
            n_rows=positives,
            boosting_weight=pos_weight,
        ),
    ]
    return (
        counts_df.select("*", explode_structs(classes))
        .where(n_rows > 0)
        .withColumns(
            {
                "class_share": n_rows / (negatives + positives),
                "balanced_weight": (negatives + positives) / (2 * n_rows),
            }
        )
        .drop("negatives", "positives")
    )


def stratified_split(
    frame: DataFrame,
    row_id: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Shuffle the labelled rows and mark the first ``test_fraction`` of each class as ``test``.

    Rows are ordered by a seeded hash of the unique ``row_id``, so the split is deterministic regardless
    of input partitioning or task retries. Adds ``class_rows``, ``class_test_rows``, ``shuffle_no`` and
    ``split_name``.
    """
    one = F.lit(1).cast("long")
    row_number = SumSummary("shuffle_no", one)
    class_row_number = SumSummary("_class_no", one)
    class_count = SumSummary("class_rows", one)
    hashed_df = frame.where(is_labelled()).withColumns(
        {
            "_draw": F.xxhash64(F.lit(seed), row_id),
            **row_summaries([row_number, class_row_number, class_count]),
        }
    )
    # The leading bits of the hash range-partition the shuffled rows into evenly sized slices.
    slice_bits = get_max_slices(frame.sparkSession).bit_length()
    numbered_df = with_running_aggregates(
        hashed_df,
        [],
        ["_draw", row_id],
        slice_by(F.shiftright("_draw", 64 - slice_bits)),
        Scan([row_number]),
        Scan([class_row_number], within=[LABEL]),
        Scan([class_count], ScanFrame.ALL, within=[LABEL]),
    )
    test_count = F.floor(F.col("class_rows") * test_fraction + 0.5)
    return numbered_df.select(
        *frame.columns,
        "class_rows",
        test_count.alias("class_test_rows"),
        "shuffle_no",
        F.when(F.col("_class_no") <= test_count, "test")
        .otherwise("train")
        .alias("split_name"),
    )
