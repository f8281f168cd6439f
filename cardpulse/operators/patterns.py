"""Rules for the three classic fraud patterns: card testing, amount anomalies and category jumps.

Each rule deduplicates transactions, preserves the input columns, and uses neither labels nor future data.
Rules that scan a card's full history detect hot cards themselves, unless a ``slicer`` is provided.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.features import LABEL
from cardpulse.functions.decisions import error_cost
from cardpulse.functions.summaries import (
    MaxSummary,
    MinSummary,
    Moments,
    Summary,
    SumSummary,
    row_summaries,
)
from cardpulse.functions.time import MINUTE, seconds_between
from cardpulse.functions.values import explode_structs, ratio_or_zero, record
from cardpulse.operators.frames import union_by_name
from cardpulse.operators.running import ScanFrame, Scan, with_running_aggregates
from cardpulse.operators.skew import SLICE, Slicer, slice_hot_keys, slice_by
from cardpulse.operators.trailing import TrailingWindow, with_trailing_aggregates
from cardpulse.session import allow_concurrent_writers, create_scratch_folder
from cardpulse.sources.tables import write_table

_CARD_KEY = ["card_id"]
_PRIOR_MOMENTS = Moments("prior", ["mean"])


@dataclass(frozen=True)
class CardTesting:
    """Flags bursts of small charges, typically used to check whether a stolen card works."""

    least_amount: float = 1.0
    most_amount: float = 5.0
    within: timedelta = 10 * MINUTE
    least_charges: int = 3

    def is_small(self) -> Column:
        return F.col("amount").between(self.least_amount, self.most_amount)

    def is_burst(self) -> Column:
        return F.col("burst_count") >= self.least_charges

    def with_bursts(
        self, charges: DataFrame, *extra_summaries: Summary, once_per: str | None = None
    ) -> DataFrame:
        """Add the count, start time and ``extra_summaries`` of the burst ending at each small charge."""
        summaries = [
            SumSummary("burst_count", F.lit(1).cast("long")),
            MinSummary("burst_start", F.col("event_time")),
            *extra_summaries,
        ]
        return with_trailing_aggregates(
            charges,
            _CARD_KEY,
            "event_time",
            TrailingWindow(self.within, summaries),
            once_per=once_per,
        )

    def flagged(self, transactions: DataFrame) -> DataFrame:
        return self.with_bursts(
            transactions.where(self.is_small()), once_per="txn_id"
        ).where(self.is_burst())


@dataclass(frozen=True)
class AmountAnomaly:
    """Flags amounts of at least ``factor`` times the card's historical mean."""

    factor: float = 8.0

    @staticmethod
    def history() -> list[Summary]:
        return _PRIOR_MOMENTS.summaries(F.col("amount"))

    def against_history(self, df: DataFrame) -> DataFrame:
        """Return the anomalous rows of ``df``, which must already have the history summary columns."""
        with_mean = df.withColumn("prior_mean", _PRIOR_MOMENTS.mean())
        return with_mean.where(
            F.col("amount") >= self.factor * F.col("prior_mean")
        ).drop("prior_total")

    def flagged(
        self, transactions: DataFrame, slicer: Slicer | None = None
    ) -> DataFrame:
        """Return transactions that are anomalous relative to the same card's strictly earlier ones."""
        summaries = self.history()
        prepared = transactions.withColumns(
            {"_at": F.unix_micros("event_time"), **row_summaries(summaries)}
        )
        slicer = slicer or slice_hot_keys(transactions, _CARD_KEY, "event_time")
        with_history = with_running_aggregates(
            prepared,
            _CARD_KEY,
            ["_at"],
            slicer,
            Scan(summaries, ScanFrame.EARLIER),
            once_per="txn_id",
        )
        anomalies = self.against_history(with_history.drop("_at"))
        return anomalies.withColumn(
            "amount_ratio", F.try_divide("amount", "prior_mean")
        )


@dataclass(frozen=True)
class CategoryJump:
    """Flags a card's first use of a merchant category, excluding the card's first transaction."""

    def flagged(
        self, transactions: DataFrame, slicer: Slicer | None = None
    ) -> DataFrame:
        order_cols = ["event_time", "txn_id"]
        prior_uses = SumSummary("_uses", F.lit(1).cast("long"))
        previous_txn = MaxSummary(
            "_previous", F.struct(*order_cols, "merchant_category")
        )
        with_history = with_running_aggregates(
            transactions.where(F.isnotnull("merchant_category")).withColumns(
                row_summaries([prior_uses, previous_txn])
            ),
            _CARD_KEY,
            order_cols,
            slicer or slice_hot_keys(transactions, _CARD_KEY, "event_time"),
            Scan([previous_txn], ScanFrame.PRECEDING),
            Scan([prior_uses], ScanFrame.PRECEDING, within=["merchant_category"]),
            once_per="txn_id",
        )
        return with_history.where(
            F.isnull(prior_uses.name) & F.isnotnull(previous_txn.name)
        ).select(
            *transactions.drop(SLICE).columns,
            F.col("_previous.merchant_category").alias("previous_category"),
            seconds_between("_previous.event_time", "event_time").alias("gap_seconds"),
        )


CARD_TESTING = CardTesting()
AMOUNT_ANOMALY = AmountAnomaly()
CATEGORY_JUMP = CategoryJump()


def _stage_transactions(transactions: DataFrame) -> tuple[DataFrame, DataFrame, Slicer]:
    """Stage the transactions once for all rules; return the staged rows, small charges and hot-card slicer.

    Small charges and hot cards are written to separate partitions. A running aggregate reads hot and non-hot cards
    separately, and Parquet's null counts for ``SLICE`` let each read skip the other's files.
    """
    spark = transactions.sparkSession
    null_slicer = slice_by(F.lit(None).cast("double"))
    slicer = slice_hot_keys(transactions, _CARD_KEY, "event_time")
    partition_cols = {
        "is_small": CARD_TESTING.is_small(),
        "is_busy": F.isnotnull(SLICE),
    }
    prepared = (slicer or null_slicer)(transactions).withColumns(partition_cols)
    with allow_concurrent_writers(spark, folders=2 ** len(partition_cols)):
        staged = write_table(
            prepared, create_scratch_folder(spark, "backtest"), list(partition_cols)
        )
    small_charges = staged.where("is_small").select(*transactions.columns)
    # Staged rows already have SLICE. With no hot cards, a null literal lets Spark prune the hot-key branch of the plan.
    return (
        staged.drop(*partition_cols),
        small_charges,
        (lambda df: df) if slicer else null_slicer,
    )


def evaluate_rules(transactions: DataFrame) -> DataFrame:
    """Compute confusion counts and cost on labelled transactions, per rule and for their union (``any``)."""
    projected = transactions.select(
        "txn_id", "card_id", "amount", "merchant_category", "event_time", LABEL
    )
    transactions, small_charges, slicer = _stage_transactions(projected)
    flagged_by_rule = {
        "card_testing": CARD_TESTING.flagged(small_charges),
        "amount_anomaly": AMOUNT_ANOMALY.flagged(transactions, slicer),
        "category_jump": CATEGORY_JUMP.flagged(transactions, slicer),
    }
    flags = union_by_name(
        *[
            df.select("txn_id", LABEL, F.lit(1).alias(name))
            for name, df in flagged_by_rule.items()
        ]
    )
    # Only flagged transactions are regrouped; the rest only contribute to the class totals.
    flagged = flags.groupBy("txn_id", LABEL).agg(
        *[F.max(name).alias(name) for name in flagged_by_rule], F.lit(1).alias("any")
    )
    all_transactions = (
        transactions.select("txn_id", LABEL).distinct().withColumn("all", F.lit(1))
    )
    counts = union_by_name(flagged, all_transactions).agg(
        *[
            F.count(F.when(F.col(LABEL) == label, F.col(name))).alias(f"{name}_{label}")
            for name in (*flagged_by_rule, "any", "all")
            for label in (0, 1)
        ]
    )
    confusion_structs = [
        record(
            rule_name=F.lit(name),
            tp=f"{name}_1",
            fp=f"{name}_0",
            fn=F.col("all_1") - F.col(f"{name}_1"),
            tn=F.col("all_0") - F.col(f"{name}_0"),
        )
        for name in (*flagged_by_rule, "any")
    ]
    return counts.select(explode_structs(confusion_structs)).withColumns(
        {
            "precision_score": ratio_or_zero("tp", F.col("tp") + F.col("fp")),
            "recall_score": ratio_or_zero("tp", F.col("tp") + F.col("fn")),
            "total_cost": error_cost(),
        }
    )
