"""Streaming jobs that make fraud decisions and evaluate them as labels arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardpulse.features import CARD_FEATURES, FEATURES, LABEL, input_vector
from cardpulse.functions.decisions import PRODUCTION_THRESHOLDS, Thresholds, error_cost
from cardpulse.functions.time import HOUR
from cardpulse.functions.values import is_empty
from cardpulse.models.base import Model
from cardpulse.operators import events, validation, windows
from cardpulse.operators.classification import confusion_matrix
from cardpulse.operators.frames import union_by_name
from cardpulse.operators.monitoring import valid_logged_scores
from cardpulse.operators.outcomes import to_score_log, join_labels_within
from cardpulse.operators.scoring import answer_requests
from cardpulse.session import cached, run_concurrently
from cardpulse.sources.dated import DatePartitionedTable
from cardpulse.sources.online import OnlineFeatures, OnlineStore
from cardpulse.sources.versioned import KeyedTable, VersionedTable
from cardpulse.streaming.runner import StreamSettings, in_files, start_foreach_batch
from cardpulse.streaming.stragglers import LosslessAggregate
from cardpulse.streaming.updates import (
    CHAINED_AGGREGATION_CONF,
    select_inputs,
    with_previous_value,
)
from cardpulse.streaming.windows import (
    WINDOW,
    WINDOW_END,
    arrived_in_time,
    states_to_cells,
    assign_windows,
    build_state_aggregates,
    with_slots,
)


def start_request_scoring(
    requests: DataFrame,
    online: str | OnlineFeatures,
    model: Model,
    output: str,
    quarantine: str,
    settings: StreamSettings,
    thresholds: Thresholds = PRODUCTION_THRESHOLDS,
) -> StreamingQuery:
    """Score each valid request once, using the features in the online store when its batch runs."""
    spark = requests.sparkSession
    response_table = VersionedTable(spark, output)
    quarantine_table = VersionedTable(spark, quarantine)
    store = OnlineStore(spark, online) if isinstance(online, str) else online

    def write_batch(batch: DataFrame, step: int) -> None:
        with cached(batch):
            valid_requests = validation.accepted(batch)
            run_concurrently(
                spark,
                lambda: response_table.append(
                    answer_requests(valid_requests, store, model, thresholds), step
                ),
                lambda: quarantine_table.append(validation.rejected(batch), step),
            )

    return start_foreach_batch(
        validation.check_requests(requests),
        write_batch,
        [response_table, quarantine_table],
        settings,
    )


def start_event_decisions(
    messages: DataFrame,
    model: Model,
    output: str,
    quarantine: str,
    settings: StreamSettings,
    thresholds: Thresholds = PRODUCTION_THRESHOLDS,
    score_log: str | None = None,
) -> StreamingQuery:
    """Score each event using its card's features over all events that arrived up to and including it.

    The state store provides each card's daily state from before the batch, which seeds the running features of the
    batch's events. If ``score_log`` is set, decisions are also written there in the monitoring schema.
    """
    spark = messages.sparkSession
    features = CARD_FEATURES
    decision_table = VersionedTable(spark, output)
    quarantine_table = VersionedTable(spark, quarantine)
    log_tables = [VersionedTable(spark, score_log)] if score_log else []
    probability = model.probability(input_vector(model.feature_columns))

    def assign_event_windows(checked: DataFrame) -> DataFrame:
        return assign_windows(
            events.select_valid_events(checked), features, settings.arrival_skew
        )

    def aggregate_daily_state(windowed: DataFrame) -> DataFrame:
        return with_previous_value(
            with_slots(windowed, features),
            ["card_id", *WINDOW],
            F.struct(*build_state_aggregates(features)),
        )

    checked = events.drop_valid_payloads(events.check_messages(messages))
    aggregation = LosslessAggregate(
        checked, assign_event_windows, ["card_id"], aggregate_daily_state, settings
    )

    def journal_and_get_prior_state(batch: DataFrame, step: int) -> DataFrame:
        updates, missing_keys = aggregation.record(batch, step)
        recomputed = (
            None
            if missing_keys is None
            else aggregation.recomputed(missing_keys, before=step)
        )
        return union_by_name(
            updates.where(F.isnotnull("previous")).select(
                "card_id", WINDOW_END, "previous.*"
            ),
            (
                None
                if recomputed is None
                else recomputed.select("card_id", WINDOW_END, "current.*")
            ),
        )

    def write_decisions(batch: DataFrame, step: int) -> None:
        on_time = (
            events.select_valid_events(select_inputs(batch))
            .where(arrived_in_time(features.outer))
            .drop("merchant", LABEL)
        )
        prior_cells = states_to_cells(
            journal_and_get_prior_state(batch, step), features
        )
        event_features = windows.running_features(
            on_time, features, events.ARRIVAL_COLUMNS, arrived_in_time, prior_cells
        )
        scored = event_features.where(arrived_in_time(features.inner)).withColumn(
            "raw_score", probability
        )
        output_columns = [
            *events.ARRIVAL_COLUMNS,
            "txn_id",
            "card_id",
            *FEATURES,
            "raw_score",
        ]
        decision_table.append(
            scored.select(*output_columns, *thresholds.answer("raw_score")), step
        )
        for log_table in log_tables:
            log_table.append(to_score_log(decision_table.read(since=step)), step)

    def write_batch(raw_batch: DataFrame, step: int) -> None:
        flagged = raw_batch.withColumn("is_rejected", ~is_empty("input.reasons"))
        with in_files(flagged, settings, apart="is_rejected") as batch:
            valid = batch.where("NOT is_rejected")
            rejected = events.select_quarantined(
                select_inputs(batch.where("is_rejected"))
            )
            run_concurrently(
                spark,
                lambda: write_decisions(valid, step),
                lambda: quarantine_table.append(rejected, step),
            )

    # Decisions only need the previous daily state, so drop the current state from the wide updates before staging.
    stream = aggregation.stream.withColumn(
        "update", F.col("update").dropFields("current")
    )
    outputs = [decision_table, quarantine_table]
    return start_foreach_batch(
        stream,
        write_batch,
        [*outputs, *log_tables],
        settings,
        spark_settings=CHAINED_AGGREGATION_CONF,
        computes=True,
    )


def start_score_outcomes(
    score_log: DataFrame,
    labels: DataFrame,
    output: str,
    settings: StreamSettings,
    threshold: float = PRODUCTION_THRESHOLDS.flag,
    within: timedelta = HOUR,
) -> StreamingQuery:
    """Join responses to their transactions' labels and upsert the daily confusion matrix and error cost.

    Both sides are stored partitioned by date, and each batch is joined only to the relevant partitions. A row can
    therefore arrive arbitrarily long after its match, as the label of a disputed charge does. Duplicates count once.
    """
    spark = score_log.sparkSession
    count_columns = ["tp", "fp", "fn", "tn"]
    outcome_table = KeyedTable(spark, output, ["score_date"])
    response_table = DatePartitionedTable(
        spark, f"{settings.checkpoint}/responses", "scored_at"
    )
    label_table = DatePartitionedTable(
        spark, f"{settings.checkpoint}/labels", "event_time"
    )
    response_columns = ["response_id", "txn_id", "scored_at", "score_date", "score"]
    label_columns = ["txn_id", "event_time", LABEL]

    def select_new_rows(df: DataFrame, existing: DataFrame | None) -> DataFrame:
        df = df.dropna().distinct()
        return df if existing is None else df.join(existing, df.columns, "left_anti")

    def write_batch(batch: DataFrame, step: int) -> None:
        with cached(batch):
            timestamps = batch.select(
                F.coalesce("scored_at", "event_time").alias("time")
            )
            old_responses, old_labels = (
                table.around(timestamps, "time", within, step)
                for table in (response_table, label_table)
            )
            with (
                cached(
                    select_new_rows(batch.select(*response_columns), old_responses)
                ) as new_responses,
                cached(
                    select_new_rows(batch.select(*label_columns), old_labels)
                ) as new_labels,
            ):
                run_concurrently(
                    spark,
                    lambda: response_table.append(new_responses, step),
                    lambda: label_table.append(new_labels, step),
                )
                matches = union_by_name(
                    join_labels_within(
                        new_responses, union_by_name(new_labels, old_labels), within
                    ),
                    (
                        None
                        if old_responses is None
                        else join_labels_within(old_responses, new_labels, within)
                    ),
                )
                with cached(
                    confusion_matrix(matches.dropna(), ["score_date"], threshold)
                ) as new_counts:
                    old_counts = (
                        outcome_table.read(step, new_counts.select("score_date"))
                        if outcome_table.exists(step)
                        else None
                    )
                    totals = (
                        union_by_name(new_counts, old_counts)
                        .groupBy("score_date")
                        .agg(*[F.sum(c).alias(c) for c in count_columns])
                    )
                    outcome_table.upsert(
                        totals.withColumn("total_cost", error_cost()), step
                    )

    stream = union_by_name(
        valid_logged_scores(score_log).select(*response_columns),
        labels.where(validation.is_labelled()).select(*label_columns),
    )
    return start_foreach_batch(stream, write_batch, [outcome_table], settings, "append")
