"""Streaming jobs that monitor kiosk activity sessions, inactivity gaps and cancellation bursts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    to_date,
    when,
)

from kioskledger.functions.dates import slot_start
from kioskledger.operators.cleaning import get_print_attempts, get_counted_prints
from kioskledger.operators.joins import broadcast_if_small
from kioskledger.operators.partitioning import estimate_num_partitions
from kioskledger.schemas import MACHINE_KEY, MACHINE_DAY_KEY
from kioskledger.storage.scratch import materialize
from kioskledger.storage.store import Draft, Snapshot
from kioskledger.streaming.runner import run_stream
from kioskledger.streaming.weekly import (
    update_machine_days,
    read_matching_rows,
    with_week,
)
from kioskledger.terms import STANDING_TERMS, Terms

SESSION_GAP = timedelta(minutes=10)
INACTIVITY_THRESHOLD = timedelta(hours=72)
BURST_WINDOW = timedelta(minutes=30)
BURST_STEP = timedelta(minutes=10)


def _slot(width: timedelta) -> Column:
    return slot_start(col("issued_at"), width // timedelta(minutes=1)).alias("slot")


def aggregate_spans(prints: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate prints into one span per machine and tumbling window of width ``gap``.

    Each span has ``first_at``, ``last_at`` and ``prints``, and its prints are at most ``gap`` apart.
    The window count bounds a machine's spans, and so the later sort cost, regardless of volume.
    """
    slots = prints.groupBy(*MACHINE_KEY, _slot(gap)).agg(
        F.min("issued_at").alias("first_at"),
        F.max("issued_at").alias("last_at"),
        count("*").alias("prints"),
    )
    return slots.drop("slot")


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge spans with the same key that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = prev_max_end.isNull() | (col("first_at") > prev_max_end + gap)
    return (
        spans.withColumn("opened_at", when(is_new_session, col("first_at")))
        .withColumn("first_at", F.max("opened_at").over(window))
        .groupBy(*keys, "first_at")
        .agg(F.max("last_at").alias("last_at"), F.sum("prints").alias("prints"))
    )


def keep_busy_spells(
    log: DataFrame,
    output: str,
    terms: Terms = STANDING_TERMS,
    interval: str | None = None,
) -> Snapshot:
    """Maintain each machine's activity sessions; read them with :func:`get_activity_sessions`.

    Sessions are split at midnight and stored in ``day_spells``, so a late-arriving print updates
    only one day, even for a continuously active kiosk.
    """

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        spans = with_week(
            aggregate_spans(batch, SESSION_GAP).withColumn("day", to_date("first_at"))
        )
        if "day_spells" in txn:
            spans = materialize(spans)
            spans = spans.unionByName(
                read_matching_rows(txn, "day_spells", spans, MACHINE_DAY_KEY)
            )
        sessions = merge_spans(spans, [*MACHINE_DAY_KEY, "week"], SESSION_GAP)
        txn.upsert("day_spells", sessions, MACHINE_DAY_KEY, "week")

    prints = get_counted_prints(log, terms).select(*MACHINE_KEY, "issued_at")
    return run_stream(prints, output, process_batch, interval)


def get_activity_sessions(snapshot: Snapshot) -> DataFrame:
    """Return all activity sessions, including open ones, merged across midnight."""
    day = col("day")
    near_midnight = (col("first_at") <= day.cast("timestamp_ntz") + SESSION_GAP) | (
        to_date(col("last_at") + SESSION_GAP) > day
    )
    daily_sessions = snapshot.read("day_spells")
    merged = merge_spans(daily_sessions.filter(near_midnight), MACHINE_KEY, SESSION_GAP)
    return merged.unionByName(
        daily_sessions.filter(~near_midnight).select(*merged.columns)
    )


def find_inactivity_gaps(active_periods: DataFrame, now: Column) -> DataFrame:
    """Return the gaps between each machine's active periods, and open gaps past the threshold."""
    resumed_at = lead("first_at").over(
        Window.partitionBy(*MACHINE_KEY).orderBy("first_at")
    )
    is_inactive = col("last_print_at") + INACTIVITY_THRESHOLD < now
    return active_periods.select(
        *MACHINE_KEY,
        col("last_at").alias("last_print_at"),
        resumed_at.alias("resumed_at")
    ).filter(col("resumed_at").isNotNull() | is_inactive)


def watch_silences(
    log: DataFrame,
    output: str,
    terms: Terms = STANDING_TERMS,
    interval: str | None = None,
) -> Snapshot:
    """Track inactivity gaps longer than three days, including open ones, in ``silences``.

    State is limited to active periods, a few rows per machine. The current time is the latest event
    time across the fleet, so delayed exports do not trigger alerts. Each batch updates only the
    machines that have new prints or have just crossed the inactivity threshold.
    """

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        spans = materialize(aggregate_spans(batch, INACTIVITY_THRESHOLD))
        prev_event_time = lit(txn.notes.get("latest_print")).cast("timestamp_ntz")
        max_event_time = spans.agg(
            greatest(F.max("last_at"), prev_event_time).cast("string")
        ).first()[0]
        now = lit(max_event_time).cast("timestamp_ntz")
        affected_keys = None
        if "runs" in txn:
            existing = txn.read("runs")
            timed_out = existing.filter(
                (col("last_at") + INACTIVITY_THRESHOLD).between(prev_event_time, now)
            )
            affected_keys = materialize(
                spans.unionByName(timed_out).select(*MACHINE_KEY).distinct()
            )
            spans = spans.unionByName(
                existing.join(
                    broadcast_if_small(affected_keys), MACHINE_KEY, "left_semi"
                )
            )
        active_periods = txn.upsert(
            "runs", merge_spans(spans, MACHINE_KEY, INACTIVITY_THRESHOLD), MACHINE_KEY
        )
        txn.upsert(
            "silences",
            find_inactivity_gaps(active_periods, now),
            MACHINE_KEY,
            withdrawn=affected_keys,
        )
        txn.notes["latest_print"] = max_event_time

    prints = get_counted_prints(log, terms).select(*MACHINE_KEY, "issued_at")
    return run_stream(prints, output, process_batch, interval)


def _window_starts() -> Column:
    """Return the start times of the sliding windows that contain ``slot``."""
    offsets = range(BURST_WINDOW // BURST_STEP)
    return array(*[col("slot") - BURST_STEP * offset for offset in offsets])


def cancellation_bursts(slots: DataFrame, min_cancelled: int = 5) -> DataFrame:
    """Return each day's sliding windows that contain a cancellation burst.

    A burst is at least ``min_cancelled`` cancellations that make up at least half the attempts.
    """
    windows = (
        slots.repartition(estimate_num_partitions(slots), *MACHINE_DAY_KEY)
        .withColumn("window_start", explode(_window_starts()))
        .filter(to_date("window_start") == col("day"))
        .groupBy(*MACHINE_DAY_KEY, "window_start")
        .agg(F.sum("attempts").alias("attempts"), F.sum("cancelled").alias("cancelled"))
    )
    cancelled = col("cancelled")
    return windows.filter(
        (cancelled >= min_cancelled) & (2 * cancelled >= col("attempts"))
    )


def watch_cancellations(
    log: DataFrame,
    output: str,
    terms: Terms = STANDING_TERMS,
    interval: str | None = None,
) -> Snapshot:
    """Track each machine's 30-minute cancellation bursts in ``bursts``."""

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        # Few attempts share a slot, so map-side aggregation would only buffer them all in
        # memory. Range partitioning by time also limits each task to writing a week or two.
        slotted = batch.select(*MACHINE_KEY, _slot(BURST_STEP), "cancelled")
        repartitioned = slotted.repartitionByRange(
            estimate_num_partitions(batch), "slot", *MACHINE_KEY
        )
        slots = repartitioned.groupBy(*MACHINE_KEY, "slot").agg(
            count("*").alias("attempts"), count_if("cancelled").alias("cancelled")
        )
        # Also assign slots just after midnight to the previous day, whose windows overlap them.
        days = array(to_date("slot"), to_date(array_min(_window_starts())))
        daily_slots = slots.withColumn("day", explode(array_distinct(days)))
        update_machine_days(
            txn, daily_slots, cancellation_bursts, memory="slots", results="bursts"
        )

    attempts = get_print_attempts(log, terms).select(
        *MACHINE_KEY, "issued_at", "cancelled"
    )
    return run_stream(attempts, output, process_batch, interval)
