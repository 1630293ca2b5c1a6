"""Streaming jobs over responses, which may arrive late or more than once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelflow.jobs.loading import load_responses
from panelflow.operators import monitoring
from panelflow.operators.responses import decode_responses, is_accepted
from panelflow.operators.runs import parse_runs
from panelflow.sinks.table_store import Table, TableStore
from panelflow.streaming.runtime import start_commit_stream

OUTCOMES = Table(
    "outcomes",
    "response_id BIGINT, day DATE, energy_type STRING, reason STRING, body_bytes INT",
)
DAILY_HEALTH = Table(
    "daily_health",
    "day DATE, energy_type STRING, responses BIGINT, accepted BIGINT, unreachable BIGINT,"
    " malformed BIGINT, body_bytes BIGINT",
    key=("day", "energy_type"),
)
FAILURES = Table(
    "failures",
    "slot BIGINT, energy_type STRING, reg_code STRING, response_id BIGINT, fetched_at TIMESTAMP",
)
BURSTS = Table(
    "bursts",
    "energy_type STRING, started_at TIMESTAMP, ended_at TIMESTAMP, failures BIGINT, regions BIGINT",
    key=("energy_type", "started_at"),
)
RUN_EVENTS = Table(
    "run_events",
    "run_id BIGINT, energy_type STRING, reg_code STRING, response_id BIGINT, accepted_at TIMESTAMP",
)
RUN_PROGRESS = Table(
    "run_progress",
    "run_id BIGINT, expected INT, answered INT, failures BIGINT, ready_at TIMESTAMP",
    key=("run_id",),
)


def start_ingest(
    responses: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Load each response exactly once into the observation or quarantine table of ``jobs.loading``."""
    return start_commit_stream(responses, root, load_responses, interval)


def _update_daily_health(store: TableStore, outcomes: DataFrame) -> None:
    existing_outcomes = store.read(OUTCOMES, matching=outcomes.select("response_id"))
    new_outcomes = outcomes.dropDuplicates(["response_id"]).join(
        existing_outcomes, "response_id", "left_anti"
    )
    increments = monitoring.aggregate_daily_health(store.write(OUTCOMES, new_outcomes))
    existing_totals = store.read(DAILY_HEALTH, matching=increments.select("day"))
    sum_exprs = [
        F.sum(name).alias(name)
        for name in increments.columns
        if name not in DAILY_HEALTH.key
    ]
    store.write(
        DAILY_HEALTH,
        increments.unionByName(existing_totals)
        .groupBy(*DAILY_HEALTH.key)
        .agg(*sum_exprs),
    )


def start_daily_health(
    responses: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``DAILY_HEALTH``. Each response is counted once under its event date, however late it arrives."""
    outcomes = monitoring.extract_response_outcomes(decode_responses(responses))
    return start_commit_stream(outcomes, root, _update_daily_health, interval)


def _refresh_bursts(store: TableStore, failures: DataFrame) -> None:
    new_failures = store.write(FAILURES, failures.distinct())
    adjacent_bursts = monitoring.find_adjacent_bursts(store.read(BURSTS), new_failures)
    spans = monitoring.merge_spans(
        monitoring.aggregate_slot_spans(new_failures)
        .withColumn("is_new", F.lit(True))
        .unionByName(adjacent_bursts.withColumn("is_new", F.lit(False)))
    )
    has_new_failures = F.bool_or("is_new").over(
        Window.partitionBy("energy_type", "burst_start")
    )
    affected_spans = (
        spans.withColumn("has_grown", has_new_failures).filter("has_grown").persist()
    )
    try:
        slots = monitoring.map_slots_to_bursts(affected_spans)
        burst_failures = store.read(
            FAILURES, matching=slots.select("slot", "energy_type")
        )
        superseded_bursts = affected_spans.filter(
            ~F.col("is_new") & (F.col("started_at") != F.col("burst_start"))
        )
        changes = monitoring.aggregate_bursts(burst_failures, slots).unionByName(
            superseded_bursts.select(*BURSTS.key), allowMissingColumns=True
        )
        store.write(BURSTS, changes, withdrawn=F.col("failures").isNull())
    finally:
        affected_spans.unpersist()


def start_failure_bursts(
    responses: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``BURSTS``. Only bursts that a new failure starts, extends or merges are recomputed."""
    failures = (
        decode_responses(responses)
        .filter(~is_accepted())
        .select(
            monitoring.time_slot("fetched_at").alias("slot"),
            "energy_type",
            "reg_code",
            "response_id",
            "fetched_at",
        )
    )
    return start_commit_stream(failures, root, _refresh_bursts, interval)


def _refresh_progress(store: TableStore, events: DataFrame) -> None:
    event_history = store.write_and_recall(RUN_EVENTS, events.distinct(), ["run_id"])
    store.write(RUN_PROGRESS, monitoring.compute_run_progress(event_history))


def start_run_progress(
    runs: DataFrame,
    responses: DataFrame,
    codes: DataFrame,
    root: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``RUN_PROGRESS`` from the run and response streams. A response may arrive before its run."""
    events = monitoring.build_run_events(
        parse_runs(runs), codes, decode_responses(responses)
    )
    return start_commit_stream(events, root, _refresh_progress, interval)
