"""Fetch health metrics: daily counts, outages and run progress."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.months import utc_date
from panelflow.operators.responses import UNREACHABLE_REASONS, is_accepted
from panelflow.operators.runs import REQUEST_KEYS, resolve_regions

# Maximum gap between consecutive failures in the same burst.
BURST_GAP_MICROS = 30 * 60 * 1_000_000


def extract_response_outcomes(decoded_responses: DataFrame) -> DataFrame:
    """Select the response columns needed by ``aggregate_daily_health``, dropping the body."""
    return decoded_responses.select(
        "response_id",
        utc_date("fetched_at").alias("day"),
        "energy_type",
        "reason",
        F.zeroifnull(F.octet_length("body")).alias("body_bytes"),
    )


def aggregate_daily_health(outcomes: DataFrame) -> DataFrame:
    """Count accepted and failed responses per UTC day and energy type.

    Expects deduplicated output of ``extract_response_outcomes``.
    """
    is_unreachable = F.col("reason").isin(*UNREACHABLE_REASONS)
    return outcomes.groupBy("day", "energy_type").agg(
        F.count("*").alias("responses"),
        F.count_if(is_accepted()).alias("accepted"),
        F.count_if(is_unreachable).alias("unreachable"),
        F.count_if(~is_unreachable).alias("malformed"),
        F.sum("body_bytes").alias("body_bytes"),
    )


def time_slot(timestamp_col: str) -> Column:
    """Return a timestamp's 30-minute slot index. Failures in the same slot always share a burst."""
    return F.floor(F.unix_micros(timestamp_col) / BURST_GAP_MICROS)


def aggregate_slot_spans(failures: DataFrame) -> DataFrame:
    """Return the first (``started_at``) and last (``ended_at``) failure time per energy type and slot."""
    spans = failures.groupBy("energy_type", time_slot("fetched_at").alias("slot")).agg(
        F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("ended_at")
    )
    return spans.drop("slot")


def find_adjacent_bursts(bursts: DataFrame, failures: DataFrame) -> DataFrame:
    """Return the spans of bursts that contain, or could be extended by, any of ``failures``."""
    padded_slots = F.sequence(time_slot("started_at") - 1, time_slot("ended_at") + 1)
    burst_slots = bursts.select(
        "energy_type", "started_at", "ended_at", F.explode(padded_slots).alias("slot")
    )
    failure_slots = failures.select(
        "energy_type", time_slot("fetched_at").alias("slot")
    ).distinct()
    return (
        burst_slots.join(failure_slots, ["energy_type", "slot"], "left_semi")
        .drop("slot")
        .distinct()
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Sessionize spans into bursts, adding the start time of each span's burst as ``burst_start``.

    Window partitions stay bounded: an energy type has 48 slots per day, regardless of failure volume.
    """
    span_window = Window.partitionBy("energy_type").orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_burst = (
        F.unix_micros("started_at") - F.unix_micros(prev_max_end) <= BURST_GAP_MICROS
    )
    new_burst_start = F.when(~continues_burst.eqNullSafe(True), F.col("started_at"))
    return spans.withColumn("burst_start", new_burst_start).withColumn(
        "burst_start", F.max("burst_start").over(span_window)
    )


def map_slots_to_bursts(merged_spans: DataFrame) -> DataFrame:
    """Map each slot covered by the spans to its ``burst_start``."""
    slots = F.explode(F.sequence(time_slot("started_at"), time_slot("ended_at")))
    return merged_spans.select(
        slots.alias("slot"), "energy_type", "burst_start"
    ).distinct()


def aggregate_bursts(failures: DataFrame, burst_slots: DataFrame) -> DataFrame:
    """Compute the time range and distinct failure and region counts per burst from ``map_slots_to_bursts``."""
    by_region = failures.groupBy(
        time_slot("fetched_at").alias("slot"), "energy_type", "reg_code"
    ).agg(
        F.count_distinct("response_id").alias("failures"),
        F.max("fetched_at").alias("ended_at"),
    )
    return (
        by_region.join(burst_slots, ["slot", "energy_type"])
        .groupBy("energy_type", F.col("burst_start").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("failures").alias("failures"),
            F.count_distinct("reg_code").alias("regions"),
        )
    )


def build_run_events(
    parsed_runs: DataFrame, codes: DataFrame, decoded_responses: DataFrame
) -> DataFrame:
    """Union run requests and responses into a common event schema. Also supports streaming DataFrames.

    Request events have a null ``response_id``. Every run emits at least one, even if its lists are empty.
    """
    requests = resolve_regions(parsed_runs, codes).withColumn(
        "energy_type", F.explode_outer("energies")
    )
    responses = decoded_responses.filter(F.col("run_id").isNotNull()).select(
        *REQUEST_KEYS,
        "response_id",
        F.when(is_accepted(), F.col("fetched_at")).alias("accepted_at"),
    )
    return responses.unionByName(
        requests.select(*REQUEST_KEYS), allowMissingColumns=True
    )


def compute_run_progress(events: DataFrame) -> DataFrame:
    """Count expected and answered requests per known run, setting ``ready_at`` once all are answered."""
    failed_response_id = F.when(F.col("accepted_at").isNull(), F.col("response_id"))
    request_status = events.groupBy(*REQUEST_KEYS).agg(
        F.bool_or(F.col("response_id").isNull()).alias("requested"),
        F.min("accepted_at").alias("accepted_at"),
        F.count_distinct(failed_response_id).alias("failures"),
    )
    is_expected = (
        F.col("requested")
        & F.col("reg_code").isNotNull()
        & F.col("energy_type").isNotNull()
    )
    answered_at = F.when(is_expected, F.col("accepted_at"))
    expected_count = F.count_if(is_expected)
    answered_count = F.count(answered_at)
    runs = request_status.groupBy("run_id").agg(
        F.bool_or("requested").alias("is_known"),
        expected_count.cast("int").alias("expected"),
        answered_count.cast("int").alias("answered"),
        F.sum("failures").alias("failures"),
        F.when(expected_count == answered_count, F.max(answered_at)).alias("ready_at"),
    )
    return runs.filter("is_known").drop("is_known")
