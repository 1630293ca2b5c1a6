"""Queries that plan, validate, compute and write the reports requested by each run."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.conventions import (
    DEFAULT_TIME_LABEL,
    DEFAULT_TIME_VALUE,
    LONG,
    VERTICAL,
    WIDE,
)
from panelflow.jobs import consolidation, reporting
from panelflow.jobs.reporting import (
    ValidatedRuns,
    ReportInputs,
    RunError,
    validate_runs,
)
from panelflow.operators import report_figures, runs
from panelflow.operators.indicators import indicator_codes
from panelflow.operators.periods import in_period
from panelflow.operators.responses import get_accepted_responses, compact_payload
from panelflow.plans.dataset import Dataset
from panelflow.session import materialize, new_scratch_path


def _load_inputs(
    spark: SparkSession, data_dir: str, run_id: int | None = None, **request
) -> ReportInputs:
    """Load the inputs for all stored runs, a single stored run, or an ad hoc request."""
    inputs = Dataset(spark, data_dir).report_inputs
    if run_id is not None:
        inputs = inputs.with_runs(F.col("run_id") == run_id)
        if inputs.runs.isEmpty():
            raise RunError(f"There is no run {run_id}")
    return inputs.with_request(**request) if request else inputs


def _raise_if_single_run_failed(
    is_single_run: object, validated: ValidatedRuns
) -> ValidatedRuns:
    if is_single_run:
        validated.raise_first_fault()
    return validated


def _load_requests(data: Dataset) -> DataFrame:
    requests = runs.plan_requests(
        runs.parse_runs(data.table("report_runs")), data.region_codes
    )
    return requests.filter(F.col("reg_pos").isNotNull())


def resolve_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's region names to codes, preserving request order and duplicates."""
    data = Dataset(spark, data_dir)
    resolved = runs.resolve_regions(
        runs.parse_runs(data.table("report_runs")), data.region_codes
    )
    return resolved.filter(F.col("reg_pos").isNotNull()).select(
        "run_id", "reg_pos", "reg_name", "reg_code"
    )


def plan_report_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each run into one request per energy type and region name, with month bounds and a time label."""
    request_cols = [
        "run_id",
        "energy_pos",
        "reg_pos",
        "energy_type",
        "reg_name",
        "reg_code",
    ]
    return _load_requests(Dataset(spark, data_dir)).select(
        *request_cols, "time_label", "from_month", "to_month", "tag"
    )


def attach_indicator_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct request for a known region and energy type to its two indicator codes."""
    data = Dataset(spark, data_dir)
    requests = _load_requests(data).select(*runs.REQUEST_KEYS).dropna().distinct()
    return requests.join(
        F.broadcast(indicator_codes(data.catalog)), "energy_type"
    ).select(*runs.REQUEST_KEYS, "measure", "zb_code")


def select_requested_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest accepted response for each request in a run."""
    data = Dataset(spark, data_dir)
    latest_responses = runs.get_latest_responses(get_accepted_responses(data.responses))
    return latest_responses.join(
        _load_requests(data), list(runs.REQUEST_KEYS), "left_semi"
    )


def filter_month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data nodes for each requested region name within its run's month range, after overrides."""
    data = Dataset(spark, data_dir)
    payloads = get_accepted_responses(data.responses).withColumns(compact_payload())
    responses = materialize(
        payloads.select(
            *runs.REQUEST_KEYS, "fetched_at", "response_id", *compact_payload()
        )
    )
    return runs.get_requested_nodes(
        runs.get_requested_names(_load_requests(data)), responses
    ).select(*runs.REQUEST_KEYS, "reg_name", "node_pos", "zb_code", "sj_code", "value")


def check_report_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Return the validation result of each report, with the reason for any failure.

    If ``run_id`` is given, only that run is validated, and its first failure raises a ``RunError``.
    """
    root = out_dir or new_scratch_path(spark, "checks")
    validated = validate_runs(
        _load_inputs(spark, data_dir, run_id), root, verdicts_only=True
    )
    return _raise_if_single_run_failed(run_id is not None, validated).verdicts()


def regional_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **run
) -> DataFrame:
    """Return the monthly series of every valid report, labelled, repaired and split into zones.

    For a single run, pass a stored ``run_id``, or ``regions`` with any of ``energies``, ``time_value``,
    ``start_month`` and ``end_month``. Its first validation failure then raises a ``RunError``.
    """
    validated = validate_runs(
        _load_inputs(spark, data_dir, **run),
        out_dir or new_scratch_path(spark, "checks"),
    )
    return (
        _raise_if_single_run_failed(run, validated)
        .rows()
        .select(
            *runs.REPORT_KEYS,
            "reg_name",
            "zone",
            "sj_code",
            "reg_code",
            "sj_name",
            "value",
            "zb_code",
            "zb_name",
        )
    )


def report_from_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **request
) -> DataFrame:
    """Build each run's reports, for any period, from all stored observations instead of its own responses.

    For a single run, pass a stored ``run_id`` or the same arguments as for ``regional_report``.
    """
    data = Dataset(spark, data_dir)
    root = out_dir or new_scratch_path(spark, "checks")
    inputs = replace(_load_inputs(spark, data_dir, **request), responses=data.responses)
    validated = reporting.validate_runs_against_store(inputs, data.observations, root)
    return reporting.build_audited_report_rows(
        _raise_if_single_run_failed(request, validated)
    )
