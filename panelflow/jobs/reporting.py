"""Build validated, reconciled report rows from run arguments and stored responses."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.conventions import (
    DEFAULT_ENERGIES,
    DEFAULT_LAYOUT,
    DEFAULT_OUTDIR,
    DEFAULT_TIME_VALUE,
    SERIES_KEY,
)
from panelflow.functions.months import period_of
from panelflow.operators import periods, runs
from panelflow.operators.cells import union_stored_candidates
from panelflow.operators.indicators import label_series
from panelflow.operators.joins import filter_by_keys
from panelflow.operators.regions import build_code_lookup
from panelflow.operators.responses import compact_payload, decode_responses, is_accepted
from panelflow.operators.splits import ratios_by_energy, split_region
from panelflow.session import materialize
from panelflow.sinks.report_files import STATE_FOLDER


class RunError(ValueError):
    """Raised when a report run cannot be executed as requested."""


@dataclass(frozen=True)
class ReportInputs:
    """Input tables and options for building reports.

    ``region_lines`` holds the cleaned region lines and ``ratio_lines`` the lines of the split region's
    ratio file. ``repair`` holds keyword arguments for ``reconcile``.
    """

    runs: DataFrame
    responses: DataFrame
    region_lines: DataFrame
    catalog: DataFrame
    ratio_lines: DataFrame
    repair: Mapping[str, object] = field(default_factory=dict)

    def with_runs(self, condition: Column) -> "ReportInputs":
        """Return a copy filtered to the runs matching ``condition`` and their responses."""
        selected_runs = self.runs.filter(condition)
        return replace(
            self,
            runs=selected_runs,
            responses=filter_by_keys(
                self.responses, selected_runs.select("run_id"), False
            ),
        )

    def with_request(self, **run_args) -> "ReportInputs":
        """Return a copy with one run from ``create_single_run``, assigned all stored responses for its period."""
        requested_time = F.lit(run_args.get("time_value", DEFAULT_TIME_VALUE))
        period_responses = self.responses.filter(
            period_of(F.col("time_value")) == period_of(requested_time)
        )
        run = create_single_run(self.runs.sparkSession, **run_args)
        return replace(
            self,
            runs=run,
            responses=period_responses.withColumn("run_id", F.lit(0).cast("bigint")),
        )

    def requests(self) -> DataFrame:
        """Expand the runs into requests by energy type and region."""
        return runs.plan_requests(
            runs.parse_runs(self.runs), build_code_lookup(self.region_lines)
        )


def create_single_run(
    spark: SparkSession,
    regions: str,
    energies: str = DEFAULT_ENERGIES,
    time_value: str = DEFAULT_TIME_VALUE,
    start_month: str = "",
    end_month: str = "",
    layout: str = DEFAULT_LAYOUT,
    save_long: bool = False,
) -> DataFrame:
    """Create a single-row runs DataFrame with ``run_id`` 0 from comma-separated lists and a period."""
    run_args = {
        "submitted_at": F.current_timestamp(),
        "reg_names": regions,
        "energies": energies,
        "time_value": time_value,
        "start_month": start_month,
        "end_month": end_month,
        "layout": layout,
        "save_long": save_long,
        "outdir": DEFAULT_OUTDIR,
    }
    run = spark.range(0, 1, numPartitions=1).toDF("run_id")
    return run.withColumns({name: F.lit(value) for name, value in run_args.items()})


@dataclass(frozen=True)
class ValidatedRuns:
    """Runs with validated arguments, returned by ``validate_runs`` or ``validate_runs_against_store``.

    ``series_of`` returns the reconciled series for rows from ``runs.get_requested_names``.
    """

    inputs: ReportInputs
    requests: DataFrame
    checks: DataFrame
    series_of: Callable[[DataFrame], DataFrame]
    audit_dir: str

    def verdicts(self) -> DataFrame:
        """Return each report's validation ``status`` and the failing region name (``culprit``), if any."""
        return self.checks.select(*runs.CHECK_COLUMNS)

    def failures(self) -> DataFrame:
        """Return the validation results of the failed reports."""
        return self.verdicts().filter(F.col("status") != "ok")

    def raise_first_fault(self) -> None:
        """Raise a ``RunError`` describing the first validation failure, if any."""
        failure = self.failures().orderBy("run_id", "energy_pos").first()
        if failure:
            region_suffix = f" ({failure.culprit})" if failure.culprit else ""
            raise RunError(
                f"Run {failure.run_id}, energy {failure.energy_type}: {failure.status}{region_suffix}"
            )

    def outputs(self) -> DataFrame:
        """Return one row per output file of the valid reports."""
        return runs.plan_outputs(self.checks)

    def names(self, reports: DataFrame | None = None) -> DataFrame:
        """Return the distinct region names requested by valid reports, optionally limited to ``reports``."""
        checks = (
            self.checks
            if reports is None
            else self.checks.join(reports, list(runs.REPORT_KEYS), "left_semi")
        )
        return runs.get_requested_names(
            runs.filter_valid_requests(self.requests, checks)
        )

    def rows(self, reports: DataFrame | None = None) -> DataFrame:
        """Return the labelled, reconciled and split series for ``names(reports)``."""
        labelled = label_series(
            self.series_of(self.names(reports)), self.inputs.catalog
        )
        return split_region(labelled, ratios_by_energy(self.inputs.ratio_lines))


def _new_audit_path(root: str) -> str:
    return f"{root}/{STATE_FOLDER}/audit/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"


def _parse_and_filter_responses(
    responses: DataFrame, audit_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Parse each body once, quarantine rejected responses, and return the rest with the data reports need."""
    payload_columns = compact_payload() if with_payloads else {}
    decoded = decode_responses(responses).withColumns(
        payload_columns | {"body": F.when(~is_accepted(), F.col("body"))}
    )
    decoded = materialize(
        decoded.select(*responses.columns, "reason", *payload_columns)
    )
    rejected = (
        decoded.drop(*payload_columns)
        .filter(~is_accepted())
        .dropDuplicates(["response_id"])
    )
    rejected.write.parquet(f"{audit_dir}/rejected_responses")
    return decoded.filter(is_accepted())


def _write_audit(validated_runs: ValidatedRuns) -> ValidatedRuns:
    validated_runs.failures().write.parquet(
        f"{validated_runs.audit_dir}/failed_reports"
    )
    return validated_runs


def validate_runs(
    inputs: ReportInputs, root: str, verdicts_only: bool = False
) -> ValidatedRuns:
    """Validate each run against its own responses and write the failures to audit tables.

    Each call creates a timestamped directory under ``<root>/job.state/audit`` with the ``rejected_responses``
    and ``failed_reports`` tables. With ``verdicts_only``, payloads are dropped, so report rows are unavailable.
    """
    audit_dir = _new_audit_path(root)
    responses = _parse_and_filter_responses(
        inputs.responses, audit_dir, with_payloads=not verdicts_only
    )
    requests = materialize(inputs.requests())
    checks = materialize(runs.check_requests(requests, responses, inputs.catalog))
    build_series = partial(
        runs.answered_series, answers=responses, catalog=inputs.catalog, **inputs.repair
    )
    return _write_audit(
        ValidatedRuns(inputs, requests, checks, build_series, audit_dir)
    )


def validate_runs_against_store(
    inputs: ReportInputs,
    observations: DataFrame,
    root: str,
    must_be_fetched: bool = False,
) -> ValidatedRuns:
    """Like ``validate_runs``, but use each cell's latest value across all runs and requested periods.

    Periods may also be a single year or ``LAST<n>``. A series that was never fetched yields no rows, or
    fails with ``no_response`` if ``must_be_fetched`` is set. Only response bodies for the requested regions
    are parsed, unless a run requests the latest months across the entire store.
    """
    audit_dir = _new_audit_path(root)
    requests = materialize(inputs.requests())
    requested_keys = requests.select(*SERIES_KEY)
    max_lookback = requests.agg(F.max(periods.lookback_months())).first()[0] or 0
    responses = _parse_and_filter_responses(
        (
            inputs.responses
            if max_lookback
            else filter_by_keys(inputs.responses, requested_keys)
        ),
        audit_dir,
    )
    candidates = union_stored_candidates(observations, responses)
    requests = requests.withColumns(
        periods.resolve_request_bounds(
            periods.get_latest_months(candidates, max_lookback)
        )
    )

    fetched_keys = (
        observations.select(*SERIES_KEY).union(responses.select(*SERIES_KEY)).distinct()
    )
    fulfilled_requests = (
        requests.join(fetched_keys, list(SERIES_KEY), "left_semi")
        if must_be_fetched
        else requests
    )
    checks = materialize(
        runs.check_requests(requests, fulfilled_requests, inputs.catalog)
    )
    series_kwargs = {
        "figures": filter_by_keys(candidates, requested_keys, exact=False),
        "catalog": inputs.catalog,
    }
    build_series = partial(runs.stored_series, **series_kwargs, **inputs.repair)
    return _write_audit(
        ValidatedRuns(inputs, requests, checks, build_series, audit_dir)
    )


def build_audited_report_rows(validated_runs: ValidatedRuns) -> DataFrame:
    """Return all report rows and write requests with no rows to the ``empty_requests`` audit table."""
    rows = materialize(validated_runs.rows().select(*runs.REPORT_COLUMNS))
    join_keys = [*runs.REQUEST_KEYS, "reg_name"]
    empty_requests = (
        validated_runs.names()
        .select(*join_keys)
        .join(rows.select(*join_keys).distinct(), join_keys, "left_anti")
    )
    empty_requests.write.parquet(f"{validated_runs.audit_dir}/empty_requests")
    return rows
