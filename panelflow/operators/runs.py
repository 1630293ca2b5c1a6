"""Parse report run arguments, plan and validate requests, and build reconciled series.

A *report* covers one energy type of one run. All runs are processed together but independently.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.conventions import (
    DEFAULT_ENERGIES,
    DEFAULT_LAYOUT,
    DEFAULT_OUTDIR,
    DEFAULT_TIME_VALUE,
    LONG,
    SERIES_KEY,
    VERTICAL,
    WIDE,
)
from panelflow.functions.months import period_of, within_bounds
from panelflow.functions.text import comma_list, tag_of
from panelflow.operators.cells import has_valid_cell_key, precedence
from panelflow.operators.indicators import select_measures
from panelflow.operators.joins import allow_skew_join
from panelflow.operators.ordering import keep_last
from panelflow.operators.periods import month_bounds
from panelflow.operators.reconcile import align_measures, reconcile
from panelflow.operators.responses import flatten_compact_payload

REPORT_KEYS = ("run_id", "energy_type")
REQUEST_KEYS = (*REPORT_KEYS, "reg_code")
CHECK_COLUMNS = (*REPORT_KEYS, "energy_pos", "status", "culprit")
REPORT_COLUMNS = (*REPORT_KEYS, "reg_name", "zone", "sj_code", "reg_code", "value")

_BOUND_COLUMNS = ("from_month", "to_month")

# Run arguments that control output content and location.
_OUTPUT_OPTION_COLUMNS = (
    "layout",
    "save_long",
    "tag",
    "time_label",
    "outdir",
    "submitted_at",
)


def parse_runs(runs: DataFrame) -> DataFrame:
    """Apply defaults, split ``reg_names`` and ``energies`` into arrays, and resolve the period's month bounds."""
    period = F.col("period")
    bounds = month_bounds(period, F.col("start_month"), F.col("end_month"))
    with_period = runs.withColumn(
        "period", period_of(F.coalesce("time_value", F.lit(DEFAULT_TIME_VALUE)))
    )
    return with_period.withColumns(bounds).select(
        "run_id",
        "submitted_at",
        comma_list("reg_names").alias("reg_names"),
        comma_list(F.coalesce("energies", F.lit(DEFAULT_ENERGIES))).alias("energies"),
        period["label"].alias("time_label"),
        *bounds,
        tag_of(period["label"]).alias("tag"),
        F.coalesce("layout", F.lit(DEFAULT_LAYOUT)).alias("layout"),
        "save_long",
        F.coalesce("outdir", F.lit(DEFAULT_OUTDIR)).alias("outdir"),
    )


def resolve_regions(parsed_runs: DataFrame, codes: DataFrame) -> DataFrame:
    """Return one row per listed ``reg_name``, with its 1-based ``reg_pos`` and its ``reg_code``, if any.

    A run with no region names keeps one row in which all three columns are null.
    """
    regions = parsed_runs.select(
        "*", F.posexplode_outer("reg_names").alias("reg_pos", "reg_name")
    )
    numbered = regions.withColumn("reg_pos", F.col("reg_pos") + 1).drop("reg_names")
    return numbered.join(allow_skew_join(codes), "reg_name", "left")


def plan_requests(parsed_runs: DataFrame, codes: DataFrame) -> DataFrame:
    """Expand each ``resolve_regions`` row to one per listed ``energy_type``, with its 1-based ``energy_pos``."""
    requests = resolve_regions(parsed_runs, codes).select(
        "*", F.posexplode("energies").alias("energy_pos", "energy_type")
    )
    return requests.withColumn("energy_pos", F.col("energy_pos") + 1).drop("energies")


def check_requests(
    requests: DataFrame, accepted_responses: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each report's ``status`` (``ok`` or its first error) and the offending region name (``culprit``).

    A run's energy types are validated in order up to the first error: earlier ones remain valid
    and later ones are marked ``not_reached``.
    """
    answered_requests = (
        accepted_responses.select(*REQUEST_KEYS)
        .distinct()
        .withColumn("answered", F.lit(True))
    )

    def find_first_region_missing(column: str) -> Column:
        return F.min_by("reg_name", F.when(F.col(column).isNull(), F.col("reg_pos")))

    reports = (
        requests.join(answered_requests, list(REQUEST_KEYS), "left")
        .groupBy(*REPORT_KEYS, *_OUTPUT_OPTION_COLUMNS)
        .agg(
            F.min("energy_pos").alias("energy_pos"),
            F.count("reg_name").alias("names"),
            find_first_region_missing("reg_code").alias("unknown_name"),
            find_first_region_missing("answered").alias("unanswered_name"),
        )
        .join(F.broadcast(catalog), "energy_type", "left")
    )
    unknown_energy = F.col("base").isNull()
    missing_response = F.col("unanswered_name").isNotNull()
    first_error_pos = F.min(
        F.when(unknown_energy | missing_response, F.col("energy_pos"))
    ).over(Window.partitionBy("run_id"))
    status = (
        F.when(~F.col("layout").isin("wide", "vertical"), "bad_layout")
        .when(F.col("names") == 0, "no_regions")
        .when(F.col("unknown_name").isNotNull(), "unknown_region")
        .when(first_error_pos < F.col("energy_pos"), "not_reached")
        .when(unknown_energy, "unknown_energy")
        .when(missing_response, "no_response")
        .otherwise("ok")
    )
    failed_region = F.when(
        F.col("status").isin("unknown_region", "no_response"),
        F.coalesce("unknown_name", "unanswered_name"),
    )
    return (
        reports.withColumn("status", status)
        .withColumn("culprit", failed_region)
        .select(*CHECK_COLUMNS, *_OUTPUT_OPTION_COLUMNS)
    )


def filter_valid_requests(requests: DataFrame, checks: DataFrame) -> DataFrame:
    """Return the requests of valid reports, keeping only the first occurrence of a repeated energy type."""
    valid_reports = checks.filter(F.col("status") == "ok")
    return requests.join(valid_reports, [*REPORT_KEYS, "energy_pos"], "left_semi")


def plan_outputs(checks: DataFrame) -> DataFrame:
    """Return one row per output file of each valid report: its layout's ``kind``, plus long if requested."""
    layout = F.when(F.col("layout") == "wide", WIDE).otherwise(VERTICAL)
    kinds = F.array_compact(F.array(layout, F.when(F.col("save_long"), LONG)))
    valid_reports = checks.filter(F.col("status") == "ok")
    return valid_reports.select(
        *REPORT_KEYS,
        F.explode(kinds).alias("kind"),
        "tag",
        "time_label",
        "outdir",
        "submitted_at",
    )


def get_latest_responses(accepted_responses: DataFrame) -> DataFrame:
    """Return the latest accepted response for each request of a run, using only key and ordering columns."""
    response_metadata = accepted_responses.select(
        *REQUEST_KEYS, "fetched_at", "response_id"
    )
    return keep_last(response_metadata, REQUEST_KEYS, ["fetched_at", "response_id"])


def get_requested_names(requests: DataFrame) -> DataFrame:
    """Return each report's distinct region names with their codes and month bounds.

    ``reg_pos`` is the name's first position in the run's list; ``listings`` counts its occurrences.
    """
    return requests.groupBy(*REQUEST_KEYS, "reg_name", *_BOUND_COLUMNS).agg(
        F.min("reg_pos").alias("reg_pos"), F.count("*").alias("listings")
    )


def _in_requested_months() -> Column:
    return within_bounds(F.col("sj_code"), *map(F.col, _BOUND_COLUMNS))


def get_requested_nodes(names: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the data nodes matching ``get_requested_names`` from accepted responses with a ``compact_payload``."""
    latest_responses = get_latest_responses(answers).join(names, list(REQUEST_KEYS))
    payloads = answers.select("response_id", "nodes", "sj_labels").dropDuplicates(
        ["response_id"]
    )
    # Payloads are already partitioned by response_id, so the sort-merge join shuffles only the other side.
    nodes = flatten_compact_payload(
        payloads.join(latest_responses.hint("merge"), "response_id")
    )
    return nodes.filter(has_valid_cell_key() & _in_requested_months())


def answered_series(
    names: DataFrame, answers: DataFrame, catalog: DataFrame, **repair
) -> DataFrame:
    """Build the series for ``get_requested_names`` from each run's own responses.

    ``repair`` is forwarded to ``reconcile``. Payloads are shuffled once, by response. All later steps
    preserve that partitioning, so the flattened nodes are never shuffled.
    """
    keys = ("response_id", *REQUEST_KEYS, "reg_name", "reg_pos", "listings")
    figures = select_measures(get_requested_nodes(names, answers), catalog)
    aligned = align_measures(
        figures.withColumn("precedence", precedence()), keys, with_labels=True
    )
    return reconcile(aligned, keys, **repair)


def stored_series(
    names: DataFrame, figures: DataFrame, catalog: DataFrame, **repair
) -> DataFrame:
    """Build the series for ``get_requested_names`` from a store's highest-precedence ``figures``.

    All rows in ``names`` must have month bounds. Each series is reconciled once per distinct period,
    regardless of how many runs request it.
    """
    keys = [*SERIES_KEY, *_BOUND_COLUMNS]
    aligned = align_measures(select_measures(figures, catalog), with_labels=True)
    with_periods = aligned.join(
        allow_skew_join(names.select(*keys).distinct()), list(SERIES_KEY)
    )
    return allow_skew_join(
        reconcile(with_periods.filter(_in_requested_months()), keys, **repair)
    ).join(names, keys)
