"""Track value revisions across fetches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.conventions import CELL_KEY, SERIES_KEY, MIN_USABLE_VALUE
from panelflow.functions.months import utc_date
from panelflow.functions.numbers import values_differ
from panelflow.operators.cells import get_fetch_readings
from panelflow.operators.joins import broadcast_if_small
from panelflow.operators.ordering import exact_median, keep_last, deduplicate_hot_groups
from panelflow.operators.reconcile import align_measures, reconcile
from panelflow.session import materialize

_VERSION_COLUMNS = (
    *CELL_KEY,
    "version_no",
    "value",
    "valid_from",
    "valid_to",
    "readings",
)


def _merge_into_versions(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's consecutive intervals with equal values into versions, numbered from 1.

    An interval may be a placeholder for ``skipped`` additional versions starting at ``skipped_from``.
    In that case it ends at ``skipped_from``, and their version numbers are reserved.
    """
    window = Window.partitionBy(*keys).orderBy("valid_from", "fetch_id")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    prev_skipped = F.lag("skipped").over(window)
    is_same_version = F.col("value").eqNullSafe(F.lag("value").over(window)) & (
        prev_skipped == 0
    )
    version_starts = intervals.withColumns(
        {
            "step": F.when(is_same_version, 0).otherwise(
                F.zeroifnull(prev_skipped) + 1
            ),
            "previous_end": F.coalesce(
                F.lag("skipped_from").over(window), "valid_from"
            ),
            "remaining": F.sum("readings").over(full_window)
            - F.sum("readings").over(running_window)
            + F.col("readings"),
        }
    ).filter(F.col("step") > 0)
    return version_starts.withColumns(
        {
            "version_no": F.sum("step").over(running_window).cast("int"),
            "versions": F.count("*").over(full_window),
            "next_step": F.lead("step").over(window),
            "valid_to": F.lead("previous_end").over(window),
            "readings": F.col("remaining") - F.lead("remaining", 1, 0).over(window),
        }
    )


def _merge_versions_by_day(intervals: DataFrame) -> DataFrame:
    """Apply ``_merge_into_versions`` to each cell in two stages: within each day, then across days.

    Only a day's first and last versions can span days, so the second stage processes at most two rows
    per cell and day. Interior versions are already final and are assigned the reserved version numbers.
    """
    day_keys = [*CELL_KEY, "day"]
    daily = _merge_into_versions(
        intervals.withColumn("day", utc_date("valid_from")), day_keys
    )
    daily = materialize(daily.select(*_VERSION_COLUMNS, "day", "fetch_id", "versions"))
    is_interior = (F.col("version_no") > 1) & (F.col("version_no") < F.col("versions"))
    precedes_interior = (F.col("version_no") == 1) & (F.col("versions") > 2)

    boundary_intervals = daily.filter(~is_interior).withColumns(
        {
            "skipped": F.when(precedes_interior, F.col("versions") - 2).otherwise(0),
            "skipped_from": F.when(precedes_interior, F.col("valid_to")),
        }
    )
    boundary_versions = _merge_into_versions(boundary_intervals, CELL_KEY)
    offsets = boundary_versions.filter(F.col("next_step") > 1).select(
        *CELL_KEY,
        utc_date("valid_to").alias("day"),
        (F.col("version_no") - 1).alias("offset"),
    )
    interior_versions = daily.filter(is_interior).join(offsets, day_keys)
    interior_versions = interior_versions.withColumn(
        "version_no", F.col("version_no") + F.col("offset")
    )
    return boundary_versions.select(*_VERSION_COLUMNS).union(
        interior_versions.select(*_VERSION_COLUMNS)
    )


def revision_history(candidates: DataFrame, busy_rows: int = 100_000) -> DataFrame:
    """Return every version of each cell with its ``value``, validity interval and number of ``readings``.

    A frequently fetched cell has too many readings for one task, so skewed series with more than
    ``busy_rows`` rows are processed per day. All other series are shuffled once, by series key.
    """

    def to_intervals(df: DataFrame) -> DataFrame:
        defaults = {
            "readings": F.lit(1),
            "skipped": F.lit(0),
            "skipped_from": F.lit(None).cast("timestamp"),
        }
        return (
            get_fetch_readings(df)
            .withColumnRenamed("fetched_at", "valid_from")
            .withColumns(defaults)
        )

    hot_keys = materialize(
        candidates.groupBy(*SERIES_KEY).count().filter(F.col("count") > busy_rows)
    )
    hot_key_count = hot_keys.count()
    if not hot_key_count:
        return _merge_into_versions(
            to_intervals(candidates.repartition(*SERIES_KEY)), CELL_KEY
        ).select(*_VERSION_COLUMNS)

    non_skewed, skewed = (
        candidates.join(
            broadcast_if_small(hot_keys, hot_key_count), list(SERIES_KEY), join_type
        )
        for join_type in ("left_anti", "left_semi")
    )
    non_skewed_versions = _merge_into_versions(
        to_intervals(non_skewed.repartition(*SERIES_KEY)), CELL_KEY
    )
    return non_skewed_versions.select(*_VERSION_COLUMNS).union(
        _merge_versions_by_day(to_intervals(skewed))
    )


def series_as_of(figures: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the reconciled series as of the end of each ``vintage`` (a UTC year with at least one fetch)."""
    fetch_year = F.year(utc_date("fetched_at"))
    vintages = (
        observations.select(fetch_year.alias("year"))
        .distinct()
        .agg(F.collect_list("year"))
    )

    cell_year_keys = [*SERIES_KEY, "sj_code", "measure", "fetch_year"]
    with_fetch_year = figures.withColumn("fetch_year", fetch_year).select(
        *cell_year_keys, "precedence", "value"
    )
    by_series = deduplicate_hot_groups(
        with_fetch_year, cell_year_keys, ["precedence"], SERIES_KEY
    ).repartition(*SERIES_KEY)
    latest_per_year = keep_last(by_series, cell_year_keys, ["precedence"]).drop(
        "precedence"
    )
    # Explode cells by vintage only after the last shuffle.
    by_vintage = (
        latest_per_year.withColumns(
            {"precedence": F.struct("fetch_year"), "vintage": vintages.scalar()}
        )
        .withColumn("vintage", F.explode_outer("vintage"))
        .filter(F.col("vintage") >= F.col("fetch_year"))
    )
    keys = (*SERIES_KEY, "vintage")
    return reconcile(align_measures(by_vintage, keys), keys)


def diff_series(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the monthly values in ``new`` that were ``inserted`` or ``updated`` relative to ``old``."""
    join_keys = [*SERIES_KEY, "sj_code"]
    old_values = old.select(
        *join_keys, F.col("value").alias("old_value"), F.lit("updated").alias("change")
    )
    joined = new.select(*join_keys, F.col("value").alias("new_value")).join(
        old_values, join_keys, "left"
    )
    is_changed = F.col("change").isNull() | values_differ(
        F.col("old_value"), F.col("new_value")
    )
    return joined.filter(is_changed).fillna({"change": "inserted"})


def _first_last_aggregates() -> list[Column]:
    reading = F.when(
        F.col("value") > MIN_USABLE_VALUE, F.struct("fetched_at", "fetch_id", "value")
    )
    first, last = F.min(reading), F.max(reading)
    return [
        F.count(reading).alias("readings"),
        first["value"].alias("first_value"),
        first["fetched_at"].alias("first_at"),
        last["value"].alias("last_value"),
        last["fetched_at"].alias("last_at"),
        (last["value"] / first["value"]).alias("factor"),
    ]


def compute_revision_factors(candidates: DataFrame) -> DataFrame:
    """Aggregate each cell's positive readings into their count, first, last and last/first ratio (``factor``).

    Cells without a positive reading are retained with null values.
    """
    return (
        get_fetch_readings(candidates).groupBy(*CELL_KEY).agg(*_first_last_aggregates())
    )


def revision_sizes(factors: DataFrame) -> DataFrame:
    """Summarize revision counts and factors by energy type and month, for cells with multiple readings."""
    keys = ["energy_type", "sj_code"]
    direction = F.signum(F.col("last_value") - F.col("first_value")).alias("direction")
    refetched = materialize(
        factors.filter(F.col("readings") > 1).select(*keys, "factor", direction)
    )
    totals = refetched.groupBy(*keys).agg(
        F.count("*").alias("cells"),
        F.count_if(F.col("direction") > 0).alias("revised_up"),
        F.count_if(F.col("direction") < 0).alias("revised_down"),
        F.avg("factor").alias("mean_factor"),
        F.max("factor").alias("max_factor"),
    )
    return totals.join(
        exact_median(refetched, keys, "factor", "median_factor"), keys
    ).select(
        *keys,
        "cells",
        "revised_up",
        "revised_down",
        "mean_factor",
        "median_factor",
        "max_factor",
    )
