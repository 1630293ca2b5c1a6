"""Streaming jobs over observations. A fetch may span micro-batches, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelflow.conventions import CELL_KEY, OBSERVATION_KEY, SERIES_KEY
from panelflow.jobs.series_table import reconcile_affected_series, prepare_figures
from panelflow.operators.cells import (
    PRECEDENCE_SCHEMA,
    extract_archive_candidates,
    get_latest_cells,
)
from panelflow.operators.indicators import select_measures
from panelflow.operators.regions import join_region_names
from panelflow.operators.revisions import compute_revision_factors
from panelflow.operators.splits import split_region
from panelflow.session import partition_for_windows
from panelflow.sinks.table_store import Table, TableStore
from panelflow.streaming.runtime import start_commit_stream

_CELL_VALUE_SCHEMA = (
    "reg_code STRING, energy_type STRING, zb_code STRING, sj_code STRING, value DOUBLE"
)

LATEST_CELLS = Table(
    "latest_cells",
    f"{_CELL_VALUE_SCHEMA}, {PRECEDENCE_SCHEMA}",
    key=CELL_KEY,
    order="precedence",
    group=SERIES_KEY,
)
ZONE_SERIES = Table(
    "zone_series",
    "reg_code STRING, energy_type STRING, sj_code STRING, zone STRING, reg_name STRING, value DOUBLE",
    key=(*SERIES_KEY, "sj_code", "zone"),
    group=SERIES_KEY,
)
READINGS = Table(
    "readings",
    f"{_CELL_VALUE_SCHEMA}, fetched_at TIMESTAMP, fetch_id BIGINT, earliness INT",
    key=OBSERVATION_KEY,
    order="earliness",
    lookup=SERIES_KEY,
)
ALERTS = Table(
    "alerts",
    "reg_code STRING, energy_type STRING, sj_code STRING, first_value DOUBLE, first_at TIMESTAMP,"
    " last_value DOUBLE, last_at TIMESTAMP, factor DOUBLE",
    key=(*SERIES_KEY, "sj_code"),
    lookup=SERIES_KEY,
)


def start_latest_cells(
    observations: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the latest value for each cell into ``LATEST_CELLS``.

    The table resolves conflicts by highest ``precedence``, so each batch upserts its latest rows without
    reading existing state, and a late row from an older fetch never overwrites a newer one.
    """

    def upsert_batch(store: TableStore, batch: DataFrame) -> None:
        store.write(LATEST_CELLS, get_latest_cells(batch))

    candidates = extract_archive_candidates(observations).select(
        *CELL_KEY, "precedence", "value"
    )
    return start_commit_stream(candidates, root, upsert_batch, interval)


def start_zone_series(
    observations: DataFrame,
    catalog: DataFrame,
    regions: DataFrame,
    ratios: DataFrame,
    root: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``ZONE_SERIES``: each batch reconciles affected series, joins region names and splits by zone."""

    def update_series(store: TableStore, batch: DataFrame) -> None:
        enriched = join_region_names(reconcile_affected_series(store, batch), regions)
        store.write(ZONE_SERIES, split_region(enriched, ratios))

    return start_commit_stream(
        prepare_figures(observations, catalog), root, update_series, interval
    )


def start_revision_alerts(
    observations: DataFrame,
    catalog: DataFrame,
    root: str,
    threshold: float = 0.05,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``ALERTS`` for monthly values whose relative revision exceeds ``threshold``.

    A late row can invalidate the first or last reading, so all readings are stored and the cells
    affected by a batch are re-evaluated. A large batch also re-evaluates the other cells in its
    buckets, which leaves their results unchanged and avoids a join.
    """

    def update_alerts(store: TableStore, batch: DataFrame) -> None:
        deduplicated = batch.groupBy(*OBSERVATION_KEY).agg(
            F.min_by("value", "node_pos").alias("value"),
            F.bitwise_not(F.min("node_pos")).alias("earliness"),
        )
        affected_keys = store.write(READINGS, deduplicated).select(*ALERTS.key)
        history = partition_for_windows(
            store.versions(READINGS, matching=affected_keys, exact=False), *ALERTS.key
        )
        factors = compute_revision_factors(
            history.withColumn("node_pos", F.bitwise_not("earliness"))
        )

        is_alert = F.coalesce(
            F.abs(F.col("factor") - 1) > threshold + 1e-9, F.lit(False)
        )
        active_alerts = store.read(ALERTS, matching=affected_keys, exact=False).select(
            *ALERTS.key, F.lit(True).alias("was_alert")
        )
        changes = factors.join(active_alerts, list(ALERTS.key), "left").filter(
            is_alert | F.col("was_alert")
        )
        store.write(ALERTS, changes, withdrawn=~is_alert)

    candidates = extract_archive_candidates(select_measures(observations, catalog))
    monthly_values = candidates.filter(
        (F.col("measure") == "cur") & F.col("value").isNotNull()
    )
    return start_commit_stream(
        monthly_values.select(*OBSERVATION_KEY, "node_pos", "value"),
        root,
        update_alerts,
        interval,
    )
