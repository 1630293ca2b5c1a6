"""Test data builders. All regions, values and responses are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelflow.conventions import ENERGY_CATALOG
from panelflow.functions.months import calendar_columns
from panelflow.sources.tables import SCHEMAS

CUR, CUM = "A03010K01", "A03010K02"
CATALOG = [(energy, base, name) for energy, (base, name) in ENERGY_CATALOG.items()]


def make_timestamp(minutes: float = 0, days: int = 0) -> datetime:
    """Return a timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=days, minutes=minutes)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(schema: str, rows: list) -> DataFrame:
    """Build a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in selected.sort(*selected.columns).toArrow().to_pylist()
    ]


def write_tables(folder: Path, **tables: list) -> str:
    """Write all input tables to ``folder``, defaulting to the standard catalog and otherwise empty tables."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        rows = tables.get(name, CATALOG if name == "energy_catalog" else [])
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def make_observation(fetch_id, node_pos, zb_code, sj_code, value, **columns) -> dict:
    """Build an observation row. Defaults to wind in region 01, with fetches one minute apart."""
    return {
        "fetch_id": fetch_id,
        "node_pos": node_pos,
        "fetched_at": make_timestamp(fetch_id),
        "reg_code": "01",
        "energy_type": "wind",
        "zb_code": zb_code,
        "sj_code": sj_code,
        "raw_value": None if value is None else str(value),
    } | columns


def make_node(zb_code, sj_code, value) -> dict:
    """Build a data node in the service's response format."""
    dimensions = [
        {"wdcode": "zb", "valuecode": zb_code},
        {"wdcode": "sj", "valuecode": sj_code},
    ]
    return {"data": {"data": value}, "wds": dimensions}


def body(nodes=(), month_names=None) -> str:
    """Build a valid JSON response body."""
    labels = [
        {"code": code, "name": name} for code, name in (month_names or {}).items()
    ]
    return json.dumps(
        {
            "returndata": {
                "datanodes": nodes,
                "wdnodes": [{"wdcode": "sj", "nodes": labels}],
            }
        }
    )


def make_response(response_id, text, **columns) -> dict:
    """Build a response row. Defaults to run 1 and wind in region 01."""
    return {
        "response_id": response_id,
        "run_id": 1,
        "fetched_at": make_timestamp(response_id),
        "reg_code": "01",
        "energy_type": "wind",
        "time_value": "2011,-2023",
        "http_status": 200,
        "body": text,
    } | columns


def make_run(run_id, reg_names, energies="wind", **columns) -> dict:
    """Build a ``report_runs`` row with the given run parameters."""
    return {
        "run_id": run_id,
        "submitted_at": make_timestamp(run_id),
        "reg_names": reg_names,
        "energies": energies,
        "save_long": False,
    } | columns


def make_usable_series(
    values_by_region: dict, first_year: int = 2012, energy: str = "wind"
) -> DataFrame:
    """Build corrected series rows marked ``reported`` from each region's monthly values. None skips a month."""
    rows = [
        (
            code,
            energy,
            f"{first_year + index // 12}{index % 12 + 1:02}",
            float(gwh),
            "reported",
            None,
        )
        for code, values in values_by_region.items()
        for index, gwh in enumerate(values)
        if gwh is not None
    ]
    schema = "reg_code STRING, energy_type STRING, sj_code STRING, gwh DOUBLE, method STRING, cum DOUBLE"
    return make_df(schema, rows).withColumns(calendar_columns())
