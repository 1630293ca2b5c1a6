"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from panelflow.conventions import ENERGY_CATALOG

SCHEMAS = {
    "observations": (
        "fetch_id BIGINT, node_pos INT, fetched_at TIMESTAMP, reg_code STRING, energy_type STRING,"
        " zb_code STRING, zb_name STRING, sj_code STRING, sj_name STRING, raw_value STRING"
    ),
    "responses": (
        "response_id BIGINT, run_id BIGINT, fetched_at TIMESTAMP, reg_code STRING,"
        " energy_type STRING, time_value STRING, http_status INT, body STRING"
    ),
    "report_runs": (
        "run_id BIGINT, submitted_at TIMESTAMP, reg_names STRING, energies STRING,"
        " time_value STRING, start_month STRING, end_month STRING, layout STRING,"
        " save_long BOOLEAN, outdir STRING"
    ),
    "region_codes": "line_no BIGINT, reg_code STRING, reg_name STRING, parent_code STRING",
    "split_ratios": (
        "line_no BIGINT, ratio_year INT, wind_ime_ratio STRING, solar_ime_ratio STRING,"
        " coal_ime_ratio STRING, generation_ime_ratio STRING"
    ),
    "ratio_files": "file_id BIGINT, reg_code STRING, uploaded_at TIMESTAMP, csv_text STRING",
    "energy_catalog": "energy_type STRING, base STRING, cn STRING",
    "holiday_calendar": "line_no BIGINT, holiday_date DATE",
}
SCHEMAS["holiday_observations"] = SCHEMAS["observations"]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, either a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the schema of an input table."""
    return spark.createDataFrame([], SCHEMAS[name]).limit(0)


def standard_catalog(spark: SparkSession) -> DataFrame:
    """Return the default catalog of the service's energy types, for use without a stored ``energy_catalog``."""
    rows = [(energy, base, name) for energy, (base, name) in ENERGY_CATALOG.items()]
    return spark.createDataFrame(rows, SCHEMAS["energy_catalog"])
