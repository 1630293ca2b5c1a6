"""Load the lookup tables that reports depend on, and find missing entries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.conventions import RATIO_COLUMNS, SERIES_KEY
from panelflow.operators import hierarchy, regions, splits
from panelflow.operators.archive_audits import extract_key_references, unknown_keys
from panelflow.operators.runs import parse_runs
from panelflow.plans.dataset import Dataset
from panelflow.session import new_scratch_path
from panelflow.sinks.versions import next_version_path, replace_table
from panelflow.sources.ratio_files import inspect_ratio_files, ratio_lines
from panelflow.sources.region_file import read_region_file, write_region_file


def scan_region_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the region lines to CSV, read them back, and flag the lines used by the two lookups."""
    path = next_version_path(
        spark, f"{out_dir or new_scratch_path(spark, 'regions')}/region_file"
    )
    write_region_file(Dataset(spark, data_dir).table("region_codes"), path)
    return regions.flag_effective_lines(
        regions.clean_region_lines(read_region_file(spark, path))
    )


def dedupe_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region name-to-code lookup, keeping the last line for duplicate names."""
    return Dataset(spark, data_dir).region_codes


def region_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each region's root ancestor at any depth, flagging broken parent links and cycles."""
    return hierarchy.region_ancestry(Dataset(spark, data_dir).regions).drop("shortcuts")


def scan_ratio_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse all uploaded ratio files into lines, writing invalid files in full to the ``quarantine`` table."""
    files = Dataset(spark, data_dir).table("ratio_files")
    inspected_files = inspect_ratio_files(files)
    invalid_files = inspected_files.filter(F.col("fault").isNotNull()).select(
        *files.columns, "fault"
    )
    replace_table(
        invalid_files, f"{out_dir or new_scratch_path(spark, 'ratio-files')}/quarantine"
    )
    return ratio_lines(inspected_files).select(
        "file_id", "line_no", "reg_code", "year", *RATIO_COLUMNS, "fault"
    )


def ratios_by_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's latest valid ratio file as a lookup keyed by energy type and year."""
    return Dataset(spark, data_dir).uploaded_ratios.select(
        *SERIES_KEY, "year", "ratio", "file_id"
    )


def extrapolate_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing ratios from each region's trend, within and just beyond its file's year range."""
    ratios = Dataset(spark, data_dir).uploaded_ratios
    # Coal is only the name of the ratio applied to thermal output; it has no series to split.
    return splits.extrapolate_ratios(ratios.filter(F.col("energy_type") != "coal"))


def find_unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find region and energy type keys in requests and stored data that are missing from the lookups."""
    dataset = Dataset(spark, data_dir)

    def to_key_arrays(*key_cols: str) -> dict[str, Column]:
        return {key_col: F.array(key_col) for key_col in key_cols}

    requested_keys = {"reg_name": F.col("reg_names"), "energy_type": F.col("energies")}
    fetches = dataset.observations.select("fetch_id", *SERIES_KEY).distinct()
    key_references = [
        extract_key_references(
            parse_runs(dataset.table("report_runs")),
            "report_runs",
            "run_id",
            requested_keys,
        ),
        extract_key_references(
            dataset.responses, "responses", "response_id", to_key_arrays(*SERIES_KEY)
        ),
        extract_key_references(
            fetches, "observations", "fetch_id", to_key_arrays(*SERIES_KEY)
        ),
        extract_key_references(
            dataset.table("ratio_files"),
            "ratio_files",
            "file_id",
            to_key_arrays("reg_code"),
        ),
    ]
    return unknown_keys(key_references, dataset.region_lines, dataset.catalog)
