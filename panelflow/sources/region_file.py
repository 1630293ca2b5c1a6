"""Read and write the manually maintained region lookup CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.functions.csv_text import BYTE_ORDER_MARK

_REQUIRED_COLUMNS = ("reg_code", "reg_name")

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_region_file(regions: DataFrame, path: str) -> None:
    """Write regions as UTF-8 CSV with a byte order mark (BOM) for spreadsheet compatibility.

    ``line_no`` is included so that row order can be restored after a parallel write.
    """
    first_column = regions.columns[0]
    with_bom = regions.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
    with_bom.write.options(**_CSV_OPTIONS).csv(path)


def read_region_file(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no``, ``reg_code``, ``reg_name`` and ``parent_code``, resolving columns by header name.

    Codes and names are read as strings. ``parent_code`` is optional. ``line_no`` is optional only
    if ``path`` is a single file, in which case rows are numbered in file order.
    """
    raw_regions = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path)
    missing_columns = [
        name for name in _REQUIRED_COLUMNS if name not in raw_regions.columns
    ]
    if missing_columns:
        raise ValueError(
            f"The header of the region file {path} lacks {' and '.join(missing_columns)}"
        )
    if "line_no" in raw_regions.columns:
        line_no = F.col("line_no").cast("bigint")
    elif len(raw_regions.inputFiles()) == 1:
        line_no = F.monotonically_increasing_id() + 1
    else:
        raise ValueError(
            f"{path} holds several region files, so they need a line_no column"
        )
    parent_code = (
        F.col("parent_code")
        if "parent_code" in raw_regions.columns
        else F.lit(None).cast("string")
    )
    return raw_regions.select(
        line_no.alias("line_no"), *_REQUIRED_COLUMNS, parent_code.alias("parent_code")
    )
