"""Load a directory tree of exported reports into one long-format table, using only file paths and contents."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.operators.report_figures import VALUE_READERS
from panelflow.session import materialize
from panelflow.sinks.report_files import list_report_files, read_report_lines
from panelflow.sinks.versions import replace_table


def load_report_tree(spark: SparkSession, reports_dir: str, root: str) -> DataFrame:
    """Load the values from all reports under ``reports_dir`` into the ``figures`` table and return it.

    Rows without a valid month go to ``quarantine``. Both tables are stored under ``root`` and fully
    overwritten, so reloading the same files is idempotent.
    """
    files = materialize(list_report_files(spark, reports_dir))
    values_by_kind = (
        read_values(read_report_lines(files.filter(F.col("kind") == kind), reports_dir))
        for kind, read_values in VALUE_READERS.items()
    )
    values = materialize(reduce(DataFrame.unionByName, values_by_kind))
    has_month = F.col("sj_code").isNotNull()
    replace_table(values.filter(~has_month).drop("sj_code"), f"{root}/quarantine")
    return replace_table(values.filter(has_month).drop("heading"), f"{root}/figures")
