"""Input tables for a data directory, and the derived DataFrames shared by most queries."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.conventions import SERIES_KEY
from panelflow.functions.months import month_of
from panelflow.jobs.reporting import ReportInputs
from panelflow.operators.cells import extract_archive_candidates
from panelflow.operators.indicators import label_series, select_measures
from panelflow.operators.reconcile import (
    align_measures,
    attach_feb_cumulative,
    reconcile_for_analysis,
    reconcile,
)
from panelflow.operators.regions import (
    clean_region_lines,
    build_code_lookup,
    build_region_lookup,
    join_region_names,
)
from panelflow.operators.responses import allow_duplicate_json_keys
from panelflow.operators.splits import (
    get_latest_valid_files,
    ratios_by_energy,
    split_region,
)
from panelflow.session import size_session_for_input, rebalance_scan
from panelflow.sources.ratio_files import (
    inspect_ratio_files,
    ratio_lines,
    stored_ratio_lines,
)
from panelflow.sources.tables import read_table, table_path


@dataclass
class Dataset:
    """Lazy plans over the Parquet tables in ``data_dir``. Only ``rebalance_scan`` runs eagerly, on large archives."""

    spark: SparkSession
    data_dir: str
    archive: str = "observations"

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def session(self) -> SparkSession:
        """The session for processing the archive and responses, with tasks sized for the larger table."""
        return size_session_for_input(
            self.spark,
            table_path(self.data_dir, self.archive),
            table_path(self.data_dir, "responses"),
        )

    @cached_property
    def observations(self) -> DataFrame:
        """The archive of fetched observations."""
        scan = read_table(self.session, self.data_dir, self.archive)
        return rebalance_scan(scan, table_path(self.data_dir, self.archive))

    @cached_property
    def responses(self) -> DataFrame:
        """The stored API responses."""
        # A join with one of the caller's tables may parse the response bodies in the caller's session.
        allow_duplicate_json_keys(self.spark)
        return read_table(self.session, self.data_dir, "responses")

    @cached_property
    def catalog(self) -> DataFrame:
        """The catalog of known energy types."""
        return self.table("energy_catalog")

    @cached_property
    def region_lines(self) -> DataFrame:
        """The cleaned, valid lines of the region file."""
        return clean_region_lines(self.table("region_codes"))

    @cached_property
    def regions(self) -> DataFrame:
        """The lookup from region code to name and parent."""
        return build_region_lookup(self.region_lines)

    @cached_property
    def region_codes(self) -> DataFrame:
        """The lookup from region name to code."""
        return build_code_lookup(self.region_lines)

    @cached_property
    def split_ratios(self) -> DataFrame:
        """The ratios for the region that reports split into zones."""
        return ratios_by_energy(stored_ratio_lines(self.table("split_ratios")))

    @cached_property
    def uploaded_ratios(self) -> DataFrame:
        """The ratios from each region's latest valid ratio file."""
        latest_files = get_latest_valid_files(
            inspect_ratio_files(self.table("ratio_files"))
        )
        return ratios_by_energy(ratio_lines(latest_files), ["reg_code", "file_id"])

    @cached_property
    def figures(self) -> DataFrame:
        """The archive's monthly values and year-to-date totals, from all fetches."""
        return extract_archive_candidates(
            select_measures(self.observations, self.catalog)
        )

    def aligned(
        self,
        month_filter: Column | None = None,
        with_labels: bool = False,
        partition_by: Sequence[str] = SERIES_KEY,
    ) -> DataFrame:
        """Return the latest value of both measures per series and month, applying ``month_filter`` if set."""
        figures = (
            self.figures if month_filter is None else self.figures.filter(month_filter)
        )
        return align_measures(
            figures, with_labels=with_labels, partition_by=partition_by
        )

    @cached_property
    def totals(self) -> DataFrame:
        """The latest year-to-date totals, each with the February total for its year."""
        totals = align_measures(
            self.figures.filter(F.col("measure") == "cum"), partition_by=SERIES_KEY
        )
        return attach_feb_cumulative(totals)

    @cached_property
    def year_starts(self) -> DataFrame:
        """The January and February rows of ``aligned``, with the February year-to-date total."""
        return attach_feb_cumulative(self.aligned(month_of("sj_code") <= 2))

    def series(
        self, month_filter: Column | None = None, with_labels: bool = False
    ) -> DataFrame:
        """Return the reconciled series as published in reports."""
        series = reconcile(self.aligned(month_filter, with_labels))
        return label_series(series, self.catalog) if with_labels else series

    def zones(
        self, month_filter: Column | None = None, with_labels: bool = False
    ) -> DataFrame:
        """Return ``series`` for known regions, with region names and zone rows for the split region."""
        named_series = join_region_names(
            self.series(month_filter, with_labels), self.regions
        )
        return split_region(named_series, self.split_ratios)

    @cached_property
    def corrected(self) -> DataFrame:
        """The series reconciled for analysis, in GWh."""
        return reconcile_for_analysis(self.aligned())

    @cached_property
    def usable(self) -> DataFrame:
        """The rows of ``corrected`` with a positive value."""
        return self.corrected.filter("usable")

    @cached_property
    def usable_by_region(self) -> DataFrame:
        """``usable``, partitioned by region so that comparing energy types needs no further shuffle."""
        return reconcile_for_analysis(self.aligned(partition_by=["reg_code"])).filter(
            "usable"
        )

    @cached_property
    def report_inputs(self) -> ReportInputs:
        """The inputs for all stored report runs."""
        return ReportInputs(
            self.table("report_runs"),
            self.responses,
            self.region_lines,
            self.catalog,
            stored_ratio_lines(self.table("split_ratios")),
        )
