"""Command-line interface to list queries, run a query, or write the reports for a single request."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow import filesystem
from panelflow.conventions import (
    DEFAULT_ENERGIES,
    DEFAULT_LAYOUT,
    DEFAULT_OUTDIR,
    DEFAULT_TIME_VALUE,
    GWH_PER_UNIT,
    SPLIT_REGION_CODE,
)
from panelflow.functions.text import comma_list
from panelflow.jobs.delivery import export_single_run
from panelflow.jobs.reporting import (
    ReportInputs,
    validate_runs_against_store,
    create_single_run,
)
from panelflow.operators.regions import clean_region_lines, build_code_lookup
from panelflow.registry import QUERIES
from panelflow.session import RECOMMENDED_SETTINGS
from panelflow.sources.ratio_files import read_ratio_file, stored_ratio_lines
from panelflow.sources.region_file import read_region_file
from panelflow.sources.response_files import read_body_files
from panelflow.sources.tables import (
    empty_table,
    read_table,
    standard_catalog,
    table_path,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelflow", description="Monthly regional power statistics."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )

    run_parser = subparsers.add_parser(
        "run", help="run a query over a folder of tables"
    )
    run_parser.set_defaults(command=_run_query)
    run_parser.add_argument("query", choices=QUERIES, metavar="QUERY")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--outdir", help="where a query that writes keeps its files and tables"
    )
    run_parser.add_argument(
        "--result",
        help="new folder for the result as Parquet; else a few rows are shown",
    )

    report_parser = subparsers.add_parser(
        "report", help="write the CSV reports of one request"
    )
    report_parser.set_defaults(command=_run_report)
    report_parser.add_argument(
        "--reg", required=True, help="comma list of region names"
    )
    report_parser.add_argument(
        "--energies", default=DEFAULT_ENERGIES, help="comma list of energies"
    )
    report_parser.add_argument(
        "--time", default=DEFAULT_TIME_VALUE, help="like 2011,-2023, 2022 or LAST13"
    )
    report_parser.add_argument(
        "--start", default="", help="first month to keep, as YYYYMM"
    )
    report_parser.add_argument(
        "--end", default="", help="last month to keep, as YYYYMM"
    )
    report_parser.add_argument(
        "--layout", default=DEFAULT_LAYOUT, choices=["wide", "vertical"]
    )
    report_parser.add_argument(
        "--save-long", action="store_true", help="add a file with a line per value"
    )
    report_parser.add_argument(
        "--outdir", default=DEFAULT_OUTDIR, help="where the reports go"
    )
    report_parser.add_argument(
        "--true-gwh", action="store_true", help="convert from the service's unit"
    )
    report_parser.add_argument(
        "--reset-yearly", action="store_true", help="take no differences across years"
    )
    input_group = report_parser.add_argument_group(
        "inputs", "Each file replaces its table in --data."
    )
    input_group.add_argument("--data", help="folder of the input tables")
    input_group.add_argument(
        "--bodies", help="downloads in energy_type=…/reg_code=… folders"
    )
    input_group.add_argument("--regions-csv", help="region file")
    input_group.add_argument(
        "--ratios-csv", help="ratio file; needed only for the split region"
    )
    return parser


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("panelflow")
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def _list_queries(options: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    query = QUERIES[options.query]
    output_kwargs = {"out_dir": options.outdir} if options.outdir else {}
    if output_kwargs and "out_dir" not in inspect.signature(query).parameters:
        raise ValueError(f"{options.query} writes nothing itself; use --result")
    result = query(_get_spark_session(), options.data, **output_kwargs)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show()


def _is_split_region_requested(region_names: str, region_lines: DataFrame) -> bool:
    requested_regions = build_code_lookup(region_lines).filter(
        F.array_contains(comma_list(F.lit(region_names)), F.col("reg_name"))
    )
    return not requested_regions.filter(
        F.col("reg_code") == SPLIT_REGION_CODE
    ).isEmpty()


def _load_report_inputs(
    spark: SparkSession, options: argparse.Namespace
) -> ReportInputs:
    def read_input_table(name: str, override_flag: str) -> DataFrame:
        if not options.data:
            raise ValueError(f"Give {override_flag} or --data")
        return read_table(spark, options.data, name)

    if options.bodies:
        responses = read_body_files(spark, options.bodies, options.time)
    else:
        responses = read_input_table("responses", "--bodies")
    if options.regions_csv:
        region_lines = clean_region_lines(read_region_file(spark, options.regions_csv))
    else:
        region_lines = clean_region_lines(
            read_input_table("region_codes", "--regions-csv")
        )
    if options.ratios_csv:
        ratio_lines = read_ratio_file(spark, options.ratios_csv)
    elif options.data or _is_split_region_requested(options.reg, region_lines):
        ratio_lines = stored_ratio_lines(
            read_input_table("split_ratios", "--ratios-csv")
        )
    else:
        ratio_lines = stored_ratio_lines(empty_table(spark, "split_ratios"))
    catalog = (
        read_table(spark, options.data, "energy_catalog")
        if options.data
        else standard_catalog(spark)
    )

    run = create_single_run(
        spark,
        options.reg,
        options.energies,
        options.time,
        options.start,
        options.end,
        options.layout,
        options.save_long,
    )
    reconcile_options = {
        "unit_factor": GWH_PER_UNIT if options.true_gwh else 1.0,
        "reset_yearly": options.reset_yearly,
    }
    return ReportInputs(
        run, responses, region_lines, catalog, ratio_lines, reconcile_options
    )


def _run_report(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    use_archive = options.data and not options.bodies
    if use_archive and filesystem.exists(
        spark, table_path(options.data, "observations")
    ):
        observations = read_table(spark, options.data, "observations")
    else:
        observations = empty_table(spark, "observations")
    inputs = _load_report_inputs(spark, options)
    validated_runs = validate_runs_against_store(
        inputs, observations, options.outdir, must_be_fetched=True
    )
    written_files = export_single_run(validated_runs, options.outdir)
    written_files.select("path", "line_count", "column_count", "value_count").sort(
        "path"
    ).show(truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except ValueError as error:
        print(f"panelflow: {error}", file=sys.stderr)
        return 1
    return 0
