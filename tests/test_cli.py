"""Tests for the command-line interface."""

import pytest

from panelflow import cli
from panelflow.registry import QUERIES
from tests.builders import (
    CUR,
    body,
    make_node,
    make_observation,
    make_response,
    collect_sorted,
    write_tables,
)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs ``report`` on wind responses for North (the split region) and South."""
    for code in ("150000", "007"):
        partition_dir = tmp_path / "bodies" / "energy_type=wind" / f"reg_code={code}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "answer.json").write_text(body([make_node(CUR, "202003", 2)]))
    (tmp_path / "regions.csv").write_text(
        "reg_code,reg_name\n150000,North\n007,South\n"
    )
    path_options = f"--outdir {tmp_path}/out --bodies {tmp_path}/bodies --regions-csv {tmp_path}/regions.csv"
    return lambda options: cli.main(
        f"report --layout vertical {path_options} {options}".split()
    )


def read_output_lines(out_dir, filename="MULTI_wind_2011_2023_VERTICAL.csv"):
    assert list(out_dir.rglob("*.csv")) == [out_dir / filename]
    return (out_dir / filename).read_text(encoding="utf-8-sig").splitlines()


def test_report_writes_earlier_energy_types_before_failing(report, tmp_path, capsys):
    (tmp_path / "ratios.csv").write_text("wind_IME_ratio,year\n0.25,2020\n")
    assert (
        report(
            f"--reg North --energies wind,solar --true-gwh --ratios-csv {tmp_path}/ratios.csv"
        )
        == 1
    )
    assert "solar: no_response (North)" in capsys.readouterr().err
    assert read_output_lines(tmp_path / "out") == [
        "Year,Month,North,North 蒙东,North 蒙西",
        "2020,3,200.0,50.0,150.0",
    ]


def test_report_requires_ratio_file_only_for_split_region(report, tmp_path, capsys):
    assert report("--reg South,North --energies wind") == 1
    assert "--ratios-csv" in capsys.readouterr().err
    assert report("--reg South --energies wind") == 0
    assert read_output_lines(tmp_path / "out") == ["Year,Month,South", "2020,3,2.0"]


def test_report_filters_stored_data_by_period_and_overwrites_output(spark, tmp_path):
    def run_report(value):
        response = make_response(
            2,
            body([make_node(CUR, "201903", 1), make_node(CUR, "202003", value)]),
            time_value="2011,-2023",
        )
        tables = {
            "responses": [response],
            "observations": [make_observation(1, 0, CUR, "202004", 4)],
        }
        data_dir = write_tables(
            tmp_path / f"data{value}", region_codes=[(1, "01", "甲", None)], **tables
        )
        options = f"--data {data_dir} --outdir {tmp_path}/out --reg 甲 --energies wind --layout vertical"
        assert cli.main(["report", *options.split(), "--time", "2020,-2020"]) == 0
        return read_output_lines(tmp_path / "out", "MULTI_wind_2020_2020_VERTICAL.csv")

    assert run_report(2) == ["Year,Month,甲", "2020,3,2.0", "2020,4,4.0"]
    assert run_report(3) == ["Year,Month,甲", "2020,3,3.0", "2020,4,4.0"]


def test_run_writes_result_as_parquet(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", region_codes=[(1, "01", "甲", None), (2, "02", "甲", None)]
    )
    assert (
        cli.main(
            [
                "run",
                "dedupe_lookup",
                "--data",
                data_dir,
                "--result",
                f"{tmp_path}/result",
            ]
        )
        == 0
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/result")) == [("甲", "02")]


def test_list_describes_every_query(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
