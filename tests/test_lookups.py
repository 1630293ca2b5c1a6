"""Tests for reading manually maintained region and ratio files. The malformed files are synthetic."""

import pytest

from panelflow.functions.csv_text import BYTE_ORDER_MARK
from panelflow.plans.lookups import queries
from panelflow.sources.ratio_files import read_ratio_file
from panelflow.sources.region_file import read_region_file
from panelflow.sinks.versions import read_current
from tests.builders import make_timestamp, collect_sorted, write_tables


def write_text_file(directory, content):
    path = directory / "file.csv"
    path.write_bytes(content.encode())
    return str(path)


def test_region_columns_are_resolved_by_name_and_read_as_strings(spark, tmp_path):
    path = write_text_file(
        tmp_path,
        f'{BYTE_ORDER_MARK}reg_name,note,reg_code\r\n"甲,""乙""",x,007\r\nNA,,1e3\r\n',
    )
    assert collect_sorted(read_region_file(spark, path)) == [
        (1, "007", '甲,"乙"', None),
        (2, "1e3", "NA", None),
    ]


def test_read_region_file_raises_on_missing_name_column(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks reg_name"):
        read_region_file(spark, write_text_file(tmp_path, "reg_code,name\n1,甲\n"))


def test_region_rows_round_trip_through_csv_and_last_duplicate_takes_precedence(
    spark, tmp_path
):
    names = ['"a', "b\nc", "d\r\ne", "#f", "g\\", 'h\\"i', "𠮷.`j`", "null"]
    rows = [
        (1, "\t01", "甲\N{IDEOGRAPHIC SPACE}", " "),
        (3, "02", "甲", "01"),
        (4, "02", "乙", None),
    ]
    rows += [(5, " ", "丙", None), (6, "03", None, None)]
    rows += [(10 + index, f"1{index}", name, None) for index, name in enumerate(names)]
    data_dir = write_tables(tmp_path / "data", region_codes=rows)

    assert collect_sorted(queries.scan_region_file(spark, data_dir, str(tmp_path))) == [
        (1, "01", "甲", None, False, True),
        (3, "02", "甲", "01", True, False),
        (4, "02", "乙", None, True, True),
        *[(*row, True, True) for row in rows[5:]],
    ]
    (csv_path,) = (tmp_path / "region_file").glob("*/*.csv")
    assert csv_path.read_text(encoding="utf-8").startswith(
        f"{BYTE_ORDER_MARK}line_no,reg_code,"
    )


def test_ratio_files_are_validated_and_quarantined_independently(spark, tmp_path):
    contents = [
        f'{BYTE_ORDER_MARK}note,coal_IME_ratio,"year",coal_IME_ratio\r\n\r\n'
        '"a,\n""b""", 1.5 ,\t99 ,7,8\r\n,x,99',
        "year,wind_IME_ratio\n2020\n",
        "year,wind_IME_ratio\n",
        "year\n2020\n2020.0\n",
        "wind_IME_ratio,year\n0.5\n",
        "Year\n2020\n",
        "",
        None,
    ]
    files = [
        (file_id, "01", make_timestamp(), content)
        for file_id, content in enumerate(contents)
    ]
    parsed_df = queries.scan_ratio_files(
        spark, write_tables(tmp_path / "data", ratio_files=files), str(tmp_path)
    )

    expected_errors = [
        (3, "bad_year"),
        (4, "bad_year"),
        *[(file_id, "no_year_column") for file_id in (5, 6, 7)],
    ]
    assert collect_sorted(parsed_df, "file_id", "line_no", "year", "coal", "fault") == [
        (0, 1, 99, 1.5, None),
        (0, 2, 99, None, None),
        (1, 1, 2020, None, None),
        *[(file_id, 0, None, None, error) for file_id, error in expected_errors],
    ]
    quarantined_rows = collect_sorted(
        read_current(spark, str(tmp_path / "quarantine")),
        "file_id",
        "fault",
        "csv_text",
    )
    assert quarantined_rows == [
        (file_id, error, contents[file_id]) for file_id, error in expected_errors
    ]


def test_latest_valid_ratio_file_fully_replaces_earlier_files(spark, tmp_path):
    files = [
        (
            1,
            "01",
            make_timestamp(5),
            "year,coal_IME_ratio,wind_IME_ratio\n2020,0.1,0.2\n2020,0.3,\n",
        ),
        (2, "01", make_timestamp(1), "year,coal_IME_ratio\n2019,0.9\n"),
        (3, "01", make_timestamp(9), "year\nsoon\n"),
        (4, "02", make_timestamp(1), "year,coal_IME_ratio\n2019,0.9\n"),
        (5, "02", make_timestamp(1), "year\n"),
    ]
    ratios_df = queries.ratios_by_energy(
        spark, write_tables(tmp_path, ratio_files=files)
    )
    expected = {
        "coal": 0.3,
        "generation": None,
        "solar": None,
        "thermal": 0.3,
        "wind": None,
    }
    assert collect_sorted(ratios_df) == [
        ("01", energy, 2020, ratio, 1) for energy, ratio in expected.items()
    ]


@pytest.mark.parametrize(
    ("content", "fault"), [("year\nlast\n", "bad_year"), ("", "no_year_column")]
)
def test_read_ratio_file_raises_on_invalid_file(spark, tmp_path, content, fault):
    with pytest.raises(ValueError, match=fault):
        read_ratio_file(spark, write_text_file(tmp_path, content))
