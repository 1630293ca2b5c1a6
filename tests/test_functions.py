"""Edge-case tests for column expressions."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from panelflow.functions import csv_text, months, numbers, text
from tests.builders import make_timestamp, make_df

pytestmark = pytest.mark.usefixtures("spark")

IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def apply_column_function(function, inputs, data_type="STRING"):
    df = make_df(f"given {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(function(F.col("given"))).collect()]


def assert_maps(function, cases):
    assert (
        dict(zip(cases, apply_column_function(function, cases), strict=True)) == cases
    )


def test_as_number_parses_only_finite_decimal_strings():
    valid = {
        "5.": 5.0,
        ".5": 0.5,
        "\t+12.50\r\n": 12.5,
        "-3E2": -300.0,
        "1e-12": 1e-12,
        "007": 7.0,
    }
    invalid = [
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "7f",
        "0x1F",
        "1,204.6",
        "12.5%",
        "１２",
        "1 2",
        None,
    ]
    assert_maps(
        numbers.as_number, valid | dict.fromkeys([*invalid, NO_BREAK_SPACE + "1"])
    )


def test_median_of_sorted_arrays():
    arrays = [[], [4.0], [1.0, 3.0], [1.0, 2.0, 9.0]]
    assert apply_column_function(numbers.sorted_median, arrays, "ARRAY<DOUBLE>") == [
        None,
        4.0,
        2.0,
        2.0,
    ]


def test_comma_list_keeps_duplicates_and_drops_blanks():
    padded = f"{IDEOGRAPHIC_SPACE}a b\t,,{NO_BREAK_SPACE},a b"
    assert_maps(
        text.comma_list,
        {padded: ["a b", "a b"], "甲，乙": ["甲，乙"], "": [], None: []},
    )


def test_tags_keep_ascii_letters_and_digits():
    assert_maps(
        text.tag_of, {"2011-2023": "2011_2023", "_最近 13 个月_x!": "13_x", "": ""}
    )


def test_path_labels_are_safe_and_distinct():
    labels = [
        "outputs",
        "../outputs",
        "outputs/",
        "a/b",
        "a_b",
        "",
        " ",
        "输出",
        "x" * 300,
        "x" * 301,
    ]
    names = apply_column_function(text.path_label, labels)
    assert names[0] == "outputs"
    assert len(set(names)) == len(labels)
    assert all(
        name.isascii() and 0 < len(name) < 100 and not set(name) & set("/. ")
        for name in names
    )


def test_is_month_accepts_only_valid_ascii_yyyymm():
    invalid = [
        "202013",
        "202000",
        "2020",
        "2020-02",
        "202001\n",
        "２０２００１",
        " 202001",
    ]
    assert_maps(
        months.is_month,
        {"000001": True, "202012": True} | dict.fromkeys(invalid, False),
    )


def test_month_numbers_round_trip():
    codes = ["000001", "099912", "202001", "999912"]
    assert (
        apply_column_function(
            lambda code: months.month_code(months.month_number(code)), codes
        )
        == codes
    )


def test_period_of_parses_label_and_month_bounds():
    assert_maps(
        months.period_of,
        {
            "2011,-2023": ("2011-2023", "201101", "202312"),
            " \"'2023,-2011'\" ": ("2023-2011", "202301", "201112"),
            "'\"2011,-2023\"'": ('"2011,-2023"', None, None),
            "2011, -2023": ("2011, -2023", None, None),
            "LAST13": ("LAST13", None, None),
            "": ("", None, None),
        },
    )


def test_month_and_month_start_use_utc():
    timestamps = [make_timestamp(-1), make_timestamp(0)]
    assert apply_column_function(months.utc_month, timestamps, "TIMESTAMP") == [
        "202312",
        "202401",
    ]
    month_starts = apply_column_function(
        lambda ts: F.unix_seconds(months.utc_month_start(ts)), timestamps, "TIMESTAMP"
    )
    assert month_starts == [
        make_timestamp(days=-31).timestamp(),
        make_timestamp().timestamp(),
    ]


def random_records(count):
    rng = random.Random(count)
    tokens = ['"', ",", "\n", "\r\n", " ", "a", "𠮷", "\\", "#"]
    return [
        [
            "".join(rng.choices(tokens, k=rng.randrange(4)))
            for _ in range(rng.randrange(2, 5))
        ]
        for _ in range(count)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_stdlib_csv_output(line_end):
    records = random_records(300)
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    content = csv_text.BYTE_ORDER_MARK + buffer.getvalue() + line_end
    parsed = apply_column_function(
        lambda col: F.transform(csv_text.split_csv_records(col), csv_text.csv_cells),
        [content],
    )
    assert parsed == [records]


def test_formatted_records_are_readable_by_stdlib_csv():
    records = random_records(200)
    lines = apply_column_function(
        lambda cells: csv_text.format_csv_record(
            F.transform(cells, csv_text.text_cell)
        ),
        records,
        "ARRAY<STRING>",
    )
    assert list(csv.reader(lines)) == records


def test_parses_long_records_without_truncation():
    record = ",".join(['"a""b"'] * 50_000)
    field_counts = apply_column_function(
        lambda col: F.size(csv_text.csv_cells(csv_text.split_csv_records(col)[0])),
        [record],
    )
    assert field_counts == [50_000]
