"""Check queries against hand-computed results on small synthetic inputs covering ties, nulls, gaps and thresholds."""

from itertools import count
from typing import NamedTuple

import pytest

from panelflow.conventions import ENERGY_CATALOG
from panelflow.registry import QUERIES
from tests.builders import (
    CATALOG,
    CUM,
    CUR,
    make_timestamp,
    body,
    make_node,
    make_observation,
    make_response,
    make_run,
    collect_sorted,
    write_tables,
)

POSITION_COUNTER = count()
SUFFIXES = {"cur": "01", "cum": "02", "growth": "03"}
REGION_CODE_ROWS = [(1, "01", "甲", None)]
WIND_SERIES_KEY = ("01", "wind")


class Example(NamedTuple):
    tables: dict[str, list]
    expected: list[tuple]
    shown: str = "true"


def figures(reg_code="01", energy="wind", fetch=1, when=None, label=None, **measures):
    """Build observation rows from a month-to-value mapping for each measure."""
    columns = {
        "reg_code": reg_code,
        "energy_type": energy,
        "sj_name": label,
        "fetched_at": when or make_timestamp(fetch),
    }
    indicator_prefix = ENERGY_CATALOG.get(energy, ("",))[0]
    return [
        make_observation(
            fetch,
            next(POSITION_COUNTER),
            indicator_prefix + SUFFIXES[measure],
            str(month),
            value,
            **columns,
        )
        for measure, values_by_month in measures.items()
        for month, value in values_by_month.items()
    ]


def archive(*observation_batches, **tables):
    return {
        "observations": [row for batch in observation_batches for row in batch],
        **tables,
    }


def year(yr, value, months=range(1, 13)):
    return {100 * yr + month: value for month in months}


def make_ratio_file_rows(*lines):
    return [
        (
            1,
            "01",
            make_timestamp(0),
            "\n".join(["year,wind_IME_ratio,solar_IME_ratio", *lines]),
        )
    ]


MARCH_ARCHIVE = archive(
    figures(cur={100 * yr + 3: 8 for yr in range(2018, 2023)}),
    figures("02", cur={202003: 8}),
    ratio_files=make_ratio_file_rows("2019,0.25,", "2020,,", "2021,1.5,", "2022,0,"),
)
THIRTEEN_MONTH_ROWS = figures(
    "02", growth=year(2024, None, range(4, 13)) | year(2025, None, range(1, 5))
)

EXAMPLES = {
    "attach_indicator_codes": Example(
        {
            "report_runs": [make_run(1, "甲,甲,无", "wind,coal,wind")],
            "region_codes": REGION_CODE_ROWS,
        },
        [(1, "wind", "01", "cum", CUM), (1, "wind", "01", "cur", CUR)],
    ),
    "find_unknown_keys": Example(
        archive(
            figures(energy="hydro", cur=year(2020, 1)),
            report_runs=[
                make_run(1, " 甲,无,无", "Wind"),
                make_run(2, "无", "coal,wind"),
            ],
            responses=[make_response(1, None, reg_code="99")] * 2,
            ratio_files=[(1, " 01", make_timestamp(0), "")],
            region_codes=REGION_CODE_ROWS,
        ),
        [
            ("observations", "energy_type", "hydro", 1),
            ("ratio_files", "reg_code", " 01", 1),
            ("report_runs", "energy_type", "Wind", 1),
            ("report_runs", "energy_type", "coal", 1),
            ("report_runs", "reg_name", "无", 2),
            ("responses", "reg_code", "99", 1),
        ],
    ),
    "month_axis": Example(
        archive(
            figures(cur={202002: 1}, label="2月"),
            figures(cur={202010: 1}, label="10月"),
            figures("02", cur={202002: None}),
            figures("03", cum={202002: 0}, label=""),
        ),
        [
            ("wind", "202002", "", 2, 1, 2),
            ("wind", "202002", "2月", 1, 1, 2),
            ("wind", "202010", "10月", 1, 2, 1),
        ],
    ),
    "pivot_months": Example(
        archive(figures(cur={201903: None, 202003: 0, 202004: None, 202012: -2})),
        [(*WIND_SERIES_KEY, 2020, None, None, 0, *[None] * 8, -2)],
    ),
    "last_n_months": Example(
        archive(
            figures(cum={202403: 30, 202404: 45, 202405: 65}),
            figures("03", cur={202403: 1}),
            THIRTEEN_MONTH_ROWS,
        ),
        [(*WIND_SERIES_KEY, "202404", 13, 45), (*WIND_SERIES_KEY, "202405", 12, 20)],
    ),
    "union_series": Example(
        archive(
            figures(cum={202003: 30, 202004: 45}),
            responses=[make_response(1, body([make_node(CUM, "202004", 45)]))] * 2,
        ),
        [
            ("observations", *WIND_SERIES_KEY, "202003", 30),
            ("observations", *WIND_SERIES_KEY, "202004", 15),
            ("responses", *WIND_SERIES_KEY, "202004", 45),
        ],
    ),
    "extrapolate_ratios": Example(
        {
            "ratio_files": make_ratio_file_rows(
                "2010,0,0.1", "2011,1.5,0.2", "2012,0.5,", "2014,1,"
            )
        },
        [
            (*WIND_SERIES_KEY, 2011, 3, 0.25),
            (*WIND_SERIES_KEY, 2013, 3, 0.75),
            (*WIND_SERIES_KEY, 2015, 3, 1),
            (*WIND_SERIES_KEY, 2016, 3, 1),
        ],
    ),
    "label_dictionary": Example(
        {
            "responses": [
                make_response(
                    fetch_id,
                    body([], {"202001": label}),
                    fetched_at=make_timestamp(minute),
                )
                for fetch_id, minute, label in [
                    (1, 5, "new"),
                    (2, 5, None),
                    (3, 1, "old"),
                    (3, 1, "old"),
                ]
            ]
        },
        [("sj", "202001", None, 2, 3, make_timestamp(1), make_timestamp(5))],
    ),
    "series_as_of": Example(
        archive(
            figures(fetch=2, when=make_timestamp(-1), cur={202001: 0}),
            figures(when=make_timestamp(0), cum={202002: 185}),
        ),
        [
            (2023, *WIND_SERIES_KEY, "202001", 0),
            (2024, *WIND_SERIES_KEY, "202001", 100),
            (2024, *WIND_SERIES_KEY, "202002", 185),
        ],
    ),
    "revision_sizes": Example(
        archive(
            *(
                figures(str(reg_code), fetch=fetch_id, cur={202003: value})
                for reg_code, values in enumerate(
                    [(10, 20), (0, 10, 5, None), (10, 99, 10), (10, 40), (10, 0)]
                )
                for fetch_id, value in enumerate(values)
            )
        ),
        [("wind", "202003", 4, 2, 1, 1.875, 1.5, 4)],
    ),
    "published_growth_audit": Example(
        archive(
            figures(
                cur=year(2019, 100, [3, 4]) | year(2020, 150),
                growth={202003: 49, 202004: 48.5, 202005: 9},
            )
        ),
        [(*WIND_SERIES_KEY, "202004", "cur", 150, 100, 48.5, 50, 148.5)],
    ),
    "approx_busiest_series": Example(
        archive(
            *(
                figures(reg_code, cur={2020: 1}) * row_count
                for reg_code, row_count in {"01": 986, "02": 10, "03": 4}.items()
            )
        ),
        [(*WIND_SERIES_KEY, 986, 1000), ("02", "wind", 10, 1000)],
    ),
    "range_edge_effects": Example(
        archive(
            figures(cum={201012: 1200, 201101: 100, 202403: 30, 202404: 45}),
            THIRTEEN_MONTH_ROWS,
        ),
        [
            ("2011-2023", *WIND_SERIES_KEY, "201101", 100, -1100),
            ("LAST13", *WIND_SERIES_KEY, "202404", 45, 15),
        ],
    ),
    "split_listed_regions": Example(
        MARCH_ARCHIVE,
        [
            (*WIND_SERIES_KEY, "201803", 8, None, "no_line", None, None),
            (*WIND_SERIES_KEY, "201903", 8, 0.25, "ok", 2, 6),
            (*WIND_SERIES_KEY, "202003", 8, None, "no_number", None, None),
            (*WIND_SERIES_KEY, "202103", 8, 1.5, "out_of_range", 12, -4),
            (*WIND_SERIES_KEY, "202203", 8, 0, "ok", 0, 8),
        ],
    ),
    "split_with_carried_ratios": Example(
        MARCH_ARCHIVE,
        [
            (*WIND_SERIES_KEY, "201803", None, None, None, None),
            *[
                (*WIND_SERIES_KEY, month, 2019, 0.25, 200, 600)
                for month in ("201903", "202003", "202103")
            ],
            (*WIND_SERIES_KEY, "202203", 2022, 0, 0, 800),
        ],
    ),
    "national_totals": Example(
        archive(
            *(
                figures(reg_code, cur={202003: value})
                for reg_code, value in {"01": 3, "b": 1, "c": 0, "d": 5}.items()
            ),
            figures("unlisted", cur={202003: 7}),
            region_codes=[
                *REGION_CODE_ROWS,
                (2, "b", "乙", ""),
                (3, "b", "丙", ""),
                (4, "c", "丁", ""),
                (5, "d", "子", "01"),
            ],
        ),
        [("wind", "202003", 400, 2, 1, 0.75)],
    ),
    "top_regions": Example(
        archive(
            *(
                figures(str(reg_code), cur=year(2020, value))
                for reg_code, value in enumerate([1, 1.0000001, 2, 1])
            ),
            figures("4", cur=year(2020, 9, range(1, 12))),
            figures("unlisted", cur=year(2020, 9)),
            region_codes=[
                (reg_code, str(reg_code), f"R{reg_code}", None) for reg_code in range(5)
            ],
        ),
        [
            ("", "wind", 2020, 1, "2", "R2", 2400, 0.4),
            ("", "wind", 2020, 2, "0", "R0", 1200, 0.2),
            ("", "wind", 2020, 3, "1", "R1", 1200.00012, 0.2),
        ],
    ),
    "repair_summary": Example(
        archive(
            figures(
                cur=year(2020, 0, [1, 2, 4]),
                cum={202002: 185, 202003: 100, 202006: None, 202007: 500},
            )
        ),
        [
            ("wind", 2020, method, 1, 1, int(method == "difference"))
            for method in (
                "cumulative",
                "difference",
                "february_repaired",
                "january_repaired",
                "none",
                "reported",
            )
        ],
    ),
    "jan_feb_repair_audit": Example(
        archive(
            figures(cum={100 * yr + 2: 185 for yr in range(2019, 2023)}),
            figures(cur={201901: 0, 201902: 90, 202001: 100, 202002: 85.004}),
            figures(cur={202101: 0, 202102: 0, 202201: 100, 202202: 84.994}),
        ),
        [
            (*WIND_SERIES_KEY, 2019, 100, 90, 185, 5, False, True),
            (*WIND_SERIES_KEY, 2022, 100, 84.994, 185, -0.006, True, True),
        ],
    ),
    "year_total_audit": Example(
        archive(
            figures(
                cur=year(2018, 1.01)
                | year(2019, 1.011)
                | year(2020, 1)
                | {202012: 0, 202112: 1}
            ),
            figures(cum={201812: 12, 201912: 12, 202012: 11, 202112: 0}),
        ),
        [
            (*WIND_SERIES_KEY, 2018, 12, 1212, 1200, 1.01, "ok"),
            (*WIND_SERIES_KEY, 2019, 12, 1213.2, 1200, 1.011, "mismatch"),
            (*WIND_SERIES_KEY, 2020, 11, 1100, 1100, 1, "incomplete"),
            (*WIND_SERIES_KEY, 2021, 1, 100, None, None, "no_total"),
        ],
    ),
    "cumulative_decreases": Example(
        archive(
            figures(
                cum={
                    201912: 90,
                    202002: 20,
                    202003: 20,
                    202004: 0,
                    202005: None,
                    202006: 15,
                    202007: -1,
                }
            )
        ),
        [
            (*WIND_SERIES_KEY, "202006", 15, "202003", 20, 5),
            (*WIND_SERIES_KEY, "202007", -1, "202006", 15, 16),
        ],
    ),
    "series_coverage": Example(
        archive(
            figures(cur={201911: 1, 202001: 1, 202003: 0}),
            figures(energy="solar", fetch=7, cur={202013: 1}),
            figures("unlisted", cur={202104: 1}),
            region_codes=REGION_CODE_ROWS,
        ),
        [
            ("01", "generation", "甲", 0, None, None, None, None),
            ("01", "solar", "甲", 0, None, None, None, make_timestamp(7)),
            ("01", "thermal", "甲", 0, None, None, None, None),
            (*WIND_SERIES_KEY, "甲", 2, "201911", "202001", 15, make_timestamp(1)),
        ],
    ),
    "refetch_plan": Example(
        archive(
            figures(
                cur={201812: 1}
                | year(2019, 1)
                | {201907: 0}
                | year(2021, 1)
                | {202202: 1}
            ),
            region_codes=REGION_CODE_ROWS,
            energy_catalog=[row for row in CATALOG if row[0] == "wind"],
        ),
        [(*WIND_SERIES_KEY, "2019,-2020", 13), (*WIND_SERIES_KEY, "2022,-2022", 1)],
    ),
    "feb_weight_backtest": Example(
        archive(
            figures(cur={201901: 100, 202001: 50, 202101: 0, 202201: 200}),
            figures(cum={100 * yr + 2: 200 for yr in range(2019, 2023)}),
        ),
        [
            ("wind", 70, 2, 13 / 17, 13 / 17, 80 / 51),
            ("wind", 110, 2, 10 / 21, 10 / 21, 80 / 63),
        ],
        shown="weight_pct NOT BETWEEN 75 AND 105",
    ),
    "fit_growth_trend": Example(
        archive(
            *(
                figures(
                    cur={
                        100 * (2015 + n) + month: month * 1.1**n
                        for month in range(1, 13)
                    }
                )
                for n in (0, 1, 4)
            ),
            figures(
                "02",
                cur=year(2018, 1) | year(2019, 1) | year(2020, 1, range(1, 12)),
                cum={202012: 12},
            ),
        ),
        [(*WIND_SERIES_KEY, 36, 1.1, 1)],
    ),
    "energy_mix": Example(
        archive(
            figures(energy="generation", cur={202003: 10, 202004: 2, 202006: 1}),
            figures(energy="thermal", cur={202003: 6, 202004: 0}),
            figures(energy="solar", cur={202003: 1}),
            figures(cur=year(2020, 3, [3, 4, 5])),
        ),
        [
            ("01", "202003", 1000, 600, 300, 100, 0.4, 0.6, False),
            ("01", "202004", 200, None, 300, None, None, None, True),
            ("01", "202005", None, None, 300, None, None, None, None),
            ("01", "202006", 100, None, None, None, None, None, False),
        ],
    ),
    "period_totals": Example(
        archive(
            figures(cur={202001: 1, 202002: 2, 202004: -1}, cum={202002: 3, 202003: 7})
        ),
        [
            (*WIND_SERIES_KEY, 2020, 0, 3, 1, 700, False),
            (*WIND_SERIES_KEY, 2020, 1, 3, 1, 700, True),
            (*WIND_SERIES_KEY, 2020, 2, 0, 0, None, False),
        ],
    ),
    "series_gaps": Example(
        archive(
            figures(
                cur={
                    201909: 0,
                    201910: 1,
                    201911: None,
                    201912: -1,
                    202003: 1,
                    202004: 1,
                    202005: None,
                }
            )
        ),
        [(*WIND_SERIES_KEY, "201911", "202002", 4, 2, 1, 1)],
    ),
    "outlier_months": Example(
        archive(
            figures(
                cur=year(2020, 1, range(1, 8)) | {202001: 3.1, 202004: 3, 202007: 0.3}
            ),
            figures("02", cur=year(2020, 1, [2, 3, 4, 5, 6, 8]) | {202001: 99}),
        ),
        [
            (*WIND_SERIES_KEY, "202001", 310, 100, "high", "reported"),
            (*WIND_SERIES_KEY, "202007", 30, 100, "low", "reported"),
        ],
    ),
    "year_on_year_growth": Example(
        archive(figures(cur=year(2019, 1) | year(2020, 2) | {202102: 4})),
        [
            (*WIND_SERIES_KEY, "202011", 200, 1, 2, 2300, None),
            (*WIND_SERIES_KEY, "202012", 200, 1, 2, 2400, 2),
            (*WIND_SERIES_KEY, "202102", 400, None, 2, None, None),
        ],
        shown="sj_code >= '202011'",
    ),
    "clean_monthly_panel": Example(
        archive(
            figures(
                cur=year(2020, 1, range(1, 10))
                | {202010: 50, 202012: 0, 202101: 2.6, 202102: -1}
            ),
            figures(cum={202010: 11}),
        ),
        [
            (*WIND_SERIES_KEY, "202009", 100, "reported", 100),
            (*WIND_SERIES_KEY, "202010", 200, "from_total", 5000),
            (*WIND_SERIES_KEY, "202011", 220, "interpolated", None),
            (*WIND_SERIES_KEY, "202012", 240, "interpolated", 0),
            (*WIND_SERIES_KEY, "202101", 260, "reported", 260),
        ],
        shown="sj_code >= '202009'",
    ),
    "report_from_store": Example(
        archive(
            figures(fetch=5, cum={201912: 9, 202003: 30, 202004: 40}),
            figures("02", growth={202005: None}),
            responses=[
                make_response(
                    1,
                    body([make_node(CUM, "202004", 45)]),
                    run_id=None,
                    fetched_at=make_timestamp(5),
                ),
                make_response(2, body([make_node(CUM, "202003", 0)])),
                make_response(9, body([make_node(CUM, "202003", 0)]), http_status=500),
            ],
            report_runs=[
                make_run(run_id, "甲", "wind,solar", time_value=period)
                for run_id, period in enumerate(
                    ["2020", "LAST2", "LAST0", "2021,-2019", "LAST99", "whenever"]
                )
            ],
            region_codes=REGION_CODE_ROWS,
        ),
        [
            (run_id, "wind", "甲", "whole", str(month), "01", value)
            for run_id, values_by_month in [
                (0, {202003: 30, 202004: 15}),
                (1, {202004: 45}),
                (4, {201912: 9, 202003: 21, 202004: 15}),
                (5, {201912: 9, 202003: 21, 202004: 15}),
            ]
            for month, value in values_by_month.items()
        ],
    ),
}


def round_floats(rows):
    return [
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in rows
    ]


@pytest.fixture(scope="module")
def results(run_ahead, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name):
        data_dir = write_tables(base_dir / name, **EXAMPLES[name].tables)
        return collect_sorted(
            QUERIES[name](spark, data_dir).filter(EXAMPLES[name].shown)
        )

    return run_ahead(run_example)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert round_floats(results[name].result()) == round_floats(EXAMPLES[name].expected)
