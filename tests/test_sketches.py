"""Tests that approximate aggregations stay within their stated error bounds."""

import pandas as pd
import pytest

from panelflow.plans.analysis.queries import approx_value_quantiles
from panelflow.plans.archive.queries import approx_distinct_cells
from tests.comparison import run_reference_sql


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = (
        run_reference_sql("usable_months", data_dir)
        .to_pandas()
        .groupby(["energy_type", "year"])
        .gwh
    )
    actual = approx_value_quantiles(spark, data_dir).collect()
    assert len(actual) == groups.ngroups
    for row in actual:
        values = groups.get_group((row.energy_type, row.year))
        assert (row.months, row.min_gwh, row.max_gwh) == (
            len(values),
            values.min(),
            values.max(),
        )
        for probability, quantile in {
            0.05: row.p05,
            0.5: row.p50,
            0.95: row.p95,
            0.99: row.p99,
        }.items():
            assert (values < quantile).sum() <= (probability + 0.01) * len(values) + 1
            assert (values <= quantile).sum() >= (probability - 0.01) * len(values) - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    df = pd.read_parquet(f"{data_dir}/observations.parquet").dropna(
        subset=["zb_code", "sj_code"]
    )
    df = df[df.sj_code.str.fullmatch("[0-9]{4}(0[1-9]|1[0-2])")].copy()
    df["fetch_month"] = df.fetched_at.dt.tz_convert("UTC").dt.strftime("%Y%m")
    groups = dict(list(df.groupby(["energy_type", "fetch_month"])))
    groups |= {(energy, "all"): group for energy, group in df.groupby("energy_type")}

    actual = {
        (row.energy_type, row.fetch_month): row
        for row in approx_distinct_cells(spark, data_dir).collect()
    }
    assert actual.keys() == groups.keys()
    for key, group in groups.items():
        exact_cell_count = len(
            group[["reg_code", "zb_code", "sj_code"]].drop_duplicates()
        )
        assert actual[key].row_count == len(group)
        assert actual[key].cells == pytest.approx(exact_cell_count, rel=0.05, abs=2)
        assert actual[key].regions == pytest.approx(
            group.reg_code.nunique(), rel=0.05, abs=2
        )
