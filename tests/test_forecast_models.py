"""Tests for forecasting and estimation models, using holdout months and synthetic series with known effects."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelflow.functions.months import calendar_columns
from panelflow.models import breaks, coherence, feb_weights, forecasting, holidays
from panelflow.operators.hierarchy import build_region_tree
from panelflow.operators.reconcile import attach_feb_cumulative, reconcile
from panelflow.plans.modelling import queries
from panelflow.sinks.versions import read_current
from tests.builders import make_df, collect_sorted, make_usable_series
from tests.comparison import run_reference_sql

pytestmark = pytest.mark.usefixtures("spark")

SERIES_KEY = ["reg_code", "energy_type"]


def make_seasonal_series(years, growth=0.01):
    """Generate a series with constant monthly growth and strong seasonality."""
    months = np.arange(12 * years)
    return 100 * np.exp(growth * months + 0.3 * np.sin(months * np.pi / 6))


def median_relative_error(pdf, prediction_col):
    complete_rows = pdf.dropna()
    return (complete_rows[prediction_col] / complete_rows.actual_gwh - 1).abs().median()


def collect_by_series_month(df, *columns):
    return {
        (row["reg_code"], row["energy_type"], row["sj_code"]): tuple(
            row[name] for name in columns
        )
        for row in df.toArrow().to_pylist()
    }


@pytest.fixture(scope="module")
def usable(data_dir):
    return (
        run_reference_sql("usable_months", data_dir).to_pandas().sort_values("month_no")
    )


def test_forecasts_outperform_seasonal_naive_baseline(
    spark, data_dir, usable, tmp_path
):
    expected = {}
    for series_key, group in usable.groupby(SERIES_KEY):
        history = group[group.year < 2024]
        naive = dict(zip(history.month, history.gwh, strict=True))
        actual = (
            group.query("year == 2024 and method == 'reported'").set_index("month").gwh
        )
        if len(history) >= 36:
            expected |= {
                (*series_key, f"2024{m:02}"): (actual.get(m), naive.get(m))
                for m in range(1, 13)
            }

    forecasts_df = queries.forecast_monthly_series(spark, data_dir, str(tmp_path))
    assert collect_by_series_month(forecasts_df, "actual_gwh", "naive_gwh") == expected
    result = forecasts_df.toPandas()
    assert (
        len(result) == len(expected)
        and result.forecast_gwh.between(0, np.inf, "neither").all()
    )
    assert median_relative_error(result, "forecast_gwh") < 0.6 * median_relative_error(
        result, "naive_gwh"
    )
    assert (
        read_current(spark, str(tmp_path / "errors"))
        .where("error < naive_error")
        .count()
        == 5
    )


def test_forecasts_adapt_to_level_shift_without_leaking_future_data():
    true_values = make_seasonal_series(8) * np.where(np.arange(96) >= 48, 2, 1)
    series = {
        "ended": true_values[:72],
        "misleading": [*true_values[:84], 1e9, None, 1e-3],
        "short": true_values[:35],
    }
    result = collect_sorted(
        forecasting.forecast_year(make_usable_series(series), 2019),
        "reg_code",
        "sj_code",
        "forecast_gwh",
    )
    assert [gwh for *_, gwh in result] == pytest.approx(2 * list(true_values[84:]))


def test_imputation_outperforms_forward_fill(spark, data_dir, usable):
    expected = {}
    for series_key, group in usable[usable.method == "reported"].groupby(SERIES_KEY):
        values = dict(zip(group.month_no, group.gwh, strict=True))
        training_months = list(group[(group.year + group.month) % 10 != 0].month_no)
        if len(training_months) >= 24:
            expected |= {
                (*series_key, f"{gap_month // 12}{gap_month % 12 + 1:02}"): (
                    values.get(gap_month),
                    values[prev_month],
                )
                for prev_month, next_month in zip(
                    training_months, training_months[1:], strict=False
                )
                for gap_month in range(prev_month + 1, next_month)
            }

    estimates_df = queries.impute_missing_months(spark, data_dir)
    assert collect_by_series_month(estimates_df, "actual_gwh", "naive_gwh") == expected
    result = estimates_df.toPandas()
    assert (
        len(result) == len(expected)
        and result.estimate_gwh.between(0, np.inf, "neither").all()
    )
    assert median_relative_error(result, "estimate_gwh") < 0.6 * median_relative_error(
        result, "naive_gwh"
    )


def test_imputation_fills_long_gaps_without_leaking_holdout_months():
    true_values = make_seasonal_series(8)
    values = [
        None if 36 <= index < 60 else 1e9 if index == 77 else gwh
        for index, gwh in enumerate(true_values)
    ]
    estimates_df = forecasting.impute_months(
        make_usable_series({"01": values}), hidden=F.col("gwh") == 1e9
    )
    result = [gwh for _, gwh in collect_sorted(estimates_df, "sj_code", "estimate_gwh")]
    assert result == pytest.approx([*true_values[36:60], true_values[77]])


def test_learned_february_weights_outperform_fixed_weight(spark, data_dir):
    months = run_reference_sql("align_measures", data_dir).to_pandas()
    cases = months[
        months.sj_code.str.endswith("01")
        & (months.cur > 1e-6)
        & (months.feb_cum > months.cur)
    ]
    weights = queries.learn_feb_weight(spark, data_dir).toPandas()
    holdout = cases[cases.sj_code >= "2022"].merge(weights)

    def holdout_error(weight):
        return (holdout.feb_cum / (1 + weight) / holdout.cur - 1).abs().median()

    assert (
        len(weights) == months.groupby(SERIES_KEY).ngroups
        and (weights.feb_weight > 0).all()
    )
    assert (weights.train_cases.sum(), weights.test_cases.sum()) == (
        len(cases) - len(holdout),
        len(holdout),
    )
    assert holdout_error(holdout.feb_weight) < 0.8 * holdout_error(0.85)


def test_february_weights_exclude_holdout_years_and_apply_in_reconciliation():
    yearly_values = [
        ("a", "wind", 2020, 100, 150),
        ("a", "wind", 2022, 1, 900),
        ("b", "wind", 2023, 0, 300),
        ("b", "solar", 2023, 0, 185),
    ]
    rows = [
        (code, energy, f"{year}{month}", True, float(cur), float(cum))
        for code, energy, year, jan_value, feb_cum in yearly_values
        for month, cur, cum in [("01", jan_value, jan_value), ("02", 0, feb_cum)]
    ]
    schema = "reg_code STRING, energy_type STRING, sj_code STRING, has_cum BOOLEAN, cur DOUBLE, cum DOUBLE"
    aligned_df = make_df(schema, rows).withColumns(calendar_columns())
    weights_df = feb_weights.learn_feb_weights(
        attach_feb_cumulative(aligned_df), last_training_year=2021
    )
    assert [weight for *_, weight in collect_sorted(weights_df)] == pytest.approx(
        [0.5, 0.85, 0.5], abs=1e-3
    )

    repaired_df = reconcile(
        feb_weights.with_feb_weights(aligned_df, weights_df),
        feb_weight=F.col("feb_weight"),
    )
    values = collect_sorted(
        repaired_df.where("reg_code = 'b'"), "energy_type", "sj_code", "value"
    )
    assert [value for *_, value in values] == pytest.approx(
        [100, 85, 200, 100], rel=1e-3
    )


def test_learned_weights_only_reallocate_output_between_january_and_february(
    spark, data_dir
):
    baseline = run_reference_sql("corrected_series", data_dir).to_pandas()
    joined = (
        queries.learned_weight_series(spark, data_dir)
        .toPandas()
        .merge(baseline, on=[*SERIES_KEY, "sj_code"])
    )
    assert len(joined) == len(baseline)
    reported = joined[joined.method_y == "reported"]
    assert list(reported.gwh_x) == list(reported.gwh_y)

    repaired = joined[joined.method_y == "repaired"].sort_values("sj_code")
    pairs = repaired.groupby([*SERIES_KEY, repaired.sj_code.str[:4]])
    is_complete = pairs.size() == 2
    assert list(pairs.gwh_x.sum()[is_complete]) == pytest.approx(
        list(pairs.gwh_y.sum()[is_complete])
    )
    ratios = pairs.gwh_x.last() / pairs.gwh_x.first()
    assert list(ratios[is_complete]) == pytest.approx(
        list(pairs.feb_weight.first()[is_complete])
    )


def test_detects_only_sustained_level_shifts():
    rng = np.random.default_rng(4)
    months = np.arange(120)
    factors = {f"steady{n}": 1 for n in range(30)}
    factors |= {
        "spikes": np.where(np.isin(months, [30, 31, 70]), 10, 1),
        "rise": np.where(months >= 41, 1.6, 1),
        "rise and fall": np.where((months >= 30) & (months < 85), 2, 1),
    }
    series = {
        code: make_seasonal_series(10, 0.02) * rng.lognormal(0, 0.04, 120) * factor
        for code, factor in factors.items()
    }
    assert collect_sorted(
        breaks.detect_level_shifts(make_usable_series(series)),
        "reg_code",
        "sj_code",
        "factor",
    ) == [
        ("rise", "201506", pytest.approx(1.6, rel=0.08)),
        ("rise and fall", "201407", pytest.approx(2, rel=0.08)),
        ("rise and fall", "201902", pytest.approx(0.5, rel=0.08)),
    ]


def test_adjustment_removes_seasonality_and_moving_holiday_effect(spark):
    calendar_df = holidays.build_lunar_new_year_calendar(spark)
    rng = np.random.default_rng(5)
    exposures = {
        (year, month): share
        for year, month, share in collect_sorted(
            holidays.compute_holiday_exposures(calendar_df)
        )
    }
    # Of the 22 days in the holiday window, 16 fell in January 2012 and none in January 2013.
    assert exposures[2012, 1] - exposures[2013, 1] == pytest.approx(16 / 22)
    months = [(year, month) for year in range(2012, 2024) for month in range(1, 13)]
    holiday_factors = np.exp([-0.25 * exposures.get(month, 0) for month in months])
    series = {
        f"{n:02}": make_seasonal_series(12)
        * holiday_factors
        * rng.lognormal(0, 0.005, 144)
        for n in range(30)
    }
    # In alternate years this series has only a combined January-February total, allocated by the fixed weights.
    by_year = series["00"].reshape(12, 12)
    by_year[::2, :2] = (
        by_year[::2, :2].sum(axis=1, keepdims=True) * np.array([1, 0.85]) / 1.85
    )
    is_repaired = (
        (F.col("reg_code") == "00") & (F.col("month") <= 2) & (F.col("year") % 2 == 0)
    )
    series_df = make_usable_series(series).withColumn(
        "method", F.when(is_repaired, "repaired").otherwise("reported")
    )

    dirty_calendar_df = calendar_df.union(calendar_df.limit(300)).where(
        "year(holiday_date) != 2017"
    )
    result = (
        holidays.seasonally_adjust(series_df, dirty_calendar_df)
        .toPandas()
        .sort_values(["reg_code", "sj_code"])
    )
    assert set(result.sj_code[result.holiday_dates == "inferred"]) == {
        "201701",
        "201702",
        "201703",
    }
    log_diffs = np.diff(np.log(result.adjusted_gwh.to_numpy()).reshape(30, 144))
    assert np.abs(log_diffs - 0.01).max() < 0.05
    assert result.holiday_factor.to_numpy()[-144:] == pytest.approx(
        holiday_factors, rel=0.02
    )
    assert result.adjusted_gwh.sum() == pytest.approx(result.gwh.sum(), rel=0.02)


def test_outlier_in_short_series_does_not_distort_seasonal_factor(spark):
    outlier_series = make_seasonal_series(2) * np.where(np.arange(24) == 17, 10, 1)
    series_df = make_usable_series(
        {"long": make_seasonal_series(30), "short": outlier_series}, 1999
    )
    adjusted = holidays.seasonally_adjust(
        series_df, holidays.build_lunar_new_year_calendar(spark)
    ).toPandas()
    expected, actual = adjusted.seasonal_factor[adjusted.sj_code == "200006"]
    assert actual == pytest.approx(expected, rel=0.05)
    assert set(adjusted.sj_code[adjusted.holiday_dates == "unknown"]) == {
        "199901",
        "199902",
        "199903",
    }


def test_reconciled_forecasts_are_coherent_across_regions_and_energy_types():
    edges = [
        ("top", None),
        ("silent", "top"),
        ("a", "silent"),
        ("b", "silent"),
        ("ring", "ring"),
    ]
    base_forecasts = {
        ("top", "wind"): 8,
        ("top", "generation"): 50,
        ("ring", "generation"): 1,
    }
    base_forecasts |= {
        ("a", "wind"): 6,
        ("a", "solar"): 3,
        ("a", "generation"): 7,
        ("b", "wind"): 4,
        ("b", "generation"): 20,
    }
    forecasts_df = make_df(
        "reg_code STRING, energy_type STRING, sj_code STRING, forecast_gwh DOUBLE",
        [
            (*series_key, "202401", float(gwh))
            for series_key, gwh in base_forecasts.items()
        ],
    )
    reconciled_df = coherence.reconcile_forecasts(
        forecasts_df,
        build_region_tree(make_df("reg_code STRING, parent_code STRING", edges)),
    )
    pivoted = reconciled_df.groupBy("reg_code", "part", "parent_code").pivot(
        "energy_type", ["generation", "wind", "solar"]
    )
    # Reconciling region a's sources with its total reduces them by 1%. Reconciling wind with the root reduces it by 1%.
    assert collect_sorted(pivoted.agg(F.round(F.sum("forecast_gwh"), 4))) == [
        ("a", "whole", "silent", 8.8506, 5.8806, 2.97),
        ("b", "whole", "silent", 19.96, 3.96, None),
        ("ring", "whole", None, 1, None, None),
        ("silent", "rest", "silent", 0, 0, 0),
        ("silent", "whole", "top", 28.8106, 9.8406, 2.97),
        ("top", "rest", "top", 21.1894, 0, 0),
        ("top", "whole", None, 50, 9.8406, 2.97),
    ]


def test_hierarchical_forecast_is_coherent_without_losing_accuracy(spark, data_dir):
    result = queries.coherent_tree_forecast(spark, data_dir).toPandas()
    forecasts = result.set_index(
        ["part", "reg_code", "sj_code", "energy_type"]
    ).forecast_gwh
    child_totals = result.groupby(
        ["parent_code", "sj_code", "energy_type"]
    ).forecast_gwh.sum()
    assert len(child_totals) > 0 and list(child_totals) == pytest.approx(
        list(forecasts["whole"][child_totals.index])
    )
    mix = forecasts.unstack(fill_value=0)
    assert (mix.thermal + mix.wind + mix.solar <= mix.generation).all() and (
        result.forecast_gwh >= 0
    ).all()
    adjustment_ratios = result.forecast_gwh / result.pooled_gwh
    assert (adjustment_ratios > 1.001).any() and (adjustment_ratios < 0.999).any()

    actual = (
        run_reference_sql("corrected_series", data_dir)
        .to_pandas()
        .query("usable and method == 'reported'")
    )
    joined = result.dropna(subset="base_gwh").merge(actual)
    errors = (
        np.log(joined[["base_gwh", "forecast_gwh"]].div(joined.gwh, axis=0))
        .abs()
        .agg(["median", "mean"])
    )
    assert len(joined) > 1000 and (errors.forecast_gwh <= errors.base_gwh).all()


def test_adjusted_series_are_smoother_than_raw_series(spark, data_dir, usable):
    result = (
        queries.holiday_seasonal_adjustment(spark, data_dir)
        .toPandas()
        .sort_values("sj_code")
    )
    volatility = (
        np.log(result.set_index(SERIES_KEY)[["gwh", "adjusted_gwh"]])
        .groupby(SERIES_KEY)
        .diff()
        .abs()
        .median()
    )
    assert (
        len(result.dropna()) == len(usable)
        and volatility.adjusted_gwh < 0.6 * volatility.gwh
    )


def test_level_shifts_match_year_on_year_growth(spark, data_dir):
    growth = (
        run_reference_sql("year_on_year_growth", data_dir)
        .to_pandas()
        .groupby(SERIES_KEY)
    )
    shifts = queries.detect_level_breaks(spark, data_dir).collect()
    assert 0 < len(shifts) < growth.ngroups / 10
    for shift in shifts:
        months = growth.get_group((shift.reg_code, shift.energy_type)).dropna(
            subset="year_factor"
        )
        post_shift_growth = months[
            months.sj_code.between(shift.sj_code, str(int(shift.sj_code) + 99))
        ].year_factor
        if len(post_shift_growth) >= 3:
            assert (
                post_shift_growth.median() / months.year_factor.median()
                == pytest.approx(shift.factor, rel=0.15)
            )
