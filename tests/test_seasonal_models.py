"""Tests comparing seasonal fits, balancing, nearest neighbours and clustering with brute-force implementations."""

import math
import statistics

import numpy as np
import pytest

from panelflow.functions.months import calendar_columns
from panelflow.models import balancing, clusters, neighbours, seasons
from panelflow.plans.modelling import queries
from panelflow.sinks.versions import read_current
from tests.builders import make_df, collect_sorted, make_usable_series
from tests.comparison import run_reference_sql

pytestmark = pytest.mark.usefixtures("spark")

PROFILE_SCHEMA = "reg_code STRING, energy_type STRING, profile ARRAY<DOUBLE>"


def reference_median_polish(values):
    residuals = [
        [math.log(value) for value in values[start : start + 12]]
        for start in range(0, len(values), 12)
    ]
    for _ in range(20):
        centred = [
            [value - statistics.median(row) for value in row] for row in residuals
        ]
        residuals = list(zip(*centred, strict=True))
    return [math.exp(value) for row in residuals for value in row]


def test_median_polish_uses_only_complete_years():
    rng = np.random.default_rng(1)
    series = {
        code: list(rng.uniform(1, 9, 12 * years))
        for code, years in {"a": 3, "b": 5, "c": 3, "d": 3}.items()
    }
    series["b"][14] = series["d"][0] = None
    fit_df = seasons.robust_seasonal_fit(
        seasons.collect_complete_years(make_usable_series(series))
    )
    actual = collect_sorted(fit_df, "reg_code", "sj_code", "gwh", "surprise")

    expected_series = [series["a"], series["b"][:12] + series["b"][24:], series["c"]]
    assert [row[2] for row in actual] == [
        value for values in expected_series for value in values
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [
            factor
            for values in expected_series
            for factor in reference_median_polish(values)
        ]
    )
    assert [row[1] for row in actual[47:49]] == ["201212", "201401"]


def test_correlation_is_null_for_constant_shares():
    wind_df = make_usable_series({"flat": [5] * 12, "opposed": range(1, 13)})
    solar_df = make_usable_series(
        {"flat": range(1, 13), "opposed": range(12, 0, -1)}, energy="solar"
    )
    actual = collect_sorted(
        seasons.wind_solar_complementarity(wind_df.union(solar_df)),
        "reg_code",
        "correlation",
    )
    assert actual == [("flat", None), ("opposed", pytest.approx(-1))]


def test_balancing_matches_both_margins_by_scaling_rows_and_columns():
    rng = np.random.default_rng(2)
    matrices = {
        code: np.exp(rng.uniform(-3, 6, (12, 4)))
        for code in ("agrees", "differs", "negative")
    }
    targets = {code: matrix.sum(axis=0) for code, matrix in matrices.items()}
    targets["differs"] *= [0.01, 1, 30, 2]
    targets["negative"][3] = -1

    def to_reported_values(by_source):
        return dict(
            zip(
                ["thermal", "wind", "solar", "generation"],
                [*by_source[:3], by_source.sum()],
                strict=True,
            )
        )

    rows = [
        (
            code,
            energy,
            f"2020{month + 1:02}",
            gwh,
            to_reported_values(targets[code])[energy] if month == 11 else None,
        )
        for code, matrix in matrices.items()
        for month in range(12)
        for energy, gwh in to_reported_values(matrix[month]).items()
    ]
    usable_df = make_df(
        "reg_code STRING, energy_type STRING, sj_code STRING, gwh DOUBLE, cum DOUBLE",
        rows,
    )
    actual = balancing.balance_energy_months(
        usable_df.withColumns(calendar_columns())
    ).toPandas()
    pivoted = actual.pivot(
        index=["reg_code", "sj_code"], columns="source", values="balanced_gwh"
    )
    pivoted = pivoted[list(balancing.SOURCES)]

    assert set(actual.reg_code) == {"agrees", "differs"}
    assert pivoted.loc["agrees"].to_numpy() == pytest.approx(
        matrices["agrees"], rel=1e-9
    )
    balanced = pivoted.loc["differs"].to_numpy()
    row_totals = matrices["differs"].sum(axis=1)
    assert balanced.sum(axis=0) == pytest.approx(targets["differs"], rel=1e-9)
    assert balanced.sum(axis=1) == pytest.approx(
        row_totals * targets["differs"].sum() / row_totals.sum(), rel=1e-9
    )
    assert np.linalg.matrix_rank(balanced / matrices["differs"], tol=1e-6) == 1


def test_balancing_keeps_exactly_the_complete_years_with_positive_values(
    spark, data_dir
):
    def get_positive_keys(df, value_col):
        pivoted = df.pivot(
            index=["reg_code", "sj_code"], columns="energy_type", values=value_col
        )
        pivoted["generation"] -= pivoted.thermal + pivoted.wind + pivoted.solar
        return pivoted[(pivoted > 0.001).all(axis=1)].index

    positive_months = set(
        get_positive_keys(
            run_reference_sql("corrected_series", data_dir).to_pandas(), "gwh"
        )
    )
    totals = (
        run_reference_sql("align_measures", data_dir)
        .to_pandas()
        .eval("cum = cum * 100")
    )
    positive_years = [
        {(code, f"{december[:4]}{month:02}") for month in range(1, 13)}
        for code, december in get_positive_keys(
            totals[totals.sj_code.str.endswith("12")], "cum"
        )
    ]
    actual = collect_sorted(
        queries.balance_energy_months(spark, data_dir), "reg_code", "sj_code"
    )
    assert actual == sorted(
        4
        * [
            month
            for year in positive_years
            if year <= positive_months
            for month in year
        ]
    )


def test_neighbours_are_exact_across_boxes_and_duplicate_profiles():
    rng = np.random.default_rng(3)
    seasonality = np.sin(np.arange(12) / 2 + rng.uniform(0, 6, (300, 1))) * rng.uniform(
        0, 0.03, (300, 1)
    )
    wind = 1 / 12 + seasonality + rng.normal(0, 0.002, (300, 12))
    wind[:100] = wind[0]
    profiles = {"wind": wind, "solar": wind[-3:], "thermal": wind[:1]}
    rows = [
        (f"{n:03}", energy, list(point))
        for energy, points in profiles.items()
        for n, point in enumerate(points)
    ]
    actual = neighbours.find_nearest_profiles(
        make_df(PROFILE_SCHEMA, rows), box_size=45
    ).toPandas()

    assert actual.groupby(["energy_type", "reg_code"]).ngroups == 303
    for (energy, code), nearest in actual.sort_values("place").groupby(
        ["energy_type", "reg_code"]
    ):
        distances = np.linalg.norm(
            profiles[energy] - profiles[energy][int(code)], axis=1
        )
        assert list(nearest.distance) == pytest.approx(
            sorted(distances)[1:6], abs=1e-10
        )
        assert list(nearest.distance) == pytest.approx(
            distances[nearest.neighbour_code.astype(int)], abs=1e-12
        )
        assert nearest.neighbour_code.is_unique and code not in set(
            nearest.neighbour_code
        )


def test_returns_five_nearest_neighbours_per_profile(spark, data_dir):
    shares = run_reference_sql("seasonal_profiles", data_dir).to_pandas()
    profiles = shares.pivot(
        index=["energy_type", "reg_code"], columns="month", values="typical_share"
    )
    expected = [
        distance
        for (energy, _), profile in profiles.iterrows()
        for distance in sorted(np.linalg.norm(profiles.loc[energy] - profile, axis=1))[
            1:6
        ]
    ]
    actual = collect_sorted(
        queries.similar_seasonal_regions(spark, data_dir),
        "energy_type",
        "reg_code",
        "place",
        "distance",
    )
    assert [distance for *_, distance in actual] == pytest.approx(expected, abs=1e-10)


def test_clusters_converge_and_fit_no_worse_than_peak_quarter_baseline(
    spark, data_dir, tmp_path
):
    shares = run_reference_sql("seasonal_profiles", data_dir).to_pandas()
    profiles = shares.pivot(
        index=["energy_type", "reg_code"], columns="month", values="typical_share"
    )
    actual = queries.cluster_seasonal_profiles(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    stored = (
        read_current(spark, str(tmp_path / "clusters"))
        .toPandas()
        .sort_values("cluster_id")
    )

    assert len(actual) == len(profiles)
    for energy, members in (
        actual.set_index("reg_code").sort_index().groupby("energy_type")
    ):
        points = profiles.loc[energy]
        peak_quarters = (points.round(9).idxmax(axis=1) + 2) // 3
        centroids = points.groupby(members.cluster_id).mean().to_numpy()
        distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)

        assert list(members.peak_quarter) == list(peak_quarters)
        assert list(members.cluster_id.unique()) == [0, 1, 2, 3]
        assert list(members.distance) == pytest.approx(
            distances[range(len(points)), members.cluster_id]
        )
        assert (distances.argmin(axis=1) == members.cluster_id).mean() >= 0.98
        baseline_residuals = (
            points - points.groupby(peak_quarters).transform("mean")
        ).to_numpy()
        assert (members.distance**2).sum() <= (baseline_residuals**2).sum()
        assert np.stack(
            stored[stored.energy_type == energy].mean_profile
        ) == pytest.approx(centroids)


def test_identical_profiles_form_one_cluster():
    members_df, _ = clusters.cluster_profiles(
        make_df(PROFILE_SCHEMA, [(code, "wind", [0.125] * 12) for code in "abc"])
    )
    assert (
        collect_sorted(members_df, "cluster_id", "distance", "peak_quarter")
        == [(0, 0, 1)] * 3
    )
