"""Tests for the physical plan properties that determine how the main jobs scale."""

import re

import pytest

from panelflow.registry import QUERIES
from panelflow.session import materialize, get_scratch_dir
from panelflow.sources.tables import read_table


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name):
        QUERIES[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffle_keys(plan):
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    ]


def test_archive_is_partially_aggregated_before_shuffle(plan_of):
    plan = plan_of("corrected_series")
    assert shuffle_keys(plan) == [
        "reg_code, energy_type, sj_code",
        "reg_code, energy_type",
    ]
    assert plan.index("partial_max") < plan.index("hashpartitioning")
    assert "_name" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "energy_mix",
        "period_totals",
        "series_gaps",
        "outlier_months",
        "seasonal_profiles",
        "detect_level_breaks",
    ],
)
def test_per_series_and_per_region_analyses_add_no_shuffle(plan_of, name):
    assert len(shuffle_keys(plan_of(name))) == 2


def test_latest_months_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(r"PushedFilters: .*In\(sj_code", plan_of("last_n_months"))


def test_each_response_json_layer_is_parsed_once(plan_of):
    plan = plan_of("response_schema_drift")
    assert plan.count("parseJson") == 3 and "Join" not in plan and "Python" not in plan


def test_deduplication_shuffles_only_duplicate_responses(plan_of):
    plan = plan_of("responses_to_long")
    operator_tree = plan[: plan.index("(1) Scan")]
    assert shuffle_keys(plan) == ["response_id"] and "Python" not in plan
    assert (
        operator_tree.index("LeftAnti")
        < operator_tree.index("- Exchange")
        < operator_tree.index("LeftSemi")
    )
    assert plan.count("parseJson") <= 2 * 3


def test_reports_do_not_reparse_responses_after_validation(plan_of):
    plan = plan_of("regional_report")
    assert "parseJson" not in plan and "responses.parquet" not in plan


def test_report_nodes_are_never_shuffled(plan_of):
    assert not any(
        "sj_code" in keys for keys in shuffle_keys(plan_of("regional_report"))
    )


def test_materialize_writes_to_scratch_dir(spark):
    scratch_dir = get_scratch_dir(spark).removeprefix("file:")
    assert all(scratch_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_read_table_does_not_modify_session_config(spark, data_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    read_table(session, data_dir, "observations")
    assert session.conf.getAll == original_conf
