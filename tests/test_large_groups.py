"""Tests that operators which split large or skewed groups match simple reference implementations."""

import random
import statistics
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from panelflow.operators import hierarchy, ordering, revisions
from panelflow.operators.cells import extract_archive_candidates
from panelflow.operators.regions import build_code_lookup
from panelflow.operators.runs import resolve_regions
from tests.builders import (
    CUR,
    make_timestamp,
    make_df,
    make_observation,
    collect_sorted,
    write_tables,
)
from tests.comparison import assert_matches_sql

pytestmark = pytest.mark.usefixtures("spark")


def test_cumulative_weights_carry_across_range_partitions():
    weights = {"large": [n % 5 for n in range(500)], "small": [3, 4]}
    rows = [
        (group, step, weight)
        for group in weights
        for step, weight in enumerate(weights[group])
    ]
    cumulative_df = ordering.with_cumulative_weight(
        make_df("group STRING, step INT, weight INT", rows),
        ["group"],
        ["step"],
        "weight",
    )
    assert collect_sorted(
        cumulative_df, "group", "step", "weight_before", "weight_total"
    ) == [
        (group, step, weight_before, sum(values))
        for group, values in weights.items()
        for step, weight_before in enumerate(accumulate(values[:-1], initial=0))
    ]


def test_exact_median():
    rng = random.Random(1)
    groups = {
        size: [float(rng.randrange(size)) for _ in range(size)]
        for size in (1, 2, 3, 4, 999, 1000)
    }
    groups |= {5: [7.0] * 400 + [9.0] * 400, 6: [7.0] * 900 + [9.0]}
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    medians_df = ordering.exact_median(
        make_df("group INT, value DOUBLE", rows), ["group"], "value", "median"
    )
    assert dict(collect_sorted(medians_df)) == {
        group: statistics.median(values) for group, values in groups.items()
    }


def test_revision_history_of_hot_key_is_merged_across_days(tmp_path):
    rng = random.Random(2)
    rows = [
        make_observation(
            fetch_id,
            0,
            CUR,
            rng.choice(["202001", "202002"]),
            rng.choice([None, "0", "12.5", "+12.50", "12.5"]),
            fetched_at=make_timestamp(
                minutes=rng.randrange(3), days=int(rng.expovariate(0.05))
            ),
            reg_code="busy" if fetch_id % 20 else "quiet",
        )
        for fetch_id in range(900)
    ]
    history_df = revisions.revision_history(
        extract_archive_candidates(make_df("observations", rows)), busy_rows=100
    )
    assert_matches_sql(
        history_df, "revision_history", write_tables(tmp_path, observations=rows)
    )


def test_resolve_regions_uses_skew_join_when_lookup_cannot_be_broadcast(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    id_str = F.col("id").cast("string")
    regions_df = session.range(100).withColumns(
        {"line_no": F.col("id"), "reg_code": id_str, "reg_name": id_str}
    )
    skewed_names = F.array(F.when(F.col("id") < 100, id_str).otherwise("7"))

    resolved_df = resolve_regions(
        session.range(50_000).withColumn("reg_names", skewed_names),
        build_code_lookup(regions_df),
    )
    assert [row.reg_code == row.reg_name for row in resolved_df.collect()] == [
        True
    ] * 50_000
    resolved_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.fixture(scope="module")
def parents():
    """Return a parent map: a 37-node chain with a leaf per node, a star, an orphan branch, a self-loop and a cycle."""
    edges = {"c0": None, "orphan": "unlisted", "below": "orphan", "self": "self"}
    edges |= {f"c{n}": f"c{n - 1}" for n in range(1, 37)} | {
        f"leaf{n}": f"c{n}" for n in range(37)
    }
    edges |= {f"star{n}": "c3" for n in range(50)}
    return (
        edges | {f"ring{n}": f"ring{(n + 1) % 5}" for n in range(5)} | {"tail": "ring2"}
    )


def get_ancestor_chain(code, parents):
    """Return the code followed by its known ancestors, or None if the chain contains a cycle."""
    chain = [code]
    while parents[chain[-1]] in parents:
        if parents[chain[-1]] in chain:
            return None
        chain.append(parents[chain[-1]])
    return chain


def test_ancestry_at_any_depth(parents):
    def build_expected_row(code):
        chain = get_ancestor_chain(code, parents)
        if chain is None:
            return code, "cycle", None, None
        return code, "orphan" if parents[chain[-1]] else "ok", chain[-1], len(chain) - 1

    ancestry_df = hierarchy.region_ancestry(
        make_df("reg_code STRING, parent_code STRING", list(parents.items()))
    )
    assert collect_sorted(ancestry_df.drop("shortcuts")) == [
        build_expected_row(code) for code in sorted(parents)
    ]


def test_rollup_counts_each_descendant_once_per_ancestor(parents):
    amounts = {code: index + 1 for index, code in enumerate(parents)}
    expected = Counter()
    for code, amount in amounts.items():
        expected.update(
            dict.fromkeys((get_ancestor_chain(code, parents) or [])[1:], amount)
        )

    tree = hierarchy.build_region_tree(
        make_df("reg_code STRING, parent_code STRING", list(parents.items()))
    )
    amounts_df = make_df("reg_code STRING, amount INT", list(amounts.items()))
    assert (
        dict(
            collect_sorted(
                hierarchy.sum_over_descendants(amounts_df, tree, [], ["amount"])
            )
        )
        == expected
    )
