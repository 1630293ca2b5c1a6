"""Tests for TableStore and the batch jobs that maintain its tables."""

import pytest
from pyspark.sql import functions as F

from panelflow import filesystem
from panelflow.jobs import cell_table, loading, series_table
from panelflow.registry import QUERIES
from panelflow.sinks.table_store import Table, TableStore
from tests.builders import (
    CATALOG,
    CUM,
    CUR,
    make_timestamp,
    body,
    make_df,
    make_node,
    make_observation,
    make_response,
    collect_sorted,
    write_tables,
)

PRICES_TABLE = Table(
    "prices", "item STRING, price INT", key=("item",), lookup=("item",)
)
NOTES_TABLE = Table("notes", PRICES_TABLE.schema)


def make_prices_df(**prices_by_item):
    return make_df(PRICES_TABLE.schema, list(prices_by_item.items()))


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path), compact_after=2, buckets=16)


def test_upserts_and_deletes_survive_compaction(store):
    expected = {}
    for changes in [{"a": 1, "b": 2}, {"a": None}, {"c": 3}, {"a": 4, "b": None}]:
        with store.commit("update"):
            store.write(
                PRICES_TABLE,
                make_prices_df(**changes),
                withdrawn=F.col("price").isNull(),
            )
        expected = {
            item: price for item, price in (expected | changes).items() if price
        }
        assert dict(collect_sorted(store.read(PRICES_TABLE))) == expected
    assert store.versions(PRICES_TABLE).count() == 4
    assert collect_sorted(
        store.read(PRICES_TABLE, matching=make_prices_df(b=0, c=0).select("item"))
    ) == [("c", 3)]


def test_batch_reads_and_compacts_only_affected_buckets(store):
    def get_buckets(files):
        return {file.split("/")[-2] for file in files}

    with store.commit("all"):
        store.write(
            PRICES_TABLE, make_prices_df(**{f"item{n:03}": n for n in range(200)})
        )
    files_before = set(store.read(PRICES_TABLE).inputFiles())
    updates_df = make_prices_df(item000=-1, item199=-2)
    with store.commit("two"):
        store.write(PRICES_TABLE, updates_df)

    matched_df = store.read(PRICES_TABLE, matching=updates_df.select("item"))
    assert (
        collect_sorted(matched_df) == collect_sorted(updates_df)
        and store.read(PRICES_TABLE).count() == 200
    )
    assert (
        len(get_buckets(files_before)) == 16
        and len(get_buckets(matched_df.inputFiles())) == 2
    )
    assert get_buckets(
        files_before ^ set(store.read(PRICES_TABLE).inputFiles())
    ) == get_buckets(matched_df.inputFiles())


def test_finds_latest_commit_without_directory_listing(store, monkeypatch):
    for count in range(20):
        assert store.commit_count() == count
        with store.commit(f"number {count}"):
            monkeypatch.delattr(filesystem, "list_names", raising=False)
    assert store.last_label() == "number 19"


def test_compaction_preserves_all_rows_of_unkeyed_table(store):
    for _ in range(4):
        with store.commit("note"):
            store.write(NOTES_TABLE, make_prices_df(a=1))
    assert collect_sorted(store.read(NOTES_TABLE)) == [("a", 1)] * 4


def test_aborted_commit_leaves_tables_unchanged(store):
    with store.commit("first"):
        store.write(PRICES_TABLE, make_prices_df(a=1))
    with pytest.raises(KeyboardInterrupt), store.commit("second"):
        store.write(PRICES_TABLE, make_prices_df(a=2))
        store.write(NOTES_TABLE, make_prices_df(a=2))
        raise KeyboardInterrupt
    with store.commit("third"):
        store.write(PRICES_TABLE, make_prices_df(b=3))

    assert collect_sorted(store.read(PRICES_TABLE)) == [("a", 1), ("b", 3)]
    assert collect_sorted(store.read(NOTES_TABLE)) == []
    assert (store.commit_count(), store.last_label()) == (2, "third")


def test_load_responses_is_idempotent(store):
    valid = make_response(
        1, body([make_node(CUR, "202003", 1), make_node(CUR, "2020", None)])
    )
    responses_df = make_df(
        "responses", [valid, valid, make_response(2, body()), make_response(3, "oops")]
    )
    for _ in range(2):
        with store.commit("files"):
            loading.load_responses(store, responses_df)
    assert collect_sorted(loading.summarize_loaded_data(store)) == [
        ("wind", "01", 2, 1, 1, 2, 1, "202003", "202003")
    ]
    assert collect_sorted(store.read(loading.QUARANTINE), "body", "reason") == [
        ("oops", "body_not_json")
    ]


def test_merge_upserts_cells_and_skips_stale_updates(store):
    initial_rows = [
        make_observation(5, month, CUR, f"20200{month}", month) for month in (1, 2, 3)
    ]
    cell_table.init_cell_table(store, make_df("observations", initial_rows))
    responses_df = make_df(
        "responses",
        [
            make_response(
                4, body([make_node(CUR, "202002", 20), make_node(CUR, "202004", 40)])
            ),
            make_response(5, body([make_node(CUR, "202003", None)])),
            make_response(6, body([make_node(CUR, "202001", 10)]), http_status=500),
        ],
    )
    cell_table.merge_responses(store, responses_df)
    merged = collect_sorted(
        cell_table.read_cell_table(store), "sj_code", "value", "fetched_at", "action"
    )
    assert merged == [
        ("202001", 1, make_timestamp(5), "kept"),
        ("202002", 2, make_timestamp(5), "stale"),
        ("202003", None, make_timestamp(5), "updated"),
        ("202004", 40, make_timestamp(4), "inserted"),
    ]
    cell_table.merge_responses(store, responses_df)
    merged_again = collect_sorted(
        cell_table.read_cell_table(store), "sj_code", "value", "fetched_at"
    )
    assert merged_again == [row[:3] for row in merged]


def test_revised_cumulative_total_updates_months_outside_the_fetch(store):
    def apply_batch(*rows):
        changes_df = series_table.apply_fetches(
            store, make_df("observations", rows), make_df("energy_catalog", CATALOG)
        )
        return collect_sorted(changes_df, "sj_code", "change", "old_value", "new_value")

    apply_batch(
        make_observation(1, 0, CUR, "202001", 0),
        make_observation(1, 1, CUM, "202003", 300),
        make_observation(2, 0, CUR, "202001", 7, reg_code="02"),
    )
    february_cumulative = make_observation(3, 0, CUM, "202002", 185)
    assert apply_batch(february_cumulative) == [
        ("202001", "updated", 0, 100),
        ("202002", "inserted", None, 185),
        ("202003", "updated", 300, 115),
    ]
    assert apply_batch(february_cumulative) == []
    stored = collect_sorted(
        store.in_force(series_table.MONTHLY_SERIES), "reg_code", "value", "commit_no"
    )
    assert stored == [("01", 100, 1), ("01", 115, 1), ("01", 185, 1), ("02", 7, 0)]


def test_refresh_backfills_skipped_months_and_late_fetches(spark, tmp_path):
    def make_row(fetch_id, day, month, value, node_pos=0):
        return make_observation(
            fetch_id, node_pos, CUR, month, value, fetched_at=make_timestamp(days=day)
        )

    initial_rows = [make_row(1, 0, "202303", 1), make_row(2, 40, "202304", 2)]
    skipped_row = make_row(3, 70, "202303", 99)
    newest_row = make_row(4, 100, "202305", 5)
    late_row = make_row(5, 1, "202302", 7)
    remaining_fetch_row = make_row(2, 40, "202306", 6, node_pos=1)
    for rows in (
        initial_rows,
        [*initial_rows, skipped_row, newest_row, late_row, remaining_fetch_row],
    ):
        data_dir = write_tables(tmp_path / f"data{len(rows)}", observations=rows)
        changes_df = QUERIES["refresh_monthly_series"](
            spark, data_dir, str(tmp_path / "table")
        )

    stored_df = TableStore(spark, str(tmp_path / "table")).read(
        series_table.MONTHLY_SERIES
    )
    assert collect_sorted(stored_df) == collect_sorted(
        QUERIES["monthly_series"](spark, data_dir)
    )
    assert collect_sorted(changes_df, "sj_code", "new_value") == [
        ("202302", 7),
        ("202303", 99),
        ("202305", 5),
        ("202306", 6),
    ]
