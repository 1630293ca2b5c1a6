"""Tests for streaming jobs with out-of-order and duplicate input, restarted after every batch."""

import random
import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelflow.jobs import loading
from panelflow.operators import joins
from panelflow.plans.dataset import Dataset
from panelflow.sinks.table_store import TableStore
from panelflow.streaming import observations, responses
from panelflow.streaming.queries import stream_ingest_responses
from panelflow.streaming.runtime import read_stream
from tests.builders import (
    CUM,
    CUR,
    make_arrow_table,
    make_timestamp,
    body,
    make_node,
    make_observation,
    make_response,
    make_run,
    collect_sorted,
    write_tables,
)
from tests.comparison import assert_matches_sql


class StreamHarness:
    """Manage the input directories and table store for one streaming job."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.deliveries = 0
        self.store = TableStore(spark, str(folder / "store"))

    def deliver(self, start_query, **tables):
        """Write a file to each input directory and run the job until all available input is processed."""
        self.deliveries += 1
        for name, rows in tables.items():
            (self.folder / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows),
                self.folder / name / f"{self.deliveries}.parquet",
            )
        streams = [
            read_stream(self.spark, str(self.folder / name), name) for name in tables
        ]
        start_query(*streams, root=self.store.root).awaitTermination()

    def forget_last_batch(self):
        """Simulate a failure just before Spark committed the last batch to its checkpoint."""
        for commit_file in (self.folder / "store" / "stream" / "commits").glob(
            f"*{self.deliveries - 1}*"
        ):
            commit_file.unlink()


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def make_shuffled_batches():
    """Return three batches of observations with tied fetch times, invalid data, and duplicate cells and rows."""
    rng = random.Random(7)
    rows = []
    for fetch_id in range(30):
        fetch_fields = {
            "fetched_at": make_timestamp(rng.randrange(9)),
            "reg_code": rng.choice(["150000", "01", "09"]),
        }
        for node_pos in range(8):
            indicator = rng.choice([CUR, CUM])
            month = rng.choice(["201912", "202001", "202002", "202003", "202013"])
            value = rng.choice([None, "n/a", 0, 100, 103, 120, 185])
            rows.append(
                make_observation(
                    fetch_id, node_pos, indicator, month, value, **fetch_fields
                )
            )
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    return rows[:40], rows[40:45], rows[45:]


def assert_matches_after_each_batch(feed, make_job, read_output, sql_name):
    lookups = {
        "region_codes": [(1, "150000", "甲", None), (2, "01", "乙", None)],
        "split_ratios": [{"line_no": 1, "ratio_year": 2020, "wind_ime_ratio": "0.25"}],
    }
    cumulative_rows = []
    for batch in make_shuffled_batches():
        cumulative_rows += batch
        data_dir = write_tables(
            feed.folder / f"first-{len(cumulative_rows)}",
            observations=cumulative_rows,
            **lookups,
        )
        feed.deliver(make_job(Dataset(feed.spark, data_dir)), observations=batch)
        assert_matches_sql(read_output(), sql_name, data_dir)


def test_latest_cells(feed):
    def read_output():
        cells_df = feed.store.read(observations.LATEST_CELLS)
        return cells_df.select(
            "*", "precedence.fetched_at", "precedence.fetch_id"
        ).drop("precedence")

    assert_matches_after_each_batch(
        feed,
        lambda dataset: observations.start_latest_cells,
        read_output,
        "stream_latest_observations",
    )


def test_zone_series(feed):
    def make_job(dataset):
        lookups = {
            "catalog": dataset.catalog,
            "regions": dataset.regions,
            "ratios": dataset.split_ratios,
        }
        return partial(observations.start_zone_series, **lookups)

    assert_matches_after_each_batch(
        feed,
        make_job,
        partial(feed.store.read, observations.ZONE_SERIES),
        "split_region",
    )


def test_revision_alerts(feed):
    def make_job(dataset):
        return partial(observations.start_revision_alerts, catalog=dataset.catalog)

    assert_matches_after_each_batch(
        feed,
        make_job,
        partial(feed.store.read, observations.ALERTS),
        "stream_revision_alerts",
    )


def test_alert_is_retracted_when_late_row_invalidates_its_observation(
    spark, feed, tmp_path
):
    catalog = Dataset(spark, write_tables(tmp_path / "data")).catalog
    start_query = partial(observations.start_revision_alerts, catalog=catalog)
    feed.deliver(
        start_query,
        observations=[
            make_observation(1, 0, CUR, "202003", 100),
            make_observation(2, 1, CUR, "202003", 200),
        ],
    )
    assert collect_sorted(feed.store.read(observations.ALERTS), "factor") == [(2,)]
    feed.deliver(start_query, observations=[make_observation(2, 0, CUR, "202003", 0)])
    assert collect_sorted(feed.store.read(observations.ALERTS)) == []


def test_large_batch_updates_only_affected_alerts(spark, feed, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    catalog = Dataset(spark, write_tables(tmp_path / "data")).catalog
    start_query = partial(observations.start_revision_alerts, catalog=catalog)
    revised_rows = [
        make_observation(fetch_id, month, CUR, f"20200{month}", 100 * fetch_id)
        for fetch_id in (1, 2)
        for month in (3, 4)
    ]
    feed.deliver(
        start_query,
        observations=[*revised_rows, make_observation(1, 5, CUR, "202005", 100)],
    )
    feed.deliver(start_query, observations=[make_observation(3, 0, CUR, "202003", 100)])
    assert collect_sorted(
        feed.store.read(observations.ALERTS), "sj_code", "factor"
    ) == [("202004", 2)]


def test_each_response_is_ingested_once_even_if_a_batch_is_replayed(feed):
    valid = make_response(5, body([make_node(CUR, "202003", 1)]))
    invalid = make_response(6, "oops")
    feed.deliver(responses.start_ingest, responses=[valid, invalid, valid])
    feed.forget_last_batch()
    feed.deliver(
        responses.start_ingest,
        responses=[
            invalid,
            valid,
            make_response(1, body([make_node(CUR, "202003", 2)])),
        ],
    )
    assert collect_sorted(
        feed.store.read(loading.OBSERVATIONS), "response_id", "value"
    ) == [(1, 2), (5, 1)]
    assert collect_sorted(feed.store.read(loading.QUARANTINE), "response_id") == [(6,)]


def test_checkpoint_loss_causes_no_data_loss(feed):
    feed.deliver(
        observations.start_latest_cells,
        observations=[make_observation(1, 0, CUR, "202003", 1)],
    )
    shutil.rmtree(feed.folder / "store" / "stream")
    feed.deliver(
        observations.start_latest_cells,
        observations=[make_observation(2, 0, CUR, "202003", 2)],
    )
    assert collect_sorted(feed.store.read(observations.LATEST_CELLS), "value") == [(2,)]


def test_late_responses_update_past_daily_aggregates(feed):
    first_batch = [
        make_response(1, "风", fetched_at=make_timestamp(-1)),
        make_response(2, None, fetched_at=make_timestamp(days=400)),
    ]
    feed.deliver(responses.start_daily_health, responses=first_batch)
    feed.forget_last_batch()
    feed.deliver(
        responses.start_daily_health,
        responses=[
            *first_batch,
            make_response(3, '{"returndata":{}}', fetched_at=make_timestamp(-2)),
        ],
    )
    assert collect_sorted(feed.store.read(responses.DAILY_HEALTH)) == [
        (make_timestamp(-1).date(), "wind", 2, 1, 0, 1, 20),
        (make_timestamp(days=400).date(), "wind", 1, 0, 1, 0, 0),
    ]


def test_late_failure_merges_two_bursts(feed):
    def run_batch(*minutes):
        failures = [
            make_response(minute, None, reg_code=str(minute % 2)) for minute in minutes
        ]
        feed.deliver(
            responses.start_failure_bursts,
            responses=[*failures, make_response(115, body())],
        )
        return collect_sorted(
            feed.store.read(responses.BURSTS),
            "started_at",
            "ended_at",
            "failures",
            "regions",
        )

    last_burst = (make_timestamp(131), make_timestamp(131), 1, 1)
    assert run_batch(10, 40, 100, 131) == [
        (make_timestamp(10), make_timestamp(40), 2, 1),
        (make_timestamp(100), make_timestamp(100), 1, 1),
        last_burst,
    ]
    assert run_batch(70, 40, 5) == [
        (make_timestamp(5), make_timestamp(100), 5, 2),
        last_burst,
    ]
    assert run_batch() == [(make_timestamp(5), make_timestamp(100), 5, 2), last_burst]


def test_responses_can_arrive_before_their_run(spark, feed, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", region_codes=[(1, "01", "甲", None), (2, "01", "乙", None)]
    )
    start_query = partial(
        responses.start_run_progress, codes=Dataset(spark, data_dir).region_codes
    )

    def run_batch(run_rows, response_rows):
        feed.deliver(start_query, report_runs=run_rows, responses=response_rows)
        return collect_sorted(feed.store.read(responses.RUN_PROGRESS))

    early_responses = [
        make_response(1, "oops"),
        make_response(8, body()),
        make_response(3, body(), run_id=None),
    ]
    assert run_batch([], early_responses) == []
    pending_runs = run_batch(
        [make_run(1, "甲,乙,无", "wind,solar"), make_run(2, None, "")], early_responses
    )
    assert pending_runs == [(1, 2, 1, 1, None), (2, 0, 0, 0, None)]
    late_responses = [
        make_response(4, body(), energy_type="solar"),
        make_response(2, body()),
        make_response(9, body(), reg_code="77"),
    ]
    assert run_batch([], late_responses) == [
        (1, 2, 2, 1, make_timestamp(4)),
        (2, 0, 0, 0, None),
    ]


@pytest.mark.parametrize("files", [1, 40])
def test_interrupted_replay_resumes_without_duplicating_input(
    spark, tmp_path, monkeypatch, files
):
    def write_responses(ids):
        rows = [
            make_response(response_id, body([make_node(CUR, "202003", response_id)]))
            for response_id in ids
        ]
        pq.write_table(
            make_arrow_table("responses", rows), table_dir / f"{ids[0]}.parquet"
        )

    def run_replay():
        return [
            value
            for (value,) in collect_sorted(
                stream_ingest_responses(spark, str(tmp_path), store.root), "value"
            )
        ]

    def fail_on_second_batch(batch_store, batch_df):
        loading.load_responses(batch_store, batch_df)
        if batch_store.commit_count():
            raise RuntimeError("stopped")

    table_dir = tmp_path / "responses.parquet"
    store = TableStore(spark, str(tmp_path / "out"))
    table_dir.mkdir()
    for file_index in range(files):
        write_responses(range(file_index, 40, files))
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(responses, "load_responses", fail_on_second_batch)
        run_replay()
    assert store.read(loading.LOADED).count() == 14

    write_responses([40])
    assert run_replay() == list(range(41))
    assert store.commit_count() >= 4
    assert pq.read_table(tmp_path / "out" / "inbox" / "responses").num_rows == 41
