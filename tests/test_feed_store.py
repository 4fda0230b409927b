"""The current-flights store: merges are idempotent and keep the newest version.

All flight rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter

from linkrank.streaming import feed_jobs
from linkrank.streaming.feed_store import ROUTE_COLUMNS, FlightFeedStore
from linkrank.streaming.month_window import MonthWindowCounter
from linkrank.streaming.schemas import FLIGHTS_SCHEMA


def _row(flight_id, day, src, dst, at, delay=0):
    return (
        flight_id, day, "XX", 100, src, dst, "AAA", "BBB",
        dt.datetime(day.year, day.month, day.day, 8), delay, delay, False, 500,
        at, None,
    )


D1, D2 = dt.date(2030, 1, 31), dt.date(2030, 2, 1)
T1, T2, T3 = dt.datetime(2030, 2, 1, 1), dt.datetime(2030, 2, 2, 1), dt.datetime(2030, 2, 3, 1)


def _batch(spark, rows):
    return spark.createDataFrame(rows, FLIGHTS_SCHEMA)


def _routes(store):
    return {(r["src"], r["dst"]): r["flights"] for r in store.routes().collect()}


def test_merge_keeps_newest_and_replays_change_nothing(spark, scratch_dir):
    store = FlightFeedStore(spark, os.path.join(scratch_dir, "store"))
    first = [
        _row(1, D1, 10, 20, T2),
        _row(1, D1, 10, 20, T2),  # an exact copy
        _row(2, D2, 10, 30, T1),
        _row(3, D2, 30, 30, T1),  # a self-loop
        _row(4, D1, 20, None, T1),  # no destination yet
    ]
    store.apply(_batch(spark, first), 0)
    assert _routes(store) == {(10, 20): 1, (10, 30): 1, (30, 30): 1}

    second = [
        _row(1, D1, 10, 40, T1),  # older than the stored version: ignored
        _row(2, D2, 10, 40, T3, delay=9),  # newer: the flight moves to route 10->40
        _row(4, D1, 20, 10, T2),  # the destination arrives late
    ]
    store.apply(_batch(spark, second), 1)
    expected = {(10, 20): 1, (10, 40): 1, (30, 30): 1, (20, 10): 1}
    assert _routes(store) == expected

    # the same batch again, under its id and under a new one
    store.apply(_batch(spark, second), 1)
    store.apply(_batch(spark, second), 2)
    assert _routes(store) == expected

    current = {r["flight_id"]: r for r in store.current().collect()}
    assert sorted(current) == [1, 2, 3, 4]
    assert current[1]["dest_airport_id"] == 20 and current[1]["ingested_at"] == T2
    assert current[2]["dest_airport_id"] == 40 and current[2]["dep_delay"] == 9
    assert current[4]["dest_airport_id"] == 10


def test_flight_moved_to_another_month_is_read_once(spark, scratch_dir):
    store = FlightFeedStore(spark, os.path.join(scratch_dir, "store"))
    store.apply(_batch(spark, [_row(7, D1, 10, 20, T1)]), 0)
    store.apply(_batch(spark, [_row(7, D2, 10, 20, T2)]), 1)
    rows = store.current().collect()
    assert [(r["flight_id"], r["fl_date"]) for r in rows] == [(7, D2)]
    assert _routes(store) == {(10, 20): 1}


def test_a_batch_stopped_between_any_two_writes_is_replayed_whole(spark, scratch_dir, monkeypatch):
    first = [_row(1, D1, 10, 20, T1), _row(2, D1, 10, 20, T1), _row(3, D2, 10, 30, T1)]
    second = [_row(1, D1, 10, 40, T2), _row(4, D1, 20, 10, T2)]
    steps = ["changes", "routes", "current", "_committed"]
    for stop in steps:
        store = FlightFeedStore(spark, os.path.join(scratch_dir, f"before-{stop}"))
        store.apply(_batch(spark, first), 0)

        def fail(*args, **kwargs):
            raise InterruptedError(stop)

        with monkeypatch.context() as patch:
            if stop == "_committed":
                patch.setattr("linkrank.storage.write_text", fail)
            else:
                write = DataFrameWriter.parquet
                patch.setattr(DataFrameWriter, "parquet", lambda w, path, *a, **k:
                              fail() if f"/{stop}/" in path else write(w, path, *a, **k))
            with pytest.raises(InterruptedError):
                store.apply(_batch(spark, second), 1)
        assert sorted(r["flight_id"] for r in store.current().collect()) == [1, 2, 3]
        assert _routes(store) == {(10, 20): 2, (10, 30): 1}

        FlightFeedStore(spark, store.root).apply(_batch(spark, second), 1)
        assert sorted(r["flight_id"] for r in store.current().collect()) == [1, 2, 3, 4]
        assert _routes(store) == {(10, 20): 1, (10, 30): 1, (10, 40): 1, (20, 10): 1}
        assert store.replaced_folders() == [f"{store.root}/current/v=0/month=2030-01"]


def test_month_without_destinations_is_reported(spark, scratch_dir):
    counter = MonthWindowCounter(spark, os.path.join(scratch_dir, "window"))
    counter.apply(_batch(spark, [_row(1, D1, 10, None, T1), _row(2, D2, 10, 20, T1)]), 0)
    counter.flush()
    got = {(r["month"], r["flights"], r["dropped_rows"]) for r in counter.result().collect()}
    assert got == {(D1.replace(day=1), 0, 0), (D2, 1, 0)}


def test_ingest_skips_loaded_files_and_half_written_batches(spark, scratch_dir):
    from linkrank.streaming.file_ingest import EdgeIngest

    # made-up CSV lines: a header, two flights, a blank and a malformed line
    lines = spark.createDataFrame(
        [
            ("2030-01/a.csv", 0, "d,c,n,o,t"),
            ("2030-01/a.csv", 1, "2030-01-01,XX,1, 10 ,020,A,B"),
            ("2030-01/a.csv", 2, "2030-01-01,XX,1,NA,20,A,B"),
            ("2030-01/b.csv", 0, "d,c,n,o,t"),
            ("2030-01/b.csv", 1, "2030-01-02,XX,2,30,40,A,B"),
            ("2030-01/b.csv", 2, "  "),
        ],
        "file string, line_no bigint, line string",
    )
    root = os.path.join(scratch_dir, "ingest")
    ingest = EdgeIngest(spark, root)
    ingest.apply(lines.where("file = '2030-01/a.csv'"), 0, "first-")
    # a batch stopped after writing its edges, before its file registry
    spark.createDataFrame([("2030-01/b.csv", 1, 30, 40)], "file string, line_no bigint, src int, dst int") \
        .write.parquet(os.path.join(root, "edges", "batch=first-00000001"))
    # a rerun under a fresh checkpoint sees every file again
    ingest.apply(lines, 0, "rerun-")
    ingest.apply(lines, 1, "rerun-")
    got = sorted(tuple(r) for r in ingest.edges().collect())
    assert got == [("2030-01/a.csv", 1, 10, 20), ("2030-01/b.csv", 1, 30, 40)]
    loaded = sorted(r["file"] for r in ingest.loaded_files().collect())
    assert loaded == ["2030-01/a.csv", "2030-01/b.csv"]


def test_current_flights_are_read_without_a_shuffle_even_if_a_month_lost_its_last(spark, scratch_dir):
    store = FlightFeedStore(spark, os.path.join(scratch_dir, "store"))
    store.apply(_batch(spark, [_row(7, D1, 10, 20, T1), _row(8, D2, 10, 20, T1)]), 0)
    store.apply(_batch(spark, [_row(7, D2, 10, 30, T2)]), 1)
    current = store.current()
    assert "Exchange" not in current._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["flight_id"], r["fl_date"]) for r in current.collect()) == [(7, D2), (8, D2)]
    assert store.replaced_folders() == [f"{store.root}/current/v=0/month=2030-01", f"{store.root}/current/v=0/month=2030-02"]


def test_a_batch_shuffles_its_flights_once(spark, scratch_dir):
    store = FlightFeedStore(spark, os.path.join(scratch_dir, "store"))
    stored, new = _batch(spark, [_row(1, D1, 10, 20, T1)]), _batch(spark, [_row(1, D1, 10, 30, T2), _row(2, D1, 10, 20, T2)])
    merged = store._merged(stored, new)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    got = {r["flight_id"]: (r["dest_airport_id"], r["replaced"]["dst"]) for r in merged.collect()}
    assert got == {1: (30, 20), 2: (20, None)}


def test_a_store_of_routes_moves_and_keeps_no_other_columns(spark, scratch_dir):
    store = FlightFeedStore(spark, os.path.join(scratch_dir, "store"), columns=())
    landing = os.path.join(scratch_dir, "landing")
    for rows in ([_row(1, D1, 10, 20, T1), _row(2, D1, 10, 20, T1)], [_row(1, D2, 10, 30, T2)]):
        _batch(spark, rows).write.mode("append").parquet(landing)
        feed_jobs.run_feed(feed_jobs.delivery_stream(spark, landing), store, os.path.join(scratch_dir, "checkpoint"))
    assert _routes(store) == {(10, 20): 1, (10, 30): 1}
    stored = spark.read.parquet(*{f.rsplit("/", 1)[0] for f in store.current().inputFiles()})
    assert set(stored.columns) == {*ROUTE_COLUMNS, "replaced"}


def test_changed_months_are_looked_up_only_when_asked_for(spark, scratch_dir, monkeypatch):
    frame, collected = type(spark.range(0)), []
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda df: collected.append(df.columns) or collect(df))
    store = FlightFeedStore(spark, os.path.join(scratch_dir, "store"))
    undated = (8, None, *_row(8, D1, 10, 20, T1)[2:])
    first = store.apply(_batch(spark, [_row(7, D1, 10, 20, T1), undated]), 0)
    assert collected == []
    second = store.apply(_batch(spark, [_row(7, D2, 10, 20, T2), _row(7, D2, 10, 20, T2)]), 1)
    collected.clear()
    assert first.months == [D1.replace(day=1)] and second.months == second.months == [D1.replace(day=1), D2]
    assert len(collected) == 2
    assert store.apply(_batch(spark, []), 1).months == second.months
    assert store.apply(_batch(spark, []), 2).months == []
