"""Alerts and silence of watched codes, and cell histories, with the caller's own rules, against plain replays."""

import datetime as dt
import os
import weakref
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventflow.plans import cells, feed
from eventflow.sources.tables import read_table, read_table_stream
from eventflow.streaming.state import rows_in_order
from tests.test_streaming import run_all, split_into_files

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def watched_events(spark, small):
    codes = {r.code: r.zone for r in read_table(spark, small, "code_catalog").where("watched").collect()}
    rows = feed.valid_events(spark, small).select("feed_id", "code", "ts_ms", F.unix_micros("arrived_at").alias("at")).orderBy("feed_id").collect()
    return codes, rows


def test_alerts_pause_for_ten_minutes_across_a_restart(spark, small, watched_events, tmp_path):
    codes, events = watched_events
    want, last = set(), {}
    for r in events:
        if r.code in codes and (r.code not in last or r.at - last[r.code] >= 600 * 10**6):
            last[r.code] = r.at
            want.add((r.feed_id, r.code, codes[r.code]))
    src, out, ck = (str(tmp_path / x) for x in ("in", "out", "ck"))
    for start, stop in ((0, 2), (2, 6)):
        split_into_files(f"{small}/event_feed.parquet", src, "feed_id", 6, start, stop)
        run_all(feed.run_code_alerts(read_table_stream(spark, src, "event_feed", 1), read_table(spark, small, "code_catalog"), out, ck, available_now=True))
    got = [(r.feed_id, r.code, r.zone) for r in spark.read.parquet(out).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert {(r.feed_id, r.code, r.zone) for r in feed.watched_code_alerts(spark, small).collect()} == want


def test_the_alert_rule_can_be_replaced(spark, small, watched_events, tmp_path):
    """Here every third event of a code raises an alert, and no state ever expires."""
    codes, events = watched_events
    seen, want = defaultdict(int), set()
    for r in events:
        if r.code in codes:
            seen[r.code] += 1
            if seen[r.code] % 3 == 0:
                want.add(r.feed_id)

    def third(row, state):
        n = (state[0] if state else 0) + 1
        return n % 3 == 0, (n,)

    src = str(tmp_path / "in")
    split_into_files(f"{small}/event_feed.parquet", src, "feed_id", 3)
    run_all(feed.run_code_alerts(read_table_stream(spark, src, "event_feed", 1), read_table(spark, small, "code_catalog"), str(tmp_path / "out"),
                                 str(tmp_path / "ck"), available_now=True, rule=third, state_schema="n bigint", expires=lambda state: 2**60))
    assert {r.feed_id for r in spark.read.parquet(str(tmp_path / "out")).collect()} == want


def test_rows_of_a_busy_key_are_sorted_in_parts():
    alive = weakref.WeakSet()
    most = 0

    def chunks():
        nonlocal most
        for i in range(50):
            chunk = pd.DataFrame({"a": [(i * 37 + j * 11) % 90 if j else None for j in range(100)], "b": range(i * 100, i * 100 + 100)})
            everything.append(chunk.to_dict("records"))
            alive.add(chunk._mgr)
            yield chunk
            del chunk
            most = max(most, len(alive))

    everything = []
    got = [(r["a"], r["b"]) for r in rows_in_order(chunks(), ["a"], held=500)]
    want = sorted(((r["a"], r["b"]) for rows in everything for r in rows), key=lambda r: (pd.isna(r[0]), 0 if pd.isna(r[0]) else r[0]))
    assert [b for _, b in got] == [b for _, b in want] and len(got) == 5000
    assert most <= 6


def test_silence_is_the_longest_piece_of_a_day(spark, small, watched_events):
    codes, events = watched_events
    day_ms, times = 86_400_000, defaultdict(list)
    for r in events:
        times[r.code, r.ts_ms // day_ms].append(r.ts_ms)
    days = {day for _, day in times}
    want = set()
    for code in codes:
        for day in days:
            own = sorted(times.get((code, day), []))
            cuts = [day * day_ms, *own, (day + 1) * day_ms]
            want.add((code, dt.date(1970, 1, 1) + dt.timedelta(days=day), len(own), max(b - a for a, b in zip(cuts, cuts[1:]))))
    assert {tuple(r) for r in feed.watched_code_silence(spark, small).collect()} == want
    busiest = feed.watched_code_silence(spark, small, lambda key, rows: [{"code": key[0], "events": max(r["ts_ms"] or 0 for r in rows)}])
    assert busiest.count() == len(want) and busiest.where("day is not null").count() == 0


def test_the_rule_of_cell_histories_can_be_replaced(spark, small):
    """A rule that keeps a cell's first value and lets a put of an empty value clear it."""
    def first_value(mutation, held):
        if mutation["kind"] == "delete" or mutation["value"] == b"":
            return None
        return held or mutation

    want, open_ = set(), {}
    for r in cells.mutations(spark, small).where(F.col("family").isin(*cells.FAMILIES)).orderBy("mutation_id").collect():
        cell = (r.row_key, r.family, r.qualifier)
        if r.kind == "delete" or r.value == b"":
            if cell in open_:
                want.add((*cell, open_.pop(cell), r.mutation_id, r.kind))
        else:
            open_.setdefault(cell, r.mutation_id)
    want |= {(*cell, at, None, None) for cell, at in open_.items()}
    got = cells.cell_value_history(spark, small, first_value).select("row_key", "family", "qualifier", "from_id", "to_id", "ended_by")
    assert {tuple(r) for r in got.collect()} == want


def test_version_conflicts_read_few_tables(spark, small):
    plan = cells.cell_version_conflicts(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") <= 12
