"""Streams fed file by file give the batch results, also when stopped and restarted midway."""

import os
import time

import pyarrow.parquet as pq
import pytest

from eventflow.functions.parse import split_pairs
from eventflow.operators import running as run
from eventflow.operators.state import track_states
from eventflow.plans import service
from eventflow.plans.feed import event_window_summary
from eventflow.plans.text import streaming_word_count
from eventflow.sources.tables import read_table_stream
from eventflow.streaming import jobs
from eventflow.streaming.state import (count_window_stream, first_seen_stream, running_sum_stream,
                                       track_states_stream)
from tests import oracle


def split_into_files(src: str, dest: str, order: str, parts: int, start: int = 0, stop: int | None = None):
    """Write ``src`` ordered by ``order`` as ``parts`` files, giving files ``start``..``stop`` rising mtimes."""
    t = pq.read_table(src).sort_by(order)
    os.makedirs(dest, exist_ok=True)
    n = t.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in range(start, parts if stop is None else stop):
        path = os.path.join(dest, f"part-{i:04d}.parquet")
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def run_all(q):
    for x in (q if isinstance(q, list) else [q]):
        x.awaitTermination(300)
        assert x.exception() is None, x.exception()


def test_word_count_stream_resumes_after_restart(spark, small, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    split_into_files(f"{small}/text_lines.parquet", src, "line_id", 5, 0, 2)
    run_all(jobs.run_word_count(spark, src, out, ck, max_files=1, available_now=True))
    split_into_files(f"{small}/text_lines.parquet", src, "line_id", 5, 2, 5)
    run_all(jobs.run_word_count(spark, src, out, ck, max_files=1, available_now=True))
    got = oracle.rows_of_spark(spark.read.parquet(out).select("line_id", "pos", "word", "n"))
    want = oracle.rows_of_spark(streaming_word_count(spark, small))
    assert not oracle.diff(got, want), oracle.diff(got, want)


def pair_stream(spark, src):
    return split_pairs(read_table_stream(spark, src, "pair_lines", 1), "line")


def collect_stream(df, path, ck):
    q = jobs.run_checkpointed(df, path, ck, available_now=True)
    run_all(q)


def test_keyed_state_streams_equal_batch(spark, small, tmp_path):
    src = str(tmp_path / "in")
    split_into_files(f"{small}/pair_lines.parquet", src, "seq", 4)
    batch = split_pairs(spark.read.parquet(f"{small}/pair_lines.parquet"), "line")
    amounts = batch.where("amount is not null").select("seq", "key", "amount")
    s = pair_stream(spark, src)
    s_amounts = s.where("amount is not null").select("seq", "key", "amount")
    cases = {
        "seeded": (running_sum_stream(s_amounts, ["key"], ["seq"], "amount", "total", seeded_first=1),
                   run.running_sum_seeded(amounts, ["key"], ["seq"], "amount", 1)),
        "first": (first_seen_stream(s.where("key is not null").select("seq", "key", "line"), ["key"], ["seq"],
                                    ["line"]),
                  run.first_seen(batch.where("key is not null").select("seq", "key", "line"), ["key"], ["seq"])),
        "tumbling": (count_window_stream(s_amounts, ["key"], ["seq"], "amount", 5),
                     run.count_window_tumbling(amounts, ["key"], ["seq"], "amount", 5)),
        "sliding": (count_window_stream(s_amounts, ["key"], ["seq"], "amount", 6, 3),
                    run.count_window_sliding(amounts, ["key"], ["seq"], "amount", 6, 3)),
    }
    for name, (stream_df, batch_df) in cases.items():
        out = str(tmp_path / f"out-{name}")
        collect_stream(stream_df, out, str(tmp_path / f"ck-{name}"))
        got = oracle.rows_of_spark(spark.read.parquet(out).select(*batch_df.columns))
        want = oracle.rows_of_spark(batch_df)
        assert not oracle.diff(got, want), (name, oracle.diff(got, want))


def test_mood_stream_equals_batch(spark, small, tmp_path):
    src = str(tmp_path / "in")
    split_into_files(f"{small}/mood_messages.parquet", src, "message_id", 3)
    s = read_table_stream(spark, src, "mood_messages", 1).select("message_id", "actor", "event")
    out = str(tmp_path / "out")
    collect_stream(track_states_stream(s, ["actor"], ["message_id"], "event", service.MOOD_TRANSITIONS,
                                       service.INITIAL_MOOD), out, str(tmp_path / "ck"))
    b = spark.read.parquet(f"{small}/mood_messages.parquet").select("message_id", "actor", "event")
    want = track_states(b, ["actor"], ["message_id"], "event", service.MOOD_TRANSITIONS, service.INITIAL_MOOD)
    cols = ["message_id", "actor", "event", "state_before", "state_after"]
    assert not oracle.diff(oracle.rows_of_spark(spark.read.parquet(out).select(*cols)),
                           oracle.rows_of_spark(want.select(*cols)))


def test_window_summary_stream_closes_windows_once(spark, tmp_path):
    # made-up feed lines: one row per file, then a far-future marker that moves the watermark on
    lines = ["a,1970-01-01 00:00:01.000", "a,1970-01-01 00:00:02.999", "b,1970-01-01 00:00:12.999",
             "a,1970-01-01 00:00:00.500", "b,1970-01-01 00:00:14.000", "a,1970-01-01 00:00:03.000",
             "not a line", "zz,1970-01-02 00:00:00.000"]
    src = str(tmp_path / "in")
    os.makedirs(src)
    import pyarrow as pa
    for i, ln in enumerate(lines):
        t = pa.table({"feed_id": [i + 1], "arrived_at": pa.array([i], pa.timestamp("us", "UTC")),
                      "channel": ["tcp://test"], "line": [ln]})
        p = os.path.join(src, f"part-{i:04d}.parquet")
        pq.write_table(t, p)
        os.utime(p, (time.time() - 1000 + i, time.time() - 1000 + i))
    out, bad = str(tmp_path / "out"), str(tmp_path / "bad")
    run_all(jobs.run_window_summary(spark, src, out, str(tmp_path / "ck"), quarantine=bad, available_now=True))
    got = sorted(tuple(r) for r in spark.read.parquet(out).where("code != 'zz'").select("code", "n", "window_start")
                 .collect())
    # 12.999 s moves the watermark to the last millisecond of [0, 3 s), so the 0.5 s row is late
    assert got == [("a", 1, "1970-01-01 00:00:03.000"), ("a", 2, "1970-01-01 00:00:00.000"),
                   ("b", 2, "1970-01-01 00:00:12.000")]
    assert [r.reason for r in spark.read.parquet(bad).collect()] == ["fields"]


def test_time_window_sums_on_a_stream_match_batch(spark, tmp_path):
    import datetime as dt

    import pyarrow as pa

    from eventflow.operators.windows import session_sum, window_sum
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    # made-up keyed amounts at rising times; the last row is a far-future marker that closes windows
    secs = [0, 5, 29, 30, 31, 61, 95, 100, 131, 200]
    rows = [(i + 1, base + dt.timedelta(seconds=s), f"{'k' if i % 3 else 'j'},{i}") for i, s in enumerate(secs)]
    rows.append((len(rows) + 1, base + dt.timedelta(days=1), "zz,0"))
    src = str(tmp_path / "in")
    os.makedirs(src)
    for i, (seq, ts, line) in enumerate(rows):
        t = pa.table({"seq": [seq], "sent_at": pa.array([ts], pa.timestamp("us", "UTC")), "line": [line]})
        p = os.path.join(src, f"part-{i:04d}.parquet")
        pq.write_table(t, p)
        os.utime(p, (time.time() - 1000 + i, time.time() - 1000 + i))
    batch = split_pairs(spark.read.parquet(src), "line").where("key != 'zz'")
    stream = split_pairs(read_table_stream(spark, src, "pair_lines", 1), "line").withWatermark("sent_at", "0 seconds")
    cases = {
        "tumbling": (window_sum(stream, ["key"], "sent_at", "amount", "30 seconds"),
                     window_sum(batch, ["key"], "sent_at", "amount", "30 seconds")),
        "sliding": (window_sum(stream, ["key"], "sent_at", "amount", "30 seconds", "10 seconds"),
                    window_sum(batch, ["key"], "sent_at", "amount", "30 seconds", "10 seconds")),
        "session": (session_sum(stream, ["key"], "sent_at", "amount", "30 seconds"),
                    session_sum(batch, ["key"], "sent_at", "amount", "30 seconds")),
    }
    for name, (s, b) in cases.items():
        out = str(tmp_path / f"out-{name}")
        collect_stream(s, out, str(tmp_path / f"ck-{name}"))
        got = oracle.rows_of_spark(spark.read.parquet(out).where("key != 'zz'").select(*b.columns))
        assert not oracle.diff(got, oracle.rows_of_spark(b)), (name, oracle.diff(got, oracle.rows_of_spark(b)))


def test_event_dedup_changelog_equals_batch_after_restart(spark, small, tmp_path):
    from eventflow.plans import feed
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    split_into_files(f"{small}/event_feed.parquet", src, "feed_id", 4, 0, 2)
    run_all(jobs.run_event_dedup(spark, src, out, ck, available_now=True))
    split_into_files(f"{small}/event_feed.parquet", src, "feed_id", 4, 2, 4)
    run_all(jobs.run_event_dedup(spark, src, out, ck, available_now=True))
    got = oracle.rows_of_spark(jobs.latest_rows(spark, out, ["code", "ts_ms"]).select("code", "ts_ms", "feed_id",
                                                                                       "copies"))
    want = oracle.rows_of_spark(feed.event_dedup(spark, small))
    assert not oracle.diff(got, want), oracle.diff(got, want)


def test_room_activity_stream_equals_batch(spark, small, tmp_path):
    import json

    import pyarrow as pa

    from eventflow.plans import topic
    src = str(tmp_path / "in")
    split_into_files(f"{small}/topic_records.parquet", src, "ts", 3)
    # a made-up client event far in the future moves the watermark past every real window
    marker = json.dumps({"et": "zz", "vtm": 4102444800000, "body": {"client": "c", "room": "ZZ"}}).encode()
    t = pa.table({"topic": ["client-events"], "msg_partition": pa.array([0], pa.int32()),
                  "msg_offset": pa.array([-1], pa.int64()), "ts": pa.array([0], pa.timestamp("us", "UTC")),
                  "key": pa.array([None], pa.binary()), "value": pa.array([marker], pa.binary())})
    p = os.path.join(src, "part-9999.parquet")
    pq.write_table(t, p)
    os.utime(p, (time.time(), time.time()))
    out = str(tmp_path / "out")
    collect_stream(topic.room_activity_stream(read_table_stream(spark, src, "topic_records", 1)), out,
                   str(tmp_path / "ck"))
    got = oracle.rows_of_spark(spark.read.parquet(out).where("room != 'ZZ'"))
    want = oracle.rows_of_spark(topic.room_activity_minutes(spark, small))
    assert not oracle.diff(got, want), oracle.diff(got, want)


def test_keyed_totals_text_job_resumes_and_quarantines(spark, small, tmp_path):
    from eventflow.plans import pairs
    src, out, ck, bad = (str(tmp_path / n) for n in ("in", "out", "ck", "bad"))
    split_into_files(f"{small}/pair_lines.parquet", src, "seq", 4, 0, 2)
    run_all(jobs.run_keyed_totals(spark, src, out, ck, bad, available_now=True))
    split_into_files(f"{small}/pair_lines.parquet", src, "seq", 4, 2, 4)
    run_all(jobs.run_keyed_totals(spark, src, out, ck, bad, available_now=True))
    got = oracle.rows_of_spark(spark.read.text(out))
    want = oracle.rows_of_spark(pairs.keyed_amount_running_sum(spark, small).select("line"))
    assert not oracle.diff(got, want), oracle.diff(got, want)
    assert spark.read.parquet(bad).count() == pairs.pairs(spark, small).where("amount is null").count()


def test_custom_writer_on_a_stream(spark, small, tmp_path):
    from eventflow.operators.udf import PartFileWriter
    src = str(tmp_path / "in")
    split_into_files(f"{small}/text_lines.parquet", src, "line_id", 2)
    folder = str(tmp_path / "written")
    w = PartFileWriter(folder, "line")
    s = read_table_stream(spark, src, "text_lines", 1).select("line")
    run_all(jobs.custom_sink_stream(s, str(tmp_path / "ck"), w.open, w.write, w.close, available_now=True))
    got = oracle.rows_of_spark(spark.read.text(folder))
    want = oracle.rows_of_spark(spark.read.parquet(f"{small}/text_lines.parquet").select("line"))
    assert not oracle.diff(got, want), oracle.diff(got, want)


def test_window_summary_and_metered_streams_survive_a_restart(spark, small, tmp_path):
    import pyarrow as pa

    src = str(tmp_path / "in")
    split_into_files(f"{small}/event_feed.parquet", src, "feed_id", 4, 0, 2)

    def summary(out, ck, files=None):
        run_all(jobs.run_window_summary(spark, src, out, ck, max_files=files, available_now=True))

    def metered():
        feed_stream = read_table_stream(spark, src, "event_feed", 1)
        run_all(jobs.run_metered(feed_stream, str(tmp_path / "pass"), str(tmp_path / "ck-m"),
                                 str(tmp_path / "metrics"), available_now=True))

    summary(str(tmp_path / "out"), str(tmp_path / "ck"))
    metered()
    split_into_files(f"{small}/event_feed.parquet", src, "feed_id", 4, 2, 4)
    # a made-up far-future line closes every remaining window
    marker = pa.table({"feed_id": [2 ** 62], "arrived_at": pa.array([0], pa.timestamp("us", "UTC")),
                       "channel": ["tcp://test"], "line": ["zz,2100-01-01 00:00:00.000"]})
    p = os.path.join(src, "part-9999.parquet")
    pq.write_table(marker, p)
    os.utime(p, (time.time(), time.time()))
    summary(str(tmp_path / "out"), str(tmp_path / "ck"))
    metered()
    summary(str(tmp_path / "once"), str(tmp_path / "ck-once"), 1)
    cols = ["code", "n", "first_ts", "last_ts", "window_start", "window_end"]
    restarted = oracle.rows_of_spark(spark.read.parquet(str(tmp_path / "out")).select(*cols))
    unbroken = oracle.rows_of_spark(spark.read.parquet(str(tmp_path / "once")).select(*cols))
    assert not oracle.diff(restarted, unbroken)
    # however the feed is cut into batches, the stream drops exactly the rows that the batch job drops
    closed = spark.read.parquet(str(tmp_path / "once")).select(*cols)
    assert not oracle.diff(oracle.rows_of_spark(closed), oracle.rows_of_spark(event_window_summary(spark, small)))
    assert max(restarted.values()) == 1
    total = spark.read.parquet(f"{small}/event_feed.parquet").count() + 1
    assert jobs.metered_rows(spark, str(tmp_path / "metrics")).first().rows == total


def test_running_distinct_stream_equals_batch_across_a_restart(spark, small, tmp_path):
    from eventflow.plans.pairs import run_distinct_keys, running_distinct_keys
    src, out, ck = (str(tmp_path / x) for x in ("in", "out", "ck"))
    for start, stop in ((0, 2), (2, 5)):
        split_into_files(f"{small}/pair_lines.parquet", src, "seq", 5, start, stop)
        run_all(run_distinct_keys(spark, src, out, ck, max_files=1, available_now=True))
    got = oracle.rows_of_spark(spark.read.parquet(out).select("key", "first_seq", "n"))
    assert not oracle.diff(got, oracle.rows_of_spark(running_distinct_keys(spark, small)))


@pytest.mark.parametrize("size", [2, 7, 5000])
def test_count_windows_without_key_equal_batch_across_a_restart(spark, small, tmp_path, size):
    src, out, ck = (str(tmp_path / x) for x in ("in", "out", "ck"))
    for start, stop in ((0, 2), (2, 5)):
        split_into_files(f"{small}/pair_lines.parquet", src, "seq", 5, start, stop)
        rows = pair_stream(spark, src).where("amount is not null")
        run_all(jobs.run_count_windows(rows, "seq", "amount", out, ck, size, available_now=True))
    got = oracle.rows_of_spark(spark.read.parquet(out).select("window_no", "total"))
    batch = split_pairs(spark.read.parquet(f"{small}/pair_lines.parquet"), "line").where("amount is not null")
    assert not oracle.diff(got, oracle.rows_of_spark(run.count_window_all(batch, ["seq"], "amount", size).select("window_no", "total")))
