"""The jobs' entry points that write outputs: word count files, cell tables, quarantines, archives,
index delivery and the streaming account replay."""

import json
import os
import random

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventflow.operators.accounts import account_outcomes
from eventflow.plans import cells, feed, text, topic
from eventflow.sources.tables import read_table_stream
from eventflow.streaming.jobs import run_checkpointed
from eventflow.streaming.state import account_outcomes_stream
from tests import oracle
from tests.test_streaming import run_all, split_into_files


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_text_word_count_job_reads_text_files(spark, small, tmp_path):
    src = tmp_path / "texts"
    src.mkdir()
    lines = [r.line for r in spark.read.parquet(f"{small}/text_lines.parquet").orderBy("line_id").collect()]
    (src / "a.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    out = text.run_text_word_count(spark, str(src), str(tmp_path / "counts"))
    assert not oracle.diff(oracle.rows_of_spark(out), oracle.rows_of_spark(text.text_word_count(spark, small)))


def test_cell_table_is_recreated_and_rejects_unknown_families(spark, small, tmp_path):
    table = "cells_test"
    loc = str(tmp_path / "cells")
    q = str(tmp_path / "rejected")
    got = cells.apply_mutation_log(spark, table, cells.mutations(spark, small), loc, q)
    want = cells.cell_table_apply(spark, small)
    assert not oracle.diff(oracle.rows_of_spark(got.select(*want.columns)), oracle.rows_of_spark(want))
    assert spark.read.parquet(q).where(F.col("family").isin("basic", "stats")).count() == 0
    again = cells.apply_mutation_log(spark, table, cells.mutations(spark, small), loc)
    assert again.count() == want.count()
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_split_feed_and_rolled_parts(spark, small, tmp_path):
    feed.split_feed(spark, small, str(tmp_path / "main"), str(tmp_path / "bad"))
    parsed = feed.parsed_feed(spark, small)
    assert spark.read.parquet(str(tmp_path / "main")).count() == parsed.where("status = 'ok'").count()
    assert spark.read.parquet(str(tmp_path / "bad")).count() == parsed.where("status = 'bad'").count()
    feed.write_rolled_parts(spark, small, str(tmp_path / "parts"))
    back = spark.read.schema("value string, channel string, part int").text(str(tmp_path / "parts"))
    assert back.count() == feed.feed(spark, small).where("line is not null").count()


def test_log_source_check_can_fail_the_job(spark, small):
    problems = topic.check_log_sources(spark, small)
    if problems.count():
        with pytest.raises(AssertionError):
            topic.check_log_sources(spark, small, fail=True)


def test_log_indexing_sends_every_document(spark, small, tmp_path):
    src = str(tmp_path / "in")
    split_into_files(f"{small}/topic_records.parquet", src, "ts", 2)
    sink = tmp_path / "sent"
    sink.mkdir()

    def send(lines, folder=str(sink)):
        import uuid
        with open(os.path.join(folder, uuid.uuid4().hex), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")

    q = topic.run_log_indexing(spark, src, "logs", send, str(tmp_path / "ck"), str(tmp_path / "bad"), 50,
                               available_now=True)
    run_all(q)
    sent = sum(len(open(sink / f, encoding="utf-8").read().splitlines()) for f in os.listdir(sink))
    docs = topic.log_index_documents(spark, small)
    assert sent == 2 * docs.where("status != 'bad'").count()
    assert spark.read.parquet(str(tmp_path / "bad")).count() == docs.where("status = 'bad'").count()


def test_replayed_and_late_upserts_leave_the_index_as_it_is(spark, small, tmp_path):
    """The index here is a dictionary under the rule of its versions; requests reach it twice and in any order."""
    src, sink = str(tmp_path / "in"), tmp_path / "sent"
    sink.mkdir()

    def send(lines, folder=str(sink)):
        import uuid
        with open(os.path.join(folder, uuid.uuid4().hex), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")

    # every record comes twice under different offsets, so that documents change
    own = pq.read_table(f"{small}/topic_records.parquet")
    later = own.set_column(own.schema.get_field_index("msg_offset"), "msg_offset", pc.add(own["msg_offset"], 10**6))
    base = tmp_path / "base"
    base.mkdir()
    pq.write_table(pa.concat_tables([own, later]), base / "topic_records.parquet")
    for start, stop in ((0, 2), (2, 4)):
        split_into_files(str(base / "topic_records.parquet"), src, "msg_offset", 4, start, stop)
        run_all(topic.run_document_upserts(spark, src, "logs", send, str(tmp_path / "ck"), 50, available_now=True, max_files=1))
    requests = []
    for f in sink.iterdir():
        lines = f.read_text(encoding="utf-8").split("\n")[:-1]
        requests += zip(lines[::2], lines[1::2])
    requests *= 2
    random.Random(3).shuffle(requests)
    index = {}
    for action, doc in requests:
        target = json.loads(action)["index"]
        assert target["version_type"] == "external_gte"
        if target["_id"] not in index or target["version"] >= index[target["_id"]]["n"]:
            index[target["_id"]] = json.loads(doc)
    want = {r.id: {"data": r.data, "log": r.log, "n": r.n} for r in topic.log_document_upsert(spark, str(base)).collect()}
    assert index == want and len(requests) > 2 * len(want)


def test_feed_archive_and_sequence_streams(spark, small, tmp_path):
    src = str(tmp_path / "in")
    split_into_files(f"{small}/event_feed.parquet", src, "feed_id", 3, 0, 1)
    run_all(feed.run_sequence(spark, src, str(tmp_path / "seq"), str(tmp_path / "ck-seq"), available_now=True))
    split_into_files(f"{small}/event_feed.parquet", src, "feed_id", 3, 1, 3)
    run_all(feed.run_sequence(spark, src, str(tmp_path / "seq"), str(tmp_path / "ck-seq"), available_now=True))
    got = oracle.rows_of_spark(spark.read.parquet(str(tmp_path / "seq")).select("feed_id", "channel", "n"))
    assert not oracle.diff(got, oracle.rows_of_spark(feed.stateful_sequence(spark, small)))


def archived(spark, path):
    """The archive's lines, also by file: ``{(bucket, part, batch): [lines in order]}``."""
    files = {}
    for folder, _, names in os.walk(path):
        for name in names:
            if name.startswith("part-"):
                key = tuple(x.split("=")[1] for x in os.path.relpath(folder, path).split(os.sep))
                with open(os.path.join(folder, name), encoding="utf-8", newline="\n") as f:
                    files.setdefault(key, []).extend(f.read().split("\n")[:-1])
    return files


@pytest.mark.parametrize("limit", [2000, 100 << 20])
def test_archive_parts_go_on_across_batches_restarts_and_replays(spark, small, tmp_path, monkeypatch, limit):
    monkeypatch.setattr(feed, "DAILY_PART_BYTES", limit)
    src, out, ck, index = (str(tmp_path / x) for x in ("in", "arch", "ck", "index"))

    def once():
        run_all(feed.run_feed_archive(spark, src, out, ck, index, available_now=True, max_files=1))

    split_into_files(f"{small}/event_feed.parquet", src, "feed_id", 5, 0, 2)
    once()
    before = archived(spark, out)
    os.remove(f"{ck}/archive/commits/1")  # as if the job had stopped between writing batch 1 and noting it
    os.remove(f"{ck}/archive/commits/.1.crc") if os.path.exists(f"{ck}/archive/commits/.1.crc") else None
    split_into_files(f"{small}/event_feed.parquet", src, "feed_id", 5, 2, 5)
    once()
    files = archived(spark, out)
    assert {k: v for k, v in files.items() if int(k[2]) < 2} == before and len({k[2] for k in files}) == 5

    lines = (spark.read.parquet(f"{small}/event_feed.parquet").where("line is not null").orderBy("feed_id")
             .select("feed_id", F.date_format("arrived_at", "yyyy-MM-dd"), "line").collect())
    want, state, part_of = {}, {}, {}
    for seq, bucket, line in lines:
        part, held = state.get(bucket, (0, 0))
        if held > limit:
            part, held = part + 1, 0
        state[bucket] = (part, held + len(line.encode()) + 1)
        want.setdefault((bucket, str(part)), []).extend(line.split("\n"))
        part_of[seq] = (bucket, part)
    got = {}
    for (bucket, part, _), own in sorted(files.items(), key=lambda x: int(x[0][2])):
        got.setdefault((bucket, part), []).extend(own)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
    assert {r.order: (r.bucket, r.part) for r in spark.read.schema("bucket string, order long, part int").parquet(index).collect()} == part_of


def test_topic_archive_writes_its_lines(spark, small, tmp_path):
    rows = topic.topic_hourly_archive(spark, small, str(tmp_path / "hourly"))
    back = spark.read.schema("value string, bucket string").option("lineSep", "\n").text(str(tmp_path / "hourly")).select("value", "bucket")
    assert not oracle.diff(oracle.rows_of_spark(back), oracle.rows_of_spark(rows.select(F.col("line").alias("value"), "bucket")))


def test_account_stream_equals_batch_without_credentials(spark, small, tmp_path):
    src = str(tmp_path / "in")
    split_into_files(f"{small}/account_requests.parquet", src, "request_id", 3, 0, 2)
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")

    def once():
        s = read_table_stream(spark, src, "account_requests", 1)
        run_all(run_checkpointed(account_outcomes_stream(s, "made-up key"), out, ck, available_now=True))

    once()
    split_into_files(f"{small}/account_requests.parquet", src, "request_id", 3, 2, 3)
    once()
    cols = ["request_id", "name", "outcome", "error_code", "reason"]
    got = spark.read.parquet(out)
    assert "credential" not in got.columns
    want = account_outcomes(spark.read.parquet(f"{small}/account_requests.parquet")).select(*cols)
    assert not oracle.diff(oracle.rows_of_spark(got.select(*cols)), oracle.rows_of_spark(want))
    creds = {r.credential for r in spark.read.parquet(f"{small}/account_requests.parquet").collect() if r.credential}
    stored = b"".join(open(os.path.join(root, f), "rb").read() for root, _, fs in os.walk(ck) for f in fs)
    assert not any(c.encode() in stored for c in creds if len(c) >= 6)
