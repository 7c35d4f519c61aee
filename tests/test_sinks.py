import os

from eventflow.operators.udf import PartFileWriter, console_lines, custom_sink, from_rows
from eventflow.sinks.connectors import index_documents, index_requests, kafka_messages, upsert_documents
from tests.conftest import rows


def test_custom_writer_publishes_on_success(spark, tmp_path):
    df = spark.createDataFrame([(str(i),) for i in range(50)], "line string").repartition(4)
    folder = str(tmp_path / "custom")
    w = PartFileWriter(folder, "line")
    custom_sink(df, w.open, w.write, w.close)
    names = os.listdir(folder)
    assert names and not any(n.endswith(".inprogress") for n in names)
    assert sorted(rows(spark.read.text(folder), "value")) == sorted((str(i),) for i in range(50))


def test_index_requests_go_out_in_bulk(spark, tmp_path):
    df = spark.createDataFrame([(f'{{"data":"{i}"}}',) for i in range(5)], "doc string").coalesce(1)

    def send(lines, folder=str(tmp_path)):
        import uuid
        with open(os.path.join(folder, uuid.uuid4().hex), "w") as f:
            f.write("\n".join(lines))

    index_documents(df, "logs", send, batch_size=2)
    sent = sorted(f.read_text().split("\n") for f in tmp_path.iterdir())
    action = '{"index":{"_index":"logs"}}'
    assert sent == [[action, '{"data":"0"}', action, '{"data":"1"}'], [action, '{"data":"2"}', action, '{"data":"3"}'], [action, '{"data":"4"}']]


def test_upsert_keeps_first_data_and_last_log(spark):
    up = spark.createDataFrame([(1, "a/x", "a", "x"), (2, "a/x", "a2", "x2"), (3, "b/y", "b", "y")],
                               "o long, id string, data string, log string")
    first = upsert_documents(up, "id", "data", "log", ["o"])
    got = sorted(rows(first.drop("applied")))
    assert got == [("a/x", "a", "x2", 2), ("b/y", "b", "y", 1)]
    target = spark.createDataFrame([("a/x", "old", "old", 5, (0,)), ("c/z", "c", "z", 1, None)],
                                   "id string, data string, log string, n long, applied struct<o: long>")
    got = sorted(rows(upsert_documents(up, "id", "data", "log", ["o"], target).drop("applied")))
    assert got == [("a/x", "old", "x2", 7), ("b/y", "b", "y", 1), ("c/z", "c", "z", 1)]


def test_replaying_a_batch_leaves_the_index_unchanged(spark):
    schema = "o long, id string, data string, log string"
    one = spark.createDataFrame([(1, "a/x", "a", "x"), (2, "b/y", "b", "y")], schema)
    two = spark.createDataFrame([(3, "a/x", "a2", "x2"), (4, "c/z", "c", "z")], schema)
    index = upsert_documents(two, "id", "data", "log", ["o"], upsert_documents(one, "id", "data", "log", ["o"]))
    again = upsert_documents(two, "id", "data", "log", ["o"], index)
    assert sorted(rows(again)) == sorted(rows(index))
    assert sorted(rows(index.drop("applied"))) == [("a/x", "a", "x2", 2), ("b/y", "b", "y", 1), ("c/z", "c", "z", 1)]
    requests = index_requests(index.where("id = 'a/x'"), "logs", "log", "id").first()
    assert requests.action == '{"index":{"_index":"logs","_id":"a/x"}}'


def test_kafka_messages_and_console_lines_and_literals(spark):
    df = spark.createDataFrame([("grüße",)], "line string")
    assert bytes(kafka_messages(df, "line").first().value) == "grüße".encode()
    assert console_lines(spark.createDataFrame([(1, None)], "a int, b string")).first()[0] == "1 | null"
    lit = from_rows(spark, [("x",), ("y",)], "v string")
    assert rows(lit.orderBy("seq")) == [(1, "x"), (2, "y")]


def test_window_apply_sees_each_window_whole_in_order_and_exactly(spark):
    import datetime as dt

    from eventflow.operators.udf import window_apply
    base, big = dt.datetime(2024, 3, 1), 2**53 + 1
    data = [("a", base + dt.timedelta(seconds=s), s) for s in [5, 0, 1, 4, 2, 9]] + [("b", base, big), ("b", base, None)]
    data += [("long", base + dt.timedelta(milliseconds=k % 900), k) for k in range(500)]
    df = spark.createDataFrame(data, "key string, ts timestamp, v long")

    def spread(key, rows):
        values = [r["v"] for r in rows]
        yield {"key": key[0], "start": key[1], "first": values[0], "n": len(values), "total": sum(v or 0 for v in values)}

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = window_apply(df, ["key"], "ts", "3 seconds", spread, "key string, start timestamp, first long, n int, total long", ["v"]).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((r.key, (r.start - base).seconds, r.n, r.total) for r in got) == [
        ("a", 0, 3, 3), ("a", 3, 2, 9), ("a", 9, 1, 9), ("b", 0, 2, big), ("long", 0, 500, sum(range(500)))]
    assert {(r.key, r.first) for r in got} == {("a", 0), ("a", 4), ("a", 9), ("b", None), ("long", 0)}


def replayed_parts(data, max_bytes):
    """Each line's part when the lines are taken one by one."""
    want, state = {}, {}
    for seq, b, line in sorted(data, key=lambda x: x[0]):
        part, held = state.get(b, (0, 0))
        if held > max_bytes:
            part, held = part + 1, 0
        state[b] = (part, held + len((line or "").encode()) + 1)
        want[seq] = part
    return want


def test_socket_reader_shape_and_console_printing(spark, capsys):
    from eventflow.operators.udf import print_rows
    from eventflow.sources.lines import socket_lines
    # building the reader does not connect; only starting a query would
    s = socket_lines(spark, "localhost", 9)
    assert s.isStreaming and s.columns == ["line"]
    print_rows(spark.createDataFrame([("hello",)], "line string"), 5)
    assert "hello" in capsys.readouterr().out


def test_command_line_lists_and_runs_jobs(spark, data_dir, tmp_path, capsys):
    from eventflow.__main__ import jobs, main
    assert {"event_window_summary", "top_words", "cell_table_apply"} <= set(jobs())
    assert main(["list"]) == 0
    assert "event_window_summary" in capsys.readouterr().out
    out = str(tmp_path / "top")
    assert main(["run", "top_words", "--base", f"{data_dir}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 100
