import datetime as dt

from pyspark.sql import functions as F

from eventflow.functions.parse import decode_utf8, format_lines, log_documents, parse_events, split_pairs
from tests.conftest import rows


def test_event_lines_parse_only_the_exact_time_shape(spark):
    lines = [
        "a,2024-03-01 00:00:01.000",          # good
        " A ,2024-03-01 00:00:01.250,x,y",    # good: code kept as written, extra fields ignored
        ",2024-03-01 00:00:01.000",           # good: empty code
        "a,2024-03-01 00:00:01.000,,",        # good: trailing empty fields dropped
        "a,2024-13-01 00:00:01.000",          # month 13
        "a,2024-02-30 00:00:01.000",          # no such day
        "a,2024-03-01 00:00:01.000Z",         # trailing zone
        "a,2024-03-01T00:00:01.000",          # T separator
        "a,2024-03-01 00:00:01",              # no fraction
        "a,2024-03-01 00:00:01.5",            # short fraction
        "a,1709251201000",                    # epoch milliseconds
        "a, 2024-03-01 00:00:01.000",         # space before time
        "a",                                  # one field
        "",                                   # empty
        "   ",                                # blank
        None,                                 # tombstone
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "id long, line string")
    got = rows(parse_events(df, "line").orderBy("id"), "status", "code", "ts_ms", "reason")
    t = 1709251201000
    assert got[:4] == [("ok", "a", t, None), ("ok", " A ", t + 250, None), ("ok", "", t, None), ("ok", "a", t, None)]
    assert [g[0] for g in got[4:]] == ["bad"] * 12
    assert all(g[1] is None and g[2] is None for g in got[4:])
    assert [g[3] for g in got[4:]] == ["time"] * 8 + ["fields", "fields", "fields", "null"]


def test_parsed_time_is_utc(spark):
    df = spark.createDataFrame([("a,1970-01-01 00:00:01.000",)], "line string")
    r = parse_events(df, "line").first()
    assert r.ts_ms == 1000 and r.ts == dt.datetime(1970, 1, 1, 0, 0, 1)


def test_pairs_take_first_two_fields_and_strict_integers(spark):
    lines = ["a,b,c", ",b", "a,,c", "a,", "a", "", "k,12", "k,-7", "k, 5", "k,12.5", "k,many",
             "k,99999999999999999999", "k,+3", "k,-"]
    df = spark.createDataFrame(list(enumerate(lines)), "seq long, line string")
    got = rows(split_pairs(df, "line").orderBy("seq"), "status", "key", "value", "amount")
    assert got[:6] == [("ok", "a", "b", None), ("ok", "", "b", None), ("ok", "a", "", None),
                       ("bad", None, None, None), ("bad", None, None, None), ("bad", None, None, None)]
    assert [g[3] for g in got[6:]] == [12, -7, None, None, None, None, None, None]


def test_log_documents(spark):
    df = spark.createDataFrame([(1, "a,b"), (2, "a"), (3, "a,"), (4, ","), (5, "Auth ,x,y")], "id long, line string")
    got = rows(log_documents(df, "line").orderBy("id"), "status", "data", "log", "doc")
    assert got == [("doc", "a", "b", '{"data":"a","log":"b"}'), ("empty", None, None, "{}"), ("bad", None, None, None),
                   ("bad", None, None, None), ("doc", "Auth ", "x", '{"data":"Auth ","log":"x"}')]


def test_format_lines_after_seeded_total(spark):
    df = spark.createDataFrame([("foo", 1), ("foo", None)], "k string, t long")
    assert [r[0] for r in df.select(format_lines(["k", "t"])).collect()] == ["foo,1", "foo,"]


def test_decode_replaces_each_bad_sequence(spark):
    # made-up byte strings, some deliberately not valid UTF-8
    vals = [b"a\xffb", b"x\xe2\x82y", b"\xf0\x9f\x98", "grüße".encode(), b"", None]
    df = spark.createDataFrame([(bytearray(v) if v is not None else None,) for v in vals], "v binary")
    got = [r[0] for r in df.select(decode_utf8("v")).collect()]
    assert got == [v.decode("utf-8", "replace") if v is not None else None for v in vals]
    assert df.select(F.count("v")).first()[0] == 5
