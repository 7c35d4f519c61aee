import datetime as dt

from pyspark.sql import functions as F

from eventflow.functions.parse import parse_events
from eventflow.operators.windows import late_events, session_sum, sliding_sum, tumbling_sum, watermark, window_summary
from tests.conftest import rows

E = dt.datetime(1970, 1, 1)

OUT_OF_ORDER = [
    (1, "a,1970-01-01 00:00:01.000"),
    (2, "a,1970-01-01 00:00:02.999"),
    (3, "b,1970-01-01 00:00:12.999"),
    (4, "a,1970-01-01 00:00:00.500"),
    (5, "b,1970-01-01 00:00:14.000"),
    (6, "a,1970-01-01 00:00:03.000"),
]


def events(spark):
    df = spark.createDataFrame(OUT_OF_ORDER, "seq long, line string")
    return parse_events(df, "line").select("seq", "code", "ts", "ts_ms")


def test_watermark_is_shared_by_all_keys_and_starts_at_zero(spark):
    got = rows(watermark(events(spark), "ts_ms", "seq").orderBy("seq"), "max_ts_ms", "watermark_ms")
    assert [g[1] for g in got] == [-10000, -9000, -7001, 2999, 2999, 4000]
    assert [g[0] for g in got] == [1000, 2999, 12999, 12999, 14000, 14000]


def test_late_rows_are_those_whose_window_is_closed(spark):
    got = rows(late_events(events(spark), "ts_ms", "seq").orderBy("seq"), "is_late")
    assert [g[0] for g in got] == [False, False, False, True, False, False]


def test_window_summary_over_kept_rows(spark):
    kept = late_events(events(spark), "ts_ms", "seq").where(~F.col("is_late"))
    got = sorted(rows(window_summary(kept, "code", "ts", "3 seconds")))
    assert got == [
        ("a", 1, "1970-01-01 00:00:03.000", "1970-01-01 00:00:03.000", "1970-01-01 00:00:03.000",
         "1970-01-01 00:00:06.000"),
        ("a", 2, "1970-01-01 00:00:01.000", "1970-01-01 00:00:02.999", "1970-01-01 00:00:00.000",
         "1970-01-01 00:00:03.000"),
        ("b", 2, "1970-01-01 00:00:12.999", "1970-01-01 00:00:14.000", "1970-01-01 00:00:12.000",
         "1970-01-01 00:00:15.000"),
    ]


def timed(spark, secs):
    return spark.createDataFrame([(i, "k", E + dt.timedelta(seconds=s), 1) for i, s in enumerate(secs)],
                                 "seq long, key string, ts timestamp, value long")


def test_time_windows(spark):
    def s(x):
        return E + dt.timedelta(seconds=x)

    assert sorted(rows(tumbling_sum(timed(spark, [0, 29, 30]), ["key"], "ts", "value"),
                       "window_start", "total")) == [(s(0), 2), (s(30), 1)]
    assert sorted(rows(sliding_sum(timed(spark, [35]), ["key"], "ts", "value"), "window_start", "window_end")) == \
        [(s(10), s(40)), (s(20), s(50)), (s(30), s(60))]
    assert sorted(rows(session_sum(timed(spark, [0, 30, 61]), ["key"], "ts", "value"),
                       "session_start", "session_end", "n")) == [(s(0), s(60), 2), (s(61), s(91), 1)]


def test_sessions_match_brute_force_with_tiny_blocks(spark):
    import random

    from eventflow.operators.scan import ROWS_PER_BLOCK_CONF
    from eventflow.operators.windows import session_starts
    rnd = random.Random(17)
    data = []
    for i in range(600):
        # a hot key, a null key, repeated times and gaps of exactly the session gap
        k = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", None])
        s = rnd.choice([rnd.randint(0, 4000), 30 * rnd.randint(0, 100)])
        data.append((i, k, E + dt.timedelta(seconds=s)))
    df = spark.createDataFrame(data, "id long, key string, ts timestamp")
    spark.conf.set(ROWS_PER_BLOCK_CONF, "7")
    try:
        got = {r.id: r.session_start for r in session_starts(df, ["key"], "ts", "30 seconds").collect()}
    finally:
        spark.conf.unset(ROWS_PER_BLOCK_CONF)
    want = {}
    by_key = {}
    for i, k, ts in data:
        by_key.setdefault(k, []).append((ts, i))
    for k, rows_ in by_key.items():
        rows_.sort()
        start, prev = None, None
        for ts, i in rows_:
            if prev is None or (ts - prev).total_seconds() > 30:
                start = ts
            prev = ts
            want[i] = start
    assert got == want


def test_blocks_stay_even_beside_outlying_times(spark):
    from eventflow.operators.scan import BLOCK, ROWS_PER_BLOCK_CONF, with_even_blocks
    n = 20_000
    d = spark.range(n).select("id", F.when(F.col("id") == 7, 2**62).when(F.col("id") == 8, -2**62)
                              .when(F.col("id") % 1000 == 9, None).otherwise(F.col("id") * 3).alias("v"))
    spark.conf.set(ROWS_PER_BLOCK_CONF, "200")
    try:
        got = (with_even_blocks(d, "v").groupBy(BLOCK)
               .agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).orderBy(BLOCK).collect())
    finally:
        spark.conf.unset(ROWS_PER_BLOCK_CONF)
    assert max(r.n for r in got) <= 3 * 200 and len(got) > 50
    assert all(a.hi < b.lo for a, b in zip(got, got[1:]))


def test_power_of_two_buckets_are_exact_at_the_edges(spark):
    from eventflow.plans.feed import power_of_two_at_least
    xs = [1, 2, 3, 4, 5, 1023, 1024, 1025, 2 ** 40, 2 ** 40 + 1, 2 ** 52 - 1]
    df = spark.createDataFrame([(x,) for x in xs], "x long")
    got = [r[0] for r in df.select(power_of_two_at_least(F.col("x"))).collect()]
    assert got == [1 << max(0, (x - 1).bit_length()) for x in xs]
