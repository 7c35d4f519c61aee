"""Jobs whose rules are easiest to state in plain Python, checked against a Python replay of
the whole table (JSON payloads, UTF-8 decoding, log documents, cell lookups, estimates)."""

import json
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import duckdb
import pytest

from eventflow.plans import cells, feed, pairs, reference_sql, text, topic
from tests import oracle

INT64 = (-(2 ** 63), 2 ** 63 - 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def table(base, name, cols="*", where=""):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con.execute(f"SELECT {cols} FROM read_parquet('{base}/{name}.parquet') {where}").fetchall()


def decode(v):
    return None if v is None else bytes(v).decode("utf-8", "replace")


def loads(text_):
    if text_ is None:
        return "invalid", None
    try:
        doc = json.loads(text_, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "invalid", None
    return ("object" if isinstance(doc, dict) else "other"), doc


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and INT64[0] <= v <= INT64[1]


def jstr(d, k):
    v = d.get(k) if isinstance(d, dict) else None
    return v if isinstance(v, str) else None


def client_records(base):
    seen = {}
    for p, o, ts, v in table(base, "topic_records", "msg_partition, msg_offset, ts, value",
                             "WHERE topic = 'client-events'"):
        seen[(p, o)] = (ts, v)
    out = {}
    for k, (ts, v) in seen.items():
        status, doc = loads(decode(v))
        out[k] = (status, doc, v, ts)
    return out


def as_counter(rows_):
    return Counter(tuple(oracle.norm(x) for x in r) for r in rows_)


def check(df, expected_rows):
    got = oracle.rows_of_spark(df)
    want = as_counter(expected_rows)
    assert not oracle.diff(got, want), oracle.diff(got, want)


def test_client_event_parse(spark, base):
    exp = []
    for (p, o), (status, doc, _, _) in client_records(base).items():
        body = doc.get("body") if isinstance(doc, dict) else None
        vtm = doc.get("vtm") if isinstance(doc, dict) else None
        exp.append((p, o, status, jstr(doc, "et"), vtm if is_int(vtm) else None, jstr(body, "client_type")))
    check(topic.client_event_parse(spark, base), exp)


def test_room_and_platform(spark, base):
    rooms, plats = [], []
    groups = {"android": "mobile", "ios": "mobile", "web": "desktop", "pc": "desktop"}
    for (p, o), (status, doc, _, _) in client_records(base).items():
        if status != "object":
            continue
        body = doc.get("body")
        rooms.append((p, o, jstr(body, "room") or "NO_ROOM"))
        ct = jstr(body, "client_type")
        plats.append((p, o, ct, groups.get(ct, "unknown")))
    check(topic.client_room_lookup(spark, base), rooms)
    check(topic.client_platform_recode(spark, base), plats)


def language_rows(base):
    out = []
    for (p, o), (status, doc, _, _) in client_records(base).items():
        langs = doc.get("languages") if status == "object" else None
        if not isinstance(langs, list):
            continue
        for i, e in enumerate(langs):
            obj = isinstance(e, dict)
            name = jstr(e, "name")
            act = e.get("is_active") if obj else None
            act = act if isinstance(act, bool) else None
            c = e.get("completeness") if obj else None
            c = float(c) if isinstance(c, (int, float)) and not isinstance(c, bool) else None
            out.append((p, o, i, name, act, c, obj and name is not None and act is not None and c is not None))
    return out


def test_profile_languages(spark, base):
    lr = language_rows(base)
    check(topic.profile_language_rows(spark, base), lr)
    per = defaultdict(list)
    for p, o, i, name, act, c, ok in sorted(lr):
        if ok:
            per[(p, o)].append(c)
    folds = []
    for (p, o), cs in per.items():
        left = 0.0
        for c in cs:
            left = left - c
        right = 0.0
        for c in reversed(cs):
            right = c - right
        folds.append((p, o, len(cs), left, right))
    check(topic.language_completeness_fold(spark, base), folds)
    summ = defaultdict(lambda: [0, 0, 0.0])
    for p, o, i, name, act, c, ok in lr:
        if ok:
            s = summ[name]
            s[0] += 1
            s[1] += int(act)
            s[2] += c
    check(topic.profile_language_summary(spark, base), [(n, a, b, c / a) for n, (a, b, c) in summ.items()])


def client_activity(base):
    out = []
    for (p, o), (status, doc, _, _) in client_records(base).items():
        if status != "object":
            continue
        body = doc.get("body")
        vtm = doc.get("vtm")
        out.append((jstr(doc, "et"), vtm if is_int(vtm) else None, jstr(body, "room"), jstr(body, "client")))
    return out


def ms_time(ms):
    return datetime(1970, 1, 1) + timedelta(milliseconds=ms)


def test_room_minutes_and_client_sessions(spark, base):
    act = client_activity(base)
    g = defaultdict(set)
    cnt = Counter()
    for et, vtm, room, client in act:
        if et is not None and vtm is not None and room is not None and client is not None:
            k = (room, et, ms_time(vtm - vtm % 60000))
            cnt[k] += 1
            g[k].add(client)
    check(topic.room_activity_minutes(spark, base), [(*k, cnt[k], len(g[k])) for k in cnt])
    per = defaultdict(list)
    for et, vtm, room, client in act:
        if vtm is not None and client is not None:
            per[client].append((vtm, room))
    sessions = []
    gap = 30 * 60 * 1000
    for client, evs in per.items():
        evs.sort()
        cur = None
        for vtm, room in evs:
            if cur is None or vtm - cur[1] > gap:
                if cur:
                    sessions.append(cur)
                cur = [vtm, vtm, 0, set(), client]
            cur[1] = vtm
            cur[2] += 1
            if room is not None:
                cur[3].add(room)
        sessions.append(cur)
    check(topic.client_sessions(spark, base),
          [(c, ms_time(s), ms_time(e + gap), n, len(r)) for s, e, n, r, c in sessions])
    exact = defaultdict(set)
    for et, vtm, room, client in act:
        if vtm is not None and room is not None and client is not None:
            exact[(room, ms_time(vtm - vtm % 3600000))].add(client)
    est = {(r.room, r.hour): r.clients_est for r in topic.approx_distinct_clients_per_room_hour(spark, base).collect()}
    assert set(est) == set(exact)
    errs = [abs(est[k] - len(v)) / len(v) for k, v in exact.items()]
    assert max(errs) <= 0.10 and sum(e <= 0.05 for e in errs) >= 0.99 * len(errs)


def test_payload_health(spark, base):
    per = defaultdict(lambda: [0] * 6)
    for (p, o), (status, doc, v, _) in client_records(base).items():
        s = per[p]
        s[0] += 1
        s[1] += v is None
        if v is not None:
            try:
                bytes(v).decode("utf-8")
            except UnicodeDecodeError:
                s[2] += 1
        s[3 + ["object", "other", "invalid"].index(status)] += 1
    check(topic.payload_validity_report(spark, base), [(p, *s) for p, s in per.items()])


def test_decode_relay_and_archives(spark, base):
    recs = table(base, "topic_records", "topic, msg_partition, msg_offset, ts, value")
    check(topic.topic_payload_decode(spark, base), [(t, p, o, ts, decode(v)) for t, p, o, ts, v in recs])
    check(topic.topic_relay(spark, base),
          [(p, o, decode(v).encode("utf-8")) for t, p, o, ts, v in recs if t == "client-events" and v is not None])
    utc = timezone.utc
    check(topic.topic_minute_archive(spark, base),
          [(p, o, ts.astimezone(utc).strftime("%Y-%m-%d--%H%M"), decode(v))
           for t, p, o, ts, v in recs if t == "client-events" and v is not None])
    check(topic.topic_hourly_archive(spark, base),
          [(p, o, ts.astimezone(utc).strftime("%Y-%m-%d--%H"), decode(v))
           for t, p, o, ts, v in recs if t == "app-logs" and v is not None])


def split_fields(line):
    f = line.split(",")
    while f and f[-1] == "":
        f.pop()
    return f if line != "" else [""]


def test_log_documents_expectation_and_upsert(spark, base):
    recs = table(base, "topic_records", "msg_partition, msg_offset, ts, value",
                 "WHERE topic = 'app-logs' AND value IS NOT NULL")
    docs = []
    for p, o, ts, v in recs:
        line = decode(v)
        f = split_fields(line)
        if "," not in line:
            docs.append((p, o, "empty", None, None, ts))
        elif len(f) >= 2:
            docs.append((p, o, "doc", f[0], f[1], ts))
        else:
            docs.append((p, o, "bad", None, None, ts))
    check(topic.log_index_documents(spark, base), [d[:5] for d in docs])
    expected = set(topic.EXPECTED_LOG_SOURCES)
    got_sources = {d[3] for d in docs if d[2] == "doc"}
    check(topic.log_source_expectation(spark, base),
          [(v, "missing") for v in expected - got_sources] + [(v, "unexpected") for v in got_sources - expected])
    once = {}
    for d in docs:
        once[(d[0], d[1])] = d
    ids = {}
    for p, o, st, data, log, ts in sorted(once.values(), key=lambda d: (d[5], d[0], d[1])):
        if st != "doc":
            continue
        k = f"{data}/{log}"
        if k not in ids:
            ids[k] = [data, log, 0]
        ids[k][1] = log
        ids[k][2] += 1
    check(topic.log_document_upsert(spark, base), [(k, *v) for k, v in ids.items()])


def final_cells(base):
    table_ = {}
    for mid, rk, fam, q, kind, val, ver in sorted(table(base, "cell_mutations")):
        if fam not in ("basic", "stats"):
            continue
        cell = (rk, fam, q)
        if kind == "delete":
            table_.pop(cell, None)
        elif cell not in table_ or ver >= table_[cell][1]:
            table_[cell] = (None if val is None else bytes(val), ver)
    return table_


def test_cell_lookups(spark, base):
    fc = final_cells(base)
    check(cells.cell_table_apply(spark, base), [(*c, v, ver) for c, (v, ver) in fc.items()])
    keys = {r[0] for r in table(base, "cell_mutations", "row_key")}
    name = {c[0]: decode(v) for c, (v, _) in fc.items() if c[1:] == ("basic", "name")}
    check(cells.cell_lookup(spark, base), [(k, name.get(k)) for k in keys])
    scan = [r for r in cells.cell_column_scan(spark, base).collect()]
    assert [(r.row_key, r.value) for r in scan] == sorted(name.items(), key=lambda kv: kv[0].encode())
    quals = ["name", "email", "city", "score", "note"]
    wide = defaultdict(lambda: [None] * 5)
    for (rk, fam, q), (v, _) in fc.items():
        if fam == "basic" and q in quals:
            wide[rk][quals.index(q)] = decode(v)
    check(cells.cell_row_snapshot(spark, base), [(k, *v) for k, v in wide.items()])


def test_archive_sizes_and_word_estimates(spark, base):
    con = oracle.duck(base)
    arch = con.execute(reference_sql.FEED_DAILY_ARCHIVE).fetchall()
    per = defaultdict(lambda: [0, 0, set()])
    for fid, bucket, part, line in arch:
        s = per[bucket]
        s[0] += 1
        s[1] += len(line.encode("utf-8")) + 1
        s[2].add(part)
    check(feed.archive_bucket_sizes(spark, base), [(b, a, c, len(p)) for b, (a, c, p) in per.items()])
    exact = dict(con.execute(f"WITH w AS ({reference_sql.WORD_COUNT_BY_DAY}) SELECT day, count(*) FROM w GROUP BY day")
                 .fetchall())
    est = {r.day: r.words_est for r in text.approx_distinct_words_per_day(spark, base).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_placement_metric_console_and_custom_steps(spark, base):
    kp = feed.key_partitioning(spark, base)
    tasks = defaultdict(set)
    for r in kp.collect():
        tasks[r.code].add(r.task)
    assert tasks and all(len(t) == 1 for t in tasks.values())
    n = len(table(base, "event_feed", "feed_id"))
    assert feed.feed_row_count_metric(spark, base).collect()[0].rows == n
    assert feed.console_rows(spark, base).count() == n
    lines = table(base, "event_feed", "feed_id, channel, line")
    check(feed.custom_row_map(spark, base).select("feed_id", "line_bytes"),
          [(f, None if ln is None else len(ln.encode("utf-8"))) for f, c, ln in lines])
    check(feed.custom_sink_writer(spark, base), [(ln,) for f, c, ln in lines if ln is not None])
    tl = table(base, "text_lines", "line_id, line")
    check(text.custom_flat_map(spark, base), [(i, p, t) for i, ln in tl for p, t in enumerate(ln.split())])
    lit = topic.literal_rows(spark, base).collect()
    assert [r.value for r in lit] == topic.EXPECTED_LOG_SOURCES and [r.seq for r in lit] == list(range(1, 9))
    assert pairs.key_value_rows(spark, base).count() == len([1 for r in table(base, "pair_lines", "line")
                                                             if len(split_fields(r[0])) >= 2])
