"""DuckDB SQL stating what the jobs return, over the input tables registered as views.

These are independent statements of the same rules, for tests: plain window
functions where the jobs use block prefix scans, and recursive replays where
the jobs use closed forms (size-rolled parts, the mood state machine).  Times
are converted to UTC explicitly, so the results do not depend on the DuckDB
session's time zone.
"""

# -- shared parsing ---------------------------------------------------------------------------

#: split ``line`` on commas, trailing empty fields dropped (``f``), for any table with ``line``
_SPLIT = """CASE WHEN line IS NULL THEN NULL
            WHEN line = '' THEN ['']
            WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(line, ',+$', ''), ',') END"""

#: every feed row parsed: ``ok`` flag, ``code``, ``ts``, ``ts_ms``, ``time_text``
FEED_PARSED = f"""
feed_fields AS (SELECT *, {_SPLIT} AS f FROM event_feed),
feed_parsed AS (
  SELECT *, CASE WHEN len(f) >= 2
                  AND regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}')
                 THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S.%g') END AS t
  FROM feed_fields),
feed_events AS (
  SELECT feed_id, arrived_at, channel, line, f[1] AS code, t AS ts, epoch_ms(t) AS ts_ms, f[2] AS time_text
  FROM feed_parsed WHERE t IS NOT NULL)"""

#: valid events with the global watermark (largest earlier event time minus 10 s) and late flag
FEED_AUDITED = FEED_PARSED + """,
feed_wm AS (
  SELECT *, greatest(0, max(ts_ms) OVER (ORDER BY feed_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS max_ts_ms,
         greatest(0, coalesce(max(ts_ms) OVER (ORDER BY feed_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))
           - 10000 AS watermark_ms,
         ts_ms - ((ts_ms % 3000) + 3000) % 3000 AS window_start_ms
  FROM feed_events),
feed_audit AS (SELECT *, window_start_ms + 2999 <= watermark_ms AS is_late FROM feed_wm)"""

#: every pair line split: ``status``, ``key``, ``value``, ``amount``
PAIRS = f"""
pair_fields AS (SELECT *, {_SPLIT} AS f FROM pair_lines),
pairs AS (
  SELECT seq, sent_at, line,
         CASE WHEN len(f) >= 2 THEN 'ok' ELSE 'bad' END AS status,
         CASE WHEN len(f) >= 2 THEN f[1] END AS key,
         CASE WHEN len(f) >= 2 THEN f[2] END AS value,
         CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS amount
  FROM pair_fields),
amounts AS (SELECT * FROM pairs WHERE amount IS NOT NULL),
keyed AS (SELECT * FROM pairs WHERE key IS NOT NULL)"""

_TIME_TEXT = "'%Y-%m-%d %H:%M:%S.%g'"

# -- event feed -------------------------------------------------------------------------------

EVENT_LINE_PARSE = f"""WITH {FEED_PARSED}
SELECT feed_id, CASE WHEN t IS NULL THEN 'bad' ELSE 'ok' END AS status,
       CASE WHEN t IS NOT NULL THEN f[1] END AS code, t AS ts, epoch_ms(t) AS ts_ms
FROM feed_parsed"""

BAD_LINE_QUARANTINE = f"""WITH {FEED_PARSED}
SELECT feed_id, channel, line,
       CASE WHEN line IS NULL THEN 'null' WHEN len(f) < 2 THEN 'fields' ELSE 'time' END AS reason
FROM feed_parsed WHERE t IS NULL"""

ARRIVAL_TIME_TEXT = f"""WITH {FEED_PARSED}
SELECT feed_id, strftime(arrived_at AT TIME ZONE 'UTC', {_TIME_TEXT}) AS arrived_text, strftime(t, {_TIME_TEXT}) AS event_text
FROM feed_parsed"""

WATERMARK_TRACE = f"""WITH {FEED_AUDITED}
SELECT feed_id, code, ts_ms, max_ts_ms, watermark_ms FROM feed_audit"""

LATE_EVENT_AUDIT = f"""WITH {FEED_AUDITED}
SELECT feed_id, code, ts_ms, window_start_ms, watermark_ms, is_late FROM feed_audit"""

EVENT_WINDOW_SUMMARY = f"""WITH {FEED_AUDITED}
SELECT code, count(*) AS n, strftime(min(ts), {_TIME_TEXT}) AS first_ts, strftime(max(ts), {_TIME_TEXT}) AS last_ts,
       strftime(epoch_ms(window_start_ms), {_TIME_TEXT}) AS window_start,
       strftime(epoch_ms(window_start_ms + 3000), {_TIME_TEXT}) AS window_end
FROM feed_audit WHERE NOT is_late GROUP BY code, window_start_ms"""

EVENT_WINDOW_COUNTS_BATCH = f"""WITH {FEED_AUDITED}
SELECT code, count(*) AS n, strftime(min(ts), {_TIME_TEXT}) AS first_ts, strftime(max(ts), {_TIME_TEXT}) AS last_ts,
       strftime(epoch_ms(window_start_ms), {_TIME_TEXT}) AS window_start,
       strftime(epoch_ms(window_start_ms + 3000), {_TIME_TEXT}) AS window_end
FROM feed_audit GROUP BY code, window_start_ms"""

LATE_RATE_BY_CODE_HOUR = f"""WITH {FEED_AUDITED}
SELECT code, date_trunc('hour', ts) AS hour, count(*) AS rows, count(*) FILTER (WHERE is_late) AS late,
       (count(*) FILTER (WHERE is_late))::DOUBLE / count(*) AS late_share
FROM feed_audit GROUP BY ALL"""

INGEST_LAG_BY_CHANNEL = f"""WITH {FEED_PARSED},
lagged AS (SELECT *, epoch_ms(arrived_at) - ts_ms AS lag_ms FROM feed_events)
SELECT channel, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows, min(lag_ms) AS min_lag_ms,
       max(lag_ms) AS max_lag_ms, avg(lag_ms) AS avg_lag_ms
FROM lagged GROUP BY ALL"""

LAG_QUANTILES_BY_CHANNEL = f"""WITH {FEED_PARSED},
lagged AS (SELECT channel, epoch_ms(arrived_at) - ts_ms AS lag_ms FROM feed_events),
ranked AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY lag_ms) AS k,
                  count(*) OVER (PARTITION BY channel) AS n FROM lagged)
SELECT channel, any_value(n) AS rows,
       max(lag_ms) FILTER (WHERE k = CAST(ceil(0.5 * n) AS BIGINT)) AS p50,
       max(lag_ms) FILTER (WHERE k = CAST(ceil(0.95 * n) AS BIGINT)) AS p95,
       max(lag_ms) FILTER (WHERE k = CAST(ceil(0.99 * n) AS BIGINT)) AS p99
FROM ranked GROUP BY channel"""

RESENT_LINE_AUDIT = """SELECT line, count(*) AS copies, min(feed_id) AS first_feed_id, max(feed_id) AS last_feed_id,
       count(DISTINCT channel) AS channels
FROM event_feed WHERE line IS NOT NULL GROUP BY line HAVING count(*) >= 2"""

EVENT_DEDUP = f"""WITH {FEED_PARSED}
SELECT code, ts_ms, min(feed_id) AS feed_id, count(*) AS copies FROM feed_events GROUP BY code, ts_ms"""

WATCHED_CODE_BROADCAST = """SELECT code, zone,
       (SELECT coalesce(list_sort(list(DISTINCT code)), []::VARCHAR[]) FROM code_catalog WHERE watched) AS watched_codes
FROM code_catalog"""

WATCHED_CODE_COVERAGE = f"""WITH {FEED_PARSED},
seen AS (SELECT DISTINCT code FROM feed_events),
expected AS (SELECT DISTINCT code FROM code_catalog WHERE watched)
SELECT code AS value, 'missing' AS problem FROM (SELECT code FROM expected EXCEPT SELECT code FROM seen)
UNION ALL
SELECT code AS value, 'unexpected' AS problem FROM (SELECT code FROM seen EXCEPT SELECT code FROM expected)"""

ZONE_MINUTE_COUNTS = f"""WITH {FEED_PARSED}
SELECT c.zone, date_trunc('minute', e.ts) AS window_start, count(*) AS events, count(DISTINCT e.code) AS codes
FROM feed_events e JOIN code_catalog c ON c.code = e.code GROUP BY ALL"""

UNKNOWN_CODE_REPORT = f"""WITH {FEED_PARSED}
SELECT code, count(*) AS events, min(feed_id) AS first_feed_id
FROM feed_events e WHERE NOT EXISTS (SELECT 1 FROM code_catalog c WHERE c.code = e.code) GROUP BY code"""

LATE_LAG_HISTOGRAM = f"""WITH {FEED_AUDITED},
b AS (SELECT channel, is_late, watermark_ms + 10000 - ts_ms AS behind FROM feed_audit),
k AS (SELECT channel, is_late,
             CASE WHEN behind <= 0 THEN 0
                  ELSE (SELECT min(p) FROM (SELECT CAST(2 ** i AS BIGINT) AS p FROM range(0, 63) t(i)) WHERE p >= behind)
             END AS bucket_ms
      FROM b)
SELECT channel, bucket_ms, count(*) AS rows, count(*) FILTER (WHERE is_late) AS late FROM k GROUP BY ALL"""

CODE_BURST_REPORT = f"""WITH {FEED_PARSED},
o AS (SELECT feed_id, code,
             CASE WHEN lag(code) OVER (ORDER BY feed_id) IS NOT DISTINCT FROM code THEN 0 ELSE 1 END AS opens
      FROM feed_events),
r AS (SELECT code, sum(opens) OVER (ORDER BY feed_id ROWS UNBOUNDED PRECEDING) AS run FROM o),
runs AS (SELECT any_value(code) AS code, count(*) AS len FROM r GROUP BY run)
SELECT code, count(*) AS runs, count(*) FILTER (WHERE len >= 2) AS bursts,
       CAST(coalesce(sum(len) FILTER (WHERE len >= 2), 0) AS BIGINT) AS burst_rows, max(len) AS longest
FROM runs GROUP BY code"""

STATEFUL_SEQUENCE = """SELECT feed_id, channel, row_number() OVER (PARTITION BY channel ORDER BY feed_id) AS n FROM event_feed"""

SIZE_ROLLED_PARTS = """WITH RECURSIVE
lines AS (SELECT feed_id, channel, strlen(line) + 1 AS sz,
                 row_number() OVER (PARTITION BY channel ORDER BY feed_id) AS rn
          FROM event_feed WHERE line IS NOT NULL),
roll(channel, rn, feed_id, part, held) AS (
  SELECT channel, rn, feed_id, 0, sz FROM lines WHERE rn = 1
  UNION ALL
  SELECT l.channel, l.rn, l.feed_id,
         CASE WHEN r.held > 1048576 THEN r.part + 1 ELSE r.part END,
         CASE WHEN r.held > 1048576 THEN l.sz ELSE r.held + l.sz END
  FROM roll r JOIN lines l ON l.channel = r.channel AND l.rn = r.rn + 1)
SELECT feed_id, channel, CAST(part AS INTEGER) AS part FROM roll"""

FEED_DAILY_ARCHIVE = """WITH RECURSIVE
lines AS (SELECT feed_id, strftime(arrived_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS bucket, line, strlen(line) + 1 AS sz,
                 row_number() OVER (PARTITION BY strftime(arrived_at AT TIME ZONE 'UTC', '%Y-%m-%d') ORDER BY feed_id) AS rn
          FROM event_feed WHERE line IS NOT NULL),
roll(bucket, rn, feed_id, line, part, held) AS (
  SELECT bucket, rn, feed_id, line, 0, sz FROM lines WHERE rn = 1
  UNION ALL
  SELECT l.bucket, l.rn, l.feed_id, l.line,
         CASE WHEN r.held > 104857600 THEN r.part + 1 ELSE r.part END,
         CASE WHEN r.held > 104857600 THEN l.sz ELSE r.held + l.sz END
  FROM roll r JOIN lines l ON l.bucket = r.bucket AND l.rn = r.rn + 1)
SELECT feed_id, bucket, CAST(part AS INTEGER) AS part, line FROM roll"""

CODE_FILES = f"""WITH {FEED_PARSED}
SELECT code, time_text AS value FROM feed_events"""

# -- keyed amount lines -----------------------------------------------------------------------

PAIR_SPLIT = f"""WITH {PAIRS}
SELECT seq, status, key, value, amount FROM pairs"""

AMOUNT_TOTALS_BY_KEY = f"""WITH {PAIRS}
SELECT key, count(*) AS n, sum(amount)::BIGINT AS total FROM amounts GROUP BY key"""

KEY_RUNNING_TOTAL = f"""WITH {PAIRS}
SELECT seq, key, (sum(amount) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING))::BIGINT AS total
FROM amounts"""

KEYED_AMOUNT_RUNNING_SUM = f"""WITH {PAIRS},
r AS (SELECT seq, key, amount,
             CASE WHEN row_number() OVER w = 1 THEN 1
                  ELSE (sum(amount) OVER (w ROWS UNBOUNDED PRECEDING))::BIGINT END AS total
      FROM amounts WINDOW w AS (PARTITION BY key ORDER BY seq))
SELECT seq, key, amount, total, key || ',' || CAST(total AS VARCHAR) AS line FROM r"""

KEY_AMOUNT_OUTLIERS = f"""WITH {PAIRS},
r AS (SELECT key, amount, row_number() OVER (PARTITION BY key ORDER BY amount) AS i, count(*) OVER (PARTITION BY key) AS n
      FROM amounts),
b AS (SELECT key, min(amount) FILTER (i = (n + 99) // 100) AS p01, min(amount) FILTER (i = (99 * n + 99) // 100) AS p99
      FROM r GROUP BY key)
SELECT seq, key, amount, p01, p99, CASE WHEN amount < p01 THEN 'low' ELSE 'high' END AS side
FROM amounts JOIN b USING (key) WHERE amount < p01 OR amount > p99"""

SORTED_AMOUNTS = f"""WITH {PAIRS}
SELECT seq, key, amount FROM amounts ORDER BY amount, seq"""

LATEST_MAX_AMOUNT_PER_KEY = f"""WITH {PAIRS}
SELECT key, seq, amount, line FROM amounts
QUALIFY row_number() OVER (PARTITION BY key ORDER BY amount DESC, seq DESC) = 1"""

FIRST_LARGE_AMOUNT_PER_KEY = f"""WITH {PAIRS}
SELECT key, coalesce(arg_min(amount, seq) FILTER (WHERE amount > 1000), 0) AS value FROM amounts GROUP BY key"""

KEYED_FIRST_SEEN = f"""WITH {PAIRS}
SELECT seq, key, line FROM keyed QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq) = 1"""

RUNNING_DISTINCT_KEYS = f"""WITH {PAIRS},
firsts AS (SELECT key, min(seq) AS first_seq FROM keyed GROUP BY key)
SELECT key, first_seq, row_number() OVER (ORDER BY first_seq) AS n FROM firsts"""

KEY_OCCURRENCE_NUMBERS = f"""WITH {PAIRS}
SELECT seq, key, row_number() OVER (PARTITION BY key ORDER BY seq) AS n FROM keyed"""

COUNT_WINDOW_SUMS = f"""WITH {PAIRS},
r AS (SELECT key, amount, row_number() OVER (PARTITION BY key ORDER BY seq) AS r FROM amounts)
SELECT key, (r - 1) // 100 AS window_no, sum(amount)::BIGINT AS total FROM r GROUP BY 1, 2 HAVING count(*) = 100"""

COUNT_WINDOW_SLIDING_SUMS = f"""WITH {PAIRS},
r AS (SELECT key, seq, row_number() OVER w AS r,
             (sum(amount) OVER (w ROWS BETWEEN 99 PRECEDING AND CURRENT ROW))::BIGINT AS total
      FROM amounts WINDOW w AS (PARTITION BY key ORDER BY seq))
SELECT key, r // 10 AS window_no, seq AS end_seq, total FROM r WHERE r % 10 = 0"""

COUNT_WINDOW_ALL_SUMS = f"""WITH {PAIRS},
r AS (SELECT amount, row_number() OVER (ORDER BY seq) AS r FROM amounts)
SELECT (r - 1) // 2 AS window_no, sum(amount)::BIGINT AS total FROM r GROUP BY 1 HAVING count(*) = 2"""

TUMBLING_AMOUNT_SUMS = f"""WITH {PAIRS},
b AS (SELECT key, amount, epoch_ms(sent_at) - ((epoch_ms(sent_at) % 30000) + 30000) % 30000 AS ws FROM amounts)
SELECT key, epoch_ms(ws) AS window_start, epoch_ms(ws + 30000) AS window_end, sum(amount)::BIGINT AS total
FROM b GROUP BY key, ws"""

SLIDING_AMOUNT_SUMS = f"""WITH {PAIRS},
b AS (SELECT key, amount, epoch_ms(sent_at) - ((epoch_ms(sent_at) % 10000) + 10000) % 10000 - 10000 * k AS ws
      FROM amounts, (SELECT unnest([0, 1, 2]) AS k))
SELECT key, epoch_ms(ws) AS window_start, epoch_ms(ws + 30000) AS window_end, sum(amount)::BIGINT AS total
FROM b GROUP BY key, ws"""

SESSION_AMOUNT_SUMS = f"""WITH {PAIRS},
g AS (SELECT key, sent_at, amount,
             CASE WHEN epoch_us(sent_at) - epoch_us(lag(sent_at) OVER (PARTITION BY key ORDER BY sent_at, seq)) <= 30000000
                  THEN 0 ELSE 1 END AS starts
      FROM amounts),
s AS (SELECT *, sum(starts) OVER (PARTITION BY key ORDER BY sent_at ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT key, min(sent_at) AT TIME ZONE 'UTC' AS session_start,
       (max(sent_at) + INTERVAL 30 SECOND) AT TIME ZONE 'UTC' AS session_end, count(*) AS n,
       sum(amount)::BIGINT AS total
FROM s GROUP BY key, sid"""

KEY_VALUE_FILES = f"""WITH {PAIRS}
SELECT key, value FROM keyed"""

# -- text lines -------------------------------------------------------------------------------

_SPACE_SPLIT = """CASE WHEN line = '' THEN ['']
            WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END"""

_WORDS = "list_transform(list_filter(regexp_split_to_array(line, '[^A-Za-z0-9_]+'), lambda x: x <> ''), lambda x: lower(x))"

SPACE_TOKENS = f"""WITH t AS (SELECT line_id, {_SPACE_SPLIT} AS toks FROM text_lines)
SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM t"""

WORD_TOKENS = f"""WITH t AS (SELECT line_id, {_WORDS} AS toks FROM text_lines)
SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM t"""

TEXT_WORD_COUNT = f"""WITH tok AS ({SPACE_TOKENS})
SELECT word, count(*) AS n FROM tok GROUP BY word"""

STREAMING_WORD_COUNT = f"""WITH tok AS ({WORD_TOKENS})
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS n
FROM tok"""

TOP_WORDS = f"""WITH tok AS ({WORD_TOKENS}),
c AS (SELECT word, count(*) AS n FROM tok GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c
QUALIFY rank <= 100"""

WORD_FILE_INDEX = f"""WITH t AS (SELECT path, unnest({_WORDS}) AS word FROM text_lines),
c AS (SELECT word, path, count(*) AS n FROM t GROUP BY ALL),
f AS (SELECT *, count(*) OVER (PARTITION BY word) AS files FROM c)
SELECT word, path, n, files, n * ln((SELECT count(DISTINCT path) FROM text_lines) / files) AS weight FROM f"""

_DATED_WORDS = f"""dated AS (SELECT line_id, line,
                 CAST(try_strptime(regexp_extract(path, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '%Y-%m-%d') AS DATE) AS day
          FROM text_lines),
dw AS (SELECT day, unnest({_WORDS}) AS word FROM dated WHERE day IS NOT NULL)"""

WORD_COUNT_BY_DAY = f"""WITH {_DATED_WORDS}
SELECT day, word, count(*) AS n FROM dw GROUP BY day, word"""

APPROX_DISTINCT_WORDS_PER_DAY = f"""WITH {_DATED_WORDS}
SELECT day, count(DISTINCT word)::DOUBLE AS words_est FROM dw GROUP BY day"""

# -- message-bus records ----------------------------------------------------------------------

TOPIC_REDELIVERY_AUDIT = """SELECT topic, msg_partition, count(*) AS rows, count(DISTINCT msg_offset) AS offsets,
       count(*) - count(DISTINCT msg_offset) AS repeats, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing
FROM topic_records GROUP BY topic, msg_partition"""

# -- wide-column cells ------------------------------------------------------------------------

CELL_TABLE_APPLY = """WITH m AS (SELECT * FROM cell_mutations WHERE family IN ('basic', 'stats')),
d AS (SELECT row_key, family, qualifier, max(mutation_id) AS del FROM m WHERE kind = 'delete' GROUP BY ALL)
SELECT m.row_key, m.family, m.qualifier, m.value, m.version
FROM m LEFT JOIN d USING (row_key, family, qualifier)
WHERE m.kind = 'put' AND (d.del IS NULL OR m.mutation_id > d.del)
QUALIFY row_number() OVER (PARTITION BY m.row_key, m.family, m.qualifier ORDER BY m.version DESC, m.mutation_id DESC) = 1"""

_CELL_PUTS = """m AS (SELECT *, count(*) FILTER (kind = 'delete') OVER (
               PARTITION BY row_key, family, qualifier ORDER BY mutation_id ROWS UNBOUNDED PRECEDING) AS deletes
      FROM cell_mutations WHERE family IN ('basic', 'stats')),
s AS (SELECT *, kind = 'put' AND version >= coalesce(max(version) FILTER (kind = 'put') OVER (
               PARTITION BY row_key, family, qualifier, deletes ORDER BY mutation_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), version) AS stored FROM m),
h AS (SELECT *, lead(mutation_id) OVER w AS to_id, lead(kind) OVER w AS ended_by FROM s WHERE stored OR kind = 'delete'
      WINDOW w AS (PARTITION BY row_key, family, qualifier ORDER BY mutation_id))"""

CELL_VALUE_HISTORY = f"""WITH {_CELL_PUTS}
SELECT row_key, family, qualifier, value, version, mutation_id AS from_id, to_id, ended_by FROM h WHERE stored"""

CELL_VERSION_CONFLICTS = f"""WITH {_CELL_PUTS},
k AS (SELECT row_key, family, qualifier, version, max(mutation_id) AS kept_id, bool_or(to_id IS NULL) AS live
      FROM h WHERE stored GROUP BY ALL),
g AS (SELECT row_key, family, qualifier, version, count(*) AS puts,
             count(DISTINCT value) + CAST(count(*) > count(value) AS INTEGER) AS distinct_values
      FROM m WHERE kind = 'put' GROUP BY ALL)
SELECT g.*, k.kept_id, m.value AS kept_value, coalesce(k.live, false) AS current
FROM g LEFT JOIN k USING (row_key, family, qualifier, version) LEFT JOIN m ON m.mutation_id = k.kept_id
WHERE distinct_values > 1"""

# -- service logs -----------------------------------------------------------------------------

ACCOUNT_OUTCOMES = """WITH reg AS (
  SELECT name, min(request_id) AS reg_id FROM account_requests
  WHERE name IS NOT NULL AND name <> '' AND op = 2 GROUP BY name),
regc AS (SELECT reg.name, reg.reg_id, r.credential AS reg_cred
         FROM reg JOIN account_requests r ON r.request_id = reg.reg_id)
SELECT r.request_id, r.name,
       CASE WHEN r.name IS NULL OR r.name = '' THEN 'error'
            WHEN r.op = 2 THEN CASE WHEN r.request_id = g.reg_id THEN 'registered' ELSE 'already_registered' END
            WHEN r.op = 1 THEN CASE WHEN g.reg_id < r.request_id AND g.reg_cred IS NOT NULL AND r.credential = g.reg_cred
                                    THEN 'login_ok' ELSE 'login_failed' END
            ELSE 'error' END AS outcome,
       CAST(CASE WHEN r.name IS NULL OR r.name = '' THEN 100 WHEN r.op IN (1, 2) THEN NULL ELSE 101 END AS INTEGER)
         AS error_code,
       CASE WHEN r.name IS NULL OR r.name = '' THEN 'name is required' WHEN r.op IN (1, 2) THEN NULL
            ELSE 'unknown operation' END AS reason
FROM account_requests r LEFT JOIN regc g ON g.name = r.name"""

ACCOUNT_OUTCOMES_BY_HOUR = f"""WITH o AS ({ACCOUNT_OUTCOMES}),
j AS (SELECT o.outcome, r.received_at FROM o JOIN account_requests r USING (request_id))
SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour, count(*) AS requests,
       count(*) FILTER (WHERE outcome = 'registered') AS registered,
       count(*) FILTER (WHERE outcome = 'already_registered') AS already_registered,
       count(*) FILTER (WHERE outcome = 'login_ok') AS login_ok,
       count(*) FILTER (WHERE outcome = 'login_failed') AS login_failed,
       count(*) FILTER (WHERE outcome = 'error') AS errors
FROM j GROUP BY 1"""

_MOOD_NEXT = """CASE WHEN {s} = 'initial' AND {e} = 'calm' THEN 'normal'
                 WHEN {s} = 'initial' AND {e} = 'provoke' THEN 'angry'
                 WHEN {s} = 'normal' AND {e} = 'provoke' THEN 'angry'
                 WHEN {s} = 'normal' AND {e} = 'solve' THEN 'normal'
                 WHEN {s} = 'angry' AND {e} = 'calm' THEN 'normal'
                 ELSE {s} END"""

MOOD_STATE_TRACKING = f"""WITH RECURSIVE
n AS (SELECT message_id, actor, event, row_number() OVER (PARTITION BY actor ORDER BY message_id) AS rn
      FROM mood_messages),
t(actor, rn, message_id, event, state_before, state_after) AS (
  SELECT actor, rn, message_id, event, 'initial', {_MOOD_NEXT.format(s="'initial'", e="event")}
  FROM n WHERE rn = 1
  UNION ALL
  SELECT n.actor, n.rn, n.message_id, n.event, t.state_after, {_MOOD_NEXT.format(s="t.state_after", e="n.event")}
  FROM t JOIN n ON n.actor = t.actor AND n.rn = t.rn + 1)
SELECT message_id, actor, event, state_before, state_after FROM t"""

MOOD_FINAL_STATES = f"""WITH tr AS ({MOOD_STATE_TRACKING})
SELECT actor, count(*) AS messages, arg_max(state_after, message_id) AS final_state,
       count(*) FILTER (WHERE state_after = 'angry' AND state_before <> 'angry') AS angry_entries
FROM tr GROUP BY actor"""

#: job name -> reference SQL
BY_QUERY = {
    "event_line_parse": EVENT_LINE_PARSE,
    "bad_line_quarantine": BAD_LINE_QUARANTINE,
    "arrival_time_text": ARRIVAL_TIME_TEXT,
    "watermark_trace": WATERMARK_TRACE,
    "late_event_audit": LATE_EVENT_AUDIT,
    "event_window_summary": EVENT_WINDOW_SUMMARY,
    "event_window_counts_batch": EVENT_WINDOW_COUNTS_BATCH,
    "late_rate_by_code_hour": LATE_RATE_BY_CODE_HOUR,
    "ingest_lag_by_channel": INGEST_LAG_BY_CHANNEL,
    "lag_quantiles_by_channel": LAG_QUANTILES_BY_CHANNEL,
    "resent_line_audit": RESENT_LINE_AUDIT,
    "event_dedup": EVENT_DEDUP,
    "watched_code_broadcast": WATCHED_CODE_BROADCAST,
    "watched_code_coverage": WATCHED_CODE_COVERAGE,
    "zone_minute_counts": ZONE_MINUTE_COUNTS,
    "unknown_code_report": UNKNOWN_CODE_REPORT,
    "stateful_sequence": STATEFUL_SEQUENCE,
    "late_lag_histogram": LATE_LAG_HISTOGRAM,
    "code_burst_report": CODE_BURST_REPORT,
    "size_rolled_parts": SIZE_ROLLED_PARTS,
    "feed_daily_archive": FEED_DAILY_ARCHIVE,
    "code_files_stream": CODE_FILES,
    "pair_split": PAIR_SPLIT,
    "amount_totals_by_key": AMOUNT_TOTALS_BY_KEY,
    "key_running_total": KEY_RUNNING_TOTAL,
    "keyed_amount_running_sum": KEYED_AMOUNT_RUNNING_SUM,
    "key_amount_outliers": KEY_AMOUNT_OUTLIERS,
    "sorted_amounts": SORTED_AMOUNTS,
    "latest_max_amount_per_key": LATEST_MAX_AMOUNT_PER_KEY,
    "first_large_amount_per_key": FIRST_LARGE_AMOUNT_PER_KEY,
    "keyed_first_seen": KEYED_FIRST_SEEN,
    "running_distinct_keys": RUNNING_DISTINCT_KEYS,
    "key_occurrence_numbers": KEY_OCCURRENCE_NUMBERS,
    "count_window_sums": COUNT_WINDOW_SUMS,
    "count_window_sliding_sums": COUNT_WINDOW_SLIDING_SUMS,
    "count_window_all_sums": COUNT_WINDOW_ALL_SUMS,
    "tumbling_amount_sums": TUMBLING_AMOUNT_SUMS,
    "sliding_amount_sums": SLIDING_AMOUNT_SUMS,
    "session_amount_sums": SESSION_AMOUNT_SUMS,
    "key_value_files": KEY_VALUE_FILES,
    "space_tokens": SPACE_TOKENS,
    "word_tokens": WORD_TOKENS,
    "text_word_count": TEXT_WORD_COUNT,
    "streaming_word_count": STREAMING_WORD_COUNT,
    "top_words": TOP_WORDS,
    "word_file_index": WORD_FILE_INDEX,
    "word_count_by_day": WORD_COUNT_BY_DAY,
    "topic_redelivery_audit": TOPIC_REDELIVERY_AUDIT,
    "cell_value_history": CELL_VALUE_HISTORY,
    "cell_version_conflicts": CELL_VERSION_CONFLICTS,
    "cell_table_apply": CELL_TABLE_APPLY,
    "account_outcomes": ACCOUNT_OUTCOMES,
    "account_outcomes_by_hour": ACCOUNT_OUTCOMES_BY_HOUR,
    "mood_state_tracking": MOOD_STATE_TRACKING,
    "mood_final_states": MOOD_FINAL_STATES,
}
