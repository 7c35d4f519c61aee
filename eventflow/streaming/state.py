"""Streaming forms of the per-record keyed state operators.

Streams cannot run analytic windows, so each operator keeps its per-key state
in Spark's state store with ``applyInPandasWithState``.  Within a micro-batch
a key's rows may arrive in several chunks and in any order: they are
concatenated and sorted by ``order`` first, so a stream whose micro-batches
follow arrival order (files fed in order, ``maxFilesPerTrigger``) gives the
same rows as the batch operators.  The per-key update is vectorised with NumPy
over the key's rows of that batch; the state itself is a few numbers.

State lives in the query's checkpoint, so a restarted query resumes every
running count and total where it stopped, with no lost or repeated output
rows for replayable sources and idempotent or transactional file sinks.
"""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import LongType, StructType

from eventflow.session import ship_package


def _schema(s) -> StructType:
    return s if isinstance(s, StructType) else StructType.fromDDL(s)


def scan_with_state(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    step: Callable[[tuple, pd.DataFrame, tuple | None], tuple[pd.DataFrame, tuple | None]],
                    out_schema, state_schema) -> DataFrame:
    """Run ``step(key, rows_in_order, state) -> (out_rows, new_state)`` per key and micro-batch.

    ``state`` is ``None`` for a key never seen before; returning ``None`` as
    the new state forgets the key.  Output mode is append: every emitted row is
    final.
    """
    keys, order = list(keys), list(order)

    def fn(key, chunks, state):
        pdf = pd.concat(list(chunks), ignore_index=True).sort_values(order, kind="stable")
        current = state.get if state.exists else None
        out, new = step(key, pdf, current)
        if new is None:
            if state.exists:
                state.remove()
        else:
            state.update(new)
        yield out

    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInPandasWithState(
        fn, _schema(out_schema), _schema(state_schema), "append", GroupStateTimeout.NoTimeout)


def rows_in_order(chunks: Iterable[pd.DataFrame], order: Sequence[str], held: int = 100_000) -> Iterator[dict]:
    """All rows of ``chunks`` by ``order``, nulls last, with about ``held`` of them in memory at a time.

    More rows than that are sorted in parts, which wait in temporary files until they are merged.
    """
    def parts() -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for chunk in chunks:
            waiting.append(chunk)
            size += len(chunk)
            if size >= held:
                yield pd.concat(waiting, ignore_index=True).sort_values(list(order), kind="stable")
                waiting, size = [], 0
        if size:
            yield pd.concat(waiting, ignore_index=True).sort_values(list(order), kind="stable")

    def slices(part: pd.DataFrame) -> Iterator[pd.DataFrame]:
        return (part.iloc[at:at + 1000] for at in range(0, len(part), 1000))

    def stored(part: pd.DataFrame) -> Iterator[pd.DataFrame]:
        file = tempfile.TemporaryFile()
        for piece in slices(part):
            pickle.dump(piece, file, pickle.HIGHEST_PROTOCOL)
        count = -(-len(part) // 1000)
        file.seek(0)
        return (pickle.load(file) for _ in range(count))

    def records(pieces: Iterator[pd.DataFrame]) -> Iterator[dict]:
        return (row for piece in pieces for row in piece.to_dict("records"))

    def place(row: dict) -> list[tuple]:
        return [(True, 0) if pd.isna(row[c]) else (False, row[c]) for c in order]

    rest = parts()
    first, second = next(rest, None), next(rest, None)
    if second is None:
        return records(slices(first)) if first is not None else iter(())
    files = [stored(first), stored(second)]
    del first, second
    files += map(stored, rest)
    return heapq.merge(*map(records, files), key=place)


def filter_stream(df: DataFrame, key: str, order: Sequence[str], rule: Callable[[dict, tuple | None], tuple[bool, tuple | None]],
                  state_schema: str, time: str, expires: Callable[[tuple], int], delay: str) -> DataFrame:
    """Keep each row of a stream for which ``rule(row, state) -> (keep, new_state)`` says so, per key in order.

    ``state`` is a tuple of ``state_schema``, and ``None`` for a key without one.  It
    expires by itself: ``expires(state)`` is the time, in milliseconds, from which on it no longer matters, and
    once the watermark on ``time``, ``delay`` behind the latest row, passes that time, the key is forgotten.
    So the state store holds the keys that were active of late, not all that ever were.  Rows further behind are dropped.
    A key may have more rows in a micro-batch than fit in memory.
    """
    # pandas would turn whole numbers beside nulls into floating point
    exact = [f.name for f in df.schema.fields if isinstance(f.dataType, LongType)]
    d = df.withWatermark(time, delay).withColumns({c: F.col(c).cast("decimal(20,0)") for c in exact})
    columns = d.columns

    def fn(_, chunks, state):
        if state.hasTimedOut:
            state.remove()
            return
        now, kept = (state.get if state.exists else None), []
        for row in rows_in_order((c.astype({e: object for e in exact}) for c in chunks), order):
            keep, now = rule(row | {c: None if row[c] is None else int(row[c]) for c in exact}, now)
            if keep:
                kept.append(row)
            if len(kept) == 10_000:
                yield pd.DataFrame(kept, columns=columns)
                kept = []
        if now is not None and expires(now) > state.getCurrentWatermarkMs():
            state.update(now)
            state.setTimeoutTimestamp(expires(now))
        elif state.exists:
            state.remove()
        yield pd.DataFrame(kept, columns=columns)

    ship_package(df.sparkSession)
    kept = d.groupBy(key).applyInPandasWithState(fn, d.schema, _schema(state_schema), "append", GroupStateTimeout.EventTimeTimeout)
    return kept.withColumns({c: F.col(c).cast("bigint") for c in exact})


def _emit(pdf: pd.DataFrame, cols: Sequence[str], **extra) -> pd.DataFrame:
    out = pdf[list(cols)].reset_index(drop=True).copy()
    for k, v in extra.items():
        out[k] = v
    return out


def _fields(df: DataFrame, cols: Sequence[str]) -> str:
    t = dict(df.dtypes)
    return ", ".join(f"`{c}` {t[c]}" for c in cols)


def running_sum_stream(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                       total: str = "total", seeded_first=None) -> DataFrame:
    """Per key, every row with the key's total so far; ``seeded_first`` makes a key's
    very first row emit that constant instead (the seeded running sum)."""
    keep = [*keys, *order, value]

    def step(key, pdf, st):
        prev_total, prev_n = st if st else (0, 0)
        vals = pdf[value].fillna(0).astype("int64").to_numpy()
        run = prev_total + np.cumsum(vals)
        out = run.copy()
        if seeded_first is not None and prev_n == 0 and len(out):
            out[0] = seeded_first
        return _emit(pdf, keep, **{total: out}), (int(run[-1]) if len(run) else prev_total, prev_n + len(vals))

    return scan_with_state(df, keys, order, step, f"{_fields(df, keep)}, `{total}` bigint",
                           "total bigint, n bigint")


def running_count_stream(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "n",
                         carry: Sequence[str] = ()) -> DataFrame:
    """Per key, every row with its occurrence number from 1 (the counter survives restarts)."""
    keep = [*keys, *order, *carry]

    def step(key, pdf, st):
        prev = st[0] if st else 0
        n = prev + np.arange(1, len(pdf) + 1, dtype="int64")
        return _emit(pdf, keep, **{name: n}), (prev + len(pdf),)

    return scan_with_state(df, keys, order, step, f"{_fields(df, keep)}, `{name}` bigint", "n bigint")


def first_seen_stream(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      carry: Sequence[str] = ()) -> DataFrame:
    """The first row ever seen of each key; the key is never forgotten."""
    keep = [*keys, *order, *carry]

    def step(key, pdf, st):
        if st or pdf.empty:
            return pdf[keep].iloc[0:0], (True,)
        return _emit(pdf.iloc[:1], keep), (True,)

    return scan_with_state(df, keys, order, step, _fields(df, keep), "seen boolean")


def count_window_stream(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, size: int = 100,
                        slide: int | None = None, total: str = "total", end_name: str = "end_seq") -> DataFrame:
    """Count windows on a stream: full tumbling blocks of ``size`` rows, or with ``slide``
    the sum of the last ``size`` rows at every ``slide``-th row.

    State is the row count and the last ``size`` values (sliding) or the
    running sum of the open block (tumbling).
    """
    key_fields = _fields(df, keys)
    o = order[0]

    def step(key, pdf, st):
        vals = pdf[value].fillna(0).astype("int64").to_numpy()
        seqs = pdf[o].to_numpy()
        n0 = st[0] if st else 0
        r = n0 + np.arange(1, len(vals) + 1)
        rows = []
        if slide is None:
            open_sum = st[1] if st else 0
            for i, v in enumerate(vals):
                open_sum += int(v)
                if r[i] % size == 0:
                    rows.append((*key, int(r[i] // size - 1), int(open_sum)))
                    open_sum = 0
            new = (int(n0 + len(vals)), open_sum, [])
            cols = [*keys, "window_no", total]
        else:
            tail = list(st[2]) if st else []
            hist = np.array(tail + vals.tolist(), dtype="int64")
            csum = np.concatenate([[0], np.cumsum(hist)])
            base = len(tail)
            for i in range(len(vals)):
                if r[i] % slide == 0:
                    end = base + i + 1
                    start = max(0, end - size)
                    rows.append((*key, int(r[i] // slide), int(seqs[i]), int(csum[end] - csum[start])))
            new = (int(n0 + len(vals)), 0, hist[-(size - 1):].tolist() if size > 1 else [])
            cols = [*keys, "window_no", end_name, total]
        return pd.DataFrame(rows, columns=cols), new

    if slide is None:
        out = f"{key_fields}, window_no bigint, `{total}` bigint"
    else:
        out = f"{key_fields}, window_no bigint, `{end_name}` bigint, `{total}` bigint"
    return scan_with_state(df, keys, order, step, out, "n bigint, open_sum bigint, tail array<bigint>")


def track_states_stream(df: DataFrame, keys: Sequence[str], order: Sequence[str], event: str,
                        transitions: Mapping[tuple[str, str], str], initial: str,
                        carry: Sequence[str] = ()) -> DataFrame:
    """Apply a ``(state, event) -> state`` table per key on a stream; adds state before and after."""
    keep = [*keys, *order, event, *carry]
    table = dict(transitions)

    def step(key, pdf, st):
        s = st[0] if st else initial
        before, after = [], []
        for e in pdf[event].tolist():
            nxt = table.get((s, e), s)
            before.append(s)
            after.append(nxt)
            s = nxt
        return _emit(pdf, keep, state_before=before, state_after=after), (s,)

    return scan_with_state(df, keys, order, step, f"{_fields(df, keep)}, state_before string, state_after string",
                           "state string")


def account_outcomes_stream(df: DataFrame, digest_key: str, name: str = "name", credential: str = "credential", op: str = "op",
                            order: str = "request_id") -> DataFrame:
    """Stream form of the account rules: ``(order, name, outcome, error_code, reason)`` per request.

    Per name, the state holds the registration's request id and a digest of its
    credential, so credentials never reach the state store, the checkpoint or
    the output.  The digest is keyed with ``digest_key``, a secret that stays
    outside the checkpoint: without it, guessed credentials can't be tested
    against the state.  A restart needs the same key.
    """
    from eventflow.operators.accounts import LOGIN, NAME_REQUIRED, REGISTER, UNKNOWN_OPERATION
    secret = F.sha2(F.lit(digest_key), 256)
    inner = F.sha2(F.concat(secret, F.lit("inner"), F.col(credential)), 256)
    d = df.select(order, name, op, F.sha2(F.concat(secret, F.lit("outer"), inner), 256).alias("_digest"))

    def step(key, pdf, st):
        reg_id, reg_digest = st if st else (None, None)
        out = []
        for rid, nm, o, dg in pdf[[order, name, op, "_digest"]].itertuples(index=False, name=None):
            dg = None if pd.isna(dg) else dg
            if nm is None or (isinstance(nm, float) and pd.isna(nm)) or nm == "":
                out.append((rid, nm, "error", NAME_REQUIRED[0], NAME_REQUIRED[1]))
            elif not pd.isna(o) and int(o) == REGISTER:
                if reg_id is None:
                    reg_id, reg_digest = int(rid), dg
                    out.append((rid, nm, "registered", None, None))
                else:
                    out.append((rid, nm, "already_registered", None, None))
            elif not pd.isna(o) and int(o) == LOGIN:
                ok = reg_id is not None and reg_id < rid and reg_digest is not None and dg == reg_digest
                out.append((rid, nm, "login_ok" if ok else "login_failed", None, None))
            else:
                out.append((rid, nm, "error", UNKNOWN_OPERATION[0], UNKNOWN_OPERATION[1]))
        res = pd.DataFrame(out, columns=[order, name, "outcome", "error_code", "reason"])
        res["error_code"] = res["error_code"].astype("Int32")
        return res, ((reg_id, reg_digest) if reg_id is not None else None)

    return scan_with_state(d, [name], [order], step,
                           f"`{order}` bigint, `{name}` string, outcome string, error_code int, reason string",
                           "reg_id bigint, reg_digest string")
