"""Per-key state machines over ordered records: the caller's own state functions, and
table-driven state tracking.

``map_with_state`` is the general batch form of a keyed stateful map: rows
are hash-partitioned by key and sorted by ``(key, order)``, then one Python
function walks each partition carrying the state of the current key only, so
memory stays at one Arrow batch.  Prefer the built-in operators in
``running.py`` whenever the state is a sum, count, max or "latest value";
they need no Python and split hot keys across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from eventflow.operators.scan import BLOCK, KEY, Running, block_number, chain_blocks, key_struct, running
from eventflow.operators.udf import to_batch
from eventflow.session import ship_package


def map_with_state(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   fn: Callable[[dict, object], tuple[dict | None, object]], schema: StructType | str,
                   end: Callable[[object], dict | None] | None = None) -> DataFrame:
    """Apply ``fn(row, state) -> (out_row or None, new_state)`` to each key's rows in order.

    ``row`` is a dict of the input columns; returning ``None`` as the output
    drops the row (a stateful filter), and returning ``None`` as the state
    clears it.  ``end(state)`` may give one more row after a key's last, if the
    key still has a state.  ``schema`` describes the output rows.
    """
    keys, order = list(keys), list(order)
    d = df.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys, *order)
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)

    def walk(batches):
        cur, state = object(), None

        def last():
            row = end(state) if end and state is not None else None
            return [] if row is None else [row]

        for batch in batches:
            out = []
            for row in batch.to_pylist():
                k = tuple(row[c] for c in keys)
                if k != cur:
                    out += last()
                    cur, state = k, None
                res, state = fn(row, state)
                if res is not None:
                    out.append(res)
            yield to_batch(out, out_schema)
        yield to_batch(last(), out_schema)

    ship_package(df.sparkSession)
    return d.mapInArrow(walk, out_schema)


def filter_with_state(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      fn: Callable[[dict, object], tuple[bool, object]]) -> DataFrame:
    """Keep each row for which ``fn(row, state) -> (keep, new_state)`` says so, per key in order."""
    def step(row, state):
        keep, new = fn(row, state)
        return (row if keep else None), new
    return map_with_state(df, keys, order, step, df.schema)


def _fixed_targets(transitions: Mapping[tuple[str, str], str], initial: str) -> dict[str, str] | None:
    """Each event's target state, if every event either sets one fixed state or changes nothing; else None."""
    states = {initial} | {s for s, _ in transitions} | set(transitions.values())
    fixed = {}
    for e in {e for _, e in transitions}:
        after = {s: transitions.get((s, e), s) for s in states}
        if len(set(after.values())) == 1:
            fixed[e] = after[initial]
        elif any(s != t for s, t in after.items()):
            return None
    return fixed


def track_states(df: DataFrame, keys: Sequence[str], order: Sequence[str], event: str,
                 transitions: Mapping[tuple[str, str], str], initial: str,
                 before: str = "state_before", after: str = "state_after") -> DataFrame:
    """Apply a ``(state, event) -> state`` table to each key's events in order.

    Unlisted pairs, unknown events and nulls leave the state unchanged.  Adds
    the state before and after each row.  The first column of ``order`` must be
    numeric.  When every event either sets one fixed state or changes nothing
    (the usual shape of such tables), the state after a row is simply the
    target of the latest state-setting event so far, found with the block
    prefix scan.  For all other tables, see :func:`track_any_states`.
    """
    fixed, order = _fixed_targets(transitions, initial), list(order)
    if fixed is None:
        return track_any_states(df, keys, order, event, transitions, initial, before, after)
    target = F.lit(None).cast("string")
    for e, s in fixed.items():
        target = F.when(F.col(event) == e, F.lit(s)).otherwise(target)
    marked = F.when(target.isNotNull(), F.struct(*[F.col(c) for c in order], target.alias("_s")))
    d = running(df, keys, order[0], order, [
        Running("_a", marked, "max", True), Running("_b", marked, "max", False)])
    return (d.withColumn(before, F.coalesce(F.col("_b._s"), F.lit(initial)))
             .withColumn(after, F.coalesce(F.col("_a._s"), F.lit(initial)))
             .drop("_a", "_b"))


def track_any_states(df: DataFrame, keys: Sequence[str], order: Sequence[str], event: str,
                     transitions: Mapping[tuple[str, str], str], initial: str,
                     before: str = "state_before", after: str = "state_after") -> DataFrame:
    """:func:`track_states` for any table, with a hot key spread over many tasks.

    An event is a map from each state to the next one, and so are many events
    in a row.  Each block of a key's rows is first reduced to the one map that
    its events make together.  Handing the state through these maps, block by
    block, tells every block the state in which it starts; then all blocks
    replay their own rows at once.
    """
    order = list(order)
    states = sorted({initial} | {s for s, _ in transitions} | set(transitions.values()))
    number = {s: i for i, s in enumerate(states)}
    moves = {e: [number[transitions.get((s, e), s)] for s in states] for _, e in transitions}
    stay = list(range(len(states)))
    # rows without an order value come first
    d = df.withColumn(KEY, key_struct(keys)).withColumn(BLOCK, F.coalesce(block_number(df, order[0]), F.lit(0)))

    def compose(row, state):
        key, block, reached = state or (row[KEY], row[BLOCK], stay)
        move = moves.get(row[event])
        return None, (key, block, [move[s] for s in reached] if move else reached)

    def enter(state, row):
        at = number[initial] if state is None else state
        return row["_reached"].as_py()[at], {"_at": at}

    def replay(row, state):
        at = row["_at"] if state is None else state
        nxt = moves.get(row[event], stay)[at]
        return {**row, before: states[at], after: states[nxt]}, nxt

    events = d.select(*dict.fromkeys([KEY, BLOCK, *order, event]))
    block_schema = StructType([d.schema[KEY], d.schema[BLOCK]]).add("_reached", ArrayType(IntegerType()))
    maps = map_with_state(events, [KEY, BLOCK], order, compose, block_schema,
                          end=lambda state: dict(zip((KEY, BLOCK, "_reached"), state)))
    starts = chain_blocks(maps, enter, "_at int")
    out_schema = StructType(df.schema.fields).add(before, "string").add(after, "string")
    return map_with_state(d.join(starts, [KEY, BLOCK]), [KEY, BLOCK], order, replay, out_schema)
