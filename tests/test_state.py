import random

import pytest
from pyspark.sql import functions as F

from eventflow.operators.accounts import account_outcomes
from eventflow.operators.scan import ROWS_PER_BLOCK_CONF
from eventflow.operators.state import filter_with_state, map_with_state, track_states
from eventflow.plans.service import INITIAL_MOOD, MOOD_TRANSITIONS
from tests.conftest import rows

# made-up account names and credentials for the test
REQ_SCHEMA = "request_id long, name string, credential string, op int"


def test_account_rules_literal_session(spark):
    df = spark.createDataFrame([(1, "u", "p", 1), (2, "u", "p", 2), (3, "u", "p", 1), (4, "", "p", 1)], REQ_SCHEMA)
    got = rows(account_outcomes(df).orderBy("request_id"), "outcome", "error_code")
    assert got == [("login_failed", None), ("registered", None), ("login_ok", None), ("error", 100)]
    assert "credential" not in account_outcomes(df).columns


def test_account_rules_first_registration_wins(spark):
    df = spark.createDataFrame([(1, "u", "p", 2), (2, "u", "q", 2), (3, "u", "q", 1), (4, "u", "p", 1), (5, "u", "p", 3),
                                (6, None, "p", 2), (7, "u", "p", None), (8, "U", "p", 1), (9, "v", None, 2),
                                (10, "v", None, 1)], REQ_SCHEMA)
    got = rows(account_outcomes(df).orderBy("request_id"), "outcome", "error_code")
    assert got == [("registered", None), ("already_registered", None), ("login_failed", None), ("login_ok", None),
                   ("error", 101), ("error", 100), ("error", 101), ("login_failed", None), ("registered", None),
                   ("login_failed", None)]


def py_track(msgs, table, initial):
    state, out = {}, []
    for mid, actor, ev in sorted(msgs):
        s = state.get(actor, initial)
        n = table.get((s, ev), s)
        state[actor] = n
        out.append((mid, s, n))
    return out


def test_mood_table_literal_messages(spark):
    evs = ["a", "ActNormalMessage", "TryToFindSolution", "BadGuysMakeMeAngry", "a", "ActNormalMessage"]
    table = {("initial", "ActNormalMessage"): "normal", ("normal", "BadGuysMakeMeAngry"): "angry",
             ("angry", "ActNormalMessage"): "normal", ("normal", "TryToFindSolution"): "normal",
             ("initial", "BadGuysMakeMeAngry"): "angry"}
    df = spark.createDataFrame([(i + 1, "k", e) for i, e in enumerate(evs[1:])], "seq long, key string, event string")
    got = rows(track_states(df, ["key"], ["seq"], "event", table, "initial").orderBy("seq"), "state_after")
    assert [g[0] for g in got] == ["normal", "normal", "angry", "angry", "normal"]


def test_mood_tracking_matches_replay(spark):
    rnd = random.Random(3)
    evs = ["calm", "solve", "provoke", "Calm", "", None, "dance"]
    msgs = [(i, rnd.choice(["x", "y", "z"]), rnd.choice(evs)) for i in range(300)]
    df = spark.createDataFrame(msgs, "message_id long, actor string, event string")
    got = rows(track_states(df, ["actor"], ["message_id"], "event", MOOD_TRANSITIONS, INITIAL_MOOD)
               .orderBy("message_id"), "message_id", "state_before", "state_after")
    assert got == py_track(msgs, MOOD_TRANSITIONS, INITIAL_MOOD)


@pytest.mark.parametrize("per_block", [1_000_000, 5])
def test_cyclic_table_matches_replay(spark, per_block):
    # no event sets a fixed state, so what a block does depends on where the blocks before it ended
    table = {("a", "go"): "b", ("b", "go"): "c", ("c", "go"): "a", ("b", "back"): "a"}
    rnd = random.Random(5)
    msgs = [(i, rnd.choice(["hot", "hot", "hot", "q", ""]), rnd.choice(["go", "back", "noop", None])) for i in range(200)]
    df = spark.createDataFrame([(None, "late", "go"), (7, None, "go"), *msgs], "message_id long, actor string, event string")
    spark.conf.set(ROWS_PER_BLOCK_CONF, str(per_block))
    try:
        got = rows(track_states(df, ["actor"], ["message_id"], "event", table, "a"),
                   "message_id", "state_before", "state_after", "actor")
    finally:
        spark.conf.unset(ROWS_PER_BLOCK_CONF)
    assert {(None, "a", "b", "late"), (7, "a", "b", None)} <= set(got) and len(got) == 202
    assert sorted(r[:3] for r in got if r[3] not in ("late", None)) == py_track(msgs, table, "a")
    assert track_states(df.limit(0), ["actor"], ["message_id"], "event", table, "a").count() == 0


def test_map_and_filter_with_state(spark):
    df = spark.createDataFrame([(1, "k", 100), (2, "k", 1), (3, "j", 5), (4, "k", 1), (5, "k", 100)],
                               "seq long, key string, v long")

    def seeded(row, state):
        if state is None:
            return {"seq": row["seq"], "total": 1}, row["v"]
        return {"seq": row["seq"], "total": state + row["v"]}, state + row["v"]

    got = rows(map_with_state(df, ["key"], ["seq"], seeded, "seq long, total long").orderBy("seq"))
    assert got == [(1, 1), (2, 101), (3, 1), (4, 102), (5, 202)]

    def first(row, seen):
        return seen is None, True

    assert [r[0] for r in rows(filter_with_state(df, ["key"], ["seq"], first).orderBy("seq"), "seq")] == [1, 3]
    assert df.where(F.col("v") > 1).count() == 3
