"""Jobs over service logs: account requests and per-actor mood messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.accounts import account_outcomes as replay_accounts
from eventflow.operators.state import track_states
from eventflow.session import ensure_utc
from eventflow.sources.tables import read_table

#: each actor's starting state
INITIAL_MOOD = "initial"
#: (state, event) -> next state; every other pair leaves the state unchanged
MOOD_TRANSITIONS = {
    ("initial", "calm"): "normal",
    ("initial", "provoke"): "angry",
    ("normal", "provoke"): "angry",
    ("normal", "solve"): "normal",
    ("angry", "calm"): "normal",
}


def requests(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, "account_requests")


def account_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Each request's outcome under the account rules, in request order; no credentials."""
    return replay_accounts(requests(spark, base)).select("request_id", "name", "outcome", "error_code", "reason")


def account_outcomes_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Per hour of arrival: requests by outcome."""
    d = replay_accounts(requests(spark, base))
    o = F.col("outcome")
    return (d.groupBy(F.date_trunc("hour", "received_at").alias("hour"))
             .agg(F.count(F.lit(1)).alias("requests"),
                  F.count_if(o == "registered").alias("registered"),
                  F.count_if(o == "already_registered").alias("already_registered"),
                  F.count_if(o == "login_ok").alias("login_ok"),
                  F.count_if(o == "login_failed").alias("login_failed"),
                  F.count_if(o == "error").alias("errors")))


def messages(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, "mood_messages")


def mood_state_tracking(spark: SparkSession, base: str) -> DataFrame:
    """Each actor's mood before and after each message, in message order."""
    d = messages(spark, base).select("message_id", "actor", "event")
    return track_states(d, ["actor"], ["message_id"], "event", MOOD_TRANSITIONS, INITIAL_MOOD).select(
        "message_id", "actor", "event", "state_before", "state_after")


def mood_final_states(spark: SparkSession, base: str) -> DataFrame:
    """Per actor: messages, final mood and how often the actor turned angry."""
    t = mood_state_tracking(spark, base)
    entered = (F.col("state_after") == "angry") & (F.col("state_before") != "angry")
    return t.groupBy("actor").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max_by("state_after", "message_id").alias("final_state"),
        F.count_if(entered).alias("angry_entries"))
