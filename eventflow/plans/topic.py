"""Jobs over message-bus records (``topic_records``): payload decoding, JSON client events,
log-line documents, redelivery audits and archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions import json as J
from eventflow.functions.parse import decode_utf8, log_documents
from eventflow.operators import relational as rel
from eventflow.operators.udf import from_rows
from eventflow.operators.windows import session_starts
from eventflow.session import ensure_utc
from eventflow.sinks.connectors import index_documents, kafka_messages, read_kafka, upsert_documents, write_kafka
from eventflow.sinks.files import time_bucket
from eventflow.sources.tables import read_table, read_table_stream, stream_table
from eventflow.storage import scratch_dir
from eventflow.streaming.jobs import CHECKPOINT_INTERVAL, run_archive

CLIENT_EVENTS = "client-events"
APP_LOGS = "app-logs"

#: the log sources the application is expected to emit
EXPECTED_LOG_SOURCES = ["Auth", "Billing", "Search", "Upload", "Player", "Chat", "Gateway", "Profile"]

#: platform group of each known client type; anything else is "unknown"
PLATFORMS = [("mobile", ["android", "ios"]), ("desktop", ["web", "pc"])]


def records(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, "topic_records")


def decoded(spark: SparkSession, base: str, topic: str | None = None) -> DataFrame:
    d = records(spark, base)
    if topic:
        d = d.where(F.col("topic") == topic)
    return d.withColumn("line", decode_utf8("value"))


def topic_payload_decode(spark: SparkSession, base: str) -> DataFrame:
    """Every record with its payload decoded as UTF-8 (bad bytes become U+FFFD); keys ignored."""
    return decoded(spark, base).select("topic", "msg_partition", "msg_offset", "ts", "line")


def once(df: DataFrame, *extra: str) -> DataFrame:
    """One row per (msg_partition, msg_offset[, extra]): redelivered copies are identical, keep one.

    Jobs call this on their projected fields, after parsing, so the shuffle
    that removes copies moves a few columns rather than whole payloads.
    """
    return df.dropDuplicates(["msg_partition", "msg_offset", *extra])


def client_events(spark: SparkSession, base: str) -> DataFrame:
    """Client-event records parsed: ``doc`` (variant) and ``status``; copies not yet removed."""
    J.allow_duplicate_keys(spark)
    return J.parse_json_records(decoded(spark, base, CLIENT_EVENTS), "line", "doc", "status")


def client_objects(spark: SparkSession, base: str) -> DataFrame:
    return client_events(spark, base).where(F.col("status") == "object")


def client_event_parse(spark: SparkSession, base: str) -> DataFrame:
    """Classify each client event as object, other or invalid JSON and pull out et, vtm, client_type."""
    d = client_events(spark, base)
    return once(d.select(
        "msg_partition", "msg_offset", "status",
        J.json_string("doc", "$.et").alias("et"),
        J.json_integer("doc", "$.vtm").alias("vtm"),
        # a field path into a body that is not an object gives null
        J.json_string("doc", "$.body.client_type").alias("client_type"),
    ))


def client_room_lookup(spark: SparkSession, base: str) -> DataFrame:
    """The room of each client event from its body, or ``NO_ROOM``."""
    d = client_objects(spark, base)
    room = J.json_string("doc", "$.body.room")
    return once(d.select("msg_partition", "msg_offset", F.coalesce(room, F.lit("NO_ROOM")).alias("room")))


def client_platform_recode(spark: SparkSession, base: str) -> DataFrame:
    """Client type recoded into a platform group, first matching case wins."""
    d = once(client_objects(spark, base).select(
        "msg_partition", "msg_offset",
        J.json_string("doc", "$.body.client_type").alias("client_type")))
    cases = [(F.col("client_type").isin(*types), group) for group, types in PLATFORMS]
    return d.withColumn("platform", rel.recode("client_type", cases, "unknown"))


def profile_language_rows(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per element of the ``languages`` array; malformed elements get ``ok`` false."""
    d = client_objects(spark, base).select("msg_partition", "msg_offset", "doc")
    e = J.flatten_json_array(d, "doc", "$.languages", "pos", "elem")
    name = J.json_string("elem", "$.name")
    active = J.json_boolean("elem", "$.is_active")
    comp = J.json_number("elem", "$.completeness")
    out = e.select("msg_partition", "msg_offset", F.col("pos").cast("int").alias("pos"),
                   name.alias("name"), active.alias("is_active"), comp.alias("completeness"),
                   F.schema_of_variant("elem").startswith("OBJECT").alias("_obj"))
    ok = F.col("_obj") & F.col("name").isNotNull() & F.col("is_active").isNotNull() & F.col("completeness").isNotNull()
    return once(out.withColumn("ok", F.coalesce(ok, F.lit(False))).drop("_obj"), "pos")


def language_completeness_fold(spark: SparkSession, base: str) -> DataFrame:
    """Per profile event, completeness values folded by subtraction from 0, left and right."""
    rows = profile_language_rows(spark, base).where("ok")
    g = rows.groupBy("msg_partition", "msg_offset").agg(
        F.array_sort(F.collect_list(F.struct("pos", "completeness"))).alias("_l"))
    vals = F.transform("_l", lambda s: s["completeness"])
    zero = F.lit(0.0).cast("double")
    return g.select(
        "msg_partition", "msg_offset", F.size("_l").alias("k"),
        J.fold_left(vals, zero, lambda acc, x: acc - x).alias("left_fold"),
        J.fold_right(vals, zero, lambda x, acc: x - acc).alias("right_fold"))


def profile_language_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per language name: elements, active ones and mean completeness."""
    rows = profile_language_rows(spark, base).where("ok")
    return rows.groupBy("name").agg(
        F.count(F.lit(1)).alias("elements"), F.count_if("is_active").alias("active"),
        F.avg("completeness").alias("avg_completeness"))


#: epoch milliseconds of the years 1 to 9999; a client that sends other units has no usable time
MIN_MILLIS, MAX_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def _room_client_events(spark: SparkSession, base: str) -> DataFrame:
    d = client_objects(spark, base)
    return once(d.select(
        "msg_partition", "msg_offset",
        J.json_string("doc", "$.et").alias("et"),
        J.json_integer("doc", "$.vtm").alias("vtm"),
        J.json_string("doc", "$.body.room").alias("room"),
        J.json_string("doc", "$.body.client").alias("client"),
    )).withColumn("event_time", F.when(F.col("vtm").between(MIN_MILLIS, MAX_MILLIS), F.timestamp_millis("vtm")))


def room_activity_minutes(spark: SparkSession, base: str) -> DataFrame:
    """Per room, event type and minute of event time: events and distinct clients."""
    d = _room_client_events(spark, base).where(
        F.col("et").isNotNull() & F.col("event_time").isNotNull() & F.col("room").isNotNull() & F.col("client").isNotNull())
    return (d.groupBy("room", "et", F.window("event_time", "1 minute").start.alias("window_start"))
             .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("client").alias("clients")))


def client_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Per client, event-time sessions closed by 30 minutes of inactivity."""
    d = _room_client_events(spark, base).where(F.col("event_time").isNotNull() & F.col("client").isNotNull())
    s = session_starts(d.select("client", "room", "event_time"), ["client"], "event_time", "30 minutes")
    return (s.groupBy("client", "session_start")
             .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("room").alias("rooms"),
                  F.max("event_time").alias("_last"))
             .select("client", "session_start", (F.col("_last") + F.expr("INTERVAL 30 MINUTES")).alias("session_end"),
                     "events", "rooms"))


def approx_distinct_clients_per_room_hour(spark: SparkSession, base: str) -> DataFrame:
    """Per room and hour of event time: estimated distinct clients (HyperLogLog, 1% standard error)."""
    d = _room_client_events(spark, base).where(
        F.col("event_time").isNotNull() & F.col("room").isNotNull() & F.col("client").isNotNull())
    return (d.groupBy("room", F.date_trunc("hour", "event_time").alias("hour"))
             .agg(F.approx_count_distinct("client", 0.01).cast("double").alias("clients_est")))


def payload_validity_report(spark: SparkSession, base: str) -> DataFrame:
    """Per client-event partition: records by payload health."""
    raw = F.col("value").cast("string")
    d = once(client_events(spark, base).select(
        "msg_partition", "msg_offset", "status", F.col("value").isNull().alias("_null"),
        (F.col("value").isNotNull() & ~F.is_valid_utf8(raw)).alias("_bad")))
    return d.groupBy("msg_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("_null").alias("null_values"),
        F.count_if("_bad").alias("bad_utf8"),
        F.count_if(F.col("status") == "object").alias("objects"),
        F.count_if(F.col("status") == "other").alias("others"),
        F.count_if(F.col("status") == "invalid").alias("invalids"),
    )


def topic_redelivery_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: records, distinct offsets, repeats and offsets never received."""
    d = records(spark, base)
    return (d.groupBy("topic", "msg_partition")
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("msg_offset").alias("offsets"),
                  F.min("msg_offset").alias("min_offset"), F.max("msg_offset").alias("max_offset"))
             .select("topic", "msg_partition", "rows", "offsets", (F.col("rows") - F.col("offsets")).alias("repeats"),
                     "min_offset", "max_offset",
                     (F.col("max_offset") - F.col("min_offset") + 1 - F.col("offsets")).alias("missing")))


def log_lines(spark: SparkSession, base: str) -> DataFrame:
    return decoded(spark, base, APP_LOGS).where(F.col("value").isNotNull())


def log_index_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each application log line as a search document (``doc``/``empty``) or ``bad``."""
    d = log_documents(log_lines(spark, base), "line")
    return d.select("msg_partition", "msg_offset", "status", "data", "log")


def log_source_expectation(spark: SparkSession, base: str) -> DataFrame:
    """Distinct log sources received against the expected set: missing and unexpected values."""
    docs = log_index_documents(spark, base).where(F.col("status") == "doc")
    expected = spark.createDataFrame([(v,) for v in EXPECTED_LOG_SOURCES], "value string")
    return rel.expect_values(docs, "data", expected, "value")


def _document_updates(records: DataFrame) -> DataFrame:
    """Each ``doc`` line of the log topic as an update of the search document ``data/log``, redelivered copies left out."""
    lines = records.where((F.col("topic") == APP_LOGS) & F.col("value").isNotNull()).withColumn("line", decode_utf8("value"))
    d = log_documents(lines, "line").where(F.col("status") == "doc")
    return once(d.select("msg_partition", "msg_offset", "ts", "data", "log")).withColumn("id", F.concat_ws("/", "data", "log"))


def log_document_upsert(spark: SparkSession, base: str) -> DataFrame:
    """One search document per ``data/log`` id: first data, last log, number of records."""
    d = _document_updates(records(spark, base))
    return upsert_documents(d, "id", "data", "log", ["ts", "msg_partition", "msg_offset"]).drop("applied")


def run_document_upserts(spark: SparkSession, source: str, index: str, send, checkpoint: str, batch_size: int = 1000,
                         available_now: bool = False, max_files: int | None = None):
    """Keep one document for each ``data/log`` id in search index ``index``, from the folder of topic records ``source``.

    Each micro-batch sends the documents that it changed, from the executors.  The stream's state has
    every document's first data, last log and number of records.  That number is the request's version, so requests that come again, or late, leave
    the index as it is.
    """
    ensure_utc(spark)
    updates = _document_updates(read_table_stream(spark, source, "topic_records", max_files))
    documents = upsert_documents(updates, "id", "data", "log", ["ts", "msg_partition", "msg_offset"])

    def deliver(batch: DataFrame, batch_id: int) -> None:
        index_documents(batch.withColumn("doc", F.to_json(F.struct("data", "log", "n"))), index, send, batch_size, doc_id="id", version="n")

    w = documents.writeStream.outputMode("update").foreachBatch(deliver).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=CHECKPOINT_INTERVAL)).start()


def topic_relay(spark: SparkSession, base: str) -> DataFrame:
    """Client-event payloads re-encoded as UTF-8 message values, without keys."""
    d = records(spark, base).where((F.col("topic") == CLIENT_EVENTS) & F.col("value").isNotNull())
    return kafka_messages(d.withColumn("line", decode_utf8("value")), "line").select(
        F.col("msg_partition").alias("source_partition"), F.col("msg_offset").alias("source_offset"), "value")


def _archive(spark: SparkSession, base: str, topic: str, output: str | None) -> DataFrame:
    if output:
        run_topic_archive(stream_table(spark, base, "topic_records"), topic, output, scratch_dir(spark, f"{topic}-archive"),
                          available_now=True).awaitTermination()
    d = decoded(spark, base, topic).where(F.col("value").isNotNull())
    return d.select("msg_partition", "msg_offset", time_bucket("ts", ARCHIVES[topic][0]).alias("bucket"), "line")


def topic_minute_archive(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Client-event payload lines with their minute of receipt; ``output`` also archives them there, rolled at 400 MiB.

    :func:`run_topic_archive` is the same archive of a live topic.
    """
    return _archive(spark, base, CLIENT_EVENTS, output)


def topic_hourly_archive(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Application log lines with their hour of receipt; ``output`` also archives them there, rolled at 200 MiB."""
    return _archive(spark, base, APP_LOGS, output)


def literal_rows(spark: SparkSession, base: str) -> DataFrame:
    """The expected log sources as a literal side table in list order, with their document counts.

    A literal list becomes a table numbered by ``seq``; joined to the indexed
    log documents it shows how much each expected source sent.
    """
    side = from_rows(spark, [(v,) for v in EXPECTED_LOG_SOURCES], "value string")
    docs = (log_index_documents(spark, base).where(F.col("status") == "doc")
            .groupBy(F.col("data").alias("value")).agg(F.count(F.lit(1)).alias("docs")))
    return side.join(docs, "value", "left").select(
        "seq", "value", F.coalesce("docs", F.lit(0)).alias("docs")).orderBy("seq")


# --- job entry points ---------------------------------------------------------------------------

def check_log_sources(spark: SparkSession, base: str, fail: bool = False) -> DataFrame:
    """Compare the log sources received with the expected set once the input is read.

    Returns the problems; with ``fail=True`` raises when there are any, naming
    up to twenty of them.
    """
    problems = log_source_expectation(spark, base)
    if fail:
        sample = problems.limit(20).collect()
        if sample:
            raise AssertionError("log sources differ from the expected set: "
                                 + ", ".join(f"{r.value!r} {r.problem}" for r in sample))
    return problems


def run_log_indexing(spark: SparkSession, source: str, index: str, send, checkpoint: str,
                     quarantine: str | None = None, batch_size: int = 1000, available_now: bool = False,
                     max_files: int | None = None):
    """Stream application log records from the folder ``source`` into index ``index``.

    One index request per ``doc`` or ``empty`` line, no document id, sent from
    the executors by ``send`` in bulk batches; ``bad`` lines go to
    ``quarantine``.  A replayed micro-batch is sent again: delivery is at least
    once.
    """
    ensure_utc(spark)
    recs = read_table_stream(spark, source, "topic_records", max_files)
    recs = recs.where((F.col("topic") == APP_LOGS) & F.col("value").isNotNull())
    docs = log_documents(recs.withColumn("line", decode_utf8("value")), "line")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        index_documents(batch.where(F.col("status") != "bad"), index, send, batch_size)
        if quarantine:
            (batch.where(F.col("status") == "bad").select("msg_partition", "msg_offset", "line")
             .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}"))

    w = docs.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def run_topic_relay(spark: SparkSession, servers: str, source_topic: str, target_topic: str, checkpoint: str):
    """Relay a topic's records to another topic as keyless UTF-8 text values (at least once)."""
    recs = read_kafka(spark, servers, source_topic, "earliest", stream=True)
    msgs = kafka_messages(recs.where(F.col("value").isNotNull()).withColumn("line", decode_utf8("value")), "line")
    return write_kafka(msgs, servers, target_topic, checkpoint)


#: Each archived topic's bucket pattern and the bytes at which its files roll.
ARCHIVES = {CLIENT_EVENTS: ("yyyy-MM-dd--HHmm", 400 << 20), APP_LOGS: ("yyyy-MM-dd--HH", 200 << 20)}


def record_position() -> Column:
    """A record's place in its topic as one number, for fewer than 2^47 offsets in a partition."""
    return F.shiftleft(F.col("msg_partition").cast("bigint"), 47) + F.col("msg_offset")


def run_topic_archive(records: DataFrame, topic: str, output: str, checkpoint: str, index: str | None = None, available_now: bool = False):
    """Archive one topic's payloads as text files by time of receipt, with the pattern and size in ``ARCHIVES``."""
    ensure_utc(records.sparkSession)
    pattern, max_bytes = ARCHIVES[topic]
    d = records.where((F.col("topic") == topic) & F.col("value").isNotNull()).withColumn("line", decode_utf8("value"))
    return run_archive(d, output, checkpoint, time_bucket("ts", pattern), record_position(), max_bytes, index=index, available_now=available_now)


def client_fields(records: DataFrame) -> DataFrame:
    """Client-event records (batch or stream) as ``msg_partition, msg_offset, et, vtm, room, client,
    event_time``; payloads that are not JSON objects are left out."""
    d = records.where(F.col("topic") == CLIENT_EVENTS).withColumn("line", decode_utf8("value"))
    d = J.parse_json_records(d, "line", "doc", "status").where(F.col("status") == "object")
    return d.select(
        "msg_partition", "msg_offset",
        J.json_string("doc", "$.et").alias("et"),
        J.json_integer("doc", "$.vtm").alias("vtm"),
        J.json_string("doc", "$.body.room").alias("room"),
        J.json_string("doc", "$.body.client").alias("client"),
    ).withColumn("event_time", F.when(F.col("vtm").between(MIN_MILLIS, MAX_MILLIS), F.timestamp_millis("vtm")))


def room_activity_stream(records: DataFrame, delay: str = "7 hours") -> DataFrame:
    """Streaming room activity per minute: events and distinct clients, each window emitted once
    the watermark on event time (``delay`` behind the latest) passes it.

    Redelivered copies are dropped under the same watermark; distinct clients
    come from two chained windowed aggregations (per client, then per window),
    since streams have no distinct count.
    """
    J.allow_duplicate_keys(records.sparkSession)
    d = client_fields(records).where(
        F.col("et").isNotNull() & F.col("vtm").isNotNull() & F.col("room").isNotNull() & F.col("client").isNotNull())
    d = d.withWatermark("event_time", delay).dropDuplicates(["msg_partition", "msg_offset", "event_time"])
    per_client = (d.groupBy("room", "et", "client", F.window("event_time", "1 minute").alias("w"))
                   .agg(F.count(F.lit(1)).alias("events")))
    per_window = (per_client.groupBy("room", "et", F.window(F.window_time("w"), "1 minute").alias("w2"))
                  .agg(F.sum("events").alias("events"), F.count(F.lit(1)).alias("clients")))
    return per_window.select("room", "et", F.col("w2.start").alias("window_start"), "events", "clients")
