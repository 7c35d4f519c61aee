"""Delivery to a message bus and to a search index.

Each connector is split into a *transform*, a plain DataFrame function that
shapes the exact payloads, and a thin *transport* that hands those payloads to
the external system from the executors.  The transforms are what the jobs
test; the transports need the Kafka connector package or a reachable index.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.session import ship_package


def kafka_messages(df: DataFrame, line: str = "line") -> DataFrame:
    """Shape rows as keyless Kafka messages: ``value`` is ``line`` encoded as UTF-8."""
    return df.withColumn("value", F.encode(F.col(line), "UTF-8")).withColumn("key", F.lit(None).cast("binary"))


def write_kafka(df: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Send ``value`` (and ``key`` if present) to ``topic``; batch or stream, at least once."""
    cols = [c for c in ("key", "value") if c in df.columns]
    d = df.select(*cols)
    if df.isStreaming:
        return (d.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    d.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None


def read_kafka(spark, servers: str, topic: str, starting: str = "earliest", stream: bool = True) -> DataFrame:
    """Subscribe to ``topic`` from ``starting`` offsets: Kafka's fixed record schema.

    A read whose offsets the broker no longer holds fails rather than skip messages.
    """
    r = spark.readStream if stream else spark.read
    return (r.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
            .option("startingOffsets", starting).load())


def kafka_lines(df: DataFrame) -> DataFrame:
    """Kafka records as ``(line, partition, offset, timestamp)``: the value decoded as UTF-8.

    Invalid byte sequences become U+FFFD, so undecodable bytes never stop a job.
    """
    return df.select(F.make_valid_utf8(F.col("value").cast("string")).alias("line"),
                     "partition", "offset", "timestamp")


def index_requests(df: DataFrame, index: str, doc: str = "doc", doc_id: str | None = None, version: str | None = None) -> DataFrame:
    """One bulk ``index`` action per row with body ``doc``: ``(index, action, doc)``.

    With ``doc_id`` the request names its document, so sending it again replaces
    the document by itself; without it the index makes a new one each time.
    With ``version``, a number that rises with each change, the index refuses
    a request that is older than the document it holds.
    """
    target = [F.lit(index).alias("_index"), *([F.col(doc_id).cast("string").alias("_id")] if doc_id else []),
              *([F.col(version).alias("version"), F.lit("external_gte").alias("version_type")] if version else [])]
    action = F.to_json(F.struct(F.struct(*target).alias("index")))
    return df.select(F.lit(index).alias("index"), action.alias("action"), F.col(doc).alias("doc"))


def http_bulk_sender(url: str, timeout: float = 30.0) -> Callable[[list[str]], None]:
    """A sender that posts newline-delimited bulk bodies to ``url`` (an index's ``_bulk`` endpoint)."""
    def send(lines: list[str]) -> None:
        body = ("\n".join(lines) + "\n").encode("utf-8")
        req = urllib.request.Request(url, data=body, headers={"Content-Type": "application/x-ndjson"})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            out = json.loads(resp.read() or b"{}")
            # 409: the index holds a newer version of the document, as it should after a replay
            if any(result.get("status", 200) not in (200, 201, 409) for item in out.get("items", []) for result in item.values()):
                raise RuntimeError("bulk request had failed items")
    return send


def index_documents(df: DataFrame, index: str, send: Callable[[list[str]], None], batch_size: int = 1000,
                    doc: str = "doc", doc_id: str | None = None, version: str | None = None) -> None:
    """Send one index request per row from the executors, ``batch_size`` actions per bulk call.

    A failed task is retried by Spark and resends its partition, so delivery is
    at least once; name the documents by ``doc_id`` and number their changes by
    ``version`` to make a replay harmless.
    """
    req = index_requests(df, index, doc, doc_id, version)

    def part(rows: Iterable) -> None:
        buf: list[str] = []
        for r in rows:
            buf += [r["action"], r["doc"]]
            if len(buf) >= 2 * batch_size:
                send(buf)
                buf = []
        if buf:
            send(buf)

    ship_package(df.sparkSession)
    req.foreachPartition(part)


def upsert_documents(updates: DataFrame, id_col: str, insert_col: str, update_col: str,
                     order: Sequence[str], target: DataFrame | None = None, n: str = "n") -> DataFrame:
    """Apply inserts-or-updates keyed by ``id_col``: a new id inserts both fields, a known id
    replaces ``update_col`` only.

    Updates are reduced per id first (``min_by``/``max_by`` over ``order``, a
    partial aggregate), so a hot id never gathers its rows in one task; an
    optional existing ``target`` is then merged with a full outer join.
    Output: ``id, insert_col, update_col, n, applied``: ``n`` counts the updates
    applied, and ``applied`` is the place in ``order`` of the last one.

    Updates of an id arrive in ``order``.  Those up to the target's ``applied``
    are in it already and are left out, so replaying a batch changes nothing.
    """
    o = F.struct(*[F.col(c) for c in order])
    if target is not None:
        seen = target.select(id_col, F.col("applied").alias("_seen"))
        updates = updates.join(seen, id_col, "left").where(F.col("_seen").isNull() | (o > F.col("_seen")))
    red = updates.groupBy(id_col).agg(
        F.min_by(insert_col, o).alias(insert_col), F.max_by(update_col, o).alias(update_col),
        F.count(F.lit(1)).alias(n), F.max(o).alias("applied"))
    if target is None:
        return red
    t = target.select(id_col, F.col(insert_col).alias("_t_ins"), F.col(update_col).alias("_t_upd"),
                      F.col(n).alias("_t_n"), F.col("applied").alias("_t_applied"))
    j = t.join(red, id_col, "full_outer")
    return j.select(
        id_col,
        F.coalesce("_t_ins", insert_col).alias(insert_col),
        F.coalesce(update_col, "_t_upd").alias(update_col),
        (F.coalesce("_t_n", F.lit(0)) + F.coalesce(n, F.lit(0))).alias(n),
        F.coalesce("applied", "_t_applied").alias("applied"))
