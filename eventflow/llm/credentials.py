"""Credentials in texts, told apart from widely copied examples by who has them.

A text's candidates are found by pattern.  What a pattern can't tell is whether
a string is a live credential or an example that everyone copies from the same
manual.  The corpus can: candidates are counted by the distinct owners and
repositories that hold them.  One that a single owner has looks live.

Values leave a task only as digests under a key that is drawn for each run, so
no intermediate file lets anyone recover or recognise them.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.session import ship_package
from eventflow.storage import write_scratch

_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                     re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_LONG = re.compile(r"[A-Za-z0-9+/_-]{20,}")

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "lone")


def _looks_random(value: str) -> bool:
    """Letters of both cases and digits, spread as in a generated string (3.5 bits a character or more)."""
    if not (any(c.isdigit() for c in value) and any(c.islower() for c in value) and any(c.isupper() for c in value)):
        return False
    n = len(value)
    return -sum(k / n * math.log2(k / n) for k in Counter(value).values()) >= 3.5


def candidates(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, value)`` for each candidate, by start and then kind.

    ``assign``: a credential word, a separator and a value of 8 or more
    characters.  ``access``: an access key id of 16 or more.  ``hex``: 32 or
    more hexadecimal digits.  ``lone``: 20 or more characters that look
    generated and lie in none of the others.
    """
    found = []
    low = text.lower()
    if any(word in low for word in _ASSIGN_WORDS):
        found += [("assign", m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    long = list(_LONG.finditer(text))
    if long:
        found += [("hex", m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
        taken = sorted((start, end) for _, start, end, _ in found)
        at = 0
        for m in long:
            while at < len(taken) and taken[at][1] <= m.start():
                at += 1
            if not any(start < m.end() and end > m.start() for start, end in taken[at:at + 3]) and _looks_random(m[0]):
                found.append(("lone", m.start(), m.end(), m[0]))
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.binary())]))


def find_credentials(docs: DataFrame, owner: str = "source", repository: str = "doc_id", text: str = "text",
                     spans: str = "spans", copied_from: int = 3) -> DataFrame:
    """``docs`` with the credentials of each text in ``spans``, an array by start and kind.

    Each has ``kind``, ``start`` and ``end`` (characters, end exclusive), the
    number of ``owners`` and ``repositories`` that hold its value, and ``live``:
    false once ``copied_from`` owners have it.  A ``lone`` string has nothing
    but its owner to speak for it, so it is kept only while one owner has it.
    Null texts have no spans; null owners count as one owner.  A column already
    named ``spans`` is replaced.
    """
    ship_package(docs.sparkSession)
    key = os.urandom(16)
    rest = [c for c in docs.columns if c != spans]

    def digest(value: str) -> bytes:
        return hashlib.blake2b(value.encode(), key=key, digest_size=16).digest()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b, "value": digest(v)} for k, a, b, v in candidates(t.as_py() or "")]
                     for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, _SPANS)],
                                             names=[*batch.schema.names[:-1], "_found"])

    named = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(rest)],
                        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("_owner"),
                        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("_repository"),
                        F.col(text).alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in named.schema.fields[:-1])
    scanned = named.mapInArrow(scan, f"{fields}, _found array<struct<kind:string,start:int,end:int,value:binary>>")
    rows, _ = write_scratch(scanned.withColumn("_row", F.monotonically_increasing_id()), "credentials")

    each = rows.where(F.size("_found") > 0).select("_row", "_owner", "_repository", F.explode("_found").alias("_f"))
    spread = (each.groupBy(F.col("_f.value").alias("_value"))
              .agg(F.count_distinct("_owner").alias("owners"), F.count_distinct("_repository").alias("repositories")))
    judged = (each.withColumn("_value", F.col("_f.value")).join(spread, "_value")
              .where((F.col("_f.kind") != "lone") | (F.col("owners") == 1)))
    listed = F.struct(F.col("_f.start").alias("start"), _order(F.col("_f.kind")).alias("rank"), F.col("_f.kind").alias("kind"),
                      F.col("_f.end").alias("end"), "owners", "repositories", (F.col("owners") < copied_from).alias("live"))
    by_row = judged.groupBy("_row").agg(F.sort_array(F.collect_list(listed)).alias("_spans"))
    ordered = F.transform("_spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                                       s["owners"].alias("owners"), s["repositories"].alias("repositories"),
                                                       s["live"].alias("live")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,owners:bigint,repositories:bigint,live:boolean>>")
    columns = [F.col(f"c{i}").alias(c) for i, c in enumerate(rest)]
    # only texts with candidates take part in the join
    return (rows.where(F.size("_found") > 0).join(by_row, "_row", "left")
            .select(*columns, F.coalesce(ordered, none).alias(spans))
            .unionByName(rows.where(F.size("_found") == 0).select(*columns, none.alias(spans))))


def _order(kind: Column) -> Column:
    return F.array_position(F.array(*map(F.lit, KINDS)), kind)


def mask_credentials(docs: DataFrame, mask: str = "[credential]", text: str = "text", **options) -> DataFrame:
    """``docs`` with each live credential's span replaced by ``mask``; widely copied examples stay."""
    found = find_credentials(docs, text=text, spans="_spans", **options)

    @F.pandas_udf("string")
    def masked(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        out = []
        for t, a, b in zip(texts, starts, ends):
            parts, at = [], 0
            for start, end in zip(a, b):
                if end > at:  # spans of different kinds may overlap
                    parts += [t[at:start], mask] if start >= at else []
                    at = end
            out.append("".join([*parts, t[at:]]))
        return pd.Series(out, dtype=object)

    live = F.filter("_spans", lambda s: s["live"])
    found = found.withColumn("_spans", live)
    touched = found.where(F.size("_spans") > 0).withColumn(text, masked(F.col(text), F.col("_spans.start"), F.col("_spans.end")))
    return touched.unionByName(found.where(F.size("_spans") == 0)).select(*[F.col(f"`{c}`") for c in docs.columns])
