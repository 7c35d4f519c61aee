"""Parsing raw lines into events, keyed amounts and log documents, and formatting them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: event time format inside a feed line, and the text format of times in output
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
#: the exact shape of an event time: four, two, two digits; space; two, two, two digits; dot; three digits
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
#: an optional minus sign followed only by ASCII digits
INTEGER_SHAPE = r"^-?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: a line that still has two fields once trailing empty fields are dropped: some
#: character other than a comma follows the first comma
TWO_FIELDS = r"(?s)^[^,]*,.*[^,]"


def _digits(text, pos: int, n: int) -> Column:
    return F.substring(text, pos, n).try_cast("int")


def strict_millis(text) -> Column:
    """Epoch milliseconds of ``text`` when it is exactly ``yyyy-MM-dd HH:mm:ss.SSS`` naming a real
    UTC time; otherwise null.

    The shape is checked with one regular expression and the fields are read at
    fixed positions and validated with integer arithmetic (month 13, 30
    February, hour 24 and second 60 are rejected), so no date-time formatter
    runs per row and the result does not depend on the session time zone.
    """
    t = _col(text)
    y, mo, d = _digits(t, 1, 4), _digits(t, 6, 2), _digits(t, 9, 2)
    h, mi, sec, ms = _digits(t, 12, 2), _digits(t, 15, 2), _digits(t, 18, 2), _digits(t, 21, 3)
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    days_in_month = (F.when(mo == 2, F.when(leap, 29).otherwise(28))
                     .when(mo.isin(4, 6, 9, 11), 30).otherwise(31))
    valid = (t.rlike(TIME_SHAPE) & mo.between(1, 12) & (d >= 1) & (d <= days_in_month)
             & (h <= 23) & (mi <= 59) & (sec <= 59))
    day_ms = F.unix_date(F.make_date(y, mo, d)).cast("long") * 86_400_000
    return F.when(valid, day_ms + h * 3_600_000 + mi * 60_000 + sec * 1_000 + ms)


def strict_time(text) -> Column:
    """``text`` as a timestamp when it is exactly ``yyyy-MM-dd HH:mm:ss.SSS`` naming a real UTC time."""
    return F.timestamp_millis(strict_millis(text))


def strict_long(text) -> Column:
    """``text`` as a 64-bit integer when it is ``-?[0-9]+`` and fits; otherwise null."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_SHAPE), text.try_cast("long"))


def first_field(line) -> Column:
    """The text before the first comma (the whole line when it has none)."""
    return F.substring_index(_col(line), ",", 1)


def second_field(line) -> Column:
    """The text between the first and second comma ('' when there is no comma)."""
    ln = _col(line)
    return F.when(ln.contains(","), F.substring_index(F.substring_index(ln, ",", 2), ",", -1)).otherwise(
        F.when(ln.isNotNull(), F.lit("")))


def has_two_fields(line) -> Column:
    """True when splitting at commas and dropping trailing empty fields leaves two or more fields."""
    return F.coalesce(_col(line).rlike(TWO_FIELDS), F.lit(False))


def evaluate_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns whose expressions are evaluated exactly once per row.

    Catalyst copies a projected expression into every filter it pushes below
    the projection, so a filter on a parsed field would parse each row again.
    Producing the fields from a one-element ``inline`` generator keeps them as
    plain columns: filters on them stay above the generator.
    """
    fields = F.struct(*[e.alias(k) for k, e in exprs.items()])
    return df.select("*", F.inline(F.array(fields)))


def parse_events(df: DataFrame, line: str = "line") -> DataFrame:
    """Parse ``code,yyyy-MM-dd HH:mm:ss.SSS`` lines.

    Adds ``status`` (``ok``/``bad``), ``code``, ``ts``, ``ts_ms``, ``time_text``
    (the second field as written) and ``reason`` (``null``, ``fields`` or
    ``time`` for bad lines, null for good ones).  Extra fields are ignored; the
    code is kept exactly as written.  Bad lines never stop the job.  Fields are
    cut with plain string scans and the time is read at fixed positions, once
    per row (see :func:`evaluate_once`).
    """
    ln = F.col(line)
    d = df.select(*df.columns, second_field(ln).alias("_t"))
    d = evaluate_once(d, _ms=strict_millis(F.col("_t")))
    ok = F.col("_ms").isNotNull()
    return d.select(
        *df.columns,
        F.when(ok, "ok").otherwise("bad").alias("status"),
        F.when(ok, first_field(ln)).alias("code"),
        F.timestamp_millis(F.col("_ms")).alias("ts"),
        F.col("_ms").alias("ts_ms"),
        F.when(ok, F.col("_t")).alias("time_text"),
        F.when(ln.isNull(), "null").when(~has_two_fields(ln), "fields").when(~ok, "time").alias("reason"),
    )


def split_pairs(df: DataFrame, line: str = "line") -> DataFrame:
    """Split ``key,value`` lines: adds ``status``, ``key``, ``value`` and ``amount``.

    The first two comma fields are taken as written (no quoting, no trimming);
    later fields are ignored.  Lines with fewer than two fields (after dropping
    trailing empty ones) are ``bad`` with null key and value.  ``amount`` is
    ``value`` as a 64-bit integer when it is ``-?[0-9]+`` and fits, else null.
    """
    ln = F.col(line)
    ok = has_two_fields(ln)
    value = F.when(ok, second_field(ln))
    return df.select(
        *df.columns,
        F.when(ok, "ok").otherwise("bad").alias("status"),
        F.when(ok, first_field(ln)).alias("key"),
        value.alias("value"),
        strict_long(value).alias("amount"),
    )


def log_documents(df: DataFrame, line: str = "line") -> DataFrame:
    """Turn ``data,log`` lines into search documents.

    Adds ``status``, ``data``, ``log`` and ``doc`` (the JSON body).  A line with
    no comma is an empty document (status ``empty``, body ``{}``); a line with a
    comma and at least two fields is ``doc``; a line with a comma but fewer
    fields, such as ``"a,"``, is ``bad`` and has no body.
    """
    ln = F.col(line)
    status = (F.when(ln.isNull(), "bad")
              .when(~ln.contains(","), "empty")
              .when(has_two_fields(ln), "doc")
              .otherwise("bad"))
    d = df.withColumn("status", status)
    is_doc = F.col("status") == "doc"
    d = d.withColumn("data", F.when(is_doc, first_field(ln))).withColumn("log", F.when(is_doc, second_field(ln)))
    doc = F.when(F.col("status") != "bad", F.to_json(F.struct(F.col("data"), F.col("log"))))
    return d.withColumn("doc", doc)


def format_times(df: DataFrame, cols: Sequence[str], pattern: str = TIME_FORMAT,
                 suffix: str = "_text") -> DataFrame:
    """Render timestamp or epoch-millisecond columns as text in ``pattern`` (session zone, UTC)."""
    out = df
    for c in cols:
        dt = dict(df.dtypes)[c]
        ts = F.col(c) if dt.startswith("timestamp") else F.timestamp_millis(F.col(c))
        out = out.withColumn(f"{c}{suffix}", F.date_format(ts, pattern))
    return out


def format_lines(cols: Sequence, sep: str = ",", suffix: str = "") -> Column:
    """Join fields with ``sep`` and append ``suffix``; nulls are written as empty fields."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.concat(F.concat_ws(sep, *parts), F.lit(suffix))


def decode_utf8(binary) -> Column:
    """Bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(_col(binary).cast("string"))
