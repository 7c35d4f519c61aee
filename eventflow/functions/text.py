"""Splitting text into fields and words with built-in expressions only."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text, sep: str = ",") -> Column:
    """Split at every ``sep`` and drop trailing empty fields, keeping leading and inner ones.

    This is the classic line-split rule: ``"a,b,,"`` gives ``[a, b]``, ``",b"``
    gives ``["", b]``, an empty string gives ``[""]`` and a string made only of
    separators gives ``[]``.  No quoting, no trimming.  Null stays null.
    """
    text = _col(text)
    q = re.escape(sep)
    # trimming takes linear time on long runs of the separator, where a pattern backtracks
    stripped = F.rtrim(text, F.lit(sep)) if len(sep) == 1 else F.regexp_replace(text, f"(?:{q})+\\z", "")
    return (
        F.when(text.isNull(), F.lit(None))
        .when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, q, -1))
    )


#: a word is a maximal run of ASCII letters, digits and underscore
ASCII_WORD_SEPARATORS = "[^A-Za-z0-9_]+"


def ascii_words(text) -> Column:
    """Lower-cased ASCII words of ``text`` as an array, empty pieces dropped.

    Every character other than an ASCII letter, digit or underscore separates
    words, so accented, Cyrillic and CJK letters act as separators.  Words are
    lower-cased after splitting, so only ASCII letters are ever case-folded.
    """
    parts = F.array_remove(F.split(_col(text), ASCII_WORD_SEPARATORS, -1), "")
    return F.transform(parts, lambda w: F.lower(w))


def tokenize_spaces(df: DataFrame, text: str, pos: str = "pos", word: str = "word") -> DataFrame:
    """One row per token of ``text`` split at single spaces (U+0020), case kept.

    Trailing empty tokens are dropped, leading and inner ones kept, so
    ``" a  b "`` gives ``'', 'a', '', 'b'``.
    """
    return df.select("*", F.posexplode(split_fields(text, " ")).alias(pos, word))


def tokenize_words(df: DataFrame, text: str, pos: str = "pos", word: str = "word") -> DataFrame:
    """One row per lower-cased ASCII word of ``text``; ``pos`` counts words from 0."""
    return df.select("*", F.posexplode(ascii_words(text)).alias(pos, word))


def word_count(df: DataFrame, text: str, tokenizer: str = "words") -> DataFrame:
    """Count each distinct token of column ``text``: ``(word, n)``.

    ``tokenizer`` is ``"spaces"`` (split at single spaces, case kept) or
    ``"words"`` (lower-cased ASCII words).  The count is a partial plus final
    aggregate, so frequent words are combined before the shuffle.
    """
    tok = tokenize_spaces if tokenizer == "spaces" else tokenize_words
    return tok(df.select(text), text).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
