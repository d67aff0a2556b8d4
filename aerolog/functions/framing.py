"""Splitting concatenated JSON text into messages.

Archive objects and packed stream payloads hold JSON objects back to back (``}{``), one
space apart (``} {``) or one per line. ``spark.read.json`` would silently keep only the
first object of such text, so messages are cut out with one regular expression,
evaluated by the JVM's regex engine inside whole-stage codegen.

A message is ``{``, then any run of characters that are neither braces nor quotes or of
complete double-quoted strings (which may hold braces and backslash escapes), then the
first unquoted ``}``. Regex search semantics give exactly the scan the framing needs:
the next message starts at the leftmost ``{`` from which such a span completes, and a
``{`` from which none completes (a truncated tail) starts no message. Every alternative
starts with a different character, so the possessive quantifiers never change the
match; they only stop backtracking on long or truncated text.

Text outside every message (stray ``ping``, ``null``, a cut-off message) is never
parsed; :func:`rejected_text` returns it for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One flat JSON object, quote-aware, in Java regex syntax.
MESSAGE_PATTERN = r'(?s)\{(?:[^{}"]++|"(?:[^"\\]++|\\.)*+")*+\}'

# A stream payload: messages that follow each other with exactly one space between.
PAYLOAD_PATTERN = f"{MESSAGE_PATTERN}(?: {MESSAGE_PATTERN.removeprefix('(?s)')})*+"

# Leading and trailing white space, as Java's \s defines it.
_EDGE_SPACE = r"^\s+|\s+$"


def split_messages(text: Column) -> Column:
    """Array of the messages in ``text``, in text order, characters unaltered."""
    return F.regexp_extract_all(text, F.lit(MESSAGE_PATTERN), 0)


def split_payloads(text: Column) -> Column:
    """Array of the payloads in ``text``: a packed flight comes back whole, and so does
    each message that stands alone. Text outside messages is left out."""
    return F.regexp_extract_all(text, F.lit(PAYLOAD_PATTERN), 0)


def rejected_text(text: Column) -> Column:
    """``text`` with every message removed and the edges trimmed; NULL when only white
    space remains. (``nullif`` evaluates the removal once; a ``CASE`` would run it for
    the test and again for the value.)"""
    rest = F.regexp_replace(F.regexp_replace(text, MESSAGE_PATTERN, ""), _EDGE_SPACE, "")
    return F.nullif(rest, F.lit(""))


def has_rejected_text(text: Column) -> Column:
    """True when ``text`` holds anything but white space outside its messages."""
    return F.regexp_replace(text, MESSAGE_PATTERN, "").rlike(r"\S")


def explode_messages(df, text_col: str, json_col: str = "json",
                     index_col: str = "msg_index", outer: bool = False, parse=None,
                     parsed_col: str = "_wire"):
    """One row per message of ``text_col``, numbered from 0 in text order.

    The other columns of ``df`` are kept and ``text_col`` is dropped. With ``outer``,
    text without messages still gives one row, with NULL index and message.

    ``parse`` (a function of the message column) adds its result as ``parsed_col``,
    evaluated inside the generator. A later filter on values derived from it then stays
    above the generator instead of being pushed below a projection, where the optimizer
    would copy the parse and run it twice per message.
    """
    keep = [c for c in df.columns if c != text_col]
    explode = F.posexplode_outer if outer else F.posexplode
    messages = split_messages(F.col(text_col))
    if parse is None:
        return df.select(*keep, explode(messages).alias(index_col, json_col))
    pairs = F.transform(messages, lambda m: F.struct(m.alias(json_col), parse(m).alias(parsed_col)))
    exploded = df.select(*keep, explode(pairs).alias(index_col, "_m"))
    return exploded.select(*keep, index_col, F.col(f"_m.{json_col}").alias(json_col),
                           F.col(f"_m.{parsed_col}").alias(parsed_col))


def concat_json_split(df, text_col: str = "value"):
    """Concatenated JSON text to one row per message (``msg_index``, ``json``)."""
    return explode_messages(df, text_col)
