"""Column functions for the publisher's "last modified" stamp and load times.

The stamp is the text of the first ``span`` with class ``value`` inside the
first ``span`` whose class list holds ``documentModified``.  The page is cut at
its span tags and their nesting followed, all in the JVM, instead of running an
HTML parser per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ATTRIBUTE = r"""(?:[\s/]+[^\s=>/"']+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+))?)"""
_TAG = r"""</?[A-Za-z](?:[^"'>]++|"[^"]*+"|'[^']*+')*+>"""
_BEFORE_SPAN_TAG = r"(?i)(?=</?span[\s/>])"


def _span_of_class(name: str) -> str:
    """A pattern for the opening tag of a span whose class list holds ``name``."""
    listed = rf"""(?:"(?:[^"]*\s)?{name}(?:\s[^"]*)?"|'(?:[^']*\s)?{name}(?:\s[^']*)?'|{name}(?=[\s>]))"""
    return rf"(?i:<span){_ATTRIBUTE}*?[\s/]+(?i:class)\s*=\s*{listed}{_ATTRIBUTE}*[\s/]*>"


# Local time of the loader: a fixed three hours behind UTC.
LOCAL_OFFSET = "INTERVAL 3 HOURS"
LOAD_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"


def _after_piece(state: Column, piece: Column) -> Column:
    """Follow one span tag and the text up to the next.

    ``depth`` counts the open spans, the outer one included; ``value`` is the
    depth of the value span, 0 before it and -1 once it or the outer span ended.
    """
    step = F.when(piece.rlike("^(?i)<span"), 1).when(piece.rlike("^(?i)</span"), -1).otherwise(0)
    depth = state["depth"] + step
    value = (
        F.when((state["value"] == 0) & (depth > 0) & piece.rlike("^" + _span_of_class("value")), depth)
        .when((state["value"] < 0) | (depth < F.greatest(state["value"], F.lit(1))), -1)
        .otherwise(state["value"])
    )
    text = F.when(value > 0, F.concat(state["text"], F.regexp_replace(piece, _TAG, ""))).otherwise(state["text"])
    return F.struct(depth.alias("depth"), value.alias("value"), text.alias("text"))


def raw_stamp(html: Column) -> Column:
    """Stamp text exactly as written in the page, or null when absent or empty."""
    inside = F.regexp_extract(html, f"(?s){_span_of_class('documentModified')}(.*)", 1)
    start = F.struct(F.lit(1).alias("depth"), F.lit(0).alias("value"), F.lit("").alias("text"))
    return F.aggregate(F.split(inside, _BEFORE_SPAN_TAG), start, _after_piece, lambda end: F.nullif(end["text"], F.lit("")))


def normalize_stamp(stamp: Column) -> Column:
    """The stored form of a stamp: every ``h`` becomes ``:``; nothing is trimmed."""
    return F.translate(stamp, "h", ":")


def page_stamp(html: Column) -> Column:
    return normalize_stamp(raw_stamp(html))


def local_load_time(utc: Column) -> Column:
    return utc - F.expr(LOCAL_OFFSET)


def format_load_time(ts: Column) -> Column:
    return F.date_format(ts, LOAD_TIME_FORMAT)
