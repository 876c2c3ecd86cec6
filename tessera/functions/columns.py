"""Column expressions shared by the operators.

Every helper returns a :class:`pyspark.sql.Column` built from Spark's built-in
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z (end of text); Java's $ would also accept a trailing newline.
# 'yyyy-MM-dd HH:mm:ss', with 'T' or a space between date and time and an
# optional fraction of a second.
_LOOSE_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\z"
_STRICT_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# A decimal number with optional sign and optional fraction, padded by white space.
_DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_loose_time(text: Column | str) -> Column:
    """UTC timestamp from 'yyyy-MM-dd HH:mm:ss', also with 'T' or a fraction; else NULL."""
    text = _col(text)
    return F.when(text.rlike(_LOOSE_TIME), text.try_cast("timestamp"))


def parse_strict_time(text: Column | str) -> Column:
    """UTC timestamp from exactly 'yyyy-MM-dd HH:mm:ss'; any other form gives NULL."""
    text = _col(text)
    return F.when(text.rlike(_STRICT_TIME), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def parse_date(text: Column | str) -> Column:
    """Date from exactly 'yyyy-MM-dd'; else NULL."""
    text = _col(text)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def int_key(text: Column | str) -> Column:
    """Integer read from id text: trimmed, optional sign, fraction dropped.

    '12', ' 12 ', '+12' and '12.0' all give 12. Text that is no decimal number,
    or whose integer part does not fit an INT, gives NULL.
    """
    text = _col(text)
    whole = F.regexp_extract(text, r"^\s*([+-]?\d*)", 1)
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(text.rlike(_DECIMAL_TEXT), whole.try_cast("int"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in the (UTC) session zone."""
    return F.to_date(_col(ts))


def seconds_between(end: Column | str, start: Column | str) -> Column:
    """(end - start) in seconds, with fractions, as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator, NULL when the denominator is zero or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def band(value: Column | str, rules: Sequence[tuple[str, object, str]], otherwise: str) -> Column:
    """First matching label of ``(op, threshold, label)`` rules, else ``otherwise``.

    ``op`` is one of '<', '<=', '>', '>='. A NULL value matches no rule and so
    falls through to ``otherwise``.
    """
    value = _col(value)
    ops = {"<": value.__lt__, "<=": value.__le__, ">": value.__gt__, ">=": value.__ge__}
    expr = None
    for op, threshold, label in rules:
        cond = ops[op](F.lit(threshold))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)
