"""Column expressions shared by the jobs.

Every helper returns a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- text

def join_skip_nulls(*parts: str | Column, sep: str = "") -> Column:
    """Join text parts with ``sep``, a NULL part counting as empty text (never NULL)."""
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i and sep:
            pieces.append(F.lit(sep))
        pieces.append(F.coalesce(col(part), F.lit("")))
    return F.concat(*pieces)


def last_comma_first(last: str | Column, first: str | Column) -> Column:
    """'last, first' with NULL parts as empty text."""
    return F.concat(F.coalesce(col(last), F.lit("")), F.lit(", "), F.coalesce(col(first), F.lit("")))


def first_space_last(first: str | Column, last: str | Column) -> Column:
    """'first last' with NULL parts as empty text, so two NULLs give ' '."""
    return F.concat(F.coalesce(col(first), F.lit("")), F.lit(" "), F.coalesce(col(last), F.lit("")))


def first_space_last_strict(first: str | Column, last: str | Column) -> Column:
    """'first last', NULL when either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def digits_only(c: str | Column) -> Column:
    return F.regexp_replace(col(c), r"[^0-9]", "")


def digits_to_int(c: str | Column) -> Column:
    """Keep only the digits; no digit left (or too large) gives NULL."""
    return F.nullif(digits_only(c), F.lit("")).try_cast("int")


def squish_inner(c: str | Column) -> Column:
    """Every run of white space (Unicode-aware, so no-break spaces too) becomes one space."""
    return F.regexp_replace(col(c), r"(?U)\s+", " ")


def squish(c: str | Column) -> Column:
    """Collapse white space runs and trim the ends (Unicode-aware)."""
    return F.regexp_replace(squish_inner(c), r"^ | $", "")


def blank_to_null(c: str | Column) -> Column:
    return F.nullif(col(c), F.lit(""))


def evaluated_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with a costly value computed once per row however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


# ---------------------------------------------------------------- codes

def encode(c: str | Column, rules: Iterable[tuple], default=None) -> Column:
    """Label -> code, first match wins.

    ``rules`` holds ``(label, code)`` pairs for exact matches, or
    ``(pattern, code, True)`` triples where the pattern is a SQL LIKE.
    """
    expr = None
    for rule in rules:
        label, code = rule[0], rule[1]
        use_like = len(rule) > 2 and rule[2]
        test = col(c).like(label) if use_like else (col(c) == F.lit(label))
        expr = F.when(test, F.lit(code)) if expr is None else expr.when(test, F.lit(code))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def decode(c: str | Column, labels: Iterable[tuple]) -> Column:
    """Code -> label for ``(code, label)`` pairs; anything else gives NULL."""
    expr = None
    for code, label in labels:
        test = col(c) == F.lit(code)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def flag_10(predicate: Column) -> Column:
    """1 when true, else 0 (NULL counts as false)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def flag_1null(predicate: Column) -> Column:
    """1 when true, else NULL."""
    return F.when(predicate, F.lit(1))


def flag_10null(c: str | Column) -> Column:
    """Boolean as 1/0, NULL staying NULL."""
    return col(c).cast("int")


# ---------------------------------------------------------------- time

def timestamp_lit(value: _dt.datetime) -> Column:
    """An absolute UTC instant, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z").cast(T.TimestampType())


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    return F.convert_timezone(None, F.lit("UTC"), col(c)).cast("date")


def date_key(d: str | Column) -> Column:
    """Integer date key yyyymmdd."""
    return (F.year(col(d)) * 10000 + F.month(col(d)) * 100 + F.dayofmonth(col(d))).cast("int")


def epoch_millis_to_timestamp(c: str | Column) -> Column:
    """Epoch milliseconds to a timestamp; -1 (none) becomes NULL."""
    return F.timestamp_millis(F.nullif(col(c), F.lit(-1)))


def safe_date(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text as a date; anything that is not a valid date gives NULL."""
    return F.try_to_date(col(c), fmt)


def whole_years_between(later: str | Column, earlier: str | Column) -> Column:
    """Completed years from ``earlier`` to ``later`` (a 29 Feb birthday turns a year on 1 Mar)."""
    a, b = col(later), col(earlier)
    years = F.year(a) - F.year(b)
    before_anniversary = (F.month(a) < F.month(b)) | (
        (F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return (years - F.when(before_anniversary, 1).otherwise(0)).cast("int")


# ---------------------------------------------------------------- whole frames

def apply_to_columns(df: DataFrame, fn, *, prefix: str | None = None,
                     types: Sequence[type] | None = None) -> DataFrame:
    """Apply ``fn(column)`` to every column chosen by name prefix and/or data type.

    The selection reads ``df.schema``; the result is one projection, so the
    expressions stay inside a single generated stage.
    """
    chosen = {}
    for field in df.schema.fields:
        if prefix is not None and not field.name.startswith(prefix):
            continue
        if types is not None and not isinstance(field.dataType, tuple(types)):
            continue
        chosen[field.name] = fn(F.col(field.name))
    return df.withColumns(chosen) if chosen else df
