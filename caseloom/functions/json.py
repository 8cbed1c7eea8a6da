"""Parsing of the embedded JSON columns.

Each column is parsed once with ``from_json`` against a declared schema whose
leaves are all strings, so ``true`` and ``"true"`` compare equal and numeric
ids come through as their decimal text.  Text that is not a document of the
expected kind (an array for list columns, an object for questionnaires) is
treated as missing; Spark would otherwise wrap a lone object into a
one-element array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseloom.functions.columns import col, evaluated_once


def only_document(c: Column, kind: str = "") -> Column:
    """The text of the one complete JSON document that ``c`` holds, else NULL.

    White space around it is dropped; text after it, a document cut short, or a JSON string
    that itself holds a document gives NULL.  So does a document that does not open with ``kind``.
    """
    opening = F.left(F.ltrim(c, F.lit(" \t\r\n")), F.lit(1))

    def only(documents: Column) -> Column:
        found = F.get(documents, 0)
        return F.when((F.size(documents) == 1) & F.startswith(found, opening) & F.startswith(found, F.lit(kind)), found)

    return evaluated_once(F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>"), only)


def parse_array(c: str | Column, schema: T.ArrayType) -> Column:
    """Parse a JSON array column; NULL, non-array or unparseable text gives NULL."""
    return F.from_json(only_document(col(c), "["), schema)


def parse_object(c: str | Column, schema: T.DataType) -> Column:
    """Parse a JSON object column; NULL, non-object or unparseable text gives NULL."""
    return F.from_json(only_document(col(c), "{"), schema)


def elements(c: str | Column, schema: T.ArrayType) -> Column:
    """Parsed array elements, with a missing or bad document as an empty array."""
    return F.coalesce(parse_array(c, schema), F.array().cast(schema))


def is_true_text(c: Column) -> Column:
    """A JSON leaf read as text equals 'true'."""
    return c == F.lit("true")
