"""JSON expressions over message and response text.

Text is parsed once into a VARIANT, as the first element of an array that
ends in a marker: Spark's parser stops after one value, so only the marker
shows that nothing else follows the record. Fields are then read with
``try_variant_get``, which gives null for anything that does not fit, so a
type mismatch never discards a whole record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "end"
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def with_parsed_json(df: DataFrame, text: Column) -> DataFrame:
    """Add ``_parsed``: VARIANT of ``[text, END]``, or null when that is not JSON.

    A key may be repeated in an object; its last value counts. That is a
    setting of the session, which this turns on."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    whole = F.concat(F.lit("["), text, F.lit(f',"{END}"]'))
    return df.withColumn("_parsed", F.try_parse_json(whole))


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when the text is one JSON object (not an array, scalar or junk)."""
    ended = ((F.try_variant_get(parsed, "$[1]", "string") == END)
             & F.try_variant_get(parsed, "$[2]", "string").isNull())
    return F.coalesce(ended & text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$"), F.lit(False))


def json_field(parsed: Column, name: str, type_name: str) -> Column:
    """Top-level field ``name`` of the parsed text as ``type_name``; null when
    absent or unfit."""
    return variant_field(parsed, f"$[0].{name}", type_name)


def variant_field(value: Column, path: str, type_name: str) -> Column:
    """The value at ``path`` as ``type_name``; null when absent or unfit. Only
    numbers, and text that is a plain number, count as numbers."""
    found = F.try_variant_get(value, path, type_name)
    if type_name not in ("double", "bigint"):
        return found
    return F.when(F.try_variant_get(value, path, "string").rlike(NUMBER), found)


def with_fields_once(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Add ``fields`` to ``df`` so that each is computed once per row.

    The fields are produced by a one-row generator (``inline`` of a
    one-element array of structs). Filters on them then stay above the
    generator instead of being pushed below it with the field expressions
    copied in, which would repeat an expensive parse for every predicate.
    """
    struct = F.struct(*[expr.alias(name) for name, expr in fields.items()])
    return df.select(*df.columns, F.inline(F.array(struct)))
