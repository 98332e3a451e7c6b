"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay in the JVM and inside whole-stage code generation."""

from lakemart.functions.json import (
    is_json_object,
    json_field,
    variant_field,
    with_fields_once,
    with_parsed_json,
)
from lakemart.functions.times import (
    folder_stamp,
    parse_iso_timestamp,
    utc_date,
)

__all__ = [
    "folder_stamp",
    "is_json_object",
    "json_field",
    "parse_iso_timestamp",
    "utc_date",
    "variant_field",
    "with_fields_once",
    "with_parsed_json",
]
