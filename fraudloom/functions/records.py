"""Parsing helpers for CSV lines and JSON strings.

Fields are read as strings and then cast individually, so a malformed field becomes null instead
of failing the whole record or file.
"""

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudloom.functions.codes import parse_boolean
from fraudloom.functions.logic import ColumnOrName
from fraudloom.functions.times import parse_utc

_CSV_OPTIONS = {"escape": '"', "lineSep": "\n", "columnNameOfCorruptRecord": "_broken"}
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}

# Last key of the JSON envelope. It is random so that input data cannot spoof it.
_JSON_SENTINEL = uuid.uuid4().hex


def string_fields_ddl(names: Iterable[str]) -> str:
    """Build a DDL schema with one string field per name."""
    return ", ".join(f"`{name}` string" for name in names)


def parse_csv(line: ColumnOrName, names: Iterable[str]) -> Column:
    """Parse a CSV line into a struct of strings.

    Quotes are escaped by doubling them, and backslashes are literal.
    """
    return F.from_csv(line, string_fields_ddl([*names, "_broken"]), _CSV_OPTIONS)


def has_all_fields(parsed: Column) -> Column:
    """Return whether `parse_csv` found exactly the expected number of fields."""
    return parsed["_broken"].isNull()


def parse_json(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string as a single JSON value of `data_type`; extract it with `get_json_value`.

    Spark's parser stops after the first value and accepts an object as a single-element array.
    Wrapping the input in an envelope makes mismatched structures and trailing content fail instead.
    """
    envelope = F.concat(
        F.lit('{"members":{"body":'), text, F.lit(f',"{_JSON_SENTINEL}":null' + "}}")
    )
    return F.from_json(
        envelope, f"members map<string, {data_type}>, _broken string", _JSON_OPTIONS
    )


def get_json_value(parsed: Column) -> Column:
    """Extract the value from a `parse_json` result; return null if the input was invalid."""
    has_expected_keys = F.map_keys(parsed["members"]) == F.lit(["body", _JSON_SENTINEL])
    return F.when(
        has_expected_keys & parsed["_broken"].isNull(), parsed["members"]["body"]
    )


def cast_text_field(text: Column, data_type: str) -> Column:
    """Cast a string field to a Spark type; return null if it cannot be parsed."""
    if data_type == "string":
        return text
    if data_type == "boolean":
        return parse_boolean(text)
    if data_type == "timestamp":
        return parse_utc(text)
    return text.try_cast(data_type)


def _is_string_or_array(data_type: str) -> bool:
    return data_type == "string" or data_type.startswith("array")


def json_fields_ddl(field_types: Mapping[str, str]) -> str:
    """Build the intermediate DDL schema that `cast_json_field` needs for the given field types."""
    fields = {
        name: "variant" if _is_string_or_array(data_type) else "string"
        for name, data_type in field_types.items()
    }
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


def cast_json_field(field: Column, data_type: str) -> Column:
    """Cast a JSON field to a Spark type.

    Casting an object or array to a string, or a string to an array, returns null.
    """
    if not _is_string_or_array(data_type):
        return cast_text_field(field, data_type)
    if data_type != "string":
        return field.try_cast(data_type)
    text = field.cast("string")
    looks_nested = text.startswith("{") | text.startswith("[")
    return F.when(~looks_nested | (F.schema_of_variant(field) == "STRING"), text)
