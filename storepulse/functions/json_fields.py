"""Column expressions that extract a top-level field of any type from a raw JSON record.

They operate on the output of ``operators.raw_lines.parse_lines``: the record is the first element
of the variant column ``parsed``, and ``json_text`` is its source text. Coercion depends on the
JSON type: as an integer, ``4.7`` is 4 but ``"4.7"`` is null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.numbers import (
    parse_double,
    finite_or_null,
    parse_integer,
    truncate_to_long,
    strip_number_formatting,
)
from storepulse.functions.times import standardize_time_text

# Maps Spark variant types to JSON type names. Every other type is a number.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}

# Falsy JSON values, excluding strings and null.
_FALSY_VALUES = ("0", "0.0", "-0.0", "false", "[]", "{}")


def _get_field(key: str, target_type: str) -> Column:
    return F.try_variant_get("parsed", f"$[0]['{key}']", target_type)


def _variant_type(key: str) -> Column:
    return F.schema_of_variant(_get_field(key, "variant"))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    type_map = F.create_map(
        *(F.lit(name) for entry in _JSON_TYPES.items() for name in entry)
    )
    return F.coalesce(
        type_map[F.substring_index(F.schema_of_variant(value), "<", 1)], F.lit("number")
    )


def all_fields() -> Column:
    """Return the record as a map from top-level key to variant."""
    return F.try_variant_get("parsed", "$[0]", "map<string,variant>")


def is_missing(key: str) -> Column:
    """Return whether the key is absent or its value is JSON null."""
    return F.coalesce(_variant_type(key) == "VOID", F.lit(True))


def string_field(key: str) -> Column:
    """Return the field if it is a JSON string, otherwise null."""
    return F.when(_variant_type(key) == "STRING", _get_field(key, "string"))


def text_field(key: str) -> Column:
    """Return a string field unchanged and any other value as its JSON text."""
    # Variants sort keys and render 5.0 as 5, so read such values from the raw line instead.
    # get_json_object returns a key's first value, which is only correct if the key is not duplicated.
    is_normalized = ~_variant_type(key).isin("STRING", "VOID", "DOUBLE")
    is_unique_key = F.size(F.split("json_text", f'"{key}"')) == 2
    raw_value = F.when(
        is_normalized & is_unique_key, F.get_json_object("json_text", f"$['{key}']")
    )
    return F.coalesce(raw_value, _get_field(key, "string"))


def integer_field(key: str) -> Column:
    """Coerce the field to bigint: booleans are 1 or 0, numbers are truncated toward zero and ``"1,000+"`` is 1000."""
    field_type = _variant_type(key)
    return (
        F.when(
            field_type == "STRING",
            parse_integer(strip_number_formatting(_get_field(key, "string"))),
        )
        .when(field_type == "DOUBLE", truncate_to_long(_get_field(key, "double")))
        .otherwise(_get_field(key, "bigint"))
    )


def float_field(key: str) -> Column:
    """Coerce the field to a finite double: booleans are 1 or 0, ``"1,299.50"`` is 1299.5 and ``"$1.99"`` is null."""
    parsed_value = parse_double(strip_number_formatting(_get_field(key, "string")))
    return F.when(_variant_type(key) == "STRING", parsed_value).otherwise(
        finite_or_null(_get_field(key, "double"))
    )


def time_field(key: str) -> Column:
    """Return the field as a normalized timestamp string. Unparseable values pass through; falsy values become null."""
    text = _get_field(key, "string")
    normalized = standardize_time_text(text)
    return F.when(_variant_type(key) == "STRING", F.when(text != "", normalized)).when(
        ~text.isin(*_FALSY_VALUES), text
    )
