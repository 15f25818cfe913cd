"""Column expressions for strict JSON parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_json_object(json_str: Column, fields_ddl: str) -> Column:
    """Parse a JSON string into a struct. Return null unless it is exactly one object matching the `fields_ddl` schema.

    Spark's parser reads an array as its first object and ignores trailing content after a complete value.
    The input is therefore wrapped in a single-element array and accepted only if the sentinel field after it
    is parsed. It must also be valid as a field value, which rejects input that closes the wrapper array itself.
    """
    is_single_value = F.json_object_keys(
        F.concat(F.lit('{"value":'), json_str, F.lit("}"))
    ).isNotNull()
    wrapped_json = F.concat(
        F.lit('{"objects":['), json_str, F.lit('],"complete":true}')
    )
    parsed = F.from_json(
        wrapped_json,
        f"objects array<struct<{fields_ddl}>>, complete boolean, fault string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_object(wrapper: Column) -> Column:
        return F.when(
            wrapper.complete & wrapper.fault.isNull() & (F.size(wrapper.objects) == 1),
            F.get(wrapper.objects, 0),
        )

    # Using `transform` on a single-element array parses the JSON once, although the result is referenced four times.
    return F.when(
        is_single_value, F.transform(F.array(parsed), extract_single_object)[0]
    )


def has_elements(json_array: Column) -> Column:
    """Return whether a well-formed JSON string is a non-empty array."""
    return json_array.rlike(r"\A\[\s*[^\s\]]")


def extract_first_number(json_array: Column) -> Column:
    """Return the first element of a well-formed JSON array verbatim if it is a number, otherwise an empty string."""
    return F.regexp_extract(json_array, r"\A\[\s*(-?\d[\d.eE+-]*)", 1)


def prevent_inlining(column: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every filter that references its result."""
    return F.explode(F.array(column))
