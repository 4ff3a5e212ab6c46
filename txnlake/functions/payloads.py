"""Serialization, parsing and value type inspection for the JSON payloads of broker messages."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    concat,
    from_json,
    get,
    greatest,
    lit,
    map_entries,
    regexp_replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import DataType

from txnlake.schemas import (
    BIGINT,
    DOUBLE,
    FIELDS,
    INT,
    TEXT,
    TRANSACTION,
    fields_of_type,
    schema,
)

# Producers write missing numbers as unquoted NaN, which Spark accepts. Single quotes are rejected as invalid JSON.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+")'
_STRING_TAG = "s"
_UNQUOTED_TAG = "b"
_NEXT_UNQUOTED_VALUE_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[\s{}\[\],:])*+)([^\s"{}\[\],:]++)'
)
_TAGGED_VALUE_PATTERN = (
    rf'"{_UNQUOTED_TAG}([^"]*+)"|("){_STRING_TAG}{_JSON_STRING_PATTERN[1:]}'
)

# Patterns for JSON literals that are guaranteed to parse as each type.
_SAFE_VALUE_PATTERNS = {
    TEXT: r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"',
    DOUBLE: r"-?(?:0|[1-9]\d{0,19})(?:\.\d{1,20})?|NaN",
    BIGINT: r"-?(?:0|[1-8]\d{0,18}|9\d{0,17})",
    INT: r"-?(?:0|[1-9]\d{0,8})",
}


def encode_payload(*extra_columns: Column) -> Column:
    """Serialize ``extra_columns`` and the 22 transaction fields as one JSON object, omitting nulls.

    Spark quotes NaN and infinite values, so the quotes are removed to keep consumers from reading them as strings.
    """
    payload = to_json(struct(*extra_columns, *FIELDS))
    double_fields = fields_of_type(DOUBLE)
    unquoted = regexp_replace(
        payload, rf'("(?:{"|".join(double_fields)})":)"(NaN|-?Infinity)"', "$1$2"
    )
    return when(
        greatest(*map(F.abs, double_fields)) >= float("inf"), unquoted
    ).otherwise(payload)


def decode_body(body: Column) -> Column:
    """Decode a binary message body, returning null if it is not valid UTF-8."""
    return try_validate_utf8(body.cast("string"))


def is_fast_path_payload(payload: Column) -> Column:
    """Check whether a payload is a flat object whose values are guaranteed to match the schema.

    Nearly all payloads qualify, and a single regex match is much faster than inspecting each entry.
    A false result does not mean the payload is invalid.
    """
    known_field_patterns = (
        rf'"(?:{"|".join(fields_of_type(data_type))})": ?(?:{pattern}|null)'
        for data_type, pattern in _SAFE_VALUE_PATTERNS.items()
    )
    extra_field_pattern = rf'"(?!(?:{"|".join(FIELDS)})")[\w :]*+": ?(?:{_SAFE_VALUE_PATTERNS[TEXT]}|{_SAFE_VALUE_PATTERNS[DOUBLE]}|null)'
    return payload.rlike(
        rf'\A\{{(?:(?:{"|".join([*known_field_patterns, extra_field_pattern])})(?:, ?(?=")|(?=\}})))++\}}\z'
    )


def with_payload_fields(df: DataFrame, payload_column: str) -> DataFrame:
    """Parse the JSON in ``payload_column`` and add the 22 transaction fields as columns.

    A type mismatch nulls only the affected field, while a malformed payload nulls them all. Fast-path payloads are
    parsed once against the schema. The rest fall back to per-field parsing.
    """
    payload = col(payload_column)
    is_fast_path = col("_is_plain")
    parsed_df = df.withColumn("_is_plain", is_fast_path_payload(payload)).withColumns(
        {
            "_typed": when(
                is_fast_path, from_json(payload, TRANSACTION, _STRICT_JSON_OPTIONS)
            ),
            "_spelled": when(~is_fast_path, extract_raw_values(payload, FIELDS)),
        }
    )
    field_exprs = (
        f"coalesce(_typed.{name}, {cast_value_sql(f'_spelled.{name}', FIELDS[name])}) AS {name}"
        for name in FIELDS
    )
    return parsed_df.selectExpr("* EXCEPT (_is_plain, _typed, _spelled)", *field_exprs)


def extract_raw_values(payload: Column, keys: Collection[str]) -> Column:
    """Extract the last raw value for each of the top-level ``keys``, for use with :func:`cast_value_sql`.

    Returns null unless the payload is a single JSON object. Unquoted literals are tagged and quoted before parsing
    to preserve their original text.
    """
    quoted = regexp_replace(
        _tag_strings(payload), _NEXT_UNQUOTED_VALUE_PATTERN, f'$1"{_UNQUOTED_TAG}$2"'
    )
    values = from_json(
        quoted,
        schema(**{_STRING_TAG + key: TEXT for key in keys}),
        _STRICT_JSON_OPTIONS,
    )
    return when(
        _parse_entries(payload).isNotNull(),
        values.cast(schema(**dict.fromkeys(keys, TEXT))),
    )


def cast_value_sql(raw_value: str, data_type: DataType) -> str:
    """Build SQL that casts a value from :func:`extract_raw_values` to ``data_type``.

    Any value can be cast to a string. Numbers must be unquoted and fit the target type.
    """
    untagged_sql = f"substr({raw_value}, 2)"
    if data_type == TEXT:
        nested_sql = (
            f"regexp_replace({raw_value}, r'{_TAGGED_VALUE_PATTERN}', '$1$2$3')"
        )
        return f"IF({raw_value} = '{_UNQUOTED_TAG}null', NULL, IF(left({raw_value}, 1) IN ('{{', '['), {nested_sql}, {untagged_sql}))"
    number_sql = f"IF(startswith({raw_value}, '{_UNQUOTED_TAG}'), try_cast({untagged_sql} AS {data_type.simpleString()}), NULL)"
    if data_type == DOUBLE:
        return f"IF(abs({number_sql}) = double('Infinity') AND {raw_value} RLIKE '[0-9]', NULL, {number_sql})"
    return number_sql


def string_value_sql(raw_value: str) -> str:
    """Build SQL that returns the text of an :func:`extract_raw_values` value, or null if it is not a string."""
    return f"IF(startswith({raw_value}, '{_STRING_TAG}'), substr({raw_value}, 2), NULL)"


def object_value_sql(raw_value: str) -> str:
    """Build SQL that returns the JSON text of an :func:`extract_raw_values` value, or null if it is not an object."""
    return f"IF(startswith({raw_value}, '{{'), {cast_value_sql(raw_value, TEXT)}, NULL)"


def payload_entries(payload: Column) -> Column:
    """Return a payload's top-level entries for the ``entry_`` functions, or null if it is not a JSON object.

    Only the last entry is kept for duplicate keys.
    """
    return evaluate_once(_parse_entries(payload), _keep_last_per_key)


def entry_name(entry: Column) -> Column:
    """Return an entry's unescaped key."""
    return _strip_string_tag(entry["key"])


def entry_text(entry: Column) -> Column:
    """Return an entry's string or numeric value as text."""
    return _strip_string_tag(entry["value"])


def entry_type(entry: Column) -> Column:
    """Return the JSON type of an entry's value. A number is an ``integer`` if it has no decimal point or exponent."""
    value = entry["value"]
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("decimal")
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once regardless of how often it is referenced."""
    return transform(array(value), func)[0]


def _tag_strings(payload: Column) -> Column:
    return regexp_replace(payload, _JSON_STRING_PATTERN, f'"{_STRING_TAG}$1')


def _parse_entries(payload: Column) -> Column:
    """Parse a payload into map entries, returning null unless it is a complete JSON object.

    This is the single source of truth for that check. Spark ignores anything after the first JSON value, so a
    sentinel element is appended and must also be parsed. Strings are tagged to record that they were quoted and to
    prevent a payload from spoofing the sentinel.
    """
    with_sentinel = concat(lit("["), _tag_strings(payload), lit(',{"end":1}]'))

    def get_entries_if_complete(parsed: Column) -> Column:
        return when(get(parsed, 1)["end"].isNotNull(), map_entries(get(parsed, 0)))

    return evaluate_once(
        from_json(with_sentinel, "array<map<string,string>>", _STRICT_JSON_OPTIONS),
        get_entries_if_complete,
    )


def _keep_last_per_key(entries: Column) -> Column:
    keys = entries["key"]
    return when(size(array_distinct(keys)) == size(entries), entries).otherwise(
        F.filter(
            entries,
            lambda entry, index: ~array_contains(
                F.slice(keys, index + 2, size(entries)), entry["key"]
            ),
        )
    )


def _strip_string_tag(text: Column) -> Column:
    return when(
        text.startswith(_STRING_TAG), substr(text, lit(len(_STRING_TAG) + 1))
    ).otherwise(text)
