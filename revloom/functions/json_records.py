"""Strict parsing of JSON arrays of objects with Spark's built-in parser.

Every value is read as a string to avoid type mismatches. Tokens are *tagged* before parsing to
preserve their JSON type and original representation: the string ``"a"`` becomes ``"|a"``, keys
included, and the number ``1.50`` becomes ``"1.50|"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

GENERIC_RECORD_TYPE = MapType(StringType(), StringType())

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_TOKEN_PATTERN = rf'"({_STRING_BODY_PATTERN})"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)'
_TAGGED_TOKEN_PATTERN = rf'(")\|({_STRING_BODY_PATTERN}")|"([^"|]++)\|"'


def parse_upload(body: Column, record_type: DataType) -> Column:
    """Parse a file's contents. Alias the result before passing it to :func:`extract_records`.

    Spark's parser accepts a single object as an array and ignores content after the first value.
    To detect both, the body is wrapped in an envelope that ends with its checksum. The body is
    exactly one complete value if the parser reaches the checksum and the envelope has no extra keys.
    """

    def wrap_in_envelope(text: Column) -> Column:
        checksum = F.xxhash64(body).cast("string")
        return F.concat(
            F.lit('{"records":'), text, F.lit(',"seal":'), checksum, F.lit("}")
        )

    envelope_schema = (
        StructType()
        .add("records", ArrayType(record_type))
        .add("seal", LongType())
        .add("unreadable", StringType())
    )
    keys_match = F.json_object_keys(wrap_in_envelope(body)) == F.lit(
        ["records", "seal"]
    )
    tagged = F.regexp_replace(body, _TOKEN_PATTERN, '"$2|$1"')
    return F.when(
        keys_match,
        F.from_json(wrap_in_envelope(tagged), envelope_schema, _STRICT_JSON_OPTIONS),
    )


def extract_records(parsed: Column, body: Column) -> Column:
    """Return a parsed file's records, or null if it is not one complete array of objects."""
    records = parsed["records"]
    is_valid = (parsed["seal"] == F.xxhash64(body)) & parsed["unreadable"].isNull()
    return F.when(
        is_valid & F.forall(records, lambda record: record.isNotNull()), records
    )


def tag_key(name: str) -> str:
    """Return the tagged key for the field ``name`` in a parsed record."""
    return f"|{name}"


def build_permissive_schema(schema: StructType) -> StructType:
    """Build an all-string version of ``schema`` with tagged names that accepts any JSON value."""
    return StructType(
        [StructField(tag_key(name), StringType()) for name in schema.names]
    )


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` as a yyyy-MM-dd date, returning null for any other input."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def _extract_string(value: Column) -> Column:
    return F.when(value.startswith("|"), F.substr(value, F.lit(2)))


def _extract_number(value: Column) -> Column:
    return F.when(
        ~value.startswith("|") & value.endswith("|"), F.substring_index(value, "|", 1)
    )


def text_of(value: Column) -> Column:
    """Untag a string or key; return other values as JSON with their original number formatting."""
    untagged_json = F.regexp_replace(value, _TAGGED_TOKEN_PATTERN, "$1$2$3")
    return F.coalesce(_extract_string(value), _extract_number(value), untagged_json)


def cast_parsed_value(value: Column, target_type: DataType) -> Column:
    """Cast a parsed value to ``target_type``. Type mismatches become null and are never coerced."""
    if isinstance(target_type, StringType):
        return text_of(value)
    if isinstance(target_type, DateType):
        return parse_iso_date(_extract_string(value))
    if isinstance(target_type, BooleanType):
        return F.when(value.isin("true", "false"), value == "true")
    if isinstance(target_type, NumericType):
        return _extract_number(value).try_cast(target_type)
    collection = F.from_json(value, target_type)
    if isinstance(target_type, ArrayType):
        return F.transform(collection, text_of)
    return F.map_from_entries(F.transform(extract_fields(collection), _untag_entry))


def _untag_entry(entry: Column) -> Column:
    return F.struct(text_of(entry["key"]), text_of(entry["value"]))


def extract_fields(record: Column) -> Column:
    """Return the entries of a ``GENERIC_RECORD_TYPE`` map, keeping the last value for each key."""
    keys = F.map_keys(record)
    entries = F.map_entries(record)
    deduplicated = F.filter(
        entries,
        lambda entry, i: ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), entry["key"]
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduplicated
    )


def infer_value_type(value: Column) -> Column:
    """Infer the narrowest column type from a parsed value's syntax; null input returns null."""
    text_type = F.when(
        parse_iso_date(_extract_string(value)).isNull(), "string"
    ).otherwise("date")
    return (
        F.when(value.startswith("|"), text_type)
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "struct")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike("[.eE]"), "double")
        .when(value.isNotNull(), "bigint")
    )
