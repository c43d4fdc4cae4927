"""Strict parsing and compact serialization of JSON Lines documents.

``from_json`` coerces values to fit the schema, such as numbers to strings or strings to decimals.
Lines are parsed as ``VARIANT`` instead, which preserves each value's original JSON type.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    forall,
    from_json,
    get,
    isnull,
    lit,
    octet_length,
    raise_error,
    schema_of_variant,
    struct,
    to_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from taxiway.functions.columns import all_of

# Type name that ``schema_of_variant`` returns for a JSON null.
_NULL_TYPE = "VOID"

# Lines up to this size fit the 128 MiB ``VARIANT`` limit, even if they contain only numbers.
_SAFE_LINE_BYTES = 1 << 25

# Accept only standard JSON, and lift the parser's default limits on value length.
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}


def parse_with_checksum(line: Column) -> Column:
    """Parse ``[line, checksum]`` as a JSON array for use with ``extract_verified_value``.

    The parser stops after the first complete value and ignores trailing content. The checksum
    is the second element only if the line contains exactly one value.
    """
    checksum = xxhash64(line).cast("string")
    json_array = concat(lit("["), line, lit(","), checksum, lit("]"))
    return from_json(json_array, "array<variant>", _PARSER_OPTIONS)


def extract_verified_value(parsed: Column, line: Column) -> Column:
    """Return the line's JSON value, or null if it is blank, truncated or has trailing content.

    Fail the job instead if the cause could be Spark's size limit rather than malformed input.
    """
    checksum_matches = get(parsed, 1).try_cast("bigint") == xxhash64(line)
    size_error = raise_error(
        "a JSON line is damaged or exceeds Spark's limit of 128 MiB per value"
    )
    return when(checksum_matches, get(parsed, 0)).when(
        octet_length(line) > _SAFE_LINE_BYTES, size_error
    )


def cast_document(
    value: Column, schema: StructType, *, decimals_as_text: bool
) -> Column:
    """Cast a variant to a struct, returning null unless it is an object matching ``schema``.

    Schema fields may be missing or null at any depth, and extra keys are ignored. Decimals must
    fit their type unless ``decimals_as_text`` is set, which accepts any number as a string.
    """
    target_schema = (
        _replace_decimals_with_strings(schema) if decimals_as_text else schema
    )
    return when(
        _matches_type(value, schema, decimals_as_text), value.try_cast(target_schema)
    )


def _replace_decimals_with_strings(data_type: DataType) -> DataType:
    match data_type:
        case StructType():
            field_types = {
                field.name: _replace_decimals_with_strings(field.dataType)
                for field in data_type
            }
            return StructType([StructField(*field) for field in field_types.items()])
        case ArrayType(elementType=element_type):
            return ArrayType(_replace_decimals_with_strings(element_type))
    return StringType() if isinstance(data_type, DecimalType) else data_type


def _matches_type(value: Column, data_type: DataType, allow_any_number: bool) -> Column:
    def get_field(name: str) -> Column:
        return try_variant_get(value, f"$.{name}", "variant")

    # Schema inference is expensive for objects and arrays, so detect those by casting instead.
    actual_type = coalesce(schema_of_variant(value), lit(_NULL_TYPE))
    match data_type:
        case StructType():
            fields_match = all_of(
                _matches_type(get_field(field.name), field.dataType, allow_any_number)
                for field in data_type
            )
            is_object = value.try_cast(StructType()).isNotNull()
            return when(is_object, fields_match).otherwise(actual_type == _NULL_TYPE)
        case ArrayType(elementType=element_type):
            elements = value.try_cast("array<variant>")
            elements_match = forall(
                elements,
                lambda item: _matches_type(item, element_type, allow_any_number),
            )
            return coalesce(elements_match, actual_type == _NULL_TYPE)
        case IntegralType():
            in_range = value.try_cast(data_type).isNotNull()
            return when(actual_type == "BIGINT", in_range).otherwise(
                actual_type == _NULL_TYPE
            )
        case DecimalType():
            in_range = (
                lit(True) if allow_any_number else value.try_cast(data_type).isNotNull()
            )
            is_number = actual_type.rlike("^(BIGINT|DOUBLE|DECIMAL)")
            return when(is_number, in_range).otherwise(actual_type == _NULL_TYPE)
        case StringType():
            return actual_type.isin(_NULL_TYPE, "STRING")
        case BooleanType():
            return actual_type.isin(_NULL_TYPE, "BOOLEAN")
    raise TypeError(f"JSON values of type {data_type.simpleString()} are not supported")


def to_json_document(
    columns: Sequence[str], omit_if_null: Sequence[str] = ()
) -> Column:
    """Serialize columns as a compact JSON object, keeping nulls except for ``omit_if_null``."""
    if not omit_if_null:
        return to_json(struct(*columns), {"ignoreNullFields": "false"})
    optional_col, *rest = omit_if_null
    remaining_cols = [name for name in columns if name != optional_col]
    return when(isnull(optional_col), to_json_document(remaining_cols, rest)).otherwise(
        to_json_document(columns, rest)
    )
