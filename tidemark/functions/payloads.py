"""JSON payload parsing that rejects invalid syntax but tolerates type mismatches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    expr,
    lit,
    nullif,
    schema_of_variant,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

_NESTED_TYPES = (ArrayType, MapType, StructType)
_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'misfit')"""


def parse_json_object(payload: Column | str, schema: str) -> Column:
    """Parse exactly one complete JSON object into the struct `schema`, or return null.

    Spark's parsers ignore anything after the first value, so the payload is wrapped in an envelope
    whose final field, `seal`, is only reached if there is no trailing content. That field holds a
    checksum of the payload, so the payload cannot forge it. `from_json` is fast, but discards an
    entire array if one element has the wrong type. Such payloads fall back to variant parsing,
    which nulls only the mismatched values, or to level-by-level parsing if they also contain
    duplicate keys.
    """
    dtype = DataType.fromDDL(schema)
    envelope_fields = f"parts:array<{schema}>,seal:string"
    envelope = (
        """concat('{"parts":[', payload, ',null],"seal":"', md5(payload), '"}')"""
    )
    fallback_sql = f"try_variant_get(try_parse_json(quick.misfit), '$', 'struct<{envelope_fields}>')"
    if len(dtype):
        raw_schema = "struct<parts:array<string>,seal:string,misfit:string>"
        parts_sql = (
            f"transform(flat.parts, part -> {_build_nested_parse_sql('part', dtype)})"
        )
        struct_sql = f"if(flat.misfit is null, struct({parts_sql} as parts, flat.seal as seal), null)"
        nested_sql = _sql_let(
            "flat",
            f"from_json(quick.misfit, '{raw_schema}', {_STRICT_JSON_OPTIONS})",
            struct_sql,
        )
        fallback_sql = f"coalesce({fallback_sql}, {nested_sql})"
    parse_sql = _sql_let(
        "quick",
        f"from_json({envelope}, 'struct<{envelope_fields},misfit:string>', {_STRICT_JSON_OPTIONS})",
        f"if(quick.misfit is null, struct(quick.parts as parts, quick.seal as seal), {fallback_sql})",
    )
    is_valid_sql = "parsed.seal = md5(payload) and size(parsed.parts) = 2"
    unwrap_sql = _sql_let(
        "parsed", parse_sql, f"if({is_valid_sql}, parsed.parts[0], null)"
    )
    return call_function("transform", array(payload), expr(f"payload -> {unwrap_sql}"))[
        0
    ]


def _sql_let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _build_nested_parse_sql(json_expr: str, dtype: DataType) -> str:
    """Build SQL that parses JSON level by level, reading nested values as strings and recursing."""

    def to_shallow_type(child_type: DataType) -> str:
        return (
            "string"
            if isinstance(child_type, _NESTED_TYPES)
            else child_type.simpleString()
        )

    if isinstance(dtype, ArrayType):
        array_sql = (
            f"from_json({json_expr}, 'array<{to_shallow_type(dtype.elementType)}>')"
        )
        return f"transform({array_sql}, part -> {_build_nested_parse_sql('part', dtype.elementType)})"
    if isinstance(dtype, MapType):
        map_sql = (
            f"from_json({json_expr}, 'map<string,{to_shallow_type(dtype.valueType)}>')"
        )
        return f"transform_values({map_sql}, (k, part) -> {_build_nested_parse_sql('part', dtype.valueType)})"
    if isinstance(dtype, StructType):
        schema = ",".join(
            f"`{field.name}` {to_shallow_type(field.dataType)}" for field in dtype
        )
        field_exprs = (
            f"'{f.name}', {_build_nested_parse_sql(f'level.`{f.name}`', f.dataType)}"
            for f in dtype
        )
        struct_sql = _sql_let(
            "level",
            f"from_json({json_expr}, '{schema}')",
            f"named_struct({', '.join(field_exprs)})",
        )
        return f"if(startswith({json_expr}, '{{'), {struct_sql}, null)"
    return json_expr


def is_json_object(payload: Column | str) -> Column:
    """Check whether `payload` is exactly one complete JSON object."""
    return parse_json_object(payload, "struct<>").isNotNull()


def variant_to_array(variant: Column, element_type: str) -> Column:
    """Convert a variant holding an array of objects, or a single object, to a typed array."""
    return coalesce(
        try_variant_get(variant, "$", f"array<{element_type}>"),
        array_compact(array(try_variant_get(variant, "$", element_type))),
    )


def variant_to_string(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))
