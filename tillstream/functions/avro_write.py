"""Avro encoding in the schema registry wire format, using Spark built-ins to avoid an extra dependency."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _encode_long(value: str) -> str:
    """Return SQL that encodes `value` as a zigzag varint.

    Each byte holds seven bits, least significant group first. All but the last byte have the continuation bit set.
    """
    zigzag = f"(shiftleft(bigint({value}), 1) ^ shiftright(bigint({value}), 63))"
    remaining_bits = f"shiftrightunsigned({zigzag}, skipped)"
    byte = f"lpad(hex(({remaining_bits} & 127) | if(shiftrightunsigned({remaining_bits}, 7) = 0, 0, 128)), 2, '0')"
    varint = f"unhex(array_join(transform(sequence(0, length(bin({zigzag})) - 1, 7), skipped -> {byte}), ''))"
    return f"if({value} >= 0 AND {value} < 64, binary(char(2 * {value})), {varint})"


def _encode_decimal(value: str, scale: int) -> str:
    """Return SQL encoding the unscaled value as a minimal, length-prefixed, big-endian two's-complement integer."""
    unscaled = f"bigint({value} * {10**scale})"
    num_bytes = (
        f"int(length(bin(if({unscaled} < 0, ~{unscaled}, {unscaled}))) DIV 8 + 1)"
    )
    return f"binary(char(2 * {num_bytes})) || unhex(right(lpad(hex({unscaled}), 16, '0'), 2 * {num_bytes}))"


def _get_field_encoding(field: StructField) -> tuple[str | dict, str]:
    """Return the field's Avro type and the SQL expression that encodes its non-null values."""
    match field.dataType:
        case StringType():
            return (
                "string",
                f"{_encode_long(f'octet_length({field.name})')} || binary({field.name})",
            )
        case LongType() | IntegerType():
            return "long", _encode_long(field.name)
        case TimestampType():
            return {"type": "long", "logicalType": "timestamp-millis"}, _encode_long(
                f"unix_millis({field.name})"
            )
        case DecimalType(precision=precision, scale=scale) if precision <= 18:
            avro_type = {
                "type": "bytes",
                "logicalType": "decimal",
                "precision": precision,
                "scale": scale,
            }
            return avro_type, _encode_decimal(
                f"try_cast({field.name} AS DECIMAL({precision},{scale}))", scale
            )
    raise TypeError(
        f"cannot write column {field.name} of type {field.dataType.simpleString()} as Avro"
    )


def build_avro_schema(schema: StructType, name: str) -> dict:
    """Build the Avro schema of the `to_framed_avro` output, for registration in the schema registry."""
    fields = [
        {
            "name": field.name,
            "type": ["null", _get_field_encoding(field)[0]],
            "default": None,
        }
        for field in schema
    ]
    return {"type": "record", "name": name, "fields": fields}


def to_framed_avro(schema: StructType, schema_id: int) -> Column:
    """Encode the columns in `schema` as Avro, prefixed with magic byte 0 and the four-byte `schema_id`.

    Each field is a union of null and its type. Timestamps are written as epoch milliseconds, and decimals that
    overflow their field's precision are written as null.
    """
    unions = (
        f"coalesce(X'02' || {_get_field_encoding(field)[1]}, X'00')" for field in schema
    )
    return F.expr(
        f"concat(X'00{schema_id.to_bytes(4, 'big').hex()}', {', '.join(unions)})"
    )
