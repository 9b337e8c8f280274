"""Scalar reference Avro codec, written from the specification and used to verify the vectorised implementation."""

import io
from decimal import Decimal


def _read_long(stream: io.BytesIO) -> int:
    zigzag = 0
    for shift in range(0, 70, 7):
        byte = _read_exact(stream, 1)[0]
        zigzag |= (byte & 127) << shift
        if byte < 128 and zigzag < 2**64:
            return (zigzag >> 1) ^ -(zigzag & 1)
    raise ValueError("number too long")


def _read_exact(stream: io.BytesIO, size: int) -> bytes:
    if not 0 <= size <= len(stream.getvalue()) - stream.tell():
        raise ValueError("cut off")
    return stream.read(size)


def _read_value(stream: io.BytesIO, schema, named_types: dict):
    if isinstance(schema, list):
        named_types.update(
            {
                branch["name"]: branch
                for branch in schema
                if isinstance(branch, dict) and "name" in branch
            }
        )
        branch_index = _read_long(stream)
        if not 0 <= branch_index < len(schema):
            raise ValueError("no such branch")
        return _read_value(stream, schema[branch_index], named_types)
    if isinstance(schema, str):
        schema = named_types.get(schema, {"type": schema})
    match schema["type"]:
        case "record":
            return {
                field["name"]: _read_value(stream, field["type"], named_types)
                for field in schema["fields"]
            }
        case "long":
            return _read_long(stream)
        case "string":
            return _read_exact(stream, _read_long(stream)).decode()
        case "bytes":
            unscaled = int.from_bytes(
                _read_exact(stream, _read_long(stream)), signed=True
            )
            if abs(unscaled) >= 10**15:
                raise ValueError("amount too large")
            return Decimal(unscaled).scaleb(-2)
    return None


def read(body: bytes, schema: dict) -> dict:
    """Decode the record in `body`. Raise ValueError unless it contains exactly one valid record."""
    stream = io.BytesIO(body)
    record = _read_value(stream, schema, {})
    if stream.read():
        raise ValueError("bytes left over")
    return record


def write(value: int | str | bytes | Decimal) -> bytes:
    if isinstance(value, Decimal):
        unscaled = int(value * 100)
        return write(
            unscaled.to_bytes(
                (~unscaled if unscaled < 0 else unscaled).bit_length() // 8 + 1,
                signed=True,
            )
        )
    if isinstance(value, str | bytes):
        data = value.encode() if isinstance(value, str) else value
        return write(len(data)) + data
    zigzag, data = (value << 1) ^ (value >> 63), b""
    while zigzag > 127:
        zigzag, data = zigzag >> 7, data + bytes([zigzag & 127 | 128])
    return data + bytes([zigzag])


def write_optional(*values) -> bytes:
    """Encode each value as a union of null and its type."""
    return b"".join(
        write(0) if value is None else write(1) + write(value) for value in values
    )


def frame_message(schema_id: int, body: bytes) -> bytes:
    return b"\0" + schema_id.to_bytes(4) + body
