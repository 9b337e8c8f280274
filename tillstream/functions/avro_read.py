"""Strict, vectorized decoding of Avro message bodies in Arrow batches.

Spark's optional `from_avro` takes a single writer schema and accepts trailing bytes and invalid UTF-8, but such
messages must be dead-lettered here. Each field is read for the whole batch at once, with one cursor per message.
This module imports nothing from the package, so it can be pickled by value and sent to executors with the UDF.
"""

import sys
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIXED_WIDTHS = {"boolean": 1, "float": 4, "double": 8}
_MICROS_PER_TICK = {"timestamp-millis": 1000, "timestamp-micros": 1}


class _BatchCursor:
    """Tracks the read position of each message in a batch.

    Methods take ascending row indices and flag malformed rows in `bad`.
    """

    def __init__(self, bodies: pa.LargeBinaryArray):
        _, offsets, data = bodies.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            bodies.offset : bodies.offset + len(bodies) + 1
        ]
        self.data = np.frombuffer(data or b"", np.uint8)
        self.position = bounds[:-1].copy()
        self.end = bounds[1:]
        self.bad = np.zeros(len(bodies), bool)

    def advance(
        self, rows: np.ndarray, sizes: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance by `sizes` bytes and return the start and end offsets, which are equal for malformed rows."""
        starts = self.position[rows]
        self.bad[rows] |= (sizes < 0) | (sizes > self.end[rows] - starts)
        self.position[rows] = ends = starts + np.where(self.bad[rows], 0, sizes)
        return starts, ends

    def longs(self, rows: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(rows), np.uint64)
        active = np.arange(len(rows))
        for shift in range(0, 64, 7):
            starts, ends = self.advance(rows[active], 1)
            active = active[ends > starts]
            byte = self.data[starts[ends > starts]]
            zigzag[active] |= (byte & 127).astype(np.uint64) << np.uint64(shift)
            active = active[byte > (1 if shift == 63 else 127)]
            if not len(active):
                break
        self.bad[rows[active]] = True
        return (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).astype(np.int64)

    def timestamps(self, rows: np.ndarray, micros_per_tick: int) -> pa.Array:
        ticks = self.longs(rows)
        limit = (2**63 - 1) // micros_per_tick
        self.bad[rows] |= (ticks < -limit) | (ticks > limit)
        return pa.array(ticks * micros_per_tick)

    def strings(self, rows: np.ndarray) -> pa.Array:
        # Odd-indexed slices of the shared buffer are values; even-indexed slices are the gaps between them.
        bounds = np.concatenate(
            [[0], np.column_stack(self.advance(rows, self.longs(rows))).ravel()]
        )
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        raw = pa.Array.from_buffers(pa.large_binary(), 2 * len(rows), buffers).take(
            np.arange(1, 2 * len(rows), 2)
        )
        try:
            return raw.cast(pa.large_string())
        except pa.ArrowInvalid:
            values = raw.to_numpy(zero_copy_only=False)
            invalid_utf8 = np.array(
                [value.decode(errors="ignore").encode() != value for value in values]
            )
            self.bad[rows] |= invalid_utf8
            return pc.if_else(invalid_utf8, None, raw).cast(pa.large_string())

    def decimals(self, rows: np.ndarray, target: pa.Decimal128Type) -> pa.Array:
        starts, ends = self.advance(rows, self.longs(rows))
        unscaled = np.zeros(len(rows), np.int64)
        active = np.flatnonzero(ends > starts)
        unscaled[active] = np.where(self.data[starts[active]] > 127, -1, 0)
        while len(active):
            unscaled[active] = unscaled[active] * 256 + self.data[starts[active]]
            starts[active] += 1
            self.bad[rows[active]] |= np.abs(unscaled[active]) >= 10**target.precision
            active = active[(starts[active] < ends[active]) & ~self.bad[rows[active]]]
        words = np.column_stack([unscaled, unscaled >> 63]).ravel()
        return pa.Array.from_buffers(target, len(rows), [None, pa.py_buffer(words)])


def _scatter(
    chunks: list[tuple[np.ndarray, pa.Array]], size: int, target: pa.DataType
) -> pa.Array:
    """Scatter (positions, values) pairs into an array of length `size`, leaving unassigned positions null."""
    take_indices, offset = np.full(size, -1), 0
    for positions, values in chunks:
        take_indices[positions] = np.arange(offset, offset + len(values))
        offset += len(values)
    concatenated = pa.concat_arrays(
        [pa.nulls(0, target), *(values for _, values in chunks)]
    )
    return concatenated.take(pa.array(take_indices, mask=take_indices < 0))


class _AvroReader:
    """Decodes values from a writer schema into a target Arrow type. A target of None skips the field."""

    def __init__(self, cursors: _BatchCursor, defaults: Mapping[str, object]):
        self.cursors = cursors
        self.defaults = defaults
        self.named = {}

    def read(
        self, schema: str | list | dict, rows: np.ndarray, target: pa.DataType | None
    ) -> pa.Array | None:
        if isinstance(schema, list):
            return self._union(schema, rows, target)
        if isinstance(schema, str):
            schema = self.named.get(schema.rpartition(".")[2], {"type": schema})
        if "name" in schema:
            self.named[schema["name"].rpartition(".")[2]] = schema
        avro_type = schema["type"]
        if avro_type == "record":
            return self._record(schema, rows, target)
        if target is None:
            return self._skip(schema, rows)
        if avro_type == "null":
            return pa.nulls(len(rows), target)
        if avro_type in ("int", "long") and target == pa.int64():
            return pa.array(self.cursors.longs(rows))
        if avro_type == "long" and pa.types.is_timestamp(target):
            return self.cursors.timestamps(
                rows, _MICROS_PER_TICK[schema["logicalType"]]
            ).cast(target)
        if avro_type == "string" and target == pa.string():
            return self.cursors.strings(rows).cast(target)
        if (
            avro_type == "bytes"
            and pa.types.is_decimal(target)
            and schema.get("scale") == target.scale
        ):
            return self.cursors.decimals(rows, target)
        raise TypeError(f"cannot read Avro {avro_type} as {target}")

    def _choice(self, rows: np.ndarray, num_options: int) -> np.ndarray:
        indices = self.cursors.longs(rows)
        self.cursors.bad[rows] |= (indices < 0) | (indices >= num_options)
        return indices

    def _union(
        self, branches: list, rows: np.ndarray, target: pa.DataType | None
    ) -> pa.Array | None:
        tags = self._choice(rows, len(branches))
        chunks = [
            (tags == i, self.read(branch, rows[tags == i], target))
            for i, branch in enumerate(branches)
        ]
        return None if target is None else _scatter(chunks, len(rows), target)

    def _record(
        self, schema: dict, rows: np.ndarray, target: pa.StructType | None
    ) -> pa.Array | None:
        target_types = (
            {} if target is None else {field.name: field.type for field in target}
        )
        values = {
            f["name"]: self.read(f["type"], rows, target_types.get(f["name"]))
            for f in schema["fields"]
        }
        if target is None:
            return None
        for name in target_types.keys() - values.keys():
            values[name] = pa.repeat(
                pa.scalar(self.defaults.get(name), target_types[name]), len(rows)
            )
        return pa.StructArray.from_arrays(
            [values[name] for name in target_types], fields=list(target)
        )

    def _skip(self, schema: dict, rows: np.ndarray) -> None:
        avro_type = schema["type"]
        if avro_type in ("int", "long"):
            self.cursors.longs(rows)
        elif avro_type == "enum":
            self._choice(rows, len(schema["symbols"]))
        elif avro_type == "string":
            self.cursors.strings(rows)
        elif avro_type == "bytes":
            self.cursors.advance(rows, self.cursors.longs(rows))
        elif avro_type == "fixed" or avro_type in _FIXED_WIDTHS:
            self.cursors.advance(rows, _FIXED_WIDTHS.get(avro_type) or schema["size"])
        elif avro_type == "array":
            self._skip_blocks([schema["items"]], rows)
        elif avro_type == "map":
            self._skip_blocks(["string", schema["values"]], rows)
        elif avro_type != "null":
            raise TypeError(f"unknown Avro type {avro_type}")

    def _skip_blocks(self, item_schemas: list, rows: np.ndarray) -> None:
        """Skip array or map blocks through the empty terminator. A negative count is followed by a byte size."""
        cursors = self.cursors
        remaining = np.zeros(len(rows), np.int64)
        while True:
            at_block_start = rows[remaining == 0]
            counts = cursors.longs(at_block_start)
            cursors.longs(at_block_start[counts < 0])
            bytes_left = cursors.end[at_block_start] - cursors.position[at_block_start]
            cursors.bad[at_block_start] |= (counts > bytes_left) | (
                counts < -bytes_left
            )
            remaining[remaining == 0] = np.abs(counts)
            active = (remaining > 0) & ~cursors.bad[rows]
            rows = rows[active]
            remaining = remaining[active] - 1
            for schema in item_schemas:
                self.read(schema, rows, None)
            if not len(rows):
                return


def decode_bodies(
    bodies: pa.Array,
    writer_schema: dict,
    target: pa.StructType,
    defaults: Mapping[str, object],
) -> tuple[np.ndarray, pa.Array]:
    """Return the indices of the valid bodies and their records decoded as `target`.

    A body is valid if it contains exactly one `writer_schema` record.
    """
    cursors = _BatchCursor(bodies.cast(pa.large_binary()))
    records = _AvroReader(cursors, defaults).read(
        writer_schema, np.arange(len(bodies)), target
    )
    valid_indices = np.flatnonzero(~cursors.bad & (cursors.position == cursors.end))
    return valid_indices, records.take(valid_indices)


def can_read(writer_schema: dict, reader_schema: StructType) -> bool:
    """Return whether Avro values written with `writer_schema` can be read as `reader_schema`."""
    try:
        decode_bodies(pa.array([b""]), writer_schema, to_arrow_type(reader_schema), {})
    except (AttributeError, KeyError, RecursionError, TypeError):
        return False
    return True


def make_avro_decoder(
    writer_schemas: Mapping[int, dict],
    reader_schema: StructType,
    defaults: Mapping[str, object],
) -> Callable[[Column, Column], Column]:
    """Build a UDF that decodes (schema ID, body) into `reader_schema`, returning null if decoding fails.

    Fields are matched by name. Fields missing from the writer schema take their value from `defaults`, or are null.
    Decimal precision is limited to 16 digits.
    """
    target = to_arrow_type(reader_schema)

    @F.arrow_udf(reader_schema)
    def decode(schema_ids: pa.Array, bodies: pa.Array) -> pa.Array:
        ids = schema_ids.fill_null(-1).to_numpy()
        chunks = []
        for schema_id in writer_schemas.keys() & set(np.unique(ids).tolist()):
            positions = np.flatnonzero(ids == schema_id)
            valid_indices, records = decode_bodies(
                bodies.take(positions), writer_schemas[schema_id], target, defaults
            )
            chunks.append((positions[valid_indices], records))
        return _scatter(chunks, len(ids), target)

    return decode
