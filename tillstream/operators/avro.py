"""Serialization for the schema registry wire format: magic byte 0, a four-byte schema id, then one Avro record."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.avro_read import make_avro_decoder, can_read
from tillstream.functions.avro_write import build_avro_schema, to_framed_avro
from tillstream.operators.defaults import DEFAULT_CURRENCY
from tillstream.schemas import TRANSACTIONS, column_types
from tillstream.sources.registry import WriterSchema, load_writer_schemas

CHANGE_SUBJECT = "transactions-value"
ENRICHED_SUBJECT = "enriched-value"
REVENUE_SUBJECT = "revenue-value"
# Default value schema ids for the two output topics; jobs can override them.
ENRICHED_SCHEMA_ID = 5
REVENUE_SCHEMA_ID = 6

_MAX_EPOCH_MILLIS = 253_402_300_799_999
_ROW_IMAGE_TYPE = f"{TRANSACTIONS.image.removesuffix('>')}, memo STRING>"
_ENVELOPE_SCHEMA = (
    f"before {_ROW_IMAGE_TYPE}, after {_ROW_IMAGE_TYPE}, op STRING, seq BIGINT"
)


def extract_schema_id() -> Column:
    """Extract `schema_id` from the header of `msg_value`; null if the header is missing or invalid."""
    is_framed = "length(msg_value) >= 5 AND substring(msg_value, 1, 1) = X'00'"
    return F.expr(
        f"if({is_framed}, bigint(conv(hex(substring(msg_value, 2, 4)), 16, 10)), NULL) AS schema_id"
    )


def decode_framed(
    messages: DataFrame,
    schemas: Mapping[int, WriterSchema],
    ddl: str,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Decode each `msg_value` into a `record` with schema `ddl`, using the writer schema identified by its header.

    Also adds `schema_id`, `schema_version` and `outcome`: 'ok', 'tombstone', 'bad_frame', 'unknown_schema'
    or 'bad_body'. The record is null unless the outcome is 'ok'.
    """
    reader_schema = StructType.fromDDL(ddl)
    readable = {
        id_: schema
        for id_, schema in schemas.items()
        if can_read(schema.definition, reader_schema)
    }
    decode = make_avro_decoder(
        {id_: schema.definition for id_, schema in readable.items()},
        reader_schema,
        defaults or {},
    )
    version_entries = ", ".join(
        f"{id_}L, {schema.version}" for id_, schema in readable.items()
    )
    with_schema_id = messages.select("*", extract_schema_id())
    # Exploding a single-element array prevents downstream filters from evaluating the decoder a second time.
    decoded = F.explode(
        F.array(decode(F.col("schema_id"), F.expr("substring(msg_value, 6)")))
    )
    return with_schema_id.withColumn("record", decoded).selectExpr(
        "*",
        f"try_element_at(CAST(map({version_entries}) AS MAP<BIGINT, INT>), schema_id) AS schema_version",
        """CASE WHEN msg_value IS NULL THEN 'tombstone' WHEN schema_id IS NULL THEN 'bad_frame'
                WHEN schema_version IS NULL THEN 'unknown_schema' WHEN record IS NULL THEN 'bad_body'
                ELSE 'ok' END AS outcome""",
    )


def decode_changes(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Decode payment CDC messages into the envelope columns `before`, `after`, `op` and `seq`.

    `transaction_id` comes from the row images. If the writer schema has no currency, the table's default applies.
    """
    schemas = load_writer_schemas(
        registry, CHANGE_SUBJECT, messages.select(extract_schema_id())
    )
    decoded = decode_framed(
        messages, schemas, _ENVELOPE_SCHEMA, {"currency": DEFAULT_CURRENCY}
    )
    key_expr = "coalesce(record.after.transaction_id, record.before.transaction_id) AS transaction_id"
    return decoded.selectExpr("*", "record.*", key_expr).drop("record")


@dataclass(frozen=True)
class AvroValueFormat:
    """Value format for a feed whose rows are serialized as framed Avro.

    `columns` is the record schema as DDL, written under `schema_id`. `schemas` are the accepted writer schemas; if
    None, only this format's own is accepted. Set `required` to validate untrusted input: a record is marked
    'bad_field' if a required column is null or is a timestamp outside the years 1970 to 9999.
    """

    subject: str
    columns: str
    schema_id: int
    schemas: Mapping[int, WriterSchema] | None = field(default=None, hash=False)
    required: tuple[str, ...] = ()

    def definition(self) -> dict:
        """Return the Avro schema that must be registered under `schema_id`."""
        return build_avro_schema(StructType.fromDDL(self.columns), "Value")

    def for_reading(self, registry: DataFrame, messages: DataFrame) -> Self:
        """Return a copy that accepts the registered writer schemas used by `messages`."""
        return replace(
            self,
            schemas=load_writer_schemas(
                registry, self.subject, messages.select(extract_schema_id())
            ),
        )

    def for_writing(self, registry: DataFrame) -> Self:
        """Return a copy with the fields and field order registered under `schema_id`.

        Raises ValueError if the schema is not registered or has fields that this format cannot write.
        """
        schemas = load_writer_schemas(registry, self.subject)
        types = column_types(self.columns)
        if self.schema_id not in schemas:
            raise ValueError(
                f"the registry has no schema {self.schema_id} for subject {self.subject}"
            )
        registered_fields = [
            (entry["name"], entry["type"])
            for entry in schemas[self.schema_id].definition["fields"]
        ]
        writable_fields = [
            (entry["name"], entry["type"]) for entry in self.definition()["fields"]
        ]
        if unsupported := [
            name
            for name, dtype in registered_fields
            if (name, dtype) not in writable_fields
        ]:
            raise ValueError(
                f"schema {self.schema_id} has fields that can't be written: {', '.join(unsupported)}"
            )
        return replace(
            self,
            columns=", ".join(f"{name} {types[name]}" for name, _ in registered_fields),
        )

    def encode(self) -> Column:
        return to_framed_avro(StructType.fromDDL(self.columns), self.schema_id)

    def decode(self, messages: DataFrame) -> DataFrame:
        schemas = (
            {self.schema_id: WriterSchema(1, self.definition())}
            if self.schemas is None
            else self.schemas
        )
        types = column_types(self.columns)
        # Read required timestamps as BIGINT, since an out-of-range value may overflow the timestamp type.
        timestamp_cols = [name for name in self.required if types[name] == "TIMESTAMP"]
        ddl = ", ".join(
            f"{name} {'BIGINT' if name in timestamp_cols else dtype}"
            for name, dtype in types.items()
        )
        decoded = decode_framed(messages, schemas, ddl).select(
            *messages.columns, "record.*", "outcome"
        )
        for name in timestamp_cols:
            in_range = F.col(name).between(0, _MAX_EPOCH_MILLIS)
            decoded = decoded.withColumn(
                name, F.timestamp_millis(F.when(in_range, F.col(name)))
            )
        is_incomplete = (
            " OR ".join(f"{name} IS NULL" for name in self.required) or "false"
        )
        error_expr = f"CASE WHEN outcome != 'ok' THEN outcome WHEN {is_incomplete} THEN 'bad_field' END"
        return decoded.withColumn("value_error", F.expr(error_expr)).drop("outcome")
