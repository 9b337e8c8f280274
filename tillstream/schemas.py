"""Schema definitions for the source tables, their change logs and the topics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


def column_types(ddl: str) -> dict[str, str]:
    """Parse a flat DDL string into an ordered mapping of column name to data type."""
    return dict(column.split() for column in ddl.split(", "))


def drop_ddl_columns(ddl: str, *names: str) -> str:
    return ", ".join(
        f"{name} {dtype}"
        for name, dtype in column_types(ddl).items()
        if name not in names
    )


@dataclass(frozen=True)
class SourceTable:
    """A table in the payments database, with the names of its replica and its change log."""

    name: str
    copy: str
    log: str
    columns: str

    @property
    def types(self) -> dict[str, str]:
        return column_types(self.columns)

    @property
    def key(self) -> str:
        return next(iter(self.types))

    @property
    def image(self) -> str:
        """The struct type of a CDC before or after image: the full row, with timestamps as epoch microseconds."""
        return f"STRUCT<{self.columns.replace('TIMESTAMP', 'BIGINT')}>"

    @property
    def log_columns(self) -> str:
        return (
            f"seq BIGINT, {self.key} {self.types[self.key]}, op STRING, before {self.image}, after {self.image}, "
            "committed_at TIMESTAMP, published_at TIMESTAMP"
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of `df` to this table's schema. Timestamps without a zone are treated as UTC."""
        ntz_columns = {
            name.lower() for name, dtype in df.dtypes if dtype == "timestamp_ntz"
        }
        exprs = {
            name: f"string({name}) || 'Z'" if name in ntz_columns else name
            for name in self.types
        }
        return df.selectExpr(
            *(
                f"CAST({exprs[name]} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            )
        )


CUSTOMERS = SourceTable(
    name="customers",
    copy="customers",
    log="customer_changes",
    columns="customer_id BIGINT, full_name STRING, email STRING, city STRING, created_at TIMESTAMP",
)
MERCHANTS = SourceTable(
    name="merchants",
    copy="merchants",
    log="merchant_changes",
    columns="merchant_id BIGINT, merchant_name STRING, category STRING, created_at TIMESTAMP",
)
TRANSACTIONS = SourceTable(
    name="transactions",
    copy="source_transactions",
    log="transaction_changes",
    columns=(
        "transaction_id STRING, customer_id BIGINT, merchant_id BIGINT, amount DECIMAL(15,2), currency STRING, "
        "status STRING, payment_method STRING, transaction_time TIMESTAMP, updated_at TIMESTAMP"
    ),
)
SOURCE_TABLES = (CUSTOMERS, MERCHANTS, TRANSACTIONS)

ENRICHED_PAYMENT_SCHEMA = (
    "transaction_id STRING, customer_id BIGINT, customer_name STRING, customer_city STRING, merchant_id BIGINT, "
    "merchant_name STRING, merchant_category STRING, amount DECIMAL(15,2), currency STRING, status STRING, "
    "payment_method STRING, transaction_time TIMESTAMP"
)
REVENUE_MINUTE_SCHEMA = (
    "window_start TIMESTAMP, window_end TIMESTAMP, merchant_id BIGINT, merchant_name STRING, "
    "merchant_category STRING, total_revenue DECIMAL(15,2), transaction_count BIGINT"
)


def topic_schema(payload: str) -> str:
    """Return the DDL schema of a topic whose keys and values have the type `payload` (STRING or BINARY)."""
    return f"msg_partition BIGINT, msg_offset BIGINT, msg_key {payload}, msg_value {payload}, received_at TIMESTAMP"


_REGISTRY_SCHEMA = (
    "schema_id BIGINT, subject STRING, schema_version INT, schema_json STRING"
)

INPUT_TABLES = {
    **{source.copy: source.columns for source in SOURCE_TABLES},
    **{source.log: source.log_columns for source in SOURCE_TABLES},
    "enriched_messages": topic_schema("STRING"),
    "revenue_messages": topic_schema("STRING"),
    "avro_changes": topic_schema("BINARY"),
    "avro_enriched_messages": topic_schema("BINARY"),
    "message_schemas": _REGISTRY_SCHEMA,
    "output_schemas": _REGISTRY_SCHEMA,
    "dead_letters": (
        "ingested_at TIMESTAMP, source_table STRING, topic STRING, msg_partition BIGINT, msg_offset BIGINT, "
        "error STRING, raw_message STRING"
    ),
    "fraud_labels": "transaction_id STRING, is_fraud INT",
}
