"""Loads writer schemas from the schema registry table."""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A subject's schema versions are serialized with every task, so their number is capped.
MAX_VERSIONS = 10_000


class WriterSchema(NamedTuple):
    version: int
    definition: dict


def load_writer_schemas(
    registry_df: DataFrame, subject: str, used_ids_df: DataFrame | None = None
) -> dict[int, WriterSchema]:
    """Return the schemas of `subject` by id. Entries with invalid JSON are skipped, as if never registered.

    If the subject exceeds `MAX_VERSIONS`, only versions whose `schema_id` occurs in `used_ids_df` are collected.
    """
    versions_df = registry_df.where(F.col("subject") == subject)
    entries = versions_df.take(MAX_VERSIONS + 1)
    if len(entries) > MAX_VERSIONS and used_ids_df is not None:
        entries = versions_df.join(
            used_ids_df.distinct(), "schema_id", "left_semi"
        ).take(MAX_VERSIONS + 1)
    if len(entries) > MAX_VERSIONS:
        raise ValueError(
            f"subject {subject} has more than {MAX_VERSIONS} schema versions in use"
        )
    schemas = {}
    for entry in entries:
        try:
            schemas[entry.schema_id] = WriterSchema(
                entry.schema_version, json.loads(entry.schema_json)
            )
        except json.JSONDecodeError:
            continue
    return schemas
