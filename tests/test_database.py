"""Tests for JDBC lookups against an in-memory Derby database."""

import uuid
from collections import Counter

import pytest

from tests import awkward
from tests.awkward import make_change_event, payment
from tests.comparing import to_row_counts
from tillstream.plans.serving import backfill_merchant_revenue
from tillstream.schemas import CUSTOMERS, MERCHANTS


@pytest.fixture
def url():
    return f"jdbc:derby:memory:{uuid.uuid4().hex}"


@pytest.fixture
def execute(spark, url):
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    connection = java.sql.DriverManager.getConnection(f"{url};create=true")
    execute_update = connection.createStatement().executeUpdate
    for source in (CUSTOMERS, MERCHANTS):
        columns = ", ".join(
            f'"{name}" {data_type}' for name, data_type in source.types.items()
        )
        execute_update(
            f"CREATE TABLE {source.name} ({columns.replace('STRING', 'VARCHAR(100)').replace('BIGINT', 'INT')})"
        )
    yield execute_update
    connection.close()


def test_backfill_reads_merchants_over_jdbc(spark, tmp_path, url, execute):
    execute("INSERT INTO merchants VALUES (1, 'Live name', 'Food', NULL)")
    payments = [payment("a", "2024-01-05"), payment("b", "2024-01-05", merchant_id=2)]
    data_dir = awkward.write_tables(tmp_path, {"source_transactions": payments})
    revenue_df = backfill_merchant_revenue(spark, data_dir, url=url)
    assert to_row_counts(revenue_df.select("merchant_id", "merchant_name")) == Counter(
        [(1, "Live name"), (2, None)]
    )
