"""Small test tables covering real-world edge cases. All customers, merchants and messages are synthetic.

Keys are skewed: one customer, one merchant and one payment each account for a third of the rows. Timestamps fall
on and around every boundary the jobs depend on, commit times are out of order, change events are dropped and
replayed, and nullable fields are sometimes null.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillstream.schemas import (
    CUSTOMERS,
    INPUT_TABLES,
    MERCHANTS,
    SOURCE_TABLES,
    TRANSACTIONS,
    column_types,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = 10**6
MINUTE = 60 * 10**6
DAY = 86_400 * 10**6

_SAMPLE_NAMES = [
    "An",
    "an",
    "",
    None,
    'The "Inn"',
    "two\nlines",
    "Cafe\u0301",
    "Caf\u00e9",
    "\U0001f35c \\ bar",
]
_SAMPLE_CATEGORIES = [
    "Food",
    "Food",
    "FOOD",
    "Fashion",
    "",
    None,
    "\uff26ood",
    "\U0001f35c",
]
_AMOUNTS = ["100.00"] * 8 + ["0.01", "250.50", "1.28", "900.00", "0.00", "-5.00", None]
_STATUSES = (
    ["SUCCESS"] * 7
    + ["PENDING"] * 5
    + ["FAILED", "FAILED", "REFUNDED", "REFUNDED", "success", "SUCCESS ", None]
)
_EVENT_INTERVALS = [
    0,
    0,
    1,
    999,
    1000,
    SECOND,
    5 * SECOND,
    5 * SECOND,
    55 * SECOND,
    MINUTE,
    MINUTE,
]
_BURST_GAPS = [10 * MINUTE, 15 * MINUTE, 30 * MINUTE, 31 * MINUTE]
_STREAMING_TABLES = (
    "transaction_changes",
    "customer_changes",
    "merchant_changes",
    "enriched_messages",
    "revenue_messages",
)
_ARROW_TYPES = {
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "DECIMAL(15,2)": pa.decimal128(15, 2),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def at(text: str) -> int:
    """Parse an ISO timestamp as UTC and return epoch microseconds, the time representation used in this module."""
    return (datetime.fromisoformat(text).replace(tzinfo=UTC) - EPOCH) // timedelta(
        microseconds=1
    )


_BOUNDARY_TIMESTAMPS = [
    at(text)
    for text in (
        "2023-11-25",
        "2023-12-28",
        "2024-02-01",
        "2024-02-16",
        "2024-02-23",
        "2024-03-10 05:30",
    )
]


def _get_arrow_schema(table_name: str) -> pa.Schema:
    for source in SOURCE_TABLES:
        if table_name == source.log:
            image_type = pa.struct(
                (column, _ARROW_TYPES[dtype.replace("TIMESTAMP", "BIGINT")])
                for column, dtype in source.types.items()
            )
            columns = column_types(source.log_columns.replace(source.image, "IMAGE"))
            return pa.schema(
                (column, _ARROW_TYPES.get(dtype, image_type))
                for column, dtype in columns.items()
            )
    return pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in column_types(INPUT_TABLES[table_name]).items()
    )


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Append the given rows to each table in `data_dir` as one new Parquet file."""
    for name, rows in rows_by_table.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.glob("*.parquet")))
        pq.write_table(
            pa.Table.from_pylist(rows, _get_arrow_schema(name)), table_dir / "_draft"
        )
        (table_dir / "_draft").rename(table_dir / f"part-{part_number}.parquet")
    return str(data_dir)


def payment(
    transaction_id: str,
    time: str,
    amount: str = "10.00",
    status: str = "SUCCESS",
    **overrides,
) -> dict:
    """Build a payment row or CDC row image for hand-written test cases."""
    row = {
        "transaction_id": transaction_id,
        "customer_id": 1,
        "merchant_id": 1,
        "transaction_time": at(time),
    }
    return {**row, "amount": Decimal(amount), "status": status, **overrides}


def make_change_event(
    seq: int, before: dict | None, after: dict | None, committed_at: str = "2024-02-24"
) -> dict:
    op = "c" if before is None else "d" if after is None else "u"
    timestamps = {"committed_at": at(committed_at), "published_at": at(committed_at)}
    return {
        "seq": seq,
        "transaction_id": (after or before)["transaction_id"],
        "op": op,
        "before": before,
        "after": after,
        **timestamps,
    }


def _generate_timestamps(rng: random.Random, count: int) -> list[int]:
    """Generate sorted timestamps in bursts that start shortly before each boundary and include the boundary itself."""
    timestamps = []
    for boundary in _BOUNDARY_TIMESTAMPS:
        current_time = boundary - 20 * MINUTE
        timestamps.append(boundary)
        for _ in range(count // len(_BOUNDARY_TIMESTAMPS)):
            interval = rng.choice(
                _BURST_GAPS if rng.random() < 0.08 else _EVENT_INTERVALS
            )
            current_time += interval if interval >= SECOND else 0
            timestamps.append(current_time + interval % SECOND)
    return sorted(timestamps)


def _generate_skewed_key(rng: random.Random, max_key: int) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randint(-1, max_key)


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.06 else value


def _generate_payment(rng: random.Random, key: str, time: int) -> dict:
    amount = "9999999999999.99" if rng.random() < 0.04 else rng.choice(_AMOUNTS)
    return {
        "transaction_id": key,
        "customer_id": _maybe_null(rng, _generate_skewed_key(rng, 14)),
        "merchant_id": _maybe_null(rng, _generate_skewed_key(rng, 16)),
        "amount": amount and Decimal(amount),
        "currency": rng.choice(["VND"] * 6 + ["vnd", None]),
        "status": rng.choice(_STATUSES),
        "payment_method": rng.choice(["CASH", "CASH", "E-WALLET", None]),
        "transaction_time": _maybe_null(rng, time),
        "updated_at": _maybe_null(
            rng, time - time % MINUTE - rng.choice([0, 0, 40 * DAY])
        ),
    }


def _generate_customer(rng: random.Random, key: int, time: int) -> dict:
    email = _maybe_null(rng, f"{rng.choice('abcdefABC')}@example.com")
    details = {
        "full_name": rng.choice(_SAMPLE_NAMES[:3] if key == 1 else _SAMPLE_NAMES),
        "email": email,
        "city": rng.choice(_SAMPLE_CATEGORIES),
    }
    return {"customer_id": key, **details, "created_at": _maybe_null(rng, time)}


def _generate_merchant(rng: random.Random, key: int, time: int) -> dict:
    return {
        "merchant_id": key,
        "merchant_name": rng.choice(_SAMPLE_NAMES),
        "category": rng.choice(_SAMPLE_CATEGORIES),
        "created_at": time,
    }


def _generate_change_log(
    rng: random.Random, key_column: str, key_factory, row_factory, count: int
) -> list[dict]:
    """Generate a CDC log ordered by `seq`, with each replayed event directly after the original."""
    rows, latest_by_key = [], {}
    for index, time in enumerate(_generate_timestamps(rng, count)):
        key = key_factory()
        before = (
            latest_by_key.get(key)
            if rng.random() < 0.85
            else rng.choice([None, {}, row_factory(rng, key, time)])
        )
        after = row_factory(
            rng, key, time - rng.choice([0, 0, 0, 0, 65 * SECOND, 9 * DAY])
        )
        if before and rng.random() < 0.5:
            after = {
                **before,
                **{
                    name: after[name]
                    for name in ("status", "updated_at")
                    if name in after
                },
            }
        latest_by_key[key] = after = None if rng.random() < 0.08 else after
        committed_at = time - (
            rng.choice([SECOND, 20 * MINUTE, 8 * DAY]) if rng.random() < 0.15 else 0
        )
        row = {
            "seq": index * 2**41 - 7,
            key_column: key,
            "op": rng.choice("cccuudr"),
            "before": before,
            "after": after,
            "committed_at": committed_at,
            "published_at": committed_at
            + rng.choice([-1500, 0, 999, 40_000, 3 * SECOND]),
        }
        rows += [row] * (count // 3 if index == 11 else rng.choice([1] * 8 + [2, 3]))
    return rows


def _json(fields: dict) -> str:
    members = (
        f'"{name}":{value if isinstance(value, Decimal) else json.dumps(value)}'
        for name, value in fields.items()
    )
    return f"{{{','.join(members)}}}"


def _generate_topic_messages(
    rng: random.Random, message_factory, count: int
) -> list[dict]:
    """Generate messages across three partitions with overlapping offsets, deliberately corrupting about one in six."""
    rows = []
    for index, time in enumerate(_generate_timestamps(rng, count)):
        key, fields = message_factory(
            rng, rng.choice(_BOUNDARY_TIMESTAMPS[1:4]) + rng.randint(-2, 2) * MINUTE
        )
        value = _json(fields)
        name = rng.choice(list(fields))
        if rng.random() < 0.25:
            value = rng.choice(
                [
                    None,
                    None,
                    None,
                    "",
                    value[:-3],
                    "[1]",
                    _json({**fields, name: [1]}),
                    _json({**fields, name: None}),
                ]
            )
        if rng.random() < 0.06:
            key = rng.choice([None, "", key[:-2]])
        received_at = time - rng.choice([0, 0, 0, DAY])
        rows.append(
            {
                "msg_partition": index % 3,
                "msg_offset": index // 3,
                "msg_key": key,
                "msg_value": value,
                "received_at": received_at,
            }
        )
    return rows


def _generate_payment_message(rng: random.Random, time: int) -> tuple[str, dict]:
    fields = {
        "customer_id": rng.randint(1, 5),
        "merchant_id": _maybe_null(rng, _generate_skewed_key(rng, 2)),
        "customer_name": rng.choice(_SAMPLE_NAMES),
    }
    return (
        f"pay{_generate_skewed_key(rng, 60)}",
        {
            **fields,
            "amount": Decimal(rng.choice(_AMOUNTS[:-1])),
            "transaction_time": time // 1000,
        },
    )


def _generate_revenue_message(rng: random.Random, time: int) -> tuple[str, dict]:
    window_start = f"{EPOCH + timedelta(microseconds=time):%Y-%m-%d %H:%M:%S}"
    key = _json(
        {
            "window_start": window_start,
            "merchant_id": _maybe_null(rng, _generate_skewed_key(rng, 4)),
        }
    )
    merchant = {
        "merchant_name": rng.choice(_SAMPLE_NAMES[:4]),
        "merchant_category": rng.choice(["Food", "Food", None]),
    }
    totals = {
        "total_revenue": Decimal(rng.choice(_AMOUNTS[:-1])),
        "transaction_count": rng.choice([1, 1, 2]),
    }
    return key, {"window_end": (time + MINUTE) // 1000, **merchant, **totals}


def _generate_dead_letter(rng: random.Random, time: int) -> dict:
    return {
        "ingested_at": rng.choice([time, time, at("2024-01-31"), at("2024-01-31") + 1]),
        "source_table": rng.choice(
            ["kafka_enriched_transactions", "kafka_merchant_revenue_1min"]
        ),
        "topic": rng.choice(
            [
                "processed.enriched_transactions",
                "processed.merchant_revenue_1min",
                "other",
            ]
        ),
        "msg_partition": rng.randint(0, 3),
        "msg_offset": _generate_skewed_key(rng, 40),
        "error": rng.choice(
            ["Code 27 at 1234\nline 2", "Code 6 at 1\r\n", "\nx", "", "code \u0663"]
        ),
        "raw_message": rng.choice(["", "\U0001f35c", "{}"]),
    }


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    payments = [
        _generate_payment(rng, f"t{index}", time)
        for index, time in enumerate(_generate_timestamps(rng, 600))
    ]
    return {
        "customers": [
            _generate_customer(
                rng, key, rng.choice(_BOUNDARY_TIMESTAMPS) - rng.randint(0, 1)
            )
            for key in range(-1, 12)
        ],
        "merchants": [
            _generate_merchant(rng, key, _BOUNDARY_TIMESTAMPS[0])
            for key in range(-1, 14)
        ],
        "source_transactions": payments,
        "customer_changes": _generate_change_log(
            rng,
            CUSTOMERS.key,
            lambda: _generate_skewed_key(rng, 12),
            _generate_customer,
            120,
        ),
        "merchant_changes": _generate_change_log(
            rng,
            MERCHANTS.key,
            lambda: _generate_skewed_key(rng, 15),
            _generate_merchant,
            90,
        ),
        "transaction_changes": _generate_change_log(
            rng,
            TRANSACTIONS.key,
            lambda: f"t{_generate_skewed_key(rng, 130) * 5}",
            _generate_payment,
            720,
        ),
        "enriched_messages": _generate_topic_messages(
            rng, _generate_payment_message, 300
        ),
        "revenue_messages": _generate_topic_messages(
            rng, _generate_revenue_message, 300
        ),
        "dead_letters": [
            _generate_dead_letter(rng, time) for time in _generate_timestamps(rng, 120)
        ]
        * 2,
        "fraud_labels": [
            {"transaction_id": f"t{n}", "is_fraud": rng.choice([0, 0, 1, None])}
            for n in range(0, 700, 11)
        ],
    }


def deliveries(in_log_order: bool) -> list[dict[str, list[dict]]]:
    """Split the tables into three batches, with replayed events arriving in a later batch than the originals."""
    all_tables = tables()
    batches = [
        {
            name: rows
            for name, rows in all_tables.items()
            if name not in _STREAMING_TABLES
        },
        {},
        {},
    ]
    for name in _STREAMING_TABLES:
        rows = (
            all_tables[name]
            if in_log_order
            else random.Random(1).sample(all_tables[name], len(all_tables[name]))
        )
        split1 = len(rows) * 9 // 20
        split2 = len(rows) * 4 // 5
        batches[0][name], batches[1][name], batches[2][name] = (
            rows[:split1],
            rows[split1:split2],
            rows[split2:],
        )
        if in_log_order:
            batches[2][name] = (batches[2][name] + rows[split2 - 40 : split2])[::-1]
    return batches
