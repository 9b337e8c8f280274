"""Assign documents to shards using Maglev consistent hashing.

The lookup table follows Eisenbud et al., "Maglev" (2016). Slot counts differ by at most one between shards, and adding
or removing a shard reassigns few of the other shards' slots. Assignment uses only DataFrame operations.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import count, cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.documents import create_literal_df, get_unused_column_name

# The smallest primes above 2 ** 16 and 2 ** 21. The maximum caps the broadcast size at about 50 MB.
TABLE_SIZE, MAX_TABLE_SIZE = 65_537, 2_097_169


def build_lookup_table(
    shards: int | Iterable[int], size: int = TABLE_SIZE
) -> list[int]:
    """Map `size` slots to shard IDs by assigning each shard its next preferred free slot in round-robin order.

    `shards` is a shard count or an iterable of shard IDs. `size` must be prime and stay fixed when the shards change.
    It must be at least 100 times the shard count to keep the imbalance within 1%.
    """
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % divisor == 0 for divisor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table's size must be a prime of at most {MAX_TABLE_SIZE}"
        )
    if not 1 <= len(shard_ids) <= size:
        raise ValueError("there must be at least one shard, and a slot for each")
    lookup_table = [None] * size
    for shard, preferences in islice(
        cycle([(shard, _iter_preferred_slots(shard, size)) for shard in shard_ids]),
        size,
    ):
        lookup_table[
            next(slot for slot in preferences if lookup_table[slot] is None)
        ] = shard
    return lookup_table


def _iter_preferred_slots(shard: int, size: int) -> Iterator[int]:
    """Iterate over slots in the shard's preference order. Because `size` is prime, any stride visits every slot."""
    shard_hash = int.from_bytes(hashlib.sha256(str(shard).encode()).digest())
    offset = shard_hash % size
    stride = shard_hash // size % (size - 1) + 1
    return (position % size for position in count(offset, stride))


def assign_shards(
    docs: DataFrame,
    shards: int | Iterable[int],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add a `shard` column by hashing `key` to a lookup table slot. Requires no shuffle.

    Rows with the same key, including null, go to the same shard, so the key should be nearly unique to avoid skew.
    No other column is read, so null, empty and long texts pass through unchanged. An existing `shard` column is
    overwritten, and empty input returns no rows.
    """
    slot_col = get_unused_column_name(docs, "slot")
    lookup_df = create_literal_df(
        docs.sparkSession,
        [{"owners": build_lookup_table(shards, table_size)}],
        "owners array<int>",
    )
    lookup_df = lookup_df.select(F.posexplode("owners").alias(slot_col, "shard"))
    hashed_df = docs.withColumn(
        slot_col,
        F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(table_size)).cast("int"),
    )
    return hashed_df.drop("shard").join(F.broadcast(lookup_df), slot_col).drop(slot_col)


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of `assign_shards` to a new directory at `path` as Parquet, partitioned by `shard`.

    Large shards are split across multiple tasks and files. Returns `shard`, `file` and `n_docs` for each file.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    files_df = written_df.select("shard", F.input_file_name().alias("file"))
    return files_df.groupBy("shard", "file").agg(F.count("*").alias("n_docs"))
