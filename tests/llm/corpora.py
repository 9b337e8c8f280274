"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "text_key",
    "digest",
    "winner",
    "place",
    "slot",
    "block",
    "words",
    "start",
    "count",
    "size",
    "draw",
)
CONFLICTING_COLUMNS += (
    "named_id",
    "named_key",
    "posterior",
    "copy",
    "toxic",
    "score",
    "domain",
    "item_id",
    "template",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def generate_prose(
    seed: object,
    num_words: int,
    syllables: str = "ka lo mi ne ru sa té vo zü ban dor fel",
) -> str:
    """Generate random sentences that mix short and long words to resemble natural language."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.choice([1, 2, 3, 4])))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(3)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition DataFrame of IDs and texts, with extra columns to test for name collisions."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, duplicates, a very long text and a very long word. Non-null IDs start at 9000."""
    duplicate_text = generate_prose("twin", 50)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\v\f\r "),
        (9003, duplicate_text),
        (9003, duplicate_text),
        (9004, generate_prose("one", 40)),
        (9004, generate_prose("other", 40)),
        (None, generate_prose("nameless", 40)),
        (None, None),
        (9005, generate_prose("long", 30_000)),
        (9006, "xy" * 2_500),
        (9007, "Ünï côde \x00 \x1f 日本語 🙂 «quoted» — DASH"),
    ]


def collect_ids_and_texts(docs: DataFrame) -> list[tuple[int | None, str | None]]:
    """Assert that the extra columns are unchanged and return the sorted (doc_id, text) pairs."""
    rows = docs.collect()
    assert docs.columns[: 2 + len(CONFLICTING_COLUMNS)] == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ]
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return sort_rows((row.doc_id, row.text) for row in rows)


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
