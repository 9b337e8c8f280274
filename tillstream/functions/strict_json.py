"""Strictly typed JSON objects, read and written inside the JVM.

On its own, `from_json` is too forgiving for money: it takes "12" for 12, trims extra decimals and ignores
whatever follows the first object. So strings and numbers are first rewritten as tagged strings,

    {"name":"An","amount":1.50}   becomes   {":name":":An",":amount":"1.50:"}

which keeps each value's JSON type and exact spelling through the parse, to be checked against the declared type.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 9999-12-31 23:59:59.999 UTC
MAX_EPOCH_MILLIS = 253_402_300_799_999

# The closing quote is optional so that a cut-off message, too, is scanned only once.
_STRING = r'"((?:[^"\\]++|\\.)*+)"?'
_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)"
_STRING_OR_NUMBER_VALUE = rf"(?s){_STRING}|(?<!\d){_NUMBER}(?!\s*+:)"
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxStringLen": str(2**31 - 1),
}
_NUMBER_LITERAL_SQL = "substring_index({value}, ':', 1)"


@dataclass(frozen=True)
class JsonType:
    """How one kind of value travels in JSON.

    `read` is SQL over the tagged string `{value}`, and gives null for a value of another kind. `write` is SQL
    over the typed column `{value}`.
    """

    description: str
    read: str
    write: str = "{value}"


@dataclass(frozen=True)
class Field:
    name: str
    type: JsonType
    required: bool = False


TEXT = JsonType("text", "if(startswith({value}, ':'), substring({value}, 2), NULL)")
INTEGER = JsonType("a 64-bit integer", f"try_cast({_NUMBER_LITERAL_SQL} AS BIGINT)")
TIMESTAMP_TEXT = JsonType(
    "a time written as 2024-01-05 09:30:00",
    read=(
        r"if({value} RLIKE r'\A:(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z', "
        "try_cast(substring({value}, 2) || 'Z' AS TIMESTAMP), NULL)"
    ),
    write="CAST(TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '1' SECOND * unix_seconds({value}) AS STRING)",
)


def epoch_millis(first: int = 0, last: int = MAX_EPOCH_MILLIS) -> JsonType:
    """A timestamp as an integer of epoch milliseconds. The range catches senders that use another unit."""
    return JsonType(
        "a time in epoch milliseconds",
        read=f"timestamp_millis(if({INTEGER.read} BETWEEN {first} AND {last}, {INTEGER.read}, NULL))",
        write="unix_millis({value})",
    )


def money(decimal_type: str) -> JsonType:
    """A number that `decimal_type`, which has two decimals, holds exactly."""
    # Other spellings go through a double, on which an absurd exponent costs nothing, and must lose no digit.
    converted = f"try_cast(try_cast({_NUMBER_LITERAL_SQL} AS DOUBLE) AS {decimal_type})"
    is_exact = f"{_significant_digits(_NUMBER_LITERAL_SQL)} = {_significant_digits(f'string({converted})')}"
    return JsonType(
        f"a number that fits {decimal_type}",
        rf"""CASE WHEN {{value}} RLIKE r'\A-?\d+(\.\d\d?)?:' THEN try_cast({_NUMBER_LITERAL_SQL} AS {decimal_type})
                  WHEN {is_exact} THEN {converted} END""",
    )


def _significant_digits(number: str) -> str:
    return f"trim(BOTH '0' FROM regexp_replace({number}, '[eE].*|[^0-9]', ''))"


def _parse_tagged(text: Column, fields: Sequence[Field]) -> Column:
    """Parse `text` as the first of two `items`; only exactly one JSON value leaves the end mark second.

    All names in the text are tagged and those added here are not, so no message can imitate them.
    """
    tagged = F.regexp_replace(text, _STRING_OR_NUMBER_VALUE, '"$2:$1"')
    wrapped = F.concat(F.lit('{"items":['), tagged, F.lit(',{"is_end":true}]}'))
    members = ", ".join(f"`:{field.name}` STRING" for field in fields)
    return F.from_json(
        wrapped,
        f"items ARRAY<STRUCT<{members}, is_end BOOLEAN>>, corrupt STRING",
        _STRICT_OPTIONS,
    )


def parse_object(
    rows: DataFrame, text: str, fields: Sequence[Field], error: str
) -> DataFrame:
    """Add one typed column per field of the JSON object in column `text`, and a column named `error`.

    The error is null for a well-formed object and describes the first fault otherwise. Unknown fields are
    ignored, absent ones are null, and of a repeated name the last counts.
    """
    values = []
    faults = ["WHEN _object IS NULL THEN 'not exactly one JSON object'"]
    for field in fields:
        name = field.name
        tagged = f"_object.`:{field.name}`"
        values.append(f"{field.type.read.format(value=tagged)} AS {name}")
        faults.append(
            f"WHEN {name} IS NULL AND {tagged} IS NOT NULL THEN '{name} is not {field.type.description}'"
        )
        if field.required:
            faults.append(f"WHEN {name} IS NULL THEN '{name} is missing'")
    is_whole = "_json.corrupt IS NULL AND get(_json.items, 1).is_end"
    # One-row generators keep later filters from inlining, and so repeating, the parse for every field.
    return (
        rows.withColumn(
            "_json",
            F.explode(F.array(_parse_tagged(F.col(text).cast("string"), fields))),
        )
        .selectExpr("*", f"if({is_whole}, get(_json.items, 0), NULL) AS _object")
        .selectExpr("*", f"inline(array(struct({', '.join(values)})))")
        .selectExpr("*", f"CASE {' '.join(faults)} END AS {error}")
        .drop("_json", "_object")
    )


def write_object(fields: Sequence[Field]) -> Column:
    """The columns named by `fields` as one JSON object, with nulls spelled out."""
    members = ", ".join(
        f"{field.type.write.format(value=field.name)} AS {field.name}"
        for field in fields
    )
    return F.expr(f"to_json(struct({members}), map('ignoreNullFields', 'false'))")
