"""Expression helpers for typed literals, lookups and evaluation control."""

import json
import zlib
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Return a UTC `timestamp_ntz` literal that is independent of the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def sql_double(number: float) -> str:
    """Format a finite double as a SQL literal without losing precision."""
    return f"({float(number)!r}D)"


def sql_text(text: str) -> str:
    """Format a string as hex-encoded SQL, unaffected by escaping or variable substitution."""
    return f"string(X'{text.encode().hex()}')"


def constant(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of SQL type `data_type` from one JSON string, parsed once."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def map_lookup(key: Column, mapping: Mapping[str, object], value_type: str) -> Column:
    """Look up a string key in a constant mapping, returning null if it is missing.

    Keys are bucketed by CRC32 because Spark would otherwise scan all entries linearly.
    """
    buckets = [{"keys": [], "values": []} for _ in range(len(mapping) // 4 + 1)]
    for map_key, value in mapping.items():
        bucket = buckets[zlib.crc32(map_key.encode()) % len(buckets)]
        bucket["keys"].append(map_key)
        bucket["values"].append(value)
    hash_table = constant(
        buckets, f"array<struct<keys: array<string>, values: array<{value_type}>>>"
    )
    key_bucket = F.get(hash_table, (F.crc32(key) % len(buckets)).cast("int"))
    return F.get(
        key_bucket["values"],
        (F.array_position(key_bucket["keys"], key) - 1).cast("int"),
    )


def isolate_codegen(expr: Column) -> Column:
    """Return the same value, with its projection excluded from whole-stage code generation.

    With whole-stage codegen, an expression over dozens of predictors produces a method too large
    to JIT-compile, and runs ten times slower. Spark never fuses a projection containing a lambda,
    so adding one makes it compile separately, as many small methods.
    """
    return F.when(F.expr("forall(array(), item -> true)"), expr)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row even if `func` uses it in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]
