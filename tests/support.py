"""Helpers for building small tables and comparing results."""

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadlight.runtime import create_small_dataframe
from leadlight.schema import FEATURE_TABLE, PREDICTORS, TABLES, TEXT

TEXT_COLUMNS = [name for name in PREDICTORS if FEATURE_TABLE[name].dataType == TEXT]
NUMERIC_COLUMNS = [name for name in PREDICTORS if name not in TEXT_COLUMNS]


class Stopped(Exception):
    """Raised to simulate a job being killed mid-run."""


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the named input table's schema. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema))


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return conn.sql(sql).to_arrow_table()


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples in a deterministic order that tolerates floating-point error."""
    columns = (data.toArrow() if isinstance(data, DataFrame) else data).columns

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list)
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def alike(found: object, wanted: object) -> bool:
    """Check equality with floating-point tolerance, recursing into lists and tuples."""
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-11)
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(alike, found, wanted))
    return found == wanted


def assert_same_rows(found: DataFrame | pa.Table, wanted: DataFrame | pa.Table) -> None:
    """Assert that both tables have the same column names and rows, ignoring row order."""
    assert found.schema.names == wanted.schema.names
    actual_rows = to_sorted_tuples(found)
    expected_rows = to_sorted_tuples(wanted)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert alike(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def pairwise_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute the AUC by comparing every positive example with every negative example."""
    positives = scores[labels == 1].to_numpy()
    negatives = scores[labels == 0].to_numpy()
    return float((np.sign(positives[:, None] - negatives) + 1).mean() / 2)


def seeded_hash(lead_id: str) -> str:
    """Return the hash used to assign a lead to a split and fold."""
    return hashlib.md5(f"111:{lead_id}".encode()).hexdigest()


def load_training_frame(data_dir: str) -> pd.DataFrame:
    """Load training leads indexed by ID, fill null text with "" and add `train`/`complete` flags."""
    leads = pd.read_parquet(f"{data_dir}/training_leads.parquet").set_index("lead_id")
    leads[TEXT_COLUMNS] = leads[TEXT_COLUMNS].fillna("")
    hashes = leads.index.to_series().map(seeded_hash)
    return leads.assign(
        train=hashes.rank() <= len(leads) * 4 // 5,
        complete=leads[NUMERIC_COLUMNS].notna().all(axis=1),
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopping_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Raise `Stopped` in place of the given call to a function and assert that the block fails."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def fail_once(*args, **kwargs):
        if next(call_counter) == call:
            raise Stopped
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception) as exc_info:
        patch.setattr(owner, name, fail_once)
        yield
    assert "Stopped" in f"{exc_info.typename} {exc_info.value}"
