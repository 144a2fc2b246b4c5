"""Shared test helpers."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tastegrid.plans.staging import create_small_table
from tastegrid.queries.inputs_sql import is_valid_vector_sql
from tastegrid.sources.tables import SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}

# Maps each setup to its (Spark session, input tables) fixture names.
SETUPS = {
    "sample": ("spark", "sample"),
    "awkward": ("spark", "awkward"),
    "tight": ("tight_spark", "awkward"),
    "lonely": ("spark", "lonely"),
    "empty": ("spark", "empty"),
}


class ConcurrentQueryRunner(ThreadPoolExecutor):
    """Runs queries concurrently, since a single query on small tables leaves most cores idle."""

    def __init__(self) -> None:
        super().__init__(max_workers=6)

    def start(self, query, spark, tables: Tables) -> Future[pa.Table]:
        return self.submit(lambda: query(spark, tables.folder).toArrow())

    def __exit__(self, *_) -> None:
        self.shutdown(cancel_futures=True)


class Tables:
    """A directory of the standard tables in Parquet format, also registered as DuckDB views."""

    def __init__(self, folder: Path) -> None:
        self.folder = str(folder)
        self._database = duckdb.connect()
        for name in SCHEMAS:
            self._database.execute(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
            )

    @classmethod
    def write(cls, folder: Path, rows_by_table: dict[str, list[tuple]]) -> Tables:
        for name, ddl in SCHEMAS.items():
            schema = pa.schema(
                [
                    (column, ARROW_TYPES[dtype])
                    for column, dtype in map(str.split, ddl.split(", "))
                ]
            )
            records = [
                dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
            )
        return cls(folder)

    def sql(self, query: str) -> pa.Table:
        return self._database.sql(query).to_arrow_table()

    def frame(self, query: str) -> pd.DataFrame:
        return self.sql(query).to_pandas()

    def matrix(self, table: str, dim: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and vectors of a table's valid rows, sorted by ID."""
        rows = self.sql(
            f"SELECT id, vec::DOUBLE[] AS vec FROM {table} t(id, vec) WHERE {is_valid_vector_sql(dim)} ORDER BY id"
        )
        return rows["id"].to_numpy(), np.array(rows["vec"].to_pylist()).reshape(-1, dim)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def to_sorted_pandas(table: DataFrame | pa.Table, *sort_columns: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by the given columns, defaulting to the first column."""
    pandas_df = (table.toArrow() if isinstance(table, DataFrame) else table).to_pandas()
    return pandas_df.sort_values(
        list(sort_columns or pandas_df.columns[:1]), ignore_index=True
    )


def points_of(spark, vectors, partitions: int = 3) -> DataFrame:
    """Create a repartitioned ``(id, vec)`` DataFrame with sequential IDs starting at 0."""
    rows = list(enumerate(np.asarray(vectors, float).tolist()))
    return create_small_table(spark, rows, "id long, vec array<double>").repartition(
        partitions
    )


def collect_vectors(df: DataFrame) -> np.ndarray:
    """Collect the ``vec`` column as a matrix, ordered by the DataFrame's first column."""
    return np.stack(to_sorted_pandas(df)["vec"])


def pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(b - row, axis=1) for row in a]).reshape(
        len(a), len(b)
    )


def read_part_files(folder: str) -> str:
    """Return the contents of a directory's part files, concatenated in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match in any order, with a 1e-9 tolerance for floats."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        f.name
        for f in actual.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_list(f.type))
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_columns])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        assert actual_col.is_null() == expected_col.is_null(), name
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths() == expected_col.value_lengths(), name
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                1e-9,
                1e-9,
                False,
                name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
