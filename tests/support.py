"""Helpers for building small tables and comparing results."""

import math
import os
import random
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from helixrisk.sources.tables import TABLES

BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.001``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_arrow_table(table: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema; missing values are null and undeclared columns are strings."""
    records = list(records)
    columns = dict(TABLES[table].columns)
    for name in (name for record in records for name in record):
        columns.setdefault(name, "string")
    return pa.Table.from_pylist(
        records,
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()]),
    )


def create_input_df(
    spark: SparkSession, table: str, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from records using an input table's schema."""
    return spark.createDataFrame(create_arrow_table(table, records))


def write_input_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each named table under ``data_dir`` and return the directory path."""
    for table, records in tables.items():
        target = data_dir / f"{table}.parquet"
        target.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(table, records),
            target / f"part-{len(list(target.iterdir()))}.parquet",
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sorted(
        (tuple(row.values()) for row in rows(df.select(*columns or "*"))), key=_sort_key
    )


@cache
def sql_rows(data_dir: str, sql: str) -> list[dict]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for path in (Path(data_dir, f"{table}.parquet") for table in TABLES):
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table().to_pylist()


def _sort_key(values: Iterable) -> list:
    return [
        (
            (value is None, round(value, 6), "")
            if isinstance(value, int | float)
            else (value is None, 0, str(value))
        )
        for value in values
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sorted_rows = (
        sorted(side, key=lambda row: _sort_key(row.values()))
        for side in (actual, expected)
    )
    for got, want in zip(*sorted_rows, strict=True):
        assert list(got) == list(want), f"columns {list(got)} instead of {list(want)}"
        mismatches = {
            name: (got[name], want[name])
            for name in got
            if not _values_equal(got[name], want[name])
        }
        assert not mismatches, f"{mismatches} in {got}"


def only(records: Iterable[Mapping], columns: Iterable[str]) -> list[dict]:
    """Project each record onto ``columns``, in that order."""
    names = list(columns)
    return [{name: record[name] for name in names} for record in records]


def random_words(
    rng: random.Random, alphabet: str, count: int, max_length: int
) -> set[str]:
    """Generate up to ``count`` distinct words of one to ``max_length`` characters."""
    return {
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(count)
    }


def score(
    prediction_no: int,
    gene: str,
    drug: str,
    probability: object,
    label: int | None = None,
) -> dict:
    """Build a ``scored_predictions`` record on which all three models agree."""
    models = ("tree_a", "tree_b", "net")
    return {
        "prediction_no": prediction_no,
        "gene": gene,
        "drug_name": drug,
        "true_label": None if label is None else str(label),
        "scored_at": BASE_TIMESTAMP,
        **{f"p_{model}": str(probability) for model in models},
        **{f"y_{model}": "0" for model in models},
    }


def generate_noisy_examples(spark: SparkSession, size: int = 2_000) -> DataFrame:
    """Generate encoded examples whose labels are a noisy function of their features."""
    return spark.range(0, size, 1, 4).selectExpr(
        "id AS example_no",
        "concat('0', id % 2) AS row_id",
        "int(id % 7 + pmod(hash(id), 9) > 7) AS label",
        "if(id % 5 = 0, 'validation', 'train') AS split",
        "array(float(id % 7), float(id % 3), float(id % 401), float(id % 11), float(1)) AS features",
    )


@contextmanager
def jobs_of(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)
