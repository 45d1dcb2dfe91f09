"""Small synthetic corpora and helpers for the tests."""

import random
import zlib
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po".split(),
    "bb": "sch ung ber keit ach pf ü tz".split(),
    "cc": "é eau que oi ment ç ier aux".split(),
}
# Names that collide with the operators' output or temporary columns, plus names that require quoting.
COLLIDING_COLUMN_NAMES = (
    *"row point range size Shard slot score REJECTED threshold toxic draw rank count lang_pred band".split(),
    *"identity node fingerprint variant document marks kept n_words ids decoded length piece _tag _rank".split(),
    *("a.b", "back`tick", "words", "hash", "host", "keys", "rule", "vector", "first"),
)


def generate_text(seed: object, n_words: int, lang: str = "aa") -> str:
    """Generate synthetic text that is deterministic for a given ``seed``."""
    rng = random.Random(f"{seed}/{lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def document(doc_id: int | None, text: str | None, lang: str | None = "aa") -> dict:
    """Build a row of the documents table."""
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": lang,
        "n_chars": text and len(text) or None,
    }


def edge_case_documents() -> list[dict]:
    """Return documents with nulls in every column, empty, blank and very long texts, and duplicate texts, rows and IDs."""
    duplicate_text = generate_text("copied", 60)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "one",
        "Two WORDS",
        "123 456 ... !!!",
        "ÄÖÜ straße\u00a0no\u2003break 漢字かな 🙂🙂 \x00 it's  <|endoftext|> end\r\n",
        generate_text("long", 40_000),
        "x" * 70_000,
        "again " * 300,
        duplicate_text,
        duplicate_text,
        "\n " + duplicate_text.upper().replace(" ", "\t ") + "  ",
    ]
    return [
        *(document(doc_id, text) for doc_id, text in enumerate(texts, 1000)),
        document(-7, generate_text("negative", 30), None),
        document(None, duplicate_text),
        document(None, generate_text("unnamed", 30)),
        document(None, None, None),
        *[document(2000, generate_text("repeated", 45))] * 3,
        document(2001, generate_text("shared id", 25)),
        document(2001, generate_text("shared id", 25) + " and more"),
    ]


def documents(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Create a multi-partition documents DataFrame from ``records``."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), SCHEMA)
    ).repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a string column to ``df`` for each name in :data:`COLLIDING_COLUMN_NAMES`."""
    return df.select(
        "*", *(lit("theirs").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def copy_with_modified_holdout(
    source_dir: str, target_dir: Path, table: str, column: str, transform: Callable
) -> str:
    """Copy the documents and labels tables, applying ``transform`` to ``column`` in the holdout rows of ``table``."""
    for name in ("documents", "labels"):
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        records = source_table.to_pylist()
        for record in records:
            if name == table and zlib.crc32(str(record["doc_id"]).encode()) % 5 == 0:
                record[column] = transform(record[column])
        pq.write_table(
            pa.Table.from_pylist(records, source_table.schema),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def sort_null_safe(records: Iterable[tuple]) -> list[tuple]:
    """Sort tuples that may contain None into a deterministic order."""
    return sorted(records, key=repr)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with :func:`sort_null_safe`."""
    return sort_null_safe(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def min_id_per_component(
    n_nodes: int, edges: Iterable[tuple[int, int]], ids: list[int | None]
) -> list[int | None]:
    """Return the smallest non-null ID in each node's connected component."""
    components = [{node} for node in range(n_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
