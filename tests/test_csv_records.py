"""Test CSV reads across many input splits against Python's csv module reading each file in full."""

import csv
import gzip
import io
import random
from itertools import accumulate, product

import numpy as np
import pytest

from helixrisk.errors import InvalidInputError
from helixrisk.sources.csv_files import read_csv
from helixrisk.sources.csv_records import CsvRecords, compute_quote_states
from helixrisk.sources.tables import Inputs
from helixrisk.staging import scratch
from tests import brute_force
from tests.support import collect_tuples


@pytest.fixture
def split_into(configure, many_partitions):
    """Return a function that sets Spark's input split size in bytes and the Arrow batch size in lines."""

    def apply(size: int, batch_lines: int) -> None:
        file_conf = {
            "spark.sql.files.maxPartitionBytes": str(size),
            "spark.sql.files.openCostInBytes": "1",
        }
        configure(
            file_conf
            | {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_lines)}
        )

    return apply


def generate_edge_case_csv(rng: random.Random, records: int) -> str:
    """Generate CSV text with values that look like records, unbalanced quotes and mixed line endings."""

    def random_field() -> str:
        fragments = rng.choices(
            [
                '""',
                ",",
                "\n",
                "\r\n",
                "\r",
                "\n\n",
                'a,""b"",c\n',
                "é🧬",
                "￿",
                "x" * 30,
            ],
            k=5,
        )
        quoted = '"' + "".join(fragments[: rng.randint(0, 5)]) + '"'
        return rng.choice(
            [
                quoted,
                quoted,
                quoted + 'tail"',
                "",
                "plain",
                '5" tall',
                ' "',
                "\\",
                "\x00",
            ]
        )

    rows = (
        ",".join(random_field() for _ in range(rng.choice([1, 3, 3, 3, 4])))
        for _ in range(records)
    )
    return "".join(
        row + rng.choice(["\n", "\n", "\r\n", "\r", "\n\r\n"])
        for row in ['"A\nB",c,d', *rows]
    )


def reference_rows(*texts: str) -> list[tuple]:
    files = (
        list(filter(None, csv.reader(io.StringIO(text, newline="")))) for text in texts
    )
    records = (record for file in files for record in file[1:])
    return [
        (position, *map(brute_force.as_read, [*row, "", ""][:3]))
        for position, row in enumerate(records, 1)
    ]


def test_quote_states_match_sequential_scan():
    for lines in product(product([False, True], repeat=2), repeat=5):
        for initial_state in (False, True):
            expected = accumulate(
                lines,
                lambda is_open, end_states: end_states[is_open],
                initial=initial_state,
            )
            assert compute_quote_states(
                *np.array(lines).T, initial_state
            ).tolist() == list(expected)


@pytest.mark.parametrize(
    ("size", "batch_lines"),
    [(300, 7), (1 << 20, 10_000)],
    ids=["many splits", "few splits"],
)
def test_rows_and_order_are_independent_of_split_size(
    spark, tmp_path, split_into, size, batch_lines
):
    split_into(size, batch_lines)
    rng = random.Random(1)
    long_record_csv = (
        generate_edge_case_csv(rng, 3) + 'first,"' + "no quote here\n" * 100 + '",last'
    )
    texts = [
        "\n" + generate_edge_case_csv(rng, 300),
        generate_edge_case_csv(rng, 0),
        "",
        long_record_csv,
        generate_edge_case_csv(rng, 20),
    ]
    for i, text in enumerate(texts[:-1]):
        (tmp_path / f"{i}.csv").write_text(
            text, "utf-8-sig" if i == 3 else "utf-8", newline=""
        )
    (tmp_path / "4.csv.gz").write_bytes(gzip.compress(texts[-1].encode()))
    df = read_csv(spark, str(tmp_path), "position")
    assert df.columns == ["position", "a_b", "c", "d"] and collect_tuples(
        df
    ) == reference_rows(*texts)


def test_large_file_is_read_in_parallel_with_minimal_shuffle(
    spark, tmp_path, split_into
):
    split_into(50_000, 10_000)
    (tmp_path / "large.csv").write_text(
        "no,notes,gene\n" + "".join(f'{i},"a\nb\nc","G"\n' for i in range(30_000))
    )
    records = CsvRecords.read(spark, str(tmp_path))
    reassembled_df = (
        records.placed(records.pieces)
        .filter("NOT is_whole")
        .select("position")
        .distinct()
    )
    assert (
        records.splits.count() > 10
        and 0 < reassembled_df.count() <= 2 * records.splits.count()
    )
    assert (
        records.rows()
        .filter("fields[0] = string(position - 1) AND size(fields) = 3")
        .count()
        == 30_000
    )


def test_inputs_are_reusable_across_scratch_contexts(spark, tmp_path):
    (tmp_path / "gene_codes.csv").write_text("name,code\nA,0\n")
    inputs = Inputs(spark, str(tmp_path))
    for _ in range(2):
        with scratch(spark):
            assert collect_tuples(inputs.read("gene_codes")) == [("A", 0)]


@pytest.mark.parametrize(
    ("texts", "message"),
    [
        (['a,b\n1,"open\n2,3\n'], "ends inside a quoted value"),
        (["a,b\n", "b,a\n"], "different"),
        (["\n"], "a header"),
    ],
)
def test_invalid_files_are_rejected(spark, tmp_path, texts, message):
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_text(text)
    with pytest.raises(InvalidInputError, match=message):
        read_csv(spark, str(tmp_path))
