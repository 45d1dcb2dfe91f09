"""Parallel record parsing for multiline CSV files.

Spark reads such a file in one task, because a task starting mid-file cannot know whether it is inside quotes. This
module reads each split once and parses it speculatively for both initial quote states. Each outcome is reduced to a
small summary, and a prefix scan over a file's summaries gives every split its actual initial state and record offset.
Only the lines of the few records near split boundaries are shuffled for reassembly; row numbering needs no shuffle.

A quote opens a value only at the start of a field, so the one in ``5" tall`` is literal text. LF, CR and CRLF end a
record outside quotes and are preserved inside them. Empty lines are skipped. Splits begin after an LF, so a compressed
file, or one whose lines all end in a bare CR, is still read by one task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    lag,
    last,
    max_by,
    sort_array,
    struct,
    zeroifnull,
)

from helixrisk.errors import InvalidInputError
from helixrisk.functions.expressions import column_function, literal, sql_literal_list
from helixrisk.operators.joins import skew_safe_join
from helixrisk.operators.ranking import with_running_totals
from helixrisk.staging import staged

_QUOTED_FIELD = r'"((?:[^"]++|"")*+)"([^,]*+)'
_FIELD = rf'{_QUOTED_FIELD}|(?!")[^,]*+'
_COMPLETE_RECORD_PATTERN = literal(rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z")
_LINE_ENDS = sql_literal_list("\n", "\r", "\r\n")
_SPLIT_KEYS = ["file", "block"]


@column_function
def raw_fields(record: str) -> str:
    """Split a record into its raw fields, preserving quotes."""
    quote_aware_split = (
        f"regexp_extract_all(concat({record}, ','), {literal(f'({_FIELD}),')}, 1)"
    )
    return f"if(contains({record}, '\"'), {quote_aware_split}, split({record}, ','))"


@column_function
def unquoted(field: str) -> str:
    """Unquote a field returned by :func:`raw_fields`, keeping any text after the closing quote."""
    content, suffix = (
        f"regexp_extract({field}, {literal(_QUOTED_FIELD)}, {group})"
        for group in (1, 2)
    )
    return f"""if(startswith({field}, '"'), concat(replace({content}, '""', '"'), {suffix}), {field})"""


def compute_quote_states(
    if_closed: np.ndarray, if_open: np.ndarray, starts_open: bool
) -> np.ndarray:
    """Return whether a quote is open before the first line and after each line.

    ``if_closed`` and ``if_open`` give each line's end state for either start state. A line preserves the state, toggles
    it, or resets it to a fixed value, so each state is the last reset value XOR the parity of the toggles since then.
    """
    toggle_parity = np.cumsum(np.append(False, if_closed & ~if_open)) % 2 == 1
    is_reset = np.append(True, if_closed == if_open)
    last_reset_index = np.maximum.accumulate(
        np.where(is_reset, np.arange(len(is_reset)), 0)
    )
    return (np.append(starts_open, if_closed) ^ toggle_parity)[
        last_reset_index
    ] ^ toggle_parity


def _rebatch_by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches at split boundaries, since one task may read several splits."""
    for batch in filter(len, batches):
        split_changed = pc.or_(
            *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _SPLIT_KEYS)
        )
        boundaries = np.flatnonzero(split_changed.to_numpy(zero_copy_only=False)) + 1
        yield from (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )


def _build_record_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate lines whose break is quoted under both initial states, and attach the parser state for each case."""
    for _, split_batches in groupby(
        _rebatch_by_split(batches),
        lambda batch: [batch[name][0].as_py() for name in _SPLIT_KEYS],
    ):
        lines_read, carry = 0, {"if_closed": (False, 0), "if_open": (True, 0)}
        for lines in split_batches:
            *end_states, is_nonempty = (
                lines[name].to_numpy(zero_copy_only=False)
                for name in (*carry, "is_filled")
            )
            states = {
                name: compute_quote_states(*end_states, is_open)
                for name, (is_open, _) in carry.items()
            }
            offsets = np.flatnonzero(
                np.concatenate(
                    [[True], ~(states["if_closed"] & states["if_open"])[1:-1], [True]]
                )
            )
            columns = {name: lines[name].take(offsets[:-1]) for name in _SPLIT_KEYS} | {
                "place": lines_read + offsets[:-1]
            }
            columns["text"] = pc.binary_join(
                pa.ListArray.from_arrays(offsets.astype(np.int32), lines["text"]), ""
            )
            for name, state in states.items():
                record_counts = carry[name][1] + np.cumsum(is_nonempty & ~state[1:])
                state_fields = {
                    "continues": state[offsets[:-1]],
                    "is_open": state[offsets[1:]],
                    "ended": record_counts[offsets[1:] - 1],
                }
                columns[name], carry[name] = pa.record_batch(
                    state_fields
                ).to_struct_array(), (state[-1], record_counts[-1])
            lines_read += len(lines)
            yield pa.record_batch(columns)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their terminators. ``if_closed`` and ``if_open`` flag ending inside quotes, by start state."""
    split_on_cr = r"if(contains(left(line, length(line) - 2), '\r'), split(line, r'(?<=\r)(?!\n)'), array(line))"
    metadata_exprs = (
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
    )
    return (
        spark.read.text(path, lineSep="\n")
        .selectExpr(*metadata_exprs, r"concat(make_valid_utf8(value), '\n') AS line")
        .selectExpr(*_SPLIT_KEYS, f"explode({split_on_cr}) AS text")
        .selectExpr(
            "*",
            f"text NOT IN ({_LINE_ENDS}) AS is_filled",
            f"contains(text, '\"') AND text NOT RLIKE {_COMPLETE_RECORD_PATTERN} AS if_closed",
            f"NOT contains(text, '\"') OR concat('\"', text) NOT RLIKE {_COMPLETE_RECORD_PATTERN} AS if_open",
        )
    )


def _compute_split_states(fragments: DataFrame) -> DataFrame:
    """Compute each split's ``starts_open``, ``ends_open``, ``records_before`` (within its file) and ``earlier_rows``.

    Applies the logic of :func:`compute_quote_states` to a file's splits, one row per split. ``earlier_rows`` counts the
    data rows in all preceding files.
    """
    final_states = (
        max_by(name, "place").alias(name) for name in ("if_closed", "if_open")
    )
    running_window = Window.partitionBy("file").orderBy("block")
    reset_state = expr(
        "if(if_closed.is_open = if_open.is_open, int(if_closed.is_open) + flips, NULL)"
    )
    splits = (
        fragments.groupBy(_SPLIT_KEYS)
        .agg(*final_states)
        .withColumn(
            "flips",
            expr("count_if(if_closed.is_open AND NOT if_open.is_open)").over(
                running_window
            ),
        )
        .withColumn(
            "ends_open",
            (zeroifnull(last(reset_state, True).over(running_window)) + col("flips"))
            % 2
            == 1,
        )
        .withColumn("starts_open", lag("ends_open", 1, False).over(running_window))
        .withColumn("records", expr("if(starts_open, if_open.ended, if_closed.ended)"))
        .withColumn(
            "records_before", F.sum("records").over(running_window) - col("records")
        )
    )
    data_row_count = expr("records - int(records_before = 0 AND records > 0)")
    earlier_rows = "rows - greatest(records_before + records - 1, 0) AS earlier_rows"
    totals_df = with_running_totals(splits, [], _SPLIT_KEYS, {"rows": data_row_count})
    return totals_df.selectExpr(
        *_SPLIT_KEYS, "starts_open", "ends_open", "records_before", earlier_rows
    )


@dataclass(frozen=True)
class CsvRecords:
    """The staged result of one pass over CSV files: record fragments (``pieces``) and per-split state (``splits``)."""

    pieces: DataFrame
    splits: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "CsvRecords":
        """Read a file or folder. An unterminated quote raises an error before its unbounded record is assembled."""
        state_type = "struct<continues: boolean, is_open: boolean, ended: bigint>"
        schema = f"file string, block bigint, place bigint, text string, if_closed {state_type}, if_open {state_type}"
        fragments = staged(
            _read_lines(spark, path).mapInArrow(_build_record_fragments, schema)
        )
        splits = staged(_compute_split_states(fragments))
        file_end_states = splits.groupBy("file").agg(
            max_by("ends_open", "block").alias("ends_open")
        )
        if unterminated := file_end_states.filter("ends_open").first():
            raise InvalidInputError(f"{unterminated.file} ends inside a quoted value")
        return cls(fragments, splits)

    def placed(self, fragments: DataFrame) -> DataFrame:
        """Add each fragment's per-file ``record_no``, global row ``position``, and ``is_whole`` (a complete record)."""
        return (
            skew_safe_join(fragments, self.splits, _SPLIT_KEYS)
            .selectExpr("*", "inline(array(if(starts_open, if_open, if_closed)))")
            .filter(f"is_open OR text NOT IN ({_LINE_ENDS})")
            .withColumn("record_no", expr("records_before + ended + int(is_open)"))
            .withColumn("position", expr("earlier_rows + record_no - 1"))
            .selectExpr(
                *_SPLIT_KEYS,
                "record_no",
                "position",
                "place",
                "text",
                "NOT (continues OR is_open) AS is_whole",
            )
        )

    def headers(self) -> DataFrame:
        """Return the :func:`raw_fields` of each file's first record, as ``fields``."""
        header_candidates = self.pieces.filter(
            "if_closed.ended <= 1 OR if_open.ended <= 1"
        )
        return _assemble_records(
            self.placed(header_candidates).filter("record_no = 1")
        ).select("fields")

    def rows(self) -> DataFrame:
        """Return the :func:`raw_fields` of each data record, as ``fields``, with a 1-based ``position`` in file order."""
        return _assemble_records(self.placed(self.pieces).filter("record_no > 1"))


def _assemble_records(fragments: DataFrame) -> DataFrame:
    text = array_join(
        sort_array(collect_list(struct("block", "place", "text")))["text"], ""
    ).alias("text")
    reassembled_df = (
        fragments.filter("NOT is_whole")
        .groupBy("file", "position")
        .agg(text)
        .drop("file")
    )
    records_df = (
        fragments.filter("is_whole")
        .select(reassembled_df.columns)
        .union(reassembled_df)
    )
    stripped_df = records_df.selectExpr(
        "position",
        r"left(text, length(text) - if(endswith(text, '\r\n'), 2, 1)) AS record",
    )
    return stripped_df.select("position", raw_fields("record").alias("fields"))
