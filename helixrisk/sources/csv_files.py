"""Round-trip-safe CSV: all columns stay strings, and quotes, line breaks and row order are preserved."""

import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from helixrisk.errors import InvalidInputError, MissingInputError
from helixrisk.functions.expressions import quoted
from helixrisk.functions.text import as_read
from helixrisk.sources import filesystem
from helixrisk.sources.csv_records import CsvRecords, unquoted

# RFC 4180 quoting. Spark's defaults would escape with backslashes and trim values on write.
_QUOTE_OPTIONS = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}
WRITE_OPTIONS = {
    **_QUOTE_OPTIONS,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# For the library's own output: each file was written by a single task, so a single task can read it back.
READ_OPTIONS = {**_QUOTE_OPTIONS, "multiLine": "true", "enforceSchema": "false"}


def plain_name(header: str) -> str:
    """A header such as ``Variant/Haplotypes`` as a column name: ``variant_haplotypes``."""
    return re.sub(r"\W+", "_", header.strip().lower()).strip("_")


def _parse_header(records: CsvRecords, path: str) -> list[str]:
    headers_df = records.headers().selectExpr(
        f"transform(fields, field -> lower({unquoted.sql('field')}))"
    )
    headers = [header for (header,) in headers_df.distinct().take(2)]
    if len(headers) > 1:
        raise InvalidInputError(f"The files in {path} have different headers")
    if not headers or not all(headers[0]):
        raise InvalidInputError(f"{path} needs a header that names every column")
    column_names = list(map(plain_name, headers[0]))
    duplicates = [name for name, count in Counter(column_names).items() if count > 1]
    if duplicates:
        raise InvalidInputError(
            f"{path} repeats the header names {', '.join(duplicates)}"
        )
    return column_names


def read_csv(
    spark: SparkSession, path: str, position_col: str | None = None
) -> DataFrame:
    """Read a CSV file of any size, or a folder of files with the same header, as strings normalized by ``as_read``.

    Short records are padded with empty strings and long ones are truncated. If ``position_col`` is given and the files
    lack that column, it is added as a row number in file order, because the jobs break ties by source order.
    """
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"No CSV input at {path}")
    records = CsvRecords.read(spark, path)
    column_names = _parse_header(records, path)
    value_exprs = (
        f"{unquoted.sql(f'get(fields, {i})')} AS value_{i}"
        for i in range(len(column_names))
    )
    # The inline generator stops downstream filters from reparsing the record for every column they reference.
    parsed_df = records.rows().selectExpr(
        "position", f"inline(array(struct({', '.join(value_exprs)})))"
    )
    position_exprs = (
        [f"position AS {quoted(position_col)}"]
        if position_col and position_col not in column_names
        else []
    )
    column_exprs = (
        f"{as_read.sql(f'value_{i}')} AS {quoted(name)}"
        for i, name in enumerate(column_names)
    )
    return parsed_df.selectExpr(*position_exprs, *column_exprs)
