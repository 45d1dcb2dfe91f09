"""Test split reads of block-gzip (BGZF) genomes against whole-file decompression."""

import gzip
import random
import struct
import zlib
from itertools import pairwise
from pathlib import Path

from pyspark.sql.functions import spark_partition_id

from helixrisk.sources.block_gzip import SplitFiles, split_block_gzip
from helixrisk.sources.raw_files import read_genome_lines, list_genome_uploads
from tests import brute_force
from tests.support import collect_tuples


def compress_member(text: bytes, level: int = 6) -> bytes:
    compressed = zlib.compress(text, level, wbits=-15)
    header = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x06\0BC\x02\0" + struct.pack(
        "<H", len(compressed) + 25
    )
    return header + compressed + struct.pack("<II", zlib.crc32(text), len(text))


def compress_block_gzip(text: bytes, rng: random.Random, n_offsets: int) -> bytes:
    """Compress ``text`` into members split at random, possibly repeated offsets, ending with the empty EOF member."""
    offsets = sorted(rng.choices(range(len(text) + 1), k=n_offsets))
    return b"".join(
        compress_member(text[start:end])
        for start, end in pairwise([0, *offsets, len(text), len(text)])
    )


def generate_edge_case_text(rng: random.Random, n_fragments: int) -> bytes:
    # Synthetic data: mixed line endings, multibyte characters, an invalid UTF-8 byte and lines longer than a split.
    fragments = [
        b"\n",
        b"\r",
        b"\r\n",
        b"\t",
        b"rs1",
        "é🧬".encode(),
        b"\xff",
        rng.randbytes(150).hex().encode(),
    ]
    return b"".join(rng.choices(fragments, [5, 5, 5, 5, 5, 5, 1, 1], k=n_fragments))


def split(
    spark, directory: Path, contents: list[bytes], split_bytes: int
) -> SplitFiles:
    paths = [directory / f"genome {i}.vcf.gz" for i in range(len(contents))]
    files = [
        (i, path.as_uri(), path.write_bytes(contents[i]))
        for i, path in enumerate(paths)
    ]
    return split_block_gzip(
        spark.createDataFrame(files, "file_id long, uri string, length long"),
        split_bytes,
    )


def test_lines_and_line_numbers_are_independent_of_member_and_split_boundaries(
    spark, tmp_path
):
    rng = random.Random(1)
    texts = [
        b"",
        b"\r",
        b"\n\n",
        b"no end",
        b"\r\n" * 30,
        *(generate_edge_case_text(rng, 60) for _ in range(4)),
    ]
    result = split(
        spark,
        tmp_path,
        [compress_block_gzip(text, rng, min(len(text), 25)) for text in texts],
        90,
    )
    assert sorted(result.file_ids) == list(range(len(texts)))
    assert collect_tuples(result.lines) == [
        (i, line_no, line)
        for i, text in enumerate(texts)
        for line_no, line in enumerate(text.splitlines(), 1)
    ]


def test_large_genome_is_read_in_parallel_without_shuffling_lines(spark, tmp_path):
    text = b"".join(
        b"1\t%d\trs%d\tA\tC\t.\t.\t%s\r\n" % (i, i, b"." * 200)
        for i in range(1, 100_001)
    )
    content = b"".join(
        compress_member(text[offset : offset + 65_280])
        for offset in range(0, len(text), 65_280)
    )
    lines = split(spark, tmp_path, [content], len(content) // 6 + 1).lines
    partition_counts = collect_tuples(
        lines.groupBy(spark_partition_id()).count(), "count"
    )
    assert (
        len(partition_counts) == 6
        and sum(count for (count,) in partition_counts) == 100_000
    )
    assert lines.filter(
        r"split_part(string(line), '\t', 2) != string(line_no) OR NOT endswith(line, '.')"
    ).isEmpty()
    assert (
        "Exchange"
        not in lines._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("MapInArrow")[0]
    )


def test_file_with_invalid_or_ambiguous_members_is_not_split(spark, tmp_path):
    rng = random.Random(2)
    text = generate_edge_case_text(rng, 150)
    valid = compress_block_gzip(text, rng, 8)
    # Synthetic failure cases: plain gzip, mixed block and plain gzip, truncation, a corrupted byte and nested members.
    corrupted = valid[:200] + bytes([valid[200] ^ 1]) + valid[201:]
    invalid = [
        gzip.compress(text),
        valid + gzip.compress(text),
        valid[:-40],
        corrupted,
        compress_member(valid, level=0),
    ]
    assert split(spark, tmp_path, [valid, *invalid], 250).file_ids == [0]


def test_file_unreadable_by_executors_is_not_split(spark):
    files = spark.createDataFrame(
        [(1, "elsewhere://store/a.vcf.gz", 500)],
        "file_id long, uri string, length long",
    )
    result = split_block_gzip(files, 200)
    assert (result.file_ids, result.lines.count()) == ([], 0)


def test_mixed_format_directory_returns_same_rows_with_and_without_splitting(
    spark, tmp_path
):
    rng = random.Random(3)
    text = generate_edge_case_text(rng, 300)
    with_bom = compress_block_gzip("\N{BYTE ORDER MARK}".encode() + text, rng, 20)
    for name, content in {
        "a b%.vcf.gz": with_bom,
        "c.vcf.gz": gzip.compress(text),
        "d.vcf": text,
    }.items():
        (tmp_path / name).write_bytes(content)
    names = sorted(path.name for path in tmp_path.iterdir())
    expected = [
        (name, *line)
        for name in names
        for line in enumerate(brute_force.parse_genome_lines("plain", text), 1)
    ]
    for split_bytes in (200, len(with_bom)):
        lines = list_genome_uploads(spark, str(tmp_path)).join(
            read_genome_lines(spark, str(tmp_path), split_bytes), "upload_id"
        )
        assert collect_tuples(lines, "file_name", "line_no", "line") == expected


def test_split_file_is_not_also_decompressed_by_spark_reader(
    spark, tmp_path, monkeypatch
):
    path = tmp_path / "a b.vcf.gz"
    content = compress_block_gzip(b"line\n" * 50, random.Random(4), 10)

    def split_then_corrupt(*args) -> SplitFiles:
        result = split_block_gzip(*args)
        path.write_bytes(b"x" * len(content))
        return result

    path.write_bytes(content)
    monkeypatch.setattr(
        "helixrisk.sources.raw_files.split_block_gzip", split_then_corrupt
    )
    lines = read_genome_lines(spark, str(tmp_path), 200)
    path.write_bytes(content)
    assert lines.count() == 50


def test_small_splits_share_partitions(spark, tmp_path):
    result = split(
        spark,
        tmp_path,
        [compress_block_gzip(b"line\n" * 300, random.Random(5), 10)],
        100,
    )
    assert result.lines.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert collect_tuples(result.lines, "line_no", "line") == [
        (line_no, b"line") for line_no in range(1, 301)
    ]
