"""Tests for reading inputs and publishing tables."""

import gzip
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from helixrisk.errors import InvalidInputError, MissingInputError
from helixrisk.plans.ingest import hand_over_as_csv, import_genomes, land_files
from helixrisk.sources.batches import AppendTable, UpsertTable, read_batches
from helixrisk.sources.csv_files import read_csv
from helixrisk.sources.literature_answers import (
    failed_responses,
    extract_publication_metadata,
)
from helixrisk.sources.published import (
    new_version,
    publish,
    publish_by_key,
    read_by_key,
    read_published,
)
from helixrisk.sources.tables import Inputs
from helixrisk.staging import shared_folder, staged
from tests import brute_force
from tests.support import (
    BASE_TIMESTAMP,
    write_input_tables,
    create_input_df,
    collect_tuples,
)


def test_csv_headers_are_normalized_and_rows_numbered_in_file_order(spark, tmp_path):
    for name, records in {
        "b.csv": 'C,"x,\n""y"""\n',
        "a.csv": "A, NA \nB,NA\n",
    }.items():
        (tmp_path / name).write_text("Gene,Variant/Haplotypes\n" + records)
    df = read_csv(spark, str(tmp_path), "evidence_no")
    assert df.columns == ["evidence_no", "gene", "variant_haplotypes"]
    assert collect_tuples(df) == [(1, "A", "NA"), (2, "B", ""), (3, "C", 'x,\n"y"')]


def test_read_csv_raises_on_duplicate_headers_or_missing_file(spark, tmp_path):
    (tmp_path / "twice.csv").write_text("gene,pmid,Gene\n1,2,3\n")
    with pytest.raises(InvalidInputError, match="repeats the header names gene"):
        read_csv(spark, str(tmp_path / "twice.csv"))
    with pytest.raises(MissingInputError, match="absent.csv"):
        read_csv(spark, str(tmp_path / "absent.csv"))


def test_csv_round_trip_handles_arbitrary_text(spark, tmp_path, out):
    rng = random.Random(6)
    parts = [
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "\r\n",
        "\n",
        "\r",
        " ",
        "#",
        "NA",
        "é🧬",
        "a",
        "\x00",
        "evidence_no",
        "\t",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 6))) for _ in range(1_500)] + [
        "x" * 100_000,
        None,
    ]
    records = [
        {"evidence_no": i, "gene": text, "gene_frequency": text}
        for i, text in enumerate(texts)
    ]
    round_trip_df = hand_over_as_csv(
        Inputs(spark, write_input_tables(tmp_path, evidence=records)), out
    )
    assert collect_tuples(round_trip_df, "evidence_no", "gene", "gene_frequency") == [
        (i, brute_force.as_read(text), brute_force.as_read(text))
        for i, text in enumerate(texts)
    ]


def test_genome_import_preserves_line_order_across_splits(
    spark, tmp_path, out, configure, many_partitions
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"line {line_no}" for line_no in range(1, 301)]
    genome_dir = tmp_path / "genomes"
    genome_dir.mkdir()
    (genome_dir / "a b.VCF").write_bytes("\r\n".join(lines).encode() + b"\xff")
    (genome_dir / "c.vcf.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    (genome_dir / "c.vcf.idx").write_text("no genome")
    uploads_df = import_genomes(spark, str(genome_dir), out, "x")
    assert collect_tuples(
        uploads_df.join(Inputs(spark, out).read("vcf_lines"), "upload_id"),
        "file_name",
        "line_no",
        "line",
    ) == [
        (name, line_no, line)
        for name in ("a b.VCF", "c.vcf.gz")
        for line_no, line in enumerate(lines, 1)
    ]
    landed_df = land_files(spark, str(genome_dir), out)
    assert collect_tuples(landed_df, "file_name", "content") == sorted(
        (path.name, path.read_bytes()) for path in genome_dir.iterdir()
    )


def test_reads_code_table_from_lookup_json(spark, tmp_path):
    (tmp_path / "lookup.json").write_text('{"genes": ["B", "A"],\n "drugs": ["x"]}')
    inputs = Inputs(spark, gene_codes=str(tmp_path / "lookup.json"))
    assert collect_tuples(inputs.read("gene_codes"), "code", "name") == [
        (0, "B"),
        (1, "A"),
    ]


def test_intermediate_results_are_staged_in_session_directory(spark):
    staging_dir = spark.conf.get("spark.checkpoint.dir", None) or shared_folder(spark)
    assert urlparse(staging_dir).path in staged(spark.range(1)).inputFiles()[0]


def test_input_errors_name_missing_table_or_columns(spark, tmp_path):
    (tmp_path / "scored_predictions.csv").write_text(
        "gene,drug_name,p_first\nA,b,0.5\n"
    )
    with pytest.raises(MissingInputError, match="evidence"):
        Inputs(spark, str(tmp_path)).read("evidence")
    with pytest.raises(InvalidInputError, match="lacks the columns p_tree_b"):
        Inputs(spark, str(tmp_path), {"p_first": "p_tree_a"}).read("scored_predictions")


def test_interrupted_write_keeps_previous_version_published(spark, out):
    publish(spark.range(2), out)
    with pytest.raises(InterruptedError), new_version(spark, out) as version_dir:
        spark.range(9).write.parquet(version_dir)
        raise InterruptedError
    assert read_published(spark, out).count() == 2
    publish(spark.range(3), out)
    assert read_published(spark, out).count() == 3
    assert len(list(Path(out).glob("v*"))) == 3


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_read_by_key_uses_partition_pruning(spark, out, file_format):
    publish_by_key(
        spark.range(100).withColumn("key", col("id") % 10), out, ["key"], file_format
    )
    result_df = read_by_key(spark, out, key=3)
    assert collect_tuples(result_df, "id") == [(value,) for value in range(3, 100, 10)]
    assert (
        "PartitionFilters: [isnotnull(key_bucket"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_append_is_idempotent_on_batch_replay(spark, out):
    table = AppendTable(spark, out, "id bigint")
    assert (table.next_batch(), table.read().count()) == (0, 0)
    for batch_id in (0, 1, 1):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert (table.next_batch(), collect_tuples(table.read())) == (2, [(0,), (1,)])


@pytest.mark.parametrize(("least", "shared"), [(None, 4), ("value", 0)])
def test_compaction_preserves_upserts(spark, out, least, shared):
    table = UpsertTable(spark, out, "key int, value int", ["key"], least, merge_every=2)
    for batch_id in range(5):
        table.write(
            spark.createDataFrame([(batch_id, batch_id), (-1, batch_id)], table.schema),
            batch_id,
        )
    assert collect_tuples(read_batches(spark, out)) == [
        (-1, shared),
        *((batch_id, batch_id) for batch_id in range(5)),
    ]
    assert not any("batch-0000000000" in path for path in table.read().inputFiles())


def test_small_batch_reads_and_compacts_only_affected_bucket(spark, out):
    table = UpsertTable(
        spark, out, "key bigint, value bigint", ["key"], buckets=8, merge_every=2
    )
    table.write(spark.range(400).selectExpr("id AS key", "0L AS value"), 0)
    single_key_df = spark.range(7, 8).selectExpr("id AS key")
    for batch_id in (1, 2, 3):
        table.write(single_key_df.selectExpr("key", f"{batch_id}L AS value"), batch_id)

    written_buckets = {
        path.parent.name for path in Path(out).glob("batch-*[123]/**/*.parquet")
    }
    assert (
        len(written_buckets) == 1
        and {Path(path).parent.name for path in table.read(single_key_df).inputFiles()}
        == written_buckets
    )
    reopened_table = UpsertTable(spark, out, table.schema, ["key"], buckets=3)
    assert collect_tuples(reopened_table.read(single_key_df)) == [(7, 3)]
    assert collect_tuples(read_batches(spark, out)) == [
        (key, 3 * (key == 7)) for key in range(400)
    ]


def test_response_parsing_rejects_malformed_json_and_keeps_last_duplicate_key(spark):
    # Synthetic response bodies, deliberately malformed.
    bodies = [
        '{"result": {"1": {"title": "old"}, "2": {"title": "a", "title": "b"}, "1": {"title": "new"}}}',
        '{"result": {"3": {"title": "dropped"}, "3": null, "4": "{\\"title\\": \\"text\\"}", "5": { }}}',
        '{"result": {"6": {"title": "x"}}} trailing',
        "{'result': {'7': {'title': 'x'}}}",
        '{"result": {"8": {"title": "x"}}',
        '[{"result": {"9": {"title": "x"}}}]',
        '{"result": {"10": {"title": "x"}}}}',
    ]
    records = [
        {
            "response_id": i,
            "fetched_at": BASE_TIMESTAMP,
            "http_status": 200,
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]
    responses_df = create_input_df(spark, "literature_responses", records)
    assert collect_tuples(
        extract_publication_metadata(responses_df), "pmid", "title"
    ) == [("1", "new"), ("2", "b")]
    assert collect_tuples(failed_responses(responses_df), "response_id") == [
        (2,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]
