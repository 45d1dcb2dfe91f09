"""Test the CLI end to end, from CSV files with source-specific headers to an export."""

import hashlib
import inspect
from pathlib import Path

import pytest

from helixrisk import cli
from helixrisk.operators.cards import build_nested_records
from helixrisk.operators.frames import with_text_columns
from helixrisk.operators.payload import EVIDENCE_DETAILS
from helixrisk.sources.batches import COMPACTION_INTERVAL, read_batches
from helixrisk.sources.published import read_published
from tests.support import write_input_tables, score, collect_tuples

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_required_parameter_has_a_flag(command, capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([command, "--help"])
    usage = capsys.readouterr().out.lower()
    required = [
        name
        for name, param in inspect.signature(cli.COMMANDS[command]).parameters.items()
        if param.default is param.empty
    ]
    assert all(name.removesuffix("s") in usage for name in required if name != "spark")


def test_stages_run_end_to_end_from_csv_files(spark, tmp_path, out):
    (tmp_path / "scores.csv").write_text(
        "Gene,drug_name,p_first,p_tree_b,p_net,y_tree_a,y_tree_b,y_net\ntpmt,thio/x,0.9,0.2,0.3,1,0,0\n"
    )
    (tmp_path / "evidence.csv").write_text(
        'Gene,drug_norm,PMID,Sentence\ntpmt,thio/x,12345; 67890,"Seen, twice"\n'
    )
    common_args = f"--data {tmp_path} --input scored_predictions={tmp_path}/scores.csv --rename p_first=p_tree_a --out {out}"
    for command in (
        "finalize --weights 0.5 0.25 0.25",
        f"add-literature --payload {out}/payload",
        f"summarise --payload {out}/payload_with_literature",
        f"verify --payload {out}/payload_summarised",
        f"export --payload {out}/payload_summarised --gene TPMT --drug thio/X",
    ):
        assert cli.main(f"{command} {common_args}".split()) == 0
    assert collect_tuples(
        read_published(spark, f"{out}/export_tpmt_thio_x", "csv"),
        "summary",
        "best_title",
    ) == [
        (
            "The DNA analysis is complete. Our ensemble model indicates that TPMT is likely to exhibit a toxic "
            "response when Thio/X is administered, underscoring our pipeline's consolidated judgement. "
            "Per-model probabilities — A 90.00%, B 20.00%, Net 30.00%; Ensemble 57.50% (decision: toxic). "
            "Per-model decisions — A toxic, B non-toxic, Net non-toxic; Ensemble toxic. "
            "Evidence identifiers (PMID): 12345, 67890.",
            "Seen, twice",
        )
    ]


def test_exit_codes(spark, tmp_path, out):
    payload = tmp_path / "payload.csv"
    payload.write_text(
        "gene,drug_name,summary,weighted_prob,weighted_pred\nA,x,,0.7,1.0\nA,y,,oops,\n"
    )
    assert (
        cli.main(f"verify --payload {payload} --out {out}".split())
        == cli.VERIFICATION_FAILED
    )
    assert (
        cli.main(f"export --payload {payload} --gene nope --out {out}".split())
        == cli.BAD_INPUT
    )
    assert cli.main(f"release --data {tmp_path} --out {out}".split()) == cli.BAD_INPUT
    assert cli.main(f"export --payload {payload} --gene a --out {out}".split()) == 0
    assert collect_tuples(
        read_published(spark, f"{out}/export_a_toxic", "csv"), "drug_name"
    ) == [("x",)]


def test_handles_csv_payload_with_blank_ids_fractional_flags_and_separator_only_pmids(
    spark, tmp_path, out
):
    (tmp_path / "payload.csv").write_text(
        "row_id,gene,drug_name,pmids,weighted_prob,weighted_pred,p_tree_a,p_tree_b,p_net,y_tree_a,y_tree_b,y_net\n"
        ",A,x,; |,0.7,0.6,0.7,0.7,0.7,0.5,1.5,1\n"
        "own,A,y,,0.3,0.4,0.3,0.3,0.3,0,0,0\n"
    )
    (tmp_path / "evidence.csv").write_text("gene,drug_name,pmid\nA,x,12345\n")
    for command in (
        f"add-literature --payload {tmp_path}/payload.csv",
        f"summarise --payload {tmp_path}/payload.csv",
        f"export --payload {out}/payload_summarised --gene a",
    ):
        assert cli.main(f"{command} --data {tmp_path} --out {out}".split()) == 0

    enriched = read_published(spark, f"{out}/payload_with_literature")
    assert collect_tuples(enriched, "pmids", "row_id") == [
        ("-", "own"),
        ("12345", hashlib.sha1(b"A||x").hexdigest()[:16]),
    ]
    ((summary,),) = collect_tuples(
        read_published(spark, f"{out}/export_a_toxic", "csv"), "summary"
    )
    assert summary.endswith(
        "A non-toxic, B toxic, Net toxic; Ensemble non-toxic. Evidence identifiers (PMID): -."
    )
    summarised = with_text_columns(
        read_published(spark, f"{out}/payload_summarised"), EVIDENCE_DETAILS
    )
    assert collect_tuples(build_nested_records(summarised), "drug", "decisions.*") == [
        ("x", 1, 0, 2, 1),
        ("y", 0, 0, 0, 0),
    ]


def test_query_command_publishes_result(spark, data_dir, out):
    assert (
        cli.main(
            f"query model_agreement --data {data_dir} --out {out} --file-format json".split()
        )
        == 0
    )
    assert not read_published(spark, f"{out}/model_agreement", "json").isEmpty()


def test_stream_expires_superseded_batches(spark, tmp_path, out):
    for i in range(COMPACTION_INTERVAL + 1):
        data_dir = write_input_tables(
            tmp_path / "tables", scored_predictions=[score(i, "A", "x", i / 10)]
        )
    assert (
        cli.main(
            f"stream-best --data {data_dir} --out {out} --files-per-batch 1 --expire-after 2".split()
        )
        == 0
    )
    assert len(list(Path(out, "best_predictions").glob("batch-*"))) == 2
    assert collect_tuples(
        read_batches(spark, f"{out}/best_predictions"), "n_predictions"
    ) == [(COMPACTION_INTERVAL + 1,)]
    assert cli.main(f"list-superseded --out {out}".split()) == 0
    assert read_published(spark, f"{out}/reports/superseded", "csv").isEmpty()
