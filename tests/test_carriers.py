"""Test per-sample carrier findings against hand-computed results. All genomes are synthetic."""

from helixrisk.operators.carriers import extract_carried_tokens
from helixrisk.operators.findings import TokenSieve
from helixrisk.plans.analysis import analyse_carriers
from helixrisk.queries import genomes_sql
from helixrisk.sources.published import read_by_key
from helixrisk.sources.tables import Inputs
from tests.support import (
    assert_same_rows,
    write_input_tables,
    create_input_df,
    rows,
    score,
    sql_rows,
    collect_tuples,
)

# Maps each gene to the (variant, allele) in its evidence record.
CURATED = {
    "SITE": ("rs1", ""),
    "CHANGE": ("1:5:a>T", ""),
    "STAR": ("", "star*2"),
    "BOTH": ("rs9", "STAR*3"),
}


def line(line_no: int, ids: str, alt: str, *samples: str) -> dict:
    fields = ["chr1", "5", ids, "A", alt, ".", ".", ".", "GT", *samples]
    return {"upload_id": 1, "line_no": line_no, "line": "\t".join(fields)}


def test_each_sample_carries_only_alleles_from_its_own_genotype_calls(
    spark, tmp_path, out
):
    duplicated_line = line(
        1,
        "rs1",
        "C, t",
        "0/1",
        "2|02:9",
        "1/2/ 2",
        "0/0:1",
        "./3",
        "1.0/+1/99999999999",
        "rs1",
    )
    lines = [
        duplicated_line,
        duplicated_line,
        line(2, "rs1", "G", "1/0"),
        line(
            3, "rs9", "STAR*3", "0", "0", "0", "star*2|STAR*2:STAR*3", "1/STAR*3", "1"
        ),
        line(4, "rs9", "STAR*2"),
        line(5, "rs1", "", "0", "0", "0", "0", "0", "0", "1") | {"upload_id": 2},
    ]
    data_dir = write_input_tables(
        tmp_path,
        vcf_lines=lines,
        scored_predictions=[score(i, gene, "x", 0.9) for i, gene in enumerate(CURATED)],
        evidence=[
            {
                "evidence_no": i,
                "gene": gene,
                "drug_name": "x",
                "variant_haplotypes": variant,
                "alleles": allele,
            }
            for i, (gene, (variant, allele)) in enumerate(CURATED.items())
        ],
    )
    findings = analyse_carriers(Inputs(spark, data_dir), out)
    assert collect_tuples(findings, "upload_id", "sample_no", "gene", "copies") == [
        (1, 1, "SITE", 1),
        (1, 2, "CHANGE", 2),
        (1, 2, "SITE", 2),
        (1, 3, "CHANGE", 2),
        (1, 3, "SITE", 3),
        (1, 4, "STAR", 2),
        (1, 5, "BOTH", 2),
        (1, 6, "BOTH", 1),
        (2, 7, "SITE", 1),
    ]
    assert_same_rows(
        rows(findings), sql_rows(data_dir, genomes_sql.SAMPLE_CARRIER_FINDINGS)
    )
    assert collect_tuples(
        read_by_key(spark, f"{out}/carriers", upload_id=1, sample_no=4), "gene"
    ) == [("STAR",)]


def test_filters_to_curated_tokens_before_exploding_samples(spark):
    lines = create_input_df(
        spark, "vcf_lines", [line(i, f"rs{i}", "C", *["1/1"] * 500) for i in range(200)]
    )
    carried = extract_carried_tokens(
        lines, TokenSieve.of(spark.createDataFrame([("RS7",)], "token string")).stored()
    )
    plan = carried._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and plan.index(
        "posexplode(samples"
    ) < plan.index("BroadcastHashJoin")
    assert collect_tuples(carried.groupBy("token").count()) == [("RS7", 1_000)]
