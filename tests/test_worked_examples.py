"""Tests for the cohort and profile reports on a small dataset with hand-computed expected results."""

import pytest

from helixrisk.queries import genomes, quality
from tests.support import write_input_tables, score, collect_tuples

EVIDENCE_COLUMNS = "gene drug_name variant_haplotypes alleles pmid pmid_n evidence_strength_num significance".split()
EVIDENCE = [
    ("A", "x", "rs1", "A*2", "11111; 22222", "2", "1", "yes"),
    ("A", "x", " RS1 ", None, "22222", "many", "3", "No"),
    ("A", "y", "rs1", "NA", "123", " none ", None, "yes"),
    ("C", "x", "rs2", "", None, "NaN", "2", None),
    (None, "x", "rs3", None, None, None, None, None),
]
# (upload ID, rsID, gene) for each VCF line.
CALLS = [
    (1, "rs1", "A"),
    (1, "rs1", "C"),
    (2, "rs1", "C"),
    (3, "rs9", "D"),
    (4, "rs3", "A"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("worked"),
        evidence=[
            dict(zip(EVIDENCE_COLUMNS, row, strict=True), evidence_no=i)
            for i, row in enumerate(EVIDENCE, 1)
        ],
        vcf_lines=[
            {
                "upload_id": upload_id,
                "line_no": i,
                "line": f"1\t5\t{rs_id}\tG\tT\t.\t.\tGENE={gene}",
            }
            for i, (upload_id, rs_id, gene) in enumerate(CALLS)
        ],
        scored_predictions=[score(1, "a", "x", 0.9)],
    )


def test_variant_frequency_counts_distinct_genomes(spark, folder):
    assert collect_tuples(genomes.cohort_variant_frequency(spark, folder)) == [
        ("allele", "A*2", 1, 1, 0, 0.0),
        ("variant", "RS1", 3, 2, 2, 0.5),
        ("variant", "RS2", 1, 1, 0, 0.0),
    ]


def test_uncovered_genes_are_ranked_by_genome_count(spark, folder):
    assert collect_tuples(genomes.uncovered_genes(spark, folder)) == [
        ("C", 2, 1, 1),
        ("D", 1, 0, 2),
    ]


def test_pair_profile_reports_conflicts_and_strongest_evidence(spark, folder):
    assert collect_tuples(
        quality.evidence_pair_profile(spark, folder).drop("row_id")
    ) == [
        ("A", "x", 2, 1, 2, 3000.0, 1, 2, True),
        ("A", "y", 1, 3, 3, 0.0, 1, 0, False),
        ("C", "x", 1, 4, 4, 2000.0, 1, 0, False),
    ]


def test_column_profile_distinguishes_null_empty_and_blank(spark, folder):
    profile_df = quality.evidence_column_profile(spark, folder).filter(
        "column_name IN ('pmid_n', 'variant_haplotypes')"
    )
    assert collect_tuples(profile_df) == [
        ("pmid_n", 5, 1, 2, 3, 0, 1, 2, 4),
        ("variant_haplotypes", 5, 0, 0, 0, 1, 0, 4, 3),
    ]
