"""Test the genome-to-evidence join when many rows on both sides share a token."""

import re

import pytest

from helixrisk.operators.cohort import MATCHES_PER_TASK, count_evidence_matches
from tests.support import collect_tuples


@pytest.mark.parametrize("per_task", [MATCHES_PER_TASK, 200])
def test_matches_are_counted_without_shuffling_exploded_rows(spark, per_task):
    ids_expr = "concat(if(id % 3 > 0, 'rs1;', ''), if(id % 3 < 2, 'G*2', ''))"
    lines_df = spark.range(30).selectExpr(
        "id AS upload_id",
        "1L AS line_no",
        rf"concat('1\t5\t', {ids_expr}, '\tA\tC\t.\t.\t.') AS line",
    )
    # Each pair has three rows: variant only, both tokens, and allele only (under a different gene).
    evidence_df = spark.range(60).selectExpr(
        "id AS evidence_no",
        "string(id DIV 3) AS row_id",
        "if(id % 3 = 2, 'H', 'G') AS gene",
        "if(id % 3 < 2, 'rs1', NULL) AS variant_haplotypes",
        "if(id % 3 > 0, 'G*2', NULL) AS alleles",
        "string(id % 3) AS evidence_strength_num",
        "'1' AS pmid_n",
    )
    matches_df = count_evidence_matches(lines_df, evidence_df, per_task)
    plan = matches_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall("Exchange|Generate", plan)[:3] == [
        "Generate",
        "Generate",
        "Exchange",
    ]
    expected_counts = [(0, 2, 2), (2, 2, 3), (2, 0, 2)]
    assert collect_tuples(matches_df) == sorted(
        (
            upload_id,
            str(pair_id),
            *expected_counts[upload_id % 3],
            3 * pair_id + (1 if upload_id % 3 == 2 else 2),
        )
        for upload_id in range(30)
        for pair_id in range(20)
    )
