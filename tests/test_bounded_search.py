"""Test that questions with many terms retrieve the same top records as brute force from few candidates."""

import random
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from helixrisk.operators.bounded_search import SearchBatchSettings
from helixrisk.operators.literature import explode_pmids
from helixrisk.operators.relevance import RecordIndex
from tests import brute_force
from tests.support import collect_tuples

SCHEMA = """row_id string, prediction_no long, weighted_prob double, weighted_pred int, gene string, drug_name string,
    phenotype_category string, phenotype_dominant string, significance string, pmids string"""
QUESTIONS_SCHEMA = (
    "question_id long, message string, route string, scope string, n_records long"
)
DRUGS = [f"d{i:03d}x" for i in range(300)]
CONDITIONS = [f"c{i:02d}x" for i in range(60)]
HOT_IDS = ["11111", "22222"]


def generate_release(
    size: int, n_genes: int, drugs: list[str], levels: int
) -> list[dict]:
    """Generate skewed records: a third have the first gene and a third cite each hot PMID. Few ``levels`` cause ties."""
    rng, records = random.Random(size), []
    for prediction_no in rng.sample(range(10 * size), size):
        probability = rng.randint(0, levels) / levels
        pmids = [pmid for pmid in HOT_IDS if rng.random() < 1 / 3] + list(
            map(str, rng.sample(range(70000, 70400), 2))
        )
        records.append(
            {
                "row_id": f"r{prediction_no}",
                "prediction_no": prediction_no,
                "weighted_prob": probability,
                "weighted_pred": int(probability >= 0.5),
                "gene": f"g{max(0, rng.randrange(-n_genes // 2, n_genes)):04d}x",
                "drug_name": rng.choice(drugs),
                "phenotype_category": rng.choice(
                    ["dosage", "efficacy", "metabolism", "", None]
                ),
                "phenotype_dominant": rng.choice(CONDITIONS),
                "significance": rng.choice(["yes", "no", "unclear"]),
                "pmids": ",".join(pmids[: rng.randint(0, 4)]) or "-",
            }
        )
    return records


def candidates(
    spark, scopes: dict[str, list[dict]], asked: list[tuple[str, str]], **search_options
) -> DataFrame:
    payload = spark.createDataFrame(scopes["all"], SCHEMA)
    members = [
        (scope, record["row_id"])
        for scope, records in scopes.items()
        for record in records
    ]
    questions = [
        (i, message, "stored", scope, len(scopes[scope]))
        for i, (scope, message) in enumerate(asked)
    ]
    return RecordIndex.build(
        payload, explode_pmids(payload).select("row_id", "pmid")
    ).candidates(
        spark.createDataFrame(questions, QUESTIONS_SCHEMA),
        spark.createDataFrame(members, "scope string, row_id string"),
        **search_options,
    )


def assert_top_records_retrieved(
    candidates_df: DataFrame,
    scopes: dict[str, list[dict]],
    asked: list[tuple[str, str]],
) -> Counter:
    """Assert that each question's top two records match brute force, and return the candidate count per question."""
    actual = collect_tuples(
        candidates_df.selectExpr("question_id", "-score", "prediction_no")
    )
    assert len(set(actual)) == len(actual)
    for i, (scope, message) in enumerate(asked):
        expected = sorted(
            (-brute_force.relevance_score(message, record), record["prediction_no"])
            for record in scopes[scope]
        )
        assert [row[1:] for row in actual if row[0] == i][:2] == expected[:2], message[
            :200
        ]
    return Counter(row[0] for row in actual)


@pytest.mark.parametrize(
    "levels", [10_000, 2], ids=["distinct probabilities", "ties everywhere"]
)
def test_message_naming_every_drug_retrieves_few_candidates(
    spark, many_partitions, levels
):
    release = generate_release(30_000, 4_000, DRUGS, levels)
    scopes = {
        "all": release,
        "one drug": [record for record in release if record["drug_name"] == DRUGS[7]],
    }
    all_drugs = " ".join(DRUGS)
    some_genes = " ".join(f"g{i:04d}x" for i in range(1, 200))
    suffixes = [
        "",
        "toxic or safe? no",
        f"{CONDITIONS[3]} dosage yes toxic",
        " ".join(CONDITIONS) + " dosage efficacy metabolism yes no unclear",
        "g0000x safe",
        some_genes,
        " ".join(HOT_IDS),
    ]
    questions = [
        *(("all", f"{all_drugs} {suffix}") for suffix in suffixes),
        ("one drug", f"{all_drugs} no"),
    ]
    questions.append(("all", " or ".join(HOT_IDS)))
    counts = assert_top_records_retrieved(
        candidates(spark, scopes, questions, max_cells=64), scopes, questions
    )
    assert counts[0] < 64 and max(counts.values()) < len(release) / 25


def test_questions_with_the_same_terms_share_one_search(spark, many_partitions):
    # No record has both frequent values, which a search can only determine by scanning one of the two long posting lists.
    overrides = [
        {"phenotype_category": "dosage", "significance": "no"},
        {"phenotype_category": "", "significance": "yes"},
    ]
    release = [
        record | overrides[i % 2]
        for i, record in enumerate(generate_release(600, 40, DRUGS[:9], 100))
    ]
    scopes = {"all": release, "a third": release[::3]}
    terms = "dosage yes"
    distinct = [
        ("all", terms),
        ("a third", terms),
        ("all", f"{terms} safe"),
        ("all", f"{terms} {DRUGS[0]}"),
    ]
    questions = [
        *distinct,
        *(("all", f"Yes{'?' * n_marks} the dosage") for n_marks in range(100)),
    ]
    counts = assert_top_records_retrieved(
        candidates(spark, scopes, questions, max_cells=0), scopes, questions
    )
    assert counts[0] > 100 and {
        counts[i] for i in range(len(distinct), len(questions))
    } == {2}


def test_random_term_combinations_match_brute_force_with_minimum_batch_size(
    spark, many_partitions
):
    rng = random.Random(1)
    release = generate_release(400, 12, DRUGS[:9], 8)
    scopes = {
        "all": release,
        "a half": release[::2],
        "two": release[:2],
        "one": release[:1],
    }
    terms = sorted(
        {record[name] or "?" for record in release for name in list(record)[4:]}
    )
    groups = [
        [term for term in terms if term[0] in first_chars]
        for first_chars in ("g", "d", "c", "7", "12", "emynu")
    ]
    groups.append(["toxic", "safe"])
    messages = [
        " ".join(
            term
            for group in groups
            for term in rng.choices(group, k=rng.choice([0, 0, 1, 2, 6]))
        )
        for _ in range(300)
    ]
    questions = [
        (rng.choice(["all", "a half", *scopes]), message) for message in ["", *messages]
    ]
    candidates_df = candidates(
        spark,
        scopes,
        questions,
        small_analysis=0,
        max_cells=0,
        waves=SearchBatchSettings(first=1, growth=4),
    )
    assert_top_records_retrieved(candidates_df, scopes, questions)


def test_batch_settings_reject_growth_factor_below_two():
    with pytest.raises(ValueError, match="twice as many"):
        SearchBatchSettings(growth=1)
