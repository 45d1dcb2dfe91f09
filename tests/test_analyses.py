"""Test upload and question queries, and the outputs of the analysis jobs, against the brute-force reference."""

import pytest

from helixrisk.operators.answers import (
    filter_answerable,
    filter_referenced_uploads,
    route_questions,
)
from helixrisk.operators.relevance import MAX_CELLS
from helixrisk.operators.uploads import REGISTER_COLUMNS
from helixrisk.plans import analysis
from helixrisk.plans.questions import AnswerDesk, answer_questions
from helixrisk.queries import genomes_sql, questions
from helixrisk.sources.published import read_by_key, read_published
from tests import brute_force
from tests.support import assert_same_rows, only, rows, sql_rows, collect_tuples


def top_records(data_dir: str) -> list[dict]:
    return [
        {"question_id": answer["question_id"], "rank": rank, **record}
        for answer in brute_force.answers(data_dir)
        for rank, record in enumerate(answer["top"], 1)
    ]


def citations(data_dir: str) -> list[dict]:
    return [
        {"question_id": answer["question_id"], "position": position, **citation}
        for answer in brute_force.answers(data_dir)
        for position, citation in enumerate(answer["citations"], 1)
    ]


def stored_uploads(data_dir: str) -> list[dict]:
    return [
        upload
        for upload in brute_force.analyses(data_dir).values()
        if upload["route"] == "stored"
    ]


def assert_detected_variants(spark, data_dir: str, out: str) -> None:
    vcf_ids = {
        upload["upload_id"]
        for upload in brute_force.analyses(data_dir).values()
        if upload["route"] == "vcf"
    }
    expected = [
        row
        for row in sql_rows(data_dir, genomes_sql.VCF_VARIANT_SIGNALS)
        if row["upload_id"] in vcf_ids
    ]
    variants = (
        read_published(spark, f"{out}/detected_signals")
        .filter("kind = 'variant'")
        .drop("kind")
    )
    assert_same_rows(rows(variants), expected)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (questions.drug_name_match, stored_uploads),
        (questions.question_routing, brute_force.answers),
        (questions.question_top_records, top_records),
        (questions.answer_citations, citations),
    ],
)
def test_query_matches_brute_force(spark, data_dir, query, expected):
    result = query(spark, data_dir)
    assert_same_rows(rows(result), only(expected(data_dir), result.columns))


def test_index_is_exact_for_any_analysis_size_and_message_length(inputs, data_dir):
    service = AnswerDesk.open(inputs)
    answerable = filter_answerable(
        route_questions(inputs.read("questions"), service.register)
    )
    columns = ("question_id", "rank", "row_id", "score")
    for max_cells in (MAX_CELLS, 0):
        top = service.index.top_records(
            answerable, service.members, small_analysis=0, max_cells=max_cells
        )
        assert_same_rows(
            rows(top.select(*columns)), only(top_records(data_dir), columns)
        )


def test_writes_answers_with_citations_and_quarantines_unanswered_questions(
    spark, inputs, data_dir, out
):
    expected = brute_force.answers(data_dir)
    answers = answer_questions(inputs, out)
    assert_same_rows(rows(answers), only(expected, answers.columns))
    assert_same_rows(
        rows(read_published(spark, f"{out}/answer_citations")), citations(data_dir)
    )
    assert collect_tuples(
        read_published(spark, f"{out}/quarantine/questions"), "question_id", "reason"
    ) == sorted(
        (answer["question_id"], answer["status"])
        for answer in expected
        if answer["reply"] is None
    )


def test_uploads_are_registered_with_retrievable_records(spark, inputs, data_dir, out):
    expected = brute_force.analyses(data_dir).values()
    register = analysis.process_uploads(inputs, out)
    assert_same_rows(
        rows(register.select(*REGISTER_COLUMNS)), only(expected, REGISTER_COLUMNS)
    )

    selected = register.join(read_published(spark, f"{out}/stored_selections"), "scope")
    assert collect_tuples(selected, "upload_id", "row_id") == sorted(
        (upload["upload_id"], record["row_id"])
        for upload in stored_uploads(data_dir)
        for record in upload["records"]
    )
    genome = max(
        (upload for upload in expected if upload["route"] == "vcf"),
        key=lambda upload: upload["n_records"],
    )
    for table in ("findings_csv", "records"):
        actual = read_by_key(spark, f"{out}/{table}", upload_id=genome["upload_id"])
        assert collect_tuples(actual, "row_id", "summary") == sorted(
            (row["row_id"], row["summary"]) for row in genome["records"]
        )
    columns = (
        "row_id",
        "variant_haplotypes",
        "alleles",
        "phenotype_category",
        "significance",
    )
    findings = (
        read_by_key(spark, f"{out}/findings_csv", upload_id=genome["upload_id"])
        .select(*columns)
        .fillna("")
    )
    assert_same_rows(rows(findings), only(genome["records"], columns))
    assert_detected_variants(spark, data_dir, out)


def test_genome_analysis_writes_signals_and_outcome_statuses(
    spark, inputs, data_dir, out
):
    analysis.analyse_genomes(inputs, out)
    genomes = [
        upload
        for upload in brute_force.analyses(data_dir).values()
        if upload["route"] == "vcf"
    ]
    assert {upload["status"] for upload in genomes} == {
        "ok",
        "no_genes",
        "no_interactions",
    }
    outcomes = read_published(spark, f"{out}/outcomes")
    assert_same_rows(rows(outcomes), only(genomes, outcomes.columns))
    assert_detected_variants(spark, data_dir, out)


def test_parses_only_genomes_referenced_by_given_questions(inputs, data_dir):
    genomes = (
        upload
        for upload in brute_force.analyses(data_dir).values()
        if upload["route"] == "vcf"
    )
    genome = max(genomes, key=lambda upload: upload["n_records"])
    questions = inputs.spark.createDataFrame(
        [(genome["upload_id"],)] * 2 + [(None,)], "upload_id bigint"
    )
    service = AnswerDesk.open(inputs, questions=questions)
    assert_same_rows(
        rows(service.register.select(*REGISTER_COLUMNS)),
        only([genome], REGISTER_COLUMNS),
    )
    signals = analysis.profile_genomes(
        inputs, uploads=filter_referenced_uploads(inputs.read("uploads"), questions)
    ).signals
    assert collect_tuples(signals.select("upload_id").distinct()) == [
        (genome["upload_id"],)
    ]
