"""Queries for processing analysis requests and answering chat questions about them."""

from pyspark.sql import DataFrame, SparkSession

from helixrisk.operators.answers import build_reply_citations, route_questions
from helixrisk.operators.findings import MATCHED_COLUMNS
from helixrisk.operators.joins import skew_safe_join
from helixrisk.operators.payload import PAIR_KEY
from helixrisk.operators.uploads import REGISTER_COLUMNS, StoredSelections
from helixrisk.plans import analysis, prepared, questions
from helixrisk.queries.workspace import create_run
from helixrisk.sources.tables import Inputs


def drug_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each free-text drug name to the payload's drugs by exact, fuzzy or substring match."""
    inputs = Inputs(spark, data_dir)
    selections = StoredSelections.resolve(
        inputs.read("uploads"), prepared.best_predictions(inputs)
    )
    return selections.per_upload().select("upload_id", "tier", "matched_name", "n_rows")


def upload_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route, status and record count of each analysis request."""
    return analysis.process_uploads(*create_run(spark, data_dir)).select(
        *REGISTER_COLUMNS
    )


def question_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each chat question is valid and can be answered from an analysis."""
    inputs = Inputs(spark, data_dir)
    register_df = analysis.run_analyses(
        inputs, prepared.payload(inputs).select(*MATCHED_COLUMNS)
    ).register()
    return route_questions(inputs.read("questions"), register_df).select(
        "question_id", "upload_id", "status", "n_records"
    )


def _rank_question_records(inputs: Inputs) -> tuple[questions.AnswerDesk, DataFrame]:
    questions_df = inputs.read("questions")
    answerer = questions.AnswerDesk.open(inputs, questions=questions_df)
    return answerer, answerer.rank(questions_df)[1]


def question_top_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two most relevant records from each question's analysis."""
    answerer, top_records_df = _rank_question_records(Inputs(spark, data_dir))
    return skew_safe_join(top_records_df, answerer.payload, ["row_id"]).select(
        "question_id", "rank", *PAIR_KEY, "score"
    )


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a reply to each chat question from its two most relevant records."""
    return questions.answer_questions(*create_run(spark, data_dir)).select(
        "question_id", "status", "reply"
    )


def answer_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publications cited in each chat answer."""
    inputs = Inputs(spark, data_dir)
    answerer, top_records_df = _rank_question_records(inputs)
    return build_reply_citations(
        top_records_df, answerer.payload, prepared.metadata(inputs)
    )
