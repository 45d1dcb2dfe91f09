"""Answer chat questions using the records of the analyses they refer to."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from helixrisk.functions.identifiers import DEFAULT_LINK_BASE
from helixrisk.operators.answers import (
    filter_answerable,
    compose_replies,
    filter_referenced_uploads,
    build_reply_citations,
    route_questions,
)
from helixrisk.operators.ensemble import DEFAULT_WEIGHTS, Weights
from helixrisk.operators.literature import explode_pmids
from helixrisk.operators.relevance import RecordIndex
from helixrisk.plans import prepared
from helixrisk.plans.analysis import run_analyses
from helixrisk.sources.literature_answers import extract_publication_metadata
from helixrisk.sources.published import publish
from helixrisk.sources.tables import TABLES, Inputs
from helixrisk.staging import staged, run_concurrently


@dataclass(frozen=True)
class AnswerDesk:
    """Completed analyses, materialised and indexed for reuse across question batches."""

    payload: DataFrame
    register: DataFrame
    members: DataFrame
    index: RecordIndex

    @classmethod
    def open(
        cls,
        inputs: Inputs,
        weights: Weights = DEFAULT_WEIGHTS,
        questions: DataFrame | None = None,
    ) -> "AnswerDesk":
        """Analyse and index every upload or, if all ``questions`` are known up front, only those they reference."""
        uploads = (
            None
            if questions is None
            else staged(filter_referenced_uploads(inputs.read("uploads"), questions))
        )
        analyses = run_analyses(
            inputs, prepared.load_cited_payload(inputs, weights), uploads=uploads
        )
        payload = analyses.payload
        register, members, index = run_concurrently(
            inputs.spark,
            lambda: staged(analyses.register()),
            lambda: staged(analyses.members()),
            lambda: RecordIndex.build(
                payload, explode_pmids(payload).select("row_id", "pmid")
            ),
        )
        return cls(payload, register, members, index)

    def rank(self, questions: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the routed questions and the two most relevant records for each answerable one."""
        routed = staged(route_questions(questions, self.register))
        return routed, staged(
            self.index.top_records(filter_answerable(routed), self.members)
        )


def _load_landed_metadata(inputs: Inputs) -> DataFrame:
    """Return the staged publication metadata, or an empty DataFrame if the inputs have no literature responses."""
    if inputs.has("literature_responses"):
        return staged(prepared.metadata(inputs))
    return extract_publication_metadata(
        inputs.spark.createDataFrame([], TABLES["literature_responses"].schema)
    )


def answer_questions(
    inputs: Inputs,
    out: str,
    weights: Weights = DEFAULT_WEIGHTS,
    link_base: str = DEFAULT_LINK_BASE,
) -> DataFrame:
    """Answer each question once, publish the answers and their citations, and quarantine unanswerable questions."""
    spark = inputs.spark
    questions = inputs.read("questions")
    retriever, metadata = run_concurrently(
        spark,
        partial(AnswerDesk.open, inputs, weights, questions),
        partial(_load_landed_metadata, inputs),
    )
    routed, top_records = retriever.rank(questions)
    unanswered = routed.filter("status IN ('invalid', 'not_found')").selectExpr(
        "question_id", "upload_id", "message", "status AS reason"
    )
    return run_concurrently(
        spark,
        lambda: publish(
            compose_replies(routed, top_records, retriever.payload), f"{out}/answers"
        ),
        lambda: publish(
            build_reply_citations(top_records, retriever.payload, metadata, link_base),
            f"{out}/answer_citations",
        ),
        lambda: publish(unanswered, f"{out}/quarantine/questions"),
    )[0]
