"""Streaming job that answers chat questions against a snapshot of the analyses completed at job start."""

from pyspark.sql import DataFrame

from helixrisk.operators.answers import compose_replies
from helixrisk.operators.ensemble import DEFAULT_WEIGHTS, Weights
from helixrisk.plans.questions import AnswerDesk
from helixrisk.sources.batches import AppendTable
from helixrisk.sources.tables import Inputs
from helixrisk.staging import scratch, staged
from helixrisk.streaming.running import (
    CATCH_UP_TRIGGER,
    StreamTrigger,
    StreamingJob,
    for_each_batch,
)

_ANSWERS_SCHEMA = (
    "question_id bigint, status string, row_ids array<string>, reply string"
)


def answer_continuously(
    inputs: Inputs,
    out: str,
    weights: Weights = DEFAULT_WEIGHTS,
    pace: StreamTrigger = CATCH_UP_TRIGGER,
) -> StreamingJob:
    """Answer each question exactly once, even if it arrives late or is duplicated."""
    name = "streamed_answers"
    ranker = AnswerDesk.open(inputs, weights)
    answers_table = AppendTable(inputs.spark, f"{out}/{name}", _ANSWERS_SCHEMA)

    @scratch(inputs.spark)
    def answer_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Adaptive query execution is disabled in a stateful stream's session, so run the joins in the job's session.
        questions_df = staged(batch_df, inputs.spark)
        if not answers_table.has_batch(batch_id):
            answers_table.write(
                compose_replies(*ranker.rank(questions_df), ranker.payload), batch_id
            )

    questions_stream = inputs.stream("questions", pace.files_per_batch).dropDuplicates(
        ["question_id"]
    )
    return StreamingJob(
        [for_each_batch(questions_stream, answer_batch, out, name, pace)],
        answers_table.read,
    )
