"""Tests for which uploads the question queries analyse."""

import pytest

from helixrisk.plans import questions as plan
from helixrisk.queries import questions


@pytest.mark.parametrize(
    "query", [questions.question_top_records, questions.answer_citations]
)
def test_only_uploads_referenced_by_questions_are_analysed(
    spark, inputs, data_dir, monkeypatch, query
):
    def raise_with_uploads(*_, uploads):
        raise InterruptedError(uploads)

    monkeypatch.setattr(plan, "run_analyses", raise_with_uploads)
    with pytest.raises(InterruptedError) as exc_info:
        query(spark, data_dir)
    (analysed_df,) = exc_info.value.args
    referenced_ids, uploaded_ids = (
        {row.upload_id for row in inputs.read(table).collect()}
        for table in ("questions", "uploads")
    )
    assert uploaded_ids - referenced_ids
    assert analysed_df is not None
    assert {row.upload_id for row in analysed_df.collect()} == (
        referenced_ids & uploaded_ids
    ) - {None}
