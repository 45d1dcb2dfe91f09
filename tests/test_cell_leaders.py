"""Test assigning records to the cells (combinations of field values) that questions reference."""

from helixrisk.operators import relevance
from helixrisk.operators.substrings import Dictionary
from tests.support import collect_tuples


def test_unreferenced_cells_are_dropped_without_a_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    field_exprs = [
        f"string(id % {97 + i}) AS {name}"
        for i, name in enumerate(relevance.FIELD_POINTS)
    ]
    records = spark.range(2_000).selectExpr(
        "string(id) row_id",
        "id prediction_no",
        "1 weighted_pred",
        "0.1D prior",
        "array('1') pmids",
        *field_exprs,
    )
    term_exprs = [
        f"array('5') AS named_{name}" for name in (*relevance.FIELD_POINTS, "pmid")
    ]
    cells = relevance._build_question_cells(
        spark.range(1).selectExpr("id AS question_id", "'all' AS scope", *term_exprs)
    )
    assigned = relevance._assign_records_to_cells(
        cells, records.selectExpr("'all' AS scope", "row_id"), records
    )
    plan_above_shuffle = (
        assigned._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Exchange")[0]
    )
    assert plan_above_shuffle.count("Generate") == 2
    assert set(collect_tuples(assigned, "cell")) <= set(collect_tuples(cells, "cell"))
    assert assigned.count() == sum(
        2 ** sum(row_id % (97 + i) == 5 for i in range(5)) for row_id in range(2_000)
    )


def test_cell_key_is_built_only_after_prefiltering(spark):
    field_exprs = [f"string(id) AS {name}" for name in relevance.FIELD_POINTS]
    records = spark.range(9).selectExpr(
        "string(id) row_id",
        "id prediction_no",
        "1 weighted_pred",
        "0.1D prior",
        "array('1', '5') pmids",
        *field_exprs,
    )
    term_exprs = [
        f"array('5') AS named_{name}" for name in (*relevance.FIELD_POINTS, "pmid")
    ]
    cells = relevance._build_question_cells(
        spark.range(1).selectExpr("id AS question_id", "'all' AS scope", *term_exprs)
    )
    assigned = relevance._assign_records_to_cells(
        cells, records.selectExpr("'all' AS scope", "row_id"), records
    )
    assert (
        "concat("
        in assigned._jdf.queryExecution().executedPlan().toString().partition("Join")[0]
    )
    assert collect_tuples(assigned.filter("row_id = '5'"), "cell") == collect_tuples(
        cells, "cell"
    )


def test_positions_matching_no_term_prefix_are_dropped_before_the_join(spark):
    dictionary = Dictionary.build(
        spark.createDataFrame([("warfarin",), ("no",), ("x",)], "term string")
    )
    texts = spark.createDataFrame(
        [(1, "tell me about " * 50 + "warfarin x")], "id int, message string"
    )
    assert collect_tuples(
        dictionary._positions(texts, "id", "message").distinct(), "anchor"
    ) == [("n",), ("warf",), ("x",)]
    matches = dictionary.with_matches(texts, "id", "message").first().matches
    assert sorted(match.term for match in matches) == ["warfarin", "x"]
