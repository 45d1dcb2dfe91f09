"""Exact top-k ranking of an analysis's records for each question, without scoring every question-record pair.

A record's score sums points for each of its traits and IDs that the question mentions, a bonus if the question asks
about its decision, and a small probability-based prior. An analysis can span the whole release, and a word like "no"
matches a third of it, so neither the analysis nor the matching records can be enumerated per question. Instead:

1. A dictionary join finds the terms that each question mentions.
2. Each combination of one mentioned term or a wildcard per field is a *cell*. Among a cell's records with the same
   decision, those with a higher probability score at least as much as one that matches nothing beyond the cell. A
   question's top two records are therefore among the top two per decision of its cells, which are computed once and
   shared by all questions.
3. A long message would produce too many cells, and a cell holds at most one ID. Such questions instead search their
   terms' posting lists with score-bound pruning (:mod:`helixrisk.operators.bounded_search`), once per group of
   equivalent questions.
4. Small analyses are scored exhaustively.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce
from operator import add, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    coalesce,
    col,
    collect_set,
    concat_ws,
    create_map,
    desc,
    explode,
    expr,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from helixrisk.functions.expressions import literal
from helixrisk.functions.text import clean_or_null
from helixrisk.functions.wording import percent
from helixrisk.operators.bounded_search import (
    TERM_KEY,
    SearchBatchSettings,
    search_posting_lists,
)
from helixrisk.operators.findings import TokenSieve
from helixrisk.operators.joins import skew_safe_join
from helixrisk.operators.ranking import top_n_per_key
from helixrisk.operators.substrings import Dictionary
from helixrisk.operators.uploads import STORED_ROUTE
from helixrisk.staging import staged, run_concurrently

# Points added to a record's score when the question mentions the trait.
FIELD_POINTS = {
    "gene": 4.0,
    "drug_name": 4.0,
    "phenotype_category": 1.5,
    "phenotype_dominant": 1.5,
    "significance": 1.5,
}
ID_POINTS = 1.0
# Maps each keyword to the decision that it boosts by one point.
DECISION_WORDS = {"toxic": 1, "safe": 0}
PERCENT_DIVISOR = 200
TOP_RECORDS = 2
# Up to this many records, scoring an analysis exhaustively is cheaper than indexing it.
SMALL_ANALYSIS_THRESHOLD = 32
# Questions with more cells than this fall back to posting-list search.
MAX_CELLS = 512
# Sized for about ten million question cells. More raise the false-positive rate but do not affect correctness.
CELL_BLOOM_FILTER_WORDS = 1 << 20

_FIELDS = (*FIELD_POINTS, "pmid")
# Wildcard field: every question and record has its empty term, so records with no other match are still ranked.
_ANY_FIELD = "any"
_POINTS = {**FIELD_POINTS, "pmid": ID_POINTS, _ANY_FIELD: 0.0}
_QUESTION_RECORD_KEY = ["question_id", "row_id"]
# Safe as a separator because cleaned terms never contain a tab.
_CELL_SEPARATOR = "\t"


def _mentioned_terms_column(field: str) -> Column:
    return col(f"named_{field}")


@dataclass(frozen=True)
class RecordIndex:
    """Question-independent search index over the records, built once and reused across queries."""

    traits: DataFrame
    cited: DataFrame
    dictionary: Dictionary

    @classmethod
    def build(cls, payload: DataFrame, citations: DataFrame) -> "RecordIndex":
        """Build the index from a materialised ``payload`` and its ``citations`` (``row_id``, ``pmid`` pairs)."""
        traits = payload.select(
            "row_id",
            "prediction_no",
            "weighted_pred",
            (percent("weighted_prob") / PERCENT_DIVISOR).alias("prior"),
            *(lower(clean_or_null(name)).alias(name) for name in FIELD_POINTS),
        )
        trait_terms = traits.unpivot([], list(FIELD_POINTS), "field", "term").dropna()
        id_terms = citations.select(
            lit("pmid").alias("field"), col("pmid").alias("term")
        )
        return cls(
            traits,
            citations,
            Dictionary.build(trait_terms.unionByName(id_terms).distinct()),
        )

    def candidates(
        self,
        questions: DataFrame,
        members: DataFrame,
        small_analysis: int = SMALL_ANALYSIS_THRESHOLD,
        max_cells: int = MAX_CELLS,
        waves: SearchBatchSettings | None = None,
    ) -> DataFrame:
        """Return candidate question-record pairs with their ``score``, always including each question's top records.

        ``questions`` must have ``message`` and the analysis's ``route``, ``scope`` and ``n_records``. ``members`` maps
        each scope to its records. The other arguments only tune the execution plan and never change the top records.
        """
        cell_count = reduce(
            mul, (size(_mentioned_terms_column(field)) + 1.0 for field in _FIELDS)
        )
        plan = (
            when(col("n_records") <= small_analysis, "whole")
            .when(
                (cell_count <= max_cells)
                & (size(_mentioned_terms_column("pmid")) <= 1),
                "cells",
            )
            .otherwise("lists")
        )
        parsed = staged(self._with_mentions(questions).withColumn("plan", plan))
        full_scan, by_cell, by_postings = (
            parsed.filter(col("plan") == name) for name in ("whole", "cells", "lists")
        )
        records, cells, by_postings = run_concurrently(
            parsed.sparkSession,
            lambda: staged(self._records(parsed)),
            lambda: staged(_build_question_cells(by_cell)),
            lambda: staged(_with_canonical_question(by_postings)),
        )
        score_pairs = partial(_score_pairs, records=records, asked=parsed)
        cell_pairs = (
            skew_safe_join(
                cells, _top_records_per_cell(cells, members, records), ["scope", "cell"]
            )
            .select(_QUESTION_RECORD_KEY)
            .distinct()
        )
        scored = score_pairs(
            cell_pairs.union(
                skew_safe_join(full_scan, members, ["scope"]).select(
                    _QUESTION_RECORD_KEY
                )
            )
        )
        if by_postings.isEmpty():
            return scored
        mentions = _extract_mentions(by_postings.filter("question_id = first_alike"))
        postings = staged(_build_postings(mentions, members, records))
        search_results = search_posting_lists(
            mentions, postings, score_pairs, TOP_RECORDS, waves or SearchBatchSettings()
        )
        canonical_top = _top_records_per_question(search_results).withColumnRenamed(
            "question_id", "first_alike"
        )
        duplicates = by_postings.filter("question_id != first_alike").select(
            "question_id", "first_alike"
        )
        return scored.union(search_results).union(
            skew_safe_join(duplicates, canonical_top, ["first_alike"]).select(
                scored.columns
            )
        )

    def top_records(
        self,
        questions: DataFrame,
        members: DataFrame,
        **options: int | SearchBatchSettings,
    ) -> DataFrame:
        """Return ``question_id``, ``route``, ``rank``, ``row_id`` and ``score`` for the top :meth:`candidates`."""
        ranked = _top_records_per_question(
            self.candidates(questions, members, **options)
        )
        return ranked.select("question_id", "route", "rank", "row_id", "score")

    def _with_mentions(self, questions: DataFrame) -> DataFrame:
        """Replace each message with the decisions it asks about and the terms it mentions in each field."""

        def matched_terms(field: str) -> Column:
            route_filter = (
                f"route = {literal(STORED_ROUTE)}" if field == "pmid" else "true"
            )
            return expr(
                f"filter(matches, hit -> hit.field = {literal(field)} AND {route_filter}).term AS named_{field}"
            )

        lowercased = questions.withColumn("message", lower("message"))
        favoured = [
            when(col("message").contains(word), label)
            for word, label in DECISION_WORDS.items()
        ]
        return self.dictionary.with_matches(
            lowercased, "question_id", "message"
        ).select(
            "question_id",
            "route",
            "scope",
            "n_records",
            array_compact(array(favoured)).alias("favoured"),
            *map(matched_terms, _FIELDS),
        )

    def _records(self, asked: DataFrame) -> DataFrame:
        """Return the traits with a ``pmids`` array, limited to IDs that at least one question mentions."""
        mentioned_pmids = asked.select(
            explode(_mentioned_terms_column("pmid")).alias("pmid")
        ).distinct()
        matched_citations = skew_safe_join(
            self.cited, mentioned_pmids, ["pmid"], "left_semi"
        )
        pmids_by_row = matched_citations.groupBy("row_id").agg(
            collect_set("pmid").alias("pmids")
        )
        return self.traits.join(pmids_by_row, "row_id", "left").withColumn(
            "pmids", coalesce("pmids", array())
        )


def _top_records_per_question(scored: DataFrame) -> DataFrame:
    return top_n_per_key(
        scored, ["question_id"], [desc("score"), "prediction_no"], TOP_RECORDS
    )


def _with_canonical_question(questions: DataFrame) -> DataFrame:
    """Add ``first_alike``, the lowest question ID with the same scope, decisions and terms, hence the same scores."""
    dedup_key = struct(
        "route",
        "scope",
        "favoured",
        *(sort_array(_mentioned_terms_column(field)) for field in _FIELDS),
    )
    hashed = questions.withColumn("digest", sha2(to_json(dedup_key), 256))
    canonical_ids = hashed.groupBy("digest").agg(
        F.min("question_id").alias("first_alike")
    )
    return skew_safe_join(hashed, canonical_ids, ["digest"]).drop("digest")


def _build_question_cells(questions: DataFrame) -> DataFrame:
    """Explode questions into cells. ``uses`` is a bitmask of the constrained fields; ``cell`` concatenates the terms."""
    for field in _FIELDS:
        questions = questions.selectExpr(
            "*", f"explode(array_append(named_{field}, '')) AS {field}"
        )
    field_mask = reduce(
        add,
        ((col(field) != "").cast("int") * (1 << i) for i, field in enumerate(_FIELDS)),
    ).cast("byte")
    return questions.select(
        "question_id",
        "scope",
        field_mask.alias("uses"),
        concat_ws(_CELL_SEPARATOR, *_FIELDS).alias("cell"),
    )


def _assign_records_to_cells(
    cells: DataFrame, members: DataFrame, records: DataFrame
) -> DataFrame:
    """Assign each scope's records to their cells, keeping only cells that may match a question.

    A record has one cell per field combination queried in its scope, but few of these match a question. Cells are
    therefore generated after the joins and Bloom-filtered before the shuffle. The filter uses term hashes, which are
    shared across a record's cells, so the cell string is only built for rows that pass.
    """
    indexed_fields = list(enumerate(_FIELDS))
    term_hashes = (
        f"xxhash64(split_part(cell, {literal(_CELL_SEPARATOR)}, {i + 1}))"
        for i, _ in indexed_fields
    )
    bloom_filter = TokenSieve.of(
        cells.select(_cell_token("xxhash64(scope)", term_hashes)),
        CELL_BLOOM_FILTER_WORDS,
    )
    masks_by_scope = cells.groupBy("scope").agg(collect_set("uses").alias("shapes"))
    hash_columns = {f"{name}_hash": xxhash64(name) for name in FIELD_POINTS}
    record_cells = (
        skew_safe_join(
            skew_safe_join(members, masks_by_scope, ["scope"]), records, ["row_id"]
        )
        .withColumns({"scope_hash": xxhash64("scope"), **hash_columns})
        .withColumn("uses", explode("shapes"))
        .selectExpr(
            "*",
            f"explode(if(getbit(uses, {_FIELDS.index('pmid')}) = 1, pmids, array(''))) AS pmid",
        )
        .select("*", _cell_token("scope_hash", [*hash_columns, "xxhash64(pmid)"]))
    )
    # A null trait in a constrained field makes the cell null, so it never joins to a question's cell.
    term_exprs = (
        f"if(getbit(uses, {i}) = 1, {field}, '')" for i, field in indexed_fields
    )
    cell = expr(
        "concat(" + f", {literal(_CELL_SEPARATOR)}, ".join(term_exprs) + ") AS cell"
    )
    return bloom_filter.narrow(record_cells).select(
        "scope", cell, "weighted_pred", "prior", "prediction_no", "row_id"
    )


def _cell_token(scope_hash: str, term_hashes: Iterable[str]) -> Column:
    """Combine the scope hash and the term hashes selected by the ``uses`` bitmask into a cell's ``token``."""
    combined_hash = " ^ ".join(
        f"if(getbit(uses, {i}) = 1, shiftleft({term}, {i}), 0L)"
        for i, term in enumerate(term_hashes)
    )
    return expr(f"~{scope_hash} ^ {combined_hash} AS token")


def _top_records_per_cell(
    cells: DataFrame, members: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the top records per scope, cell and decision. May include cells that are Bloom filter false positives."""
    record_cells = _assign_records_to_cells(cells, members, records)
    ranked = top_n_per_key(
        record_cells,
        ["scope", "cell", "weighted_pred"],
        [desc("prior"), "prediction_no"],
        TOP_RECORDS,
    )
    return ranked.select("scope", "cell", "row_id")


def _explode_terms(
    rows: DataFrame, keep_columns: list[str], terms_by_field: dict[str, str]
) -> DataFrame:
    """Explode each field's term array into one row per ``field`` and ``term``, retaining ``keep_columns``."""
    map_args = ", ".join(
        f"{literal(field)}, {terms}"
        for field, terms in (terms_by_field | {_ANY_FIELD: "array('')"}).items()
    )
    by_field = rows.selectExpr(
        *keep_columns, f"explode(map({map_args})) AS (field, terms)"
    )
    return by_field.withColumn("term", explode("terms")).drop("terms")


def _extract_mentions(questions: DataFrame) -> DataFrame:
    """Return one row per question and mentioned term, with its points. Only ID matches are additive within a field."""
    terms = _explode_terms(
        questions,
        ["question_id", "scope", "favoured"],
        {field: f"named_{field}" for field in _FIELDS},
    )
    points_by_field = create_map(
        [lit(part) for entry in _POINTS.items() for part in entry]
    )
    return terms.withColumns(
        {"points": points_by_field[col("field")], "is_additive": col("field") == "pmid"}
    )


def _build_postings(
    mentions: DataFrame, members: DataFrame, records: DataFrame
) -> DataFrame:
    """Build a posting list of records for each term mentioned in a scope. The lists are shared by all questions."""
    in_scope = skew_safe_join(
        members, mentions.select("scope").distinct(), ["scope"], "left_semi"
    )
    id_points = f"size(pmids) * {ID_POINTS}D AS additive_points"
    posting_columns = [
        "scope",
        "row_id",
        "prediction_no",
        "weighted_pred",
        "prior",
        id_points,
    ]
    terms_by_field = {field: f"array({field})" for field in FIELD_POINTS} | {
        "pmid": "pmids"
    }
    record_terms = _explode_terms(
        skew_safe_join(in_scope, records, ["row_id"]), posting_columns, terms_by_field
    )
    return skew_safe_join(
        record_terms, mentions.select(TERM_KEY).distinct(), TERM_KEY, "left_semi"
    )


def _score_pairs(pairs: DataFrame, records: DataFrame, asked: DataFrame) -> DataFrame:
    """Add ``score``, the question's ``route`` and the record's ``prediction_no`` to each question-record pair."""
    trait_points = (
        when(
            array_contains(_mentioned_terms_column(field), col(field)), points
        ).otherwise(0.0)
        for field, points in FIELD_POINTS.items()
    )
    id_points = (
        size(array_intersect("pmids", _mentioned_terms_column("pmid"))) * ID_POINTS
    )
    decision_points = array_contains("favoured", col("weighted_pred")).cast("int")
    score = reduce(add, trait_points) + id_points + decision_points + col("prior")
    joined = skew_safe_join(
        skew_safe_join(pairs, records, ["row_id"]), asked, ["question_id"]
    )
    return joined.select(
        *_QUESTION_RECORD_KEY, "route", "prediction_no", score.alias("score")
    )
