"""Build the payload: one row per gene-drug pair, with its strongest prediction and its first evidence row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, when

from helixrisk.functions.expressions import quoted
from helixrisk.functions.identifiers import pair_id
from helixrisk.functions.text import as_read, clean, number_or_zero
from helixrisk.functions.wording import summary_text, support_text
from helixrisk.operators.ensemble import (
    DECISION_COLUMNS,
    PROBABILITIES,
    SCORE_COLUMNS,
    VOTES,
    best_predictions,
)
from helixrisk.operators.frames import rename_conflicting_columns, unique_column_name
from helixrisk.operators.joins import skew_safe_join
from helixrisk.operators.literature import LITERATURE_COLUMNS
from helixrisk.operators.ranking import first_per_key
from helixrisk.staging import staged

PAIR_KEY = ("row_id", "gene", "drug_name")
EVIDENCE_DETAILS = (
    "variant_haplotypes",
    "alleles",
    "phenotype_category",
    "phenotype_dominant",
    "significance",
    "evidence_strength",
    "evidence_strength_num",
    "sentence",
    "notes",
    "moa",
    "indications",
    "atc",
    "drug_frequency",
    "gene_frequency",
)
PREDICTION_COLUMNS = ("row_id", "prediction_no", "gene", "drug_name", *SCORE_COLUMNS)
CORE_COLUMNS = (*PREDICTION_COLUMNS, "evidence_no", *EVIDENCE_DETAILS)
MERGE_MODES = ("left", "right", "inner", "outer")
# Suffix for evidence columns whose names conflict with a prediction column or one added by a later stage or merge.
CLASH_SUFFIX = "_gold"
_LATER_COLUMNS = (
    *LITERATURE_COLUMNS,
    "id_source",
    "summary",
    "evidence_support",
    "action",
    "previous_prob",
)


def get_first_evidence(evidence: DataFrame) -> DataFrame:
    """Deduplicate resolved evidence by pair id, keeping the first row in source order."""
    return first_per_key(evidence, ["row_id"], ["evidence_no"])


def with_evidence(pairs: DataFrame, evidence: DataFrame) -> DataFrame:
    """Left-join each pair's first evidence row to ``pairs``, which must have one row per pair id.

    String evidence columns are ``''`` for unmatched pairs. A curator-assigned id can be shared by two pairs, so the
    id's first evidence row only matches if the gene and drug names match too.
    """
    first_evidence = rename_conflicting_columns(
        get_first_evidence(evidence),
        {*pairs.columns, *_LATER_COLUMNS} - set(PAIR_KEY),
        CLASH_SUFFIX,
    )
    id_col, names_col = (
        unique_column_name(name, pairs, first_evidence)
        for name in ("_row_id", "_names")
    )
    first_evidence = first_evidence.withColumns(
        {id_col: col("row_id"), names_col: array("gene", "drug_name")}
    ).drop(*PAIR_KEY)
    # Both sides are already partitioned by id. Using == would add the names to the join key and cost two more shuffles.
    names_match = array("gene", "drug_name").between(col(names_col), col(names_col))
    joined = pairs.join(
        first_evidence, (col("row_id") == col(id_col)) & names_match, "left"
    )
    evidence_dtypes = (
        (quoted(name), dtype) for name, dtype in first_evidence.dtypes[:-2]
    )
    evidence_exprs = (
        f"{as_read.sql(name)} AS {name}" if dtype == "string" else name
        for name, dtype in evidence_dtypes
    )
    return joined.selectExpr(*map(quoted, pairs.columns), *evidence_exprs)


def build_payload(predictions: DataFrame, evidence: DataFrame) -> DataFrame:
    """Build the payload with all columns of both inputs, deduplicating each to one row per pair before the join.

    Prediction columns that conflict with a later stage's output are renamed with the suffix ``_delivered``.
    """
    predictions = rename_conflicting_columns(predictions, _LATER_COLUMNS)
    extra_cols = (
        quoted(name) for name in predictions.columns if name not in PREDICTION_COLUMNS
    )
    return with_evidence(
        best_predictions(predictions).select(*PREDICTION_COLUMNS, *extra_cols), evidence
    )


def build_core_payload(predictions: DataFrame, evidence: DataFrame) -> DataFrame:
    """Build a payload with only the :data:`CORE_COLUMNS`, for jobs that use the payload but do not publish it."""
    details = evidence.select(*PAIR_KEY, "evidence_no", *EVIDENCE_DETAILS)
    return build_payload(predictions.select(*PREDICTION_COLUMNS), details)


def summarise(payload: DataFrame) -> DataFrame:
    """Add or overwrite ``summary`` and ``evidence_support``. No PMIDs are cited if ``pmids`` is missing."""
    columns = payload.columns
    return payload.withColumns(
        {"summary": summary_text(columns), "evidence_support": support_text(columns)}
    )


def cast_payload_types(payload: DataFrame) -> DataFrame:
    """Conform a CSV payload to the published schema: derive the pair id and cast scores and decisions to numbers.

    Fractional decisions are preserved, because summaries truncate them, exports threshold them at 0.5 and records
    round them.
    """
    string_cols = {name for name, dtype in payload.dtypes if dtype == "string"}
    numeric_casts = {
        name: number_or_zero(name)
        for name in (*PROBABILITIES, *VOTES, *DECISION_COLUMNS)
        if name in string_cols
    }
    id_col = "row_id" if "row_id" in payload.columns else None
    return payload.withColumns(
        numeric_casts
        | {"row_id": pair_id(clean.sql("gene"), clean.sql("drug_name"), id_col)}
    )


def merge_with_evidence(
    predictions: DataFrame,
    evidence: DataFrame,
    how: str = "left",
    suffix: str = "_evidence",
) -> DataFrame:
    """Join every prediction to its pair's first evidence row, recording each row's origin in ``side``.

    Evidence columns that conflict with prediction columns are renamed with ``suffix``. Spark cannot split a hot key in
    a full outer join, so unmatched evidence is found by an anti join against the distinct pairs and appended.
    """
    if how not in MERGE_MODES:
        raise ValueError(f"how must be one of {', '.join(MERGE_MODES)}, not {how!r}")
    join_keys = list(PAIR_KEY)
    predictions = rename_conflicting_columns(predictions, ["side"])
    first_evidence = rename_conflicting_columns(
        get_first_evidence(evidence),
        {*predictions.columns, "side"} - set(join_keys),
        suffix,
    )
    join_type = "left" if how in ("left", "outer") else "inner"
    merged = skew_safe_join(
        predictions,
        first_evidence.withColumn("side", lit("both")),
        join_keys,
        join_type,
    )
    merged = merged.fillna({"side": "prediction_only"})
    if how in ("left", "inner"):
        return merged
    unmatched = first_evidence.join(
        predictions.select(join_keys).distinct(), join_keys, "left_anti"
    )
    return merged.unionByName(
        unmatched.withColumn("side", lit("evidence_only")), allowMissingColumns=True
    )


def upsert_predictions(
    stored: DataFrame, predictions: DataFrame, evidence: DataFrame
) -> DataFrame:
    """Upsert new predictions into a stored payload, adding each row's ``action`` and ``previous_prob``.

    Only new pairs and pairs whose incoming prediction outranks the stored one are rebuilt. Replaying a prediction that
    is already stored is a no-op.
    """
    incoming = best_predictions(rename_conflicting_columns(predictions, _LATER_COLUMNS))
    previous_no_col = unique_column_name("_previous_no", incoming)
    existing = stored.selectExpr(
        "row_id",
        "weighted_prob AS previous_prob",
        f"prediction_no AS {previous_no_col}",
    )
    prob = col("weighted_prob")
    previous_prob = col("previous_prob")
    is_stronger = (prob > previous_prob) | (
        (prob == previous_prob) & (col("prediction_no") < col(previous_no_col))
    )
    upserts = staged(
        incoming.join(existing, "row_id", "left")
        .filter(previous_prob.isNull() | is_stronger)
        .drop(previous_no_col)
    )
    changed = with_evidence(upserts, evidence).withColumns(
        {
            "summary": lit(""),
            "action": when(previous_prob.isNull(), "inserted").otherwise("updated"),
        }
    )
    unchanged = stored.join(
        upserts.select("row_id"), "row_id", "left_anti"
    ).withColumns({"previous_prob": prob, "action": lit("unchanged")})
    return unchanged.unionByName(changed, allowMissingColumns=True)
