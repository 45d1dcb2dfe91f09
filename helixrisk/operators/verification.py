"""Final data quality checks on a payload: every row needs a gene, a drug name and a summary that mentions both."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from helixrisk.functions.expressions import literal, quoted
from helixrisk.functions.text import clean, name_key

# Substrings that appear in a summary when a name was replaced by its row number upstream.
PLACEHOLDERS = ("gene (row", "drug (row")
# Maps each rule to its violation predicate, evaluated on the cleaned names and the cleaned, lower-cased summary.
RULES = {
    "gene_blank": "gene = ''",
    "drug_blank": "drug_name = ''",
    "summary_blank": "summary = ''",
    "summary_missing_gene": "summary != '' AND NOT contains(summary, lower(gene))",
    "summary_missing_drug": "summary != '' AND NOT contains(summary, lower(drug_name))",
    "placeholder": " OR ".join(
        f"contains(summary, {literal(text)})" for text in PLACEHOLDERS
    ),
}
ALL_RULES = "all"

_DETAIL_COLUMN_BY_RULE = {
    "summary_missing_gene": "gene",
    "summary_missing_drug": "drug_name",
}


def _evaluate_rules(payload: DataFrame, key: str) -> DataFrame:
    """Return each row's ``key``, its cleaned text columns and one boolean column per rule, true on violation."""
    cleaned = payload.select(
        col(quoted(key)).alias("key"),
        clean("gene").alias("gene"),
        clean("drug_name").alias("drug_name"),
        name_key("summary").alias("summary"),
    )
    return cleaned.selectExpr(
        "*", *(f"{condition} AS {rule}" for rule, condition in RULES.items())
    )


def find_violations(payload: DataFrame, key: str = "row_id") -> DataFrame:
    """Return one row per payload row and violated rule. ``detail`` holds the name missing from the summary, if any."""
    stack_args = ", ".join(
        f"{rule}, '{rule}', {_DETAIL_COLUMN_BY_RULE.get(rule, 'NULL')}"
        for rule in RULES
    )
    return (
        _evaluate_rules(payload, key)
        .selectExpr(
            f"key AS {quoted(key)}",
            f"stack({len(RULES)}, {stack_args}) AS (broken, rule, detail)",
        )
        .filter("broken")
        .drop("broken")
    )


def compute_verdicts(payload: DataFrame, key: str = "row_id") -> DataFrame:
    """Compute pass/fail status, counts and the first failing key per rule and overall (``all``), in a single pass."""
    violation_exprs = {rule: f"int({rule})" for rule in RULES}
    violation_exprs[ALL_RULES] = " + ".join(violation_exprs.values())
    totals_sql = ", ".join(
        f"""struct('{rule}' AS rule, count(*) AS n_checked, coalesce(sum({count}), 0) AS n_violations,
                   count_if({count} > 0) AS n_failed_rows,
                   min(if({count} > 0, key, NULL)) AS {quoted(f"first_{key}")})"""
        for rule, count in violation_exprs.items()
    )
    report = (
        _evaluate_rules(payload, key)
        .selectExpr(f"array({totals_sql}) AS totals")
        .selectExpr("inline(totals)")
    )
    return report.selectExpr("*", "n_violations = 0 AS passed")
