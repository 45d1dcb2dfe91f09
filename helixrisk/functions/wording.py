"""Expressions that format user-facing text: percentages, summaries, evidence lines and chat answers."""

from collections.abc import Collection
from string import Formatter

from helixrisk.functions.expressions import column_function, literal
from helixrisk.functions.identifiers import NO_IDS_PLACEHOLDER, listed_items
from helixrisk.functions.text import clean_or_null, first_clean, is_blank

# Templates and fixed text for summaries, evidence lines and chat answers.
SUMMARY_TEMPLATE = (
    "The DNA analysis is complete. "
    "Our ensemble model indicates that {gene} is {outlook} to exhibit a toxic response when {drug} is administered, "
    "underscoring our pipeline's consolidated judgement. "
    "Per-model probabilities — A {p_tree_a}, B {p_tree_b}, Net {p_net}; "
    "Ensemble {weighted_prob} (decision: {weighted_pred}). "
    "Per-model decisions — A {y_tree_a}, B {y_tree_b}, Net {y_net}; Ensemble {weighted_pred}. "
    "Evidence identifiers (PMID): {ids}."
)
DEFAULT_EVIDENCE_TEXT = "Evidence supported by curated pharmacogenomic knowledge base."
ANSWER_TEMPLATE = "{gene} × {drug} is {risk} (ensemble probability {percent}). {summary}\n\nSupporting evidence: {snippet}"
DOWNLOAD_REPLY = (
    "Use the “Download CSV” button to grab the full analysis. "
    "It exports the curated summaries and evidence for this run."
)


@column_function
def fill_template(template: str, **values: str) -> str:
    """Render ``template`` as a single ``concat``, replacing each ``{name}`` with the matching SQL expression."""
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        parts += [literal(text)] if name is None else [literal(text), values[name]]
    return f"concat({', '.join(parts)})"


@column_function
def percent(probability: str) -> str:
    """Round ``probability * 100`` half-to-even to two decimal places, based on the double's exact value.

    Spark's ``round`` and ``format_string`` start from the shortest decimal representation, so they round 2.675 to 2.68
    even though that double is below the midpoint. Splitting the value into its high 24 bits and the remainder makes
    both products exact, so the sign of the difference from the midpoint is exact too.
    """
    value = f"({probability} * 100D)"
    high_bits = f"double(float({value}))"
    midpoint = f"(floor({value} * 100D) + 0.5D)"
    sign = f"signum(({high_bits} * 100D - {midpoint}) + ({value} - {high_bits}) * 100D)"
    return f"(rint({midpoint} + {sign} * 0.25D) / 100D)"


@column_function
def percent_text(probability: str) -> str:
    """Format a probability as a percentage, such as ``81.25%``."""
    return f"concat(string(cast({percent.sql(probability)} AS DECIMAL(18, 2))), '%')"


@column_function
def display_gene(gene: str) -> str:
    """Uppercase an all-lowercase gene symbol; any other casing is preserved."""
    return f"if({gene} = lower({gene}), upper({gene}), {gene})"


@column_function
def display_drug(drug: str) -> str:
    """Title-case each run of letters in an all-lowercase drug name: ``4-hydroxy/abc`` becomes ``4-Hydroxy/Abc``."""
    runs = rf"regexp_extract_all({drug}, r'\pL+|\PL+', 0)"
    capitalised = f"transform({runs}, run -> concat(upper(substring(run, 1, 1)), substring(run, 2)))"
    return f"if({drug} = lower({drug}), array_join({capitalised}, ''), {drug})"


@column_function
def listed_ids(pmids: str) -> str:
    """Deduplicate a list of ids with any supported delimiter and join them with ``', '``."""
    formatted = f"array_join(array_distinct({listed_items.sql(pmids)}), ', ')"
    return f"coalesce(if({is_blank.sql(pmids)}, NULL, nullif({formatted}, '')), {literal(NO_IDS_PLACEHOLDER)})"


def _text_by_flag(flag: str, if_toxic: str, otherwise: str) -> str:
    return f"if(try_cast({flag} AS int) = 1, {literal(if_toxic)}, {literal(otherwise)})"


@column_function
def summary_text(columns: Collection[str]) -> str:
    """Build the five-sentence summary of a scored row. No ids are cited unless ``columns`` includes ``pmids``."""
    return fill_template.sql(
        SUMMARY_TEMPLATE,
        gene=display_gene.sql("gene"),
        drug=display_drug.sql("drug_name"),
        outlook=_text_by_flag("weighted_pred", "likely", "not expected"),
        ids=(
            listed_ids.sql("pmids")
            if "pmids" in columns
            else literal(NO_IDS_PLACEHOLDER)
        ),
        **{
            name: percent_text.sql(name)
            for name in ("p_tree_a", "p_tree_b", "p_net", "weighted_prob")
        },
        **{
            name: _text_by_flag(name, "toxic", "non-toxic")
            for name in ("y_tree_a", "y_tree_b", "y_net", "weighted_pred")
        },
    )


@column_function
def support_text(columns: Collection[str]) -> str:
    """Build a row's evidence line from its ids, falling back to its free text and then its evidence strength.

    Columns not listed in ``columns`` are skipped.
    """
    prefixes = {
        "pmids": "PMID: ",
        "best_pmid": "PMID: ",
        "sentence": "",
        "notes": "",
        "evidence_strength": "",
    }
    candidates = [
        rf"if({name} RLIKE r'(?U)\A\s*+{NO_IDS_PLACEHOLDER}\s*+\z', NULL, concat({literal(prefix)}, {clean_or_null.sql(name)}))"
        for name, prefix in prefixes.items()
        if name in columns
    ]
    return f"coalesce({', '.join([*candidates, literal(DEFAULT_EVIDENCE_TEXT)])})"


@column_function
def snippet_text() -> str:
    """Return the evidence snippet to quote for a summarised row."""
    return first_clean.sql("sentence", "notes", "evidence_support")


@column_function
def answer_text() -> str:
    """Build the two-paragraph chat answer for one summarised row."""
    return fill_template.sql(
        ANSWER_TEMPLATE,
        gene="gene",
        drug="drug_name",
        risk=_text_by_flag("weighted_pred", "likely toxic", "not expected to be toxic"),
        percent=percent_text.sql("weighted_prob"),
        summary="summary",
        snippet=snippet_text.sql(),
    )
