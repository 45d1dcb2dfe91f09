"""Resolve curated evidence rows to gene-drug pairs and score their strength."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from helixrisk.errors import InvalidInputError
from helixrisk.functions.expressions import column_function
from helixrisk.functions.identifiers import pair_id
from helixrisk.functions.text import first_clean, is_blank, number_or_zero
from helixrisk.operators.frames import (
    first_that_holds,
    rename_conflicting_columns,
    with_text_columns,
)
from helixrisk.sources.tables import EVIDENCE_TEXT_COLUMNS

# Candidate source columns for the gene and drug names, most reliable first.
GENE_COLUMNS = ("gene", "gene_name", "gene_id")
DRUG_COLUMNS = ("drug_name_curated", "drug_name_registry", "drug_name", "drug_norm")


def require_name_columns(evidence: DataFrame, candidates: Sequence[str]) -> list[str]:
    """Return the ``candidates`` present in the input, raising :class:`InvalidInputError` if there are none."""
    present = [name for name in candidates if name in evidence.columns]
    if not present:
        raise InvalidInputError(
            f"The evidence needs one of the columns {', '.join(candidates)}"
        )
    return present


def _all_blank_sql(names: Sequence[str]) -> str:
    return "(" + " AND ".join(map(is_blank.sql, names)) + ")"


def resolve_evidence(evidence: DataFrame) -> DataFrame:
    """Return the rows that have both a gene and a drug, with ``gene``, ``drug_name`` and ``row_id`` resolved.

    Other columns are passed through unchanged, and missing known columns are added as null.
    """
    gene_columns = require_name_columns(evidence, GENE_COLUMNS)
    drug_columns = require_name_columns(evidence, DRUG_COLUMNS)
    return (
        with_text_columns(evidence, EVIDENCE_TEXT_COLUMNS)
        .filter(
            f"NOT {_all_blank_sql(gene_columns)} AND NOT {_all_blank_sql(drug_columns)}"
        )
        .withColumns(
            {
                "gene": first_clean(*gene_columns),
                "drug_name": first_clean(*drug_columns),
            }
        )
        .withColumn("row_id", pair_id("gene", "drug_name", "row_id"))
    )


def unresolved_evidence(evidence: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`resolve_evidence`, unchanged, with a ``reason`` column."""
    gene_blank, drug_blank = (
        _all_blank_sql(require_name_columns(evidence, names))
        for names in (GENE_COLUMNS, DRUG_COLUMNS)
    )
    reason = first_that_holds({"gene_blank": gene_blank}, "drug_blank")
    return (
        rename_conflicting_columns(evidence, ["reason"])
        .filter(f"{gene_blank} OR {drug_blank}")
        .withColumn("reason", reason)
    )


def with_name_sources(evidence: DataFrame) -> DataFrame:
    """Add ``gene_source`` and ``drug_source`` to raw rows, recording which column each name will be resolved from."""

    def first_non_blank_column(candidates: Sequence[str]) -> Column:
        return first_that_holds(
            {
                name: f"NOT {is_blank.sql(name)}"
                for name in require_name_columns(evidence, candidates)
            }
        )

    source_columns = {
        "gene_source": first_non_blank_column(GENE_COLUMNS),
        "drug_source": first_non_blank_column(DRUG_COLUMNS),
    }
    return rename_conflicting_columns(evidence, source_columns).withColumns(
        source_columns
    )


@column_function
def evidence_score() -> str:
    """Score an evidence row primarily by its strength grade and secondarily by its publication count."""
    return f"({number_or_zero.sql('evidence_strength_num')} * 1000D + {number_or_zero.sql('pmid_n')})"


def evidence_title() -> Column:
    """Return a row's display title for listings: ``sentence``, falling back to ``notes``."""
    return first_clean("sentence", "notes")
