"""Load the valid rows of each input as the base DataFrames shared by the jobs."""

from pyspark.sql import DataFrame

from helixrisk.operators import ensemble, lookups
from helixrisk.operators.ensemble import DEFAULT_WEIGHTS, Weights
from helixrisk.operators.evidence import resolve_evidence
from helixrisk.operators.examples import decode_examples, filter_usable_examples
from helixrisk.operators.literature import attach_literature
from helixrisk.operators.payload import build_core_payload, summarise
from helixrisk.sources.literature_answers import extract_publication_metadata
from helixrisk.sources.tables import Inputs
from helixrisk.staging import staged


def evidence(inputs: Inputs) -> DataFrame:
    """Return the evidence rows that resolve to a gene and a drug."""
    return resolve_evidence(inputs.read("evidence"))


def load_predictions(inputs: Inputs, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Return the valid input scores with the ensemble's decisions."""
    return ensemble.valid_predictions(inputs.read("scored_predictions"), weights)


def best_predictions(inputs: Inputs) -> DataFrame:
    """Return each pair's highest-scoring prediction without evidence, for jobs that need only names and scores."""
    return ensemble.best_predictions(load_predictions(inputs))


def payload(inputs: Inputs, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Return each pair's highest-scoring prediction joined to its first evidence row."""
    return build_core_payload(load_predictions(inputs, weights), evidence(inputs))


def load_cited_pairs(inputs: Inputs) -> DataFrame:
    """Return each pair's highest-scoring prediction with its literature ids, for jobs that need no evidence details."""
    return attach_literature(best_predictions(inputs), evidence(inputs))


def load_cited_payload(inputs: Inputs, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Return the payload with its literature ids."""
    resolved = evidence(inputs)
    return attach_literature(
        build_core_payload(load_predictions(inputs, weights), resolved), resolved
    )


def release(inputs: Inputs) -> DataFrame:
    """Return the release rows (the payload with literature ids and summaries), staged but not published."""
    return summarise(staged(load_cited_payload(inputs)))


def metadata(inputs: Inputs) -> DataFrame:
    """Return one metadata row per publication in the input literature responses."""
    return extract_publication_metadata(inputs.read("literature_responses"))


def get_lookup_table_names(inputs: Inputs) -> list[str]:
    """Return the entity lookup's source tables: the code tables if provided, otherwise the evidence."""
    return (
        ["gene_codes", "drug_codes"]
        if inputs.has("gene_codes") or inputs.has("drug_codes")
        else ["evidence"]
    )


def lookup(inputs: Inputs) -> DataFrame:
    """Return the entity lookup that the feature table's codes refer to."""
    tables = get_lookup_table_names(inputs)
    if tables == ["evidence"]:
        return lookups.build_lookup(evidence(inputs))
    return lookups.combine_codes(*map(inputs.read, tables))


def load_examples(inputs: Inputs, codes: DataFrame | None = None) -> DataFrame:
    """Return the feature rows with a known gene and drug, decoded with the ``codes`` lookup if provided."""
    return filter_usable_examples(
        decode_examples(
            inputs.read("ml_examples"), lookup(inputs) if codes is None else codes
        )
    )
