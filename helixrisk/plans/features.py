"""Training preparation jobs: the entity lookup, the feature schema, the feature matrix and a small sample."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from helixrisk.models.folder import LOOKUP, ModelStore
from helixrisk.operators import lookups
from helixrisk.operators.examples import (
    filter_evidence_for_examples,
    take_first_examples,
    filter_labelled_examples,
    with_label,
)
from helixrisk.operators.features import describe_schema, encode, infer_schema
from helixrisk.operators.payload import PAIR_KEY
from helixrisk.plans import prepared
from helixrisk.sources.published import publish, publish_report
from helixrisk.sources.tables import Inputs
from helixrisk.staging import staged, run_concurrently


def build_lookup(inputs: Inputs, models: str) -> DataFrame:
    """Build and save the entity lookup, using each gene's and drug's sorted position in the evidence as its code."""
    store = ModelStore(inputs.spark, models)
    store.save_lookup(lookups.build_lookup(prepared.evidence(inputs)))
    return store.load_lookup()


def extend_lookup(inputs: Inputs, models: str) -> DataFrame:
    """Add the evidence's new genes and drugs to the saved lookup, or to the input code tables if none is saved yet."""
    store = ModelStore(inputs.spark, models)
    base_lookup = store.load_lookup() if store.has(LOOKUP) else prepared.lookup(inputs)
    return store.save_lookup(
        lookups.extend_lookup(base_lookup, prepared.evidence(inputs))
    )


def save_feature_schema(
    inputs: Inputs, models: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Infer whether each feature column is numeric or categorical, and save the resulting schema."""
    store = ModelStore(inputs.spark, models)
    store.save_schema(infer_schema(prepared.load_examples(inputs), exclude))
    return describe_schema(store.load_schema())


def encode_features(
    inputs: Inputs, models: str, out: str, create_schema: bool = True
) -> DataFrame:
    """Publish the feature matrix encoded with the saved schema. With ``create_schema``, infer a missing schema."""
    examples = prepared.load_examples(inputs)
    schema = ModelStore(inputs.spark, models).load_schema(
        partial(infer_schema, examples) if create_schema else None
    )
    matrix = with_label(encode(examples, schema)).select(
        "example_no", "label", "features", "n_unseen"
    )
    return publish(
        matrix.withMetadata("features", {"fields": schema.names}), f"{out}/features"
    )


def cut_sample(inputs: Inputs, out: str, size: int = 20) -> DataFrame:
    """Write the first ``size`` labelled examples and all evidence for their pairs as CSV, and list the sampled rows.

    ``out`` can then be used as an input folder. Falls back to all labelled rows if the sample has only one class.
    """
    sampled, used_fallback = take_first_examples(
        filter_labelled_examples(prepared.load_examples(inputs)), size
    )
    examples = staged(sampled)
    evidence = staged(filter_evidence_for_examples(examples, prepared.evidence(inputs)))
    run_concurrently(
        inputs.spark,
        lambda: publish(examples, f"{out}/ml_examples", "csv"),
        lambda: publish(evidence, f"{out}/evidence", "csv"),
    )
    publish_report(
        inputs.spark,
        f"{out}/reports/sample",
        {"requested_size": size, "fell_back_to_all_rows": used_fallback},
    )
    example_rows = examples.select(
        lit("ml_examples").alias("source"),
        col("example_no").alias("row_no"),
        *PAIR_KEY,
        "label",
    )
    return example_rows.union(
        evidence.select(lit("evidence"), "evidence_no", *PAIR_KEY, lit(None))
    )
