"""Feature table queries: lookups, decoding, schema inference, encoding, labels and sampling."""

from pyspark.sql import DataFrame, SparkSession

from helixrisk.operators import examples, lookups
from helixrisk.operators import features as encoding
from helixrisk.plans import features, prepared
from helixrisk.queries.workspace import create_run
from helixrisk.sources.tables import Inputs


def entity_lookup_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the gene and drug lookup, using each name's index in sorted order as its code."""
    return features.build_lookup(*create_run(spark, data_dir))


def entity_lookup_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new genes and drugs from the evidence to the stored lookup, preserving existing codes."""
    return features.extend_lookup(*create_run(spark, data_dir))


def entity_lookup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored lookup with one rebuilt from current evidence to show which codes would decode differently."""
    inputs = Inputs(spark, data_dir)
    return lookups.compute_lookup_drift(
        prepared.lookup(inputs), lookups.build_lookup(prepared.evidence(inputs))
    )


def examples_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each feature row's gene, drug and pair id using the stored lookup; ``status`` gives any failure reason."""
    inputs = Inputs(spark, data_dir)
    decoded = examples.decode_examples(
        inputs.read("ml_examples"), prepared.lookup(inputs)
    )
    return decoded.select("example_no", "status", "gene", "drug_name", "row_id")


def feature_schema_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and save the feature schema, which marks each column as numeric or categorical."""
    return features.save_feature_schema(*create_run(spark, data_dir))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign codes to categorical feature values and pair ids in order of first appearance."""
    examples_df = prepared.load_examples(Inputs(spark, data_dir))
    fields = encoding.infer_fields(
        examples_df, encoding.get_feature_columns(examples_df)
    )
    return encoding.build_category_codes(
        examples_df, [*encoding.get_categorical_names(fields), "row_id"]
    )


def features_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the examples as the numeric feature matrix shared by all three models."""
    inputs, out = create_run(spark, data_dir)
    return features.encode_features(inputs, out, out).select(
        "example_no", "label", "features"
    )


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, invalid and conflicting training labels for each pair."""
    return examples.audit_labels(prepared.load_examples(Inputs(spark, data_dir)))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled examples deterministically into train and validation sets, stratified by label."""
    labelled = examples.filter_labelled_examples(
        prepared.load_examples(Inputs(spark, data_dir))
    )
    return examples.stratified_split(labelled.select("example_no", "label"))


def sample_with_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a referentially consistent sample: the first 20 labelled examples and all evidence for their pairs."""
    return features.cut_sample(*create_run(spark, data_dir))
