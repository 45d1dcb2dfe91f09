"""Decode feature rows to gene-drug pairs, parse their labels, and split and sample the labelled rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from helixrisk.errors import InvalidInputError
from helixrisk.functions.expressions import quoted
from helixrisk.functions.identifiers import pair_id
from helixrisk.functions.text import clean_or_null, is_blank, number, zero_or_one
from helixrisk.operators.frames import first_that_holds
from helixrisk.operators.joins import skew_safe_join
from helixrisk.operators.payload import PAIR_KEY
from helixrisk.operators.ranking import with_row_number

# Accepted label column names, in order of precedence.
LABEL_COLUMNS = ("true_label", "y_toxicity", "label", "target", "y_primary")
SEED = 42
VALIDATION_FRACTION = 0.2
TRAIN, VALIDATION = "train", "validation"

# Maps each entity type to its (code column, name column).
_ENTITY_COLUMNS = {"gene": ("gene_enc", "gene"), "drug": ("drug_enc", "drug_name")}
_HAS_GENE_AND_DRUG = "gene IS NOT NULL AND drug_name IS NOT NULL"


def decode_examples(examples: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``gene``, ``drug_name``, ``row_id`` and a ``status`` that is ``ok`` or identifies the invalid code.

    A code is a position in the lookup table, so it maps to at most one name. If the input already has a gene or drug
    name column, those names are used instead.
    """
    decoded, error_conditions = examples, {}
    for kind, (code_col, name_col) in _ENTITY_COLUMNS.items():
        if name_col in examples.columns:
            decoded = decoded.withColumn(name_col, clean_or_null(name_col))
            error_conditions[f"{kind}_blank"] = f"{name_col} IS NULL"
        elif code_col in examples.columns:
            entity_lookup = lookup.filter(col("kind") == kind).select(
                "code", clean_or_null("name")
            )
            decoded = decoded.withColumn("_code", number(code_col).try_cast("bigint"))
            decoded = skew_safe_join(
                decoded, entity_lookup.toDF("_code", name_col), ["_code"], "left"
            ).drop("_code")
            error_conditions[f"{kind}_blank"] = (
                f"{name_col} IS NULL AND {is_blank.sql(code_col)}"
            )
            error_conditions[f"{kind}_not_number"] = (
                f"{name_col} IS NULL AND {number.sql(code_col)} IS NULL"
            )
            error_conditions[f"{kind}_unknown"] = f"{name_col} IS NULL"
        else:
            raise InvalidInputError(
                f"The examples need a column {code_col} or {name_col}"
            )
    existing_id_col = "row_id" if "row_id" in examples.columns else None
    row_id = when(
        expr(_HAS_GENE_AND_DRUG), pair_id("gene", "drug_name", existing_id_col)
    )
    return decoded.withColumns(
        {"row_id": row_id, "status": first_that_holds(error_conditions, "ok")}
    )


def filter_usable_examples(decoded: DataFrame) -> DataFrame:
    """Return the decoded rows that have both a gene and a drug name."""
    return decoded.filter(_HAS_GENE_AND_DRUG).drop("status")


def find_undecodable_examples(examples: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the rows that cannot be decoded to a gene-drug pair, with a ``reason`` column."""
    failed = decode_examples(examples, lookup).filter(f"NOT ({_HAS_GENE_AND_DRUG})")
    return failed.select(*map(quoted, examples.columns), col("status").alias("reason"))


def find_label_column(examples: DataFrame) -> str:
    """Return the first of :data:`LABEL_COLUMNS` present in the input."""
    for name in LABEL_COLUMNS:
        if name in examples.columns:
            return name
    raise InvalidInputError(
        f"The examples have no label column; expected one of {', '.join(LABEL_COLUMNS)}"
    )


def with_label(examples: DataFrame) -> DataFrame:
    """Add ``label``: 0, 1, or null where the label column holds anything else."""
    return examples.withColumn("label", zero_or_one(find_label_column(examples)))


def filter_labelled_examples(examples: DataFrame) -> DataFrame:
    """Return the rows that have a valid ``label``."""
    return with_label(examples).filter("label IS NOT NULL")


def unlabelled_examples(examples: DataFrame) -> DataFrame:
    """Return the rows excluded from training for a blank or invalid label, with a ``reason`` column."""
    label_col = find_label_column(examples)
    reason = when(is_blank(label_col), "label_blank").otherwise("label_invalid")
    return examples.filter(isnull(zero_or_one(label_col))).withColumn("reason", reason)


def audit_labels(examples: DataFrame) -> DataFrame:
    """Count the positive, negative, blank and invalid labels and the distinct classes for each pair."""
    label_col = find_label_column(examples)
    label = col("label")
    n_positive = count_if(label == 1)
    n_negative = count_if(label == 0)
    return (
        examples.select(
            *PAIR_KEY,
            zero_or_one(label_col).alias("label"),
            is_blank(label_col).alias("blank"),
        )
        .groupBy("row_id")
        .agg(
            F.min(struct("gene", "drug_name"))["gene"].alias("gene"),
            F.min(struct("gene", "drug_name"))["drug_name"].alias("drug_name"),
            count("*").alias("n_examples"),
            n_positive.alias("n_positive"),
            n_negative.alias("n_negative"),
            count_if("blank").alias("n_blank"),
            count_if(label.isNull() & ~col("blank")).alias("n_invalid"),
            ((n_positive > 0).cast("int") + (n_negative > 0).cast("int")).alias(
                "n_classes"
            ),
            avg(label).alias("positive_rate"),
        )
    )


def stratified_split(
    labelled: DataFrame, fraction: float = VALIDATION_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``, deterministically holding out ``fraction`` of each class (to within one row) for validation.

    Each class is ordered by a seeded hash, and a row is held out whenever the rounded ``position * fraction``
    increases. This reaches the target fraction without counting the classes first.
    """
    if not 0 < fraction < 1:
        raise ValueError(
            f"The validation share must lie between 0 and 1, not {fraction}"
        )
    shuffled = with_row_number(
        labelled, ["label"], [xxhash64("example_no", lit(seed)), "example_no"], "_draw"
    )
    is_validation = floor(col("_draw") * fraction + 0.5) > floor(
        (col("_draw") - 1) * fraction + 0.5
    )
    return shuffled.withColumn(
        "split", when(is_validation, VALIDATION).otherwise(TRAIN)
    ).drop("_draw")


def take_first_examples(labelled: DataFrame, size: int) -> tuple[DataFrame, bool]:
    """Return the first ``size`` labelled rows and False, or all rows and True if that sample lacks either class."""
    sample = labelled.orderBy("example_no").limit(size)
    max_example_no, n_classes = sample.agg(
        F.max("example_no"), count_distinct("label")
    ).first()
    return (
        (labelled.filter(col("example_no") <= max_example_no), False)
        if n_classes == 2
        else (labelled, True)
    )


def filter_evidence_for_examples(examples: DataFrame, evidence: DataFrame) -> DataFrame:
    """Filter resolved evidence to the pairs present in ``examples``."""
    return skew_safe_join(
        evidence, examples.select("row_id").distinct(), ["row_id"], "left_semi"
    )
