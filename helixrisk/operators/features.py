"""Infer the feature schema and encode the feature matrix shared by all three models."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from helixrisk.errors import InvalidInputError
from helixrisk.functions.expressions import literal, sql_literal_list, quoted
from helixrisk.functions.text import (
    clean,
    clean_or_null,
    is_blank,
    number,
    number_or_zero,
)
from helixrisk.operators.examples import LABEL_COLUMNS
from helixrisk.operators.frames import with_text_columns
from helixrisk.operators.joins import skew_safe_join
from helixrisk.operators.ranking import with_row_number

NUMERIC, CATEGORICAL = "numeric", "categorical"
CATEGORIES_SCHEMA = "field string, value string, code bigint, first_example_no bigint"
# Fields with at most this many categories are encoded with an array literal in the query plan; the rest use a join.
MAX_INLINE_CATEGORIES = 256

_NON_FEATURE_COLUMNS = frozenset({"example_no", "gene", "drug_name", *LABEL_COLUMNS})
_OUTCOME_PREFIX = "y_"


@dataclass(frozen=True)
class Field:
    """A feature column. It is categorical if any of its values does not parse as a number."""

    name: str
    kind: str
    n_not_number: int


@dataclass(frozen=True)
class FeatureSchema:
    """The ordered fields and their category codes. The codes stay in a DataFrame because cardinality may be high."""

    fields: Sequence[Field]
    categories: DataFrame

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]


def get_feature_columns(
    examples: DataFrame, exclude: Collection[str] = (), with_row_id: bool = False
) -> list[str]:
    """Return the feature columns, excluding labels, outcomes and names. ``row_id`` leaks the label, so it is opt-in."""
    excluded_columns = {
        *_NON_FEATURE_COLUMNS,
        *exclude,
        *([] if with_row_id else ["row_id"]),
    }
    names = [
        name
        for name in examples.columns
        if name not in excluded_columns and not name.lower().startswith(_OUTCOME_PREFIX)
    ]
    if not names:
        raise InvalidInputError("The examples have no feature columns")
    return names


def infer_fields(examples: DataFrame, names: Sequence[str]) -> list[Field]:
    """Infer whether each column in ``names`` is numeric or categorical, in a single pass."""
    non_numeric_counts = examples.agg(
        *(F.expr(f"count_if({number.sql(quoted(name))} IS NULL)") for name in names)
    ).first()
    return [
        Field(name, CATEGORICAL if count else NUMERIC, count)
        for name, count in zip(names, non_numeric_counts, strict=True)
    ]


def get_categorical_names(fields: Sequence[Field]) -> list[str]:
    """Return the names of the categorical fields, in order."""
    return [field.name for field in fields if field.kind == CATEGORICAL]


def build_category_codes(examples: DataFrame, names: Sequence[str]) -> DataFrame:
    """Index each field's non-blank values from 1 in order of first appearance, so codes are stable under appends."""
    if not names:
        return examples.sparkSession.createDataFrame([], CATEGORIES_SCHEMA)
    stack_args = ", ".join(
        f"{literal(name)}, {clean_or_null.sql(quoted(name))}" for name in names
    )
    first_occurrences = (
        examples.selectExpr(
            "example_no", f"stack({len(names)}, {stack_args}) AS (field, value)"
        )
        .dropna()
        .groupBy("field", "value")
        .agg(F.min("example_no").alias("first_example_no"))
    )
    indexed = with_row_number(
        first_occurrences, ["field"], ["first_example_no"], "code"
    )
    return indexed.select("field", "value", "code", "first_example_no")


def infer_schema(
    examples: DataFrame, exclude: Collection[str] = (), with_row_id: bool = False
) -> FeatureSchema:
    """Infer the feature schema from usable examples."""
    fields = infer_fields(examples, get_feature_columns(examples, exclude, with_row_id))
    return FeatureSchema(
        fields, build_category_codes(examples, get_categorical_names(fields))
    )


def describe_schema(schema: FeatureSchema) -> DataFrame:
    """Return one row per field with its position, kind, non-numeric value count and category count."""

    def field_row_sql(position: int, field: Field) -> str:
        n_categories = (
            f"count_if(field = {literal(field.name)})"
            if field.kind == CATEGORICAL
            else "bigint(NULL)"
        )
        return f"{literal(field.name)}, {position}, {literal(field.kind)}, {field.n_not_number}L, {n_categories}"

    row_exprs = [
        field_row_sql(position, field)
        for position, field in enumerate(schema.fields, 1)
    ]
    stack_expr = F.expr(
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (name, position, kind, n_not_number, n_categories)"
    )
    return schema.categories.agg(stack_expr, F.count("*").alias("_all")).drop("_all")


def _collect_low_cardinality_categories(schema: FeatureSchema) -> dict[str, list[str]]:
    """Collect the values of each low-cardinality categorical field to the driver, in code order."""
    values_by_field = {name: [] for name in get_categorical_names(schema.fields)}
    capped_categories = schema.categories.filter(
        f"code <= {MAX_INLINE_CATEGORIES + 1}"
    ).select("code", "field", "value")
    for _, name, value in sorted(capped_categories.collect()):
        values_by_field[name].append(value)
    return {
        name: values
        for name, values in values_by_field.items()
        if 0 < len(values) <= MAX_INLINE_CATEGORIES
    }


def encode(examples: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Add ``features`` (32-bit floats in schema order) and ``n_unseen`` (the count of categories not in the schema).

    Blanks, unseen categories, unparseable numbers and missing columns are all encoded as 0.
    """
    df = with_text_columns(examples, schema.names)
    inline_categories = _collect_low_cardinality_categories(schema)
    feature_exprs, unseen_exprs = [], ["0"]
    for position, field in enumerate(schema.fields):
        column = quoted(field.name)
        if field.kind == NUMERIC:
            feature_exprs.append(number_or_zero.sql(column))
            continue
        if field.name in inline_categories:
            feature_exprs.append(
                f"array_position(array({sql_literal_list(*inline_categories[field.name])}), {clean.sql(column)})"
            )
        else:
            codes = schema.categories.filter(col("field") == field.name).selectExpr(
                "value _value", f"code _code_{position}"
            )
            df = skew_safe_join(
                df.withColumn("_value", clean(column)), codes, ["_value"], "left"
            )
            feature_exprs.append(f"coalesce(_code_{position}, 0)")
        unseen_exprs.append(
            f"int({feature_exprs[-1]} = 0 AND NOT {is_blank.sql(column)})"
        )
    features_sql = ", ".join(f"float({expr})" for expr in feature_exprs)
    return df.selectExpr(
        *map(quoted, examples.columns),
        f"array({features_sql}) AS features",
        f"{' + '.join(unseen_exprs)} AS n_unseen",
    )
