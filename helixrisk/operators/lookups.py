"""The entity lookup table, which maps ``kind`` (gene or drug) and ``name`` to the integer ``code`` the models use."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, create_map, explode, lit

from helixrisk.operators.frames import first_that_holds
from helixrisk.operators.ranking import with_row_number

LOOKUP_SCHEMA = "kind string, name string, code bigint"
_ENTITY_KEY = ["kind", "name"]


def combine_codes(gene_codes: DataFrame, drug_codes: DataFrame) -> DataFrame:
    """Union the gene and drug code tables into a single lookup."""
    genes = gene_codes.select(lit("gene").alias("kind"), "name", "code")
    return genes.unionByName(
        drug_codes.select(lit("drug").alias("kind"), "name", "code")
    )


def _distinct_entities(evidence: DataFrame) -> DataFrame:
    name_by_kind = create_map(lit("gene"), "gene", lit("drug"), "drug_name")
    return evidence.select(explode(name_by_kind).alias(*_ENTITY_KEY)).distinct()


def _assign_codes(entities: DataFrame) -> DataFrame:
    return with_row_number(entities, ["kind"], ["name"], "code").withColumn(
        "code", col("code") - 1
    )


def build_lookup(evidence: DataFrame) -> DataFrame:
    """Assign zero-based codes to the genes and drugs in resolved evidence, per kind and in code point order."""
    return _assign_codes(_distinct_entities(evidence))


def extend_lookup(stored: DataFrame, evidence: DataFrame) -> DataFrame:
    """Append names missing from ``stored``, flagged ``is_new``. Existing codes are preserved, as models rely on them."""
    next_codes = stored.groupBy("kind").agg((F.max("code") + 1).alias("next_code"))
    new_entities = _assign_codes(
        _distinct_entities(evidence).join(stored, _ENTITY_KEY, "left_anti")
    )
    # There are two kinds, so the broadcast has at most two rows.
    new_entries = new_entities.join(broadcast(next_codes), "kind", "left").select(
        *_ENTITY_KEY,
        (col("code") + coalesce("next_code", lit(0))).alias("code"),
        lit(True).alias("is_new")
    )
    return stored.select(*_ENTITY_KEY, "code", lit(False).alias("is_new")).unionByName(
        new_entries
    )


def compute_lookup_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Compare each name's code across two lookups and report what its stored code decodes to in ``rebuilt``."""
    change_conditions = {
        "added": "stored_code IS NULL",
        "dropped": "rebuilt_code IS NULL",
        "moved": "stored_code != rebuilt_code",
    }
    decoded = stored.join(
        rebuilt.withColumnRenamed("name", "decodes_to"), ["kind", "code"], "left"
    )
    return (
        decoded.withColumnRenamed("code", "stored_code")
        .join(rebuilt.withColumnRenamed("code", "rebuilt_code"), _ENTITY_KEY, "full")
        .select(
            *_ENTITY_KEY,
            "stored_code",
            "rebuilt_code",
            first_that_holds(change_conditions, "same").alias("change"),
            "decodes_to"
        )
    )
