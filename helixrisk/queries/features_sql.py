"""DuckDB SQL reference implementations of the feature queries, written for readability rather than speed."""

from helixrisk.queries.release_sql import EVIDENCE_RESOLVE
from helixrisk.queries.text_sql import clean, derive_pair_id, number, parse_binary_flag

FIELDS = """gene_enc drug_enc atc_level2_enc atc_level4_enc significance_enc pmid_n is_rsid is_starallele
    has_copy_number variant_len sentence_len_w notes_len_w phenotype_category""".split()

_STORED_LOOKUP = "SELECT 'gene' AS kind, name, code FROM gene_codes UNION ALL SELECT 'drug', name, code FROM drug_codes"
_ENTITY_NAMES = f"""
    WITH resolved AS ({EVIDENCE_RESOLVE})
    SELECT 'gene' AS kind, gene AS name FROM resolved UNION SELECT 'drug', drug_name FROM resolved"""

ENTITY_LOOKUP_BUILD = f"""
    SELECT kind, name, row_number() OVER (PARTITION BY kind ORDER BY name) - 1 AS code FROM ({_ENTITY_NAMES})"""

ENTITY_LOOKUP_EXTEND = f"""
    WITH kept AS ({_STORED_LOOKUP})
    SELECT *, false AS is_new FROM kept
    UNION ALL
    SELECT kind, name,
           (SELECT coalesce(max(code), -1) FROM kept WHERE kept.kind = added.kind)
               + row_number() OVER (PARTITION BY kind ORDER BY name),
           true
    FROM (FROM ({_ENTITY_NAMES}) ANTI JOIN kept USING (kind, name)) added"""

ENTITY_LOOKUP_DRIFT = f"""
    WITH rebuilt AS ({ENTITY_LOOKUP_BUILD}),
    compared AS (SELECT kind, name, s.code AS stored_code, r.code AS rebuilt_code
                 FROM ({_STORED_LOOKUP}) s FULL JOIN rebuilt r USING (kind, name))
    SELECT c.*, CASE WHEN stored_code IS NULL THEN 'added' WHEN rebuilt_code IS NULL THEN 'dropped'
                     WHEN stored_code = rebuilt_code THEN 'same' ELSE 'moved' END AS change, r.name AS decodes_to
    FROM compared c LEFT JOIN rebuilt r ON r.kind = c.kind AND r.code = c.stored_code"""


def _decode_error_cases_sql(kind: str, name_col: str) -> str:
    return f"""WHEN {clean(f"{kind}_enc")} = '' THEN '{kind}_blank'
        WHEN {number(f"{kind}_enc")} IS NULL THEN '{kind}_not_number' WHEN {name_col} IS NULL THEN '{kind}_unknown'"""


_DECODED_EXAMPLES = f"""
    SELECT *, CASE {_decode_error_cases_sql("gene", "gene")} {_decode_error_cases_sql("drug", "drug_name")} ELSE 'ok' END AS status,
           {derive_pair_id("gene", "drug_name")} AS row_id, {parse_binary_flag("y_toxicity")} AS label
    FROM (SELECT x.*, nullif({clean("g.name")}, '') AS gene, nullif({clean("d.name")}, '') AS drug_name
          FROM ml_examples x LEFT JOIN gene_codes g ON g.code = trunc({number("gene_enc")})
          LEFT JOIN drug_codes d ON d.code = trunc({number("drug_enc")}))"""

EXAMPLES_DECODE = (
    f"SELECT example_no, status, gene, drug_name, row_id FROM ({_DECODED_EXAMPLES})"
)
USABLE_EXAMPLES = f"FROM ({_DECODED_EXAMPLES}) WHERE status = 'ok'"
LABELLED_EXAMPLES = f"{USABLE_EXAMPLES} AND label IS NOT NULL"


def _unpivot_features_sql(examples_sql: str) -> str:
    field_structs = ", ".join(
        f"struct_pack(field := '{name}', position := {position}, raw := {name})"
        for position, name in enumerate(FIELDS, 1)
    )
    return f"""
    SELECT *, {clean("raw")} AS value, {number("raw")} AS amount
    FROM (SELECT example_no, label, unnest([{field_structs}], recursive := true) FROM ({examples_sql}))"""


def _infer_schema_sql(examples_sql: str) -> str:
    return f"""
    SELECT field AS name, position, if(count(amount) = count(*), 'numeric', 'categorical') AS kind,
           count(*) - count(amount) AS n_not_number,
           if(count(amount) = count(*), NULL, count(DISTINCT nullif(value, ''))) AS n_categories
    FROM ({_unpivot_features_sql(examples_sql)}) GROUP BY field, position"""


def _category_codes_sql(unpivoted_sql: str) -> str:
    return f"""
    SELECT field, value, row_number() OVER (PARTITION BY field ORDER BY min(example_no)) AS code,
           min(example_no) AS first_example_no
    FROM ({unpivoted_sql}) WHERE value <> '' GROUP BY field, value"""


def encode_features_sql(examples_sql: str, training_sql: str) -> str:
    return f"""
    SELECT example_no, label, list(coalesce(if(kind = 'numeric', amount, code), 0)::FLOAT
           ORDER BY c.position) AS features,
           (count(*) FILTER (kind = 'categorical' AND value <> '' AND code IS NULL))::INT AS n_unseen
    FROM ({_unpivot_features_sql(examples_sql)}) c JOIN ({_infer_schema_sql(training_sql)}) s ON s.name = c.field
    LEFT JOIN ({_category_codes_sql(_unpivot_features_sql(training_sql))}) USING (field, value) GROUP BY example_no, label"""


FEATURE_SCHEMA_INFER = _infer_schema_sql(USABLE_EXAMPLES)

CATEGORY_CODES = _category_codes_sql(f"""
    SELECT example_no, field, value FROM ({_unpivot_features_sql(USABLE_EXAMPLES)})
    WHERE field IN (SELECT name FROM ({FEATURE_SCHEMA_INFER}) WHERE kind = 'categorical')
    UNION ALL SELECT example_no, 'row_id', row_id FROM ({USABLE_EXAMPLES})""")

FEATURES_ENCODE = f"SELECT example_no, label, features FROM ({encode_features_sql(USABLE_EXAMPLES, USABLE_EXAMPLES)})"

LABEL_AUDIT = f"""
    SELECT row_id, gene, drug_name, count(*) AS n_examples, count(*) FILTER (label = 1) AS n_positive,
           count(*) FILTER (label = 0) AS n_negative, count(*) FILTER ({clean("y_toxicity")} = '') AS n_blank,
           n_examples - n_positive - n_negative - n_blank AS n_invalid, count(DISTINCT label)::INT AS n_classes,
           n_positive / nullif(n_positive + n_negative, 0) AS positive_rate
    FROM ({USABLE_EXAMPLES}) GROUP BY row_id, gene, drug_name"""

SAMPLE_WITH_EVIDENCE = f"""
    WITH eligible AS ({LABELLED_EXAMPLES}), head AS (FROM eligible ORDER BY example_no LIMIT 20),
    sampled AS (FROM eligible
                WHERE example_no IN (SELECT example_no FROM head) OR (SELECT count(DISTINCT label) FROM head) < 2)
    SELECT 'ml_examples' AS source, example_no AS row_no, row_id, gene, drug_name, label FROM sampled
    UNION ALL
    SELECT 'evidence', evidence_no, row_id, gene, drug_name, NULL
    FROM ({EVIDENCE_RESOLVE}) SEMI JOIN sampled USING (row_id)"""
