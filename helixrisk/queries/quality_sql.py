"""Reference DuckDB SQL for the data quality queries, written for readability rather than performance."""

from helixrisk.queries.features_sql import EXAMPLES_DECODE
from helixrisk.queries.release_sql import (
    ENSEMBLE_PREDICTIONS,
    RESOLVED_EVIDENCE,
    named_evidence_sql,
    validated_scores_sql,
)
from helixrisk.queries.text_sql import (
    normalize_raw_text,
    clean,
    number,
    extract_strict_ids,
)
from helixrisk.sources.tables import EVIDENCE_TEXT_COLUMNS

EVIDENCE_CSV_ROUNDTRIP = f"""
    SELECT evidence_no, {", ".join(f"{normalize_raw_text(name)} AS {name}" for name in EVIDENCE_TEXT_COLUMNS)} FROM evidence"""

INPUT_REJECTS = f"""
    SELECT 'evidence' AS source, evidence_no AS row_no, if(gene = '', 'gene_blank', 'drug_blank') AS reason
    FROM ({named_evidence_sql("evidence")}) WHERE gene = '' OR drug_name = ''
    UNION ALL SELECT 'ml_examples', example_no, status FROM ({EXAMPLES_DECODE}) WHERE status <> 'ok'
    UNION ALL SELECT 'scored_predictions', prediction_no, reason FROM ({validated_scores_sql("scored_predictions")})
              WHERE reason IS NOT NULL"""

EVIDENCE_COLUMN_PROFILE = f"""
    WITH cells AS (SELECT column_name, raw, {clean("raw")} AS value
                   FROM evidence UNPIVOT INCLUDE NULLS (raw FOR column_name IN ({", ".join(EVIDENCE_TEXT_COLUMNS)})))
    SELECT column_name, count(*) AS n_rows, count(*) FILTER (raw IS NULL) AS n_null,
           count(*) FILTER ({normalize_raw_text("raw")} = '') AS n_empty_as_read, count(*) FILTER (value = '') AS n_blank,
           count(*) FILTER (value <> '' AND value <> raw) AS n_untidy, count({number("raw")}) AS n_number,
           count(DISTINCT nullif(value, '')) AS n_distinct, max(length(value))::INT AS max_length
    FROM cells GROUP BY column_name"""

EVIDENCE_PAIR_PROFILE = f"""
    SELECT row_id, first(gene ORDER BY evidence_no) AS gene, first(drug_name ORDER BY evidence_no) AS drug_name,
           count(*) AS n_rows, min(evidence_no) AS first_evidence_no,
           first(evidence_no ORDER BY score DESC, evidence_no) AS best_evidence_no, max(score) AS best_score,
           count(DISTINCT nullif(upper({clean("variant_haplotypes")}), '')) AS n_variants,
           len(list_distinct(flatten(list({extract_strict_ids("pmid")} || {extract_strict_ids("pmid_extra")})))) AS n_pmids,
           list_has_all(list(lower({clean("significance")})), ['yes', 'no']) AS conflicting
    FROM ({RESOLVED_EVIDENCE}) GROUP BY row_id"""

ROW_ID_CONFLICTS = f"""
    WITH pooled AS (SELECT row_id, gene, drug_name, true AS curated FROM ({RESOLVED_EVIDENCE})
                    UNION ALL SELECT row_id, gene, drug_name, false FROM ({ENSEMBLE_PREDICTIONS}))
    SELECT row_id, gene, drug_name, count(*) OVER (PARTITION BY row_id) AS n_pairs_of_id,
           count(*) OVER (PARTITION BY gene, drug_name) AS n_ids_of_pair,
           count(*) FILTER (curated) AS n_evidence, count(*) FILTER (NOT curated) AS n_predictions
    FROM pooled GROUP BY row_id, gene, drug_name QUALIFY n_pairs_of_id > 1 OR n_ids_of_pair > 1"""

GENE_ALIAS_GROUPS = f"""
    WITH RECURSIVE names AS (
        SELECT evidence_no, upper({clean("raw")}) AS name
        FROM (SELECT evidence_no, unnest([gene, gene_name, gene_id]) AS raw FROM evidence) WHERE name <> ''),
    links AS (SELECT DISTINCT a.name, b.name AS other FROM names a JOIN names b USING (evidence_no)),
    reached AS (FROM links UNION SELECT r.name, l.other FROM reached r JOIN links l ON r.other = l.name)
    SELECT name, min(other) AS group_name, count(*) AS group_size FROM reached GROUP BY name"""
