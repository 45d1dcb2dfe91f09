"""Reference DuckDB SQL for the release queries, written for readability rather than performance."""

from helixrisk.queries.text_sql import (
    normalize_raw_text,
    clean,
    derive_pair_id,
    first_clean,
    number,
    extract_strict_ids,
    parse_binary_flag,
)

DETAIL_COLUMNS = """variant_haplotypes alleles phenotype_category phenotype_dominant significance evidence_strength
    evidence_strength_num sentence notes moa indications atc drug_frequency gene_frequency""".split()
MODEL_SCORE_COLUMNS = "p_tree_a, p_tree_b, p_net, y_tree_a, y_tree_b, y_net"
EARLIER_SCORES = (
    "(FROM scored_predictions WHERE scored_at < TIMESTAMPTZ '2025-03-01 00:00:00+00')"
)

_GENE_COLUMNS = ("gene", "gene_name", "gene_id")
_DRUG_COLUMNS = ("drug_name_curated", "drug_name_registry", "drug_name", "drug_norm")


def _source_column_sql(columns: tuple[str, ...]) -> str:
    return (
        "CASE "
        + " ".join(
            f"WHEN {clean(f'raw.{name}')} <> '' THEN '{name}'" for name in columns
        )
        + " END"
    )


def named_evidence_sql(table: str) -> str:
    return f"""
    SELECT * REPLACE ({first_clean(*_GENE_COLUMNS)} AS gene, {first_clean(*_DRUG_COLUMNS)} AS drug_name),
           {_source_column_sql(_GENE_COLUMNS)} AS gene_source, {_source_column_sql(_DRUG_COLUMNS)} AS drug_source,
           coalesce({number("evidence_strength_num")}, 0) * 1000 + coalesce({number("pmid_n")}, 0) AS score
    FROM {table} raw"""


def resolved_evidence(table: str) -> str:
    return f"""
    SELECT * REPLACE (coalesce(nullif({clean("row_id")}, ''), {derive_pair_id("gene", "drug_name")}) AS row_id)
    FROM ({named_evidence_sql(table)}) WHERE gene <> '' AND drug_name <> ''"""


def validated_scores_sql(table: str) -> str:
    return f"""
    SELECT *, CASE WHEN gene = '' THEN 'gene_blank' WHEN drug_name = '' THEN 'drug_blank'
                   WHEN (p_tree_a BETWEEN 0 AND 1 AND p_tree_b BETWEEN 0 AND 1 AND p_net BETWEEN 0 AND 1) IS NOT TRUE
                       THEN 'bad_probability'
                   WHEN y_tree_a IS NULL OR y_tree_b IS NULL OR y_net IS NULL THEN 'bad_vote' END AS reason
    FROM (SELECT prediction_no, scored_at, {clean("row_id")} AS own_id, {clean("gene")} AS gene,
                 {clean("drug_name")} AS drug_name, {parse_binary_flag("true_label")} AS true_label,
                 {number("p_tree_a")} AS p_tree_a, {number("p_tree_b")} AS p_tree_b, {number("p_net")} AS p_net,
                 {parse_binary_flag("y_tree_a")} AS y_tree_a, {parse_binary_flag("y_tree_b")} AS y_tree_b,
                 {parse_binary_flag("y_net")} AS y_net
          FROM {table})"""


def _ensemble_sql(table: str) -> str:
    return f"""
    SELECT prediction_no, coalesce(nullif(own_id, ''), {derive_pair_id("gene", "drug_name")}) AS row_id, gene, drug_name,
           true_label, {MODEL_SCORE_COLUMNS},
           p_tree_a * 0.4::DOUBLE + p_tree_b * 0.3::DOUBLE + p_net * 0.3::DOUBLE AS weighted_prob,
           (weighted_prob >= 0.5)::INT AS weighted_pred, (y_tree_a + y_tree_b + y_net >= 2)::INT AS majority_pred
    FROM ({validated_scores_sql(table)}) WHERE reason IS NULL"""


RESOLVED_EVIDENCE = resolved_evidence("evidence")
EVIDENCE_RESOLVE = f"SELECT evidence_no, row_id, gene, drug_name, gene_source, drug_source FROM ({RESOLVED_EVIDENCE})"
FIRST_EVIDENCE = f"FROM ({RESOLVED_EVIDENCE}) QUALIFY evidence_no = min(evidence_no) OVER (PARTITION BY row_id)"
ENSEMBLE_PREDICTIONS = _ensemble_sql("scored_predictions")


def payload_sql(table: str) -> str:
    return f"""
    SELECT p.row_id, p.* EXCLUDE (row_id), e.evidence_no,
           {", ".join(f"{normalize_raw_text(f'e.{name}')} AS {name}" for name in DETAIL_COLUMNS)}
    FROM (FROM ({_ensemble_sql(table)})
          QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY weighted_prob DESC, prediction_no) = 1) p
    LEFT JOIN ({FIRST_EVIDENCE}) e ON (p.row_id, p.gene, p.drug_name) = (e.row_id, e.gene, e.drug_name)"""


FINALIZE_PAYLOAD = payload_sql("scored_predictions")

PAIR_LITERATURE = f"""
    WITH resolved AS ({RESOLVED_EVIDENCE}),
    lists AS (SELECT row_id, 1 AS source, evidence_no, {extract_strict_ids("pmid")} AS ids FROM resolved
              UNION ALL SELECT row_id, 2, evidence_no, {extract_strict_ids("pmid_extra")} FROM resolved),
    mentions AS (SELECT row_id, unnest(ids) AS id, [source, evidence_no, generate_subscripts(ids, 1)] AS place
        FROM lists),
    ordered AS (SELECT row_id, string_agg(id, ',' ORDER BY place) AS pmids
                FROM (SELECT row_id, id, min(place) AS place FROM mentions GROUP BY ALL) GROUP BY row_id)
    SELECT row_id, count(*) OVER (PARTITION BY row_id) AS n_rows, coalesce(pmids, '-') AS pmids,
           evidence_no AS best_evidence_no,
           coalesce({extract_strict_ids("pmid")}[1], {extract_strict_ids("pmid_extra")}[1], '') AS best_pmid,
           {first_clean("sentence", "notes")} AS best_title,
           {first_clean("publication_year", "curation_year")} AS best_year
    FROM resolved LEFT JOIN ordered USING (row_id)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY score DESC, evidence_no) = 1"""

CITED_PAYLOAD = f"""
    SELECT p.*, coalesce(pmids, '-') AS pmids, coalesce(best_pmid, '') AS best_pmid,
           coalesce(best_title, '') AS best_title, coalesce(best_year, '') AS best_year
    FROM ({FINALIZE_PAYLOAD}) p LEFT JOIN ({PAIR_LITERATURE}) USING (row_id)"""
ATTACH_LITERATURE_IDS = f"""
    SELECT row_id, gene, drug_name, pmids, best_pmid, best_title, best_year FROM ({CITED_PAYLOAD})"""


def _toxicity_label_sql(flag: str) -> str:
    return f"if({flag} = 1, 'toxic', 'non-toxic')"


def summary_sql(rows: str) -> str:
    fallback_exprs = ", ".join(
        f"nullif(nullif({clean(name)}, ''), '-')"
        for name in ("sentence", "notes", "evidence_strength")
    )
    return rf"""
    SELECT *, printf(
        'The DNA analysis is complete. Our ensemble model indicates that %s is %s to exhibit a toxic response when %s '
        || 'is administered, underscoring our pipeline''s consolidated judgement. Per-model probabilities — A %.2f%%, '
        || 'B %.2f%%, Net %.2f%%; Ensemble %.2f%% (decision: %s). Per-model decisions — A %s, B %s, Net %s; '
        || 'Ensemble %s. Evidence identifiers (PMID): %s.',
        if(gene = lower(gene), upper(gene), gene), if(weighted_pred = 1, 'likely', 'not expected'),
        if(drug_name = lower(drug_name),
           array_to_string([upper(run[1]) || run[2:] FOR run IN regexp_extract_all(drug_name, '\pL+|\PL+')], ''),
           drug_name),
        p_tree_a * 100, p_tree_b * 100, p_net * 100, weighted_prob * 100, {_toxicity_label_sql("weighted_pred")},
        {_toxicity_label_sql("y_tree_a")}, {_toxicity_label_sql("y_tree_b")}, {_toxicity_label_sql("y_net")}, {_toxicity_label_sql("weighted_pred")},
        replace(pmids, ',', ', ')) AS summary,
        coalesce('PMID: ' || nullif(pmids, '-'), {fallback_exprs},
                 'Evidence supported by curated pharmacogenomic knowledge base.') AS evidence_support
    FROM ({rows})"""


RELEASE_ROWS = summary_sql(CITED_PAYLOAD)
SUMMARIZE_PAYLOAD = f"SELECT row_id, gene, drug_name, summary FROM ({RELEASE_ROWS})"
RELEASE_FROM_SCORES = f"""
    SELECT row_id, prediction_no, gene, drug_name, weighted_prob, weighted_pred, majority_pred, pmids, best_pmid,
           best_title, best_year, summary, evidence_support
    FROM ({RELEASE_ROWS})"""

PAIR_OUTER_MERGE = f"""
    SELECT row_id, gene, drug_name,
           CASE WHEN evidence_no IS NULL THEN 'prediction_only' WHEN prediction_no IS NULL THEN 'evidence_only'
                ELSE 'both' END AS side,
           prediction_no, weighted_prob, evidence_no,
           if(evidence_no IS NULL, NULL, {clean("significance")}) AS significance
    FROM ({ENSEMBLE_PREDICTIONS}) FULL JOIN ({FIRST_EVIDENCE}) USING (row_id, gene, drug_name)"""

PAYLOAD_RESCORING_MERGE = f"""
    SELECT row_id, n.gene, n.drug_name, n.prediction_no, n.weighted_prob, n.weighted_pred, n.evidence_no,
           CASE WHEN o.prediction_no IS NULL THEN 'inserted' WHEN o.prediction_no = n.prediction_no THEN 'unchanged'
                ELSE 'updated' END AS action,
           o.weighted_prob AS previous_prob
    FROM ({FINALIZE_PAYLOAD}) n LEFT JOIN ({payload_sql(EARLIER_SCORES)}) o USING (row_id)"""

_REQUESTS = f"""
    SELECT request_id, lower({clean("gene")}) AS gene_key, lower({clean("drug_name")}) AS drug_key
    FROM export_requests"""

EXPORT_GENE_TOXIC = f"""
    SELECT gene_key, (row_number() OVER (PARTITION BY gene_key ORDER BY weighted_prob DESC,
           prediction_no))::INT AS position,
           row_id, gene, drug_name, weighted_prob, {MODEL_SCORE_COLUMNS}, summary, evidence_support
    FROM (SELECT DISTINCT gene_key FROM ({_REQUESTS}) WHERE drug_key = '')
    JOIN ({RELEASE_ROWS}) ON lower(gene) = gene_key AND weighted_pred = 1"""

EXPORT_GENE_DRUG_DETAIL = f"""
    SELECT gene_key, drug_key, row_id, gene, drug_name, summary, {", ".join(DETAIL_COLUMNS)}, pmids, best_pmid, best_title,
           best_year, weighted_prob, {MODEL_SCORE_COLUMNS}, evidence_support
    FROM (SELECT DISTINCT gene_key, drug_key FROM ({_REQUESTS}))
    JOIN ({RELEASE_ROWS}) ON lower(gene) = gene_key AND lower(drug_name) = drug_key"""

EXPORT_REQUEST_STATUS = f"""
    WITH counted AS (
        SELECT request_id, gene_key, drug_key, count(row_id) AS n_gene,
               count(*) FILTER (if(drug_key = '', weighted_pred = 1, lower(drug_name) = drug_key)) AS n_rows
        FROM ({_REQUESTS}) LEFT JOIN ({FINALIZE_PAYLOAD}) ON lower(gene) = gene_key GROUP BY ALL)
    SELECT request_id, if(drug_key = '', 'toxic', 'detail') AS mode,
           CASE WHEN gene_key = '' THEN 'invalid' WHEN n_gene = 0 THEN 'gene_not_found' WHEN n_rows > 0 THEN 'ok'
                WHEN drug_key = '' THEN 'empty' ELSE 'pair_not_found' END AS status,
           n_rows,
           CASE WHEN status IN ('ok', 'empty') THEN
               replace('export_' || gene_key || '_' || if(drug_key = '', 'toxic', drug_key) || '.csv', ' ', '_')
           END AS file_name
    FROM counted"""
