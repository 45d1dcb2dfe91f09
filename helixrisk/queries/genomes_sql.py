"""DuckDB SQL reference implementations of the genome queries, written for readability rather than speed."""

from helixrisk.queries.release_sql import (
    EARLIER_SCORES,
    FINALIZE_PAYLOAD,
    RESOLVED_EVIDENCE,
    payload_sql,
    summary_sql,
)
from helixrisk.queries.text_sql import WHITESPACE_PATTERN, clean, trim_whitespace

VCF_RECORDS = f"""
    WITH texts AS (SELECT DISTINCT upload_id, line_no, {trim_whitespace("line")} AS text FROM vcf_lines
        WHERE line NOT LIKE '#%'),
    parts AS (SELECT *, if(len(string_split(text, chr(9))) >= 8, string_split(text, chr(9)),
                           regexp_split_to_array(text, '{WHITESPACE_PATTERN}+')) AS f FROM texts)
    SELECT upload_id, line_no, upper({clean("f[1]")}) AS chrom, regexp_replace(chrom, '^CHR', '') AS chrom_short,
           {clean("f[2]")} AS pos, {clean("f[3]")} AS id, upper({clean("f[4]")}) AS ref, {clean("f[5]")} AS alt,
           {clean("f[8]")} AS info, f[10:] AS samples
    FROM parts WHERE len(f) >= 8"""

_SAMPLES = "array_to_string(samples, ':')"
_IS_RS_ID = "regexp_full_match(piece, 'RS?[0-9]+')"


def _split_tokens_sql(text_expr: str, separators: str) -> str:
    """Return SQL that explodes ``records`` into one row per non-blank, upper-cased token (``piece``) of ``text_expr``."""
    exploded_sql = f"SELECT *, unnest(regexp_split_to_array({text_expr}, '[{separators}]')) AS raw FROM records"
    return f"(SELECT *, upper({clean('raw')}) AS piece FROM ({exploded_sql}) WHERE piece <> '')"


def _info_values_sql(keys: str) -> str:
    key_filter = f"contains(entry, '=') AND list_contains({keys.split()}, upper(split_part(entry, '=', 1)))"
    return f"array_to_string([entry[instr(entry, '=') + 1:] FOR entry IN string_split(info, ';') IF {key_filter}], ',')"


_GENES_FROM_MARKERS = ", ".join(
    f"regexp_extract(info, '(?i)(?:{marker})=([^;]+)', 1)"
    for marker in ("gene|genename", "genesymbol", "geneinfo", "hgnc|hgnc_id")
)
_GENES_FROM_INFO_KEYS = _info_values_sql(
    "GENE GENES GENE_NAME GENE_SYMBOL GENENAME GENESYMBOL SYMBOL HGNC HGNC_ID GENEINFO"
)
_ANNOTATIONS = """if(contains(upper(info), 'ANN='), regexp_extract(info, '(?i)ANN=([^;]*)', 1),
    regexp_extract(info, '(?i)CSQ=([^;]*)', 1))"""
_GENES_FROM_ANNOTATIONS = f"""
    array_to_string(flatten([string_split(item, '|')[4:5] FOR item IN string_split({_ANNOTATIONS}, ',')]), '|')"""

_GENE_MENTIONS = f"""
    WITH records AS ({VCF_RECORDS})
    SELECT upload_id, line_no, piece AS token FROM {_split_tokens_sql(f"concat_ws(',', {_GENES_FROM_MARKERS}, {_GENES_FROM_INFO_KEYS})", "|,")}
    WHERE piece <> '.'
    UNION ALL SELECT upload_id, line_no, piece FROM {_split_tokens_sql(_GENES_FROM_ANNOTATIONS, "|")}"""
VCF_GENE_SIGNALS = f"SELECT DISTINCT upload_id, token AS gene FROM ({_GENE_MENTIONS})"

_RS_VALUES = _info_values_sql(
    "RS RSID RSIDS RS_ID DBSNP DBSNP_RS DBSNPID DBSNP_ID DBSNP_RSIDS SNP"
)
_RECORD_VARIANTS = f"""
    WITH mentions AS (
        SELECT upload_id, line_no,
               CASE WHEN {_IS_RS_ID} OR contains(piece, ':') THEN piece WHEN piece LIKE 'CHR%' THEN piece[4:] END AS token
        FROM {_split_tokens_sql("id", ";,")}
        UNION ALL SELECT upload_id, line_no, unnest([chrom, chrom_short]) || ':' || pos FROM records
                  WHERE chrom <> '' AND pos <> ''
        UNION ALL SELECT upload_id, line_no,
                         unnest([chrom || ':' || pos || ':', chrom_short || ':' || pos || ':', '']) || ref || '>'
                             || piece
                  FROM {_split_tokens_sql("alt", ",")}
        UNION ALL SELECT upload_id, line_no, piece FROM {_split_tokens_sql(_RS_VALUES, ",")} WHERE piece NOT IN ('.', '-')
        UNION ALL SELECT upload_id, line_no, piece FROM {_split_tokens_sql(_SAMPLES, "/:")} WHERE {_IS_RS_ID})
    SELECT upload_id, line_no, upper(token) AS token FROM mentions WHERE token <> ''"""
_VARIANT_MENTIONS = f"WITH records AS ({VCF_RECORDS}) FROM ({_RECORD_VARIANTS})"
VCF_VARIANT_SIGNALS = f"SELECT DISTINCT upload_id, token FROM ({_VARIANT_MENTIONS})"

_RECORD_ALLELES = rf"""
    SELECT upload_id, line_no, piece AS token
    FROM ({_split_tokens_sql("id", ";,")} UNION ALL {_split_tokens_sql("alt", ",")} UNION ALL {_split_tokens_sql(_SAMPLES, "/:")}
          UNION ALL {_split_tokens_sql(_info_values_sql("ALLELE ALLELES HAPLOTYPE HAPLOTYPES"), ",")})
    WHERE regexp_full_match(piece, '[A-Z0-9]+\*[A-Z0-9.+-]+')"""
_ALLELE_MENTIONS = f"WITH records AS ({VCF_RECORDS}) {_RECORD_ALLELES}"
VCF_ALLELE_SIGNALS = f"SELECT DISTINCT upload_id, token FROM ({_ALLELE_MENTIONS})"

FIRST_MENTIONS = f"""
    SELECT upload_id, kind, token, min(line_no) AS first_line_no
    FROM (SELECT *, 'gene' AS kind FROM ({_GENE_MENTIONS}) UNION ALL SELECT *, 'variant' FROM ({_VARIANT_MENTIONS})
          UNION ALL SELECT *, 'allele' FROM ({_ALLELE_MENTIONS}))
    GROUP BY ALL"""

VCF_SIGNAL_COUNTS = f"""
    WITH lines AS (SELECT upload_id, count(DISTINCT line_no) AS n_lines, count(*) - n_lines AS n_redelivered,
                          count(DISTINCT line_no) FILTER (line LIKE '#%') AS n_header
                   FROM vcf_lines GROUP BY upload_id),
    kept AS (SELECT upload_id, count(*) AS n FROM ({VCF_RECORDS}) GROUP BY upload_id)
    SELECT lines.*, coalesce(n, 0) AS n_records, n_lines - n_header - coalesce(n, 0) AS n_dropped,
           count(*) FILTER (kind = 'gene') AS n_genes, count(*) FILTER (kind = 'variant') AS n_variants,
           count(*) FILTER (kind = 'allele') AS n_alleles
    FROM lines LEFT JOIN kept USING (upload_id) LEFT JOIN ({FIRST_MENTIONS}) USING (upload_id) GROUP BY ALL"""

_CURATED_TOKENS = f"""
    FROM (SELECT *, unnest(['variant', 'allele']) AS kind,
                 unnest([upper({clean("variant_haplotypes")}), upper({clean("alleles")})]) AS token
          FROM ({RESOLVED_EVIDENCE}))
    WHERE token <> ''"""

_GENOME_GENES = f"""
    SELECT upload_id, token AS gene, 'annotation' AS source FROM signals WHERE kind = 'gene'
    UNION SELECT upload_id, upper(gene), 'evidence' FROM signals JOIN ({_CURATED_TOKENS}) USING (kind, token)
          WHERE upload_id NOT IN (SELECT upload_id FROM signals WHERE kind = 'gene')"""
VCF_GENE_FALLBACK = f"WITH signals AS ({FIRST_MENTIONS}) {_GENOME_GENES}"


def _findings_sql(payload: str) -> str:
    return f"""
    WITH signals AS ({FIRST_MENTIONS}),
    candidates AS (
        SELECT u.upload_id, p.*, v.token IS NOT NULL OR a.token IS NOT NULL AS variant_hit
        FROM uploads u JOIN ({_GENOME_GENES}) g ON g.upload_id = u.upload_id
        JOIN ({summary_sql(f"SELECT *, '-' AS pmids FROM ({payload})")}) p ON upper(p.gene) = g.gene
        LEFT JOIN (FROM signals WHERE kind = 'variant') v ON v.upload_id = u.upload_id
            AND v.token = upper(variant_haplotypes)
        LEFT JOIN (FROM signals WHERE kind = 'allele') a ON a.upload_id = u.upload_id AND a.token = upper(alleles)
        WHERE (file_name ILIKE '%.vcf' OR file_name ILIKE '%.vcf.gz')
          AND upper({trim_whitespace("coalesce(drug_query, '')")}) IN ('', upper(p.drug_name)))
    SELECT upload_id, row_id, gene, drug_name, weighted_prob, weighted_pred, majority_pred, variant_hit,
           evidence_support, summary
    FROM candidates QUALIFY variant_hit = max(variant_hit) OVER (PARTITION BY upload_id)"""


VCF_ANALYSIS = _findings_sql(FINALIZE_PAYLOAD)

# Explode each genotype call into its own record, with only the called allele, no samples, and the call's key as line_no.
SAMPLE_CARRIER_FINDINGS = rf"""
    WITH people AS (
        SELECT *, generate_subscripts(samples, 1) AS sample_no,
               regexp_split_to_array(split_part(unnest(samples), ':', 1), '[/|]') AS genotype
        FROM ({VCF_RECORDS})),
    calls AS (
        SELECT * REPLACE ([line_no, sample_no, generate_subscripts(genotype, 1)] AS line_no),
               upper({trim_whitespace("unnest(genotype)")}) AS called
        FROM people),
    records AS (
        FROM (SELECT * REPLACE (string_split(alt, ',')[try_cast(called AS INT)] AS alt, []::VARCHAR[] AS samples)
              FROM calls WHERE regexp_full_match(called, '[0-9]+'))
        WHERE alt IS NOT NULL),
    payload AS ({FINALIZE_PAYLOAD}),
    matched AS (
        SELECT upload_id, line_no, row_id
        FROM ({_RECORD_VARIANTS}) JOIN payload ON token = upper(variant_haplotypes)
        UNION SELECT upload_id, line_no, row_id FROM ({_RECORD_ALLELES}) JOIN payload ON token = upper(alleles)
        UNION SELECT upload_id, line_no, row_id FROM calls JOIN payload ON called = upper(alleles)
              WHERE regexp_full_match(called, '[A-Z0-9]+\*[A-Z0-9.+-]+'))
    SELECT upload_id, sample_no, row_id, gene, drug_name, weighted_prob, weighted_pred, max(n_calls)::INT AS copies
    FROM (SELECT upload_id, line_no[1], line_no[2]::INT AS sample_no, row_id, count(*) AS n_calls FROM matched
          GROUP BY ALL)
    JOIN payload USING (row_id) GROUP BY ALL"""

VCF_REANALYSIS_CHANGES = f"""
    SELECT upload_id, row_id,
           CASE WHEN o.gene IS NULL THEN 'added' WHEN n.gene IS NULL THEN 'removed' ELSE 'flipped' END AS change,
           o.weighted_prob AS old_prob, n.weighted_prob AS new_prob, o.weighted_pred AS old_pred,
           n.weighted_pred AS new_pred
    FROM ({_findings_sql(payload_sql(EARLIER_SCORES))}) o FULL JOIN ({VCF_ANALYSIS}) n USING (upload_id, row_id)
    WHERE o.weighted_pred IS DISTINCT FROM n.weighted_pred"""

VCF_EVIDENCE_MATCHES = f"""
    SELECT upload_id, row_id, count(*) FILTER (kind = 'variant') AS n_by_variant,
           count(*) FILTER (kind = 'allele') AS n_by_allele,
           count(DISTINCT evidence_no) AS n_evidence,
           first(evidence_no ORDER BY score DESC, evidence_no) AS best_evidence_no
    FROM ({FIRST_MENTIONS}) JOIN ({_CURATED_TOKENS}) USING (kind, token) GROUP BY ALL"""

COHORT_VARIANT_FREQUENCY = f"""
    SELECT kind, token, n_evidence, n_pairs, count(upload_id) AS n_uploads,
           count(upload_id) / (SELECT nullif(count(DISTINCT upload_id), 0) FROM vcf_lines) AS share
    FROM (SELECT kind, token, count(*) AS n_evidence, count(DISTINCT row_id) AS n_pairs FROM ({_CURATED_TOKENS}) GROUP BY ALL)
    LEFT JOIN ({FIRST_MENTIONS}) USING (kind, token) GROUP BY kind, token, n_evidence, n_pairs"""

UNCOVERED_GENES = f"""
    WITH named AS (SELECT gene, count(*) AS n_uploads FROM ({VCF_GENE_SIGNALS})
                   WHERE gene NOT IN (SELECT upper(gene) FROM ({FINALIZE_PAYLOAD})) GROUP BY gene),
    curated AS (SELECT evidence_no, upper({clean("raw")}) AS gene
                FROM (SELECT evidence_no, unnest([gene, gene_name, gene_id]) AS raw FROM evidence))
    SELECT gene, n_uploads, count(DISTINCT evidence_no) AS n_evidence,
           row_number() OVER (ORDER BY n_uploads DESC, gene) AS rank
    FROM named LEFT JOIN curated USING (gene) GROUP BY gene, n_uploads"""

UPLOAD_DRUG_RISK = f"""
    SELECT upload_id, drug_key,
           (row_number() OVER (PARTITION BY upload_id ORDER BY max(weighted_prob) DESC, drug_key))::INT AS rank,
           count(*) AS n_findings, count(*) FILTER (weighted_pred = 1) AS n_toxic, max(weighted_prob) AS max_prob,
           first(row_id ORDER BY weighted_prob DESC, row_id) AS top_row_id,
           first(gene ORDER BY weighted_prob DESC, row_id) AS top_gene
    FROM (SELECT *, lower(drug_name) AS drug_key FROM ({VCF_ANALYSIS})) GROUP BY upload_id, drug_key"""

COHORT_DRUG_RISK = f"""
    WITH found AS (SELECT *, lower(drug_name) AS drug_key, weighted_pred = 1 AS toxic FROM ({VCF_ANALYSIS})),
    genes AS (SELECT drug_key, upper(gene) AS top_gene FROM found WHERE toxic GROUP BY drug_key, upper(gene)
              QUALIFY row_number() OVER (PARTITION BY drug_key ORDER BY count(DISTINCT upload_id) DESC,
                  upper(gene)) = 1)
    SELECT drug_key, count(DISTINCT upload_id) AS n_uploads,
           count(DISTINCT upload_id) FILTER (toxic) AS n_toxic_uploads,
           count(DISTINCT upload_id) FILTER (toxic AND variant_hit) AS n_variant_backed,
           n_toxic_uploads / n_uploads AS toxic_share, top_gene
    FROM found LEFT JOIN genes USING (drug_key) GROUP BY drug_key, top_gene"""
