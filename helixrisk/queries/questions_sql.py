"""Reference DuckDB SQL for the upload and question queries, using all-pairs comparison where the library uses indexes."""

from helixrisk.queries.genomes_sql import VCF_ANALYSIS, VCF_GENE_FALLBACK
from helixrisk.queries.release_sql import CITED_PAYLOAD, FINALIZE_PAYLOAD
from helixrisk.queries.text_sql import clean, trim_whitespace

_REQUESTS = f"""
    SELECT upload_id, file_name ILIKE '%.vcf' OR file_name ILIKE '%.vcf.gz' AS is_genome,
           {trim_whitespace("coalesce(drug_query, '')")} AS typed, lower(typed) AS query
    FROM uploads"""

# Evaluates to [length, -start] for the longest common substring of a and b. Ties go to the earliest start in a.
_LONGEST_COMMON_SUBSTRING = """list_max([
    [len([size FOR size IN range(1, len(a) - start + 2) IF contains(b, substr(a, start, size))]), -start]
    FOR start IN range(1, len(a) + 1)])"""

_SELECTIONS = f"""
    WITH RECURSIVE payload AS ({FINALIZE_PAYLOAD}),
    requests AS (FROM ({_REQUESTS}) WHERE NOT is_genome),
    parts(query, name, a, b, matched) AS (
        SELECT query, name, name, query, 0::BIGINT
        FROM (SELECT DISTINCT query FROM requests), (SELECT DISTINCT lower(drug_name) AS name FROM payload)
        UNION ALL
        SELECT query, name, unnest([left(a, in_a - 1), substr(a, in_a + size)]),
               unnest([left(b, in_b - 1), substr(b, in_b + size)]), unnest([size, 0])
        FROM (SELECT *, common[1] AS size, -common[2] AS in_a, instr(b, substr(a, in_a, size)) AS in_b
              FROM (SELECT *, {_LONGEST_COMMON_SUBSTRING} AS common FROM parts WHERE a <> '' AND b <> ''))
        WHERE size > 0),
    rated AS (SELECT query, name, 2 * sum(matched) / (len(query) + len(name)) AS ratio FROM parts GROUP BY query, name),
    chosen AS (
        SELECT query, name, CASE WHEN query = '' THEN 1 WHEN query = name THEN 2 WHEN ratio >= 0.72::DOUBLE THEN 3
                                 WHEN contains(name, query) THEN 4 ELSE 5 END AS level
        FROM rated QUALIFY rank() OVER (PARTITION BY query ORDER BY level, if(level = 3, (ratio, name), NULL) DESC) = 1)
    SELECT upload_id, ['blank', 'exact', 'similar', 'substring', 'none'][level] AS tier, payload.*
    FROM requests JOIN chosen USING (query) JOIN payload ON lower(drug_name) = name"""

_MATCHED_DRUG_NAME = (
    "arg_min(drug_name, prediction_no) FILTER (tier NOT IN ('blank', 'none'))"
)
DRUG_NAME_MATCH = f"""
    SELECT upload_id, tier, {_MATCHED_DRUG_NAME} AS matched_name, count(*) AS n_rows FROM ({_SELECTIONS}) GROUP BY ALL"""

_ANALYSIS_RECORDS = f"""
    SELECT upload_id, 'stored' AS route, row_id FROM ({_SELECTIONS})
    UNION ALL SELECT upload_id, 'vcf', row_id FROM ({VCF_ANALYSIS})"""

UPLOAD_ANALYSIS = f"""
    SELECT upload_id, 'stored' AS route, if(count(row_id) > 0, 'ok', 'no_findings') AS status,
           count(row_id) AS n_records, coalesce(arg_min(gene, prediction_no), '') AS gene_display,
           coalesce({_MATCHED_DRUG_NAME}, typed) AS drug_used
    FROM ({_REQUESTS}) LEFT JOIN ({_SELECTIONS}) USING (upload_id) WHERE NOT is_genome GROUP BY upload_id, typed
    UNION ALL
    SELECT upload_id, 'vcf', CASE WHEN count(row_id) > 0 THEN 'ok'
                                  WHEN upload_id IN (SELECT upload_id FROM ({VCF_GENE_FALLBACK})) THEN 'no_interactions'
                                  ELSE 'no_genes' END,
           count(row_id), coalesce(string_agg(DISTINCT gene, ', ' ORDER BY gene), ''), typed
    FROM ({_REQUESTS}) LEFT JOIN ({VCF_ANALYSIS}) USING (upload_id) WHERE is_genome GROUP BY upload_id, typed"""

_ROUTED_QUESTIONS = f"""
    SELECT *, CASE WHEN upload_id IS NULL OR {trim_whitespace("coalesce(message, '')")} = '' THEN 'invalid'
                   WHEN size IS NULL THEN 'not_found' WHEN contains(lower(message), 'download') THEN 'download'
                   ELSE 'answered' END AS status
    FROM (SELECT DISTINCT question_id, upload_id, message FROM questions)
    LEFT JOIN (SELECT upload_id, count(*) AS size FROM analysed GROUP BY upload_id) USING (upload_id)"""

QUESTION_ROUTING = f"""
    WITH analysed AS ({_ANALYSIS_RECORDS})
    SELECT question_id, upload_id, status, if(status = 'invalid', NULL, size) AS n_records FROM ({_ROUTED_QUESTIONS})"""


def _mention_count_sql(*columns: str) -> str:
    terms = ", ".join(f"lower({clean(name)})" for name in columns)
    return f"len([term FOR term IN [{terms}] IF term <> '' AND contains(lower(message), term)])"


QUESTION_TOP_RECORDS = f"""
    WITH analysed AS ({_ANALYSIS_RECORDS}),
    scored AS (
        SELECT question_id, row_id, gene, drug_name, prediction_no,
               4 * {_mention_count_sql("gene", "drug_name")}
               + 1.5::DOUBLE * {_mention_count_sql("phenotype_category", "phenotype_dominant", "significance")}
               + len([id FOR id IN string_split(pmids, ',')
                      IF route = 'stored' AND id <> '-' AND contains(message, id)])
               + contains(lower(message), if(weighted_pred = 1, 'toxic', 'safe'))::INT
               + printf('%.2f', weighted_prob * 100)::DOUBLE / 200 AS score
        FROM ({_ROUTED_QUESTIONS}) JOIN analysed USING (upload_id) JOIN ({CITED_PAYLOAD}) USING (row_id)
        WHERE status = 'answered')
    SELECT question_id, (row_number() OVER (PARTITION BY question_id ORDER BY score DESC, prediction_no))::INT AS rank,
           row_id, gene, drug_name, score
    FROM scored QUALIFY rank <= 2"""
