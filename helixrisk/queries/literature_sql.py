"""Reference DuckDB SQL for the literature queries, written for readability rather than performance."""

from helixrisk.queries.release_sql import CITED_PAYLOAD, RELEASE_ROWS, summary_sql
from helixrisk.queries.text_sql import (
    WHITESPACE_PATTERN,
    normalize_raw_text,
    clean,
    first_clean,
    deduplicate_list,
    extract_strict_ids,
    trim_whitespace,
    utc_day,
)

_RESPONSE_JSON = "CASE WHEN http_status < 400 AND json_valid(body) THEN body::JSON END"


def _json_string_sql(document: str, path: str) -> str:
    return f"if(json_type({document}, '{path}') = 'VARCHAR', json_extract_string({document}, '{path}'), '')"


def _publication_url_sql(pmid: str) -> str:
    return f"'https://literature.example/' || {pmid} || '/'"


_JOURNAL = f"coalesce(nullif({_json_string_sql('item', '$.fulljournalname')}, ''), {_json_string_sql('item', '$.source')})"

PUBLICATION_CACHE = f"""
    WITH results AS (SELECT response_id, fetched_at, json_extract({_RESPONSE_JSON}, '$.result') AS result
        FROM literature_responses),
    members AS (SELECT *, unnest(json_keys(result)) AS pmid FROM results WHERE json_type(result) = 'OBJECT'),
    items AS (SELECT *, json_extract(result, '$."' || pmid || '"') AS item FROM members
        WHERE regexp_full_match(pmid, '[0-9]+'))
    SELECT pmid, {trim_whitespace(_json_string_sql("item", "$.title"))} AS title,
           nullif({trim_whitespace(_JOURNAL)}, '') AS journal,
           nullif(split_part({_json_string_sql("item", "$.pubdate")}, ' ', 1), '') AS pub_year, response_id,
           count(DISTINCT response_id) OVER (PARTITION BY pmid) AS n_responses
    FROM items WHERE json_type(item) = 'OBJECT' AND len(json_keys(item)) > 0
    QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY fetched_at, response_id) = 1"""
LITERATURE_METADATA_LOAD = f"SELECT * EXCLUDE (n_responses) FROM ({PUBLICATION_CACHE})"

_SEARCHES = f"""
    SELECT {clean("gene")} AS gene, {clean("drug_name")} AS drug_name, search_id, searched_at,
           {_json_string_sql(f"({_RESPONSE_JSON})", "$.esearchresult.idlist[0]")} AS pmid
    FROM literature_searches"""

LITERATURE_SEARCH_HITS = f"""
    SELECT gene, drug_name, pmid, search_id FROM ({_SEARCHES}) WHERE pmid <> '' AND gene <> '' AND drug_name <> ''
    QUALIFY row_number() OVER (PARTITION BY gene, drug_name ORDER BY searched_at, search_id) = 1"""

FILL_MISSING_LITERATURE = f"""
    SELECT row_id, p.gene, p.drug_name, coalesce(h.pmid, pmids) AS pmids, coalesce(h.pmid, best_pmid) AS best_pmid,
           coalesce(nullif(title, ''), best_title) AS best_title, coalesce(pub_year, best_year) AS best_year,
           h.pmid IS NOT NULL AS filled
    FROM ({CITED_PAYLOAD}) p
    LEFT JOIN ({LITERATURE_SEARCH_HITS}) h ON (p.gene, p.drug_name, p.best_pmid) = (h.gene, h.drug_name, '')
    LEFT JOIN ({LITERATURE_METADATA_LOAD}) m ON h.pmid = m.pmid"""

_EXPLODED_PMIDS = f"SELECT *, unnest(string_split(pmids, ',')) AS pmid FROM ({CITED_PAYLOAD}) WHERE pmids <> '-'"

LITERATURE_FETCH_BACKLOG = f"""
    SELECT pmid, count(*) AS n_pairs, count(*) FILTER (pmid = best_pmid) AS n_primary
    FROM ({_EXPLODED_PMIDS}) ANTI JOIN ({LITERATURE_METADATA_LOAD}) USING (pmid) GROUP BY pmid"""

LITERATURE_SEARCH_BACKLOG = f"""
    SELECT row_id, gene, drug_name,
           gene || ' AND ' || drug_name || ' AND (pharmacogenomics OR pharmacogenetics)' AS term,
           count(DISTINCT search_id) AS n_attempts, {utc_day("max(searched_at)")} AS last_attempt_day
    FROM (FROM ({CITED_PAYLOAD}) ANTI JOIN ({LITERATURE_SEARCH_HITS}) USING (gene, drug_name))
    LEFT JOIN ({_SEARCHES}) USING (gene, drug_name)
    WHERE best_pmid = '' GROUP BY row_id, gene, drug_name"""

_REFRESHED_PAYLOAD = f"""
    WITH replies AS (SELECT kind, request, {_RESPONSE_JSON} AS document FROM literature_service
                     QUALIFY entry_no = min(entry_no) OVER (PARTITION BY kind, request)),
    searches AS (SELECT request, nullif({_json_string_sql("document", "$.esearchresult.idlist[0]")}, '') AS pmid
                 FROM replies WHERE kind = 'search'),
    summaries AS (SELECT request AS pmid, json_extract(document, '$.result."' || request || '"') AS item
                  FROM replies WHERE kind = 'summary' AND regexp_full_match(request, '[0-9]+')),
    known AS ({LITERATURE_METADATA_LOAD}),
    described AS (SELECT pmid, title, pub_year FROM known UNION ALL
                  SELECT pmid, {trim_whitespace(_json_string_sql("item", "$.title"))},
                         nullif(split_part({_json_string_sql("item", "$.pubdate")}, ' ', 1), '')
                  FROM summaries ANTI JOIN known USING (pmid))
    SELECT p.* REPLACE (coalesce(h.pmid, s.pmid, pmids) AS pmids, coalesce(h.pmid, s.pmid, best_pmid) AS best_pmid,
                        coalesce(nullif(title, ''), best_title) AS best_title,
                        coalesce(pub_year, best_year) AS best_year),
           CASE WHEN p.best_pmid <> '' THEN 'evidence' WHEN h.pmid IS NOT NULL THEN 'landed'
                WHEN s.pmid IS NOT NULL THEN 'fetched' ELSE 'none' END AS id_source
    FROM ({CITED_PAYLOAD}) p
    LEFT JOIN ({LITERATURE_SEARCH_HITS}) h ON (p.gene, p.drug_name, p.best_pmid) = (h.gene, h.drug_name, '')
    LEFT JOIN searches s ON p.best_pmid = ''
        AND s.request = p.gene || ' AND ' || p.drug_name || ' AND (pharmacogenomics OR pharmacogenetics)'
    LEFT JOIN described m ON m.pmid = coalesce(h.pmid, s.pmid)"""
_INPUT_COLUMNS = """gene_name gene_id drug_name_curated drug_name_registry drug_norm pmid pmid_extra pmid_n
    publication_year curation_year""".split()

LITERATURE_REFRESH_RELEASE = f"""
    SELECT r.row_id, prediction_no, r.gene, r.drug_name, weighted_prob, weighted_pred, pmids, best_pmid, best_title,
           best_year, id_source, summary, evidence_support, scored_at,
           {", ".join(f"{normalize_raw_text(f'e.{name}')} AS {name}" for name in _INPUT_COLUMNS)}
    FROM ({summary_sql(_REFRESHED_PAYLOAD)}) r JOIN scored_predictions USING (prediction_no)
    LEFT JOIN evidence e USING (evidence_no)"""

PUBLICATION_INDEX = f"""
    SELECT pmid, count(*) AS n_pairs, count(*) FILTER (weighted_pred = 1) AS n_toxic, count(DISTINCT gene) AS n_genes,
           first(row_id ORDER BY weighted_prob DESC, prediction_no) AS top_row_id, title, journal, pub_year
    FROM ({_EXPLODED_PMIDS}) LEFT JOIN ({LITERATURE_METADATA_LOAD}) USING (pmid) GROUP BY ALL"""

EVIDENCE_CARDS = f"""
    WITH released AS ({RELEASE_ROWS}),
    listed AS (SELECT row_id, best_pmid, unnest(string_split(pmids, ',')) AS pmid,
                      generate_subscripts(string_split(pmids, ','), 1) AS place
               FROM released WHERE pmids <> '-'),
    cited AS (SELECT row_id,
                     list(struct_pack(pmid := pmid, title := coalesce(title, ''), journal := coalesce(journal, ''),
                                      year := coalesce(pub_year, ''), url := {_publication_url_sql("pmid")})
                          ORDER BY pmid <> best_pmid, place) AS found
              FROM listed LEFT JOIN ({LITERATURE_METADATA_LOAD}) USING (pmid) GROUP BY row_id)
    SELECT row_id, {first_clean("phenotype_category", "phenotype_dominant", "'Clinical Evidence'")} AS headline,
           {first_clean("sentence", "notes", "evidence_support")} AS snippet, {clean("notes")} AS notes,
           {clean("evidence_strength")} AS strength, {clean("significance")} AS significance,
           coalesce([citation.pmid FOR citation IN found], []) AS pmids, coalesce(found[1].pmid, '') AS primary_pmid,
           coalesce(nullif(best_title, ''), found[1].title, '') AS title,
           coalesce(nullif(best_year, ''), found[1].year, '') AS year, coalesce(found[1].journal, '') AS journal,
           found[1].url AS link, coalesce(found, []) AS citations
    FROM released LEFT JOIN cited USING (row_id)"""


def _normalise_pmid_sql(expr: str) -> str:
    is_placeholder = (
        f"lower({trim_whitespace(expr)}) IN ('-', '0', 'na', 'n/a', 'null', 'none')"
    )
    return f"if({is_placeholder}, NULL, nullif(regexp_replace({expr}, '[^0-9]', '', 'g'), ''))"


LITERATURE_ID_NORMALIZE = f"""
    WITH found AS (
        SELECT evidence_no, {_normalise_pmid_sql("pmid")} AS primary_pmid, {extract_strict_ids("pmid")}
               || {extract_strict_ids("pmid_extra")} AS runs,
               list_filter([{_normalise_pmid_sql("piece")}
                            FOR piece IN [pmid] || regexp_split_to_array(coalesce(pmid_extra, ''), '[;,|]|{WHITESPACE_PATTERN}')],
                           lambda id: id IS NOT NULL) AS pieces
        FROM evidence)
    SELECT *, {_publication_url_sql("primary_pmid")} AS link, pmids <> strict_pmids AS suspect
    FROM (SELECT evidence_no, primary_pmid, {deduplicate_list("pieces")} AS pmids, {deduplicate_list("runs")} AS strict_pmids
        FROM found)"""
