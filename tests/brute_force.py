"""Naive reference implementations of logic that SQL cannot express: file parsing, drug matching and answer ranking."""

import gzip
import re
import zlib
from collections import defaultdict
from difflib import SequenceMatcher
from functools import cache

from helixrisk.queries import genomes_sql, literature_sql, release_sql
from helixrisk.sources.tables import EVIDENCE_TEXT_COLUMNS
from tests.support import sql_rows, read_table_rows

_CSV_FIELD = re.compile(r'(?:"((?:[^"]|"")*+)"|(?!"))([^,\r\n]*)(,|\r\n|\r|\n|\Z)')


def clean(text: str | None) -> str:
    normalized = " ".join((text or "").split())
    return "" if normalized.lower() in ("na", "nan", "none") else normalized


def as_read(text: str | None) -> str:
    return "" if text in (None, "NA", "NaN", "nan") else text.strip()


def parse_csv_records(content: bytes | None) -> list[dict] | None:
    """Parse a CSV file into dicts keyed by header name, or return None if the file must be rejected."""
    try:
        text = (content or b"").decode("utf-8-sig")
    except UnicodeDecodeError:
        return None
    records, record, offset = [], [], 0
    while offset < len(text) or record:
        field_match = _CSV_FIELD.match(text, offset)
        if field_match is None:
            return None
        quoted, unquoted, delimiter = field_match.groups()
        if record or field_match[0] != delimiter or delimiter == ",":
            record.append((quoted or "").replace('""', '"') + unquoted)
        if record and delimiter != ",":
            records, record = [*records, record], []
        offset = field_match.end()
    if (
        not records
        or len(set(records[0])) < len(records[0])
        or max(map(len, records)) > len(records[0])
    ):
        return None
    return [dict(zip(records[0], record, strict=False)) for record in records[1:]]


def parse_genome_lines(file_name: str, content: bytes | None) -> list[str] | None:
    """Split a genome file into lines, or return None if the file must be rejected."""
    if not content:
        return None
    try:
        decompressed = (
            gzip.decompress(content) if file_name.lower().endswith(".gz") else content
        )
    except (OSError, EOFError, zlib.error):
        return None
    lines = re.split("\r\n|\r|\n", decompressed.decode(errors="ignore"))
    return lines if lines[-1] else lines[:-1]


def is_genome(file_name: str) -> bool:
    return file_name.lower().endswith((".vcf", ".vcf.gz"))


def expected_landed_evidence(data_dir: str) -> list[dict]:
    return [
        {
            "file_id": file["file_id"],
            "record_no": record_no,
            **{name: as_read(record.get(name)) for name in EVIDENCE_TEXT_COLUMNS},
        }
        for file in read_table_rows(data_dir, "landed_files")
        if file["file_name"].lower().endswith(".csv")
        for record_no, record in enumerate(parse_csv_records(file["content"]) or [], 1)
    ]


def expected_landed_lines(data_dir: str) -> list[dict]:
    return [
        {"file_id": file["file_id"], "line_no": line_no, "line": line}
        for file in read_table_rows(data_dir, "landed_files")
        if is_genome(file["file_name"])
        for line_no, line in enumerate(
            parse_genome_lines(file["file_name"], file["content"]) or [], 1
        )
    ]


def file_audit(data_dir: str) -> list[dict]:
    audit_rows, first_seen_ids = [], {}
    for file in sorted(
        read_table_rows(data_dir, "landed_files"),
        key=lambda file: (file["landed_at"], file["file_id"]),
    ):
        name, content = file["file_name"], file["content"]
        kind = next(
            (
                kind
                for kind in ("csv", "vcf", "vcf_gz")
                if name.lower().endswith("." + kind.replace("_", "."))
            ),
            "other",
        )
        parsed_rows = (
            parse_csv_records(content)
            if kind == "csv"
            else parse_genome_lines(name, content)
        )
        status = (
            "ignored"
            if kind == "other"
            else "empty" if not content else "rejected" if parsed_rows is None else "ok"
        )
        original_id = (
            file["file_id"]
            if content is None
            else first_seen_ids.setdefault((name, content), file["file_id"])
        )
        audit_rows.append(
            {
                "file_id": file["file_id"],
                "kind": kind,
                "status": status,
                "n_bytes": len(content or b""),
                "n_rows": len(parsed_rows) if status == "ok" else 0,
                "resend_of": None if original_id == file["file_id"] else original_id,
            }
        )
    return audit_rows


def match_drug(query: str, names: set[str]) -> tuple[str, set[str]]:
    """Return the match tier and the selected drug names for a lowercase query."""
    if not query:
        return "blank", names
    if query in names:
        return "exact", {query}
    similarity, closest_name = max(
        (SequenceMatcher(None, name, query, autojunk=False).ratio(), name)
        for name in names
    )
    if similarity >= 0.72:
        return "similar", {closest_name}
    substring_matches = {name for name in names if query in name}
    return ("substring", substring_matches) if substring_matches else ("none", names)


@cache
def analyses(data_dir: str) -> dict[int, dict]:
    """Return each upload's expected summary columns, drug match and ``records``, keyed by upload ID."""
    release_rows = sorted(
        sql_rows(data_dir, release_sql.RELEASE_ROWS),
        key=lambda row: row["prediction_no"],
    )
    release_by_id = {row["row_id"]: row for row in release_rows}
    findings_by_upload = defaultdict(list)
    for finding in sql_rows(data_dir, genomes_sql.VCF_ANALYSIS):
        findings_by_upload[finding["upload_id"]].append(
            {**release_by_id[finding["row_id"]], **finding, "pmids": "-"}
        )
    uploads_with_genes = {
        row["upload_id"] for row in sql_rows(data_dir, genomes_sql.VCF_GENE_FALLBACK)
    }

    outcomes = {}
    for upload in read_table_rows(data_dir, "uploads"):
        upload_id = upload["upload_id"]
        drug_query = (upload["drug_query"] or "").strip()
        if is_genome(upload["file_name"]):
            records = findings_by_upload[upload_id]
            outcome = {
                "route": "vcf",
                "status": (
                    "ok"
                    if records
                    else (
                        "no_interactions"
                        if upload_id in uploads_with_genes
                        else "no_genes"
                    )
                ),
                "gene_display": ", ".join(
                    sorted({record["gene"] for record in records})
                ),
                "drug_used": drug_query,
            }
        else:
            tier, names = match_drug(
                drug_query.lower(), {row["drug_name"].lower() for row in release_rows}
            )
            records = [row for row in release_rows if row["drug_name"].lower() in names]
            matched_name = (
                None if tier in ("blank", "none") else records[0]["drug_name"]
            )
            outcome = {
                "route": "stored",
                "status": "ok",
                "gene_display": records[0]["gene"],
                "drug_used": matched_name or drug_query,
            }
            outcome |= {
                "tier": tier,
                "matched_name": matched_name,
                "n_rows": len(records),
            }
        outcomes[upload_id] = {
            "upload_id": upload_id,
            "n_records": len(records),
            "records": records,
            **outcome,
        }
    return outcomes


def relevance_score(message: str, record: dict) -> float:
    text = message.lower()

    def count_mentions(*columns: str) -> int:
        return sum(
            bool(term) and term in text
            for term in (clean(record[name]).lower() for name in columns)
        )

    return (
        4 * count_mentions("gene", "drug_name")
        + 1.5
        * count_mentions("phenotype_category", "phenotype_dominant", "significance")
        + sum(pmid != "-" and pmid in text for pmid in record["pmids"].split(","))
        + (("safe", "toxic")[record["weighted_pred"]] in text)
        + round(record["weighted_prob"] * 100, 2) / 200
    )


@cache
def answers(data_dir: str) -> list[dict]:
    """Return the expected routing status, ``top`` records, ``reply`` and ``citations`` for each distinct question."""
    cards_by_id = {
        card["row_id"]: card
        for card in sql_rows(data_dir, literature_sql.EVIDENCE_CARDS)
    }
    results = []
    for question in {
        row["question_id"]: row for row in read_table_rows(data_dir, "questions")
    }.values():
        message, analysis = question["message"] or "", analyses(data_dir).get(
            question["upload_id"], {}
        )
        answer = {
            **question,
            "n_records": None,
            "top": [],
            "reply": None,
            "citations": [],
        }
        if question["upload_id"] is None or not message.strip():
            answer["status"] = "invalid"
        elif analysis.get("status") != "ok":
            answer["status"] = "not_found"
        elif "download" in message.lower():
            reply = "Use the “Download CSV” button to grab the full analysis. "
            reply += "It exports the curated summaries and evidence for this run."
            answer |= {
                "status": "download",
                "n_records": analysis["n_records"],
                "reply": reply,
            }
        else:
            scored_records = [
                {**record, "score": relevance_score(message, record)}
                for record in analysis["records"]
            ]
            top_records = sorted(
                scored_records,
                key=lambda record: (-record["score"], record["prediction_no"]),
            )[:2]
            cited_cards = [
                cards_by_id[record["row_id"]]
                for record in top_records
                if analysis["route"] == "stored"
            ]
            answer |= {
                "status": "answered",
                "n_records": analysis["n_records"],
                "top": top_records,
            }
            answer |= {
                "reply": "\n\n".join(map(_format_paragraphs, top_records)),
                "citations": _collect_citations(cited_cards),
            }
        results.append(
            {**answer, "row_ids": [record["row_id"] for record in answer["top"]]}
        )
    return results


def _format_paragraphs(record: dict) -> str:
    risk = "likely toxic" if record["weighted_pred"] else "not expected to be toxic"
    snippet = (
        clean(record["sentence"])
        or clean(record["notes"])
        or record["evidence_support"]
    )
    return (
        f"{record['gene']} × {record['drug_name']} is {risk} "
        f"(ensemble probability {record['weighted_prob'] * 100:.2f}%). "
        f"{record['summary']}\n\nSupporting evidence: {snippet}"
    )


def _collect_citations(cards: list[dict]) -> list[dict]:
    citations = [
        {
            **citation,
            "title": citation["title"] or card["title"],
            "journal": citation["journal"] or None,
            "year": citation["year"] or None,
        }
        for card in cards
        for citation in card["citations"][:3]
    ]
    return [
        citation
        for index, citation in enumerate(citations)
        if citation not in citations[:index]
    ]
