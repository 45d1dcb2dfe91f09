"""Edge-case rows for every input table. All names, findings, questions and corrupt files are synthetic test data.

Values are sampled from small pools so that ties, duplicates and key collisions are common.
"""

import csv
import gzip
import io
import json
import random
from datetime import timedelta

from tests.support import BASE_TIMESTAMP

FIRST_ROW_NO = 1_000_000

MISSING_VALUES = [
    None,
    "",
    " ",
    "NA",
    " NA ",
    "nan",
    "NaN",
    "None",
    "nOnE",
    "\xa0",
    "\tna\n",
]
GENES = [
    "ABC1",
    "abc1",
    " ABC1\xa0",
    "ABC12",
    "Abc2",
    "DEF-B",
    "GH 3",
    "GH\t\t3",
    "HOT1",
    "HOT1",
    "HOT1",
]
DRUGS = [
    "alphacin",
    "Alphacin",
    "alphacine",
    "4-hydroxy beta",
    "st john's  wort",
    "éta/θeta",
    "β-ol",
    "ol",
    "x.*",
]
NUMBERS = [
    "1",
    "2",
    "2.0",
    " 3 ",
    "+3",
    "1e0",
    ".5",
    "2.",
    "-1",
    "1d",
    "inf",
    "0,5",
    "1e999",
    "1_0",
    "٣",
    None,
    "",
]
IDS = ["11111", "0011111", "22222", "333333", "44444", "55555"]
ID_TEXTS = [
    *IDS,
    "11111; 22222|333333",
    "PMID:44444, 1234",
    "55555.0",
    "0",
    "-",
    "n/a",
    "22222\xa00 11111",
    *MISSING_VALUES,
]
VARIANTS = [
    "rs1",
    "RS2",
    " rs3 ",
    "r4",
    "1:100",
    "chr1:100:A>G",
    "A>G",
    "rs1, rs2",
    "ABC1*2",
    "5",
    "NA",
    None,
]
ALLELES = ["ABC1*2", "abc1*3", " HOT1*1.1 ", "*4", "AA", None, "None"]
FREE_TEXT_VALUES = [
    'said "so", twice',
    "line\r\nbreak\nand\rreturn",
    "back\\slash\\",
    "-",
    " - ",
    "gene (row 4)",
    "≥ 5 µg 🧬",
    *MISSING_VALUES,
]
PROBABILITIES = [
    "0",
    "1",
    "0.5",
    "0.5",
    "0.25",
    "0.02675",
    "0.00125",
    "0.10005",
    "9e-1",
    " 0.75",
    "0.999995",
    "0.625",
]
CONDITIONS = ["rash", "Rash", "skin rash", "no", *MISSING_VALUES]


def _random_timestamp(rng: random.Random):
    return BASE_TIMESTAMP + timedelta(
        days=rng.choice([0, 30, 58, 59, 59, 70]), hours=rng.choice([0, 0, 12, 23])
    )


def _weighted_choice(
    rng: random.Random, common_values: list, rare_values: list = MISSING_VALUES
):
    return rng.choice(common_values if rng.random() < 0.93 else rare_values)


def _evidence(rng: random.Random) -> dict:
    pools = {
        "gene": GENES * 3 + MISSING_VALUES,
        "gene_name": ["ABC1", "ALIAS1", "alias2", *MISSING_VALUES],
        "gene_id": ["GX1", *MISSING_VALUES],
        "drug_name_curated": DRUGS * 3 + MISSING_VALUES,
        "drug_name_registry": ["ALPHACIN", *MISSING_VALUES],
        "drug_name": ["ol", *MISSING_VALUES],
        "drug_norm": ["alphacin", *MISSING_VALUES],
        "row_id": [" own  1 ", "own 1", "own2", *MISSING_VALUES * 3],
        "variant_haplotypes": VARIANTS,
        "alleles": ALLELES,
        "pmid": ID_TEXTS,
        "pmid_extra": ID_TEXTS,
        "pmid_n": [*NUMBERS, "77777"],
        "publication_year": ["2019", " 2001 ", *MISSING_VALUES],
        "curation_year": ["00417", None],
        "evidence_strength": ["weak", " strong", "-", None],
        "evidence_strength_num": NUMBERS,
        "phenotype_category": ["Toxicity", "Efficacy", " NA ", None],
        "phenotype_dominant": CONDITIONS,
        "significance": ["yes", " YES", "no", "unclear", None],
        "sentence": FREE_TEXT_VALUES,
        "notes": FREE_TEXT_VALUES,
        "moa": FREE_TEXT_VALUES,
    }
    return {name: rng.choice(pool) for name, pool in pools.items()}


def _random_prediction(rng: random.Random) -> dict:
    models = ("tree_a", "tree_b", "net")
    return {
        "gene": _weighted_choice(rng, GENES),
        "drug_name": _weighted_choice(rng, DRUGS),
        "row_id": _weighted_choice(rng, MISSING_VALUES, ["own 1", "own2", "own3"]),
        "true_label": rng.choice(["0", "1", "1.0", "-0", "2", None]),
        **{
            f"p_{model}": _weighted_choice(rng, PROBABILITIES, NUMBERS)
            for model in models
        },
        **{
            f"y_{model}": _weighted_choice(rng, ["0", "1", "1.0", " 0 "], NUMBERS)
            for model in models
        },
        "scored_at": _random_timestamp(rng),
    }


def _random_example(rng: random.Random) -> dict:
    numeric_columns = "atc_level2_enc atc_level4_enc significance_enc pmid_n is_rsid is_starallele has_copy_number".split()
    return {
        "gene_enc": _weighted_choice(
            rng, ["900", "901.7", " 9e2", "-0.5"], ["902", "1e30", *NUMBERS]
        ),
        "drug_enc": _weighted_choice(rng, ["900", "901.0"], ["902", "-3", "x", None]),
        **{name: rng.choice(["0", "1", "2.5", " 1e1 "]) for name in numeric_columns},
        "variant_len": rng.choice(NUMBERS),
        "sentence_len_w": rng.choice(["0.1", "16777217"]),
        "notes_len_w": rng.choice(["7", "7.0", *MISSING_VALUES]),
        "phenotype_category": rng.choice(
            ["Toxicity", "toxicity", " Rare\xa0one", None]
        ),
        "y_toxicity": rng.choice(["0", "1", "1.0", "yes", "2", None, "NA"]),
        "y_primary": "1",
    }


def _random_vcf_line(rng: random.Random, with_genes: bool) -> str | None:
    gene_info = [
        "GENE=ABC1",
        "gene=abc2|hot1, . ,NA",
        "GENE=",
        "Gene.refGene=GH  3",
        "XGENENAME=DEF-B",
        "SYMBOL=ABC12",
        " SYMBOL=UNSEEN",
        "GENEINFO=ABC1:12|HOT1:3",
        "HGNC_ID=5",
        "GENES=a=b",
        "GENESYMBOL=Hot1",
        "ANN=G|x|LOW|ABC1|.|t,T|y|z| hot1 ,A|b",
        "csq=G|x|y|ABC2|GX1",
        "ANN=",
    ]
    other_info = [
        "DP=4",
        "RS=5,.,-",
        "rsid=rs2, RS3",
        "XRS=9",
        "snp=",
        "ALLELES=abc1*3,*4",
        "Haplotype=HOT1*1.1",
        "FLAG",
        ".",
    ]
    fields = [
        rng.choice(["1", "chr1", "Chr1", "chrchrX", "chr", "NA", " 2 "]),
        rng.choice(["100", "100", "2e", ".", "nan", ""]),
        rng.choice(
            [
                ".",
                "rs1",
                "RS2;rs3",
                "r4, x",
                "chr1:100",
                "a : b ;c:",
                "chr5",
                "CHR 7",
                "chr",
                "ABC1*2",
                "rs",
                "",
                "rs1x",
            ]
        ),
        rng.choice(["A", "a", "None", ""]),
        rng.choice(["G", "g,T,g", ".", "", "abc1*2", "T, NA ,", "ABC-B*5"]),
        ".",
        "PASS",
        ";".join(
            rng.choices(
                gene_info + other_info if with_genes else other_info,
                k=rng.randint(1, 3),
            )
        ),
        *rng.choice(
            [
                [],
                ["GT"],
                ["GT", "0/1"],
                ["GT", "ABC1*2/ABC1*3:rs9", "A*1|A*2", " r8 :A*5:01"],
            ]
        ),
    ]
    line = rng.choice(["\t", "\t", "\t", " ", " \xa0"]).join(fields) + rng.choice(
        ["", "", "\r", "\t "]
    )
    return _weighted_choice(
        rng,
        [line],
        [None, "", "#" + line, " #" + line, "\t" + line, "\t".join(fields[:6])],
    )


def _random_response_body(rng: random.Random) -> str | None:
    pools = {
        "title": [" A title ", "Another", "", None, 7],
        "fulljournalname": ["Journal", "", " ", None],
        "source": ["J ", "", ["x"]],
        "pubdate": ["2019 Jan 2", "2020", " 2018", "", 2017],
    }
    article = {
        name: rng.choice(pool) for name, pool in pools.items() if rng.random() < 0.85
    }
    articles_by_pmid = {
        pmid: _weighted_choice(rng, [article], [{}, None, "text", {"error": "gone"}])
        for pmid in rng.sample(IDS[:5], 2)
    }
    body = json.dumps(
        {"result": {"uids": list(articles_by_pmid), **articles_by_pmid, "x1": article}}
    )
    return _weighted_choice(
        rng, [body], [None, body[:-1], body[:40], "<html>", '{"result": []}', "[]"]
    )


def _random_search_body(rng: random.Random) -> str | None:
    body = json.dumps(
        {
            "esearchresult": {
                "idlist": rng.choice([[], [""], [5], ["99999"], rng.sample(IDS, 2)])
            }
        }
    )
    return rng.choice([body, body, body, body[:-1], None, "{}"])


def _random_landed_file(rng: random.Random) -> dict:
    if rng.random() < 0.5:
        text = "".join(
            (_random_vcf_line(rng, rng.random() < 0.3) or "")
            + rng.choice(["\n", "\r\n", "\r"])
            for _ in range(4)
        )
        raw = text.encode() + rng.choice([b"", b"\xff\xfe", b"last"])
        compressed = gzip.compress(raw[:30], mtime=0) + gzip.compress(raw[30:], mtime=0)
        choices = [("a.vcf", raw), ("b.VCF.GZ", compressed)] * 3 + [
            ("c.vcf.gz", compressed[:-3]),
            ("d.vcf.gz", raw),
        ]
    else:
        records = [_evidence(rng) for _ in range(3)]
        header = [*rng.sample(sorted(records[0]), 18), "extra"]
        text = io.StringIO()
        writer = csv.writer(text, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerows(
            [
                header,
                [],
                *(
                    [record.get(name) for name in header][: rng.randint(15, 19)]
                    for record in records
                ),
            ]
        )
        raw = rng.choice([b"", b"\xef\xbb\xbf"]) + text.getvalue().encode()
        choices = [("e.csv", raw)] * 6 + [
            ("f.CSV", raw + b'"open'),
            ("g.csv", raw + b"\xff"),
            ("h.txt", raw),
        ]
    name, content = _weighted_choice(
        rng,
        choices,
        [("e.csv", None), ("a.vcf", b""), ("same.csv", b"gene,drug_name\nABC1,ol\n")]
        * 2,
    )
    return {"file_name": name, "landed_at": _random_timestamp(rng), "content": content}


def _random_message(rng: random.Random) -> str | None:
    words = [
        *GENES,
        *DRUGS,
        *IDS,
        "toxic",
        "UNSAFE",
        "toxicity",
        "efficacy",
        "skin rash",
        "yes",
        "know",
        "what",
        "\n",
    ]
    return _weighted_choice(
        rng,
        [" ".join(rng.choices(words, k=rng.choice([1, 1, 2, 3, 5, 12])))],
        [None, " \xa0", "preDownloads"],
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all tables. IDs start at :data:`FIRST_ROW_NO` to avoid colliding with the sample tables."""
    rng = random.Random(seed)

    def generate_records(id_column: str, count: int, record_factory) -> list[dict]:
        records = [
            {id_column: FIRST_ROW_NO + 2 * i, **record_factory()} for i in range(count)
        ]
        return rng.sample(records, count)

    def with_duplicates(records: list[dict]) -> list[dict]:
        return records + rng.sample(records, len(records) // 10)

    drug_queries = [
        *DRUGS,
        " ALPHACIN\t",
        "alphacim",
        "alphacinx",
        "lpha",
        "l",
        "θ",
        ".*",
        "wort",
        "nothing like it",
        *[None, " "] * 6,
    ]
    uploads = generate_records(
        "upload_id",
        70,
        lambda: {
            "file_name": rng.choice(["a.vcf", "b.VCF.gz", "c.vcf.txt", "d"]),
            "drug_query": rng.choice(drug_queries),
            "received_at": _random_timestamp(rng),
        },
    )
    upload_ids = [upload["upload_id"] for upload in uploads]
    vcf_lines = [
        {
            "upload_id": upload_id,
            "line_no": line_no,
            "line": _random_vcf_line(rng, upload_id % 3 > 0),
        }
        for upload_id in [*upload_ids[5:], FIRST_ROW_NO + 1]
        for line_no in range(1, rng.choice([2, 2, 3, 9]))
    ]
    http_statuses = [200] * 8 + [399, 400, None]
    return {
        "evidence": generate_records("evidence_no", 150, lambda: _evidence(rng)),
        "scored_predictions": generate_records(
            "prediction_no", 250, lambda: _random_prediction(rng)
        ),
        "ml_examples": generate_records(
            "example_no", 100, lambda: _random_example(rng)
        ),
        "gene_codes": [
            {"name": name, "code": code}
            for code, name in enumerate([" ABC1", "HOT1", "None"], 900)
        ],
        "drug_codes": [
            {"name": name, "code": code}
            for code, name in enumerate(["alphacin", "β-ol", " "], 900)
        ],
        "uploads": uploads,
        "vcf_lines": with_duplicates(vcf_lines),
        "landed_files": generate_records(
            "file_id", 70, lambda: _random_landed_file(rng)
        ),
        "literature_responses": with_duplicates(
            generate_records(
                "response_id",
                30,
                lambda: {
                    "fetched_at": _random_timestamp(rng),
                    "http_status": rng.choice(http_statuses),
                    "body": _random_response_body(rng),
                },
            )
        ),
        "literature_searches": with_duplicates(
            generate_records(
                "search_id",
                120,
                lambda: {
                    "gene": _weighted_choice(rng, GENES),
                    "drug_name": _weighted_choice(rng, DRUGS),
                    "searched_at": _random_timestamp(rng),
                    "http_status": rng.choice(http_statuses),
                    "body": _random_search_body(rng),
                },
            )
        ),
        "questions": with_duplicates(
            generate_records(
                "question_id",
                400,
                lambda: {
                    "upload_id": _weighted_choice(rng, upload_ids, [None, -1]),
                    "asked_at": _random_timestamp(rng),
                    "message": _random_message(rng),
                },
            )
        ),
        "export_requests": generate_records(
            "request_id",
            60,
            lambda: {
                "gene": _weighted_choice(rng, [*GENES, "nope"]),
                "drug_name": rng.choice(DRUGS + MISSING_VALUES),
            },
        ),
        "literature_service": generate_records(
            "entry_no",
            120,
            lambda: {
                "kind": _weighted_choice(rng, ["search"]),
                "request": f"{rng.choice(GENES)} AND {rng.choice(DRUGS)} AND (pharmacogenomics OR pharmacogenetics)",
                "http_status": rng.choice(http_statuses),
                "body": _random_search_body(rng),
            },
        ),
    }
