"""Test column functions on known values, and against Python where it defines the expected behaviour."""

import random
import sys

import pytest

from helixrisk.functions import identifiers, text, wording
from helixrisk.functions.expressions import literal
from helixrisk.operators.signals import signals
from tests import brute_force
from tests.support import create_input_df, collect_tuples


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [row[1] for row in sorted(df.select("place", function("value")).collect())]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.clean,
            {
                None: "",
                " nOnE\n": "",
                "  a \t b\n": "a b",
                "a\xa0b": "a b",
                "na na": "na na",
                "Nano": "Nano",
            },
        ),
        (
            text.as_read,
            {
                None: "",
                "NA": "",
                "nan": "",
                " NA ": "NA",
                "none": "none",
                "\xa0a  b\t": "a  b",
            },
        ),
        (
            text.number,
            {
                "2": 2.0,
                " -1e1\xa0": -10.0,
                ".5": 0.5,
                "5.": 5.0,
                "+1E-2": 0.01,
                "1e308": 1e308,
            },
        ),
        (
            text.number,
            dict.fromkeys(
                [
                    None,
                    "",
                    "1d",
                    "1f",
                    "inf",
                    "NaN",
                    "0,5",
                    "1e999",
                    "1_0",
                    "٣",
                    "0x1",
                    "1 2",
                    ".",
                ]
            ),
        ),
        (
            text.zero_or_one,
            {
                "0": 0,
                "1": 1,
                "1.0": 1,
                "-0": 0,
                " 1e0": 1,
                "0.5": None,
                "2": None,
                "yes": None,
                None: None,
            },
        ),
        (wording.display_gene, {"tpmt": "TPMT", "Tpmt": "Tpmt", "cyp2d6": "CYP2D6"}),
        (
            wording.display_drug,
            {
                "4-hydroxytamoxifen": "4-Hydroxytamoxifen",
                "st john's wort": "St John'S Wort",
                "β-é/5fu": "Β-É/5Fu",
                "aBc": "aBc",
            },
        ),
        (
            wording.listed_ids,
            {"123;123, 456": "123, 456", "": "-", "-": "-", None: "-"},
        ),
        (
            identifiers.strict_ids,
            {"PMC123456; 99999,12 | 123456": ["123456", "99999", "123456"], None: []},
        ),
        (
            identifiers.lenient_id,
            {
                "N/A": None,
                " 0 ": None,
                "PMID:12345": "12345",
                "12345.0": "123450",
                "x0": "0",
            },
        ),
    ],
)
def test_known_values(spark, function, cases):
    assert (
        dict(zip(cases, evaluate(spark, function, list(cases)), strict=True)) == cases
    )


def test_handles_unicode_whitespace(spark):
    spaces = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace() and not 0x1C <= code_point <= 0x1F
    ]
    values = [f"{space}a{space}{space}b{space}" for space in spaces]
    assert evaluate(spark, text.clean, values) == list(map(brute_force.clean, values))
    assert evaluate(spark, text.as_read, values) == list(
        map(brute_force.as_read, values)
    )


def test_percentage_rounding_matches_python_float_formatting(spark):
    rng = random.Random(1)
    values = [i / 20_000 for i in range(20_001)] + [rng.random() for _ in range(2_000)]
    assert evaluate(spark, wording.percent_text, values, "double") == [
        f"{value * 100:.2f}%" for value in values
    ]


def test_pair_ids_are_stable(spark):
    pairs = [
        ("HLA-B", "carbamazepine", None),
        ("CYP2D6", "codeine", " NA "),
        ("TPMT", "mercaptopurine", " own\t1"),
    ]
    df = spark.createDataFrame(pairs, "gene string, drug string, own string")
    ids = [
        row[0]
        for row in df.select(identifiers.pair_id("gene", "drug", "own")).collect()
    ]
    assert ids == ["7ec7a72a888abaf9", "1762d404475289e8", "own 1"]


def test_literals_round_trip_through_sql_parser(spark):
    special_chars = 'it\'s a \\ \\n \\% "mix" \n ${x} é'
    assert spark.range(1).selectExpr(literal(special_chars)).first()[0] == special_chars


@pytest.mark.parametrize(
    ("line", "genes", "variants", "alleles"),
    [
        (
            "chr10 96541616 rs4244285;CYP2C19*2 G A . PASS GENE=CYP2C19;RS=4244285 GT 0/1",
            "CYP2C19",
            "RS4244285 CHR10:96541616 10:96541616 CHR10:96541616:G>A 10:96541616:G>A G>A 4244285",
            "CYP2C19*2",
        ),
        (
            "22 42 . C T,CYP2D6*4 . . ann=T|x|MOD|CYP2D6|ENSG1|tr;ALLELES=CYP2D6*10,HLA-B*57:01",
            "CYP2D6 ENSG1",
            "22:42 22:42:C>T C>T 22:42:C>CYP2D6*4 C>CYP2D6*4",
            "CYP2D6*4 CYP2D6*10",
        ),
        (
            "6 1 . A . . . GENEINFO=TPMT:7172;Gene.refGene=VKORC1",
            "TPMT:7172 VKORC1",
            "6:1 6:1:A>. A>.",
            "",
        ),
        ("#CHROM POS ID REF ALT QUAL FILTER GENE=X", "", "", ""),
        ("1 2 rs3 A G", "", "", ""),
    ],
)
def test_extracts_signals_from_vcf_line(spark, line, genes, variants, alleles):
    lines_df = create_input_df(
        spark,
        "vcf_lines",
        [{"upload_id": 1, "line_no": 1, "line": line.replace(" ", "\t")}],
    )
    expected = {"gene": genes, "variant": variants, "allele": alleles}
    assert collect_tuples(signals(lines_df), "kind", "token") == sorted(
        (kind, token) for kind, tokens in expected.items() for token in tokens.split()
    )
