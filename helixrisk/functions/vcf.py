"""Array expressions that extract gene, variant and star-allele tokens from a VCF record.

The functions expect uppercased fields with whitespace runs already collapsed to a single space. They use
``regexp_extract_all`` rather than ``split`` and lambdas because it compiles its pattern once and supports codegen.
"""

from helixrisk.functions.expressions import column_function, literal, sql_literal_list

# INFO keys under which annotation tools write genes, rsIDs and star alleles.
GENE_KEYS = (
    "GENE|GENES|GENE_NAME|GENE_SYMBOL|GENENAME|GENESYMBOL|SYMBOL|HGNC|HGNC_ID|GENEINFO"
)
RS_KEYS = "RS|RSID|RSIDS|RS_ID|DBSNP|DBSNP_RS|DBSNPID|DBSNP_ID|DBSNP_RSIDS|SNP"
ALLELE_KEYS = "ALLELE|ALLELES|HAPLOTYPE|HAPLOTYPES"
# Gene markers that also match as the suffix of a longer key, e.g. Gene.refGene=. Only the first match of each is used.
GENE_MARKERS = ("GENE=|GENENAME=", "GENESYMBOL=", "GENEINFO=", "HGNC=|HGNC_ID=")
# Regex patterns for an rsID and for a star allele such as CYP2D6*4.
RS_ID = "RS?[0-9]+"
STAR_ALLELE_PATTERN = r"[A-Z0-9]+\*[A-Z0-9.+-]+"
# Uppercased missing-value markers.
MISSING_VALUE_TOKENS = ("NA", "NAN", "NONE")


def _extract_all(text: str, pattern: str, group: int = 1) -> str:
    return f"regexp_extract_all({text}, {literal(pattern)}, {group})"


def _if_contains(
    text: str, substrings: str, tokens: str, otherwise: str = "array()"
) -> str:
    """Evaluate ``tokens`` only if ``text`` contains any of the space-separated ``substrings``, a cheaper pre-check."""
    condition = " OR ".join(
        f"contains({text}, {literal(substring)})" for substring in substrings.split()
    )
    return f"if({condition}, {tokens}, {otherwise})"


@column_function
def all_pieces(text: str, separators: str) -> str:
    """Split on ``separators`` into trimmed, non-empty tokens, keeping duplicates and :data:`MISSING_VALUE_TOKENS`."""
    return _extract_all(
        text, f"[^{separators} ](?:[^{separators}]*[^{separators} ])?", 0
    )


def _split_tokens(text: str, separators: str, *placeholders: str) -> str:
    return f"array_except({all_pieces.sql(text, separators)}, array({sql_literal_list(*MISSING_VALUE_TOKENS, *placeholders)}))"


def _extract_matching_tokens(text: str, separators: str, pattern: str) -> str:
    return _extract_all(
        text, f"(?:^|[{separators}]) ?+({pattern}) ?(?![^{separators}])"
    )


def _extract_info_values(info: str, keys: str) -> str:
    """Return the values of all INFO entries matching ``keys`` as one comma-separated string."""
    entries = f"concat(';', ltrim({info}))"
    return f"array_join({_extract_all(entries, f';(?:{keys})=([^;]*)')}, ',')"


@column_function
def whole_field(field: str) -> str:
    """Trim a field that is used without splitting, replacing a missing-value marker with ``''``."""
    return f"if(trim({field}) IN ({sql_literal_list(*MISSING_VALUE_TOKENS)}), '', trim({field}))"


@column_function
def short_chromosome(chrom: str) -> str:
    """Strip one leading ``CHR`` prefix from the chromosome name."""
    return f"if(startswith({chrom}, 'CHR'), substring({chrom}, 4), {chrom})"


@column_function
def gene_tokens(info: str) -> str:
    """Extract genes from INFO keys and markers, and from the fourth and fifth fields of each ANN or CSQ annotation."""
    marker_values = ", ".join(
        _if_contains(
            info,
            marker.replace("|", " "),
            f"regexp_extract({info}, '(?:{marker})([^;]+)', 1)",
            "NULL",
        )
        for marker in GENE_MARKERS
    )
    info_genes = _split_tokens(
        f"concat_ws(',', {marker_values}, {_extract_info_values(info, GENE_KEYS)})",
        "|,",
        ".",
    )
    ann, csq = (f"regexp_extract({info}, '{key}=([^;]*)', 1)" for key in ("ANN", "CSQ"))
    gene_fields = _extract_all(
        f"if(contains({info}, 'ANN='), {ann}, {csq})",
        r"(?:^|,)(?:[^,|]*+\|){3}([^,|]*+\|?[^,|]*+)",
    )
    annotation_genes = _split_tokens(f"array_join({gene_fields}, '|')", "|")
    return f"concat({_if_contains(info, 'GENE SYMBOL= HGNC', info_genes)}, {_if_contains(info, '|', annotation_genes)})"


def _locus_concat_args(chrom: str, pos: str) -> tuple[str, str]:
    return f"{chrom}, ':', {pos}", f"{short_chromosome.sql(chrom)}, ':', {pos}"


@column_function
def variant_tokens(chrom: str, pos: str, ids: str, info: str, calls: str) -> str:
    """Extract the record's variant ids and coordinates, with and without the ``CHR`` prefix."""
    locus, short_locus = _locus_concat_args(chrom, pos)
    token_arrays = (
        _if_contains(
            ids,
            "R :",
            _extract_matching_tokens(ids, ";,", f"{RS_ID}|[^;,:]*+:(?:[^;,]*[^;, ])?"),
        ),
        _if_contains(
            ids, "CHR", _extract_all(ids, "(?:^|[;,]) ?CHR([^;,:]*[^;,: ]) ?(?![^;,])")
        ),
        f"if({chrom} != '' AND {pos} != '', array(concat({locus}), concat({short_locus})), array())",
        _if_contains(
            info,
            "RS SNP",
            _split_tokens(_extract_info_values(info, RS_KEYS), ",", ".", "-"),
        ),
        _if_contains(calls, "R", _extract_matching_tokens(calls, "/:", RS_ID)),
    )
    return f"concat({', '.join(token_arrays)})"


@column_function
def base_change_tokens(chrom: str, pos: str, ref: str, alt: str) -> str:
    """Build ``REF>ALT`` tokens for each alternate allele, both alone and prefixed with each form of the locus."""
    locus, short_locus = _locus_concat_args(chrom, pos)

    def build_tokens(allele: str) -> str:
        change = f"{ref}, '>', {allele}"
        return f"array(concat({change}), concat({locus}, ':', {change}), concat({short_locus}, ':', {change}))"

    # ALT is a single base in nearly every record, so the fast path skips the regex and the lambda.
    general_case = f"flatten(transform({_split_tokens(alt, ',')}, allele -> {build_tokens('allele')}))"
    return f"if({alt} IN ('A', 'C', 'G', 'T'), {build_tokens(alt)}, {general_case})"


@column_function
def star_alleles(text: str, separators: str) -> str:
    """Extract the tokens delimited by ``separators`` that are star alleles."""
    return _if_contains(
        text, "*", _extract_matching_tokens(text, separators, STAR_ALLELE_PATTERN)
    )


@column_function
def allele_tokens(ids: str, alt: str, info: str, calls: str) -> str:
    """Extract star alleles from the ids, the alternate alleles, the INFO allele entries and the sample calls."""
    token_arrays = (
        star_alleles.sql(ids, ";,"),
        star_alleles.sql(alt, ","),
        _if_contains(
            info,
            "*",
            _extract_matching_tokens(
                _extract_info_values(info, ALLELE_KEYS), ",", STAR_ALLELE_PATTERN
            ),
        ),
        star_alleles.sql(calls, "/:"),
    )
    return f"concat({', '.join(token_arrays)})"
