"""Expressions for gene-drug pair ids and publication ids. Ids are always strings, to preserve leading zeros."""

from helixrisk.functions.expressions import column_function, literal
from helixrisk.functions.text import clean_or_null, or_empty

# Default base URL for publication links; jobs can override it.
DEFAULT_LINK_BASE = "https://literature.example/"
# Placeholder for an empty list of literature ids.
NO_IDS_PLACEHOLDER = "-"

_STRICT_ID_PATTERN = literal("[0-9]{5,}")


@column_function
def pair_id(gene: str, drug: str, own_id: str | None = None) -> str:
    """Return the curator-assigned id if present, else the first 16 hex digits of the SHA-1 of ``gene||drug``."""
    derived_id = f"substring(sha1(concat({gene}, '||', {drug})), 1, 16)"
    return (
        derived_id
        if own_id is None
        else f"coalesce({clean_or_null.sql(own_id)}, {derived_id})"
    )


@column_function
def strict_ids(text: str) -> str:
    """Extract every maximal run of five or more digits, in order and including duplicates."""
    return f"regexp_extract_all({or_empty.sql(f'string({text})')}, {_STRICT_ID_PATTERN}, 0)"


@column_function
def first_strict_id(*texts: str) -> str:
    """Return the first strict id found in ``texts``, searched in order, or ``''`` if there is none."""
    return (
        f"regexp_extract(concat_ws(' ', {', '.join(texts)}), {_STRICT_ID_PATTERN}, 0)"
    )


@column_function
def lenient_id(text: str) -> str:
    """Extract the digits from a value such as ``PMID:123``; null for a bare ``0`` or a placeholder without digits."""
    return rf"nullif(regexp_replace({text}, r'(?U)\A\s*+0\s*+\z|[^0-9]+', ''), '')"


@column_function
def listed_items(text: str) -> str:
    """Split a list delimited by semicolons, commas, pipes or whitespace into its items."""
    return rf"regexp_extract_all({or_empty.sql(text)}, r'(?U)[^;,|\s]+', 0)"


@column_function
def lenient_ids(primary: str, others: str) -> str:
    """Return the lenient id of ``primary`` followed by those listed in ``others``, deduplicated."""
    ids = f"transform(concat(array({primary}), {listed_items.sql(others)}), item -> {lenient_id.sql('item')})"
    return f"array_except({ids}, array(string(NULL)))"


@column_function
def publication_link(pmid: str, base: str = DEFAULT_LINK_BASE) -> str:
    """Build a publication's URL, or return null if the id is null."""
    return f"concat({literal(base)}, {pmid}, '/')"
