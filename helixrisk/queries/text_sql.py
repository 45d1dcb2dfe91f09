"""DuckDB equivalents of the library's text parsing functions, used in each query's reference SQL."""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_raw_text(text: str) -> str:
    return f"(CASE WHEN {text} IS NULL OR {text} IN ('NA', 'NaN', 'nan') THEN '' ELSE {trim_whitespace(text)} END)"


def clean(text: str) -> str:
    collapsed = (
        f"trim(regexp_replace(coalesce({text}, ''), '{WHITESPACE_PATTERN}+', ' ', 'g'))"
    )
    return f"regexp_replace({collapsed}, '^(?i:na|nan|none)$', '')"


def first_clean(*texts: str) -> str:
    return (
        "coalesce(" + "".join(f"nullif({clean(text)}, ''), " for text in texts) + "'')"
    )


def number(text: str) -> str:
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({trim_whitespace(text)} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({trim_whitespace(text)}, '{number_pattern}') AND isfinite({value}) THEN {value} END)"


def parse_binary_flag(text: str) -> str:
    return f"(CASE {number(text)} WHEN 0 THEN 0 WHEN 1 THEN 1 END)"


def derive_pair_id(gene: str, drug: str) -> str:
    return f"left(sha1({gene} || '||' || {drug}), 16)"


def extract_strict_ids(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '[0-9]{{5,}}')"


def deduplicate_list(items: str) -> str:
    return f"list_filter({items}, lambda item, place: list_position({items}, item) = place)"


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"
