"""Text normalization: missing-value handling, numeric parsing and keys for comparing names.

Inputs are hand-curated and every column is a string. The library uses three normalizations throughout:

* *as read*: null and the exact markers ``NA``, ``NaN`` and ``nan`` become ``''``, then the value is trimmed.
* *clean*: whitespace runs collapse to one space and the value is trimmed; null and ``na``, ``nan`` or ``none``
  (case-insensitive) become ``''``. A value that cleans to ``''`` is *blank*.
* *number*: a finite decimal number in ASCII digits, with optional sign and exponent.
"""

from helixrisk.functions.expressions import column_function, literal, sql_literal_list

# The code points with the Unicode White_Space property.
WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
# Markers that spreadsheet and DataFrame exports write for missing values.
MISSING_VALUE_MARKERS = ("NA", "NaN", "nan")

_WHITESPACE_LITERAL = (
    "'" + "".join(f"\\u{code_point:04x}" for code_point in WHITESPACE_CODE_POINTS) + "'"
)
_BLANK_PATTERN = literal(r"(?iU)\A\s*+(?:na|nan|none)?\s*+\z")
_NUMBER_PATTERN = literal(
    r"(?U)\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


@column_function
def or_empty(value: str) -> str:
    """Replace null with ``''``."""
    return f"coalesce({value}, '')"


@column_function
def trimmed(value: str) -> str:
    """Strip leading and trailing Unicode whitespace; null becomes ``''``."""
    return or_empty.sql(f"trim(BOTH {_WHITESPACE_LITERAL} FROM {value})")


@column_function
def squeezed(value: str) -> str:
    """Collapse each whitespace run to a single space and trim; null stays null."""
    return rf"trim(regexp_replace({value}, r'(?U)\s+', ' '))"


@column_function
def as_read(value: str) -> str:
    """Replace null and exact missing-value markers with ``''``, then trim. Inner whitespace is preserved."""
    return f"if({value} IN ({sql_literal_list(*MISSING_VALUE_MARKERS)}), '', {trimmed.sql(value)})"


@column_function
def is_blank(value: str) -> str:
    """Check whether the value is null, empty or a missing-value marker. Never null, and cheap on long strings."""
    return f"coalesce({value} RLIKE {_BLANK_PATTERN}, true)"


@column_function
def clean_or_null(value: str) -> str:
    """Return the cleaned text, or null if it is blank."""
    return f"if({value} RLIKE {_BLANK_PATTERN}, NULL, {squeezed.sql(value)})"


@column_function
def first_clean(*values: str) -> str:
    """Return the first non-blank value, cleaned, or ``''`` if there is none."""
    return f"coalesce({''.join(clean_or_null.sql(value) + ', ' for value in values)}'')"


@column_function
def clean(value: str) -> str:
    """Return the cleaned text, or ``''`` if it is blank. Never null."""
    return first_clean.sql(value)


@column_function
def name_key(value: str) -> str:
    """Return the key for matching requested names: the cleaned, lowercased value."""
    return f"lower({clean.sql(value)})"


@column_function
def token_key(value: str) -> str:
    """Return the key for matching genes, variants and alleles against a genome: the cleaned, uppercased value."""
    return f"upper({clean.sql(value)})"


@column_function
def number(value: str) -> str:
    """Parse the value as a double, or null if not numeric. A plain cast would accept ``1d``, ``inf`` and ``nan``."""
    parsed = f"if({value} RLIKE {_NUMBER_PATTERN}, try_cast({trimmed.sql(value)} AS DOUBLE), NULL)"
    # Modulo infinity leaves finite values unchanged and turns an overflow such as 1e999 into NaN.
    return f"nanvl({parsed} % double('Infinity'), NULL)"


@column_function
def number_or_zero(value: str) -> str:
    """Parse the value as a double, defaulting to 0 if it is not numeric."""
    return f"coalesce({number.sql(value)}, 0D)"


@column_function
def zero_or_one(value: str) -> str:
    """Parse a binary label or vote as an integer; null unless it is a number equal to 0 or 1."""
    parsed = f"try_element_at(map(0D, 0, 1D, 1), {number.sql(value)})"
    return f"CASE string({value}) WHEN '0' THEN 0 WHEN '1' THEN 1 ELSE {parsed} END"
