"""DuckDB SQL equivalents of the text and numeric expressions, used to build the jobs' expected results."""

_SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
DECIMAL_PATTERN = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def unicode_lower(text: str) -> str:
    """Apply Unicode lowercasing. DuckDB's ``lower`` lacks the rules for dotted capital I and word-final sigma."""
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def match_key(name: str) -> str:
    """Build a match key by stripping and lowercasing a name and collapsing its whitespace."""
    return f"regexp_replace({unicode_lower(strip_whitespace(name))}, '{_SPACE}+', ' ', 'g')"


def loose_key(name: str) -> str:
    """Build a match key with punctuation removed. Null becomes an empty string."""
    without_punctuation = f"""regexp_replace({unicode_lower(strip_whitespace(name))}, '[''"-]', '', 'g')"""
    return f"coalesce(regexp_replace({without_punctuation}, '{_SPACE}+', ' ', 'g'), '')"


def finite(value: str) -> str:
    """Cast a number to double, replacing non-finite values with null."""
    return f"CASE WHEN isfinite({value}::DOUBLE) THEN {value}::DOUBLE END"


def nan_to_null(value: str) -> str:
    """Replace NaN with null."""
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def parse_double(text: str) -> str:
    """Parse a string as a double; null if invalid."""
    return f"CASE WHEN regexp_full_match({text}, {DECIMAL_PATTERN}) THEN {finite(f'try_cast({text} AS DOUBLE)')} END"


def parse_integer(text: str, integer_type: str = "INTEGER") -> str:
    """Parse a string as a number and truncate it to an integer; null if invalid."""
    return f"try_cast(trunc({parse_double(text)}) AS {integer_type})"


def parse_boolean(text: str) -> str:
    """Parse a string as a boolean; null if invalid."""
    return f"CASE {text} WHEN 'True' THEN true WHEN 'False' THEN false END"


def exact_mean(value: str, scale: int) -> str:
    """Aggregate integers to their mean, rounded half away from zero using integer arithmetic."""
    scaled_mean = f"(2 * abs(sum({value})) * {10**scale} + count({value})) // (2 * count({value}))"
    return f"(sign(sum({value})) * ({scaled_mean}))::DOUBLE / {10**scale}"


def round_measure(value: str) -> str:
    """Round a double to 10 decimal places and then to 3."""
    return f"round(({value})::DECIMAL(38, 10), 3)::DOUBLE"
