"""SQL expressions that parse JSON strings and their values, returning null for invalid input.

These helpers take and return SQL strings, so a forty-field projection needs one JVM call
instead of several hundred.
"""

import secrets

# Generated at random so that it cannot collide with input data.
SENTINEL = f"seal{secrets.token_hex(8)}"

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_STRING = f'"{_STRING_CONTENT}"'
_LOSSLESS_TOKEN = rf'[^"\d:-]++|:\s*+(?:{_STRING})?+|{_STRING}(?=\s*+:)|-?\d++(?![.eE])'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}])"

_MIN_YEAR = "0001"
_DEFAULT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN}[T ]{_TIME_PATTERN}(?:Z|[+-]\d\d(?::?\d\d)?)\z"

# Regex replacements, applied in order, that normalize other ISO 8601 forms: the basic format,
# a decimal comma, a date only, and a time with missing minutes, seconds or offset.
_TIMESTAMP_NORMALIZATION_RULES = (
    (r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6"),
    (r"^(.{19}),", "$1."),
    (r"^.{10}\z", "$0T00"),
    (r"^.{11}\d\d(?![:.\d])", "$0:00"),
    (r"^.{11}\d\d:\d\d(?![:.\d])", "$0:00"),
    (rf"^.{{11}}{_TIME_PATTERN}\z", "$0Z"),
)


def wrap_with_sentinel(text: str) -> str:
    """Wrap `text` in the JSON object `{SENTINEL: {"value": <text>, SENTINEL: null}}`.

    Spark's parsers stop after the first value and ignore the rest. In this wrapper, trailing text
    causes a syntax error, adds a key, or stops the parser from reaching the final sentinel key.
    """
    return f"""concat('{{"{SENTINEL}":{{"value":', {text}, ',"{SENTINEL}":null}}}}')"""


def as_variant(text: str) -> str:
    """Parse `text` as a variant if it is exactly one complete JSON value."""
    parsed = f"""array(try_parse_json(concat('[', {text}, ',"{SENTINEL}"]')))"""
    validated = f"filter({parsed}, pair -> try_variant_get(pair, '$[1]', 'string') = '{SENTINEL}')"
    return f"try_variant_get(get({validated}, 0), '$[0]')"


def escape_lossy_values(text: str) -> str:
    """Encode non-integer numbers and string array elements in `text` as sentinel-tagged strings.

    from_json can extract array elements as strings, but it rounds decimals to doubles and strips
    the quotes from strings. Escaping prevents both; `unescape_lossy_values` reverses it. Malformed
    JSON remains malformed.
    """
    pattern = rf'\G((?:{_LOSSLESS_TOKEN})*+)(?:({_NUMBER})|"({_STRING_CONTENT})")'
    return f"""regexp_replace({text}, r'{pattern}', '$1"{SENTINEL}$2{SENTINEL}$3"')"""


def unescape_lossy_values(elements: str) -> str:
    """Restore the JSON of each element that from_json read from `escape_lossy_values` output."""
    quoted = "regexp_extract(to_json(array(element)), '(?s).(.*).', 1)"
    element_json = (
        f"if(startswith(element, '{SENTINEL}'), {quoted}, coalesce(element, 'null'))"
    )
    sentinel_pattern = f'"{SENTINEL}([-+.0-9eE]+){SENTINEL}"|{SENTINEL}{SENTINEL}'
    unescaped = f"if(contains(element, '{SENTINEL}'), regexp_replace({element_json}, '{sentinel_pattern}', '$1'), {element_json})"
    return f"transform({elements}, element -> {unescaped})"


def json_type(variant: str) -> str:
    """Return 'object', 'array', 'string', 'number', 'boolean' or 'null'; SQL null if missing."""
    return f"""CASE substring_index(schema_of_variant({variant}), '<', 1)
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'STRING' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
        ELSE if({variant} IS NULL, NULL, 'number') END"""


def json_string(variant: str) -> str:
    """Extract a JSON string without its quotes; null for any other type."""
    return f"if(schema_of_variant({variant}) = 'STRING', try_cast({variant} AS string), NULL)"


def json_number(variant: str) -> str:
    """Extract a JSON number as a double; null for any other type, including numeric strings."""
    return f"if({json_type(variant)} = 'number', try_cast({variant} AS double), NULL)"


def json_integer(variant: str) -> str:
    """Extract a JSON integer; null for any other type, including decimals."""
    return f"if(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS bigint), NULL)"


def json_boolean(variant: str) -> str:
    """Extract a JSON boolean; null for any other type."""
    return f"if(schema_of_variant({variant}) = 'BOOLEAN', try_cast({variant} AS boolean), NULL)"


def iso_date(text: str) -> str:
    """Parse a strict YYYY-MM-DD date. A plain cast would also accept '2026' or trailing text."""
    is_well_formed = rf"{text} >= '{_MIN_YEAR}' AND {text} RLIKE r'^{_DATE_PATTERN}\z'"
    return f"try_cast(if({is_well_formed}, {text}, NULL) AS date)"


def iso_time(text: str) -> str:
    """Parse an ISO 8601 timestamp. No offset means UTC, regardless of the session time zone."""
    default_expr = f'try_to_timestamp({text}, "{_DEFAULT_TIMESTAMP_FORMAT}")'
    # Applying the rules with aggregate(), instead of nesting them, keeps the generated method
    # under the JVM's size limit for compilation.
    rules = ", ".join(
        f"array(r'{pattern}', '{replacement}')"
        for pattern, replacement in _TIMESTAMP_NORMALIZATION_RULES
    )
    apply_rule = "(spelling, rule) -> regexp_replace(spelling, rule[0], rule[1])"
    normalized = f"aggregate(array({rules}), {text}, {apply_rule})"
    fallback_expr = f"try_cast(regexp_extract({normalized}, r'{_TIMESTAMP_PATTERN}', 0) AS timestamp)"
    return (
        f"if({text} >= '{_MIN_YEAR}', coalesce({default_expr}, {fallback_expr}), NULL)"
    )


def rounded_integer(text: str) -> str:
    """Cast a number or numeric string to bigint, rounding half away from zero."""
    return f"try_cast(try_cast({text} AS decimal(19, 0)) AS bigint)"
