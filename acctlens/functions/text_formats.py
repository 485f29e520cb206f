"""Parse CSV and JSON from string columns, where the schema may vary by row."""

from collections.abc import Sequence

from acctlens.functions.expressions import characters, literal

# Field values that represent null in the files received from desks and banks.
NULL_TOKENS = ("NA", "NULL", "NaN", "nan")

_BYTE_ORDER_MARK = characters([0xFEFF])

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+'

_DECIMAL = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DAY = r"\A[0-9]{1,9}\z"


def strip_bom(text: str) -> str:
    return f"IF(startswith({text}, {_BYTE_ORDER_MARK}), substr({text}, 2), {text})"


def split_lines(body: str, limit: int = -1) -> str:
    """Split file contents on LF or CRLF into an array of physical lines."""
    return rf"split({strip_bom(body)}, r'\r?\n', {limit})"


def get_first_line(body: str) -> str:
    return f"{split_lines(body, limit=2)}[0]"


def parse_csv_fields(line: str) -> str:
    """Parse a CSV line into an array of unquoted fields, or null if it has an unclosed quote.

    ``from_csv`` would require the field count in advance, and it accepts unclosed quotes.
    """
    pattern = rf"""r'(?s)\A"({_INSIDE_QUOTES})"(.*)'"""
    quoted, suffix = (f"regexp_extract(field, {pattern}, {group})" for group in (1, 2))
    unquoted = f"""IF(startswith(field, '"'), replace({quoted}, '""', '"') || {suffix}, field)"""
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN ',' || {line} RLIKE r'\A(?:,{_FIELD})++\z'
        THEN transform(regexp_extract_all(',' || {line}, r',({_FIELD})', 1), field -> {unquoted})
    END"""


def known(field: str, null_tokens: Sequence[str] = NULL_TOKENS) -> str:
    """Replace empty strings and ``null_tokens`` with null."""
    return (
        f"IF({field} IN ({', '.join(map(literal, ['', *null_tokens]))}), NULL, {field})"
    )


def is_decimal(field: str) -> str:
    return f"({field} RLIKE r'{_DECIMAL}')"


def parse_day(field: str) -> str:
    return f"IF({field} RLIKE r'{_DAY}', int({field}), NULL)"


def parse_json_object(body: str, fields: str) -> str:
    """Parse strict JSON into a struct of ``fields``. Null unless it is one object with that schema.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is parsed
    once wrapped in an array and once in an object. Only a single value is valid in both envelopes.
    """

    def parse_wrapped(prefix: str, data_type: str, suffix: str) -> str:
        envelope = f"""from_json(
            '{{"value": {prefix}' || {strip_bom(body)} || '{suffix}, "closed": true}}',
            'value {data_type}, closed boolean, flaw string',
            map('columnNameOfCorruptRecord', 'flaw', 'allowSingleQuotes', 'false'))"""
        is_valid = "parsed.closed AND parsed.flaw IS NULL"
        return f"transform(array({envelope}), parsed -> IF({is_valid}, parsed.value, NULL))[0]"

    as_array = parse_wrapped("[", "array<string>", "]")
    as_struct = parse_wrapped("", f"struct<{fields}>", "")
    return f"IF(size({as_array}) = 1, {as_struct}, NULL)"
