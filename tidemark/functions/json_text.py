"""Column expressions for glued JSON lines and JSON value text.

Landed lines hold JSON objects written back to back (``{..}{..}``), rarely
with white space between them.  A record ends at a closing brace that an
opening brace follows, outside strings, or at the end of the line.  The pattern
passes over strings as whole tokens, so braces and quotes inside them are never
taken for a boundary, with no Python in the hot path.

Values are rendered through Spark's Variant type, which keeps the digits of
each number, drops trailing fraction zeros and prints objects with sorted
keys, so every value is rendered on its own, independent of its batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One record: strings, other text, and braces that no record follows, up to its end.
RECORD = r"""(?s)(?:"(?:[^"\\]++|\\.)*+(?:"|\\?\z)|[^"}]++|\}(?!\s*\{))*+(?:\}|\z)"""

#: Blanks before a record, and after one that is complete.
AROUND_RECORD = r"^\s+|(?<=\})\s+\z"


def record_array(line: Column) -> Column:
    """Array of the line's records in order; an empty or blank line gives an empty array."""
    pieces = F.regexp_extract_all(line, F.lit(RECORD), F.lit(0))
    trimmed = F.transform(pieces, lambda piece: F.regexp_replace(piece, AROUND_RECORD, ""))
    return F.filter(trimmed, lambda piece: piece != "")


def json_object_text(m: Column) -> Column:
    """Compact JSON object of a string map with keys sorted, NULL values as JSON null."""
    entries = F.array_sort(F.map_entries(m))
    return F.to_json(F.map_from_entries(entries), {"ignoreNullFields": "false"})


#: Java text of a double (Variant keeps a JSON number as a double only when it
#: has an exponent or more digits than a decimal holds): sign, integer digits,
#: fraction digits, exponent.
_DOUBLE_TEXT = r"^(-?)([0-9]+)(?:\.([0-9]*))?(?:E(-?[0-9]+))?$"
_TRAILING_FRACTION_ZEROS = r"(\.[0-9]*?)0+$"
_BARE_POINT = r"\.$"
#: Record text that may hold a number Variant stores as a double: a digit
#: followed by an exponent, or more digits than a decimal holds.
MAY_HOLD_DOUBLE = r"[0-9][eE][-+]?[0-9]|[0-9.]{39}"

#: A number without exponent that is too long for a decimal, and the JSON text before one.
_LONG_NUMBER = r"(?=-?[0-9.]{39})-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?![0-9.eE+-])"
_BEFORE_LONG_NUMBER = (
    r"(?s)\G((?:[^\"0-9-]++|\"(?:[^\"\\]++|\\.)*+\"|(?!LONG)-?[0-9][0-9.eE+-]*+|-(?![0-9]))*+)".replace("LONG", _LONG_NUMBER)
)
#: Stands before the digits of a long number while it is kept as a JSON string (a private-use character).
_NUMBER_MARK = "\ue000"


def _lit(pattern: str) -> str:
    """A regex as a SQL string literal (backslashes and quotes escaped)."""
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def plain_number_sql(text: str) -> str:
    """SQL turning a number's text into plain decimal text (no exponent, no trailing zeros)."""
    def part(i: int) -> str:
        return f"regexp_extract({text}, {_lit(_DOUBLE_TEXT)}, {i})"

    digits = f"concat({part(2)}, {part(3)})"
    point = f"(length({part(2)}) + coalesce(CAST(nullif({part(4)}, '') AS INT), 0))"
    raw = (
        f"CASE WHEN {point} <= 0 THEN concat('0.', repeat('0', -{point}), {digits}) "
        f"WHEN {point} >= length({digits}) THEN concat({digits}, repeat('0', {point} - length({digits}))) "
        f"ELSE concat(substr({digits}, 1, {point}), '.', substr({digits}, {point} + 1)) END"
    )
    trimmed = (
        f"regexp_replace(regexp_replace({raw}, {_lit(_TRAILING_FRACTION_ZEROS)}, '$1'), {_lit(_BARE_POINT)}, '')"
    )
    return f"concat({part(1)}, {trimmed})"


def may_hold_double_sql(record: str) -> str:
    """SQL flag: the record text may hold a number stored as a double."""
    return f"{record} RLIKE {_lit(MAY_HOLD_DOUBLE)}"


def keep_long_numbers_sql(record: str) -> str:
    """SQL for the record text with every number too long for a decimal as a marked string, so that no digit is lost."""
    pattern = f"{_BEFORE_LONG_NUMBER}({_LONG_NUMBER})"
    return f"regexp_replace({record}, {_lit(pattern)}, '$1\"{_NUMBER_MARK}$2\"')"


def _unmarked_sql(text: str) -> str:
    """SQL for a value's text in which marked strings are numbers again."""
    number = f"regexp_replace(substr({text}, 2), {_lit(_TRAILING_FRACTION_ZEROS)}, '$1')"
    return (
        f"CASE WHEN startswith({text}, '{_NUMBER_MARK}') THEN regexp_replace({number}, {_lit(_BARE_POINT)}, '') "
        f"ELSE regexp_replace({text}, '\"{_NUMBER_MARK}([0-9.-]+)\"', '$1') END"
    )


def image_sql(variant: str, path: str, may_hold_double: str) -> str:
    """SQL for a row image as ``map<string,string>`` of value texts (NULL unless an object).

    The fast path casts the whole image at once.  Only records flagged by
    ``may_hold_double`` (a cheap regex over the record text) are rebuilt value
    by value, so numbers written with an exponent become plain decimals and
    marked long numbers (see ``keep_long_numbers_sql``) keep all their digits.
    """
    fast = f"try_variant_get({variant}, '{path}', 'map<string,string>')"
    slow = (
        f"transform_values(try_variant_get({variant}, '{path}', 'map<string,variant>'), "
        f"(k, x) -> CASE WHEN schema_of_variant(x) IN ('DOUBLE', 'FLOAT') "
        f"THEN {plain_number_sql('CAST(x AS STRING)')} ELSE {_unmarked_sql('CAST(x AS STRING)')} END)"
    )
    return f"CASE WHEN {may_hold_double} THEN {slow} ELSE {fast} END"
