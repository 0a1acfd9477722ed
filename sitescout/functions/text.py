"""Text cleaning and parsing as native Column expressions.

Every function maps Columns to a Column, so it runs inside whole-stage
codegen on the executors and can be applied to tables of any size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: Unicode White_Space plus the
# four information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
#: The same characters one by one. Trimming them costs a fraction of a regular expression, and most columns are stripped.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

# Street-type tokens dropped by the match key, in the order they are listed.
STREET_TOKENS = (
    "ST", "STREET", "AVE", "AVENUE", "RD", "ROAD", "BLVD", "BOULEVARD",
    "DR", "DRIVE", "LN", "LANE", "CT", "COURT", "PL", "PLACE",
)

_STREET_WORD = rf" (?:{'|'.join(STREET_TOKENS)})(?= |$)"

# Text that means "no value" where numbers are expected.
NA_TOKENS = ("", "N/A", "NA", "NAN", "NULL", "NONE", "--", "-")


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove surrounding Unicode white space; null stays null."""
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def blank_to_null(c: Column | str) -> Column:
    """Null for null, empty or white-space-only text."""
    s = strip(c)
    return F.when(s != "", s)


def is_blank(c: Column | str) -> Column:
    """True for null or ''."""
    c = col_(c)
    return c.isNull() | (c == "")


def blank_or_one_of(c: Column | str, words: tuple[str, ...]) -> Column:
    """True for null, and for text that is one of ``words``, or nothing, once stripped."""
    named = "|".join(rf"\Q{word}\E" for word in words)
    return col_(c).isNull() | col_(c).rlike(rf"(?U)^{_WS}*(?:{named})?{_WS}*$")


def match_key(c: Column | str) -> Column:
    """Upper-case, drop punctuation, collapse white space, drop street-type tokens.

    Keeps Unicode letters, digits and underscores; null gives ''.
    """
    kept = F.regexp_replace(F.upper(col_(c)), rf"(?U)[^\p{{L}}\p{{N}}_\s\x{{1c}}-\x{{1f}}]", "")
    # Each word with one space before it.
    words = F.concat(F.lit(" "), F.regexp_replace(kept, rf"(?U){_WS}+", " "))
    return F.coalesce(F.btrim(F.regexp_replace(words, _STREET_WORD, "")), F.lit(""))


#: Spark's cast also takes type suffixes and names such as 12f, NaN and Infinity; these are not numbers here.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def lenient_double(c: Column | str) -> Column:
    """Stripped text read as a double; anything unreadable gives null."""
    text = strip(c)
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def lenient_int(c: Column | str) -> Column:
    """Text read as a double, then truncated toward zero; '12.7' gives 12."""
    d = F.when(col_(c).rlike(NUMBER), col_(c).try_cast("double"))
    return F.when(F.abs(d) < 2147483648.0, d).try_cast("int")


def clean_capacity(c: Column | str) -> Column:
    """Delete commas, take the first run of digits with an optional fraction."""
    txt = F.regexp_replace(col_(c), ",", "")
    num = F.regexp_extract(txt, r"(\d+\.?\d*)", 1)
    return F.when(num != "", num).try_cast("double")


def industry_code(c: Column | str) -> Column:
    """Digits only, left-padded with zeros to six and cut to the first six."""
    digits = F.regexp_replace(col_(c), r"[^0-9]", "")
    return F.when(digits != "", F.lpad(digits, 6, "0"))


def join_parts(*parts: Column, suffix: str | None = None) -> Column:
    """Join parts with ', ', dropping null and empty ones; optional fixed tail."""
    cleaned = [F.when(p != "", p) for p in parts]
    if suffix is not None:
        cleaned.append(F.lit(suffix))
    return F.concat_ws(", ", *cleaned)


def full_address(*parts: Column, country: str = "USA") -> Column:
    """Parts stripped, null and empty ones dropped, joined by ', ', then the country."""
    stripped = [strip(p) for p in parts]
    return F.concat_ws(", ", *[F.when(p != "", p) for p in stripped], F.lit(country))


def split_address(c: Column | str) -> Column:
    """The street, city, state and zip of an address such as 'street, city, ST 12345-6789'.

    A leading 'Address:' and the white space after it are removed first. If the
    text after the last comma is a state of two capitals, with or without a ZIP,
    the part before it is the city, and the rest, which may hold commas, is the
    street. Any other text, or one of several lines, is all street.
    """
    a = F.regexp_replace(strip(c), r"(?U)^Address:\s*", "")
    parts = F.split(a, ",")
    tail, city = strip(F.try_element_at(parts, F.lit(-1))), F.try_element_at(parts, F.lit(-2))
    street = F.array_join(F.slice(parts, 1, F.greatest(F.size(parts) - 2, F.lit(0))), ",")
    code = strip(F.substring(tail, 3, 99))
    placed = ((F.size(parts) > 2) & (city != "") & (street != "") & ~street.contains("\n")
              & tail.rlike(r"(?U)^[A-Z]{2}(\s+\d{5}(-\d{4})?)?$"))
    return F.struct(
        F.when(placed, strip(street)).otherwise(a).alias("street"),
        F.when(placed, strip(city)).alias("city"),
        F.when(placed, F.substring(tail, 1, 2)).alias("state"),
        F.when(placed & (code != ""), code).alias("zip"),
    )


def truthy(c: Column, dtype: str) -> Column:
    """1 when a value counts as present: not null, not false, not 0, not ''."""
    if dtype == "string":
        cond = c.isNotNull() & (c != "")
    elif dtype == "boolean":
        cond = F.coalesce(c, F.lit(False))
    elif dtype in ("int", "bigint", "double", "float", "smallint", "tinyint"):
        cond = c.isNotNull() & (c != 0) & ~F.isnan(c.cast("double"))
    else:
        cond = c.isNotNull()
    return F.when(cond, 1).otherwise(0)


def thousands(c: Column) -> Column:
    """Integer part of a number with thousands commas ('15000.7' -> '15,000')."""
    return F.format_number(c.try_cast("long"), 0)
