"""Text column functions: null tokens, white space and lenient parsing.

All functions return JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation and never raise on bad text (ANSI mode included).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that a CSV reader following the common dataframe conventions
# turns into a missing value, even when quoted. The empty string is included.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every character that Python's Unicode ``str.isspace`` accepts: the ASCII
# controls TAB..CR and FS..US, space, NEL, no-break space, the Ogham space,
# the typographic spaces U+2000..U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and the ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same characters as a regex class, by code point, so Java regexes and RE2 agree.
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(ch):X}}}" for ch in WHITESPACE_CHARS) + "]"

# Text that collapsing may alter: anything but printable ASCII with single spaces inside.
# The search stops only where a character isn't a plain one, then looks at what surrounds it.
UNUSUAL_TEXT = r"[^!-~](?:(?<![!-~] )|\z)"

# A month written as year, dash and month number, optionally zero-padded.
MONTH_PATTERN = r"^[0-9]{4}-(0?[1-9]|1[0-2])\z"

# A plain decimal or scientific number, as a strict numeric parser accepts it.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def null_if_token(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null when the field equals one of ``tokens`` exactly, else the field."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)


def collapse_whitespace(c: Column | str) -> Column:
    """Replace every run of white space by one space and trim both ends.

    Null stays null; a blank value becomes the empty string. Most values have
    nothing to collapse, so only the others are rewritten.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(UNUSUAL_TEXT),
                  F.trim(F.regexp_replace(col, WHITESPACE_CLASS + "+", " "))).otherwise(col)


def normalise_category(c: Column | str) -> Column:
    """Collapsed white space, upper case: the form in which spellings are compared."""
    return F.upper(collapse_whitespace(c))


def is_blank(c: Column | str) -> Column:
    """True for a non-empty value made only of white space."""
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike("^" + WHITESPACE_CLASS + r"+\z")


def is_month_text(c: Column | str) -> Column:
    """True when the text is exactly ``YYYY-M`` or ``YYYY-MM`` with a real month."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(MONTH_PATTERN), F.lit(False))


def month_start(c: Column | str) -> Column:
    """First day of the month written as ``YYYY-M(M)``, null for any other text."""
    col = F.col(c) if isinstance(c, str) else c
    year = F.substring(col, 1, 4).cast("int")
    month = F.substring_index(col, "-", -1).cast("int")
    return F.when(is_month_text(col), F.make_date(year, month, F.lit(1)))


def lenient_number(c: Column | str) -> Column:
    """The finite number written in the trimmed text, else null.

    Thousands separators, type suffixes (``12d``), ``NaN``, ``inf`` and
    units make the value null instead of raising.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = collapse_whitespace(col)
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def whole_number(c: Column | str) -> Column:
    """The number as a long when it is finite and whole, else null."""
    value = lenient_number(c)
    return F.when((value % F.lit(1.0)) == F.lit(0.0), value.try_cast("bigint"))


def base_name(c: Column | str) -> Column:
    """The part of a path after its last ``/``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring_index(col, "/", -1)
