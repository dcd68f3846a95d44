"""Text rules for hand-typed order fields, as native column expressions.

Everything here compiles to JVM expressions (regular expressions, ``lower``, ``concat``), so
cleansing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from merchflow.sources.schemas import ORDER_STATUSES

# The characters Python's str.strip() removes: every Unicode white-space character plus the
# information separators U+001C..U+001F.
PY_WHITESPACE = (
    "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same characters as the inside of a Java regex class.
PY_WHITESPACE_CLASS = (
    r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# A valid handle: Unicode letters and numbers (categories L and N), underscore and dot.
UNICODE_HANDLE_PATTERN = r"^[\p{L}\p{N}_.]+\z"
# The stored function's handle alphabet: ASCII lower-case letters, digits, underscore and dot.
ASCII_HANDLE_PATTERN = r"^[a-z0-9_.]+\z"

# Text the spreadsheet back end refuses: comment marker, statement separator, quotes, and
# these SQL keywords as whole words in any case.
SQL_KEYWORDS = ("DROP", "SELECT", "INSERT", "UPDATE", "DELETE", "UNION")
_WORD = r"[\p{L}\p{N}_]"
UNSAFE_PATTERN = (
    r"(?iu)(--|;|'|\"|(?<!" + _WORD + r")(" + "|".join(SQL_KEYWORDS) + r")(?!" + _WORD + r"))"
)
# An HTML-like tag: '<' followed later on the same line by '>'.
HTML_PATTERN = r"<[^\n]*>"

# The valid statuses as the error message lists them.
STATUS_SET_TEXT = "{" + ", ".join(f"'{s}'" for s in sorted(ORDER_STATUSES)) + "}"


def py_strip(col: Column) -> Column:
    """Remove surrounding white space the way Python's ``str.strip()`` does. NULL stays NULL."""
    return F.trim(col, F.lit(PY_WHITESPACE))


def quoted(col: Column) -> Column:
    """``'<value>'`` with Python's spelling of a missing value (None)."""
    return F.concat(F.lit("'"), F.coalesce(col, F.lit("None")), F.lit("'"))


def handle_rule(raw: Column) -> tuple[Column, Column]:
    """Normalize a handle: strip, require a value, drop leading '@', lower-case, check alphabet.

    Returns ``(handle, error)``; handle is NULL when the error is set.
    """
    stripped = py_strip(raw)
    normalized = bare_handle(stripped)
    error = handle_error(stripped, normalized)
    return F.when(error.isNull(), normalized), error


def bare_handle(stripped: Column) -> Column:
    """A stripped handle without leading '@', in lower case."""
    return F.lower(F.regexp_replace(stripped, "^@+", ""))


def handle_error(stripped: Column, normalized: Column) -> Column:
    """Why a handle, given stripped and normalized, can't be an identity; NULL when it can."""
    return (
        F.when(stripped.isNull() | (stripped == ""), F.lit("insta_handle: must not be empty"))
        .when(
            ~normalized.rlike(UNICODE_HANDLE_PATTERN),
            F.concat(F.lit("insta_handle: invalid characters in '"), normalized, F.lit("'")),
        )
    )


def sql_handle_rule(raw: Column) -> tuple[Column, Column]:
    """The stored function's handle check: trim spaces, lower-case, drop leading '@', ASCII only."""
    normalized = F.regexp_replace(F.lower(F.trim(raw)), "^@+", "")
    error = (
        F.when(normalized.isNull() | (normalized == ""), F.lit("insta_handle: must not be empty"))
        .when(
            ~normalized.rlike(ASCII_HANDLE_PATTERN),
            F.concat(F.lit("insta_handle: invalid characters in '"), normalized, F.lit("'")),
        )
    )
    return F.when(error.isNull(), normalized), error


def screen_rule(field: str, stripped: Column) -> Column:
    """Error for text that looks like SQL or HTML injection; NULL when the text passes."""
    return (
        F.when(stripped.rlike(UNSAFE_PATTERN), F.lit(f"{field}: potentially unsafe content detected"))
        .when(stripped.rlike(HTML_PATTERN), F.lit(f"{field}: HTML/script content not allowed"))
    )


def status_rule(normalized: Column) -> tuple[Column, Column]:
    """Check an already trimmed and lower-cased status against the three order statuses."""
    error = F.when(
        ~normalized.isin(*ORDER_STATUSES),
        F.concat(F.lit("status: '"), normalized, F.lit(f"' is not valid. Use: {STATUS_SET_TEXT}")),
    )
    return F.when(error.isNull(), normalized), error


def first_error(*errors: Column) -> Column:
    """The first non-NULL error in field order."""
    return F.coalesce(*errors)
