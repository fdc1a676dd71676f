"""String expressions for null markers, whitespace, email addresses and URL hosts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    substring_index,
)

# Null placeholders written by spreadsheets and CSV tools. They are matched exactly, before trimming.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode White_Space characters (the highest is U+3000), plus the separators U+001C to U+001F.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
_EMAIL_CHAR = rf"[^@,;{_SPACE}]"
_PADDED_EMAIL = (
    rf"[{_SPACE}]*+{_EMAIL_CHAR}++@(?>{_EMAIL_CHAR}+?\.){_EMAIL_CHAR}++[{_SPACE}]*+"
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def null_if_marker(name: str) -> Column:
    """Replace `NULL_MARKERS` values in the named string column with null."""
    return expr(f"IF({quoted(name)} IN {NULL_MARKERS!r}, NULL, {quoted(name)})")


def trim_whitespace(name: str) -> Column:
    """Trim leading and trailing Unicode whitespace from the named column; the built-in `trim` removes only spaces.

    Trimming by character set decodes the whole value, so it is skipped for values that start and end in visible ASCII.
    """
    identifier = quoted(name)
    last_byte = f"substring(CAST({identifier} AS BINARY), -1)"
    is_trimmed = f"{identifier} >= '!' AND {identifier} <= '~' AND {last_byte} >= X'21' AND {last_byte} <= X'7E'"
    return expr(f"IF({is_trimmed}, {identifier}, btrim({identifier}, '{WHITESPACE}'))")


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def email_domain(emails: Column | str) -> Column:
    """Return the text after the last `@`, or the whole value if there is none."""
    return substring_index(emails, "@", -1)


def is_valid_email_list(emails: Column) -> Column:
    """Check that every comma- or semicolon-separated entry has the form `x@y.z`, ignoring surrounding whitespace."""
    return emails.rlike(rf"\A{_PADDED_EMAIL}(?:[,;]{_PADDED_EMAIL})*+\z")


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host from a URL with an optional scheme, stripping one leading `www.`."""
    return regexp_extract(lower(url), r"\A(?:https?://)?+(?:www\.)?+([^/:?#]*)", 1)
