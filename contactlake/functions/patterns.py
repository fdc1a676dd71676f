"""LIKE-style patterns: `%` matches zero or more characters, `_` exactly one, and a backslash escapes the next one."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    rlike,
    struct,
    transform,
    when,
)

_PATTERN_TOKEN = re.compile(r"\\.|.", re.DOTALL)
_LITERALS = r"(?:\\.|[^%_\\])"


def escape(term: str) -> str:
    """Escape wildcards and backslashes so that the term matches literally."""
    return re.sub(r"[\\%_]", r"\\\g<0>", term)


def build_substring_pattern(term: str) -> str:
    """Build a pattern that matches a search term anywhere in lowercase text."""
    return f"%{term.strip().lower()}%"


def compile_term(term: Column) -> Column:
    """Compile a column of trimmed, lowercase terms into structs for `matches_term`, preserving nulls.

    `runs` holds the literal substrings between wildcards, which any matching text must contain. `regex` is built
    as in `matches_pattern`, and is null for a plain substring.
    """
    pattern = concat(lit("%"), term, lit("%"))

    def token_to_regex(token: Column) -> Column:
        literal = concat(lit(r"\Q"), right(token, lit(1)), lit(r"\E"))
        return when(token == "%", ")(?>.*?").when(token == "_", ".").otherwise(literal)

    body = array_join(
        transform(
            regexp_extract_all(pattern, lit(f"(?s){_PATTERN_TOKEN.pattern}"), 0),
            token_to_regex,
        ),
        "",
    )
    regex = when(
        ~pattern.rlike(rf"(?s)\A%{_LITERALS}*+%\z"),
        concat(lit(r"(?s)\A(?>"), body, lit(r"\z)")),
    )
    escaped_runs = regexp_extract_all(pattern, lit(f"(?s){_LITERALS}++"), 0)
    runs = transform(escaped_runs, lambda run: regexp_replace(run, r"(?s)\\(.)", "$1"))
    return when(term.isNotNull(), struct(runs.alias("runs"), regex.alias("regex")))


def matches_term(text: Column, compiled_term: Column) -> Column:
    """Check whether lowercase text matches a compiled term. The regex runs only if a cheap substring check passes."""
    contains_first_run = text.contains(coalesce(get(compiled_term["runs"], 0), lit("")))
    return contains_first_run & (
        compiled_term["regex"].isNull() | rlike(text, compiled_term["regex"])
    )


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of the text."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern (case-sensitive).

    A plain substring compiles to `contains`, which can be pushed down to Parquet scans. Anything else compiles to
    a regex whose atomic groups commit to the first match of each segment. Unlike `LIKE`, this allows escaping any
    character and avoids catastrophic backtracking when a term with many `%` wildcards runs against long text.
    """
    segments: list[list[str]] = [[]]
    for symbol in _PATTERN_TOKEN.findall(pattern):
        if symbol == "%":
            segments.append([])
        else:
            segments[-1].append(symbol)
    match segments:
        case [[], middle, []] if "_" not in middle:
            return text.contains("".join(symbol[-1] for symbol in middle))
        case [segment]:
            return text.rlike(rf"(?s)\A{_tokens_to_regex(segment)}\z")
    prefix, *infixes, suffix = map(_tokens_to_regex, segments)
    return text.rlike(
        rf"(?s)\A{prefix}"
        + "".join(f"(?>.*?{infix})" for infix in infixes)
        + rf".*{suffix}\z"
    )


def _tokens_to_regex(symbols: list[str]) -> str:
    return "".join(
        "." if symbol == "_" else rf"\x{{{ord(symbol[-1]):x}}}" for symbol in symbols
    )
