"""What the queries return, stated plainly in DuckDB SQL over the raw tables. The tests compare the two.

These statements follow the definitions literally, comparing all pairs where need be, so they suit small tables only.
Each file is named for what it computes. `{{name}}` or `{{name(a, b)}}` uses another one, with `$1` and `$2` filled in:
files in `expressions/` are pasted in place, and all others become common table expressions.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:\(([^{}]*)\))?\}\}")


def names() -> set[str]:
    """The names of the queries that have a statement."""
    return {
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }


def render_statement(name: str) -> str:
    """The named statement, ready to run."""
    tables: dict[str, str] = {}
    _resolve_include(name, [], tables)
    definitions = ",\n".join(
        f"{table} AS (\n{text}\n)" for table, text in tables.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _resolve_include(name: str, arguments: list[str], tables: dict[str, str]) -> str:
    """The SQL that stands for one use of a file. Whatever tables it needs are added to `tables` in order."""
    candidates = {
        folder: files(__name__) / folder / f"{name}.sql"
        for folder in ("", "tables", "expressions")
    }
    [(folder, file)] = [
        (folder, file) for folder, file in candidates.items() if file.is_file()
    ]
    text = re.sub(r"(?m)^\s*--.*\n", "", file.read_text(encoding="utf-8")).strip()
    text = re.sub(r"\$(\d)", lambda slot: arguments[int(slot[1]) - 1], text)
    while _INCLUDE_PATTERN.search(text):
        text = _INCLUDE_PATTERN.sub(
            lambda use: _resolve_include(
                use[1], use[2].split(", ") if use[2] else [], tables
            ),
            text,
        )
    if folder == "expressions":
        return f"({text})"
    table = "_".join([name, *re.findall(r"\w+", " ".join(arguments))])
    tables.setdefault(table, text)
    return table
