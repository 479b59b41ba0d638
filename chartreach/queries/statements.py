"""Reference DuckDB SQL that defines each query's expected result over the input tables.

The statements in ``sql/`` favour clarity over performance, and the tests compare each query with its
statement. In a template, ``{{name}}`` expands to the statement of that name, ``{{name(market)}}`` to
that statement with ``{{origin}}`` overridden, and ``{{name(column)}}`` to one of the expressions below,
applied to that column.
"""

from __future__ import annotations

import re
from importlib.resources import files

from chartreach.study import DEFAULT_STUDY

_FOLDER = files(__package__) / "sql"
_PLACEHOLDER = re.compile(r"\{\{(\w+)(?:\((\w+)\))?\}\}")

_EXPRESSIONS = {
    "track_id": "regexp_extract(@, '/track/([A-Za-z0-9]+)', 1)",
    "day": "if(regexp_full_match(@, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND @ >= '0001', try_cast(@ AS DATE), NULL)",
    "bigint": "try_cast(regexp_extract(@, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS BIGINT)",
    "integer": "try_cast(regexp_extract(@, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS INTEGER)",
    "number": (
        "if(regexp_full_match(@, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') "
        "AND isfinite(try_cast(@ AS DOUBLE)), try_cast(@ AS DOUBLE), NULL)"
    ),
    "stream_correlation": (
        "if(count(DISTINCT @) FILTER (streams IS NOT NULL) > 1 "
        "AND count(DISTINCT streams) FILTER (@ IS NOT NULL) > 1, corr(@, streams), NULL)"
    ),
}


def has_statement(name: str) -> bool:
    return (_FOLDER / f"{name}.sql").is_file()


def load_statement(name: str, origin: str = DEFAULT_STUDY.origin) -> str:
    """Load the fully expanded SQL for a query, or for a shared table in ``sql/shared``."""
    folder = _FOLDER if has_statement(name) else _FOLDER / "shared"
    return expand_template((folder / f"{name}.sql").read_text(encoding="utf-8"), origin)


def expand_template(template: str, origin: str = DEFAULT_STUDY.origin) -> str:
    def expand_placeholder(placeholder: re.Match[str]) -> str:
        name, argument = placeholder.groups()
        if argument and name in _EXPRESSIONS:
            return _EXPRESSIONS[name].replace("@", argument)
        return (
            f"'{origin}'"
            if name == "origin"
            else f"(\n{load_statement(name, argument or origin)})"
        )

    return _PLACEHOLDER.sub(expand_placeholder, template)
