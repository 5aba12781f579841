"""Reference SQL statements kept beside the operators they describe.

Each ``.sql`` file states, for DuckDB over the stored tables, what one query
returns; the tests run it and compare the Spark result with it.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def load_sql(relative: str, **params: str) -> str:
    """Read a statement and fill its ``{name}`` placeholders."""
    text = (_ROOT / relative).read_text(encoding="utf-8")
    for key, value in params.items():
        text = text.replace("{" + key + "}", value)
    return text


def history_sql(lookup: str = "first_row") -> str:
    """The history statement for one round-lookup rule."""
    table = "first_any" if lookup == "first_row" else "first_seg"
    return load_sql("operators/history_features.sql", round_lookup=table)


def over_history(relative: str) -> str:
    """A statement over the history, with the history statement inlined."""
    return load_sql(relative, history=history_sql())
