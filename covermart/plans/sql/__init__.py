"""Independent DuckDB statements of what reports return, one ``<report>.sql``
file each, over views named after the mart tables and with the reports'
default parameters. Tests run them and compare their rows with the reports."""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    """``{report name: SQL text}`` for every statement in this package."""
    out = {}
    for item in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
