"""Reference SQL of the reports, one ``<report>.sql`` file each.

Each file states what its report returns, written independently of the DataFrame code
and in plain SQL for an embedded engine (DuckDB) over the same tables registered as views
under their names. The tests compare every report with its file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
