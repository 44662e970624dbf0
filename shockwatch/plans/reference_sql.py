"""DuckDB SQL stating the results of named queries, one file per query in ``sql/``.

The SQL reads the landed tables as views under their own names and is used
to check the Spark queries; it is not on any production path.  A file that
starts with ``-- over: NAME`` builds on the tables defined in
``sql/shared/NAME.sql``.
"""

from __future__ import annotations

from importlib import resources

OVER = "-- over: "


def reference_sql() -> dict[str, str]:
    folder = resources.files("shockwatch.plans") / "sql"
    found = {}
    for entry in folder.iterdir():
        if not entry.name.endswith(".sql"):
            continue
        text = entry.read_text()
        if text.startswith(OVER):
            first, text = text.split("\n", 1)
            shared = (folder / "shared" / f"{first.removeprefix(OVER).strip()}.sql").read_text()
            text = f"{shared}SELECT * FROM (\n{text.strip()}\n)"
        found[entry.name.removesuffix(".sql")] = text
    return found
