"""Reference SQL (DuckDB dialect) stating what several jobs return.

``graph_ctes.sql`` defines the category table, processed records and graph tables over
the raw input views; each ``<job>.sql`` selects one job's answer from them. Tests run
these statements in DuckDB and compare the answers with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and p.name != "graph_ctes.sql"
    )


def with_graph_definitions(body: str) -> str:
    """A complete statement: the shared definitions followed by ``body``."""
    return _read("graph_ctes").rstrip() + "\n" + body.lstrip()


def reference_sql(name: str) -> str:
    """The complete statement for job ``name``: shared definitions plus its SELECT."""
    return with_graph_definitions(_read(name))
