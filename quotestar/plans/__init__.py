"""Query plans: the star, the reports over it, audits and staging quality.

Some plans ship an equivalent SQL text (`sql/<name>.sql`) that states what
the plan returns in plain ANSI-style SQL over the tables `quote_stage`,
`quote_archives` and `load_runs`; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def plan_sql(name: str) -> str:
    """The SQL statement that states what plan `name` returns."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def plan_sql_names() -> list[str]:
    """Names of all plans that have an SQL statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
