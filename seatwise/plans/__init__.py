"""Report plans: per-report row rules, the reports, saved-stage replays, quality views and jobs."""

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL that states what query ``name`` returns, over the extract tables as views.

    Kept beside the query code as ``<name>.sql`` and used to test the Spark
    plans against an independent formulation.
    """
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
