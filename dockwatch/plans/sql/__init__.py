"""Reference queries for the standard jobs, in plain DuckDB SQL.

The queries favour clarity over scalability, so they serve as a readable specification and an
independent check. They expect each dataset table to be registered as a view of the same name, and
may use the shared CTEs defined in ``_terms.sql``.
"""

from importlib.resources import files


def list_sql_jobs() -> list[str]:
    """List the jobs that have an exact, deterministic result and therefore a reference query."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name[:-4] for name in names if name.endswith(".sql") and name[0] != "_"
    )


def with_common_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query."""
    ctes = files(__name__).joinpath("_terms.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{query}\n)"


def get_job_sql(job_name: str) -> str:
    """Return a job's reference query, including the shared CTEs."""
    return with_common_ctes(
        files(__name__).joinpath(f"{job_name}.sql").read_text(encoding="utf-8")
    )
