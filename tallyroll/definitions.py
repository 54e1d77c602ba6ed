"""Reference implementations of the jobs in plain DuckDB SQL.

The queries favour being easy to verify over performance, and share no logic with the jobs.
They read the tables account_log, card_log, savings_log and feed_files.
"""

from pathlib import Path

PACKAGE = Path(__file__).parent
JOB_FOLDERS = (PACKAGE / "plans", PACKAGE / "streaming")
SQL_FILES = {
    path.stem: path for folder in JOB_FOLDERS for path in folder.rglob("*.sql")
}


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference SQL query."""
    return sorted(SQL_FILES)


def load_job_sql(job_name: str) -> str:
    """Load a job's reference query, including the shared CTEs."""
    return with_shared_ctes(SQL_FILES[job_name].read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``ledger``, to a query."""
    ctes = (PACKAGE / "terms.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{query})"
