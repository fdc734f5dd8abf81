"""Reference SQL that defines each job's expected output independently of its implementation.

The statements are stored in the ``sql`` directories next to the jobs, one file per job. They run in
DuckDB against views named after the input tables, and tests compare their results with the jobs'.
"""

from importlib.resources import files


def get_sql_statements() -> dict[str, str]:
    """Return the reference SQL keyed by job name. Most model training jobs have none."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("cohortkit.plans", "cohortkit.streaming")
        for file in sorted(
            (files(package) / "sql").iterdir(), key=lambda file: file.name
        )
    }
