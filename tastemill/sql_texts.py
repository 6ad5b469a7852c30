"""Reference DuckDB SQL that reproduces each job's result, stored in the ``sql`` folder next to the job."""

from importlib.resources import files

JOB_PACKAGES = ("tastemill.plans", "tastemill.streaming")


def collect_sql_statements(*packages: str) -> dict[str, str]:
    """Return the SQL statements in ``packages`` (default: ``JOB_PACKAGES``), keyed by job name."""
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in packages or JOB_PACKAGES
        for path in sorted(files(package).joinpath("sql").iterdir(), key=str)
    }
