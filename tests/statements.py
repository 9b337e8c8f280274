"""DuckDB SQL statements keyed by job name, for the jobs that define one."""

from importlib import import_module
from importlib.util import find_spec

from tillstream.cli import get_jobs

JOBS = get_jobs()
STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(
            import_module(f"{job.__module__}_sql"), f"{name.upper()}_SQL", None
        )
    )
}
