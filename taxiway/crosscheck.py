"""Reference DuckDB queries for independently cross-checking job results.

A job's query is stored as ``sql/JOB.sql`` in its package. Queries favour clarity over scalability
and reference the dataset's tables by name. A ``-- uses: NAME, ...`` directive on the first line
includes shared CTEs from ``transforms/sql/shared``.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path

_USES_DIRECTIVE_RE = re.compile(r"\A-- uses: (.+)\n")

# The ``valid_time(column)`` macro expands to this expression.
_VALID_TIME_SQL = (
    "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ]([01][0-9]|2[0-3])"
    "(:[0-5][0-9]){{2}}(Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))')"
    " AND {0} >= '0001' THEN try_cast({0} AS TIMESTAMPTZ) END"
)


def has_sql(job: Callable) -> bool:
    """Return whether the job has a reference query.

    Jobs without one, such as models and sketches, are tested in other ways.
    """
    return _get_sql_path(job).is_file()


def get_job_sql(job: Callable) -> str:
    """Return a self-contained query that produces the same rows as the job."""
    return expand_sql(_get_sql_path(job).read_text(encoding="utf-8"))


def expand_sql(template: str) -> str:
    """Add a query's shared CTEs and expand its ``valid_time`` macros."""
    ctes: dict[str, str] = {}
    query = _resolve_dependencies(template, ctes)
    if ctes:
        cte_sql = ",\n".join(
            f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
        )
        query = f"WITH {cte_sql}\nSELECT * FROM (\n{query})"
    return re.sub(
        r"valid_time\(([\w.]+)\)", lambda match: _VALID_TIME_SQL.format(match[1]), query
    )


def _get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def _resolve_dependencies(template: str, ctes: dict[str, str]) -> str:
    """Add required CTEs to ``ctes`` in dependency order and return the SQL minus its directive."""
    directive = _USES_DIRECTIVE_RE.match(template)
    for name in directive[1].split(", ") if directive else []:
        if name not in ctes:
            sql_file = files("taxiway.transforms") / "sql" / "shared" / f"{name}.sql"
            ctes[name] = _resolve_dependencies(
                sql_file.read_text(encoding="utf-8"), ctes
            )
    return _USES_DIRECTIVE_RE.sub("", template)
