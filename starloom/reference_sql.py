"""Reference SQL for DuckDB, stating what the jobs return.

Each ``.sql`` file lies beside the module whose job it describes and is named
for what it computes. A file may start with ``-- uses: a, b``: it then reads
the results of the files ``a`` and ``b`` as if they were tables, and
``reference_sql`` prepends them as common table expressions. The tables
themselves (``sale_records``, ``star_*``, ``table_columns``) are expected as
views of the same names.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("starloom.operators", "starloom.plans", "starloom.streaming")

# Jobs whose result another file already states.
_SAME_AS = {
    "build_star": "fact_sales",
    "star_incremental_load": "fact_sales",
    "load_staging": "staging_rows",
    "staging_compaction": "staging_rows",
    "staging_file_stream": "staging_rows",
    "report_time_stream": "monthly_sales_from_records",
    "build_star_resume": "star_table_counts",
    "marts_incremental_refresh": "report_totals",
}


def _find(name: str) -> str:
    for package in _PACKAGES:
        f = resources.files(package).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text(encoding="utf-8")
    raise KeyError(f"no reference SQL named {name!r}")


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        line = line.strip()
        if line.startswith("-- uses:"):
            return [u.strip() for u in line.removeprefix("-- uses:").split(",") if u.strip()]
        if line and not line.startswith("--"):
            break
    return []


def _dependencies(name: str, order: list[str], seen: set[str]) -> None:
    if name in seen:
        return
    seen.add(name)
    for used in _uses(_find(name)):
        _dependencies(used, order, seen)
    order.append(name)


def reference_sql(query: str) -> str:
    """One self-contained DuckDB statement for a job's result."""
    name = _SAME_AS.get(query, query)
    order: list[str] = []
    _dependencies(name, order, set())
    body = _find(name)
    ctes = [f"{dep} AS (\n{_find(dep)}\n)" for dep in order[:-1]]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n)"
