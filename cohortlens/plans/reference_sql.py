"""Reference SQL (DuckDB dialect) stating what some jobs return, used to check them.

Each ``<job>.sql`` file beside the job code reads views named after the
tables (``intake_rows``, ``intake_files``, ``cohorts``, ``score_log``).
``{prepared}`` stands for the cleaned table and ``{prepared_dates}`` for the
sheet rows with their parsed intake date.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
_PARTS = {"prepared_table.sql", "parsed_dates.sql.txt"}


def _read(name: str) -> str:
    return HERE.joinpath(name).read_text()


def expand(sql: str) -> str:
    prepared = "(" + "\n".join(
        line for line in _read("prepared_table.sql").splitlines() if not line.startswith("--")
    ) + ")"
    dates = _read("parsed_dates.sql.txt")
    return sql.replace("{prepared}", prepared).replace("{prepared_dates}", dates)


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.name not in _PARTS)


def reference_sql(name: str) -> str:
    return expand(_read(f"{name}.sql"))


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in names()}
