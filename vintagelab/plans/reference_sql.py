"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<job>.sql`` file is a plain query over views named after the
source tables (``card_accounts``, ``acquisition_touches``, ``policy_rules``).
Files whose first line is ``-- uses: classified_accounts`` continue the
shared CTE list of ``classified_accounts.sql`` (account rows with cohort,
segment, policy, filled dimensions and utilization); their text starts either
with ``SELECT`` or with ``,`` followed by more CTEs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "classified_accounts"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)


def reference_sql(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    lines = body.splitlines()
    if lines and lines[0].strip() == "-- uses: classified_accounts":
        prelude = (SQL_DIR / f"{PRELUDE}.sql").read_text()
        return prelude + "\n" + "\n".join(lines[1:])
    return body
