"""DuckDB SQL statements of what several table jobs return, used to check them.

Each ``.sql`` file here is named for what it computes and reads the raw
tables as views named ``season_stats``, ``deals``, ``salary_caps``,
``team_codes`` and ``new_records``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_text(name: str) -> str:
    """The SQL statement in ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
