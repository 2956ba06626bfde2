"""Reference SQL that states what some queries return, for testing against DuckDB.

Each ``sql/NAME.sql`` file is a query over the tables registered as views
under their own names; its rows equal those of the plan of the same name.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    out = {}
    for fname in sorted(os.listdir(SQL_DIR)):
        if fname.endswith(".sql"):
            with open(os.path.join(SQL_DIR, fname), encoding="utf-8") as fh:
                out[fname[: -len(".sql")]] = fh.read()
    return out
