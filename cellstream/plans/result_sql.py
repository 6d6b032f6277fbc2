"""SQL statements of what some jobs return, for checking them with another engine.

The statements are DuckDB SQL over the tables registered as views under
their own names; each is keyed by the job it describes.
"""

from __future__ import annotations

from cellstream.plans import (cell_jobs_sql, log_jobs_sql, offset_jobs_sql, operator_jobs_sql, table_jobs_sql,
                              telemetry_jobs_sql)


def result_statements() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in (log_jobs_sql, offset_jobs_sql, cell_jobs_sql, telemetry_jobs_sql, table_jobs_sql, operator_jobs_sql):
        for name, value in vars(module).items():
            if name.isupper() and not name.startswith("_") and isinstance(value, str):
                out[name.lower()] = value
    return out
