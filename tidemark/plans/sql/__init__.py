"""DuckDB statements that state what some jobs return, used to test them.

Each file is one statement over the landing tables registered as views
under their names (``landed_lines``, ``landed_files``, ``cdc_sources``).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

#: Statement file per job it checks.
STATEMENTS = {
    "file_arrival_lag": "file_arrival_lag.sql",
    "hours_touched_by_late_files": "late_folders.sql",
    "skip_empty_hour": "hour_folder_status.sql",
    "duplicate_files": "repeated_files.sql",
}


def statement(job: str) -> str:
    return (_HERE / STATEMENTS[job]).read_text(encoding="utf-8")
