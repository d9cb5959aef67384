"""DuckDB statements that state what a batch job returns, for testing the jobs.

Each ``sql/<job>.sql`` file reads the clinical tables registered as views
under their own names and returns the rows its job should return.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """All reference statements, keyed by job name."""
    folder = resources.files("wardwatch.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
