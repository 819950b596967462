"""Reference SQL of the reports, for DuckDB over the landings.

Each ``<query>.sql`` file beside a job's module states in plain SQL what the
job returns, with the landings registered as views named after the tables.
Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every report that has a reference statement."""
    folder = resources.files("usagemart.plans")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
