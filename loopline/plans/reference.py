"""Reference SQL for the jobs whose answer can be stated exactly.

Each ``sql/<job>.sql`` file is a DuckDB query over the same tables, registered
as views under their names.  It states what the job returns in the plainest
terms -- whole-table windows and ASOF joins on one machine -- and serves as
an independent check of the distributed job, which must match it row for row.
"""

from __future__ import annotations

from importlib import resources

TABLES = ["detector_readings", "interval_elements", "load_files", "detectors",
          "lookup_targets", "report_windows", "lanes", "corridors"]


def reference_names() -> list[str]:
    """Jobs that have a reference query."""
    return sorted(p.name[:-4] for p in resources.files("loopline.plans.sql").iterdir()
                  if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference query of job ``name``."""
    return resources.files("loopline.plans.sql").joinpath(f"{name}.sql").read_text()
