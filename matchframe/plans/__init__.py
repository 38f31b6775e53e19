"""Cricket jobs built from the generic operators.

Each module holds DataFrame-to-DataFrame functions plus one job per report that takes
``(spark, base_dir)``, reads the raw feeds from ``base_dir`` and returns the report lazily.
Reports whose result SQL can state exactly carry that SQL as ``<report>.sql`` beside the
module; it runs in DuckDB over the same tables (registered as views under their table
names) and serves as an independent check of the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(report: str) -> str:
    """The SQL text of ``report`` (file ``<report>.sql`` in this package)."""
    return resources.files(__name__).joinpath(f"{report}.sql").read_text(encoding="utf-8")


def reports_with_sql() -> list[str]:
    """Names of all reports that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
