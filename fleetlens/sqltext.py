"""SQL statements kept beside the jobs they describe.

Some jobs have a plain-SQL statement of what they return (``<job>.sql`` next
to the module that builds the job). Tests run it on an embedded engine over
the same Parquet tables and compare the answers with the Spark job's.
``$as_of`` in a statement stands for the report moment as an ISO-8601 UTC text.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from string import Template

from fleetlens.functions.timewin import to_utc_datetime


def statement(module_file: str, name: str, as_of: str | dt.datetime | None = None) -> str:
    """Load ``name.sql`` from the folder of ``module_file`` and fill in ``$as_of``."""
    text = (Path(module_file).parent / f"{name}.sql").read_text()
    params = {}
    if as_of is not None:
        params["as_of"] = to_utc_datetime(as_of).strftime("%Y-%m-%d %H:%M:%S.%f+00")
    return Template(text).safe_substitute(params)


def available(module_file: str) -> list[str]:
    """Names of the statements stored beside a module."""
    return sorted(p.stem for p in Path(module_file).parent.glob("*.sql"))
