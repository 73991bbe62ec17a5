"""Reference SQL kept beside the reports as an independent statement of results.

Each ``<report>.sql`` file (beside the report's module) is DuckDB SQL over the catalog tables registered as
views under their own names.  The test suite runs it against the same
Parquet files and compares the rows with the Spark report's.  ``{other_report}``
in a file stands for the SQL of that report, as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent.parent
_FOLDERS = [_PACKAGE / "plans", _PACKAGE / "sources", _PACKAGE / "streaming"]


def _files() -> dict[str, Path]:
    return {p.stem: p for folder in _FOLDERS for p in folder.glob("*.sql")}


def oracle_names() -> list[str]:
    return sorted(_files())


def complete(sql: str) -> str:
    """``sql`` with the SQL of the reports that it names put in."""
    return re.sub(r"\{([a-z]\w+)\}", lambda other: f"({oracle_sql(other[1])})", sql)


def oracle_sql(name: str) -> str:
    return complete(_files()[name].read_text())
