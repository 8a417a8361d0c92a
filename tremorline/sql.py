"""Reference implementations of the queries in plain DuckDB SQL over the same tables.

The SQL defines the expected results without regard for scale, and tests compare the Spark output
against it. Each package has its own `sql` folder; `${name}` includes another file as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def has_sql(name: str) -> bool:
    return any(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))


def load_sql(name: str) -> str:
    """Load the statement in `<name>.sql`, expanding includes recursively."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    text = path.read_text(encoding="utf-8").strip()
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])}\n)", text)
