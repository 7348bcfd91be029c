"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

Each statement is in the ``sql`` directory next to its job and can include another with a ``{name}``
placeholder. They are written for clarity and small datasets, and the tests compare job output against them.
"""

import re
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def render_statement(name: str) -> str:
    """Return the named SQL statement with its placeholders recursively expanded into subqueries."""
    template = SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z][a-z0-9_]+)\}",
        lambda match: f"(\n{render_statement(match[1])})",
        template,
    )
