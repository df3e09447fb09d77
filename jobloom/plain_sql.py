"""Reference DuckDB SQL that the tests use to verify query results.

Each statement is stored in the ``sql`` folder next to its query and has the same name. A ``$name`` placeholder
expands to the statement of that name as a subquery, so statements can share logic.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_sql_statements() -> dict[str, str]:
    """Return all statements by name, with placeholders expanded. They expect each table as a view of the same name."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("**/sql/*.sql")
    }

    def expand_template(name: str) -> str:
        return re.sub(
            r"\$([a-z_]+)",
            lambda match: f"(\n{expand_template(match[1])})",
            templates[name],
        )

    return {name: expand_template(name) for name in sorted(templates)}
