"""Reference implementations of the jobs in plain DuckDB SQL, used by the tests to compute expected results.

Each ``NAME.sql`` is located next to the job it describes and reads the input tables as views. A ``${other}``
placeholder refers to the result of ``other.sql``.
"""

import re
from pathlib import Path


def load_specifications() -> dict[str, str]:
    """Return all SQL statements by name, with their dependencies inlined as subqueries."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}", lambda match: f"(\n{expand(match[1])})", sql_by_name[name]
        )

    return {name: expand(name) for name in sql_by_name}
