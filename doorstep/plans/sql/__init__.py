"""Reference implementations of the jobs in DuckDB SQL, which the tests compare results against.

``<job>.sql`` reads the crawl tables as views of the same name. A ``{name}`` placeholder expands to
the subquery in ``shared/<name>.sql``, or to the statement of the job with that name.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parents[2]

# Matches one Unicode whitespace character; DuckDB's \\s matches ASCII only.
_WHITESPACE_PATTERN = r"[\s\v\x{85}\p{Z}]"


def load_statements() -> dict[str, str]:
    """Returns the fully expanded SQL statements, keyed by job name."""
    return {
        path.stem: expand_subqueries(path.read_text())
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }


def expand_subqueries(statement: str) -> str:
    """Recursively replaces the statement's placeholders with the subqueries they refer to."""

    def resolve_placeholder(match: re.Match) -> str:
        if match[1] == "space":
            return _WHITESPACE_PATTERN
        (path,) = Path(__file__).parent.rglob(f"{match[1]}.sql")
        return f"({expand_subqueries(path.read_text())})"

    return re.sub(r"\{([a-z_]+)\}", resolve_placeholder, statement)
