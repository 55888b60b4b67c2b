"""Reference DuckDB SQL for validating every Spark analysis that has an exact result.

Each statement is stored in the `sql` directory next to its analysis. It expresses the result in
straightforward relational terms, without the scalability optimizations of the Spark version.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_statements() -> dict[str, str]:
    """Load self-contained SQL statements over the nine raw tables, keyed by analysis name."""
    paths = sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    return {
        path.stem: with_shared_ctes(path.read_text(encoding="utf-8")) for path in paths
    }


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as `dispatches`, to a SQL statement."""
    shared_ctes = (_PACKAGE_DIR / "sources" / "definitions.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{statement}\n)"
