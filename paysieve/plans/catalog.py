"""Discovery of the named queries and their SQL statements."""

import importlib
import inspect
import re
from collections.abc import Callable, Mapping
from pathlib import Path

from pyspark.sql import DataFrame

PLANS_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the ``queries`` modules, keyed by name."""
    queries = {}
    for path in sorted(PLANS_DIR.glob("*/queries.py")):
        module = importlib.import_module(f"{__package__}.{path.parent.name}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def load_sql_files(folder: Path = PLANS_DIR) -> dict[str, str]:
    """Recursively read the SQL files in a folder and return their contents, keyed by file stem."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(folder.rglob("*.sql"))
    }


def build_standalone_sql(name: str, statements: Mapping[str, str]) -> str:
    """Build a statement that needs only the source tables by prepending its ``-- uses:`` dependencies as CTEs.

    ``a over b`` means statement ``a`` with ``b`` substituted for the raw table, in a CTE named ``a_over_b``.
    """
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        statement_name, _, source = reference.partition(" over ")
        if source:
            add_cte(source)
            body = f"WITH raw_transactions AS (FROM {source}) FROM ({build_standalone_sql(statement_name, statements)})"
        else:
            body = statements[reference]
            for dependencies in re.findall(r"^-- uses: (.+)$", body, re.MULTILINE):
                for dependency in dependencies.split(", "):
                    add_cte(dependency)
        ctes.setdefault(reference, f"{reference.replace(' ', '_')} AS (\n{body})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
