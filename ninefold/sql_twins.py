"""Load the DuckDB SQL equivalents of the jobs, which the tests use as reference implementations.

Each query is stored as ``sql/<name>.sql`` next to its job's code. It references the input tables by
name and may reference other queries the same way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from pathlib import Path


def load_sql_equivalents(*extra_dirs: Path) -> dict[str, str]:
    """Load every query in the library and under ``extra_dirs`` as a standalone statement, keyed by name."""
    search_dirs = [Path(__file__).parent, *extra_dirs]
    queries = {
        file.stem: file.read_text(encoding="utf-8")
        for folder in search_dirs
        for file in folder.rglob("*.sql")
    }

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{queries[cte_name]})"
            for cte_name in dict.fromkeys(_steps(name, queries))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(queries)}


def _steps(name: str, queries: Mapping[str, str]) -> Iterator[str]:
    """Yield the queries that ``name`` depends on in dependency order, followed by ``name`` itself."""
    for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", queries[name]):
        if table in queries:
            yield from _steps(table, queries)
    yield name
