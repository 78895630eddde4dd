"""The jobs' results stated once more, independently, as DuckDB SQL. The tests compare the two.

Each ``<job>.sql`` reads the input tables by name. It may also read the relations that the files in
``shared`` define, such as the stages of cleaning; those that it needs are put in front of it.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def _load_statements(folder: Traversable) -> dict[str, str]:
    scripts = sorted(
        (file for file in folder.iterdir() if file.name.endswith(".sql")),
        key=lambda file: file.name,
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in scripts
    }


def _resolve_dependencies(sql: str, shared: dict[str, str]) -> dict[str, str]:
    """The shared relations that a statement reads, each after those that it reads itself."""
    needed = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if name in shared:
            needed |= _resolve_dependencies(shared[name], shared) | {name: shared[name]}
    return needed


def build_job_queries() -> dict[str, str]:
    """One self-contained query per job that has one, by the job's name."""
    shared = _load_statements(files(__name__) / "shared")

    def complete(sql: str) -> str:
        relations = ",\n".join(
            f"{name} AS MATERIALIZED (\n{text})"
            for name, text in _resolve_dependencies(sql, shared).items()
        )
        return f"WITH {relations}\nSELECT * FROM (\n{sql})" if relations else sql

    return {
        name: complete(sql) for name, sql in _load_statements(files(__name__)).items()
    }
