"""Reference SQL for DuckDB, used to test the Spark models.

Each ``<model>.sql`` file beside the model code states in plain SQL what one
model returns, over the raw tables registered as views under their own names.
Its first line may name the models it reads (``-- needs: a, b``); those are
prepended as common table expressions so every statement is self-contained.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

HERE = Path(__file__).parent


@lru_cache(maxsize=None)
def _load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def _needs(name: str) -> list[str]:
    first = _load(name).splitlines()[0]
    if not first.startswith("-- needs:"):
        return []
    return [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]


def _closure(name: str, seen: list[str]) -> list[str]:
    for dep in _needs(name):
        if dep not in seen:
            _closure(dep, seen)
            seen.append(dep)
    return seen


def oracle_sql(name: str) -> str:
    """Self-contained DuckDB statement for ``name``."""
    deps = _closure(name, [])
    body = _load(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_load(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def all_oracle_sql() -> dict[str, str]:
    return {name: oracle_sql(name) for name in available()}
