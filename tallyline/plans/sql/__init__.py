"""Reference SQL (DuckDB dialect) stating what each query returns.

The tests run these over the same input tables, registered as views under
their table names, and compare the rows with the Spark jobs. Each query file
may start with ``-- with: a, b`` naming shared building blocks (``_a.sql``),
which are prepended as common table expressions, dependencies first.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def _parse(text: str) -> tuple[list[str], str]:
    lines = text.strip().splitlines()
    uses: list[str] = []
    if lines and lines[0].startswith("-- with:"):
        uses = [u.strip() for u in lines[0][len("-- with:"):].split(",") if u.strip()]
        lines = lines[1:]
    return uses, "\n".join(lines).strip()


def _blocks(uses: list[str], seen: dict[str, str]) -> None:
    for name in uses:
        if name in seen:
            continue
        deps, body = _parse((HERE / f"_{name}.sql").read_text())
        _blocks(deps, seen)
        seen[name] = body


def reference_sql(name: str) -> str:
    """The complete reference SQL of query ``name``."""
    uses, body = _parse((HERE / f"{name}.sql").read_text())
    blocks: dict[str, str] = {}
    _blocks(uses, blocks)
    if not blocks:
        return body
    prefix = ",\n".join(f"{n} AS (\n{b}\n)" for n, b in blocks.items())
    if body[:4].upper() == "WITH":
        return f"WITH {prefix},\n{body[4:].lstrip()}"
    return f"WITH {prefix}\n{body}"


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))
