"""DuckDB statements that state what several jobs compute, used to test them.

Each ``NAME.sql`` is one query over views named like the raw tables. A file may
start with ``-- uses: a, b`` to build on shared definitions (``_a.sql``), which
are prepended as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _deps(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [d.strip() for d in first[len("-- uses:"):].split(",") if d.strip()]
    return []


def statement(name: str) -> str:
    """The full statement for ``name``, with its shared definitions inlined."""
    body = _read(name)
    order: list[str] = []

    def visit(dep: str) -> None:
        if dep in order:
            return
        for d in _deps(_read(f"_{dep}")):
            visit(d)
        order.append(dep)

    for d in _deps(body):
        visit(d)
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_strip(_read('_' + d))}\n)" for d in order)
    body = _strip(body)
    if body.lstrip().upper().startswith("WITH "):
        return f"WITH {ctes},\n{body.lstrip()[5:]}"
    return f"WITH {ctes}\n{body}"


def _strip(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.startswith("-- uses:")]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
