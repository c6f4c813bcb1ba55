"""Reference SQL for checking jobs against an independent engine.

Each ``<name>.sql`` file beside the code that computes ``name`` holds one
SELECT over the landed tables (registered as views under their own names) or
over other reference results. Its first line may declare what it builds on::

    -- uses: daily_panel, pooled_rows = bar_features(panel=daily_panel)

A plain name refers to ``<name>.sql``; ``alias = file(key=value)`` includes
``file.sql`` under the view name ``alias``, replacing ``{key}`` in its text.
``compose(name)`` returns one self-contained statement: the dependencies as a
WITH chain followed by the result.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_USES = re.compile(r"^--\s*uses:\s*(.*)$")
_ITEM = re.compile(r"^\s*(?:(\w+)\s*=\s*)?(\w+)\s*(?:\(([^)]*)\))?\s*$")


@lru_cache(maxsize=None)
def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def available() -> list[str]:
    """Names of all reference statements."""
    return sorted(_files())


def _split_items(text: str) -> list[str]:
    items, depth, cur = [], 0, ""
    for ch in text:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            items.append(cur)
            cur = ""
        else:
            cur += ch
    if cur.strip():
        items.append(cur)
    return items


def _load(name: str, params: tuple[tuple[str, str], ...] = ()) -> tuple[list[tuple[str, str, tuple]], str]:
    text = _files()[name].read_text()
    lines = text.splitlines()
    deps: list[tuple[str, str, tuple]] = []
    body_start = 0
    for i, line in enumerate(lines):
        m = _USES.match(line)
        if m:
            for item in _split_items(m.group(1)):
                im = _ITEM.match(item)
                if not im:
                    raise ValueError(f"bad dependency {item!r} in {name}.sql")
                alias, src, args = im.group(1), im.group(2), im.group(3)
                kv = tuple(
                    tuple(s.strip() for s in a.split("=", 1)) for a in (args or "").split(",") if a.strip()
                )
                deps.append((alias or src, src, kv))
            body_start = i + 1
        elif line.strip() and not line.startswith("--"):
            break
    body = "\n".join(lines[body_start:]).strip().rstrip(";")
    for key, value in params:
        body = body.replace("{" + key + "}", value)
    return deps, body


def compose(name: str) -> str:
    """The statement for ``name`` with every dependency inlined as a CTE."""
    ordered: list[tuple[str, str]] = []
    seen: set[str] = set()

    def visit(alias: str, src: str, params: tuple) -> None:
        if alias in seen:
            return
        deps, body = _load(src, params)
        for d_alias, d_src, d_params in deps:
            for _, value in d_params:
                if value in _files():
                    visit(value, value, ())
            visit(d_alias, d_src, d_params)
        seen.add(alias)
        ordered.append((alias, body))

    visit(name, name, ())
    ctes = ",\n".join(f"{alias} AS (\n{body}\n)" for alias, body in ordered)
    return f"WITH {ctes}\nSELECT * FROM {name}"
