"""Reference SQL (DuckDB dialect) stating what several jobs return, over the input
tables registered as views under their own names.  Tests compare the jobs with it.

A file may include another as a subquery with `{{ name }}`; `load` expands the
inclusions, so composite queries are written from the same parts that are checked
on their own.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{\s*([a-z0-9_]+)\s*\}\}")


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def load(name: str, _seen: tuple[str, ...] = ()) -> str:
    """The text of `<name>.sql` in this folder with its inclusions expanded."""
    if name in _seen:
        raise ValueError(f"SQL inclusion cycle: {' -> '.join(_seen + (name,))}")
    return _INCLUDE.sub(lambda m: load(m.group(1), _seen + (name,)), _text(name))


def names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
