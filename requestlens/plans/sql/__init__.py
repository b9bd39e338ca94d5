"""DuckDB reference SQL for the jobs, used to test them.

Batch plans keep their SQL here; stream jobs keep theirs in
`requestlens/streaming/sql/`.

A file that starts with `-- with: model_views` continues the common table
expressions of `model_views.sql` (the star schema), so it may open with
`, name AS (...)` before its final SELECT.
"""

from __future__ import annotations

from importlib import resources

_PRELUDE_MARK = "-- with: model_views"


# Folders holding query SQL: the batch plans' and the stream jobs'.
_PACKAGES = (__name__, "requestlens.streaming.sql")


def _files():
    for package in _PACKAGES:
        for p in resources.files(package).iterdir():
            if p.name.endswith(".sql"):
                yield p


def _read(name: str) -> str:
    for p in _files():
        if p.name == f"{name}.sql":
            return p.read_text(encoding="utf-8")
    raise KeyError(name)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in _files() if p.name != "model_views.sql")


def reference_sql(name: str) -> str:
    """The complete DuckDB query for job `name`."""
    text = _read(name)
    if text.startswith(_PRELUDE_MARK):
        return _read("model_views") + "\n" + text[len(_PRELUDE_MARK):].lstrip("\n")
    return text
