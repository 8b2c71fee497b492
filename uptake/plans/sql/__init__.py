"""Reference SQL (DuckDB dialect) stating what each job returns.

Statements of streaming jobs live beside them in ``uptake.streaming``. Tests
run these statements over the same Parquet tables, registered as views
under their table names, and compare the results with the Spark jobs. Each
``<job>.sql`` starts with ``WITH`` and may use the shared relations defined in
``common.sql`` (legs, cohort, feature activity, daily counts, anchors);
:func:`statement` splices them in.
"""

from __future__ import annotations

from importlib import resources


# Packages whose folders hold reference statements, besides this one.
_OTHER_HOMES = ("uptake.streaming",)


def _text(name: str) -> str:
    here = resources.files(__package__).joinpath(name)
    if here.is_file():
        return here.read_text()
    for pkg in _OTHER_HOMES:
        there = resources.files(pkg).joinpath(name)
        if there.is_file():
            return there.read_text()
    raise FileNotFoundError(name)


def names() -> list[str]:
    """Jobs that have a reference statement."""
    found = set()
    for pkg in (__package__,) + _OTHER_HOMES:
        found.update(p.name[:-4] for p in resources.files(pkg).iterdir() if p.name.endswith(".sql") and p.name != "common.sql")
    return sorted(found)


def statement(name: str) -> str:
    """The complete DuckDB statement for job `name`."""
    body = _text(f"{name}.sql").strip()
    if not body.upper().startswith("WITH") or body.upper().startswith("WITH RECURSIVE"):
        return body
    common = _text("common.sql").strip().rstrip(",")
    return "WITH " + common + ",\n" + body[4:].lstrip()
