"""Plain SQL statements of what some jobs compute, as an executable specification.

Each ``<job>.sql`` states the job's result over the input tables registered
as views under their table names. They document the semantics in a second,
independent form and are used to test the Spark plans.
"""

from __future__ import annotations

import re
from importlib import resources


def statement(name: str) -> str:
    """The SQL of job ``name``.

    A statement may use another job's result as a subquery by writing that
    job's name in double braces, as in ``FROM {{order_line_facts}} AS lines``.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for other in re.findall(r"\{\{(\w+)\}\}", text):
        text = text.replace("{{" + other + "}}", "(\n" + statement(other) + "\n)")
    return text


def available() -> list[str]:
    """Jobs that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
