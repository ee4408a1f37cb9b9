"""Plain-SQL statements of what some queries return, kept beside the operators as their own
check. Each file is named for the result it computes and reads the tables under their names."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
