"""DataFrame operators of the maintenance-history jobs.

Several operators have a reference statement in DuckDB SQL next to their
code (``<name>.sql``) that states the same result over the same tables; the
tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference statement ``<name>.sql`` kept beside the operators."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all reference statements."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
