"""End-to-end jobs. Each public job takes (spark, folder) and returns a DataFrame.

Some jobs have an independent statement of their result in DuckDB SQL, kept as ``<job>.sql`` beside
this package's modules; :func:`reference_sql` loads them by job name.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL over views named after the tables."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
