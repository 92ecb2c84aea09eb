"""Column names that no column of a table has."""

from __future__ import annotations

from collections.abc import Iterable


def unused(columns: Iterable[str], name: str) -> str:
    """``name`` behind the longest of ``columns``, so that it is none of them in any case of letters."""
    return max([*columns, ""], key=len) + name
