"""Relational operators reused across the warehouse tables."""

from reelhouse.operators import aggregates, joins, windows

__all__ = ["aggregates", "joins", "windows"]
