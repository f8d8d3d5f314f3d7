"""Column-level helpers: exact rounding, epoch-time labels and text forms."""

from reelhouse.functions import rounding, text, times

__all__ = ["rounding", "text", "times"]
