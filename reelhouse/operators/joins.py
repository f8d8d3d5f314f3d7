"""Join patterns of the warehouse.

None of them forces an algorithm: dimension sides are small and get
broadcast by Spark's own size estimate (``autoBroadcastJoinThreshold``, and
AQE at run time from real sizes), while fact-sized sides stay sort-merge
joins whose skew AQE splits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def merge_facts(
    left: DataFrame, right: DataFrame, keys: Sequence[str], defaults: Mapping[str, object]
) -> DataFrame:
    """Full outer join of two summaries on ``keys`` with plain equality.

    Keys are merged; NULL keys never match, so NULL-keyed groups of each side
    stay separate rows.  Measures missing on one side get ``defaults``.
    """
    merged = left.join(right, list(keys), "full")
    return merged.fillna(dict(defaults))


def attach(base: DataFrame, other: DataFrame, key: str | Sequence[str], defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Left join onto a spine; gaps become ``defaults`` where given."""
    joined = base.join(other, key if isinstance(key, str) else list(key), "left")
    return joined.fillna(dict(defaults)) if defaults else joined


def bridge_join(df: DataFrame, bridge: DataFrame, key: str) -> DataFrame:
    """Many-to-many left join: a row counts in full towards each bridge row of
    its key; rows without a pair keep NULL bridge columns."""
    return df.join(bridge, key, "left")
