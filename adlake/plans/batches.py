"""What a table holds after a second, overlapping batch arrives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from adlake.operators.dedup import keep_greatest
from adlake.operators.merge import merge_upsert
from adlake.schemas import FACT_KEY, STAMP_COLUMN


def merge_two_batches(
    first: DataFrame,
    second: DataFrame,
    order: Sequence[Column],
    keys: Sequence[str] = FACT_KEY,
    preserve: Sequence[str] = (STAMP_COLUMN,),
    drop: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate each batch by key (greatest `order` wins, NULL keys grouped), then upsert the second into the first.

    `drop` names helper columns used only for ordering; they are removed after
    deduplication.
    """

    def one(df: DataFrame) -> DataFrame:
        return keep_greatest(df, keys, order).drop(*drop)

    return merge_upsert(one(first), one(second), keys, preserve)
