"""As-of (point-in-time) joins: look up the latest record for a key as of a given day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.operators.ordered import BLOCK_COLUMN, BlockedWindow, running_max
from lastro.operators.relational import union_all


def join_as_of(
    events: DataFrame,
    histories: Mapping[str, DataFrame],
    key_col: str,
    date_col: str,
    event_id_col: str,
) -> DataFrame:
    """Join each event to its key's latest entry in each history, on or before the event date.

    Each history has the columns ``key_col``, ``date_col`` and a struct named after the history,
    whose leading fields order its entries chronologically. The result includes that struct, or null
    if there is no match. Null keys and null dates never match.

    Events and history entries are unioned into one timeline per key, and the latest entry is
    forward-filled. This takes one shuffle and never matches an event to multiple entries.
    """
    entries = (
        history.filter(F.isnotnull(key_col) & F.isnotnull(date_col)).withColumn(
            "_tie", F.xxhash64(name)
        )
        for name, history in histories.items()
    )
    # History entries have a null event id, so they sort before events on the same date.
    timeline = BlockedWindow.by(
        union_all([events, *entries]), [key_col], [date_col, event_id_col, "_tie"]
    )
    filled = timeline.with_running(
        **{name: running_max(name) for name in histories}
    ).rows
    return filled.filter(F.isnotnull(event_id_col)).drop("_tie", BLOCK_COLUMN)
