"""Picking documents by a list of ids without shuffling their texts where the list is short."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtrace.session import materialize

BROADCAST_KEYS = 2_000_000  # numbers; beyond, both sides are shuffled


def pick(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """``rows`` that ``keys`` names (``how`` is ``left_semi``) or doesn't name (``left_anti``).

    ``keys`` has one or two columns of whole numbers, which ``rows`` has too. They are written and
    counted first, as Spark can't tell their number from the plan. A null names nothing.
    """
    keys = materialize(keys.distinct(), "picked-keys")
    return rows.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys,
                     keys.columns, how)
