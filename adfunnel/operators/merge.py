"""Deduplication (first write wins) and upsert (last write wins) helpers for keyed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, min_by, struct, xxhash64

# As 64-bit hashes, this many keys make a broadcast table of about 200 MB.
MAX_BROADCAST_KEYS = 4_000_000


def get_first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order``, plus any ``extra_aggs`` computed over the key's rows.

    Uses an aggregate rather than a window, so each task deduplicates its rows before the shuffle.
    Also supports streaming DataFrames.
    """
    value_columns = [name for name in rows.columns if name not in key]
    first_row = min_by(struct(*value_columns), struct(*order)).alias("_first")
    return (
        rows.groupBy(*key)
        .agg(first_row, *extra_aggs)
        .select("*", "_first.*")
        .drop("_first")
    )


def prefilter_by_keys(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a superset of the stored rows whose key is in ``incoming``. Triggers a count of ``incoming``.

    An incoming batch is usually much smaller than the stored table. Its key hashes are then broadcast,
    so the table is scanned without a shuffle and only the matches reach the caller's exact join. For a
    larger batch, ``stored`` is returned unfiltered and the caller falls back to a shuffle join.
    """
    if incoming.count() > MAX_BROADCAST_KEYS:
        return stored
    key_hash = xxhash64(*key)
    incoming_hashes = broadcast(incoming.select(key_hash.alias("_wanted")))
    return stored.join(incoming_hashes, key_hash == col("_wanted"), "left_semi")


def filter_new_rows(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``stored``."""
    return incoming.join(stored.select(*key), list(key), "left_anti")


def exclude_replaced_rows(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored rows that an upsert of ``incoming`` would not replace."""
    return stored.join(incoming.select(*key), list(key), "left_anti")


def upsert_rows(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all incoming rows plus the stored rows that they do not replace."""
    return incoming.unionByName(exclude_replaced_rows(stored, incoming, key))
