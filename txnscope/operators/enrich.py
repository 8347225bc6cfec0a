"""Attach customer attributes to transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.functions import fill_unknown_name, fill_unknown_region
from txnscope.operators.joins import (
    DEFAULT_BROADCAST_MAX_ROWS,
    DEFAULT_HOT_KEY_SHARE,
    DEFAULT_ROWS_PER_TASK,
    DEFAULT_SALT_BUCKETS,
    left_join_dimension,
)


def enrich_transactions(
    tx_clean: DataFrame,
    customers: DataFrame,
    key: str = "CustomerID",
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    hot_key_share: float = DEFAULT_HOT_KEY_SHARE,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    keys_to_salt: list | None = None,
    key_source: DataFrame | None = None,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Append Name, Region and SignupDate of each transaction's customer.

    Every transaction is kept.  A customer key stored k times gives k rows; an
    unmatched or null key gives one row with no customer.  A null Name becomes
    'Unknown_<CustomerID>' (null when the key is null) and a null Region
    becomes 'Unknown', whether or not the customer matched.  Values are not
    trimmed or case-folded.  ``keys_to_salt`` names hot customer keys for
    the shuffle join instead of counting them; ``key_source`` holds stored rows to
    count them in when ``tx_clean`` is a stream or costly to compute.  ``rows_per_task``
    bounds what one task of the shuffle join sorts.
    """
    dim = customers.select(key, "Name", "Region", "SignupDate")
    joined = left_join_dimension(
        tx_clean, dim, key,
        broadcast_max_rows=broadcast_max_rows,
        hot_key_share=hot_key_share,
        salt_buckets=salt_buckets,
        keys_to_salt=keys_to_salt,
        key_source=key_source,
        rows_per_task=rows_per_task,
    )
    return joined.select(
        *[F.col(c) for c in tx_clean.columns],
        fill_unknown_name("Name", key).alias("Name"),
        fill_unknown_region("Region").alias("Region"),
        F.col("SignupDate"),
    )
