"""Change data capture (CDC) operators for the customer table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscore.operators.ordering import latest_per_key

# These columns determine the latest update, regardless of arrival order or duplicate delivery.
CHANGE_ORDER = ("changed_at", "update_id")


def is_delete() -> Column:
    """Return a predicate matching deletes; all other updates are full-record upserts."""
    return F.col("change_kind") == "delete"


def filter_upserts(updates: DataFrame) -> DataFrame:
    """Return the upserts without deduplicating them."""
    return updates.filter(~is_delete())


def apply_changes(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a change feed into the customer table. The operation is idempotent.

    The feed is deduplicated by customer before the join, so a customer with many updates causes no
    skew, and only IDs are needed to drop the superseded records.
    """
    unchanged = customers.join(
        updates.select("customer_id").distinct(), "customer_id", "anti"
    )
    latest_updates = latest_per_key(updates, ["customer_id"], CHANGE_ORDER)
    return unchanged.unionByName(
        filter_upserts(latest_updates).select(*customers.columns)
    )


def get_high_water_marks(*feeds: DataFrame) -> DataFrame:
    """Return each customer's latest ``CHANGE_ORDER`` across feeds and any prior high-water marks.

    Deleted customers also keep a high-water mark so that a stale upsert cannot reinsert them.
    """
    projected = [feed.select("customer_id", *CHANGE_ORDER) for feed in feeds]
    return latest_per_key(
        reduce(DataFrame.union, projected), ["customer_id"], CHANGE_ORDER
    )


def get_latest_unapplied_updates(
    updates: DataFrame, high_water_marks: DataFrame
) -> DataFrame:
    """Return each customer's latest update if newer than its :func:`get_high_water_marks` entry.

    Customers without a high-water mark are always included.
    """
    applied = high_water_marks.select(
        "customer_id", F.struct(*CHANGE_ORDER).alias("_applied")
    )
    return (
        latest_per_key(updates, ["customer_id"], CHANGE_ORDER)
        .join(applied, "customer_id", "left")
        .filter(
            F.col("_applied").isNull() | (F.struct(*CHANGE_ORDER) > F.col("_applied"))
        )
        .drop("_applied")
    )
