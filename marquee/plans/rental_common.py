"""Shared views of the rental-store feeds.

* payments hold exact repeats: one row per ``payment_id`` is kept;
* rentals are a change feed: a rental's state is its row with the greatest ``last_update``;
* a payment reaches its film through rental -> copy (inventory) -> film; a rental's copy
  never changes between versions, so any version gives the link.

Each is a hash aggregate with map-side combining, so a renter or rental that holds a large
share of the rows is reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.relational import latest_per_key


def unique_payments(payments: DataFrame) -> DataFrame:
    """One row per payment id. Copies are whole-row repeats, so callers filter first and
    the filter reaches the Parquet scan."""
    return payments.dropDuplicates(["payment_id"])


def current_rentals(rentals: DataFrame) -> DataFrame:
    """Each rental's greatest-``last_update`` row; rows equal in rental_id and last_update
    are copies, so columns are picked one by one (a hash aggregate)."""
    return latest_per_key(rentals, ["rental_id"], ["last_update"], ties_are_copies=True)


def rental_copies(rentals: DataFrame, paid: DataFrame | None = None) -> DataFrame:
    """(rental_id, inventory_id), one row per rental; given payments, only for the rentals they pay.

    A report over one period then reduces the rentals feed to that period before it is deduplicated."""
    links = rentals.select("rental_id", "inventory_id")
    if paid is not None:
        links = links.join(paid.select("rental_id").distinct(), "rental_id", "left_semi")
    return links.dropDuplicates(["rental_id"])


def payment_copies(payments: DataFrame, rentals: DataFrame, inventory: DataFrame, all_time: bool = False) -> DataFrame:
    """Payments with the store and film of the copy rented; unknown links are left out.

    Payments of all time pay for nearly every rental, so with ``all_time`` rentals aren't reduced to them first."""
    inv = inventory.select("inventory_id", "film_id", "store_id")
    return (payments.where(F.col("rental_id").isNotNull())
            .join(rental_copies(rentals, None if all_time else payments), "rental_id")
            .join(inv, "inventory_id"))


def film_genres(films: DataFrame) -> DataFrame:
    """(film_id, category): one row per film and distinct genre."""
    return (films.select("film_id", F.explode(F.array_distinct("categories")).alias("category"))
            .where(F.col("category").isNotNull()))
