"""Predicates and metrics on event columns. Events are stored without validation."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketgraph.schemas import (
    ACTIONS,
    ID_COLUMNS,
    ID_PREFIXES,
    INTENT,
    LIKE,
    PURCHASE,
    ROLES,
)


def is_action(*actions: str) -> Column:
    """Return true where ``action_type`` exactly matches one of ``actions``."""
    return F.col("action_type").isin(*actions)


def finite_price() -> Column:
    """Return the price, with NaN and infinity set to null so they cannot corrupt aggregates."""
    return F.when(F.abs("price") < float("inf"), F.col("price"))


def has_valid_price() -> Column:
    """Return true where the price is finite and positive, and false otherwise."""
    price = F.col("price")
    return price.isNotNull() & (price > 0) & (price < float("inf"))


def revenue() -> Column:
    """Return the price for purchases with a finite price, and null otherwise."""
    return F.when(is_action(PURCHASE), finite_price())


def has_unknown_action() -> Column:
    """Return true where the action is null or is not a like, intent or purchase."""
    return ~F.coalesce(is_action(*ACTIONS), F.lit(False))


def has_missing_id() -> Column:
    """Return true where the user, seller or product ID is null or empty."""
    return reduce(
        or_, (F.coalesce(name, F.lit("")) == "" for name in ID_COLUMNS.values())
    )


def has_invalid_id_prefix() -> Column:
    """Return true where any ID does not start with the expected prefix for its role."""
    return reduce(
        or_, (~F.col(ID_COLUMNS[role]).startswith(ID_PREFIXES[role]) for role in ROLES)
    )


def action_counts() -> list[Column]:
    """Return aggregate expressions for ``nb_likes``, ``nb_intents`` and ``nb_purchases``."""
    return [
        F.count_if(is_action(LIKE)).alias("nb_likes"),
        F.count_if(is_action(INTENT)).alias("nb_intents"),
        F.count_if(is_action(PURCHASE)).alias("nb_purchases"),
    ]
