"""Match intents to subsequent purchases within a time window, regardless of arrival order."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketgraph.functions.times import HOUR
from marketgraph.operators.journeys import (
    USER_PRODUCT_KEYS,
    match_intents_to_purchases,
    filter_valid_actions,
)
from marketgraph.schemas import INTENT, PURCHASE
from marketgraph.session import limit_partition_size
from marketgraph.sources.versions import Table, VersionedTables
from marketgraph.streaming.repeats import (
    limit_lookup_partition_size,
    define_hourly_table,
    read_batch_hours,
    deduplicate_against_stored,
    with_hour,
)
from marketgraph.streaming.sinks import TRIGGER_IMMEDIATE, Trigger, feed

_JOIN_KEY_SCHEMA = "user_id string, product_id string"
_ACTIONS = define_hourly_table(
    "actions", f"{_JOIN_KEY_SCHEMA}, action_type string, event_time timestamp"
)
_MATCHES = Table(
    "matches",
    f"{_JOIN_KEY_SCHEMA}, intent_time timestamp, purchase_time timestamp, delay_seconds bigint",
)


class Conversions:
    """Joins each distinct intent to every distinct purchase at most ``within`` seconds after it.

    Intents and purchases are stored alongside the matches. A stream-stream join would have to keep
    them all in state indefinitely or drop late events.
    """

    def __init__(
        self, spark: SparkSession, root: str, within: int = HOUR, **options
    ) -> None:
        self._store = VersionedTables(spark, root, _ACTIONS, _MATCHES, **options)
        self._within = within

    def follow(
        self, events: DataFrame, trigger: Trigger = TRIGGER_IMMEDIATE
    ) -> StreamingQuery:
        """Start or resume the streaming query on ``events``."""
        actions = filter_valid_actions(events, INTENT, PURCHASE)
        projected_actions = actions.select(
            *USER_PRODUCT_KEYS, "action_type", "event_time"
        )
        with limit_partition_size(events.sparkSession):
            return feed(
                self._store, with_hour(projected_actions), self._add_batch, trigger
            )

    def read(self) -> DataFrame:
        """Return all matches published so far."""
        return self._store.read(_MATCHES)

    def _add_batch(self, actions: DataFrame, batch_id: int) -> None:
        store = self._store
        previous = self._store.latest()
        if (previous and previous.includes(batch_id)) or actions.isEmpty():
            return
        stored_df = read_batch_hours(
            store, _ACTIONS, actions, margin=math.ceil(self._within / HOUR)
        )
        part = store.new_part()
        with limit_lookup_partition_size(actions, stored_df):
            new_df = store.write(
                part, _ACTIONS, deduplicate_against_stored(actions, stored_df)
            )
        new_intent_matches = match_intents_to_purchases(
            new_df, stored_df.union(new_df), self._within
        )
        stored_intent_matches = match_intents_to_purchases(
            stored_df, new_df, self._within
        )
        store.write(part, _MATCHES, new_intent_matches.union(stored_intent_matches))
        store.publish(part, batch_id)
