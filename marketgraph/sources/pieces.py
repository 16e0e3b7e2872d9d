"""Track which history rows have been ingested, so that each is loaded exactly once."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAPH_COLUMNS = ("user_id", "product_id", "seller_id", "action_type")


def checksum(*columns: str, times: Column | None = None) -> Column:
    """Build a checksum aggregate that is additive across partitions and 0 only for empty input.

    Each row is weighted by ``times``, which defaults to 1.
    """
    hash_inputs = (expr for name in columns for expr in (F.col(name), F.isnull(name)))
    row_hash = (F.shiftrightunsigned(F.xxhash64(*hash_inputs), 8) + 1).cast(
        "decimal(28, 0)"
    )
    return F.zeroifnull(F.sum(row_hash if times is None else row_hash * times))


class Intake(NamedTuple):
    """Ingestion state for one source: last batch id, cumulative checksum and per-load checksums."""

    last_batch: int | None = None
    total: int = 0
    deliveries: tuple[int, ...] = ()

    def take(
        self, history: DataFrame, source: str
    ) -> tuple[DataFrame, "Intake"] | None:
        """Return the new rows and the updated ingestion state, or None if there are no new rows.

        The history may repeat an earlier load, extend it with later batches, or contain only later
        batches. Any other rows at or below the last batch id raise ``ValueError``, because new
        rows cannot then be distinguished from those already ingested.
        """
        columns = (*GRAPH_COLUMNS, "batch_id")
        batch_id = F.col("batch_id")
        is_new = F.lit(True) if self.last_batch is None else batch_id > self.last_batch
        max_batch_id, full_checksum, new_checksum = history.agg(
            F.max(batch_id),
            checksum(*columns),
            checksum(*columns, times=is_new.cast("int")),
        ).first()
        known_checksums = {0, self.total, *self.deliveries}
        full_checksum = int(full_checksum)
        new_checksum = int(new_checksum)
        if full_checksum - new_checksum not in known_checksums:
            raise ValueError(
                f"{source} has other rows up to batch {self.last_batch} than it had before; "
                "if all of its rows are new, give this piece a name of its own"
            )
        new_state = Intake(
            max_batch_id, self.total + new_checksum, (*self.deliveries, full_checksum)
        )
        return (history.filter(is_new), new_state) if new_checksum else None
