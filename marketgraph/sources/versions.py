"""File-based tables with atomic commits, so readers never see a partial update.

Data is written to a new directory under ``parts/`` and becomes visible once a small manifest under
``versions/`` references it. A writer that fails before then leaves an orphaned directory that is
never read. Each root supports a single writer and any number of readers.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from marketgraph.functions.times import HOUR
from marketgraph.sources.empty import create_empty_df
from marketgraph.sources.folders import Location

# Number of parts at one level that are compacted into a single part at the next. This keeps the
# part count and write amplification logarithmic in the number of batches.
PARTS_PER_FOLD = 8
# In a sorted table, a lookup reads one page of this many rows per key and file.
_ROWS_PER_PAGE = 2048
# For full history or graph writes, where better compression justifies the slower codec.
DENSE_FILES = {"spark.sql.parquet.compression.codec": "zstd"}

# Parts created by this process and not yet deleted. Their names are unique across stores.
_created_by_this_process: set[str] = set()


@dataclass(frozen=True)
class Table:
    """A stored table's schema and the rule for merging rows with the same key across parts.

    ``combine`` must give the same result whether it runs once or again on its own partial results.
    ``stored_names`` maps column names to their names on disk. Parquet files are sorted by
    ``order``, so filters on those columns can skip most pages.
    """

    name: str
    schema: str
    combine: Callable[[DataFrame], DataFrame] = lambda df: df
    stored_names: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    order: tuple[str, ...] = ()


@dataclass(frozen=True)
class Version:
    """A published version. ``parts`` maps directory names, oldest first, to compaction levels.

    Part names are prefixed with their file format, so writers may change the format at any time.
    """

    number: int
    batch_id: int | None
    parts: dict[str, int]
    published_at: float
    notes: dict

    def includes(self, batch_id: int) -> bool:
        """Return whether this version already includes the given streaming batch."""
        return self.batch_id is not None and self.batch_id >= batch_id


class VersionedTables:
    """Tables under one root that are published together atomically.

    A version either overwrites the data or appends a part, so a small batch needs only a small
    write regardless of table size. A superseded version stays readable for at least ``grace``
    seconds. Its files are then deleted if they were written by this instance or, with ``clean_up``,
    by any instance in this process. Files from other processes are only listed, by
    :meth:`reclaimable`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *tables: Table,
        file_format: str = "parquet",
        grace: float = HOUR,
        clean_up: bool = False,
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self._tables = tables
        self._file_format = file_format
        self._grace = grace
        self._clean_up = clean_up
        self._own_versions: list[Version] = []
        self._own_parts: dict[str, Location] = {}

    def latest(self) -> Version | None:
        """Return the latest version, or None if nothing has been published."""
        # Use the cached version to avoid a directory listing, unless another writer has taken over.
        if (
            self._own_versions
            and not self._manifest(self._own_versions[-1].number + 1).exists()
        ):
            return self._own_versions[-1]
        manifest_names = (self.root / "versions").names()
        return self._version(manifest_names[-1]) if manifest_names else None

    def read(self, table: Table, version: Version | None = None) -> DataFrame:
        """Read a table as of a version (default: latest). The result is empty if none exists."""
        version = version or self.latest()
        df = self.scan(table, version)
        return table.combine(df) if version and len(version.parts) > 1 else df

    def scan(self, table: Table, version: Version | None) -> DataFrame:
        """Read all parts without merging their rows, which allows key lookups without a shuffle."""
        return self._load(table, list(version.parts) if version else [])

    def next_number(self) -> int:
        """Return the next version number."""
        version = self.latest()
        return version.number + 1 if version else 0

    def new_part(self) -> str:
        """Allocate a unique part name. The part is invisible to readers until published."""
        part_path = (self.root / "parts").fresh(self._file_format)
        self._own_parts[part_path.name] = part_path
        _created_by_this_process.add(part_path.name)
        return part_path.name

    def write(self, part: str, table: Table, df: DataFrame) -> DataFrame:
        """Write a table with one row per key to a part, and return a DataFrame over those files."""
        columns = StructType.fromDDL(table.schema).names
        options = {"ignoreNullFields": False}
        if table.order and self._file_format == "parquet":
            df = df.sortWithinPartitions(*table.order)
            options["parquet.page.row.count.limit"] = _ROWS_PER_PAGE
            # Disable dictionary encoding for keys: reading any page would load the full dictionary.
            for name in table.order:
                options[
                    f"parquet.enable.dictionary#{table.stored_names.get(name, name)}"
                ] = False
        output_df = df.select(*columns).withColumnsRenamed(dict(table.stored_names))
        writer = output_df.write.format(self._file_format).partitionBy(
            *table.partition_by
        )
        writer.save((self._own_parts[part] / table.name).path, **options)
        return self._load(table, [part])

    def abandon(self, part: str) -> None:
        """Delete a part created by this writer that will not be published."""
        self._own_parts.pop(part).remove()
        _created_by_this_process.discard(part)

    def publish(
        self,
        part: str,
        batch_id: int | None,
        *,
        replace: bool = False,
        notes: dict | None = None,
    ) -> Version:
        """Commit a written part as a new version, appending to or overwriting the current data."""
        previous = self.latest()
        existing_parts = {} if replace or previous is None else previous.parts
        version = Version(
            number=previous.number + 1 if previous else 0,
            batch_id=batch_id,
            parts=self._folded({**existing_parts, part: 0}),
            published_at=time.time(),
            notes=notes or {},
        )
        temp_manifest = (self.root / "versions").fresh("_draft")
        temp_manifest.write_text(json.dumps(asdict(version)))
        temp_manifest.move_to(self._manifest(version.number))
        self._own_versions.append(version)
        self._expire()
        return version

    def states_in_use(self) -> list[Version | None]:
        """List the versions visible within the grace period, newest first. None means no data."""
        cutoff, versions = time.time() - self._grace, []
        for name in reversed((self.root / "versions").names()):
            versions.append(self._version(name))
            if versions[-1].published_at <= cutoff:
                return versions
        return [*versions, None]

    def reclaimable(self) -> list[Location]:
        """List the parts unreferenced within the grace period, such as those left by earlier runs.

        The directory's owner can safely delete them while no writer is running.
        """
        in_use = {
            name
            for version in self.states_in_use()
            if version
            for name in version.parts
        }
        unused = set((self.root / "parts").names()) - in_use
        part_names = (
            name
            for name in sorted(unused)
            if re.fullmatch(r"[a-z]+-[0-9a-f]{32}", name)
        )
        return [self.root / "parts" / name for name in part_names]

    def _version(self, name: str) -> Version:
        return Version(**json.loads((self.root / "versions" / name).read_text()))

    def _manifest(self, number: int) -> Location:
        return self.root / "versions" / f"{number:012d}.json"

    def _load(self, table: Table, parts: list[str]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, table.schema)
        schema = StructType.fromDDL(table.schema)
        stored_fields = [
            StructField(
                table.stored_names.get(column.name, column.name), column.dataType
            )
            for column in schema
        ]
        # Use one scan per file format, or one per part if the table is partitioned.
        scan_paths: dict[tuple, list[str]] = {}
        for part in parts:
            key = part.partition("-")[0], part if table.partition_by else None
            scan_paths.setdefault(key, []).append(
                (self.root / "parts" / part / table.name).path
            )
        dfs = (
            self.spark.read.load(paths, key[0], StructType(stored_fields))
            for key, paths in scan_paths.items()
        )
        df = reduce(DataFrame.unionByName, dfs)
        return df.select(*(column.name for column in stored_fields)).toDF(*schema.names)

    def _folded(self, parts: dict[str, int]) -> dict[str, int]:
        min_level = min(parts.values())
        parts_to_compact = [name for name, level in parts.items() if level == min_level]
        if len(parts_to_compact) < PARTS_PER_FOLD:
            return parts
        compacted_part = self.new_part()
        for table in self._tables:
            df = table.combine(self._load(table, parts_to_compact))
            clustered_df = df.repartitionByRange(*table.order) if table.order else df
            self.write(compacted_part, table, clustered_df)
        remaining_parts = {
            name: level for name, level in parts.items() if level > min_level
        }
        return self._folded({**remaining_parts, compacted_part: min_level + 1})

    def _expire(self) -> None:
        versions = self._own_versions
        cutoff = versions[-1].published_at - self._grace
        while len(versions) > 1 and versions[1].published_at <= cutoff:
            self._manifest(versions.pop(0).number).remove()
        in_use = {name for version in versions for name in version.parts}
        for name in self._own_parts.keys() - in_use:
            self.abandon(name)
        stored_parts = (self.root / "parts").names() if self._clean_up else ()
        cleanup_candidates = (
            _created_by_this_process.intersection(stored_parts) - in_use
        )
        for part_path in self.reclaimable() if cleanup_candidates else ():
            if part_path.name in cleanup_candidates:
                part_path.remove()
                _created_by_this_process.remove(part_path.name)


def publish_table(df: DataFrame, root: str, table: Table, **options) -> DataFrame:
    """Overwrite a single table with ``df`` as a new version, and return the stored rows."""
    store = VersionedTables(df.sparkSession, root, table, **options)
    part = store.new_part()
    stored_df = store.write(part, table, df)
    store.publish(part, batch_id=None, replace=True)
    return stored_df
