"""Upserts into plain Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, xxhash64

from starlex.operators.rows import get_latest_per_key
from starlex.runtime import BROADCAST_BYTES
from starlex.sources import files
from starlex.sources.tables import require_columns

# Compact changes into a new snapshot once they reach this fraction of the snapshot size, or this many batches.
_COMPACTION_RATIO_THRESHOLD = 0.5
_COMPACTION_BATCH_THRESHOLD = 200
_BROADCAST_BYTES_PER_KEY = 64


class KeyedTable:
    """A merge-on-read table with one row per key: of all merged rows, the greatest by the ``order_by`` columns.

    This makes merges idempotent and independent of arrival order. A merge writes only a batch of changes next to the
    snapshot, and compaction runs once enough changes accumulate, so cost scales with the changes rather than the
    table. Incomplete directories are ignored, so an interrupted merge leaves the table unchanged.

    Only one writer at a time is supported. Directories older than the latest snapshot version are no longer read, and
    their cleanup is left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order_by: Sequence[str],
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = keys
        self._order = order_by
        self._written: int | None = None

    def exists(self) -> bool:
        """Return whether the table has a complete snapshot."""
        return self._newest() is not None

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        version = self._newest()
        if version is None:
            return files.create_small_dataframe(self._spark, [], self._schema)
        snapshot_df = self._read(self._snapshot(version))
        batch_paths = [
            f"{self._changes(version)}/batch={batch_id}"
            for batch_id in range(self._complete_batches(version))
        ]
        if not batch_paths:
            return snapshot_df
        changes_df = self._read(*batch_paths)
        if (
            changes_df.count()
            > BROADCAST_BYTES.of(self._spark) // _BROADCAST_BYTES_PER_KEY
        ):
            return get_latest_per_key(
                snapshot_df.union(changes_df), self._keys, self._order
            )
        # Broadcast the hashes of the changed keys so that only snapshot rows that may have changed are shuffled.
        hashed_df = snapshot_df.withColumn("_hash", xxhash64(*self._keys))
        changed_hashes_df = broadcast(
            changes_df.select(xxhash64(*self._keys).alias("_hash"))
        )
        unchanged_df, matched_df = (
            hashed_df.join(changed_hashes_df, "_hash", how).drop("_hash")
            for how in ("left_anti", "left_semi")
        )
        return unchanged_df.union(
            get_latest_per_key(matched_df.union(changes_df), self._keys, self._order)
        )

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert ``changes_df``, which must have at most one row per key and is evaluated only once."""
        version = self._newest()
        if version is None:
            self.overwrite(changes_df)
            return
        batch_id = self._complete_batches(version)
        files.replace(
            require_columns(changes_df, self._schema),
            f"{self._changes(version)}/batch={batch_id}",
        )
        changes_bytes = files.get_size_bytes(self._spark, self._changes(version))
        snapshot_bytes = files.get_size_bytes(self._spark, self._snapshot(version))
        if (
            changes_bytes >= _COMPACTION_RATIO_THRESHOLD * snapshot_bytes
            or batch_id + 1 >= _COMPACTION_BATCH_THRESHOLD
        ):
            self.overwrite(self.read())

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table contents with a new snapshot of ``df``, which must have one row per key."""
        latest_version = self._newest()
        version = 0 if latest_version is None else latest_version + 1
        files.replace(require_columns(df, self._schema), self._snapshot(version))
        self._written = version

    def _newest(self) -> int | None:
        # Reuse the last written version if still current, so a long-running writer avoids listing all old directories.
        if self._written is not None and not files.is_write_complete(
            self._spark, self._snapshot(self._written + 1)
        ):
            return self._written
        return files.get_latest_complete_partition(self._spark, self._path, "snapshot")

    def _snapshot(self, version: int) -> str:
        return f"{self._path}/snapshot={version}"

    def _changes(self, version: int) -> str:
        return f"{self._path}/changes={version}"

    def _complete_batches(self, version: int) -> int:
        last_batch_id = files.get_latest_complete_partition(
            self._spark, self._changes(version), "batch"
        )
        return 0 if last_batch_id is None else last_batch_id + 1

    def _read(self, *paths: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)
