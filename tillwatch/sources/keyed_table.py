"""A keyed Parquet table whose lookups and upserts access only the affected buckets."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.sources import folders
from tillwatch.sources.literals import create_small_dataframe

# Session config for the bucket count of new tables. Defaults to one per shuffle partition.
BUCKETS_SETTING = "spark.tillwatch.tableBuckets"
_MIN_BUCKETS = 32

_METADATA_COLUMNS = ("_version", "_removed")


class _Manifest(NamedTuple):
    """Table metadata: bucket count, schema, and each bucket's data folders, oldest first."""

    buckets: int
    schema: dict
    folders: dict[str, list[str]]


class KeyedTable:
    """A versioned Parquet table with one row per key, hash-bucketed by the first key column.

    An upsert writes only the changed rows, to a new folder under ``path``. A bucket with more than
    ``compact_after`` deltas is compacted. The manifest, ``<version>.json``, lists the active
    folders and is committed last, so an interrupted upsert leaves the table unchanged. Data not
    referenced by the latest two manifests is never read again and may be expired. Concurrent
    writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: list[str], compact_after: int = 10
    ):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.compact_after = compact_after

    def exists(self, before: int | None = None) -> bool:
        """Return whether a committed version exists, only counting those below ``before`` if set."""
        return self._latest(before)[1] is not None

    def next_version(self) -> int:
        """Return the default version number for the next upsert."""
        return self._latest(None)[0] + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the last snapshot prior to version ``before``."""
        manifest = self._contents(before)
        return self._rows(manifest, manifest.folders).drop(*_METADATA_COLUMNS)

    def rows_with(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but return only rows whose first key appears in ``keys_df``.

        The scan is pruned to the matching buckets and to row groups within the key range. Null
        keys never match. ``keys_df`` is evaluated twice.
        """
        manifest = self._contents(before)
        key_name = self.keys[0]
        key = F.col(key_name).cast(
            StructType.fromJson(manifest.schema)[key_name].dataType
        )
        bucket = _bucket(key, manifest.buckets).cast("string")
        pruning_aggs = F.collect_set(bucket), F.min(key), F.max(key)
        buckets, min_key, max_key = (
            keys_df.filter(key.isNotNull()).agg(*pruning_aggs).first()
        )
        pruned = self._rows(manifest, buckets).filter(
            F.col(key_name).between(min_key, max_key)
        )
        return pruned.join(keys_df, key_name, "left_semi").select(
            pruned.drop(*_METADATA_COLUMNS).columns
        )

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``removed``. Keys must be unique across both.

        The first call creates the table. Callers that may retry, such as streams, should pass an
        explicit ``version`` so that a retry overwrites the earlier attempt.
        """
        latest_version, manifest = self._latest(version)
        version = latest_version + 1 if version is None else version
        rows = rows.withColumn("_removed", F.lit(False))
        if removed is not None:
            rows = rows.unionByName(removed.withColumn("_removed", F.lit(True)), True)
        rows = rows.withColumn("_version", F.lit(version).cast("long"))
        manifest = manifest or _Manifest(
            self._new_bucket_count(), rows.schema.jsonValue(), {}
        )

        name = f"{version:010d}"
        folders.write_text(self.spark, f"{self.path}/{name}.json", "")
        for bucket in self._write(rows, name, manifest.buckets):
            manifest.folders.setdefault(bucket, []).append(name)
        to_compact = [
            b
            for b, names in manifest.folders.items()
            if len(names) > self.compact_after + 1
        ]
        if to_compact:
            non_empty = self._write(
                self._rows(manifest, to_compact), f"{name}-compacted", manifest.buckets
            )
            for bucket in to_compact:
                manifest.folders[bucket] = (
                    [f"{name}-compacted"] if bucket in non_empty else []
                )
        folders.write_text(
            self.spark, f"{self.path}/{name}.json", json.dumps(manifest._asdict())
        )

    def _write(self, rows: DataFrame, name: str, num_buckets: int) -> set[str]:
        """Write a data folder, sorted by key within each file, and return the buckets written."""
        bucketed = rows.withColumn("_bucket", _bucket(F.col(self.keys[0]), num_buckets))
        sorted_df = bucketed.hint("rebalance", "_bucket").sortWithinPartitions(
            "_bucket", *self.keys
        )
        sorted_df.write.mode("overwrite").partitionBy("_bucket").parquet(
            f"{self.path}/{name}"
        )
        written = folders.list_matching_names(
            self.spark, f"{self.path}/{name}/_bucket=*"
        )
        return {folder.removeprefix("_bucket=") for folder in written}

    def _rows(self, manifest: _Manifest, buckets: Iterable[str]) -> DataFrame:
        """Merge each bucket's base folder with the latest delta per key, dropping tombstones."""
        bucket_folders = {
            bucket: manifest.folders.get(bucket, []) for bucket in buckets
        }
        rows = self._scan(
            manifest, {bucket: names[:1] for bucket, names in bucket_folders.items()}
        )
        if any(len(names) > 1 for names in bucket_folders.values()):
            deltas = self._scan(
                manifest,
                {bucket: names[1:] for bucket, names in bucket_folders.items()},
            )
            newest_first = Window.partitionBy(self.keys).orderBy(F.desc("_version"))
            deltas = deltas.withColumn("_age", F.row_number().over(newest_first))
            rows = upsert_rows(
                rows, deltas.filter(F.col("_age") == 1).drop("_age"), self.keys
            )
        return rows.filter(~F.col("_removed"))

    def _scan(
        self, manifest: _Manifest, bucket_folders: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        paths = [
            f"{self.path}/{name}/_bucket={b}"
            for b, names in bucket_folders.items()
            for name in names
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _contents(self, before: int | None) -> _Manifest:
        if (manifest := self._latest(before)[1]) is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return manifest

    def _latest(self, before: int | None) -> tuple[int, _Manifest | None]:
        """Return the latest committed version and its manifest, or ``(-1, None)`` if none exists."""
        for name in reversed(
            folders.list_matching_names(self.spark, f"{self.path}/[0-9]*.json")
        ):
            version = int(name.removesuffix(".json"))
            if before is None or version < before:
                if manifest_json := folders.read_json(
                    self.spark, f"{self.path}/{name}"
                ):
                    return version, _Manifest(**manifest_json)
        return -1, None

    def _new_bucket_count(self) -> int:
        partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return int(
            self.spark.conf.get(BUCKETS_SETTING, str(max(partitions, _MIN_BUCKETS)))
        )


def upsert_rows(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``target`` with ``rows`` upserted, matching on ``keys`` with null-safe equality."""
    update_keys = rows.select([F.col(key).alias(f"_new_{key}") for key in keys])
    join_condition = [F.col(key).eqNullSafe(F.col(f"_new_{key}")) for key in keys]
    return target.join(update_keys, join_condition, "left_anti").unionByName(
        rows, allowMissingColumns=True
    )


def _bucket(key: Column, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))
