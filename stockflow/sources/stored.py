"""Versioned Parquet tables with atomic overwrite, append and upsert."""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stockflow.operators.joins import splittable_join
from stockflow.schemas import select_fields
from stockflow.session import default_settings, materialize, run_concurrently
from stockflow.sizing import SPLIT_BYTES, get_tuned_session
from stockflow.sources.filesystem import Folder
from stockflow.sources.versions import (
    FULL_WRITE,
    RETENTION,
    Version,
    VersionedFolder,
    remove_folders_created_this_run,
)

# Number of writes a partition can accumulate before automatic compaction, and the target file size.
COMPACT_AFTER = 24
TARGET_FILE_BYTES = 128 * 2**20

_ROWS, _REPLACED = "rows", "replaced"
_MANIFEST_FILE = "_contents.json"
# Above 32 folders, Spark launches a listing job with one task per folder, which is slower than listing on the driver.
_FILE_LISTING_CONF = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "512"}


class Part(NamedTuple):
    """A folder of data rows or tombstones (replaced keys) for one version and partition."""

    area: str
    version: str
    partition: str


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A merge-on-read table with data in ``<path>/rows`` and tombstones in ``<path>/replaced``.

    An upsert writes only the new rows and tombstones for their keys, so its cost scales with the
    batch size. Reads anti-join older rows against the tombstones. A key may identify one row or
    a group of rows, such as a snapshot. Each version has a manifest listing all of the table's parts.

    The partition value is a date or number determined by the key; ``partition_of`` derives it when
    the column is missing. Every write accepts an optional ``label`` as an idempotency key and is
    skipped if that label has already been committed.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: list[str] | None = None
    partition_by: str | None = None
    partition_of: Column | None = None

    @property
    def versions(self) -> VersionedFolder:
        """The table's version history."""
        return VersionedFolder(self.spark, f"{self.path}/{_ROWS}")

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self.versions.find(label) is not None

    def parts(self, before: str | None = None) -> list[Part]:
        """Return the parts of the latest version, or of the version preceding the label ``before``."""
        parts = self._parts_after(self.versions.newest(before))
        if parts and parts[0].partition.partition("=")[0] != (self.partition_by or ""):
            raise ValueError(f"{self.path} is not partitioned by {self.partition_by}.")
        return parts

    def read(
        self,
        before: str | None = None,
        touching: DataFrame | None = None,
        by: list[str] | None = None,
    ) -> DataFrame:
        """Read the latest version, or the version preceding the label ``before``.

        ``touching`` prunes the scan to the partitions that its rows belong to. The result is
        isolated from later writes for as long as the version is retained.

        ``by`` repartitions the result by the given key columns, which should have few rows per value.
        """
        parts = self.parts(before)
        if parts and self.partition_by and touching is not None:
            partition_values = (
                self._placed(touching).select(self.partition_by).distinct().collect()
            )
            selected_partitions = {
                f"{self.partition_by}={value}" for (value,) in partition_values
            }
            parts = [part for part in parts if part.partition in selected_partitions]
        return self._resolve(parts, by).select(self.schema.names)

    def lookup(
        self, keys: DataFrame, on: list[str], before: str | None = None
    ) -> DataFrame:
        """Return the rows matching ``keys``, scanning only their partitions."""
        return splittable_join(
            self.read(before, keys), keys.select(on), on, "left_semi"
        )

    def overwrite(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the entire table and return the written rows."""
        written_df = self._publish(df, FULL_WRITE, label, kept=[])
        self.expire()
        return written_df

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` and return the written rows."""
        return self._publish(df, "append", label, self._tidied(label))

    def upsert(
        self, df: DataFrame, label: str | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Insert ``df``, replacing existing rows with the same keys, and return the written rows.

        To also delete rows, pass all ``keys`` to replace or delete, including those absent from ``df``.
        """
        base_parts = self._tidied(label)
        return self._publish(
            df, "replace" if base_parts else FULL_WRITE, label, base_parts, keys
        )

    def merge(
        self,
        batch_df: DataFrame,
        resolve_conflicts: Callable[[DataFrame], DataFrame],
        label: str | None = None,
        scope: Column | None = None,
    ) -> None:
        """Union the batch with the existing rows for its keys, apply ``resolve_conflicts`` and upsert the result.

        ``scope`` is an optional predicate for additional file skipping. It must hold for every
        existing row whose key is in the batch.
        """
        if label and self.has(label):
            return
        candidates_df = batch_df.select(self.schema.names)
        if self.parts():
            existing_df = self.lookup(
                materialize(batch_df.select(self.key).distinct()), self.key
            )
            candidates_df = candidates_df.unionByName(
                existing_df if scope is None else existing_df.filter(scope)
            )
        self.upsert(resolve_conflicts(candidates_df), label)

    def synchronize(self, df: DataFrame, label: str | None = None) -> None:
        """Update the table to match ``df`` exactly, writing only the keys whose checksums differ."""
        diff_df = None
        if self.parts() and not (label and self.has(label)):
            json_options = {
                "timestampFormat": "yyyyMMddHHmmss.SSSSSSX",
                "timestampNTZFormat": "yyyyMMddHHmmss.SSSSSS",
            }
            checksum = F.xxhash64(
                F.to_json(F.struct(self.schema.names), json_options)
            ).cast("decimal(20, 0)")
            hash_df = df.select(*self.key, checksum.alias("checksum")).union(
                self.read().select(*self.key, -checksum)
            )
            diff_df = materialize(
                hash_df.groupBy(self.key)
                .agg(F.sum("checksum").alias("balance"))
                .filter("balance != 0")
            )
            df = splittable_join(df, diff_df, self.key, "left_semi")
        self.upsert(df, label, diff_df)

    def compact(
        self, file_bytes: int = TARGET_FILE_BYTES, after_writes: int = 0
    ) -> None:
        """Compact small files and apply tombstones in partitions with more than ``after_writes`` writes.

        Parts whose files are already large enough are rewritten only if their partition has tombstones.
        """
        parts = self.parts()
        parts_by_partition = defaultdict(list)
        plans = []
        for part in parts:
            parts_by_partition[part.partition].append(part)
        for partition, group in parts_by_partition.items():
            if len({part.version for part in group}) > after_writes:
                sizes = {
                    part: self._folder(part).file_sizes(".parquet") for part in group
                }
                has_tombstones = any(part.area == _REPLACED for part in group)
                to_compact = [
                    p
                    for p in group
                    if has_tombstones or 2 * sum(sizes[p]) < file_bytes * len(sizes[p])
                ]
                input_sizes = [size for part in to_compact for size in sizes[part]]
                if has_tombstones or len(input_sizes) > math.ceil(
                    sum(input_sizes) / file_bytes
                ):
                    plans.append((to_compact, math.ceil(sum(input_sizes) / file_bytes)))

        def write_version(version: Version) -> None:
            table = replace(self, spark=get_tuned_session(self.spark, self.path))
            run_concurrently(
                table.spark,
                *(
                    partial(table._merge_files, *plan, file_bytes, version)
                    for plan in plans
                ),
            )
            unchanged_parts = sorted(
                set(parts).difference(*(to_compact for to_compact, _ in plans))
            )
            self._record(version, unchanged_parts + self._written(_ROWS, version.name))

        if plans:
            self.versions.publish(write_version, "merged")

    def _merge_files(
        self, parts: list[Part], count: int, file_bytes: int, version: Version
    ) -> None:
        """Compact parts of one partition into ``count`` files.

        Shuffle data is many times larger than the Parquet files, so shuffle only for files smaller than a split.
        """
        df = self._resolve(parts).select(
            [name for name in self.schema.names if name != self.partition_by]
        )
        df = (
            df.coalesce(count)
            if count == 1 or file_bytes >= SPLIT_BYTES
            else df.repartition(count)
        )
        df.write.parquet(
            self._folder(Part(_ROWS, version.name, parts[0].partition)).path
        )

    def expire(self, retention: int = RETENTION) -> list[str]:
        """Delete this run's folders that are not referenced by the current or previous ``retention`` versions.

        Returns the paths of unreferenced folders created by other runs, which are not deleted.
        """
        return remove_folders_created_this_run(
            self._unneeded(self.versions.published()[-1 - retention :])
        )

    def _unneeded(self, retained: list[Version]) -> Iterator[Folder]:
        referenced_parts = {
            part for version in retained for part in self._parts_after(version)
        }
        in_use = {part[:2] for part in referenced_parts}
        retained_names = {version.name for version in retained}
        for area in (_ROWS, _REPLACED):
            for version in (Folder(self.spark, self.path) / area).names():
                if version.startswith("version=") and version not in retained_names:
                    parts = (
                        self._written(area, version)
                        if (area, version) in in_use
                        else [Part(area, version, "")]
                    )
                    yield from (
                        self._folder(part)
                        for part in parts
                        if part not in referenced_parts
                    )

    def _tidied(self, label: str | None) -> list[Part]:
        """Return the base parts for the next write, compacting first if needed.

        Retries of a committed write skip compaction because they still need the earlier versions intact.
        """
        parts = self.parts()
        if len({part.version for part in parts}) > COMPACT_AFTER and not (
            label and self.has(label)
        ):
            self.compact(after_writes=COMPACT_AFTER)
            if self.parts() != parts:
                self.expire()
                return self.parts()
        return parts

    def _publish(
        self,
        df: DataFrame,
        kind: str,
        label: str | None,
        kept: list[Part],
        keys: DataFrame | None = None,
    ) -> DataFrame:
        def write_version(version: Version) -> None:
            self._write(df, self.schema.names, version.path, gather=True)
            parts = self._written(_ROWS, version.name)
            if kind == "replace":
                replaced_df = self._placed(
                    self._resolve(parts) if keys is None else keys
                )
                tombstones_df = replaced_df.select(
                    self._with_partition(self.key)
                ).distinct()
                self._write(
                    tombstones_df,
                    self.key,
                    self._folder(Part(_REPLACED, version.name, "")).claim().path,
                )
                base_partitions = {part.partition for part in kept}
                parts += [
                    part
                    for part in self._written(_REPLACED, version.name)
                    if part.partition in base_partitions
                ]
            self._record(version, kept + parts)

        version = self.versions.publish(write_version, kind, label)
        return self._resolve(self._written(_ROWS, version.name)).select(
            self.schema.names
        )

    def _record(self, version: Version, parts: list[Part]) -> None:
        metadata = {
            "schema": self.schema.jsonValue(),
            "key": self.key,
            "partition_by": self.partition_by,
        }
        Folder(self.spark, version.path).write_text(
            _MANIFEST_FILE, json.dumps({**metadata, "parts": parts})
        )

    def _write(
        self, df: DataFrame, columns: list[str], path: str, gather: bool = False
    ) -> None:
        """Write ``df`` as Parquet.

        Input is not clustered by a derived partition column, so ``gather`` rebalances on it to avoid small files.
        """
        df = self._placed(df).select(self._with_partition(columns))
        if self.partition_by:
            df = (
                df.hint("rebalance", self.partition_by)
                if gather and self.partition_by not in columns
                else df
            )
            df = df.sortWithinPartitions(self.partition_by, *(self.key or [])[:1])
        df.write.parquet(path, partitionBy=self.partition_by)

    def _placed(self, df: DataFrame) -> DataFrame:
        needs_partition_col = self.partition_by and self.partition_by not in df.columns
        return (
            df.withColumn(self.partition_by, self.partition_of)
            if needs_partition_col
            else df
        )

    def _with_partition(self, columns: list[str]) -> list[str]:
        return list(dict.fromkeys(filter(None, [*columns, self.partition_by])))

    def _folder(self, part: Part) -> Folder:
        return Folder(self.spark, "/".join([self.path, *filter(None, part)]))

    def _written(self, area: str, version: str) -> list[Part]:
        names = self._folder(Part(area, version, "")).names()
        partitions = (
            [name for name in names if "=" in name]
            if self.partition_by or not names
            else [""]
        )
        return [Part(area, version, partition) for partition in partitions]

    def _parts_after(self, version: Version | None) -> list[Part]:
        return (
            [Part(*part) for part in _contents(self.spark, version)["parts"]]
            if version
            else []
        )

    def _resolve(self, parts: list[Part], by: list[str] | None = None) -> DataFrame:
        df = self._scan(_ROWS, parts, self.schema)
        if not any(part.area == _REPLACED for part in parts):
            return df.repartition(*by) if by else df
        tombstones_df = self._scan(
            _REPLACED, parts, select_fields(self.schema, self.key)
        )
        tombstones_df = tombstones_df.select(
            *self.key, F.col("version").alias("replaced_in")
        )
        is_replaced = F.col("version") < F.col("replaced_in")
        if not by:
            return splittable_join(
                df, tombstones_df, self.key, "left_anti", is_replaced
            )
        combined_df = df.unionByName(
            tombstones_df, allowMissingColumns=True
        ).repartition(*by)
        combined_df = combined_df.withColumn(
            "replaced_in", F.max("replaced_in").over(Window.partitionBy(self.key))
        )
        return combined_df.filter(
            F.isnotnull("version") & (F.isnull("replaced_in") | ~is_replaced)
        )

    def _scan(self, area: str, parts: list[Part], schema: StructType) -> DataFrame:
        partition_cols = [
            name
            for name in self._with_partition(["version"])
            if name not in schema.names
        ]
        schema = StructType(
            [*schema, *(StructField(name, StringType()) for name in partition_cols)]
        )
        if not (
            paths := [self._folder(part).path for part in parts if part.area == area]
        ):
            return empty_dataframe(self.spark, schema)
        with default_settings(self.spark, _FILE_LISTING_CONF):
            return (
                self.spark.read.schema(schema)
                .option("basePath", f"{self.path}/{area}")
                .parquet(*paths)
            )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def publish(df: DataFrame, path: str, label: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the written rows."""
    return StoredTable(df.sparkSession, path, df.schema).overwrite(df, label)


def open_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> StoredTable:
    """Open a published table using the metadata in its latest manifest."""
    version = VersionedFolder(spark, f"{path}/{_ROWS}").newest()
    if not version:
        raise FileNotFoundError(f"Nothing has been published at {path}")
    manifest = _contents(spark, version)
    schema = schema or StructType.fromJson(manifest["schema"])
    return StoredTable(spark, path, schema, manifest["key"], manifest["partition_by"])


def _contents(spark: SparkSession, version: Version) -> dict:
    return json.loads(Folder(spark, version.path).read_text(_MANIFEST_FILE))
