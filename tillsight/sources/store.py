"""Merge-on-read Parquet tables with one atomic, multi-table commit per batch.

Overwriting partitions in place is not atomic and rewrites all of their data, so a store's files are
immutable. A batch appends a *layer* to each affected partition: the new rows for its keys, and a
tombstone for each key whose older rows are superseded. Tombstones are applied on read, and a partition
is compacted once its delta layers outgrow its base layer. A small manifest, written last, lists the layers::

    <root>/manifests/0000000007.json
    <root>/tables/<table>/<write id>/part=<number>/*.parquet

A store supports a single writer; a concurrent writer fails on commit.
"""

import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct
from pyspark.sql.types import StructType

from tillsight.sources.filesystem import HadoopPath, UniqueDirectory
from tillsight.sources.scratch import Workspace

_PART = "part"
_LAYER = "_layer"
_IS_MARKER = "_is_marker"

# (min, max) layer counts for compaction. From the minimum on, a partition is compacted only if its delta layers
# total more than its base layer, which limits write amplification. At the maximum, it is always compacted.
COMPACTION_LAYERS = 8, 256

# Number of write tasks per partition. Rebalancing uses fewer for small partitions and
# more for large ones to keep file sizes reasonable.
_WRITE_PARALLELISM = 16


class BatchId(NamedTuple):
    """Batch identifier used to detect replays. Numbers increase monotonically per source."""

    source: str
    number: int = 0


class TableSpec(NamedTuple):
    """A table upserted by ``key``. ``partition`` must derive a non-null integer from the key."""

    name: str
    key: Sequence[str]
    partition: Column


class MaterializedKeys(NamedTuple):
    """Distinct keys and their partitions. The keys are materialized to give the planner size statistics."""

    rows: DataFrame
    partitions: set[int]


class Snapshot:
    """A read-only view of a store's tables as of one commit."""

    def __init__(self, spark: SparkSession, root: HadoopPath, manifest: dict) -> None:
        self.version: int = manifest["version"]
        self._spark = spark
        self._root = root
        self._tables = manifest["tables"]

    def partitions(self, table: str) -> set[int]:
        return set(map(int, self._layers(table)))

    def folders(
        self, table: str, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return the table's data directories, optionally limited to the given partitions."""
        return [
            f"{self._root.path}/{folder}"
            for layers in self._layers(table, partitions).values()
            for folder in layers
        ]

    def read(self, table: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        return self._resolved(table, partitions, lambda df: df)

    def read_keys(
        self, table: str, keys: MaterializedKeys, **derived_columns: Column
    ) -> DataFrame:
        """Read the rows matching ``keys``, whose columns are table key columns or ``derived_columns`` based on them."""
        key_columns = keys.rows.columns
        join_key = struct(
            *[derived_columns.get(name, col(name)).alias(name) for name in key_columns]
        )
        keys_df = keys.rows.select(struct(*key_columns).alias("_wanted"))
        return self._resolved(
            table,
            keys.partitions,
            lambda df: df.join(keys_df, join_key == col("_wanted"), "semi"),
        )

    def _resolved(
        self,
        table: str,
        partitions: Collection[int] | None,
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        if table not in self._tables:
            raise LookupError(f"{self._root.path} has no table {table} yet")
        stored_df = filter_fn(self._scan(table, self.folders(table, partitions)))
        df = stored_df.filter(~col(_IS_MARKER))
        if any(len(layers) > 1 for layers in self._layers(table, partitions).values()):
            key = struct(*self._tables[table]["key"])
            tombstones_df = (
                stored_df.filter(_IS_MARKER)
                .groupBy(key.alias("_key"))
                .agg(F.max(_LAYER).alias("_latest"))
            )
            df = df.join(
                tombstones_df,
                (key == col("_key")) & (col(_LAYER) < col("_latest")),
                "anti",
            )
        return df.drop(_LAYER, _IS_MARKER)

    def _scan(self, table: str, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(
            StructType.fromJson(self._tables[table]["schema"])
        ).parquet(*paths)

    def _layers(
        self, table: str, partitions: Collection[int] | None = None
    ) -> dict[str, dict[str, int]]:
        """Map each partition to its layer directories and their sizes, oldest first."""
        all_layers = self._tables.get(table, {}).get("partitions", {})
        return {
            part: layers
            for part, layers in all_layers.items()
            if partitions is None or int(part) in partitions
        }


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which are invisible to other readers until commit."""

    def __init__(self, store: "Store", manifest: dict, workspace: Workspace) -> None:
        super().__init__(store.spark, store.root, manifest)
        self.work = workspace
        self._store = store

    def keys(self, df: DataFrame, table: TableSpec) -> MaterializedKeys:
        """Materialize the distinct table keys in ``df``."""
        keys_df = self.work.keep(df.select(*table.key).distinct(), "keys")
        # Collects only one value per partition: a month or a bucket.
        return MaterializedKeys(
            keys_df,
            {part for (part,) in keys_df.select(table.partition).distinct().collect()},
        )

    def append(self, table: TableSpec, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the written rows."""
        return self._add_layer(table, df.withColumn(_IS_MARKER, lit(False)))

    def replace(
        self, table: TableSpec, keys: MaterializedKeys, df: DataFrame
    ) -> DataFrame:
        """Replace all existing rows for ``keys`` with ``df`` and return the written rows."""
        tombstones_df = keys.rows.withColumn(_IS_MARKER, lit(True))
        layer_df = df.withColumn(_IS_MARKER, lit(False)).unionByName(
            tombstones_df, allowMissingColumns=True
        )
        return (
            self._add_layer(table, layer_df)
            if self.partitions(table.name)
            else self.append(table, df)
        )

    def merge(
        self,
        table: TableSpec,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``merge_fn`` to ``df`` plus the existing rows with the same keys, then upsert and return the result."""
        if not self.partitions(table.name):
            return self.append(table, merge_fn(df))
        keys = self.keys(df, table)
        affected_df = self.read_keys(table.name, keys).unionByName(
            df, allowMissingColumns=True
        )
        return self.replace(table, keys, merge_fn(affected_df))

    def _add_layer(self, table: TableSpec, layer_df: DataFrame) -> DataFrame:
        layer_paths = self._write(table, layer_df)
        if to_compact := {
            int(part)
            for part, layers in self._layers(table.name).items()
            if _needs_compaction(layers)
        }:
            self._write(
                table,
                self.read(table.name, to_compact).withColumn(_IS_MARKER, lit(False)),
                replaced=to_compact,
            )
        return (
            self._scan(table.name, layer_paths)
            .filter(~col(_IS_MARKER))
            .drop(_LAYER, _IS_MARKER)
        )

    def _write(
        self, table: TableSpec, df: DataFrame, replaced: Collection[int] = ()
    ) -> list[str]:
        write_count = self._tables.get(table.name, {}).get("writes", 0) + 1
        df = df.withColumn(_LAYER, lit(write_count).cast("long"))
        write_dir = self._store.new_folder(table.name)
        salted_df = df.withColumns(
            {
                _PART: table.partition,
                "_writer": pmod(F.hash(*table.key), _WRITE_PARALLELISM),
            }
        )
        rebalanced_df = salted_df.hint("rebalance", _PART, "_writer").drop("_writer")
        rebalanced_df.write.partitionBy(_PART).parquet(write_dir.path, "append")

        partitions = self._layers(
            table.name, self.partitions(table.name).difference(replaced)
        )
        layer_dirs = [
            write_dir / name
            for name in write_dir.names()
            if name.startswith(f"{_PART}=")
        ]
        for layer_dir in layer_dirs:
            layers = partitions.setdefault(layer_dir.path.rpartition("=")[2], {})
            layers[layer_dir.path.removeprefix(f"{self._root.path}/")] = (
                layer_dir.size()
            )
        self._tables[table.name] = {
            "schema": df.schema.jsonValue(),
            "key": list(table.key),
            "writes": write_count,
            "partitions": partitions,
        }
        return [layer_dir.path for layer_dir in layer_dirs]


class Store:
    """A directory of tables. ``layout`` holds the settings that must not change once data is written."""

    def __init__(
        self, spark: SparkSession, root: str, layout: Mapping[str, int] | None = None
    ) -> None:
        self.spark = spark
        self.root = HadoopPath(spark, root)
        self._layout = dict(layout or {})
        self._version = 0
        self._own_folders: list[UniqueDirectory] = []

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot. It stays readable while later batches are written."""
        return Snapshot(self.spark, self.root, self._manifest())

    def is_empty(self) -> bool:
        return self._manifest()["version"] == 0

    def has_applied(self, batch_id: BatchId) -> bool:
        return batch_id.number <= self._manifest()["applied"].get(batch_id.source, -1)

    @contextmanager
    def transaction(self, batch_id: BatchId | None = None) -> Iterator[Transaction]:
        """Commit the block's changes atomically across all tables. Nothing is committed if the block raises."""
        manifest = self._manifest()
        if manifest["layout"] != self._layout:
            raise ValueError(
                f"{self.root.path} was written with {manifest['layout']}, not {self._layout}"
            )
        manifest["version"] += 1
        with Workspace(self.spark) as workspace:
            yield Transaction(self, manifest, workspace)
        if batch_id is not None:
            manifest["applied"][batch_id.source] = batch_id.number
        self._manifest_file(manifest["version"]).create_text(json.dumps(manifest))

    def new_folder(self, table: str) -> UniqueDirectory:
        """Return a unique directory for a single write to the table."""
        self._own_folders.append(
            UniqueDirectory(self.spark, f"{self.root.path}/tables/{table}", "write")
        )
        return self._own_folders[-1]

    def unused_folders(self) -> list[str]:
        """List the write directories that were superseded by compaction or never committed.

        They are retained for readers of older snapshots.
        """
        snapshot = self.snapshot()
        base_dir = self.root / "tables"
        paths = {
            (base_dir / table / write).path
            for table in base_dir.names()
            for write in (base_dir / table).names()
        }
        return sorted(
            paths
            - {
                layer.rpartition("/")[0]
                for table in base_dir.names()
                for layer in snapshot.folders(table)
            }
        )

    def expire(self) -> None:
        """Delete the `unused_folders` written by this instance. Call between batches, when they have no readers."""
        unused_paths = set(self.unused_folders())
        for folder in self._own_folders:
            if folder.path in unused_paths:
                folder.remove()
        self._own_folders = [
            folder for folder in self._own_folders if folder.path not in unused_paths
        ]

    def _manifest(self) -> dict:
        """Load the latest manifest. Once a version is known, probe for newer ones instead of listing the directory."""
        if not self._version:
            manifest_names = [
                name
                for name in (self.root / "manifests").names()
                if name.endswith(".json")
            ]
            self._version = (
                int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0
            )
        while self._manifest_file(self._version + 1).is_file():
            self._version += 1
        if not self._version:
            return {"version": 0, "applied": {}, "layout": self._layout, "tables": {}}
        return json.loads(self._manifest_file(self._version).read_text())

    def _manifest_file(self, version: int) -> HadoopPath:
        return self.root / f"manifests/{version:010}.json"


def _needs_compaction(layers: dict[str, int]) -> bool:
    (base_size, *delta_sizes), (min_layers, max_layers) = (
        layers.values(),
        COMPACTION_LAYERS,
    )
    return len(layers) >= max_layers or (
        len(layers) >= min_layers and sum(delta_sizes) > base_size
    )
