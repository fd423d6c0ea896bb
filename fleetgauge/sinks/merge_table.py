"""A versioned Parquet table with exactly-once updates.

    <root>/data/<version>/part=<n>/         data files written by a version for a partition
    <root>/commits/page=<n>/<version>.json  manifest mapping each partition to its active versions

An update writes new files alongside the current data and commits atomically by publishing its
commit file. A failure before the commit leaves the table unchanged, and readers never see a
partial update. Concurrent writers are not supported. Nothing is deleted, since a reader may still
be using an older version; `superseded_folders` lists what a retention job can remove.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit

from fleetgauge.sinks.datasets import read_partitions, overwrite_partitions
from fleetgauge.storage import Storage, folder_number, literal
from fleetgauge.workspace import checkpoint

# Maps each partition to the versions that contain its rows, oldest first.
Layers = Mapping[int, Sequence[int]]

# Once a partition has this many layers, the next `add` compacts its newer ones.
MAX_LAYERS = 8

# Commit files per directory. Paging keeps the latest-commit lookup fast as history grows.
_COMMITS_PER_PAGE = 256


class MergeTable:
    """A table partitioned by the integer expression `partition`, such as each row's hour.
    `upsert` and `replace` rewrite only the affected partitions.

    If `add_up` is provided to aggregate rows with the same key, the table also supports
    merge-on-read updates through `add`, which writes little more than the delta.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition: Column | None = None,
        add_up: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._spark = spark
        self._storage = Storage(spark)
        self._root = root
        self._schema = schema
        self._partitioned = partition is not None
        self._partition = partition if self._partitioned else lit(0)
        self._add_up = add_up

    def has(self, version: int) -> bool:
        """Return whether `version` has been committed."""
        return self._storage.exists(self._commit_file(version))

    def notes(self, version: int) -> dict:
        """Return the commit metadata passed to `add` for `version`."""
        return self._read_commit(version)["notes"]

    def partitions(self) -> list[int]:
        return sorted(self._layers(self._latest_version()))

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally restricted to `partitions`."""
        layers = self._layers(self._latest_version())
        if partitions is not None:
            layers = {
                part: versions
                for part, versions in layers.items()
                if part in partitions
            }
        df = self._read_layers(layers)
        return (
            self._add_up(df)
            if any(len(versions) > 1 for versions in layers.values())
            else df
        )

    def superseded_folders(self) -> list[str]:
        """List the data directories superseded by later commits."""
        latest = self._latest_version()
        layers, superseded = self._layers(latest), []
        for path in self._storage.glob(f"{literal(self._root)}/data/*/part=*"):
            version = int(posixpath.basename(posixpath.dirname(path)))
            in_progress = latest is None or version > latest
            if not in_progress and version not in layers.get(folder_number(path), ()):
                superseded.append(path)
        return superseded

    def add(self, version: int, df: DataFrame, **notes: object) -> None:
        """Write `df` as a new layer, unless `version` is already committed.

        Layers are merged on read. A layer is compacted only when the newer layers together reach
        its size, so write amplification is logarithmic over the table's lifetime.
        """
        if self.has(version):
            return
        layers = self._layers_before(version)
        to_compact = {
            part: self._outgrown(part, versions) for part, versions in layers.items()
        }
        retained = {
            part: [v for v in versions if v not in to_compact[part]]
            for part, versions in layers.items()
        }
        self._write(
            version,
            self._add_up(self._read_layers(to_compact).unionByName(df)),
            retained,
            notes,
        )

    def upsert(self, version: int, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `updates_df`, replacing stored rows that match on non-null `keys`."""
        with checkpoint(
            updates_df, touched=collect_set(self._partition)
        ) as checkpointed:
            affected_parts = set(checkpointed.figures["touched"])
            # Rows in new partitions cannot match stored rows, so exclude them from the anti join.
            candidates_df = checkpointed.rows.filter(
                self._partition.isin(affected_parts & {*self.partitions()})
            )
            unchanged_df = self.read(affected_parts).join(
                candidates_df, list(keys), "left_anti"
            )
            self.replace(
                version,
                affected_parts,
                unchanged_df.unionByName(checkpointed.rows),
                keys,
            )

    def replace(
        self,
        version: int,
        partitions: Collection[int],
        df: DataFrame,
        order: Sequence[str] = (),
    ) -> None:
        """Overwrite `partitions` with `df`, unless `version` is already committed."""
        if not self.has(version):
            layers = self._layers_before(version)
            retained = {part: layers[part] for part in layers if part not in partitions}
            self._write(version, df, retained, {}, order)

    def _outgrown(self, partition: int, versions: Sequence[int]) -> Sequence[int]:
        """Select the layers to compact once a partition reaches `MAX_LAYERS`.

        Compaction starts at the oldest layer that is no larger than all newer layers combined.
        """
        if len(versions) < MAX_LAYERS:
            return []
        sizes = [
            self._storage.size(self._folder(version, partition)) for version in versions
        ]
        return next(
            (
                versions[i:]
                for i in range(len(versions))
                if sizes[i] <= sum(sizes[i + 1 :])
            ),
            [],
        )

    def _write(
        self,
        version: int,
        df: DataFrame,
        retained: Layers,
        notes: Mapping,
        order: Sequence[str] = (),
    ) -> None:
        version_dir = f"{self._root}/data/{version}"
        layers = dict(retained)
        overwrite_partitions(
            df, version_dir, {"part": self._partition}, self._partitioned, order
        )
        for part in map(
            folder_number, self._storage.glob(f"{literal(version_dir)}/part=*")
        ):
            layers[part] = [*retained.get(part, ()), version]

        pending_path = (
            f"{posixpath.dirname(self._commit_file(version))}/_{version}.pending"
        )
        with self._storage.create(pending_path) as stream:
            stream.write(json.dumps({"layers": layers, "notes": notes}).encode())
        self._storage.rename(pending_path, self._commit_file(version))

    def _read_layers(self, layers: Layers) -> DataFrame:
        paths = [
            self._folder(version, part)
            for part, versions in layers.items()
            for version in versions
        ]
        return read_partitions(self._spark, self._schema, paths)

    def _folder(self, version: int, partition: int) -> str:
        return f"{self._root}/data/{version}/part={partition}"

    def _commit_file(self, version: int) -> str:
        return (
            f"{self._root}/commits/page={version // _COMMITS_PER_PAGE}/{version}.json"
        )

    def _read_commit(self, version: int) -> dict:
        return json.loads(self._storage.read_text(self._commit_file(version)))

    def _latest_version(self) -> int | None:
        pages = self._storage.glob(f"{literal(self._root)}/commits/page=*")
        for page in sorted(pages, key=folder_number, reverse=True):
            if commits := self._storage.glob(f"{literal(page)}/*.json"):
                return max(
                    int(posixpath.basename(file).removesuffix(".json"))
                    for file in commits
                )
        return None

    def _layers_before(self, version: int) -> Layers:
        latest = self._latest_version()
        if latest is not None and version < latest:
            raise ValueError(f"update {version} comes after the newer update {latest}")
        return self._layers(latest)

    def _layers(self, version: int | None) -> Layers:
        if version is None:
            return {}
        return {
            int(part): versions
            for part, versions in self._read_commit(version)["layers"].items()
        }
