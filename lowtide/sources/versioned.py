"""Versioned Parquet tables with upserts and atomic commits."""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit
from pyspark.sql.types import LongType, StructType

from lowtide.operators.joins import latest_per_key, filter_newer_rows, upsert_rows
from lowtide.runtime.session import get_shuffle_partitions
from lowtide.runtime.workspace import TemporaryCheckpoint
from lowtide.sources import files

# Partitions with more layers than this are compacted to limit read amplification.
MAX_LAYERS = 16

_VERSION = "_version"
_PARTITION = "_partition"

Partition = tuple[int, ...]


def hash_bucket(spark: SparkSession, column: str) -> str:
    """Return a ``partition_by`` expression that hashes a column into one bucket per shuffle partition."""
    return f"pmod(hash({column}), {get_shuffle_partitions(spark)})"


class _Layer(NamedTuple):
    """The data files added to one partition by a single write."""

    folder: str
    size: int


@dataclass(frozen=True)
class _Manifest:
    """Table metadata for one version. ``number`` is its sequence number in the commit log."""

    number: int
    version: int
    schema: dict
    keys: list[str]
    partition_by: list[str]
    layers: dict[str, list[_Layer]]


class VersionedTable:
    """A partitioned merge-on-read table of Parquet layers, where later rows replace earlier ones by key.

    A write adds a layer only to the partitions its rows belong to. It is committed once its manifest is in
    the ``_log`` directory, and files are immutable, so readers always see a complete version. Writing an
    existing version is a no-op, so a stream that uses its batch id as the version applies each batch
    exactly once. Concurrent writers are not supported.

    Args:
        keys: Primary key columns. If empty, an upsert only appends.
        partition_by: Integer-valued SQL expressions; a key must not be in two partitions at once.
            Like the keys, they are fixed by the first write, and readers do not need to specify them.
        keep_versions: If set, this instance deletes directories it wrote once none of its last
            ``keep_versions`` versions references them. Streams need at least two. By default nothing is deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        keep_versions: int | None = None,
    ):
        if keep_versions is not None and keep_versions < 2:
            raise ValueError(
                "Keep at least two versions, so that a stopped batch can be repeated."
            )
        self.spark = spark
        self.path = path
        self._blank = _Manifest(-1, -1, {}, list(keys), list(partition_by), {})
        self._newest: _Manifest | None = None
        self._retained: deque[set[str]] = deque(maxlen=keep_versions or 0)
        self._own_folders: set[str] = set()

    def exists(self, version: int | None = None) -> bool:
        """Return whether the table has a commit, at or before ``version`` if given."""
        return self._manifest(version) is not self._blank

    def newest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return self._manifest().version

    def partitions(self, version: int | None = None) -> set[Partition]:
        """Return the non-empty partitions."""
        return set(map(_parse_partition_name, self._manifest(version).layers))

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the partitions that the rows of ``df`` belong to."""
        partition_names = (
            df.select(_partition_name_expr(self._manifest())).distinct().collect()
        )
        return {_parse_partition_name(name) for (name,) in partition_names}

    def read(
        self,
        version: int | None = None,
        partitions: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Read the table, or only the given ``partitions``, as of ``version`` (the latest by default).

        Later writes do not affect the result.
        """
        manifest = self._manifest(version)
        if manifest is self._blank:
            raise FileNotFoundError(f"No complete version of the table at {self.path}.")
        selected_names = [
            name
            for name in manifest.layers
            if partitions is None or _parse_partition_name(name) in partitions
        ]
        return self._merged(
            manifest, {name: manifest.layers[name] for name in selected_names}
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self.upsert(df, version, clearing=self.partitions())

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        clearing: Collection[Partition] = (),
    ) -> None:
        """Truncate the partitions in ``clearing``, then upsert ``df`` by key.

        ``df`` must not contain duplicate keys.
        """
        previous_manifest = self._manifest()
        version = previous_manifest.version + 1 if version is None else version
        if version <= previous_manifest.version:
            return
        partition_layers = {
            name: layers
            for name, layers in previous_manifest.layers.items()
            if _parse_partition_name(name) not in clearing
        }
        manifest = replace(
            previous_manifest,
            number=previous_manifest.number + 1,
            version=version,
            schema=df.schema.jsonValue(),
            layers=partition_layers,
        )
        for name, layer in self._write(manifest, df).items():
            partition_layers[name] = [*partition_layers.get(name, []), layer]

        layers_to_compact = {
            name: _select_layers_to_compact(layers)
            for name, layers in partition_layers.items()
            if len(layers) > MAX_LAYERS
        }
        if layers_to_compact:
            for name, layer in self._write(
                manifest, self._merged(manifest, layers_to_compact)
            ).items():
                partition_layers[name] = [
                    *partition_layers[name][: -len(layers_to_compact[name])],
                    layer,
                ]
        files.write_text_atomically(
            self.spark, self._log_entry(manifest.number), json.dumps(vars(manifest))
        )
        self._newest = manifest
        self._expire(manifest)

    def upsert_newer(
        self, df: DataFrame, order_by: Sequence[str], version: int | None = None
    ) -> None:
        """Upsert ``df``, replacing an existing row only if the new row is greater by the ``order_by`` columns."""
        if not self.exists():
            self.upsert(df, version)
            return
        with TemporaryCheckpoint(df) as incoming_df:
            existing_df = self.read(partitions=self.partitions_of(incoming_df))
            self.upsert(
                filter_newer_rows(
                    incoming_df, existing_df, self._manifest().keys, order_by
                ).select(*df.columns),
                version,
            )

    def _write(self, manifest: _Manifest, df: DataFrame) -> dict[str, _Layer]:
        # The random suffix prevents a retry from colliding with files left by a failed attempt.
        data_dir = f"{manifest.version:010d}-{uuid.uuid4().hex[:8]}"
        version = lit(manifest.version).cast("long")
        output_df = df.withColumns(
            {_VERSION: version, _PARTITION: _partition_name_expr(manifest)}
        )
        if manifest.partition_by:
            output_df = output_df.hint("rebalance", _PARTITION)
        output_df.write.partitionBy(_PARTITION).parquet(f"{self.path}/{data_dir}")
        if self._retained.maxlen:
            self._own_folders.add(data_dir)
        sizes = files.get_directory_sizes(
            self.spark, f"{self.path}/{data_dir}/{_PARTITION}=*"
        )
        return {
            path.rpartition("=")[2]: _Layer(data_dir, size)
            for path, size in sizes.items()
        }

    def _merged(
        self, manifest: _Manifest, partition_layers: dict[str, list[_Layer]]
    ) -> DataFrame:
        """Merge layers, keeping the latest row per key. Only delta layers are aggregated, not base layers."""
        reader = self.spark.read.schema(
            StructType.fromJson(manifest.schema).add(_VERSION, LongType())
        )
        partition_paths = [
            [f"{self.path}/{data_dir}/{_PARTITION}={name}" for data_dir, _ in layers]
            for name, layers in partition_layers.items()
        ]
        base_paths = [paths[0] for paths in partition_paths]
        delta_paths = [path for paths in partition_paths for path in paths[1:]]
        if not (manifest.keys and delta_paths):
            return reader.parquet(*base_paths, *delta_paths).drop(_VERSION)
        latest_df = latest_per_key(
            reader.parquet(*delta_paths), manifest.keys, [_VERSION]
        )
        return upsert_rows(reader.parquet(*base_paths), latest_df, manifest.keys).drop(
            _VERSION
        )

    def _expire(self, manifest: _Manifest) -> None:
        self._retained.append(
            {layer.folder for layers in manifest.layers.values() for layer in layers}
        )
        for data_dir in self._own_folders.difference(*self._retained):
            files.remove_owned_directory(self.spark, f"{self.path}/{data_dir}")
            self._own_folders.remove(data_dir)

    def _manifest(self, version: int | None = None) -> _Manifest:
        """Return the latest manifest at or before ``version``. The log is listed once, then read incrementally."""
        if self._newest is None:
            log_paths = files.glob_paths(self.spark, f"{self.path}/_log/*.json")
            self._newest = self._load(
                int(
                    max(log_paths, default="/-1.json")
                    .rpartition("/")[2]
                    .removesuffix(".json")
                )
            )
        while files.glob_exists(self.spark, self._log_entry(self._newest.number + 1)):
            self._newest = self._load(self._newest.number + 1)
        manifest = self._newest
        while version is not None and manifest.version > max(version, -1):
            manifest = self._load(manifest.number - 1)
        return manifest

    def _load(self, sequence_number: int) -> _Manifest:
        if sequence_number < 0:
            return self._blank
        fields = json.loads(
            files.read_text(self.spark, self._log_entry(sequence_number))
        )
        partition_layers = {
            name: [_Layer(*layer) for layer in layers]
            for name, layers in fields.pop("layers").items()
        }
        return _Manifest(**fields, layers=partition_layers)

    def _log_entry(self, sequence_number: int) -> str:
        return f"{self.path}/_log/{sequence_number:010d}.json"


def _partition_name_expr(manifest: _Manifest) -> Column:
    return concat_ws(
        "_", lit("p"), *(F.expr(f"string({expr})") for expr in manifest.partition_by)
    )


def _parse_partition_name(name: str) -> Partition:
    return tuple(map(int, name.split("_")[1:]))


def _select_layers_to_compact(layers: list[_Layer]) -> list[_Layer]:
    """Select the newest layers for compaction, stopping before one that is over twice their combined size.

    This limits write amplification: an older layer is rewritten only when it would grow by at least half.
    """
    count = 2
    while count < len(layers) and layers[-count - 1].size <= 2 * sum(
        layer.size for layer in layers[-count:]
    ):
        count += 1
    return layers[-count:]
