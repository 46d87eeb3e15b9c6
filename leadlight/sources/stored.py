"""Versioned Parquet tables with atomic commits.

Spark writes each new part to its own folder. A versioned manifest then lists the table's parts,
along with the metadata (`notes`) that a job needs to resume. A job that fails before writing its
manifest leaves the table unchanged, and commits never modify or delete existing files.
"""

import bisect
import json
import threading
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlight.sources import files

# Part count at which `append_unseen` compacts the table.
MAX_GATHERED_PARTS = 64
# Name prefix for parts committed without an explicit name.
UNNAMED_PART_PREFIX = "commit-"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed to the table after this one opened it."""


@dataclass(frozen=True)
class StagedPart:
    """Written but uncommitted data, with the metrics observed during the write."""

    folder: str
    schema: StructType
    is_empty: bool
    measured: dict[str, Any]
    divisions: Mapping[str, str] | None = None


class StoredTable:
    """Parquet table at `path` as of its latest manifest. The first commit creates the table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._lock = threading.Lock()
        self.version = self._newest_version()
        self._manifest = {"parts": {}, "notes": {}}
        if self.exists:
            self._manifest = json.loads(
                files.read_text(spark, self._manifest_path(self.version))
            )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.version > 0

    @property
    def parts(self) -> list[str]:
        """The names of the table's parts, oldest first."""
        return list(self._manifest["parts"])

    @property
    def notes(self) -> dict[str, Any]:
        """Commit metadata. Each entry persists until a later commit overwrites it."""
        return self._manifest["notes"]

    def folders(self, parts: Iterable[str] | None = None) -> list[str]:
        """Return the data folders of the given parts, or of all parts by default."""
        names = self.parts if parts is None else parts
        return [f"{self.path}/{self._manifest['parts'][name]}" for name in names]

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the given parts (all by default), unaffected by later commits."""
        if not self.exists:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        reader = self.spark.read.schema(StructType.fromJson(self._manifest["schema"]))
        return reader.parquet(*self.folders(parts), recursiveFileLookup=True)

    def stage(
        self, rows: DataFrame, by: str | None = None, **aggregates: Column
    ) -> StagedPart:
        """Write `rows` without committing them, computing `aggregates` in the same pass.

        If `by` is set, partition by that column; each partition becomes a part named BY=VALUE.
        """
        folder = f"data/{uuid.uuid4().hex}"
        observation = Observation()
        metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        observed_df = rows.observe(
            observation, F.count("*").alias("_rows"), *metric_exprs
        )
        observed_df.write.parquet(f"{self.path}/{folder}", partitionBy=by)
        metrics = dict(observation.get)
        is_empty = not metrics.pop("_rows")
        if by is None:
            return StagedPart(folder, rows.schema, is_empty, metrics)
        names = files.list_folder(self.spark, f"{self.path}/{folder}")
        partitions = {
            name: f"{folder}/{name}" for name in names if name.startswith(f"{by}=")
        }
        return StagedPart(folder, rows.drop(by).schema, is_empty, metrics, partitions)

    def commit(
        self,
        part: StagedPart,
        name: str | None = None,
        drop: Iterable[str] = (),
        **notes: Any,
    ) -> None:
        """Commit a staged part, replacing any part of the same name and those in `drop`."""
        with self._lock:
            dropped = set(drop)
            retained_parts = {
                key: folder
                for key, folder in self._manifest["parts"].items()
                if key not in dropped
            }
            unpartitioned_entry = {
                name or f"{UNNAMED_PART_PREFIX}{self.version + 1}": part.folder
            }
            manifest = {
                "parts": {
                    **retained_parts,
                    **(
                        unpartitioned_entry
                        if part.divisions is None
                        else part.divisions
                    ),
                },
                "notes": {**self.notes, **notes},
                "schema": part.schema.jsonValue(),
            }
            manifest_path = self._manifest_path(self.version + 1)
            try:
                files.create_text_file(
                    self.spark, manifest_path, json.dumps(manifest, indent=1)
                )
            except FileExistsError as error:
                raise ConcurrentWriteError(
                    f"{self.path} changed while this job ran"
                ) from error
            self._manifest = manifest
            self.version += 1

    def append(self, rows: DataFrame, name: str | None = None, **notes: Any) -> None:
        """Append `rows` as a new part. If `name` already exists, overwrite only that part."""
        self.commit(self.stage(rows), name, **notes)

    def replace(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with `rows`, which may derive from it, and read back the result."""
        self.commit(self.stage(rows), drop=self.parts, **notes)
        return self.read()

    def compact(self) -> None:
        """Compact unnamed parts into one. Named parts track completed work and are preserved."""
        unnamed_parts = [
            name for name in self.parts if name.startswith(UNNAMED_PART_PREFIX)
        ]
        if len(unnamed_parts) > 1:
            self.commit(self.stage(self.read(unnamed_parts)), drop=unnamed_parts)

    def append_unseen(self, rows: DataFrame, *keys: str) -> None:
        """Append only rows whose `keys` aren't already in the table, so reruns are idempotent."""
        if self.exists:
            existing_keys = (
                self.read().select(F.struct(*keys).alias("_held")).distinct()
            )
            rows = rows.join(
                existing_keys, F.struct(*keys) == F.col("_held"), "left_anti"
            )
        part = self.stage(rows)
        if not (part.is_empty and self.exists):
            self.commit(part)
        if len(self.parts) >= MAX_GATHERED_PARTS:
            self.compact()

    def unused_folders(self) -> list[str]:
        """Return unreferenced data folders left by old versions and failed jobs.

        They are only safe to delete while no job is using the table.
        """
        names = (
            files.list_folder(self.spark, f"{self.path}/data") if self.exists else []
        )
        referenced = {
            folder.split("/")[1] for folder in self._manifest["parts"].values()
        }
        return [f"{self.path}/data/{name}" for name in names if name not in referenced]

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list every manifest.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the `StoredTable` at `path` with `rows` and read back the result."""
    return StoredTable(rows.sparkSession, path).replace(rows)


def resolve_data_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the current data folders if `path` is a `StoredTable`, otherwise `[path]`."""
    data_folders = (
        StoredTable(spark, path).folders() if files.is_folder(spark, path) else []
    )
    return data_folders or [path]
