"""Versioned output directories with atomic commits, so an interrupted job cannot corrupt them.

Nothing is overwritten in place. Each run or batch writes a new numbered subdirectory and marks it as published
when all its tables are complete. Readers see published versions only. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastegrid.plans.concurrency import run_concurrently
from tastegrid.sources.files import HadoopDirectory

PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class Version:
    """A single output version: named tables and text files, with run metadata in ``notes``."""

    spark: SparkSession
    root: str
    name: str
    notes: dict[str, Any]
    schemas: dict[str, Any]
    places: dict[str, str | None] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        return f"{self.root}/{self.name}"

    def path(self, relative_path: str) -> str:
        return f"{self.folder}/{relative_path}"

    def write(
        self, table: str, df: DataFrame, compression: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and read it back. ``compression`` defaults to the session's codec."""
        (df.coalesce(1) if df.isLocal() else df).write.parquet(
            self.path(table), compression=compression
        )
        self.schemas[table] = df.schema.jsonValue()
        return self.read(table)

    def write_parts(self, table: str, df: DataFrame) -> list[str]:
        """Write a table partitioned by the ``part`` column and return the partition values."""
        df.write.partitionBy("part").parquet(self.path(table))
        self.schemas[table] = df.drop("part").schema.jsonValue()
        names = HadoopDirectory(self.spark, self.path(table)).names()
        return [
            name.removeprefix("part=") for name in names if name.startswith("part=")
        ]

    def write_split(self, name: str, df: DataFrame, **tables: Sequence[str]) -> None:
        """Write several tables in one pass, routing rows by ``part``. ``tables`` maps table names to their columns."""
        written_partitions = self.write_parts(name, df)
        for table, columns in tables.items():
            self.schemas[table] = df.select(*columns).schema.jsonValue()
            self.places[table] = (
                f"{name}/part={table}" if table in written_partitions else None
            )

    def write_text(self, filename: str, text: str) -> None:
        """Write a short report as a single text file."""
        HadoopDirectory(self.spark, self.folder).create(filename, text)

    def read(self, table: str) -> DataFrame:
        relative_path = self.places.get(table, table)
        return self.read_like(
            table, [self.path(relative_path)] if relative_path else []
        )

    def read_like(self, table: str, paths: Sequence[str]) -> DataFrame:
        """Read zero or more Parquet paths using this version's schema for ``table``."""
        return self.spark.read.schema(self.schema(table)).parquet(*paths)

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self.schemas[table])


class VersionedStore:
    """Manages the output versions under a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._folder = HadoopDirectory(spark, root)
        self._own_versions: list[str] = []

    def versions(self) -> Iterator[Version]:
        """Yield the published versions, newest first."""
        for name in reversed(self.version_names()):
            marker = self._folder.read(f"{name}/{PUBLISHED_MARKER}")
            if marker is not None:
                yield Version(self.spark, self.root, name, **json.loads(marker))

    def latest(self) -> Version | None:
        return next(self.versions(), None)

    def current(self) -> Version:
        """Return the latest published version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been published under {self.root}")
        return version

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed. Spark replays the last batch after a restart."""
        version = self.latest()
        return version is not None and version.notes.get("batch", -1) >= batch_id

    @contextmanager
    def publish(self, **metadata: Any) -> Iterator[Version]:
        """Yield a new version and publish it to readers if the block exits without an error."""
        existing_names = self.version_names()
        name = f"v{int(existing_names[-1][1:]) + 1 if existing_names else 1:09d}"
        version = Version(self.spark, self.root, name, metadata, {})
        yield version
        marker = {
            "notes": metadata,
            "schemas": version.schemas,
            "places": version.places,
        }
        self._folder.create(f"{name}/{PUBLISHED_MARKER}", json.dumps(marker))
        self._own_versions.append(name)

    def prune(self, keep: int = 3, protected: Collection[str] = ()) -> None:
        """Delete versions published by this instance, except the newest ``keep`` and those in ``protected``."""
        for name in self._own_versions[: max(0, len(self._own_versions) - keep)]:
            if name not in protected:
                self._folder.remove(name)
                self._own_versions.remove(name)

    def version_names(self) -> list[str]:
        """Return the names of all existing versions, including unpublished ones, oldest first."""
        return [
            name for name in self._folder.names() if re.fullmatch("v[0-9]{9}", name)
        ]


def publish_tables(
    root: str, compression: str | None = None, **tables: DataFrame
) -> Version:
    """Atomically publish the given tables as the next version under ``root``."""
    spark = next(iter(tables.values())).sparkSession
    with VersionedStore(spark, root).publish() as version:
        run_concurrently(
            spark,
            *(
                partial(version.write, name, df, compression)
                for name, df in tables.items()
            ),
        )
    return version
