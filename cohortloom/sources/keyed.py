"""Keyed merge-on-read Parquet tables whose write cost scales with the batch size rather than the table size."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from cohortloom.sources.literals import literal_table
from cohortloom.sources.locations import Location

MAX_PARTS = 16


class Part(NamedTuple):
    """A folder of Parquet files with at most one row per key."""

    name: str
    rows: int


class KeyedTable:
    """A merge-on-read table whose batches are reduced to one row per key by ``combine``.

    ``combine`` must return the same result for raw and partially aggregated rows. A merge appends its aggregated
    batch as a part, then commits a versioned manifest listing all parts, so merges are atomic for readers. A merge
    whose version is already committed is skipped, which makes batch replays idempotent. When the part count exceeds
    ``MAX_PARTS``, the newest parts are compacted into one; a large older part is rewritten only once the newer parts
    total at least half its row count. Concurrent writers are not supported.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self._combine = combine
        self._own_parts: set[Part] = set()

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if nothing has been committed."""
        manifest_names = (self.folder / "manifests").names()
        return max(
            (
                int(name.removesuffix(".json"))
                for name in manifest_names
                if name.endswith(".json")
            ),
            default=0,
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current snapshot, optionally filtered to the keys in ``only``.

        The snapshot remains readable until two more merges are committed.
        """
        rows = self._rows(self._parts(self.version))
        return self._combine(
            rows if only is None else rows.join(only, self.keys, "left_semi")
        )

    def merge(self, rows: DataFrame, version: int | None = None) -> None:
        """Merge a batch of rows, skipping it if ``version`` is already committed."""
        current_version = self.version
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        previous_parts = self._parts(current_version)
        active_parts = [
            part for part in (*previous_parts, self._write(rows, version)) if part.rows
        ]
        if len(active_parts) > MAX_PARTS:
            parts_to_compact = [active_parts.pop(), active_parts.pop()]
            while active_parts and active_parts[-1].rows <= 2 * sum(
                part.rows for part in parts_to_compact
            ):
                parts_to_compact.append(active_parts.pop())
            active_parts.append(self._write(self._rows(parts_to_compact), version))
        self._manifest(version).create_text(json.dumps(active_parts))
        for part in self._own_parts - {*previous_parts, *active_parts}:
            (self.folder / part.name).delete()
            self._own_parts.remove(part)

    def superseded(self) -> list[Location]:
        """List data folders not referenced by the current manifest. This instance only ever deletes those it wrote."""
        active_names = {part.name for part in self._parts(self.version)}
        part_names = (f"data/{name}" for name in (self.folder / "data").names())
        return [self.folder / name for name in part_names if name not in active_names]

    def _write(self, rows: DataFrame, version: int) -> Part:
        name = f"data/{version:010d}-{uuid.uuid4().hex[:8]}"
        self._combine(rows).select(*self.schema.names).write.parquet(
            str(self.folder / name)
        )
        part = Part(name, self._rows([Part(name, 0)]).count())
        self._own_parts.add(part)
        return part

    def _manifest(self, version: int) -> Location:
        return self.folder / f"manifests/{version:010d}.json"

    def _parts(self, version: int) -> list[Part]:
        return (
            [Part(*entry) for entry in json.loads(self._manifest(version).read_text())]
            if version
            else []
        )

    def _rows(self, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return literal_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(str(self.folder / part.name) for part in parts)
        )


class ReplacingTable(KeyedTable):
    """A keyed table that supports upserts and deletes with last-write-wins semantics."""

    def __init__(self, folder: Location, schema: StructType, keys: Sequence[str]):
        metadata_fields = [
            StructField("_version", LongType()),
            StructField("_exists", BooleanType()),
        ]
        super().__init__(
            folder, StructType([*schema, *metadata_fields]), keys, self._latest
        )
        self.columns = schema.names

    def read(self, only: DataFrame | None = None) -> DataFrame:
        return super().read(only).filter("_exists").select(*self.columns)

    def replace(
        self,
        rows: DataFrame,
        changed_keys: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert ``rows`` and delete any keys in ``changed_keys`` that are absent from ``rows``."""
        version = self.version + 1 if version is None else version
        batch = rows.withColumn("_exists", lit(True))
        if changed_keys is not None:
            batch = batch.unionByName(
                changed_keys.select(*self.keys, lit(False).alias("_exists")), True
            )
        self.merge(batch.withColumn("_version", lit(version).cast("long")), version)

    def _latest(self, rows: DataFrame) -> DataFrame:
        value_columns = [name for name in self.columns if name not in self.keys]
        latest = rows.groupBy(*self.keys).agg(
            F.max(struct("_version", "_exists", *value_columns)).alias("row")
        )
        return latest.select(*self.keys, "row.*")
