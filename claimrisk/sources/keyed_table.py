"""Merge-on-read Parquet tables that support upserts without a table format that provides MERGE.

Each upsert writes only its own rows, as a new version in the table's directory, so it is atomic
and its cost scales with the size of the change. The current version's metadata (``notes``) lists
the table's layers, newest first, and reads merge the delta layers over the oldest (base) layer.
A table supports only one writer at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number
from pyspark.sql.types import StructType

from claimrisk.distributed.key_filter import KeyFilter
from claimrisk.distributed.lookup import Lookup
from claimrisk.distributed.scratch import materialize
from claimrisk.sources.files import Location
from claimrisk.sources.literals import create_literal_df
from claimrisk.sources.pruning import build_range_filter
from claimrisk.sources.versions import (
    Version,
    get_committed_version,
    get_current_version,
    new_version,
)

_ROWS, _MERGED = "rows", "merged"


class MissingUpsertHistoryError(ValueError):
    """Raised when an upsert that a downstream table has not yet processed is no longer stored."""


@dataclass(frozen=True)
class BatchKeyLookup:
    """A batch's key filter and, if materialized, the base-layer candidate rows that may match it."""

    keys: KeyFilter
    candidates: DataFrame | None = None


@dataclass
class KeyedTable:
    """A stored table with a unique, non-null primary key made up of the ``keys`` columns.

    If ``clustered_by`` is set, layers are sorted by that column so that filters on it can skip most of the data.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: tuple[str, ...]
    clustered_by: str = ""
    max_layers: int = 12

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> "KeyedTable | None":
        """Return the keyed table at ``path``, or None if there is none."""
        version = get_current_version(spark, path)
        if version is None or "layers" not in version.notes:
            return None
        return cls(spark, path, version.notes["schema"], tuple(version.notes["keys"]))

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return self._head is not None

    def search(self, batch: DataFrame) -> BatchKeyLookup:
        """Look up the keys of ``batch`` once, for reuse by ``read_for`` and by the ``read`` after their upsert."""
        key_filter = _build_key_filter(batch, self.keys)
        return BatchKeyLookup(
            key_filter,
            (
                key_filter.stored_candidates(self._scan(self._layers()[-1]))
                if self.exists()
                else None
            ),
        )

    def read(self, upsert_lookup: BatchKeyLookup | None = None) -> DataFrame:
        """Return the current rows.

        ``upsert_lookup`` is the ``search`` result for exactly the keys of the latest upsert. It avoids
        a second lookup when that upsert is the only delta layer.
        """
        layers = self._layers()
        return self._read_whole(
            layers,
            (
                upsert_lookup
                if upsert_lookup and layers[:-1] == [self._head / _ROWS]
                else None
            ),
        )

    def read_for(
        self,
        batch: DataFrame,
        on: Sequence[str] = (),
        where: Column | str = "true",
        search: BatchKeyLookup | None = None,
    ) -> DataFrame:
        """Return the current rows that satisfy ``where`` and match a row of ``batch``.

        Rows are joined on the primary key unless ``on`` names other columns. Neither ``on`` nor ``where``
        may reference a value that an upsert can change. If the batch can be broadcast, no stored rows are
        shuffled; otherwise, few besides the matching ones are. A primary key join can reuse the batch's ``search``.
        """
        if not self.exists():
            return self.read()
        join_keys = on or self.keys
        search = search or BatchKeyLookup(_build_key_filter(batch, join_keys))
        key_filter = search.keys
        range_filter = (
            build_range_filter(key_filter.wanted.rows, self.clustered_by)
            if self.clustered_by in join_keys
            else "true"
        )
        *delta_dfs, base_df = (
            self._scan(layer).where(where).where(range_filter)
            for layer in self._layers()
        )
        candidates_df = (
            None if search.candidates is None else search.candidates.where(where)
        )
        return self._overlay(
            [
                *map(key_filter.matching, delta_dfs),
                key_filter.matching(base_df, candidates_df),
            ]
        )

    def upsert(self, df: DataFrame, **notes: object) -> None:
        """Insert the rows of ``df``, replacing stored rows with the same key. This is idempotent."""
        if self.clustered_by:
            df = (
                materialize(df)
                .repartitionByRange(self.clustered_by)
                .sortWithinPartitions(self.clustered_by)
            )
        parent_number, parent_name = (
            (self._head.number, self._head.name) if self._head else (0, None)
        )
        schema_ddl = (
            self.schema if isinstance(self.schema, str) else self.schema.toDDL()
        )
        notes |= {"schema": schema_ddl, "keys": self.keys, "parent": parent_name}
        with new_version(self.spark, self.path, parent_number, **notes) as version:
            df.write.parquet(version / _ROWS)
            layers = [version / _ROWS, *self._layers()]
            if len(layers) > self.max_layers:
                layers = self._merge_newest(layers, version / _MERGED)
            version.notes["layers"] = [
                layer.removeprefix(f"{self.path}/") for layer in layers
            ]
        self._head = version

    def add_unseen(self, df: DataFrame) -> None:
        """Insert the rows whose key is not yet in the table. Rows that share a key must be exact duplicates."""
        new_df = materialize(df.distinct())
        if self.exists():
            new_df = materialize(
                new_df.join(self.read_for(new_df), list(self.keys), "left_anti")
            )
        if not new_df.isEmpty():
            self.upsert(new_df)

    def follow(
        self, source: "KeyedTable", transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the rows upserted into ``source`` since the last call, and upsert the result.

        The last processed source version is committed atomically with the rows, and each source version
        references its parent. Each source upsert is therefore applied exactly once, even after an
        interrupted run. Raises ``MissingUpsertHistoryError`` if an unprocessed version has been removed.
        """
        last_processed = self._head and self._head.notes.get("followed_to")
        version_name = source._head and source._head.name
        pending_versions = []
        while version_name != last_processed:
            version = version_name and get_committed_version(
                self.spark, source.path, version_name
            )
            if not version:
                raise MissingUpsertHistoryError(
                    f"{self.path} has not seen all upserts of {source.path}, and some are gone"
                )
            pending_versions.append(version)
            version_name = version.notes["parent"]
        if pending_versions:
            changes_df = source._scan(
                *(version / _ROWS for version in pending_versions)
            )
            self.upsert(transform(changes_df), followed_to=pending_versions[0].name)

    @cached_property
    def _head(self) -> Version | None:
        """The current version. Caching is safe because the single writer updates it on each commit."""
        return get_current_version(self.spark, self.path)

    def _layers(self) -> list[str]:
        return (
            [f"{self.path}/{layer}" for layer in self._head.notes["layers"]]
            if self._head
            else []
        )

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _merge_newest(self, layers: list[str], output_path: str) -> list[str]:
        """Compact the newest layers into one and return the updated layer paths.

        Compaction stops at the first layer more than twice the size of all newer ones combined, so that
        small upserts never rewrite a large table.
        """
        sizes = [Location(self.spark, layer).total_bytes() for layer in layers]
        num_to_compact = next(
            (n for n in range(2, len(layers)) if sizes[n] > 2 * sum(sizes[:n])),
            len(layers),
        )
        self._read_whole(layers[:num_to_compact]).write.parquet(output_path)
        return [output_path, *layers[num_to_compact:]]

    def _read_whole(
        self, layers: list[str], delta_lookup: BatchKeyLookup | None = None
    ) -> DataFrame:
        """Merge unfiltered layers like ``_overlay``, letting most unchanged base-layer rows bypass the join."""
        layer_dfs = [self._scan(layer) for layer in layers]
        if len(layer_dfs) < 2:
            return self._overlay(layer_dfs)
        if delta_lookup is None:
            delta_lookup = BatchKeyLookup(
                KeyFilter(
                    Lookup.of_stored(
                        self._scan(*layers[:-1]).select(*self.keys), *self.keys
                    )
                )
            )
        return self._newest_per_key(layer_dfs[:-1]).unionByName(
            delta_lookup.keys.others(layer_dfs[-1], delta_lookup.candidates)
        )

    def _overlay(self, layer_dfs: list[DataFrame]) -> DataFrame:
        """Merge layers, keeping the latest row per key.

        The base layer is usually by far the largest, so it is only anti-joined against the delta keys.
        """
        if not layer_dfs:
            return create_literal_df(self.spark, [], self.schema)
        *delta_dfs, base_df = layer_dfs
        if not delta_dfs:
            return base_df
        changes_df = self._newest_per_key(delta_dfs)
        return changes_df.unionByName(
            base_df.join(changes_df, list(self.keys), "left_anti")
        )

    def _newest_per_key(self, layer_dfs: list[DataFrame]) -> DataFrame:
        if len(layer_dfs) == 1:
            return layer_dfs[0]
        combined_df = reduce(
            DataFrame.union,
            (df.withColumn("_age", lit(age)) for age, df in enumerate(layer_dfs)),
        )
        rank = row_number().over(Window.partitionBy(*self.keys).orderBy("_age"))
        return (
            combined_df.withColumn("_rank", rank)
            .where(col("_rank") == 1)
            .drop("_age", "_rank")
        )


def _build_key_filter(batch: DataFrame, columns: Sequence[str]) -> KeyFilter:
    return KeyFilter(Lookup.of(batch.select(*columns).distinct(), *columns))
