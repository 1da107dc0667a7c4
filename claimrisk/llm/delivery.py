"""Multi-hop shuffle of binary payloads between any number of tasks, avoiding one payload per pair of tasks.

A sender splits each load into at most ``fan_out`` payloads. With more targets than that, each payload
covers a range of targets, and relay tasks merge their input and split it into narrower ranges, as in a
butterfly network. This keeps payloads large at any scale, at the cost of one extra shuffle per hop.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from claimrisk.llm.arrays import iter_bounded_slices, group_indices_by_value
from claimrisk.llm.frames import Columns, map_batches
from claimrisk.llm.parcels import pack, unpack

_PAYLOAD_SCHEMA = "target int, items long, parcel binary"
_ITEMS_PER_BATCH = 1_000_000


class Load(NamedTuple):
    """Items to shuffle: each item's target partition, and a function that serializes the items at sorted indices."""

    targets: np.ndarray
    packed: Callable[[np.ndarray], bytes]

    @classmethod
    def of_table(cls, table: np.ndarray) -> "Load":
        """Build a load from an int64 matrix with one column per item and the targets in its first row."""
        return cls(table[0], lambda indices: pack(*table.take(indices, axis=1)))


PayloadBuilder = Callable[[Iterator[pa.RecordBatch]], Iterator[Load]]
PayloadMerger = Callable[[Sequence[bytes]], Load]


def unpack_table(parcels: Sequence[bytes]) -> np.ndarray:
    """Deserialize payloads produced by ``Load.of_table`` into a single matrix."""
    return np.hstack([unpack(payload) for payload in parcels])


def reload_table(parcels: Sequence[bytes]) -> Load:
    """Merge payloads produced by ``Load.of_table`` into a single ``Load``."""
    return Load.of_table(unpack_table(parcels))


@dataclass(frozen=True)
class PayloadShuffle:
    """Routes payloads to target partitions numbered from 0."""

    targets: int
    fan_out: int

    @property
    def spans(self) -> list[int]:
        """The number of consecutive targets that share a payload at each hop. The last is always 1."""
        num_hops = next(n for n in count(1) if self.fan_out**n >= self.targets)
        branching_factor = next(n for n in count(1) if n**num_hops >= self.targets)
        return [branching_factor**hop for hop in reversed(range(num_hops))]

    def parcels(
        self, df: DataFrame, build: PayloadBuilder, merge: PayloadMerger = reload_table
    ) -> DataFrame:
        """Run ``build`` on the batches of ``df`` and return rows of ``target``, ``items`` (a count) and ``parcel``.

        Items from the same load with the same target stay together and in order.
        """

        def relay(batches: Iterator[pa.RecordBatch]) -> Iterator[Load]:
            return (merge(payloads) for _, payloads in iter_payloads_by_target(batches))

        spans = self.spans
        payload_df = map_batches(
            df, partial(self._cut, build, spans[0]), _PAYLOAD_SCHEMA
        )
        for span, next_span in zip(spans, spans[1:]):
            # Pick the relay within the span by source partition id, so a retried task routes its items identically.
            routed_df = payload_df.withColumn(
                "relay", col("target") + spark_partition_id() % span
            )
            payload_df = map_batches(
                self.gather(routed_df, "relay"),
                partial(self._cut, relay, next_span),
                _PAYLOAD_SCHEMA,
            )
        return payload_df

    def gather(self, parcels: DataFrame, by: str = "target") -> DataFrame:
        """Repartition the payloads so that each target has its own partition."""
        return parcels.repartitionById(self.targets, by)

    def _cut(
        self, build: PayloadBuilder, span: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for targets, serialize in build(batches):
            # Downcast because NumPy sorts small integer types in linear time.
            indices_by_span = dict(
                group_indices_by_value(
                    (targets // span).astype(np.min_scalar_type(self.targets))
                )
            )
            yield {
                "target": [span_index * span for span_index in indices_by_span],
                "items": list(map(len, indices_by_span.values())),
                "parcel": list(map(serialize, indices_by_span.values())),
            }


def iter_payloads_by_target(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield ``(target, payloads)`` in chunks with a bounded item count. A target may appear more than once."""
    for batch in batches:
        for target, rows in group_indices_by_value(batch["target"].to_numpy()):
            for chunk in iter_bounded_slices(
                batch["items"].to_numpy()[rows], _ITEMS_PER_BATCH
            ):
                yield target, batch["parcel"].take(rows[chunk]).to_pylist()
