"""Pack documents into training sequences with an island-model grouping genetic algorithm.

Pieces are sorted by length and assigned round-robin to lots (batches of bounded size), so every lot
has the length distribution of the whole corpus and packs about as efficiently. Each lot is evolved
on several islands, each a separate Spark group. Between epochs, a shuffle migrates each island's
best packing to the next island in a ring topology. The search shuffles only lengths and bin
indices; token ids are joined back at the end.

Pieces that are already ordered, such as a mix of sources, are split into contiguous lots instead,
so the sequences preserve that order.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
)

from claimrisk.distributed.skew import get_shuffle_partitions
from claimrisk.distributed.windows import with_global_row_number
from claimrisk.llm.bin_evolution import Island
from claimrisk.llm.frames import (
    Columns,
    map_groups,
    unique_column_name,
    with_row_origin,
)

_POPULATION_SCHEMA = "lot long, island int, lengths array<int>, packing array<int>, bins int, evenness long"


@dataclass(frozen=True)
class EvolutionSettings:
    """Search budget for each lot of ``lot_pieces`` pieces. ``generations`` is per island and epoch."""

    lot_pieces: int = 4_096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 12
    seed: int = 42


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    evolution: EvolutionSettings = EvolutionSettings(),
    order: str = "",
) -> DataFrame:
    """Assign each piece from ``tokenize_into_pieces`` a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    No sequence exceeds ``capacity``, and no lot uses more sequences than best-fit decreasing would.
    Every row is assigned exactly once, including duplicates and rows with a null id. Ties in length
    are broken by id, so the result is independent of partitioning. Empty input gives empty output.
    Existing ``sequence_id`` and ``offset`` columns are overwritten; other columns pass through.

    If ``order`` names a column, ``sequence_id`` increases with it: each sequence is ordered by its
    first piece, and its other pieces move earlier by less than one lot. Sequence ids may have gaps.
    """
    row_id_col = unique_column_name(pieces, "_piece_row")
    pieces = with_row_origin(pieces.drop("sequence_id", "offset"), row_id_col)
    keyed = pieces.select(
        row_id_col,
        "length",
        "doc_id",
        "piece",
        *([col(order).alias("turn")] if order else []),
    )
    numbered = with_global_row_number(
        keyed, ["turn" if order else "length", "doc_id", "piece", row_id_col], "n"
    )
    positions = numbered.select(row_id_col, "length", (col("n") - 1).alias("place"))
    short = positions.where(col("length") < capacity)
    sequences = (
        _assign_sequences_contiguous if order else _assign_sequences_round_robin
    )(short, capacity, evolution)
    # A full-length piece is its own sequence, with its position as the id.
    # All other ids are positions of short pieces, so they cannot collide.
    assigned = positions.join(sequences, "place", "left").withColumn(
        "sequence_id", coalesce("sequence_id", "place")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        "place" if order else desc("place")
    )
    offset = F.sum("length").over(sequence_window) - col("length")
    return pieces.join(
        assigned.select(row_id_col, "sequence_id", offset.alias("offset")), row_id_col
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def run_epoch(
    arrivals: pa.Table, capacity: int, evolution: EvolutionSettings, epoch: int
) -> Columns:
    """Evolve one island for an epoch. Return its population plus a copy of its best packing keyed to the next island."""
    lot = arrivals["lot"][0].as_py()
    island_id = arrivals["island"][0].as_py()
    lengths = arrivals["lengths"].drop_null()[0].values.to_numpy()
    # Row order is nondeterministic, so sort to make a retried task produce the same offspring.
    initial_population = sorted(
        (packing.values.to_numpy() for packing in arrivals["packing"].drop_null()),
        key=bytes,
    )
    island = Island(
        lengths,
        capacity,
        np.random.default_rng([evolution.seed, lot, island_id, epoch]),
    )
    population = island.evolve(
        initial_population, evolution.population, evolution.generations
    )
    output_packings = [*population, population[0]]
    bins, evenness = zip(*map(island.cost, output_packings), strict=True)
    return {
        "lot": [lot] * len(output_packings),
        "island": [island_id] * len(population) + [(island_id + 1) % evolution.islands],
        "lengths": [lengths] + [None] * len(population),
        "packing": [packing.astype(np.int32) for packing in output_packings],
        "bins": bins,
        "evenness": evenness,
    }


def _assign_sequences_round_robin(
    short: DataFrame, capacity: int, evolution: EvolutionSettings
) -> DataFrame:
    """Map each ``place`` to a ``sequence_id`` using round-robin lots.

    Item i of a lot is at position ``i * num_lots + lot``, and bins map to sequence ids the same way.
    """
    num_lots = max(1, ceil(short.count() / evolution.lot_pieces))
    items = _evolve_bins(
        short.withColumn("lot", col("place") % num_lots), num_lots, capacity, evolution
    )
    return items.selectExpr(
        f"item * {num_lots}L + lot AS place", f"bin * {num_lots}L + lot AS sequence_id"
    )


def _assign_sequences_contiguous(
    short: DataFrame, capacity: int, evolution: EvolutionSettings
) -> DataFrame:
    """Map each ``place`` to a ``sequence_id`` using contiguous lots. A sequence's id is its lowest ``place``."""
    num_lots = (short.agg(F.max("place")).first()[0] or 0) // evolution.lot_pieces + 1
    short = short.withColumn("lot", expr(f"place div {evolution.lot_pieces}"))
    item_index = (
        row_number().over(Window.partitionBy("lot").orderBy("length", "place")) - 1
    )
    items = short.select("place", "lot", item_index.alias("item"))
    binned = items.join(
        _evolve_bins(short, num_lots, capacity, evolution).hint("merge"),
        ["lot", "item"],
    )
    return binned.select(
        "place",
        F.min("place").over(Window.partitionBy("lot", "bin")).alias("sequence_id"),
    )


def _evolve_bins(
    short: DataFrame, num_lots: int, capacity: int, evolution: EvolutionSettings
) -> DataFrame:
    """Return the ``bin`` for each ``lot`` and ``item``, where ``item`` is a piece's zero-based rank by length in its lot."""
    by_lot = short.groupBy("lot")
    populations = by_lot.agg(
        sort_array(collect_list(col("length").cast("int"))).alias("lengths")
    ).select(
        "*",
        explode(sequence(lit(0), lit(evolution.islands - 1))).alias("island"),
        lit(None).cast("array<int>").alias("packing"),
    )
    # Set the partition count explicitly, or AQE would coalesce these small but CPU-heavy partitions.
    num_partitions = min(
        num_lots * evolution.islands, get_shuffle_partitions(short.sparkSession)
    )
    for epoch in range(evolution.epochs):
        islands = populations.repartition(num_partitions, "lot", "island")
        populations = map_groups(
            islands,
            ["lot", "island"],
            run_epoch,
            _POPULATION_SCHEMA,
            capacity,
            evolution,
            epoch,
        )
    best = populations.groupBy("lot").agg(
        F.min(struct("bins", "evenness", "packing")).alias("best")
    )
    return best.select("lot", posexplode("best.packing").alias("item", "bin"))
