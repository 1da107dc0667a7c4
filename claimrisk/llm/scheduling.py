"""Distributed earliest-deadline-first (EDF) scheduling that avoids iterating over slots sequentially.

Blocks are ranked by deadline, and a block never waits for a lower-priority one. The slots used by
the higher-priority half therefore depend only on its release times: they are the slots in which its
queue is non-empty, which a running sum identifies. The other half gets the remaining slots, and both
halves are split recursively. Each split resolves one more bit of the rank assigned to a slot.

All splitting happens within tasks, so the number of shuffles does not grow with the schedule. The
high bits, which identify a band of ranks, are resolved per time partition, given the backlog at the
start of that partition. The low bits are then resolved per band.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    getbit,
    lag,
    least,
    lit,
    shiftleft,
    shiftright,
    when,
)

from claimrisk.distributed.scratch import stash
from claimrisk.distributed.skew import get_shuffle_partitions
from claimrisk.distributed.windows import with_global_row_number

# Each task processes 2 ** TASK_BITS slots at a time. This affects only partitioning, never the resulting schedule.
TASK_BITS = 15


def earliest_deadline_first(blocks: DataFrame, num_slots: int, ties: str) -> DataFrame:
    """Return the blocks scheduled within ``num_slots`` slots, each with its zero-based ``slot``.

    Each slot is assigned to the block with the earliest ``deadline`` among those whose ``release`` time is reached.
    The tie-breaker column ``ties`` must be unique among blocks with equal deadlines; the lowest value goes first.
    """
    ranked = stash(
        with_global_row_number(blocks, ["deadline", ties], "urgency").withColumn(
            "urgency", col("urgency") - 1
        )
    )
    released = ranked.where(col("release") < num_slots)
    release_events = released.selectExpr(
        "urgency", "release AS time", "false AS is_slot", "1L AS blocks"
    )
    events = release_events.union(
        blocks.sparkSession.range(num_slots).selectExpr("0L", "id", "true", "0L")
    )
    # An idle slot ends up with all bits set, which does not match any block's rank.
    num_ranks = ranked.count()
    num_bits = num_ranks.bit_length()
    # For very large schedules, tasks span the square root of the size so that queues never greatly outnumber slots.
    num_low_bits = max(TASK_BITS, (num_bits + 1) // 2)
    if num_bits > num_low_bits:
        high_bits = range(num_low_bits, num_bits)
        backlogs = stash(
            _compute_backlogs(
                _resolve_priority_bits(events, "time", num_low_bits, high_bits),
                num_low_bits,
                num_slots,
                num_ranks,
            )
        )
        banded = _resolve_priority_bits(
            events.union(backlogs), "time", num_low_bits, high_bits
        )
        events = release_events.union(stash(banded.where("is_slot").drop("part")))
    events = _resolve_priority_bits(
        events, "urgency", num_low_bits, range(min(num_low_bits, num_bits))
    )
    assignments = events.where("is_slot").select("urgency", col("time").alias("slot"))
    return stash(ranked.join(assignments.hint("merge"), "urgency").drop("urgency"))


def _resolve_priority_bits(
    events: DataFrame, partition_col: str, part_bits: int, bits: range
) -> DataFrame:
    """Partition events by ranges of ``partition_col`` and resolve ``bits`` of each slot's urgency per ``part``."""
    num_partitions = get_shuffle_partitions(events.sparkSession)
    events = events.withColumn(
        "part", shiftright(partition_col, part_bits)
    ).repartition(num_partitions, "part")
    for bit in reversed(bits):
        events = _resolve_priority_bit(events, bit)
    return events


def _resolve_priority_bit(events: DataFrame, bit: int) -> DataFrame:
    """Set ``bit`` on each slot that has no higher-priority block waiting.

    These are the slots where the running sum of higher-priority releases minus slots reaches a new minimum.
    """
    step = when(col("is_slot"), -1).otherwise(
        col("blocks") * (1 - getbit("urgency", lit(bit)))
    )
    running_window = (
        Window.partitionBy("part", "group")
        .orderBy("time", "is_slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_balance = (
        events.withColumns({"group": shiftright("urgency", bit + 1), "step": step})
        .withColumn("balance", F.sum("step").over(running_window))
        .withColumn("lowest", F.min(expr("balance - step")).over(running_window))
    )
    urgency = col("urgency") + shiftleft(expr("balance < lowest").cast("long"), bit)
    return with_balance.select(
        urgency.alias("urgency"), "time", "is_slot", "blocks", "part"
    )


def _compute_backlogs(
    local_schedules: DataFrame, part_bits: int, num_slots: int, num_ranks: int
) -> DataFrame:
    """Return each band's backlog at the start of each time partition, as one release event with a ``blocks`` count.

    ``local_schedules`` holds each partition's schedule assuming no initial backlog. A band and all preceding bands
    form one queue, which shrinks by the slots they leave free in a partition and grows by the blocks left unscheduled.
    """
    num_parts = (num_slots >> part_bits) + 1
    num_bands = (num_ranks >> part_bits) + 1
    part_size = 1 << part_bits
    part_band_grid = local_schedules.sparkSession.range(
        num_parts * num_bands
    ).selectExpr(f"id div {num_bands}", f"id % {num_bands}", "boolean(NULL)")
    counts = (
        local_schedules.select(
            "part", shiftright("urgency", part_bits).alias("band"), "is_slot"
        )
        .union(part_band_grid)
        .groupBy("part", "band")
        .agg(
            count_if(~col("is_slot")).alias("released"),
            count_if("is_slot").alias("served"),
        )
    )
    band_window = Window.partitionBy("part").orderBy("band")
    prior_parts_window = (
        Window.partitionBy("band")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    queues = (
        counts.where(col("band") < num_bands)
        .withColumns(
            {
                "change": F.sum("released").over(band_window) - part_size,
                "free": part_size - F.sum("served").over(band_window),
            }
        )
        .withColumn("start", coalesce(F.sum("change").over(prior_parts_window), lit(0)))
        .withColumn(
            "waiting",
            col("start")
            - least(F.min(expr("start - free")).over(prior_parts_window), lit(0)),
        )
    )
    return queues.select(
        shiftleft("band", part_bits).alias("urgency"),
        shiftleft("part", part_bits).alias("time"),
        lit(False).alias("is_slot"),
        (col("waiting") - lag("waiting", 1, 0).over(band_window)).alias("blocks"),
    ).where("blocks > 0")
