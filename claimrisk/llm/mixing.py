"""Interleave sources to target weights with Pfair scheduling, using only DataFrame functions.

Each source is a stream of document blocks. With weight w, its block k (zero-based) is released at
slot floor(k / w) and is due before slot ceil((k + 1) / w). Every slot is assigned to the released block
with the earliest deadline, which keeps each source less than one block from its exact share at
every point in the mix (Baruah et al., "Proportionate Progress", 1996).

Release times and deadlines use the exact weights, for every source and over the whole mix. The
schedule is computed on narrow rows, and documents are joined to slots by their rank within their source.
"""

from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction
from math import lcm

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    raise_error,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from claimrisk.distributed.lookup import Lookup
from claimrisk.distributed.scratch import materialize, stash
from claimrisk.distributed.skew import HotKeys, get_shuffle_partitions
from claimrisk.distributed.windows import with_group_measures, running_sum
from claimrisk.llm.frames import unique_column_name, with_row_origin
from claimrisk.llm.scheduling import earliest_deadline_first

# A DataFrame of ``source`` and integer ``weight``, or a mapping whose weights may also be fractional.
# The source None covers all documents whose source is null or not listed.
Weights = DataFrame | Mapping[str | None, float]

SCHEDULE_COLUMNS = (
    "weight",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
)

_RANGES_PER_PARTITION = 4
_BLOCKS_PER_BATCH = 2**14
# A block index times the total weight can overflow a long.
_BIG_INTEGER_TYPE = "decimal(38, 0)"


def count_by_source(documents: DataFrame) -> DataFrame:
    """Return the natural weights: each ``source`` with its document count as ``weight``."""
    return materialize(documents.groupBy("source").agg(count("*").alias("weight")))


def temperature_weights(
    documents: DataFrame,
    exponent: float = 0.5,
    max_lift: float = 3.5,
    block_size: int = 4,
) -> DataFrame:
    """Compute weights that upsample small sources: an exponent of 1 keeps the natural mix, and 0 is uniform.

    No source is repeated more than ``max_lift`` times per epoch of the largest source, unless more is
    needed to fill one block. A weight below one block would lengthen the mix until other sources were exhausted.
    """
    counts_df = count_by_source(documents)
    size = col("weight")
    upsample_factor = least(
        F.pow(counts_df.agg(F.max(size)).scalar() / size, 1 - exponent), lit(max_lift)
    )
    return counts_df.select(
        "source",
        greatest(floor(size * upsample_factor), lit(block_size)).alias("weight"),
    )


def capped_weights(counts_df: DataFrame, times_mean: float = 2.0) -> DataFrame:
    """Cap the natural weight of each non-null source at a multiple of the mean source size.

    The null source may represent any number of unknown sources, so it is never capped.
    """
    cap = counts_df.agg(bround(times_mean * avg("weight")).cast("long")).scalar()
    return counts_df.select(
        "source", least("weight", when(col("source").isNotNull(), cap)).alias("weight")
    )


def total_weight(weights: DataFrame) -> int:
    """Sum the weights. At this mix length and a block size of 1, each source's position count equals its weight."""
    return int(weights.agg(F.sum("weight")).first()[0] or 0)


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    length: int | None = None,
    block_size: int = 4,
    max_epochs: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Return one row per position in the mix: the document's columns, followed by ``SCHEDULE_COLUMNS``.

    ``position`` is zero-based; the output is not sorted by it. A block is ``block_size`` documents,
    taken from its source in a random order determined by the seed and ``doc_id``. The mix has
    ``length`` positions, or by default runs until every document has appeared once. An exhausted source
    starts its next ``epoch``, and after ``max_epochs`` leaves its positions empty. ``weight`` is the
    source's share of the total, however small, and there may be any number of sources.

    Null and unlisted sources form one stream with the weight of the source None. Streams with no
    positive weight or no documents are excluded. Texts are only passed through, so they may be
    null, empty or long. Duplicate rows and rows without an id are each treated as separate
    documents. Deadline ties go to the source that sorts first. Empty input gives an empty mix.
    Existing columns named in ``SCHEDULE_COLUMNS`` are replaced.
    """
    if min(block_size, max_epochs) < 1:
        raise ValueError("The block size and the number of epochs must be positive")
    share_lookup = _build_share_lookup(documents.sparkSession, weights)
    documents = documents.drop(*SCHEDULE_COLUMNS)
    origin_col = unique_column_name(documents, "_origin")
    indexed_df = with_row_origin(documents, origin_col)
    sort_key = struct(
        xxhash64(lit(seed), "doc_id").alias("hash"),
        _content_hash(documents).alias("content"),
    )
    keyed_df = share_lookup.attach(
        indexed_df.select(
            col(origin_col).alias("origin"), _stream_key(), sort_key.alias("draw")
        )
    )
    stream = when(col("share").isNotNull(), col("stream")).otherwise("")
    ranked_df, sizes_df = _rank_within_streams(
        stash(keyed_df.select("origin", stream.alias("stream"), "draw"))
    )

    streams_df = materialize(share_lookup.attach(sizes_df, "inner").where("share > 0"))
    total_share = lit(streams_df.agg(F.sum("share")).first()[0] or 1).cast(
        _BIG_INTEGER_TYPE
    )
    if length is None:
        num_slots = (
            streams_df.agg(
                F.max(_deadline_slot(expr(f"(size - 1) div {block_size}"), total_share))
            ).first()[0]
            or 0
        )
    else:
        num_slots = _ceil_div(length, block_size)
    schedule_df = earliest_deadline_first(
        _generate_released_blocks(streams_df, total_share, num_slots),
        num_slots,
        ties="stream",
    )
    if length is None:
        length = block_size * (
            _find_first_avoidable_gap(schedule_df, block_size, max_epochs) or num_slots
        )

    positions_df = (
        ranked_df.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("number", expr("epoch * size + rank"))
        .withColumn("block", expr(f"number div {block_size}"))
        .join(schedule_df.drop("size").hint("merge"), ["stream", "block"])
        .withColumn("position", col("slot") * block_size + col("number") % block_size)
        .where(col("position") < length)
        .select(col("origin").alias(origin_col), *SCHEDULE_COLUMNS)
    )
    return indexed_df.join(positions_df.hint("merge"), origin_col).drop(origin_col)


def sort_by_position(mixed_df: DataFrame, length: int) -> DataFrame:
    """Sort a mix of known length by position. Unlike ``orderBy``, this needs no sampling pass to find range bounds."""
    num_partitions = get_shuffle_partitions(mixed_df.sparkSession)
    partition_id = expr(
        f"int(position div {_ceil_div(max(length, 1), num_partitions)})"
    )
    return mixed_df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "position"
    )


def _stream_key() -> Column:
    """Build a non-null join key that sorts like ``source``. A null source maps to the empty string."""
    return coalesce(concat(lit(":"), col("source").cast("string")), lit("")).alias(
        "stream"
    )


def _build_share_lookup(spark: SparkSession, weights: Weights) -> Lookup:
    """Map each ``stream`` to an integer ``share``, preserving the exact proportions of the weights."""
    if not isinstance(weights, DataFrame):
        exact_weights = [Fraction(str(weight)) for weight in weights.values()]
        if min(exact_weights, default=0) < 0:
            raise ValueError("Weights must not be negative")
        scale = lcm(*(weight.denominator for weight in exact_weights))
        int_weights = pa.array(
            [Decimal(int(weight * scale)) for weight in exact_weights],
            pa.decimal128(38, 0),
        )
        weights = spark.createDataFrame(
            pa.table(
                {"source": pa.array(list(weights), pa.string()), "weight": int_weights}
            )
        )
    error = raise_error(lit("Weights in a table must be whole and not negative"))
    share = when(
        expr("weight >= 0 AND weight % 1 = 0"), col("weight").cast(_BIG_INTEGER_TYPE)
    ).otherwise(error)
    return Lookup.of(
        weights.groupBy(_stream_key()).agg(F.sum(share).alias("share")), "stream"
    )


def _generate_released_blocks(
    streams_df: DataFrame, total_share: Column, num_slots: int
) -> DataFrame:
    """Generate every ``block`` released within ``num_slots`` slots, splitting large sources across tasks."""
    block = col("block")
    batch_start = col("first")
    num_blocks = col("count")
    batches_df = (
        streams_df.withColumn(
            "count",
            call_function(
                "div", col("share") * num_slots + total_share - 1, total_share
            ),
        )
        .where(num_blocks > 0)
        .withColumn(
            "first", explode(sequence(lit(0), num_blocks - 1, lit(_BLOCKS_PER_BATCH)))
        )
        .repartition(get_shuffle_partitions(streams_df.sparkSession), "stream", "first")
    )
    return batches_df.withColumn(
        "block",
        explode(
            sequence(
                batch_start, least(batch_start + _BLOCKS_PER_BATCH, num_blocks) - 1
            )
        ),
    ).select(
        "stream",
        "size",
        "block",
        (col("share").cast("double") / total_share.cast("double")).alias("weight"),
        _release_slot(block, total_share).alias("release"),
        _deadline_slot(block, total_share).alias("deadline"),
    )


def _find_first_avoidable_gap(
    schedule_df: DataFrame, block_size: int, max_epochs: int
) -> int | None:
    """Return the first empty slot after every document has been scheduled once, or None if there is none."""
    block_offset = col("block") * block_size
    last_required_slot = (
        schedule_df.where(block_offset < col("size")).agg(F.max("slot")).scalar()
    )
    gaps_df = schedule_df.where(
        (block_offset >= col("size") * max_epochs) & (col("slot") > last_required_slot)
    )
    return gaps_df.agg(F.min("slot")).first()[0]


def _release_slot(block: Column, total_share: Column) -> Column:
    return call_function("div", block * total_share, col("share"))


def _deadline_slot(block: Column, total_share: Column) -> Column:
    """Compute a block's deadline. Unlike ``div``, the cast raises an error if the result overflows a long."""
    numerator = (block + 1) * total_share + col("share") - 1
    return ((numerator - numerator % col("share")) / col("share")).cast("long")


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def _rank_within_streams(keyed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each ``origin`` with its ``stream``, stream ``size`` and zero-based ``rank``, plus a table of stream sizes.

    Streams are ranked in ranges of a seeded hash, so that no source has to fit in a single task.
    """
    range_bits = (
        _RANGES_PER_PARTITION * get_shuffle_partitions(keyed_df.sparkSession)
    ).bit_length()
    keyed_df = keyed_df.withColumn("range", shiftright("draw.hash", 64 - range_bits))
    stream_window = Window.partitionBy("stream")
    counts_df = keyed_df.groupBy("stream", "range").count()
    offset = F.sum("count").over(stream_window.orderBy("range")) - col("count")
    size = F.sum("count").over(stream_window)
    range_lookup = Lookup.of(
        counts_df.withColumns({"before": offset, "size": size}), "stream", "range"
    )
    # Only a heavily duplicated id can skew a range. Its duplicates are interchangeable, so any order is valid.
    hot_keys = HotKeys.find(keyed_df, ["stream", "range"])
    numbered_df = with_group_measures(
        keyed_df, hot_keys, ["draw", "origin"], in_range=running_sum(lit(1))
    )
    ranked_df = range_lookup.attach(numbered_df).select(
        "origin", "stream", "size", expr("before + in_range - 1").alias("rank")
    )
    return ranked_df, range_lookup.rows.where("before = 0").select("stream", "size")


def _content_hash(df: DataFrame) -> Column:
    """Hash a row's non-nested columns, to break ties deterministically across task retries."""
    nested_types = MapType | StructType | ArrayType | VariantType
    escaped_names = (
        field.name.replace("`", "``")
        for field in df.schema
        if not isinstance(field.dataType, nested_types)
    )
    return xxhash64(lit(0), *(f"`{name}`" for name in escaped_names))
