"""Row positions made explicit: gapless sequence numbers and round labels.

Neither uses an unpartitioned window over the game table.  Sequence numbers
come from a range-partitioned sort whose partition sizes are summed on a
table with one row per partition; round labels need positions only inside
tournaments of a known size (at most 67 games), so larger groups are never
sorted into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedsight.session import cut_lineage

# Game counts of the bracket formats whose rounds can be labelled.
KNOWN_FORMATS = (63, 64, 66, 67)

# Rounds by r = n - position + 1 (1 is the final): upper bound of r, label.
ROUND_BOUNDS = [(1, "Championship"), (3, "F4"), (7, "E8"), (15, "S16"), (31, "R32"), (63, "R64")]
UNKNOWN_ROUND = "Unknown"
# Round order from the opening games to the final.
ROUND_ORDER = ["Play-In", "First Four", "R64", "R32", "S16", "E8", "F4", "Championship"]

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def gapless_sequence(df: DataFrame, order_cols: list[str], name: str) -> DataFrame:
    """Add ``name`` = 1..n without gaps in ``order_cols`` order.

    The sort is range-partitioned, so a hot value of the leading column is
    spread over many tasks.  The sorted frame is checkpointed so that the
    per-partition counts and the numbering see the same partitions; the
    offset table has one row per partition and is broadcast.  The order
    columns must identify rows uniquely for the result to be deterministic.
    """
    ordered = cut_lineage(df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols))
    tagged = (ordered.withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), _ROW_BITS)))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_row") + 1).cast("bigint"))
            .drop("_part", "_row", "_offset"))


def _round_label(n: Column, r: Column) -> Column:
    label = None
    for bound, text in ROUND_BOUNDS:
        label = F.when(r <= bound, F.lit(text)) if label is None else label.when(r <= bound, F.lit(text))
    return label.when(n == 64, F.lit("Play-In")).otherwise(F.lit("First Four"))


def label_rounds(games: DataFrame, group_cols: list[str], order_cols: list[str],
                 name: str = "Round", spread: int = 1 << 20) -> DataFrame:
    """Label each game's round from its position in its tournament.

    With n games in the group and position pos in ``order_cols`` order,
    r = n - pos + 1 picks the round; a group whose n is not a known format
    is 'Unknown' throughout.  Group sizes come from a partial aggregate.
    Positions are needed only in groups of a known format (at most 67
    rows); the rows of any other group are spread over up to ``spread``
    window partitions by a hash of their order columns, so an oversized
    group is split evenly across all tasks instead of landing in one.
    """
    sizes = games.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    known = F.col("_n").isin(*KNOWN_FORMATS)
    spread_key = F.when(known, F.lit(0)).otherwise(F.pmod(F.xxhash64(*order_cols), F.lit(spread)))
    w = Window.partitionBy(*group_cols, "_spread").orderBy(*order_cols)
    return (games.join(sizes, group_cols)
            .withColumn("_spread", spread_key)
            .repartition(*group_cols, "_spread")  # else the join's partitioning serves the window, and large groups stay whole
            .withColumn("_r", F.col("_n") - F.row_number().over(w) + 1)
            .withColumn(name, F.when(known, _round_label(F.col("_n"), F.col("_r"))).otherwise(F.lit(UNKNOWN_ROUND)))
            .drop("_n", "_spread", "_r"))


def round_depth(round_col: Column) -> Column:
    """1 for the opening round up to 8 for the final; null for Unknown."""
    mapping = F.create_map(*[x for i, r in enumerate(ROUND_ORDER, 1) for x in (F.lit(r), F.lit(i))])
    return mapping[round_col]
