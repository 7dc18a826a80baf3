"""Shards of near-equal size, cut by sampled splitters, with equal texts together.

Texts that fill a good part of a shard are placed first, the largest into the
emptiest shard. All other records are ordered by a hash of their text, so equal
texts lie side by side. Keys are drawn with a chance in proportion to record size,
and quantiles of the draw split the key space into many ranges of about equal size.
Exact sizes of all ranges then place each text where the shards still have room.
Only a text whose copies exceed a whole shard is subdivided, by record. No shard or
text is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import write_intermediate, write_keyed

#: Ranges for each shard, keys drawn for each range, and records that a range may hold.
RANGES_PER_SHARD = 32
DRAWN_PER_RANGE = 16
RANGE_RECORDS = 100_000
MOST_RANGES = 1 << 15


def _split_points(rows: DataFrame, ranges: int, total: int) -> list[int]:
    """Boundaries between ``ranges`` ranges, from a size-weighted sample of keys."""
    step = max(1.0, total / (ranges * DRAWN_PER_RANGE))
    chance = F.pmod(F.xxhash64("id", "key", F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    times = F.floor(F.col("size") / step + chance).cast("long")
    drawn = rows.select("key", times.alias("times")).where("times > 0")
    points = drawn.agg(F.percentile("key", [i / ranges for i in range(1, ranges)],
                                    F.col("times"))).first()[0]
    return sorted({int(p) for p in points or []})


def _range_of(key: Column, points: list[int]) -> Column:
    """How many of the sorted ``points`` are at most ``key``, by binary search."""
    steps = len(points).bit_length()
    padded = F.lit(points + [None] * ((1 << steps) - len(points))).cast("array<bigint>")

    def narrowed(found: Column, step: int) -> Column:
        return found + F.when(F.get(padded, found + (step - 1)) <= key, step).otherwise(0)

    return F.aggregate(F.lit([1 << s for s in reversed(range(steps))] or [1]), F.lit(0), narrowed)


def _large_texts(rows: DataFrame, shards: int, total: int) -> DataFrame:
    """``key, bytes, pieces, home`` of texts too large for a range.

    ``home`` is the shard of all copies, or null where they exceed a shard. There are
    at most ``RANGES_PER_SHARD`` such texts for each shard, and one for each
    ``RANGE_RECORDS`` records, so one row can hold their sizes.
    """
    due = max(total, 1) / shards
    texts = rows.groupBy("key").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("copies"))
    large, _ = write_intermediate(texts.where(
        (F.col("bytes") * RANGES_PER_SHARD > due) | (F.col("copies") > RANGE_RECORDS)).select(
        "key", "bytes", F.ceil(F.col("copies") / RANGE_RECORDS).alias("pieces"),
        ((F.col("bytes") > due) & (F.col("copies") > 1)).alias("split")), "large_texts")

    def deal(state: Column, text: Column) -> Column:
        emptiest = state["loads"][0]
        filled = F.struct((emptiest["load"] + text["bytes"]).alias("load"), emptiest["shard"].alias("shard"))
        return F.struct(
            F.sort_array(F.array_append(F.slice(state["loads"], 2, shards), filled)).alias("loads"),
            F.array_append(state["homes"], emptiest["shard"]).alias("homes"))

    none = F.struct(
        F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(
            F.lit(0).cast("long").alias("load"), s.alias("shard"))).alias("loads"),
        F.array().cast("array<int>").alias("homes"))
    whole = large.where("not split").agg(F.sort_array(F.collect_list(F.struct("bytes", "key")), False).alias("texts"))
    homes = whole.select("texts", F.aggregate("texts", none, deal)["homes"].alias("homes")).select(
        F.explode(F.arrays_zip("texts", "homes")).alias("text")).select("text.texts.key", F.col("text.homes").alias("home"))
    return write_intermediate(large.join(homes, "key", "left").drop("split"), "homes")[0]


def _room(large: DataFrame, shards: int, total: int) -> list[int]:
    """Where each shard but the last ends, when the other records fill all shards to one level."""
    placed = large.where("home is not null").groupBy(F.col("home").alias("shard")).agg(F.sum("bytes").alias("load"))
    loads, _ = write_intermediate(large.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard")).join(
        placed, "shard", "left").select("shard", F.coalesce("load", F.lit(0)).alias("load")), "loads")
    rest = total - loads.agg(F.sum("load")).first()[0]
    lower = Window.orderBy("load", "shard").rowsBetween(Window.unboundedPreceding, 0)
    level = loads.select(((F.sum("load").over(lower) + rest) / F.row_number().over(
        Window.orderBy("load", "shard"))).alias("level")).agg(F.min("level")).first()[0]
    end = F.sum(F.greatest(F.lit(0.0), level - F.col("load"))).over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, 0))
    return [round(r.end) for r in loads.select("shard", end.alias("end")).orderBy("shard").collect()][:-1]


def shard_records(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  overhead: int = 16) -> DataFrame:
    """``id_col, size, text_crc32, shard, slot`` of every record.

    ``size`` is the UTF-8 length of the text plus ``overhead`` bytes. Shards are
    numbered from 0, and slots from 0 without gaps in each shard. A null text has
    no bytes, and the checksum of no bytes, 0; it counts as equal to an empty one.
    Equal texts share a shard, unless together they are larger than one. Ids may
    repeat or be null; each row has its own slot.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = write_keyed(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"), F.xxhash64(text).alias("key")), "records", "row")
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = min(MOST_RANGES, max(shards * RANGES_PER_SHARD, count // RANGE_RECORDS))
    large = _large_texts(rows, shards, total)
    points = _split_points(rows.join(large, "key", "left_anti"), ranges, total)

    # A large text is a range of its own, numbered -1 and told apart by its key; its pieces have a bounded length.
    is_large, place = F.col("pieces").isNotNull(), ["range", "large", "piece"]
    rows = rows.join(large.drop("bytes"), "key", "left").select(
        "id", "row", "size", "crc", "key", "home",
        F.when(is_large, -1).otherwise(_range_of(F.col("key"), points)).alias("range"),
        F.when(is_large, F.col("key")).otherwise(0).alias("large"),
        F.when(is_large, F.pmod("row", "pieces")).otherwise(0).alias("piece"),
        F.when(is_large, F.col("row")).otherwise(0).alias("apart"))

    sums = rows.where("home is null").groupBy(*place).agg(F.sum("size").alias("bytes"))
    before = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    starts, _ = write_intermediate(sums.select(
        *place, F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start")), "starts")
    through = F.sum("size").over(Window.partitionBy(*place).orderBy("key", "apart"))
    free = _range_of(F.col("start") + F.col("through") - 1, _room(large, shards, total))
    placed = rows.withColumn("through", through).join(starts, place, "left").withColumn(
        "shard", F.coalesce("home", free).cast("int"))

    sizes = placed.groupBy("shard", *place).agg(F.count(F.lit(1)).alias("records"))
    ahead = Window.partitionBy("shard").orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    offsets, _ = write_intermediate(sizes.select(
        "shard", *place, F.coalesce(F.sum("records").over(ahead), F.lit(0)).alias("offset")), "offsets")
    own = F.row_number().over(Window.partitionBy(*place, "shard").orderBy("key", "id", "row")) - 1
    return (placed.withColumn("own", own).join(offsets, ["shard", *place])
                  .select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
                          (F.col("offset") + F.col("own")).cast("long").alias("slot")))
