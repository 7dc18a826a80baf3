"""Mixing sources to target weights, in words.

A source's target is its share of the mix by weight, but at most ``most_repeats``
times what it holds. The documents of a source are dealt into shards, which share
its target by their words. The mix consists of a fixed number of equal blocks, for
which all shards of all sources compete by the Sainte-Lague rule: a shard with
target t has the quotients t/1, t/3, t/5 and so on, and the highest quotients win a
block each.

A shard's documents form a ring in seeded random order. Its blocks are read off
that ring from a seeded starting point, round and round, so each document is
taken whole as often as the ring is passed, and two may be cut where reading
starts and ends. Reruns take the same words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import global_positions
from ledgerlens.session import write_intermediate, write_keyed

#: Words in a block. Single words let even a source of a few words reach its target.
BLOCK_WORDS = 1

#: Documents in a shard; bounds the rows that one window sorts.
SHARD_DOCUMENTS = 500

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Adds ``target`` to ``(source, weight, source_size)`` rows.

    Targets add up to all sizes. Where one exceeds ``most_repeats`` times its
    source's size it is cut to that, and the excess is shared among the others by
    weight, until none exceeds it. The rows are never gathered; each pass needs
    two sums. Weights must be positive.
    """
    most = F.col("source_size") * most_repeats
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    rate, cut = 0.0, None
    while True:
        full = F.lit(False) if cut is None else most <= F.col("weight") * rate
        capped, weight, count = sources.agg(
            F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight"))),
            F.count_if(full)).first()
        if not weight or count == cut:
            break
        rate, cut = (total - capped) / weight, count
    return sources.withColumn("target", F.least(most, F.col("weight") * rate).cast("double"))


def block_quotas(shards: DataFrame, blocks: int, seed: int = 11) -> DataFrame:
    """``place, shard, quota``: the blocks that each shard wins of ``blocks`` by highest quotients.

    ``shards`` has ``place, shard, due``; ``due`` is a shard's target. Ties go by a
    seeded hash. For n shards, rounding each one's share gives a sum within n/2 of
    the due number. So quotients above one bound surely win and those below another
    surely lose, and only the at most 2n quotients between them are ranked.
    """
    total, count = shards.agg(F.sum("due"), F.count(F.lit(1))).first()
    if not total or not blocks:
        return shards.select("place", "shard", F.lit(0).cast("long").alias("quota"))

    def won(due_blocks: float) -> Column:
        """Quotients of a shard that reach the one at which ``due_blocks`` are due in all."""
        return F.floor(F.col("due") * (max(due_blocks, 0) / total) + 0.5)

    # One block more on either side makes up for rounding errors.
    bounds, _ = write_intermediate(shards.where("due > 0").select(
        "place", "shard", "due", won(blocks - count / 2 - 1).alias("sure"), won(blocks + count / 2 + 1).alias("most")), "quotas")
    open_blocks = blocks - bounds.agg(F.sum("sure")).first()[0]
    rivals = bounds.where("most > sure").select("place", "shard", F.explode(
        F.sequence(F.col("sure") + 1, F.col("most"))).alias("nth"), (F.col("due") / (2 * F.col("nth") - 1)).alias("quotient"))
    ranked = global_positions(rivals, [F.desc("quotient"), F.xxhash64("place", "shard", F.lit(seed)), "place", "shard"],
                              name="rank")
    more = ranked.where(F.col("rank") < open_blocks).groupBy("place", "shard").agg(F.count(F.lit(1)).alias("more"))
    return bounds.join(more, ["place", "shard"], "left").select(
        "place", "shard", (F.col("sure") + F.coalesce("more", F.lit(0))).alias("quota"))


def mix_sources(sized: DataFrame, targets: DataFrame, seed: int = 11, block: int = BLOCK_WORDS,
                most_repeats: int = 3) -> DataFrame:
    """``row, id, size, source, source_size, target, start, taken`` for ``(row, id, source, size, print)`` rows.

    ``row`` is a key that no two rows share. ``print`` is a hash of the text, which
    places rows without an id and orders those that share one.

    ``targets`` holds ``source, place, source_size, documents, target`` for every source,
    null included; ``place`` numbers them. ``taken`` counts the words that the mix takes of a document,
    repeats counted, and ``start`` is how many of its words precede the first one
    taken when the rest of it is not taken as often.
    """
    rows = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "row", "id", "size", "print", sized["source"], "place", "source_size", "documents", "target")
    nameless = F.when(F.col("id").isNull(), F.col("print"))
    shard = F.pmod(F.xxhash64("id", nameless, F.lit(seed)), F.ceil(F.col("documents") / SHARD_DOCUMENTS))
    rows = rows.withColumn("shard", shard)
    shares = rows.groupBy("place", "shard").agg(
        F.try_divide(F.max("target") * F.sum("size"), F.max("source_size")).alias("due"))
    length = targets.agg(F.sum("target")).first()[0] or 0
    quotas = block_quotas(shares, round(length / block), seed)
    ring = Window.partitionBy("place", "shard")
    rows = (rows.withColumn("ring", F.sum("size").over(ring))
                .withColumn("end", F.sum("size").over(
                    ring.orderBy(F.xxhash64("id", nameless, F.lit(seed + 1)), "id", "print", "row")
                        .rowsBetween(Window.unboundedPreceding, 0)))
                .join(quotas, ["place", "shard"], "left"))
    words = F.least(F.coalesce("quota", F.lit(0)) * block, F.col("ring") * most_repeats)
    rows = (rows.withColumn("words", words)
                .withColumn("passes", F.when(F.col("ring") > 0, F.expr("words div ring")).otherwise(0))
                .withColumn("rest", F.col("words") - F.col("passes") * F.col("ring"))
                .withColumn("from", F.when(F.col("ring") > 0, F.pmod(
                    F.xxhash64("source", "shard", F.lit(seed + 2)), F.col("ring"))).otherwise(0))
                .withColumn("begin", F.col("end") - F.col("size")))

    def overlap(low: Column, high: Column) -> Column:
        return F.greatest(F.lit(0), F.least("end", high) - F.greatest("begin", low))

    stop = F.col("from") + F.col("rest")
    late, wrapped = overlap(F.col("from"), stop), overlap(F.lit(0), stop - F.col("ring"))
    return rows.select(
        "row", "id", "size", "source", "source_size", "target",
        F.when(late > 0, F.greatest(F.lit(0), F.col("from") - F.col("begin")))
         .otherwise(0).cast("long").alias("start"),
        (F.col("passes") * F.col("size") + late + wrapped).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: list[int], id_col: str = "doc_id",
                    text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Mixes all documents; see ``mix_sources`` for the columns, of which ``row`` is left out.

    Sources in code point order, null last, get ``weights`` in turn, over and
    over. A null text has no words. Ids may repeat or be null; each row counts for itself.
    """
    return _mixed(write_keyed(_sized(docs, id_col, text_col, source_col), "sizes", "row"), weights).drop("row")


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str, *others: Column) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"), F.xxhash64(text_col).alias("print"), *others)


def _mixed(sized: DataFrame, weights: list[int]) -> DataFrame:
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count(F.lit(1)).alias("documents"))
    placed = global_positions(totals, [F.col("source").asc_nulls_last()], name="place")
    given = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    ordered, _ = write_intermediate(placed.withColumn("weight", given), "sources")
    targets, _ = write_intermediate(source_targets(ordered), "targets")
    return mix_sources(sized, targets)


def mixed_texts(docs: DataFrame, weights: list[int], id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents of ``mixed_documents``, each as often as it is taken, with their own columns.

    A document taken two and a half times comes twice whole and once as the part
    taken, cut between words. Documents of which nothing is taken are left out.
    """
    rows = write_keyed(docs, "documents", "_mix_row")
    sized, _ = write_intermediate(_sized(rows, id_col, text_col, source_col, F.col("_mix_row").alias("row")), "sizes")
    mixed, part = _mixed(sized, weights), F.expr("taken % size")
    plan = mixed.where("taken > 0").select(
        F.col("row").alias("_mix_row"), F.col("start").alias("_mix_start"), part.alias("_mix_part"),
        F.explode(F.expr("sequence(1, cast(ceil(taken / size) as int))")).alias("_mix_copy"),
        F.floor(F.col("taken") / F.col("size")).alias("_mix_whole"))
    words = F.regexp_extract_all(text_col, F.lit(r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]*)"), F.lit(1))
    start, part = F.col("_mix_start").cast("int"), F.col("_mix_part").cast("int")
    head = F.greatest(F.lit(0), start + part - F.size(words))  # reading ended in the document it began in
    cut = F.array_join(F.concat(F.slice(words, F.lit(1), head), F.slice(words, start + 1, part)), "")
    text = F.when(F.col("_mix_copy") > F.col("_mix_whole"), cut).otherwise(F.col(text_col))
    return rows.join(plan, "_mix_row").select(*[text.alias(c) if c == text_col else c for c in docs.columns])
