"""Order statistics that stay distributed.

A window over a whole table, or over one very large group, runs in a single
task. The helpers here avoid that where a table is large:

* ``cumulative_weights`` computes running sums in value order. Rows are cut
  into value buckets at approximate quantile boundaries of their group; the
  window runs per (group, bucket), and each bucket adds the exact total of the
  buckets below it, taken from a small table of bucket totals.
* ``exact_quantiles`` pre-aggregates to one row per distinct value with its
  count, so a hot group shuffles counts of values rather than rows, then reads
  the order statistics off the running counts.
* ``global_positions`` numbers rows in a total order using Spark's range
  partitioned sort plus per-partition offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import write_intermediate

#: Rows that one window task sorts for running sums, about, and most value buckets of a group.
BUCKET_ROWS = 1_000_000
MOST_BUCKETS = 10_000


def bucket_count(rows: int, bucket_rows: int = BUCKET_ROWS) -> int:
    """Value buckets for a table of ``rows`` rows."""
    return max(1, min(MOST_BUCKETS, -(-rows // bucket_rows)))


def _bucket_of(value: Column, bounds: Column, buckets: int) -> Column:
    """How many of the sorted ``bounds`` lie below ``value``, by binary search."""
    steps = F.lit([1 << s for s in reversed(range(buckets.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda found, step: found + F.when(
        F.get(bounds, found + step - 1) < value, step).otherwise(0))


def cumulative_weights(df: DataFrame, by: Sequence[str], order: str,
                       weights: Sequence[str], bucket_rows: int = BUCKET_ROWS,
                       prefix: str = "cum_") -> DataFrame:
    """Add ``prefix + w`` = sum of ``w`` over rows of the group with order <= this.

    ``df`` must hold one row per (``by``, ``order``) value, as produced by a
    grouped count; ``order`` must be numeric or a date. Its rows are counted
    first to choose the number of buckets, so pass a table that is written.
    """
    by = list(by)
    through = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = bucket_count(df.count(), bucket_rows)
    if buckets == 1:
        return df.select("*", *[F.sum(w).over(through.partitionBy(*by).orderBy(order)).alias(prefix + w)
                                for w in weights])
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*by).agg(
        F.percentile_approx(F.col(order), probs, 10000).alias("_bounds"))
    x = df.join(bounds, by) if by else df.crossJoin(bounds)
    x = x.withColumn("_bucket", _bucket_of(F.col(order), F.col("_bounds"), buckets)).drop("_bounds")
    inner = through.partitionBy(*by, "_bucket").orderBy(order)
    for w in weights:
        x = x.withColumn(f"_in_{w}", F.sum(w).over(inner))
    totals = x.groupBy(*by, "_bucket").agg(*[F.sum(w).alias(f"_bt_{w}") for w in weights])
    below = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_bucket",
        *[F.coalesce(F.sum(f"_bt_{w}").over(below), F.lit(0)).alias(f"_off_{w}")
          for w in weights])
    x = x.join(offsets, by + ["_bucket"])
    for w in weights:
        x = x.withColumn(prefix + w, F.col(f"_off_{w}") + F.col(f"_in_{w}"))
    return x.drop("_bucket", *[f"_in_{w}" for w in weights],
                  *[f"_off_{w}" for w in weights])


def value_counts(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """One row per (group, non-NULL value) with its count ``_w``."""
    return (df.where(F.col(value).isNotNull())
              .groupBy(*by, value).agg(F.count(F.lit(1)).alias("_w")))


def quantiles_from_counts(counts: DataFrame, by: Sequence[str], value: str,
                          probs: dict[str, float]) -> DataFrame:
    """Linear-interpolation quantiles from (group, value, ``_w``) counts.

    The quantile at ``p`` sits at position ``p * (n - 1)`` of the sorted values
    (0-based) and interpolates between the two order statistics around it,
    as NumPy's default and pandas do. Returns ``by``, ``n`` and one double
    column per entry of ``probs``.
    """
    by = list(by)
    counts = materialize(counts, "value_counts")
    cum = cumulative_weights(counts, by, value, ["_w"])
    n = counts.groupBy(*by).agg(F.sum("_w").alias("n"))
    x = cum.join(n, by) if by else cum.crossJoin(n)
    start = F.col("cum__w") - F.col("_w")
    last = F.col("cum__w") - 1
    aggs = [F.first("n").alias("n")]
    v = F.col(value).cast("double")
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.min(F.when((start <= lo) & (lo <= last), v)).alias(f"_lo_{name}"))
        aggs.append(F.min(F.when((start <= hi) & (hi <= last), v)).alias(f"_hi_{name}"))
        aggs.append(F.first(pos - lo).alias(f"_fr_{name}"))
    g = x.groupBy(*by).agg(*aggs)
    out = [*by, "n"]
    for name in probs:
        g = g.withColumn(name, F.col(f"_lo_{name}")
                         + F.col(f"_fr_{name}") * (F.col(f"_hi_{name}") - F.col(f"_lo_{name}")))
        out.append(name)
    return g.select(*out)


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str,
                    probs: dict[str, float]) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per group."""
    return quantiles_from_counts(value_counts(df, by, value), by, value, probs)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    Used to cut lineage where later steps must see exactly the same rows
    (for example partition ids from a sort).
    """
    return write_intermediate(df, name)[0]


def global_positions(df: DataFrame, order: Sequence, start: int = 0,
                     name: str = "position") -> DataFrame:
    """Number rows ``start, start + 1, ...`` in a total order.

    ``order`` must be a total order (end it with a unique key). Spark's range
    partitioned sort spreads the rows over many tasks using sampled bounds; each
    sorted partition is numbered locally, and a prefix sum over the per-partition
    row counts (one row per partition, so its broadcast is bounded by the
    partition count) turns local numbers into global ones. The sorted rows are
    written once so partition ids cannot change between the two uses.
    """
    tagged = (df.orderBy(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()))
    tagged = materialize(tagged, "positions")
    sizes = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_size"), F.min("_local").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first",
                           F.coalesce(F.sum("_size").over(w), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
                  .withColumn(name, F.lit(int(start)) + F.col("_offset")
                              + (F.col("_local") - F.col("_first")))
                  .drop("_part", "_local", "_first", "_offset"))
