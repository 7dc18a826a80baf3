"""Duplicates, approval limits and signatures.

Every operator takes the ledger as a DataFrame with one row per invoice (see
``ledgerlens.sources.tables.distinct_entries``) plus column names and limits,
and returns a small aggregate. Aggregations run partial-then-final, so a hot
vendor is combined map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import in_band
from ledgerlens.functions.ordering import materialize


def limit_bands(limit: float, starts: Sequence[float] = (850, 900, 995, 999)):
    """Bands ``from_<s>`` = [s, limit) for each start, plus ``at_or_over``."""
    return tuple((f"from_{int(s)}", s, limit) for s in starts) + (("at_or_over", limit, None),)


def duplicate_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per value of ``keys`` with its row count ``size``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("size"))


def duplicate_multiplicity(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How many key groups hold 1, 2, 3... rows: (group_size, groups)."""
    return (duplicate_groups(df, keys)
            .groupBy(F.col("size").alias("group_size"))
            .agg(F.count(F.lit(1)).alias("groups")))


def duplicate_senders(df: DataFrame, keys: Sequence[str], actor: str) -> DataFrame:
    """Per actor, key groups holding more than one row, and the surplus rows.

    ``keys`` excludes the actor; groups are formed on ``actor`` + ``keys``.
    """
    g = duplicate_groups(df, [actor, *keys]).where(F.col("size") > 1)
    out = g.groupBy(actor).agg(
        F.count(F.lit(1)).alias("duplicate_groups"),
        F.sum(F.col("size") - 1).alias("surplus_invoices"))
    w = Window.orderBy(F.desc("duplicate_groups"), F.asc(actor))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def invoice_bursts(df: DataFrame, actor: str, date: str, amount: str,
                   limit: float, min_count: int) -> DataFrame:
    """Actor-days with at least ``min_count`` invoices under ``limit``.

    Returns rows at ``level`` 'day' (one per such actor-day, with its invoice
    count and summed amount) and at ``level`` 'vendor' (days per actor). NULL
    amounts are not under the limit; credit notes are.
    """
    under = df.where(F.col(amount) < F.lit(limit).cast("decimal(20,2)"))
    days = (under.groupBy(actor, date)
                 .agg(F.count(F.lit(1)).alias("invoices"),
                      F.sum(amount).cast("decimal(23,2)").alias("amount"))
                 .where(F.col("invoices") >= min_count))
    per_actor = days.groupBy(actor).agg(F.count(F.lit(1)).alias("invoices"))
    return (days.select(F.lit("day").alias("level"), actor, date, "invoices", "amount")
            .unionByName(per_actor.select(
                F.lit("vendor").alias("level"), actor,
                F.lit(None).cast("date").alias(date), "invoices",
                F.lit(None).cast("decimal(23,2)").alias("amount"))))


def threshold_bands(df: DataFrame, amount: str, bands, dimensions: Mapping[str, str]) -> DataFrame:
    """Invoices per member in (possibly overlapping) amount bands.

    ``dimensions`` maps a dimension name to its member column; all dimensions
    are counted in one scan. ``share`` divides by the member's invoices with a
    non-NULL amount; ``rank`` orders members within (dimension, band).
    """
    members = F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(c).cast("bigint").alias("member_id"))
        for name, c in dimensions.items()]))
    x = df.select(members.alias("_m"), amount).select("_m.*", amount)
    counts = x.groupBy("dimension", "member_id").agg(
        F.count(amount).alias("_base"),
        *[F.count_if(in_band(amount, lo, hi)).alias(name) for name, lo, hi in bands])
    long = counts.unpivot(["dimension", "member_id", "_base"], [b[0] for b in bands],
                          "band", "invoices").where(F.col("invoices") > 0)
    w = Window.partitionBy("dimension", "band").orderBy(F.desc("invoices"), F.asc("member_id"))
    return long.select(
        "dimension", "member_id", "band", "invoices",
        (F.col("invoices") / F.col("_base")).alias("share"),
        F.row_number().over(w).cast("int").alias("rank"))


def repeated_amounts(df: DataFrame, amount: str, lo, hi, by: Sequence[str]) -> DataFrame:
    """Frequency of each exact amount in ``[lo, hi)`` per group, most repeated first."""
    counts = (df.where(in_band(amount, lo, hi))
                .groupBy(*by, amount).agg(F.count(F.lit(1)).alias("invoices")))
    w = Window.partitionBy(*by).orderBy(F.desc("invoices"), F.desc(amount))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def countersigner_load(df: DataFrame, countersigner: str, amount: str) -> DataFrame:
    """Invoices and spend per countersigner; unsigned invoices form the NULL group."""
    return df.groupBy(countersigner).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum(amount).cast("decimal(23,2)").alias("amount"))


def signer_pairs(df: DataFrame, signer: str, countersigner: str, amount: str,
                 limit: float, by: Sequence[str]) -> DataFrame:
    """Count and spend per (signer, countersigner) at or over ``limit``, flagging self-approval."""
    return (df.where(F.col(amount) >= F.lit(limit).cast("decimal(20,2)"))
              .groupBy(*by, signer, countersigner)
              .agg(F.count(F.lit(1)).alias("invoices"),
                   F.sum(amount).cast("decimal(23,2)").alias("amount"))
              .withColumn("self_approved",
                          F.coalesce(F.col(signer) == F.col(countersigner), F.lit(False))))


def duplicate_review(df: DataFrame, actor: str = "vendor_id", date: str = "entry_date",
                     asset: str = "bus_id", amount: str = "amount", limit: float = 1000,
                     band_starts: Sequence[float] = (850, 900, 995, 999),
                     burst_min: int = 3) -> DataFrame:
    """Per actor: invoices, repeated (date, asset) groups, burst days, band counts
    under the limit, invoices at or over it, and the count of its most repeated
    amount just under the limit.

    Four aggregates over the same input; Spark reuses the input's shuffle for
    all of them, and each result has one row per actor before the joins.
    """
    lim = F.lit(limit).cast("decimal(20,2)")
    base = df.groupBy(actor).agg(
        F.count(F.lit(1)).alias("invoices"),
        *[F.count_if(in_band(amount, s, limit)).alias(f"under_limit_{int(s)}")
          for s in band_starts],
        F.count_if(F.col(amount) >= lim).alias("at_or_over_limit"))
    dup = (duplicate_groups(df, [actor, date, asset]).groupBy(actor)
           .agg(F.count_if(F.col("size") >= 2).alias("duplicate_groups")))
    burst = (df.groupBy(actor, date).agg(F.count_if(F.col(amount) < lim).alias("_n"))
               .groupBy(actor).agg(F.count_if(F.col("_n") >= burst_min).alias("burst_days")))
    top = (df.where(in_band(amount, min(band_starts), limit))
             .groupBy(actor, amount).agg(F.count(F.lit(1)).alias("_n"))
             .groupBy(actor).agg(F.max("_n").alias("top_amount_count")))
    out = base.join(dup, actor, "left").join(burst, actor, "left").join(top, actor, "left")
    return out.select(
        actor, "invoices",
        F.coalesce("duplicate_groups", F.lit(0)).cast("bigint").alias("duplicate_groups"),
        F.coalesce("burst_days", F.lit(0)).cast("bigint").alias("burst_days"),
        *[f"under_limit_{int(s)}" for s in band_starts], "at_or_over_limit",
        F.coalesce("top_amount_count", F.lit(0)).cast("bigint").alias("top_amount_count"))


def rule_violations(df: DataFrame, amount: str, countersigner: str, limit: float) -> DataFrame:
    """Rows breaking "countersigned exactly when amount >= limit".

    A NULL amount passes, as a SQL check constraint does.
    """
    over = F.col(amount) >= F.lit(limit).cast("decimal(20,2)")
    signed = F.col(countersigner).isNotNull()
    return (df.where(F.col(amount).isNotNull() & (over != signed))
              .withColumn("violation", F.when(over, F.lit("missing_countersigner"))
                          .otherwise(F.lit("needless_countersigner"))))


def split_invoices(df: DataFrame, keys: Sequence[str], amount: str, limit: float,
                   min_invoices: int = 2) -> DataFrame:
    """Groups of invoices each under ``limit`` whose total reaches it.

    A purchase split into several invoices, each just small enough to
    escape the second signature, shows up as one key group (for example
    vendor, bus and day) of under-limit invoices summing to the limit or
    more. One hash aggregate per group, combined map-side before the shuffle.
    """
    lim = F.lit(limit).cast("decimal(20,2)")
    under = df.where(F.col(amount).isNotNull() & (F.col(amount) < lim))
    g = under.groupBy(*keys).agg(F.count(F.lit(1)).alias("invoices"),
                                 F.sum(amount).alias("total"),
                                 F.max(amount).alias("largest"))
    return g.where((F.col("invoices") >= min_invoices) & (F.col("total") >= lim))


def weekend_share(df: DataFrame, date: str, amount: str, by: Mapping[str, str]) -> DataFrame:
    """Invoices dated on a Saturday or Sunday per member of each dimension.

    Output: dimension, member_id, invoices, weekend_invoices, weekend_share,
    weekend_amount. One pass per dimension, unioned.
    """
    weekend = F.dayofweek(F.col(date)).isin(1, 7)
    parts = []
    for dim, col in by.items():
        parts.append(df.groupBy(F.col(col).alias("member_id")).agg(
            F.count(F.lit(1)).alias("invoices"),
            F.count_if(weekend).alias("weekend_invoices"),
            F.sum(F.when(weekend, F.col(amount))).alias("weekend_amount"))
            .select(F.lit(dim).alias("dimension"), "member_id", "invoices", "weekend_invoices",
                    (F.col("weekend_invoices") / F.col("invoices")).alias("weekend_share"),
                    "weekend_amount"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_postings(df: DataFrame, date: str, loaded: str, by: Sequence[str], days: int) -> DataFrame:
    """Per group: invoices posted more than ``days`` days after their date.

    Output: ``by``, invoices, late_invoices, late_share, max_delay_days.
    """
    delay = F.date_diff(F.to_date(F.col(loaded)), F.col(date))
    late = delay > F.lit(days)
    return (df.groupBy(*by)
              .agg(F.count(F.lit(1)).alias("invoices"), F.count_if(late).alias("late_invoices"),
                   F.max(delay).alias("max_delay_days"))
              .select(*by, "invoices", "late_invoices",
                      (F.col("late_invoices") / F.col("invoices")).alias("late_share"),
                      "max_delay_days"))


def concentration(df: DataFrame, actor: str, partner: str, by: Sequence[str], amount: str,
                  flag_share: float) -> DataFrame:
    """Each partner's share of an actor's spend per group, with the actor's largest share.

    Output: ``by``, actor, partner, invoices, amount, share, top_share and
    ``concentrated`` (this partner is the actor's largest and holds more than
    ``flag_share``). The shares come from two hash aggregates and a join of
    their results, so no actor's rows are gathered in one task.
    """
    keys = [*by, actor]
    pairs = df.where(F.col(amount).isNotNull()).groupBy(*keys, partner).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum(amount).cast("decimal(23,2)").alias("amount"))
    totals = pairs.groupBy(*keys).agg(F.sum("amount").alias("_total"))
    x = pairs.join(totals, keys).withColumn(
        "share", F.try_divide(F.col("amount").cast("double"), F.col("_total").cast("double")))
    top = x.groupBy(*keys).agg(F.max("share").alias("top_share"))
    return (x.join(top, keys)
             .withColumn("concentrated", F.coalesce((F.col("share") == F.col("top_share"))
                                                    & (F.col("share") > flag_share), F.lit(False)))
             .select(*by, actor, partner, "invoices", "amount", "share", "top_share", "concentrated"))


def repeats_within(entries: DataFrame, day: str, same: Sequence[str], max_days: int) -> DataFrame:
    """Pairs of rows equal in ``same`` whose days lie 1 to ``max_days`` apart: ``first``, ``second``, ``days_apart``.

    Days are cut into stretches of ``max_days``. The later row lies in the earlier
    one's stretch or the next, so an equi-join on stretches finds every pair, and a
    busy group is spread over as many keys as it has stretches.
    """
    stretch = F.floor(F.unix_date(F.col(day)) / max_days)
    rows = entries.select(*same, F.struct(*entries.columns).alias("second"), stretch.alias("_stretch"))
    earlier = entries.select(*same, F.struct(*entries.columns).alias("first"),
                             F.explode(F.array(stretch, stretch + 1)).alias("_stretch"))
    apart = F.date_diff(f"second.{day}", f"first.{day}")
    return earlier.join(rows, [*same, "_stretch"]).where(apart.between(1, max_days)).select(
        "first", "second", apart.alias("days_apart"))


def _circles(edges: pd.DataFrame) -> list[set]:
    """Largest sets of two or more nodes that reach each other along ``a`` to ``b``."""
    onward, back = {}, {}
    for a, b in zip(edges["a"], edges["b"], strict=True):
        onward.setdefault(a, []).append(b)
        back.setdefault(b, []).append(a)

    def finished(start, steps, seen):
        """Nodes reached from ``start``, each after all those reached through it."""
        seen.add(start)
        path, order = [(start, iter(steps.get(start, ())))], []
        while path:
            node, rest = path[-1]
            after = next((n for n in rest if n not in seen), None)
            if after is None:
                order.append(path.pop()[0])
            else:
                seen.add(after)
                path.append((after, iter(steps.get(after, ()))))
        return order

    seen, order = set(), []
    for node in sorted(onward):
        if node not in seen:
            order += finished(node, onward, seen)
    seen, found = set(), []
    for node in reversed(order):
        if node not in seen:
            found.append(set(finished(node, back, seen)))
    return [members for members in found if len(members) > 1]


def approval_rings(approvals: DataFrame, by: str, signer: str, approver: str, amount: str,
                   min_invoices: int, one_in: int) -> DataFrame:
    """Groups of people who approve one another's invoices in closed circles, per ``by``.

    A step leads from a signer to whoever approved at least ``min_invoices`` and one
    in ``one_in`` of the signer's invoices. Members of a ring reach each other by
    such steps. At most ``one_in`` steps lead from each signer, so the graph that one
    task walks stays far smaller than the invoices behind it.
    """
    pairs = approvals.groupBy(by, F.col(signer).alias("a"), F.col(approver).alias("b")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(amount).alias("amount"))
    signed = pairs.groupBy(by, "a").agg(F.sum("n").alias("signed"))
    steps = pairs.join(signed, [by, "a"]).where((F.col("n") >= min_invoices) & (F.col("n") * one_in >= F.col("signed")))

    def rings(key: tuple, edges: pd.DataFrame) -> pd.DataFrame:
        rows = [(key[0], min(members), member) for members in _circles(edges) for member in members]
        return pd.DataFrame(rows, columns=[by, "ring", "member"])

    kind = dict(approvals.dtypes)
    members = materialize(steps.select(by, "a", "b").groupBy(by).applyInPandas(
        rings, f"{by} {kind[by]}, ring {kind[signer]}, member {kind[signer]}"), "rings")
    approver_ring = members.select(by, F.col("ring").alias("b_ring"), F.col("member").alias("b"))
    inside = F.col("ring").eqNullSafe(F.col("b_ring"))
    totals = (pairs.join(members.withColumnRenamed("member", "a"), [by, "a"]).join(approver_ring, [by, "b"], "left")
                   .groupBy(by, "ring").agg(F.sum("n").alias("invoices"), F.sum(F.when(inside, F.col("n"))).alias("inside"),
                                            F.sum(F.when(inside, F.col("amount"))).alias("inside_amount")))
    names = members.groupBy(by, "ring").agg(F.sort_array(F.collect_list("member")).alias("members"))
    return totals.join(names, [by, "ring"]).select(by, "members", "invoices", "inside", "inside_amount")
