"""Global ranking, running sums and exact quantiles without a single-partition sort.

A window ordered over a whole table makes Spark move every row into one task.
The recipes here cut the ordering into ranges instead:

* ``running_totals``: range boundaries come from one ``approx_percentile``
  aggregate per group; a row's range id is a pure function of its value, so the
  result does not depend on partitioning.  Every boundary value is its own
  range, which isolates heavily tied values; such a range can be split further
  by a hash of a tie-breaking column.  Per-range totals form a small table whose
  running offsets are added to a window ordered *inside* each range.
* ``exact_quantiles``: a selection, not a sort.  Approximate quantiles give a
  narrow value bracket around each wanted rank; one pass counts the rows below
  the bracket and only the rows inside it are ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LEAST_BUCKETS = 64


def _small(table: DataFrame, many_groups: bool) -> DataFrame:
    """A table of one row per group: sent to every task, unless the data decide how many groups there are."""
    return table if many_groups else F.broadcast(table)


def _keys_or_const(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, list(keys)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def range_of(value: Column, bounds: Column, most: int) -> Column:
    """The range that holds a value: twice the number of smaller bounds, plus one if the value is itself a bound.

    ``bounds`` is a sorted array of at most ``most`` distinct values.  It is searched
    by halving, so many bounds cost a row little more than few.  NULL stays NULL.
    """
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(most.bit_length()))])
    found = F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) < value, at + step).otherwise(at),
        lambda at: at * 2 + F.coalesce(F.get(bounds, at) == value, F.lit(False)).cast("int"))
    return F.when(value.isNotNull(), found)


def running_totals(df: DataFrame, keys: list[str], order_col: str, sums: list[str] | None = None,
                   descending: bool = True, tiebreak: Column | list[Column] | None = None, split_ties: bool = False,
                   buckets: int | None = None, accuracy: int = 2000, many_groups: bool = False) -> DataFrame:
    """Add ``_pos`` (1-based position within ``keys``) and ``cum_<s>`` inclusive running sums.

    Rows are ordered by ``order_col`` (descending by default) then the
    ``tiebreak`` column(s) ascending.  ``order_col`` must be non-null and not NaN.  With
    ``split_ties`` the tiebreak is a 64-bit hash, and a range holding one tied
    value is split by ranges of it.  Each group has ``buckets`` ranges, by default
    as many as the session has shuffle partitions (64 at least); the result
    doesn't depend on their number.

    Meant for a few large groups such as strategies or features, whose range
    bounds are broadcast.  Set ``many_groups`` where the data decide their number.
    """
    sums = sums or []
    buckets = buckets or max(LEAST_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    accuracy = max(accuracy, 30 * buckets)
    df, keys = _keys_or_const(df, keys)
    tbs = tiebreak if isinstance(tiebreak, list) else [tiebreak if tiebreak is not None else F.lit(0).cast("long")]
    base = df
    for i, c in enumerate(tbs):
        base = base.withColumn(f"_tb{i}", c)
    tb_order = [F.col(f"_tb{i}").asc() for i in range(len(tbs))]
    probs = [i / buckets for i in range(1, buckets)]
    bounds = base.groupBy(*keys).agg(
        F.array_distinct(F.array_sort(F.percentile_approx(order_col, probs, accuracy))).alias("_bounds"))
    tagged = base.join(_small(bounds, many_groups), keys).withColumn("_bucket", range_of(F.col(order_col), F.col("_bounds"), buckets))
    if split_ties:
        tagged = tagged.withColumn(
            "_sub", F.when(F.col("_bucket") % 2 == 1, F.floor((F.col("_tb0") / 2.0 ** 64 + 0.5) * buckets)).otherwise(F.lit(0)))
    else:
        tagged = tagged.withColumn("_sub", F.lit(0).cast("long"))
    tagged = tagged.drop("_bounds")
    unit = keys + ["_bucket", "_sub"]
    totals = tagged.groupBy(*unit).agg(F.count(F.lit(1)).alias("_rt_rows"),
                                        *[F.sum(s).alias(f"_t_{s}") for s in sums])
    bucket_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    before = Window.partitionBy(*keys).orderBy(bucket_order, F.col("_sub").asc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*unit, F.coalesce(F.sum("_rt_rows").over(before), F.lit(0)).alias("_rt_off_rows"),
                            *[F.coalesce(F.sum(f"_t_{s}").over(before), F.lit(0)).alias(f"_off_{s}")
                              for s in sums])
    value_order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    inside = Window.partitionBy(*unit).orderBy(value_order, *tb_order) \
        .rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.join(offsets, unit).withColumn("_pos", F.col("_rt_off_rows") + F.row_number().over(
        Window.partitionBy(*unit).orderBy(value_order, *tb_order)))
    for s in sums:
        out = out.withColumn(f"cum_{s}", F.col(f"_off_{s}") + F.sum(s).over(inside))
    drop = ["_bucket", "_sub", "_rt_off_rows"] + [f"_tb{i}" for i in range(len(tbs))] + [f"_off_{s}" for s in sums]
    if keys == ["_all"]:
        drop.append("_all")
    return out.drop(*drop)


def exact_quantiles(df: DataFrame, keys: list[str], value_col: str, probs: list[float],
                    accuracy: int = 10000, many_groups: bool = False) -> DataFrame:
    """Linear-interpolated quantiles (as NumPy's default) per group, computed exactly.

    Returns (keys..., p, n, q) where q interpolates the sorted values at
    positions floor and ceil of p*(n-1).  The value must be non-null.  Only
    the rows inside a bracket of about 6/accuracy of each group are ranked, so
    no task holds a whole large group; a bracket is at least two ranks wider
    than the sketch's rank error on each side (groups under ~accuracy rows are
    ranked whole).  Equal values are counted first, so a value that very many
    rows share is ranked once.
    """
    df, keys = _keys_or_const(df, keys)
    base = df.select(*keys, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    margin = 3.0 / accuracy
    lo_ps = [max(0.0, p - margin) for p in probs]
    hi_ps = [min(1.0, p + margin) for p in probs]
    stats = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                    F.percentile_approx("_v", lo_ps + hi_ps, accuracy).alias("_b"))
    inf = float("inf")
    structs = []
    for i, p in enumerate(probs):
        small = F.col("_n") * margin < 2
        lo = F.lit(-inf) if p - margin <= 0 else F.when(small, F.lit(-inf)).otherwise(F.col("_b")[i])
        hi = F.lit(inf) if p + margin >= 1 else F.when(small, F.lit(inf)).otherwise(F.col("_b")[len(probs) + i])
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        structs.append(F.struct(F.lit(float(p)).alias("p"), lo.alias("_lo"), hi.alias("_hi"),
                                F.floor(pos).cast("long").alias("_klo"), F.ceil(pos).cast("long").alias("_khi"),
                                (pos - F.floor(pos)).alias("_frac")))
    brackets = stats.select(*keys, "_n", F.inline(F.array(*structs)))
    joined = base.join(_small(brackets, many_groups), keys)
    gk = keys + ["p"]
    below = joined.groupBy(*gk).agg(F.count(F.when(F.col("_v") < F.col("_lo"), 1)).alias("_below"),
                                    F.count(F.when(F.col("_v").between(F.col("_lo"), F.col("_hi")), 1))
                                    .alias("_inside"))
    inside = joined.where(F.col("_v").between(F.col("_lo"), F.col("_hi"))).groupBy(*gk, "_v").agg(
        F.count(F.lit(1)).alias("_c"), *(F.first(c).alias(c) for c in ("_klo", "_khi", "_frac", "_n")))
    upto = Window.partitionBy(*gk).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.join(below, gk).withColumn("_end", F.col("_below") + F.sum("_c").over(upto))

    def holds(rank: str) -> Column:
        return (F.col(rank) < F.col("_end")) & (F.col(rank) >= F.col("_end") - F.col("_c"))

    picked = ranked.where(holds("_klo") | holds("_khi")).groupBy(*gk).agg(
        F.max(F.when(holds("_klo"), F.col("_v"))).alias("_vlo"), F.max(F.when(holds("_khi"), F.col("_v"))).alias("_vhi"),
        F.first("_frac").alias("_frac"), F.first("_n").alias("n"))
    check = brackets.join(below, gk, "left").select(
        *gk, F.when((F.coalesce(F.col("_below"), F.lit(0)) > F.col("_klo"))
                    | (F.coalesce(F.col("_below") + F.col("_inside"), F.lit(0)) <= F.col("_khi")),
                    F.raise_error(F.lit("quantile bracket missed its rank"))).alias("_chk"))
    out = check.join(picked, gk, "left").select(
        *gk, "n", (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo")) + F.coalesce(
            F.col("_chk").cast("double"), F.lit(0.0))).alias("q"))
    if keys == ["_all"]:
        out = out.drop("_all")
    return out
