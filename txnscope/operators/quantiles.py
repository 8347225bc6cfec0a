"""Per-group quartiles: bounded approximate quartiles and three exact definitions.

Approximate quartiles are values within floor(n / accuracy) ranks of the
target.  One scan counts the values of narrow ranges, at most some 100,000 in a
group, so only those counts are shuffled.  The smallest or largest value of the
range that holds a target answers it if its rank is close enough; else a further scan
splits the range, as in step 3 below.

Exact quartiles cannot use Spark's ``percentile`` family at scale: those keep
every distinct value of a group in one task, and this job has few, very large
groups (regions).  They are found instead by distributed selection of order
statistics:

1. Pre-aggregate the input to (group, value, weight) rows.  This is a hash
   aggregate with a partial step, so a hot group costs nothing extra and every
   later pass reads distinct values instead of rows.
2. From the group sizes, work out the ranks each definition needs (at most
   two per probability).
3. While a rank's candidate range holds more than ``candidate_limit``
   distinct values, histogram that range into ``bucket_count`` equal-width
   buckets (again a partially aggregated count) and keep only the bucket that
   holds the rank.  Each pass shrinks the range by the bucket count.
4. Rank the remaining candidates with a window over each (group, rank),
   whose size is bounded by ``candidate_limit``.

Ranks follow Hyndman and Fan (1996): ``discrete`` is type 1 (the value at
position ceil(pn)), ``linear`` is type 7 (interpolated at 1 + p(n-1)) and
``averaged`` is type 2 (the mean of the two neighbours when pn is whole).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscope.operators.joins import broadcast_if_small, materialize, materialize_small

METHODS = ("discrete", "linear", "averaged")
QUARTILES = (0.25, 0.75)

DEFAULT_ACCURACY = 10000
DEFAULT_BUCKETS = 4096
DEFAULT_CANDIDATE_LIMIT = 200_000
# Targets (group x rank) broadcast to each pass while at most this many.
TARGET_BROADCAST_ROWS = 1_000_000


def _as_list(by: str | list[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


# Ranges per factor of e: each spans 0.02% of its values, or 0.02 cents near zero.
RANGE_DENSITY = 4096


def _range_number(v: Column) -> Column:
    """The narrow range a value lies in; larger values never have a smaller number."""
    size = F.least(F.log1p(F.abs(v) * 100) * RANGE_DENSITY, F.lit(1e9))
    number = F.floor(F.when(v < 0, -size).otherwise(size))
    return F.when(F.isnan(v), 3e9).when(F.abs(v) == float("inf"), F.signum(v) * 2e9).otherwise(number).cast("long")


def approx_quartiles(
    df: DataFrame,
    by: str | list[str] = "Region",
    value: str = "Amount",
    accuracy: int = DEFAULT_ACCURACY,
    bucket_count: int = DEFAULT_BUCKETS,
    weight: str | None = None,
) -> DataFrame:
    """Q1, Q3 and IQR per group within floor(n / accuracy) ranks.

    Q1 and Q3 are values present in the group, each holding a rank within
    floor(n / accuracy) of ceil(0.25n), resp. ceil(0.75n); below
    ``accuracy`` values they are the exact nearest-rank quartiles.  A group
    without non-null values gets nulls.  ``weight`` names a column of row counts
    when ``df`` is already counted.

    The same rows give the same quartiles however they are stored, and no task
    receives every partial result of a group.
    """
    groups = _as_list(by)
    rows = df.select(*groups, F.col(value).alias("__v"), (F.col(weight) if weight else F.lit(1)).cast("long").alias("__w"))
    v, w, n = F.col("__v"), F.col("__w"), F.col("__n")
    ranges = rows.groupBy(*groups, _range_number(v).alias("__b")).agg(
        F.sum(F.when(v.isNotNull(), w).otherwise(0)).alias("__w"), F.min(v).alias("__lo"), F.max(v).alias("__hi"))
    group = Window.partitionBy(*groups)
    counted = ranges.withColumns({"__cum": F.sum("__w").over(group.orderBy("__b")), "__n": F.sum("__w").over(group)})
    ranks = F.array_distinct(F.array(*[_rank_terms(n, p, "discrete")[0] for p in QUARTILES]))
    slack, below = F.floor(n / F.lit(accuracy)).cast("long"), F.col("__cum") - w
    # A range's smallest value has the rank below + 1 and its largest the rank cum: either may be close enough.
    near = F.when((F.col("__lo") == F.col("__hi")) | (F.col("__rank") - below - 1 <= slack), F.col("__lo")).when(F.col("__cum") - F.col("__rank") <= slack, F.col("__hi"))
    targets = counted.withColumn("__rank", F.explode(ranks)).where((n == 0) | ((below < F.col("__rank")) & (F.col("__rank") <= F.col("__cum"))))
    state, local = materialize(targets.select(
        *groups, "__rank", below.alias("__below"), "__lo", "__hi", w.alias("__nd"), slack.alias("__slack"),
        near.alias("__value"), ((n == 0) | near.isNotNull()).alias("__done")))
    while True:
        pending = state.where(~F.col("__done"))
        n_pending = None if local is None else sum(not r["__done"] for r in local)
        if n_pending == 0 or (n_pending is None and pending.isEmpty()):
            break
        refined = _histogram_pass(rows, groups, pending, n_pending, bucket_count)
        state, local = materialize(state.where("__done").unionByName(refined))
    found = state.groupBy(*groups).agg(F.min_by("__value", "__rank").cast("double").alias("Q1"), F.max_by("__value", "__rank").cast("double").alias("Q3"))
    return found.withColumn("IQR", F.col("Q3") - F.col("Q1"))


# --------------------------------------------------------------------------
# Rank arithmetic, exact in 64-bit integers for rational probabilities.


def _fraction(p: float) -> Fraction:
    frac = Fraction(p).limit_denominator(1_000_000)
    if not 0 <= frac <= 1:
        raise ValueError(f"probability {p} is outside [0, 1]")
    return frac


def _rank_terms(n: Column, p: float, method: str) -> tuple[Column, Column, Column]:
    """(lower rank, upper rank, weight of the upper value) for one quantile.

    The quantile is x_lo + weight * (x_hi - x_lo), except for ``averaged``
    where two distinct ranks give (x_lo + x_hi) / 2.
    """
    frac = _fraction(p)
    num, den = F.lit(frac.numerator).cast("long"), F.lit(frac.denominator).cast("long")
    ceil_pn = F.greatest(F.lit(1).cast("long"), F.floor((num * n + den - 1) / den).cast("long"))
    if method == "discrete":
        return ceil_pn, ceil_pn, F.lit(0.0)
    if method == "linear":
        t = num * (n - 1)
        j = (F.lit(1) + F.floor(t / den)).cast("long")
        weight = F.pmod(t, den).cast("double") / den.cast("double")
        return j, F.least(j + 1, n), weight
    if method == "averaged":
        j = F.floor(num * n / den).cast("long")
        whole = (F.pmod(num * n, den) == 0) & (j >= 1) & (j < n)
        lo = F.when(whole, j).otherwise(ceil_pn)
        hi = F.when(whole, j + 1).otherwise(ceil_pn)
        return lo, hi, F.when(whole, F.lit(0.5)).otherwise(F.lit(0.0))
    raise ValueError(f"unknown quantile method {method!r}; expected one of {METHODS}")


def _combine(method: str, x_lo: Column, x_hi: Column, weight: Column, lo: Column, hi: Column) -> Column:
    if method == "discrete":
        return x_lo
    if method == "linear":
        return F.when(hi == lo, x_lo).otherwise(x_lo + weight * (x_hi - x_lo))
    return F.when(hi == lo, x_lo).otherwise((x_lo + x_hi) / F.lit(2.0))


# --------------------------------------------------------------------------
# Distributed selection.


def value_counts(df: DataFrame, by: list[str], value: str, weight: str | None = None) -> DataFrame:
    """(group..., __v, __w): each distinct value of each group with its weight.

    Null values are kept as one row per group so that groups without any
    non-null value still appear.  ``weight`` names a column that says how
    many rows each row stands for.
    """
    rows = F.sum(weight) if weight else F.count(F.lit(1))
    return df.groupBy(*by, F.col(value).alias("__v")).agg(rows.alias("__w"))


def _finite(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v) & (v != F.lit(float("inf"))) & (v != F.lit(float("-inf")))


def _group_totals(vc: DataFrame, by: list[str]) -> DataFrame:
    v, w = F.col("__v"), F.col("__w")
    return vc.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(v.isNotNull(), w)), F.lit(0)).cast("long").alias("__n"),
        F.coalesce(F.sum(F.when(v == F.lit(float("-inf")), w)), F.lit(0)).cast("long").alias("__n_low"),
        F.coalesce(F.sum(F.when(v == F.lit(float("inf")), w)), F.lit(0)).cast("long").alias("__n_high"),
        F.coalesce(F.sum(F.when(F.isnan(v), w)), F.lit(0)).cast("long").alias("__n_nan"),
        F.count(F.when(_finite(v), F.lit(1))).cast("long").alias("__nd"),
        F.min(F.when(_finite(v), v)).alias("__fmin"),
        F.max(F.when(_finite(v), v)).alias("__fmax"),
    )


def _initial_targets(specs: DataFrame, by: list[str], rank_cols: list[str]) -> DataFrame:
    """One row per (group, needed rank), resolved at once when it is not finite."""
    slack = F.lit(0).cast("long")
    t = specs.where(F.col("__n") > 0).select(
        *by, "__n", "__n_low", "__n_high", "__n_nan", "__nd", "__fmin", "__fmax", slack.alias("__slack"),
        F.explode(F.array_distinct(F.array(*[F.col(c) for c in rank_cols]))).alias("__rank"),
    )
    r = F.col("__rank")
    finite_end = F.col("__n") - F.col("__n_high") - F.col("__n_nan")
    special = (
        F.when(r <= F.col("__n_low"), F.lit(float("-inf")))
        .when(r > F.col("__n") - F.col("__n_nan"), F.lit(float("nan")))
        .when(r > finite_end, F.lit(float("inf")))
    )
    n_finite = finite_end - F.col("__n_low")
    settled = (F.col("__fmin") == F.col("__fmax")) | (n_finite <= F.col("__slack") + 1)
    return t.select(
        *by,
        r,
        F.col("__n_low").alias("__below"),
        F.col("__fmin").alias("__lo"),
        F.col("__fmax").alias("__hi"),
        F.col("__nd"),
        "__slack",
        F.coalesce(special, F.when(settled, F.col("__fmin"))).alias("__value"),
        (special.isNotNull() | settled).alias("__done"),
    )


def _candidates(vc: DataFrame, by: list[str], targets: DataFrame, n_targets: int | None) -> DataFrame:
    """Value rows of each target's group that lie in the target's range.

    ``n_targets`` is the size of the target table when known, else None and
    the table is counted before it is broadcast.
    """
    renamed = targets.select(*[F.col(g).alias(f"__t_{g}") for g in by], *[c for c in targets.columns if c not in by])
    if n_targets is None:
        small = broadcast_if_small(renamed, TARGET_BROADCAST_ROWS)
    else:
        small = F.broadcast(renamed) if n_targets <= TARGET_BROADCAST_ROWS else renamed
    cond = [F.col(g).eqNullSafe(F.col(f"__t_{g}")) for g in by]
    joined = vc.join(small, on=cond, how="inner").where(
        _finite(F.col("__v")) & (F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi"))
    )
    return joined.select(*by, *[c for c in renamed.columns if not c.startswith("__t_")], "__v", "__w")


def _histogram_pass(vc: DataFrame, by: list[str], pending: DataFrame, n_pending: int | None, buckets: int) -> DataFrame:
    """Narrow each pending target to the one bucket of its range holding its rank."""
    c = _candidates(vc, by, pending, n_pending)
    lo_half, span = F.col("__lo") / 2, F.col("__hi") / 2 - F.col("__lo") / 2
    bucket = F.when(
        span > 0,
        F.least(F.lit(buckets - 1), F.floor((F.col("__v") / 2 - lo_half) / span * F.lit(buckets))),
    ).otherwise(F.lit(0)).cast("int")
    hist = c.withColumn("__b", bucket).groupBy(*by, "__rank", "__below", "__slack", "__b").agg(
        F.sum("__w").alias("__cnt"),
        F.count(F.lit(1)).alias("__bnd"),
        F.min("__v").alias("__bmin"),
        F.max("__v").alias("__bmax"),
    )
    order = Window.partitionBy(*by, "__rank").orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("__cum", F.sum("__cnt").over(order))
    start = F.col("__below") + F.col("__cum") - F.col("__cnt")
    chosen = hist.where((start < F.col("__rank")) & (F.col("__rank") <= F.col("__below") + F.col("__cum")))
    # The bucket's smallest value holds position start + 1, within
    # cnt - 1 of the rank, so a bucket of at most slack + 1 rows settles it.
    done = (F.col("__bmin") == F.col("__bmax")) | (F.col("__cnt") <= F.col("__slack") + 1)
    return chosen.select(
        *by,
        "__rank",
        start.alias("__below"),
        F.col("__bmin").alias("__lo"),
        F.col("__bmax").alias("__hi"),
        F.col("__bnd").alias("__nd"),
        "__slack",
        F.when(done, F.col("__bmin")).alias("__value"),
        done.alias("__done"),
    )


def _final_pass(vc: DataFrame, by: list[str], targets: DataFrame, n_targets: int | None) -> DataFrame:
    """Exact value at each target rank, ranking at most the candidate limit per target."""
    c = _candidates(vc, by, targets, n_targets)
    order = Window.partitionBy(*by, "__rank").orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = c.withColumn("__cum", F.sum("__w").over(order))
    return c.where(F.col("__below") + F.col("__cum") >= F.col("__rank")).groupBy(*by, "__rank").agg(
        F.min("__v").alias("__value")
    )


def _select_ranks(
    vc: DataFrame,
    by: list[str],
    targets: DataFrame,
    buckets: int,
    candidate_limit: int,
    target_bound: int | None,
) -> DataFrame:
    """(group..., __rank, __value) for every target row.

    ``target_bound`` bounds the number of targets when every group is known
    to have at most ``candidate_limit`` distinct values: then no histogram
    pass is needed and the targets go straight to the final ranking.
    Otherwise the target table is materialized after each pass; when it is
    small its rows are on hand, so whether another pass is needed and the
    size of each broadcast are known without running a job.
    """
    if target_bound is not None:
        finished = targets.where(F.col("__done")).select(*by, "__rank", "__value")
        ranked = _final_pass(vc, by, targets.where(~F.col("__done")), target_bound)
        return finished.unionByName(ranked)

    def too_many(row) -> bool:
        return (not row["__done"]) and row["__nd"] > candidate_limit

    too_many_col = (~F.col("__done")) & (F.col("__nd") > candidate_limit)
    state, rows = materialize(targets)
    while True:
        if rows is not None:
            pending = sum(1 for r in rows if too_many(r))
            if not pending:
                break
        elif state.where(too_many_col).isEmpty():
            break
        else:
            pending = None
        refined = _histogram_pass(vc, by, state.where(too_many_col), pending, buckets)
        state, rows = materialize(state.where(~too_many_col).unionByName(refined))
    finished = state.where(F.col("__done")).select(*by, "__rank", "__value")
    n_open = None if rows is None else sum(1 for r in rows if not r["__done"])
    ranked = _final_pass(vc, by, state.where(~F.col("__done")), n_open)
    return finished.unionByName(ranked)


def exact_quartiles(
    df: DataFrame,
    by: str | list[str] = "Region",
    value: str = "Amount",
    methods: tuple[str, ...] | list[str] = ("discrete",),
    probs: tuple[float, float] = QUARTILES,
    bucket_count: int = DEFAULT_BUCKETS,
    candidate_limit: int = DEFAULT_CANDIDATE_LIMIT,
    weight: str | None = None,
) -> dict[str, DataFrame]:
    """Exact Q1, Q3 and IQR per group for each requested definition.

    All definitions share one pre-aggregation and one selection run.  The
    returned tables are small (one row per group) and already materialized,
    so using them never repeats the selection.  ``weight`` names a column of row counts when ``df`` is already counted.
    """
    groups = _as_list(by)
    for m in methods:
        if m not in METHODS:
            raise ValueError(f"unknown quantile method {m!r}; expected one of {METHODS}")
    if bucket_count < 2 or candidate_limit < 1:
        raise ValueError("bucket_count must be at least 2 and candidate_limit at least 1")

    vc = value_counts(df, groups, value, weight).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = _group_totals(vc, groups)
        n = F.col("__n")
        terms = {}
        spec_cols = []
        for m in methods:
            for i, p in enumerate(probs):
                lo, hi, wt = _rank_terms(n, p, m)
                terms[(m, i)] = (f"__lo_{m}_{i}", f"__hi_{m}_{i}", f"__wt_{m}_{i}")
                spec_cols += [lo.alias(terms[(m, i)][0]), hi.alias(terms[(m, i)][1]), wt.alias(terms[(m, i)][2])]
        specs, spec_rows = materialize(totals.select("*", *spec_cols))
        rank_cols = [name for (lo_name, hi_name, _) in terms.values() for name in (lo_name, hi_name)]
        targets = _initial_targets(specs, groups, rank_cols)
        bound = None
        if spec_rows is not None and all(r["__nd"] <= candidate_limit for r in spec_rows):
            bound = len(spec_rows) * len(rank_cols)
        values = _select_ranks(vc, groups, targets, bucket_count, candidate_limit, bound)
        by_group = values.groupBy(*groups).agg(
            F.map_from_entries(F.collect_list(F.struct("__rank", "__value"))).alias("__x")
        )
        renamed = by_group.select(*[F.col(g).alias(f"__g_{g}") for g in groups], "__x")
        joined = materialize_small(specs.join(
            renamed, on=[F.col(g).eqNullSafe(F.col(f"__g_{g}")) for g in groups], how="left"
        ))
    finally:
        vc.unpersist()

    out = {}
    for m in methods:
        qs = []
        for i in range(len(probs)):
            lo_name, hi_name, wt_name = terms[(m, i)]
            lo, hi = F.col(lo_name), F.col(hi_name)
            x_lo = F.try_element_at(F.col("__x"), lo)
            x_hi = F.try_element_at(F.col("__x"), hi)
            qs.append(F.when(n > 0, _combine(m, x_lo, x_hi, F.col(wt_name), lo, hi)))
        q1, q3 = qs[0].cast("double"), qs[1].cast("double")
        out[m] = joined.select(*groups, q1.alias("Q1"), q3.alias("Q3"), (q3 - q1).alias("IQR"))
    return out


def group_quartiles(
    df: DataFrame,
    by: str | list[str] = "Region",
    value: str = "Amount",
    method: str = "approx",
    accuracy: int = DEFAULT_ACCURACY,
    **exact_options,
) -> DataFrame:
    """Q1, Q3 and IQR of ``value`` per group by one definition.

    ``approx`` (the default) is within floor(n / accuracy) ranks (see
    :func:`approx_quartiles`); ``discrete``,
    ``linear`` and ``averaged`` are exact.  The result is materialized, one
    row per group.
    """
    if method == "approx":
        return materialize_small(approx_quartiles(df, by, value, accuracy, **exact_options))
    return exact_quartiles(df, by, value, methods=(method,), **exact_options)[method]


def rank_error(
    df: DataFrame,
    by: str | list[str] = "Region",
    value: str = "Amount",
    accuracy: int = DEFAULT_ACCURACY,
    **exact_options,
) -> DataFrame:
    """How far approximate quartiles fall from the exact nearest-rank ones, in ranks.

    For each group: n, exact and approximate Q1 and Q3, and for each quartile
    the distance between its target position ceil(pn) and the nearest
    position the approximate value holds in the sorted values (0 when it
    holds the target).  A tied value holds a run of positions.
    """
    groups = _as_list(by)
    exact = exact_quartiles(df, groups, value, methods=("discrete",), **exact_options)["discrete"]
    approx = materialize_small(approx_quartiles(df, groups, value, accuracy))
    a = approx.select(*[F.col(g).alias(f"__a_{g}") for g in groups], F.col("Q1").alias("__a1"), F.col("Q3").alias("__a3"))
    vc = value_counts(df, groups, value)
    joined = vc.join(
        broadcast_if_small(a, TARGET_BROADCAST_ROWS),
        on=[F.col(g).eqNullSafe(F.col(f"__a_{g}")) for g in groups],
        how="left",
    )
    v, w = F.col("__v"), F.col("__w")
    pos = joined.groupBy(*groups).agg(
        F.coalesce(F.sum(F.when(v.isNotNull(), w)), F.lit(0)).cast("long").alias("n"),
        F.first("__a1", ignorenulls=True).alias("Q1_approx"),
        F.first("__a3", ignorenulls=True).alias("Q3_approx"),
        F.sum(F.when(v < F.col("__a1"), w).otherwise(0)).alias("__lt1"),
        F.sum(F.when(v <= F.col("__a1"), w).otherwise(0)).alias("__le1"),
        F.sum(F.when(v < F.col("__a3"), w).otherwise(0)).alias("__lt3"),
        F.sum(F.when(v <= F.col("__a3"), w).otherwise(0)).alias("__le3"),
    )

    def distance(target: Column, lt: str, le: str) -> Column:
        first, last = F.col(lt) + 1, F.col(le)
        return F.greatest(F.lit(0), first - target, target - last).cast("long")

    n = F.col("n")
    t1 = F.greatest(F.lit(1), F.ceil(n * F.lit(0.25))).cast("long")
    t3 = F.greatest(F.lit(1), F.ceil(n * F.lit(0.75))).cast("long")
    e = exact.select(*[F.col(g).alias(f"__e_{g}") for g in groups], F.col("Q1").alias("Q1_exact"), F.col("Q3").alias("Q3_exact"))
    out = pos.join(
        broadcast_if_small(e, TARGET_BROADCAST_ROWS),
        on=[F.col(g).eqNullSafe(F.col(f"__e_{g}")) for g in groups],
        how="left",
    )
    has = n > 0
    return out.select(
        *groups,
        "n",
        "Q1_exact",
        F.when(has, F.col("Q1_approx")).alias("Q1_approx"),
        F.when(has, distance(t1, "__lt1", "__le1")).alias("q1_rank_error"),
        "Q3_exact",
        F.when(has, F.col("Q3_approx")).alias("Q3_approx"),
        F.when(has, distance(t3, "__lt3", "__le3")).alias("q3_rank_error"),
    )
