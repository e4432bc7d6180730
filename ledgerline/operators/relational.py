"""Relational building blocks shared by the jobs.

They are compositions of DataFrame operations chosen to stay cheap when one
key holds a large share of the rows:

* newest-row-per-key uses an aggregate (map-side combine) instead of a
  window, so a hot key is reduced before the shuffle;
* rank-1-with-ties finds the best value with an aggregate and joins back;
* the as-of join cuts each key's history into time spans, so no window ever
  holds all of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Length of the time spans of the as-of join: 30 days in milliseconds.
ASOF_SPAN = 30 * 86_400_000


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order``, then by the remaining columns.

    Built as ``max(struct(order..., rest...))`` per key, which aggregates
    partially before the shuffle; ties on ``order`` resolve deterministically
    on the other columns (exact copies collapse to one row).
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the least by ``order``, then by the remaining columns."""
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def top_rank_with_ties(df: DataFrame, keys: Sequence[str], value: str, descending: bool = True) -> DataFrame:
    """All rows whose ``value`` is the best of their key (rank 1, ties kept)."""
    agg = F.max(value) if descending else F.min(value)
    best = df.groupBy(*keys).agg(agg.alias("_best_value"))
    cond = [df[k].eqNullSafe(best[k]) for k in keys] + [df[value] == best["_best_value"]]
    return df.join(best, cond, "left_semi")


def dedupe_by_key(df: DataFrame, keys: Sequence[str], tiebreak: Sequence[str]) -> DataFrame:
    """One row per key with an explicit, deterministic tie-break (least first)."""
    return earliest_per_key(df, keys, tiebreak)


def full_join_coalesced(
    left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Full outer join whose key columns coalesce both sides.

    NULL keys never match unless ``null_safe`` is set, in which case a NULL
    key part is an ordinary value (as for group keys that may be NULL).
    """
    l = left.select(*[F.col(c).alias(f"_l_{c}") if c in keys else F.col(c) for c in left.columns])
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    if null_safe:
        cond = [l[f"_l_{k}"].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    else:
        cond = [l[f"_l_{k}"] == r[f"_r_{k}"] for k in keys]
    joined = l.join(r, cond, "full")
    key_cols = [F.coalesce(F.col(f"_l_{k}"), F.col(f"_r_{k}")).alias(k) for k in keys]
    others = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    return joined.select(*key_cols, *others)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where NULL key parts match each other; keys appear once."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def asof_latest_time(
    left: DataFrame,
    right_times: DataFrame,
    by: str,
    left_ts: str,
    right_ts: str,
    out: str = "match_ts",
    span: int = ASOF_SPAN,
) -> DataFrame:
    """Backward, inclusive as-of lookup of the latest right time per left row.

    ``left`` gets a column ``out``: the greatest ``right_ts`` of the same
    ``by`` key that is ``<= left_ts`` (NULL when none, and for NULL keys or
    times). Times are integers; right times at the same instant as the left row
    match.

    Whole left rows are shuffled once, together with the right times, and take
    their match from the rows before them; they are not joined back. Each key's
    times are cut into spans of fixed length, so a key holding a large share of
    all rows is spread over as many tasks as it has spans. For rows without a
    match in their span, a table of each span's last right time gives that of
    the latest earlier span.
    """
    slot = F.floor(F.col("_ts") / F.lit(span))
    known = right_times.where(F.col(by).isNotNull() & F.col(right_ts).isNotNull())
    times = known.select(F.col(by).alias("_by"), F.col(right_ts).alias("_ts")).withColumn("_slot", slot)
    row = F.struct(*left.columns).alias("_row")
    rows = left.select(F.col(by).alias("_by"), F.col(left_ts).alias("_ts"), row)
    # Rows without a time match nothing; a hash spreads them.
    rows = rows.withColumn("_slot", F.coalesce(slot, F.xxhash64("_row")))
    is_left = F.col("_row").isNotNull()
    upto = Window.partitionBy("_by", "_slot").orderBy("_ts", is_left).rowsBetween(Window.unboundedPreceding, 0)
    carried = (
        times.unionByName(rows, allowMissingColumns=True)
        .withColumn("_in", F.last(F.when(~is_left, F.col("_ts")), ignorenulls=True).over(upto))
        .where(is_left)
    )
    earlier = Window.partitionBy("_by").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    marks = times.select("_by", "_slot", F.col("_ts").alias("_right")).unionByName(
        rows.where(F.col("_by").isNotNull()).select("_by", "_slot"), allowMissingColumns=True
    )
    before = (
        marks.groupBy("_by", "_slot")
        .agg(F.max("_right").alias("_last"))
        .select("_by", "_slot", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    )
    # A time of NULL would take the last right time of all spans below its hash.
    found = F.when(F.col("_ts").isNotNull(), F.coalesce("_in", "_before"))
    return carried.join(before, ["_by", "_slot"], "left").select("_row.*", found.alias(out))


def band_lookup(
    left: DataFrame,
    bands: DataFrame,
    left_keys: Sequence[str],
    band_keys: Sequence[str],
    x: str,
    lo: str,
    hi: str,
    take: Sequence[str],
    prefix: str,
    band_order: str,
) -> DataFrame:
    """Left band join: equal keys and ``lo < x <= hi``; adds ``prefix + take`` columns.

    All bands of a key travel as one array, which each left row searches after
    an equi-join, so left rows are neither multiplied nor grouped. Of several
    bands that hold ``x`` the least ``band_order`` counts.
    """
    keys = [F.col(k).alias(f"_b{i}") for i, k in enumerate(band_keys)]
    band = F.struct(F.col(lo).alias("lo"), F.col(hi).alias("hi"), F.struct(F.col(band_order).alias("_order"), *take).alias("row"))
    listed = bands.groupBy(*keys).agg(F.collect_list(band).alias("_bands"))
    joined = left.join(listed, [left[k] == listed[f"_b{i}"] for i, k in enumerate(left_keys)], "left")
    holding = F.filter("_bands", lambda b: (F.col(x) > b["lo"]) & (F.col(x) <= b["hi"]))
    found = joined.withColumn("_hit", F.array_min(F.transform(holding, lambda b: b["row"])))
    return found.select(*left.columns, *[F.col(f"_hit.{t}").alias(f"{prefix}{t}") for t in take])


def any_flags(df: DataFrame, keys: Sequence[str], col: str, values: Sequence, prefix: str) -> DataFrame:
    """One boolean per value: whether some row of the key has ``col`` equal to it."""
    aggs = [F.coalesce(F.bool_or(F.col(col) == F.lit(v)), F.lit(False)).alias(f"{prefix}{v}") for v in values]
    return df.groupBy(*keys).agg(*aggs)


def top_k(df: DataFrame, col: str, k: int, descending: bool = True) -> DataFrame:
    """The ``k`` rows with the greatest (or least) ``col``; planned as a distributed take-ordered.

    Each partition keeps its own best ``k`` before the final merge, so no
    task ever holds more than ``k`` rows per partition.
    """
    order = F.col(col).desc() if descending else F.col(col).asc()
    return df.orderBy(order).limit(k)


def when_chain(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """First matching rule wins; ``default`` (NULL when omitted) otherwise."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(d) if expr is not None else d
