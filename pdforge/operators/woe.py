"""Weight-of-evidence binning with a deployed (or fitted) scorecard.

A scorecard's bins are a small table: per variable, intervals
[lower_bound, upper_bound) (null = no limit) plus an optional missing-value
bin.  The bin table is compiled into CASE expressions, so binning is a plain
projection inside whole-stage code generation; its size is checked first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pdforge.functions.columns import nan_as_null, sigmoid

# Largest bin table compiled into expressions.
MAX_COMPILED_BINS = 5_000
IV_GATE = 0.02


@dataclass(frozen=True)
class Bin:
    variable: str
    bin_no: int
    lower: float | None
    upper: float | None
    missing: bool
    woe: float


def load_bins(bins: DataFrame, scorecard: str) -> dict[str, list[Bin]]:
    """Bins of one scorecard grouped by variable (in bin order)."""
    sel = bins.filter(F.col("scorecard") == scorecard)
    n = sel.count()
    if n > MAX_COMPILED_BINS:
        raise ValueError(f"scorecard {scorecard} has {n} bins; at most {MAX_COMPILED_BINS} can be compiled")
    out: dict[str, list[Bin]] = {}
    for r in sel.orderBy("variable", "bin_no").collect():
        lo = None if r["lower_bound"] is None or r["lower_bound"] != r["lower_bound"] else float(r["lower_bound"])
        hi = None if r["upper_bound"] is None or r["upper_bound"] != r["upper_bound"] else float(r["upper_bound"])
        out.setdefault(r["variable"], []).append(
            Bin(r["variable"], int(r["bin_no"]), lo, hi, bool(r["missing_bin"]), float(r["woe"]))
        )
    return out


def variables_in_order(bins: DataFrame, scorecard: str) -> list[str]:
    """Variables of a scorecard in the order of their first bin id."""
    rows = bins.filter(F.col("scorecard") == scorecard).groupBy("variable").agg(F.min("bin_id").alias("b")).orderBy("b").collect()
    return [r["variable"] for r in rows]


def _per_bin(x: Column, bins: list[Bin], result, no_missing_bin) -> Column:
    """``result(bin)`` of the bin that holds x; null where none does.
    Where bins overlap, the first one holds it."""
    v = nan_as_null(x.cast("double"))
    missing = [b for b in bins if b.missing]
    expr = F.when(v.isNull(), F.lit(result(missing[0]) if missing else no_missing_bin))
    for b in bins:
        if b.missing:
            continue
        cond = F.lit(True)
        if b.lower is not None:
            cond = cond & (v >= F.lit(b.lower))
        if b.upper is not None:
            cond = cond & (v < F.lit(b.upper))
        expr = expr.when(cond, F.lit(result(b)))
    return expr


def bin_no_expr(x: Column, bins: list[Bin]) -> Column:
    """The bin number of x; missing x goes to the missing bin (null if none)."""
    return _per_bin(x, bins, lambda b: b.bin_no, None).cast("int")


def woe_expr(x: Column, bins: list[Bin]) -> Column:
    """The WOE of x's bin; 0.0 for an x without a bin."""
    return F.coalesce(_per_bin(x, bins, lambda b: b.woe, 0.0), F.lit(0.0))


def woe_transform(rows: DataFrame, card: dict[str, list[Bin]], variables: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns plus one ``woe_<variable>`` column per variable."""
    return rows.select(*keep, *[woe_expr(F.col(v), card[v]).alias(f"woe_{v}") for v in variables])


def binned_long(rows: DataFrame, card: dict[str, list[Bin]], variables: list[str], keep: list[str]) -> DataFrame:
    """(keep..., variable, bin_no) for every row and variable; rows that fall in
    no bin of a variable are left out for that variable."""
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"), bin_no_expr(F.col(v), card[v]).alias("bin_no")) for v in variables])
    return rows.select(*keep, F.explode(pairs).alias("_vb")).select(*keep, "_vb.variable", "_vb.bin_no").filter(
        F.col("bin_no").isNotNull()
    )


def bins_frame(spark, card: dict[str, list[Bin]], variables: list[str]) -> DataFrame:
    rows = [(v, b.bin_no) for v in variables for b in card[v]]
    return spark.createDataFrame(rows, "variable string, bin_no int")


def woe_iv_table(train_rows: DataFrame, card: dict[str, list[Bin]], variables: list[str]) -> DataFrame:
    """Per (variable, bin): counts, event/nonevent shares, WOE and the
    variable's IV.  Shares are over all train events / nonevents; every bin of
    the scorecard appears."""
    totals = train_rows.agg(
        F.count(F.when(F.col("TARGET") == 1, 1)).alias("E"), F.count(F.when(F.col("TARGET") == 0, 1)).alias("NE")
    ).first()
    E, NE = totals["E"], totals["NE"]
    counts = binned_long(train_rows, card, variables, ["TARGET"]).groupBy("variable", "bin_no").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("TARGET") == 1, 1)).alias("n_events")
    )
    allb = bins_frame(train_rows.sparkSession, card, variables)
    t = allb.join(F.broadcast(counts), ["variable", "bin_no"], "left").fillna(0, ["n_rows", "n_events"])
    t = t.withColumn("n_nonevents", F.col("n_rows") - F.col("n_events"))
    es = F.try_divide(F.col("n_events").cast("double"), F.lit(E))
    ns = F.try_divide(F.col("n_nonevents").cast("double"), F.lit(NE))
    t = t.withColumn("event_share", es).withColumn("nonevent_share", ns)
    woe = F.when((F.col("event_share") > 0) & (F.col("nonevent_share") > 0), F.log(F.col("nonevent_share") / F.col("event_share")))
    t = t.withColumn("woe", woe)
    contrib = F.coalesce((F.col("nonevent_share") - F.col("event_share")) * F.col("woe"), F.lit(0.0))
    return t.withColumn("iv", F.sum(contrib).over(Window.partitionBy("variable"))).select(
        "variable", "bin_no", F.col("n_rows").cast("bigint"), F.col("n_events").cast("bigint"),
        F.col("n_nonevents").cast("bigint"), "event_share", "nonevent_share", "woe", "iv",
    )


def iv_gate(table: DataFrame, gate: float = IV_GATE) -> DataFrame:
    return table.groupBy("variable").agg(F.first("iv").alias("iv")).withColumn("selected", F.col("iv") >= gate)


def score_expr(card: dict[str, list[Bin]], coefs: dict[str, float]) -> Column:
    """const + sum of estimate * woe over the scorecard's terms."""
    s = F.lit(coefs.get("const", 0.0))
    for term, est in coefs.items():
        if term == "const":
            continue
        s = s + F.lit(est) * woe_expr(F.col(term), card.get(term, []))
    return s


def load_coefs(coefs: DataFrame, scorecard: str) -> dict[str, float]:
    rows = coefs.filter(F.col("scorecard") == scorecard).orderBy("coef_id").limit(MAX_COMPILED_BINS + 1).collect()
    if len(rows) > MAX_COMPILED_BINS:
        raise ValueError("too many scorecard terms to compile")
    return {r["term"]: float(r["estimate"]) for r in rows}


def apply_scorecard(rows: DataFrame, card: dict[str, list[Bin]], coefs: dict[str, float], scorecard: str, keep: list[str]) -> DataFrame:
    score = score_expr(card, coefs)
    return rows.select(*keep, F.lit(scorecard).alias("scorecard"), score.alias("score")).withColumn(
        "pd", sigmoid(F.col("score"))
    )
