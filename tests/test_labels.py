from pyspark.sql import functions as F
from pdforge.operators import label as L
from pdforge.sources.panel import current_panel


def test_label_boundaries(spark):
    # made-up loans around the 12-period horizon
    rows = []
    # loan 1 defaults at period 20: rows 5..20
    for t in range(5, 21):
        rows.append((1, t, 25, 1 if t == 20 else 0))
    # loan 2 paid off at 30 (status 2): rows 10..30
    for t in range(10, 31):
        rows.append((2, t, 26, 2 if t == 30 else 0))
    # loan 3 never has a status (null)
    rows.append((3, 40, 25, None))
    df = spark.createDataFrame(rows, "id bigint, time int, orig_time int, status_time int").withColumn(
        "sample", F.lit("public")
    )
    out = {(r.id, r.time): r.TARGET for r in L.label_12m(df).collect()}
    assert out[(1, 8)] == 1 and out[(1, 20)] == 1  # end 20 <= 8 + 12
    assert out[(1, 7)] == 0  # 20 > 7 + 12
    assert (1, 5) in out and out[(1, 5)] == 0
    assert out[(2, 18)] == 0  # 30 >= 18 + 12
    assert (2, 19) not in out  # censored
    assert (3, 40) not in out


def test_current_panel_keeps_latest(spark, odd):
    raw = spark.read.parquet(f"{odd}/loan_months.parquet")
    panel = current_panel(raw)
    n_keys = raw.select("id", "time").distinct().count()
    assert panel.count() == n_keys
    latest = raw.groupBy("id", "time").agg(F.max("reported_at").alias("m"))
    assert panel.join(latest, ["id", "time"]).filter(F.col("reported_at") != F.col("m")).count() == 0
