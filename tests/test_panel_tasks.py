"""The current panel is picked in tasks of bounded size."""

import pyarrow as pa
import pyarrow.parquet as pq

from pdforge.sources import panel


def test_a_larger_feed_takes_more_tasks(spark, tmp_path, monkeypatch):
    ids = list(range(400))
    feed = pa.table({"id": ids, "time": pa.array([1] * 400, pa.int32()), "LTV_time": [80.0] * 400, "reported_at": ids})
    pq.write_table(feed, tmp_path / "loan_months.parquet")
    monkeypatch.setattr(panel, "ROWS_PER_TASK", 20)
    rows = panel.load_current_panel(spark, str(tmp_path))
    assert rows.count() == 400 and rows.rdd.getNumPartitions() == 20
