"""Daily route counts that close a day once later flights have come."""

from pathlib import Path

from aeroplex.schemas import FLIGHT_SCHEMA
from aeroplex.streaming.flights import late_flight_drop


def test_closed_days_keep_their_counts(spark, tmp_path):
    # Made-up flights that land in three parts, with a restart before each.
    parts = [[(1, "A"), (1, "A"), (5, "A"), (4, "B")], [(3, "A"), (4, "A"), (4, "B"), (9, "B")], [(5, "A"), (7, "A"), (8, "B"), (9, "B")]]
    for part in parts:
        given = [{"Year": 2008, "Month": 3, "DayofMonth": day, "Origin": src, "Dest": "C"} for day, src in part]
        rows = [tuple(row.get(name) for name in FLIGHT_SCHEMA.names) for row in given]
        spark.createDataFrame(rows, FLIGHT_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "flights"))
        found = late_flight_drop(spark, str(tmp_path / "flights"), str(tmp_path / "state"), lateness="2 days")
    counts = {(r.flight_date.day, r.src): r.flights for r in found.collect()}
    assert counts == {(1, "A"): 2, (5, "A"): 1, (4, "B"): 2, (4, "A"): 1, (9, "B"): 2, (8, "B"): 1}
    # Nothing is held in memory from batch to batch.
    assert not [p for p in Path(tmp_path / "state").rglob("state") if p.is_dir()]
