"""Valid records are passed on when others are rejected; the rows are made up for the test."""

from __future__ import annotations

from tradewind.plans import feeds


def test_valid_records_are_written_beside_rejected_ones(spark, tmp_path):
    rows = spark.range(6)
    rejected = feeds.write_quarantine(rows.where("id < 1"), rows.where("id > 2"), rows.where("id = 2"), f"{tmp_path}/q")
    assert rejected.count() == 1
    assert [spark.read.parquet(f"{tmp_path}/q/{n}").count() for n in ("valid_quotes", "valid_sectors")] == [3, 1]
