"""Tables that are kept in one folder for each value of a column."""

from __future__ import annotations

from tradewind.sources import tables


def test_rows_go_to_their_folders_without_a_sort(spark):
    spark.sql("create or replace temp view numbers as select id, id % 3 as part from range(30)")
    spark.sql("create table by_part (id bigint, part bigint) using parquet partitioned by (part)")
    try:
        with tables.open_folders(spark):
            plan = spark.sql("explain insert into by_part select id, part from numbers").first()[0]
        assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan
    finally:
        spark.sql("drop table by_part")


def test_folders_are_replaced_whole_or_only_where_changed(spark, tmp_path):
    path = str(tmp_path / "kept")
    setting = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    tables.write_folders(spark.range(300).selectExpr("id", "id % 150 as part"), "part", path)
    assert spark.read.parquet(path).where("part = id % 150").count() == 300
    tables.write_folders(spark.range(1).selectExpr("-1L as id", "7L as part"), "part", path, changed_only=True)
    assert [r["id"] for r in spark.read.parquet(path).where("part = 7").collect()] == [-1]
    assert spark.read.parquet(path).count() == 299
    tables.write_folders(spark.range(5).selectExpr("id", "id as part"), "part", path)
    assert spark.read.parquet(path).count() == 5
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == setting
