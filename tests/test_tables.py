from wattline.sinks import tables


def test_publish_goes_on_after_a_failed_write(spark, tmp_path):
    table = str(tmp_path / "facts")
    assert tables.publish(spark.range(2), table) == 1
    (tmp_path / "facts" / "version_000002").mkdir()  # what a write that failed leaves
    assert tables.publish(spark.range(3), table) == 3
    assert tables.read_current(spark, table).count() == 3


def test_rewriting_a_partition_replaces_only_it(spark, tmp_path):
    path = str(tmp_path / "days")
    rows = spark.range(10).selectExpr("id", "id % 2 AS day")
    for _ in range(2):
        tables.overwrite_partitions(rows, path, ["day"])
    tables.overwrite_partitions(rows.where("day = 1 and id > 5"), path, ["day"])
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 2, 4, 6, 7, 8, 9]
