"""Check that an increment of mostly new orders is written to silver without shuffling its order lines."""

from lotline.operators import slices


def test_write_without_shuffle_requires_enough_rows_per_partition(
    spark, filling_files, monkeypatch
):
    monkeypatch.setattr(slices, "MIN_FILE_ROWS", 100)
    df = spark.range(300 * spark.sparkContext.defaultParallelism).selectExpr(
        "id % 2 AS few", "id % 50 AS many"
    )
    assert slices.can_write_without_shuffle(df, "few")
    assert not slices.can_write_without_shuffle(df, "many")
    assert not slices.can_write_without_shuffle(df.filter("few > 1"), "few")
