"""Numbering equals a plain window, also when ranges are cut by a sample of the rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.operators.ordering import number_within_groups


def test_positions_equal_a_window_beyond_the_range_sample(spark):
    rows = spark.range(0, 120_000, numPartitions=6).select(
        "id",
        F.when(F.col("id") % 3 != 0, F.lit(7)).when(F.col("id") % 5 != 0, F.col("id") % 1000).alias("g"),
        F.xxhash64("id").alias("k"),
        F.repeat(F.lit("x"), 20).alias("extra"),
    )
    numbered = number_within_groups(rows, ["g"], ["k", "id"], "pos", num_partitions=24)
    plain = F.row_number().over(Window.partitionBy("g").orderBy("k", "id"))
    wrong = numbered.withColumn("want", plain).where("pos != want")
    assert numbered.count() == 120_000
    assert wrong.count() == 0
