"""The bitmap filter keeps every row that has a partner."""

from pyspark.sql import functions as F

from requestlens.llm.key_filter import keep_possible


def test_keeps_all_partners_and_few_others(spark):
    rows = spark.range(20_000).select((F.col("id") * 7919 - 5_000_000).alias("k"))
    keys = rows.where(F.col("k") % 10 == 0).withColumnRenamed("k", "wanted")
    kept = {r[0] for r in keep_possible(rows, "k", keys, "wanted").collect()}
    wanted = {r[0] for r in keys.collect()}
    assert wanted <= kept and len(kept) < 1.01 * len(wanted)


def test_no_keys_keep_nothing(spark):
    assert keep_possible(spark.range(5), "id", spark.range(0), "id").collect() == []
