from pyspark.sql import functions as F

from ledgerlens.llm.storage import probably_in


def test_wanted_rows_stay_and_most_others_go(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("key"))
    wanted = rows.where("id % 100 = 0").select("key")
    got = {r.id for r in probably_in(rows, wanted, "key", buckets=4).collect()}
    assert got >= set(range(0, 20_000, 100)) and len(got) < 400
    assert probably_in(rows, wanted.where("false"), "key").count() == 0
