"""The Bloom filter lets every key through and few others."""

from pyspark.sql import functions as F

from pulseframe.operators.bloom import BloomFilter


def test_filter_keeps_every_key_and_few_others(spark):
    numbers = spark.range(60_000)
    held = numbers.where(BloomFilter(numbers.where("id % 3 = 0"), "id").may_hold("id"))
    rest = held.where("id % 3 <> 0").count()
    assert held.where("id % 3 = 0").count() == 20_000 and rest < 2_000


def test_no_filter_beyond_its_size_limit_and_for_no_keys(spark):
    numbers = spark.range(1000)
    assert numbers.where(BloomFilter(numbers, "id", most_bits=100).may_hold("id")).count() == 1000
    assert numbers.where(BloomFilter(numbers.limit(0), "id").may_hold(F.col("id"))).count() == 0
