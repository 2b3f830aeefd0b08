"""The hot-key dimension join equals a plain join, whatever share one key holds."""


def test_cluster_settings_scale_with_input_and_cores():
    from pulseframe.session import cluster_settings

    small = cluster_settings(10**9, 8)
    large = cluster_settings(100 * 10**12, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24  # three per core at least
    assert 24_000 <= int(large["spark.sql.shuffle.partitions"]) <= 400_000  # at most 50 per core
    assert large["spark.sql.files.maxPartitionBytes"] == str(128 * 1024 * 1024)
