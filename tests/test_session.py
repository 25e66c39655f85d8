from portolan.session import RECOMMENDED_CONF, cluster_conf


def test_cluster_conf_scales_with_input_and_is_capped():
    small = cluster_conf(8, 10**8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    large = cluster_conf(8000, 100 * 1024**4)
    assert 24_000 <= int(large["spark.sql.shuffle.partitions"]) <= 50_000
    assert int(cluster_conf(100_000, 10**15)["spark.sql.shuffle.partitions"]) == 50_000
    assert large["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 * 1024)


def test_recommended_conf_keeps_adaptive_execution_and_no_ui():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
