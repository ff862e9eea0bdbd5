"""Where jobs write, and when inputs are spread before parsing."""

from tarmac.session import new_run_dir, spread, work_root


def test_work_root_comes_from_the_checkpoint_setting(spark):
    root = work_root(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert root.replace("file:", "").startswith(configured.rstrip("/"))
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root)


def test_spread_only_when_fewer_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == cores
    many = spark.range(1000).repartition(cores * 2)
    assert spread(many).rdd.getNumPartitions() == cores * 2
    assert sorted(r[0] for r in spread(one).collect()) == list(range(100))
