"""Work folders live under the session's shared checkpoint folder and are fresh per run."""

from __future__ import annotations

from tickerflow.session import new_work_dir, shared_dir


def test_work_dirs_are_fresh_and_shared(spark):
    base = shared_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir()
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b
    assert a.startswith(base.rstrip("/")) and b.startswith(base.rstrip("/"))
    spark.range(3).write.parquet(f"{a}/t")
    assert spark.read.parquet(f"{a}/t").count() == 3
