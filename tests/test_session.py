"""Work folders live under the session's shared checkpoint folder, one new folder per run."""

from __future__ import annotations

from txnwatch.session import checkpoint_root, work_dir


def test_work_dirs_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    configured = spark.sparkContext.getCheckpointDir()
    assert configured.startswith(root)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b
    assert a.startswith(root.rstrip("/") + "/txnwatch/job-") and b.startswith(root.rstrip("/") + "/txnwatch/job-")
