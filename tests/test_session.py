"""Job outputs go below the session's shared checkpoint folder."""

from adlens.session import checkpoint_root, new_work_dir


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = new_work_dir(spark, "report"), new_work_dir(spark, "report")
    assert a != b and a.startswith(root.rstrip("/") + "/adlens/report/")
