"""Where jobs write: the session's shared checkpoint folder, a new subfolder per run."""

from __future__ import annotations

from branchmart.session import checkpoint_root, run_folder


def test_checkpoint_root_follows_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = checkpoint_root(spark)
    if configured:
        assert root == configured.rstrip("/")
    else:
        assert root == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_every_run_gets_a_new_folder(spark):
    first, second = run_folder(spark, "export"), run_folder(spark, "export")
    assert first != second
    assert first.startswith(checkpoint_root(spark) + "/branchmart/export-")
