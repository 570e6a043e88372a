"""Where jobs write when no folder is given."""

from __future__ import annotations

from arrivals_mart.workspace import checkpoint_root, input_name, job_folder


def test_job_folders_live_under_the_sessions_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert job_folder(spark, "monthly", "sf0.01") == f"{root}/arrivals_mart/monthly/sf0.01"
    assert job_folder(spark, "a/b", "/x/") == f"{root}/arrivals_mart/a_b/x"


def test_inputs_with_one_name_have_folders_of_their_own():
    assert input_name("/a/may") == input_name("/a/may/") != input_name("/b/may")
