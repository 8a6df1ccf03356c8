from tessera.session import checkpoint_root, scratch_dir


def test_scratch_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root
    a, b = scratch_dir(spark, "x"), scratch_dir(spark, "x")
    assert a != b and a.startswith(root.rstrip("/")) and "tessera-x-" in a
