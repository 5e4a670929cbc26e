"""Session helpers: the checkpoint folder comes from the session, output folders from settings."""

from aerograph.session import RECOMMENDED_CONF, apply_recommended_conf, checkpoint_dir, output_root


def test_checkpoint_dir_is_the_sessions(spark):
    assert checkpoint_dir(spark) == spark.sparkContext.getCheckpointDir()


def test_output_root_prefers_the_setting(spark):
    assert output_root(spark) == spark.conf.get("aerograph.output.dir").rstrip("/")


def test_recommended_conf(spark):
    apply_recommended_conf(spark)
    assert all(spark.conf.get(k) == v for k, v in RECOMMENDED_CONF.items())
