from stayscore.session import session_defaults

CONFIG_KEY = "spark.sql.files.maxRecordsPerFile"


def test_session_config_takes_precedence_over_default(spark):
    with session_defaults(spark, {"spark.sql.shuffle.partitions": 3}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_default_applies_until_last_overlapping_context_exits(spark):
    first_context = session_defaults(spark, {CONFIG_KEY: 5})
    first_context.__enter__()
    with session_defaults(spark, {CONFIG_KEY: 6}):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(CONFIG_KEY) == "5"
    assert spark.conf.get(CONFIG_KEY, None) is None
