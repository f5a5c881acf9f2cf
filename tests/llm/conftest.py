import pytest

from desklens.session import session_settings


@pytest.fixture(autouse=True, scope="package")
def no_automatic_broadcasts(spark):
    """Disable automatic broadcasts so small tables use shuffle joins, as large tables do."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, settings):
        yield
