import pytest

from pricetrail.llm.frames import BROADCAST_ROWS_SETTING


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcasting so that small tables use the same join strategies as large ones."""
    spark.conf.set(BROADCAST_ROWS_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_ROWS_SETTING)
