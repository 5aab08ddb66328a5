import pytest

from tellerflow.llm import runtime
from tellerflow.session import default_settings


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Force shuffle joins, simulating a corpus whose lookup tables are all too large to broadcast."""
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", -1)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
