from __future__ import annotations

import pytest

from tests.support import create_session


@pytest.fixture(scope="session")
def shuffling(spark):
    """Return a session with auto-broadcast and AQE coalescing off, to mimic large-input plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
    }
    return create_session(spark, settings)
