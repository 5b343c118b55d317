from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame

from acopio.session import build_session
from tests.awkward_tables import build_edge_case_tables
from tests.support import write_tables

JVM_OPTIONS = [
    # Test inputs are too small to benefit from the optimising JIT compiler.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            # Use a zone with daylight saving time to expose dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables for each scale factor."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dirs(data_root, tmp_path_factory) -> dict[str, str]:
    """Return the sample, edge-case and empty dataset directories, each with all nine tables."""
    edge_case_tables = build_edge_case_tables()
    return {
        "sample": f"{data_root}/sf0.01",
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), **edge_case_tables),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"),
            layout_rows=edge_case_tables["layout_rows"],
        ),
    }


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def plans_run(spark, configure, capsys, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written or collected during the test."""
    configure({"spark.sql.maxMetadataStringLength": 1000})
    df_class, plans = type(spark.range(0)), []

    def capture_plan(action):
        def wrapper(df: DataFrame):
            df.explain()
            plans.append(capsys.readouterr().out)
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    monkeypatch.setattr(df_class, "collect", capture_plan(df_class.collect))
    return plans
