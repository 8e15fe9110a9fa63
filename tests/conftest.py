import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from playtrace.session import STATIC_CONF, RECOMMENDED_CONF
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        **STATIC_CONF,
        **RECOMMENDED_CONF,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # Spark measures skew in bytes, so compression would hide a few thousand duplicate rows.
        "spark.shuffle.compress": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            f"org.apache.spark.sql.execution.ui.SparkListenerSQL{name}"
            for name in ("ExecutionStart", "AdaptiveExecutionUpdate")
        ),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = SparkSession.builder.master("local[4]").config(map=conf).getOrCreate()
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(temp_dir / "shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_sample() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_sample() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_sample() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_game(tmp_path_factory, small_sample) -> str:
    """The small sample plus synthetic rows covering the jobs' boundary conditions."""
    data_dir = tmp_path_factory.mktemp("odd-game")
    return made_up.write_game_data(
        data_dir, added_to=small_sample, **made_up.edge_case_tables()
    )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
