from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from linepulse.operators.skew import MIN_ROWS_OPTION
from linepulse.session import build_session
from linepulse.settings import Settings
from linepulse.sources.folders import Folder
from linepulse.sources.sinks import MAX_DELTAS_OPTION
from linepulse.sources.stores import ResultStore, open_store
from linepulse.sources.tables import TABLES
from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a non-UTC time zone, a low hot-key threshold and state compaction every other batch."""
    work_dir = tmp_path_factory.mktemp("spark")
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={work_dir / 'derby.log'}",
        "spark.ui.showConsoleProgress": "false",
        MIN_ROWS_OPTION: "30",
        MAX_DELTAS_OPTION: "2",
    }
    session = build_session("tests", "local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(work_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLES}
    )


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE coalescing so small shuffle partitions stay separate, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture(params=["folder", "database"])
def store(request, spark, tmp_path) -> ResultStore:
    """Provide each type of result store. The database is in-memory Derby, embedded in the Spark JVM."""
    url = (
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        if request.param == "database"
        else None
    )
    return open_store(
        Folder(spark, str(tmp_path / "store")), Settings(database_url=url)
    )
