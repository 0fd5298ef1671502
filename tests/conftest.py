from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrameWriter, SparkSession

from shelfline.operators.ordered import SMALL_GROUP_SETTING
from shelfline.session import start_session
from shelfline.sources.files import Folder
from shelfline.sources.store import Snapshot, Store
from tests.helpers import plan_of

settings.register_profile(
    "spark",
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Retry failed tasks, as a cluster would.
    session = start_session(
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # The tests run thousands of tiny jobs, which finish faster with only the C1 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-data code paths by disabling broadcast joins and splitting groups
    into slices. It also changes the ANSI mode and time zone, neither of which should affect results.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(SMALL_GROUP_SETTING, "1")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(params=["spark", "strained"])
def either_session(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stopped():
    """Return a context manager that fails a job after it writes its files but before it commits them."""

    @contextmanager
    def fail_before_commit(after_versions: int = 0) -> Iterator[None]:
        original_create_text = Folder.create_text
        allowed_commits = iter(range(after_versions))

        def commit_or_fail(*args) -> None:
            if next(allowed_commits, None) is None:
                raise InterruptedError("stopped by the test")
            original_create_text(*args)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "create_text", commit_or_fail)
            yield

    return fail_before_commit


@pytest.fixture
def scanned_folders(monkeypatch) -> list[set[str]]:
    """Record the folders scanned by each store read, in call order."""
    scans, original_scan = [], Snapshot._scan

    def record_scan(snapshot, folders, schema):
        scans.append(set(folders))
        return original_scan(snapshot, folders, schema)

    monkeypatch.setattr(Snapshot, "_scan", record_scan)
    return scans


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Record the query plan of the latest write to each store table."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        plans[path.split("/")[-2]] = plan_of(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return plans
