import os
import uuid
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from clickscore.sources.dataset import Dataset
from clickscore.sources.model_store import ModelStore

pytest.register_assert_rewrite("tests.duck")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone has a DST gap within the click logs (10 March 2024).

    It starts in an empty directory so that, as on a cluster, tasks cannot import the package.
    """
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    with chdir(tmp_path_factory.mktemp("session")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.abspath(os.path.join(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def tiny(spark) -> Dataset:
    return Dataset(spark, get_sample_data_dir("sf0.001"))


@pytest.fixture(scope="session")
def small(spark) -> Dataset:
    return Dataset(spark, get_sample_data_dir("sf0.01"))


@pytest.fixture
def store(spark, tmp_path) -> ModelStore:
    return ModelStore(spark, str(tmp_path / "models"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config for the duration of a test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def stages_of(spark):
    """Return a function that runs an action and collects the metrics of its Spark stages."""
    sc = spark.sparkContext

    def collect_stage_metrics(action) -> list:
        job_group = uuid.uuid4().hex
        tracker = sc.statusTracker()
        jvm_sc = sc._jsc.sc()
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        tracked_ids = (
            stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
        )
        return list(map(jvm_sc.statusStore().lastStageAttempt, tracked_ids))

    return collect_stage_metrics
