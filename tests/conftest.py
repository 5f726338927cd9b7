import os
import uuid
from itertools import takewhile
from pathlib import Path

import pytest

from fraudloom.session import create_local_session
from tests.awkward import make_edge_case_tables
from tests.support import write_tables

# Test queries are too short-lived to benefit from the optimizing JIT compiler.
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a large UTC offset to expose time-zone-dependent results."""
    session = create_local_session(
        os.cpu_count(),
        {
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": TEST_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Marquesas",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def widest_stage(spark):
    """Yield a function that returns the maximum task count across the test's stages so far."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    tracker = sc.statusTracker()

    def get_max_task_count():
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = [
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        ]
        return max(stage.numTasks for stage in stages if stage)

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield get_max_task_count
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture
def rows_read(spark):
    """Return a function that counts the input rows read by the test's tasks so far."""
    sc = spark.sparkContext
    listener_bus = sc._jsc.sc().listenerBus()
    status_store = sc._jsc.sc().statusStore()
    no_quantiles = sc._gateway.new_array(sc._jvm.double, 0)

    def iter_stages_newest_first():
        listener_bus.waitUntilEmpty()
        stages = status_store.stageList(
            None, False, False, no_quantiles, None
        ).iterator()
        while stages.hasNext():
            yield stages.next()

    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )

    def count_input_rows():
        new_stages = takewhile(
            lambda stage: stage.stageId() > baseline_stage_id,
            iter_stages_newest_first(),
        )
        return sum(stage.inputRecords() for stage in new_stages)

    return count_input_rows
