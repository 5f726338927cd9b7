"""SparkSession builders for command-line jobs and local mode.

The library gives the same results in any session; these settings only affect performance.
"""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

JOB_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SINGLE_MACHINE_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Per-session class loaders would make every streaming query recompile the same generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # On a local filesystem, the default manager spawns several shell commands per file written.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def create_job_session(name: str) -> SparkSession:
    """Create a session for a submitted job; master and resources come from spark-submit."""
    return (
        SparkSession.builder.appName(f"fraudloom-{name}")
        .config(map=JOB_SETTINGS)
        .getOrCreate()
    )


def create_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    options = {
        **JOB_SETTINGS,
        **SINGLE_MACHINE_SETTINGS,
        "spark.sql.shuffle.partitions": str(cores),
        **(settings or {}),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("fraudloom")
    return builder.config(map=options).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to keep cores busy during small stages and commits.

    Blocks until all steps finish, then returns their results or raises the first exception.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        thread_targets = map(inheritable_thread_target(spark), steps)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
