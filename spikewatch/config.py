"""Job parameters and session helpers."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Settings:
    """Parameters shared by the baseline, alert and report jobs.

    window:  length of the tumbling count window in seconds; must divide a day.
    delay:   event-time watermark delay of the streaming jobs, in seconds.
    factor:  a live window alerts when its count exceeds factor x baseline.
    trigger: processing-time trigger of the live job, in seconds.
    k:       rows kept on the leaderboard.
    """

    window: int = 300
    delay: int = 30
    factor: float = 4
    trigger: int = 1
    k: int = 50

    def __post_init__(self) -> None:
        if self.window <= 0 or 86400 % self.window != 0:
            raise ValueError("window must be a positive number of seconds that divides 24 hours")
        if self.delay < 0:
            raise ValueError("delay must not be negative")


DEFAULTS = Settings()

# Tasks among which requests are dealt before they are grouped by keys that hardly repeat.  Grouping
# them where they are read saves nothing, and there a task holds all groups of a whole file.  Up to
# 200 tasks, Spark deals rows straight to files instead of sorting them in memory first.
GROUPING_TASKS = 200


def use_utc(spark: SparkSession) -> None:
    """Day boundaries and slot labels are defined in UTC; pin the session to it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Root folder for checkpoints and intermediate tables.

    This is ``spark.checkpoint.dir``, or the directory set with
    ``SparkContext.setCheckpointDir``.  On a cluster it must name storage
    that every executor and the driver can reach; there is no other default
    there, because each executor would write to its own disk.  A local
    session without one uses a subfolder of its warehouse.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/spikewatch-work"
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
