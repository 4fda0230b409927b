"""Where jobs keep checkpoints and the tables they write.

Lineage is cut with reliable checkpoints and written tables, never with
``localCheckpoint``: a lost executor must not lose a step.  Both live under
the shared folder the cluster names in ``spark.checkpoint.dir``.  Only a
local-mode session without that setting gets a private temporary folder,
because on a local master the driver's disk is the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Rows of a table that loops join again and again, for each of its partitions.
ROWS_A_PARTITION = 50_000
#: Most rows of a large table that one task groups, and about how many bytes of a shuffle they are.
ROWS_A_TASK, BYTES_A_TASK = 500_000, "16m"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(HDFS, object store) that every executor can reach"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, under the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/linkrank-runs/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def partitions_for(spark: SparkSession, rows: int) -> Iterator[int]:
    """How many partitions a table of ``rows`` rows needs; shuffles inside the block make as many.

    A loop that keeps such a table in place shuffles something to it in every step.
    Both sides must have equally many partitions, which adaptive execution cannot
    lower then, and for a small table most of the time would go into starting tasks.
    There are never more than the session sets.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    wanted = max(1, min(int(before), -(-rows // ROWS_A_PARTITION)))
    spark.conf.set(name, wanted)
    try:
        yield wanted
    finally:
        spark.conf.set(name, before)


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Shuffles of a table of ``rows`` rows give each task a bounded share, so that its memory does not grow with the table.

    With a fixed number of partitions each of them grows, and adaptive execution
    merges them further while there are more than cores.  A session that sets more
    partitions keeps them.
    """
    partitions, size = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {name: spark.conf.get(name) for name in (partitions, size)}
    spark.conf.set(partitions, max(int(before[partitions]), -(-rows // ROWS_A_TASK)))
    spark.conf.set(size, BYTES_A_TASK)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
