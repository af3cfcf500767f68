"""Where jobs put the tables and streaming state they write.

On a cluster, job outputs and checkpoints must live in shared storage that
every executor and a restarted driver can reach. The cluster names that place
in ``spark.checkpoint.dir``; jobs read it from the session. Only a local
session without that setting (a laptop or a test run) gets a fresh
temporary folder, which is then registered as its checkpoint directory.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def _context(spark: SparkSession):
    """The SparkContext, or None for a session without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir``.

    Falls back to the SparkContext checkpoint directory when one was set in
    code. A local session without either gets a new temporary folder, set as
    its checkpoint directory so that later calls and ``checkpoint()`` use it
    too. A cluster session without a setting is an error: a machine-local
    folder would not survive the loss of that machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = _context(spark)
    if sc is not None and sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (for example on the "
            "cluster file system) before running jobs that write tables"
        )
    folder = tempfile.mkdtemp(prefix="tripkit-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df):
    """Materialise a small, reused DataFrame in the checkpoint folder.

    ``DataFrame.checkpoint`` writes it once to the shared checkpoint folder
    and cuts its lineage: later readers scan the written copy, and losing an
    executor loses nothing. Only for results of bounded size.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """``df`` written once to the shared folder and read back.

    For loops: a checkpointed plan keeps what Spark derived about its columns,
    which can double with every pass; a table starts afresh.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/tripkit/{job}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The lasting folder of a job that resumes, one for each ``source``."""
    return f"{shared_dir(spark)}/tripkit/{job}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"


def join(*parts: str) -> str:
    """Join path parts; keeps URI schemes such as ``hdfs://`` intact."""
    head, *rest = parts
    return head.rstrip("/") + "".join("/" + p.strip("/") for p in rest) if rest else head


__all__ = ["job_dir", "join", "run_dir", "shared_dir", "stored"]
