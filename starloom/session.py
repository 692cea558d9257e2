"""Where jobs keep the tables they write.

Warehouse state, staging layers and stream checkpoints live below the shared
folder the cluster names in ``spark.checkpoint.dir``.  Every job run takes a
fresh sub-folder of its own, so concurrent or repeated runs never overwrite
each other's output.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Folders that this process has made and may remove again.
_made: set[str] = set()

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session may fall back to a folder of its own, because
    there the only machine is the one running the job.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
    )


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/starloom/{job}-{uuid.uuid4().hex[:12]}"


def note_made(folder: str) -> str:
    """Remember a new folder of this process, so that ``remove_made`` may remove it."""
    _made.add(folder)
    return folder


def made_below(root: str) -> list[str]:
    """The folders below ``root`` that this process made and hasn't removed."""
    return sorted(f for f in _made if f.startswith(f"{root}/"))


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def remove_made(spark: SparkSession, path: str) -> bool:
    """Remove a path with all below it, but only if this process made it.

    Returns whether it did.  What other processes made stays, wherever it lies.
    """
    if not any(f"{path}/".startswith(f"{folder}/") for folder in _made):
        return False
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    _made.discard(path)
    return True
