"""Where jobs keep the files they write: saved models, snapshots, stream progress.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets a
fresh temporary folder, so notebooks and tests work out of the box; a cluster
session without it is refused rather than writing to one machine's disk.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        folder = configured
    else:
        folder = spark.sparkContext.getCheckpointDir()
        if folder is None:
            master = spark.sparkContext.master
            if not master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; a cluster needs a shared folder for "
                    "checkpoints, saved models and snapshots"
                )
            key = id(spark.sparkContext)
            if key not in _LOCAL_FALLBACK:
                _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="topictree-")
            folder = _LOCAL_FALLBACK[key]
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder.rstrip("/") + "/checkpoints")
    return folder.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over one set of inputs.

    Reruns over the same inputs reuse it (so writes overwrite and streams resume),
    while runs over other inputs never share state with them.
    """
    tag = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/{job}/{tag}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    Used between the expensive stages of the topic tree, so that a lost executor
    recomputes from the checkpoint rather than from the raw corpus.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
