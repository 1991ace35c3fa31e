"""Session helpers: a configured SparkSession and shared scratch folders.

Jobs that cut lineage or stage tables write under the folder the cluster
names in ``spark.checkpoint.dir``. That folder must be shared storage on a
cluster; only a local-mode session without one gets a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Python workers run one per core, so numerical libraries inside them must
#: not start thread pools of their own.
SINGLE_THREAD_ENV = {"OPENBLAS_NUM_THREADS": "1", "OMP_NUM_THREADS": "1", "MKL_NUM_THREADS": "1"}

#: Settings every session of this library relies on.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    **{f"spark.executorEnv.{k}": v for k, v in SINGLE_THREAD_ENV.items()},
}


def build_session(master: str = "local[*]", app_name: str = "tillcast",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Get or create a session with the library's defaults applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def single_threaded_workers(spark: SparkSession) -> None:
    """Make Python workers started for later UDFs use one numerical thread
    each (unless the session already chose otherwise). Several workers per
    machine each running a full BLAS thread pool slow every one of them."""
    env = spark.sparkContext.environment
    for key, value in SINGLE_THREAD_ENV.items():
        env.setdefault(key, value)


def python_workers(spark: SparkSession) -> None:
    """Prepare Python workers started for later UDFs: one numerical thread
    each, and this library's folder on their ``PYTHONPATH`` so that functions
    shipped by reference import on machines where the folder exists (on a
    cluster the package is installed on the executors instead)."""
    single_threaded_workers(spark)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([root, *paths])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Only a local-mode session without one gets a fresh private
    folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="tillcast-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
