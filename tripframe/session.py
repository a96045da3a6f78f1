"""Session-level helpers: the shared checkpoint folder and work folders for written tables.

Jobs that cut lineage (global ranking, iterative model fitting) and jobs that write tables or
models need a folder every executor can reach. The cluster names it in ``spark.checkpoint.dir``;
it is read from the session and used as given. Only a local-mode session without that setting
(a laptop or a test run) gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOT: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; a private temp folder in local mode."""
    conf = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if conf:
        return conf.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOT:
        _LOCAL_ROOT[app] = tempfile.mkdtemp(prefix="tripframe-")
    return _LOCAL_ROOT[app]


def model_root(spark: SparkSession) -> str:
    """Folder for persisted models that later jobs reuse.

    Under the shared ``spark.checkpoint.dir`` on a cluster; a local session without that setting
    uses one stable folder in the machine's temporary area, so a model trained by one local job is
    found by the next.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return f"{conf.rstrip('/')}/tripframe-models"
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return os.path.join(tempfile.gettempdir(), "tripframe-models")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder; returns it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(os.path.join(shared_root(spark), "checkpoints"))
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where two jobs must see exactly the same rows in exactly the same partitions (for example
    a range-partitioned sort whose partition offsets are computed by one job and applied by
    another). A lost executor then re-reads the checkpoint instead of recomputing a sample-based
    partitioning that could come out different.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A folder under the shared root for tables and models written by this application."""
    app = spark.sparkContext.applicationId
    leaf = "-".join(parts)
    if unique:
        leaf = f"{leaf}-{uuid.uuid4().hex[:12]}"
    return os.path.join(shared_root(spark), "tripframe-work", app, leaf)


def compile_wide_projections(spark: SparkSession) -> None:
    """Let Spark split the code of projections that fill a large method.

    The JVM never compiles a method of more than 8,000 bytes, so that each row would be interpreted. Spark checks this
    limit only if it is set; a lower one is kept.
    """
    limit = "spark.sql.codegen.hugeMethodLimit"
    if int(spark.conf.get(limit)) > 8000:
        spark.conf.set(limit, "8000")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def spread(df: DataFrame) -> DataFrame:
    """At least one partition per core for CPU-heavy stages (never fewer than the input has).

    Large inputs already have more partitions than cores and pass through untouched; a small input
    read as a few row groups is spread so every core takes part.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def place_rows(df: DataFrame, key: str = "row_id", rows_each: int = 50_000, least: int = 8) -> DataFrame:
    """``df`` dealt by a hash of ``key`` and sorted by it, the same on every cluster.

    Learners that draw samples per partition then see the same rows in the same places, however the
    input was laid out and however many cores there are.
    """
    parts = max(least, -(-df.count() // rows_each))
    return df.repartition(parts, key).sortWithinPartitions(key)


def stream_path(spark: SparkSession, name: str, source: str) -> str:
    """The lasting folder of a stream over ``source``, so that a later run finds its checkpoint."""
    return os.path.join(shared_root(spark), "tripframe-streams", f"{name}-{hashlib.sha256(source.encode()).hexdigest()[:16]}")


def file_stamp(spark: SparkSession, path: str) -> str:
    """Size and time of a single file; empty for a folder, whose files may only be added to."""
    of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = of.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(of)
    return f"{status.getLen()}|{status.getModificationTime()}" if status.isFile() else ""
