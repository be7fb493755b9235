"""Session-level helpers: where jobs keep checkpoints, models and outputs.

Jobs never invent machine-local folders on a cluster. Shared state lives under
the folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode
session without that setting (tests, a laptop) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# A stream works off the files it finds in this many micro-batches at most.
BACKLOG_BATCHES = 8


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder set on the context).
    When neither is set and the master is local, a new temporary folder is
    made and set as the checkpoint folder; on a cluster that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        context_dir = spark.sparkContext.getCheckpointDir()
        # The context keeps its checkpoints one level down, in a per-run folder.
        root = context_dir.rsplit("/", 1)[0] if context_dir else None
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    root = tempfile.mkdtemp(prefix="commentsense-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table under the checkpoint root and read it back.

    For results that several later steps read: they are computed once, and a
    lost executor never recomputes what came before.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def hadoop_list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder, sorted; empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def input_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and modification time of every file at or below a path, sorted.

    A checkpoint named after these is not reused once its input has changed.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(p, True)
    files = []
    while found.hasNext():
        status = found.next()
        files.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(files)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts.

    Stream sources watch folders (or globs). A single file is turned into a
    glob that matches exactly that file, so a stored table can be replayed as
    a stream in its stored order.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        trimmed = path.rstrip("/")
        return f"{trimmed[:-1]}[{trimmed[-1]}]"
    return path


def files_per_batch(spark: SparkSession, path: str) -> int:
    """How many files a micro-batch takes, for a stream that reads a folder, file or glob.

    Each batch costs time of its own (planning, state, commits, what it reads of
    earlier batches), so batches grow with the backlog instead of in number. A file
    with one row group is read by one task, so a batch has as many files as there are
    cores, or a multiple of that.
    """
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p) or []
    names = [name for status in found for name, _, _ in input_files(spark, status.getPath().toString())]
    data = sum(not name.rsplit("/", 1)[1].startswith(("_", ".")) for name in names)
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, -(-data // (BACKLOG_BATCHES * cores)))
