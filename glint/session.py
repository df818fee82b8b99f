"""Session helpers: the shared working folder and table loading.

Jobs that must write (exports, merged tables, stream checkpoints, staged object
stores) put their files under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is visible to the driver and every
executor, so a lost executor never takes written state with it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The setting is read from the session.  Only a local-mode session without
    one gets a fresh folder of its own; a cluster session without one is an
    error, because a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="glint-"))
    return sc.getCheckpointDir().rstrip("/")


# State store class for streams whose state grows with the data (Spark's RocksDB provider).
_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def disk_state_store(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, unless the session names a state store.

    The default store holds all state in executor memory; RocksDB keeps it on
    local disk and checkpoints it to the stream's checkpoint folder, so state
    that grows with the data does not exhaust memory.  A restarted stream keeps
    the store recorded in its checkpoint.
    """
    if spark.conf.get(_STATE_STORE_KEY, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_KEY)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder name under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def path_status(spark: SparkSession, path: str) -> str | None:
    """``"file"``, ``"folder"``, or None where nothing is."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(place):
        return None
    return "folder" if fs.getFileStatus(place).isDirectory() else "file"


def stream_table(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """Stream the files of the Parquet table ``<root>/<name>.parquet``, be it a folder or a single file."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1000)
    path = f"{root.rstrip('/')}/{name}.parquet"
    if path_status(spark, path) == "folder":
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the ``glint`` package importable in Python workers (once per SparkContext).

    Functions run by ``mapInArrow`` or pandas UDFs refer to ``glint`` modules;
    the package is zipped on the driver and handed to executors with
    ``addPyFile``, as ``--py-files`` would.
    """
    import os
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg = Path(__file__).resolve().parent
    out = Path(tempfile.mkdtemp(prefix="glint-pyfiles-")) / "glint.zip"
    with zipfile.ZipFile(out, "w") as zf:
        for f in sorted(pkg.rglob("*")):
            if f.is_file() and "__pycache__" not in f.parts:
                zf.write(f, os.path.join("glint", f.relative_to(pkg).as_posix()))
    sc.addPyFile(str(out))
    _SHIPPED.add(id(sc))


def spread(df: DataFrame) -> DataFrame:
    """Spread the rows of a scan over the cluster before costly per-row work (decoding, resizing).

    ``df`` is a table as read, at most filtered or with fewer columns: to count
    the partitions of a joined or grouped one, Spark would have to run it.

    Only an input with fewer partitions than the cluster has task slots (a
    small table read as one split) is repartitioned; a large input already has
    many splits and is left where it is, so its bytes are not shuffled.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
