"""Session-level helpers: table paths, the shared checkpoint folder and job workspaces."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage and to keep job state.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh folder of its own, so tests and
    single-machine runs work unchanged; a cluster session must set it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster session"
        )
    folder = tempfile.mkdtemp(prefix="tabwise-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows in the same
    partitions (positions, offsets), and where a lost executor must not force
    a recomputation that could place rows differently.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _code_digest() -> str:
    """Digest of this package's source, so state written by other code is never reused."""
    root = os.path.dirname(os.path.abspath(__file__))
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(name.encode() + fh.read())
    return digest.hexdigest()


_CODE_DIGEST = _code_digest()


def data_key(spark: SparkSession, data_folder: str) -> str:
    """Key of a data folder's present files and of this library's code.

    State that a job saves to reuse it is kept under this key, so changed data
    never meets old results. Files are listed by Spark's own file system, with
    their sizes and modification times, so any storage works.
    """
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(data_folder)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    found = []
    files = fs.listFiles(path, True) if fs.exists(path) else None
    while files is not None and files.hasNext():
        f = files.next()
        found.append(f"{f.getPath().toString()}:{f.getLen()}:{f.getModificationTime()}")
    text = "|".join([fs.makeQualified(path).toString(), *sorted(found), _CODE_DIGEST])
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def workspace(spark: SparkSession, data_folder: str, explicit: str | None = None) -> str:
    """Folder holding the written outputs of jobs run over ``data_folder``.

    Defaults to a subfolder of the shared checkpoint folder keyed by the data
    folder's contents and by this library's code, so that saved models and
    tables are found again by later jobs over the same data, and never reused
    after the data or the code changed.
    """
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return f"{os.path.dirname(base)}/tabwise-work/{data_key(spark, data_folder)}"
