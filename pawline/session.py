"""Session helpers: the shared work folder and scoped SQL settings."""

from __future__ import annotations

import contextlib
import hashlib
import re
import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Intermediate tables (training blocks, model tables) are written here so
    that lineage is cut on storage every executor can reach.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        # Driver and tasks are one process here, so any folder is shared.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pawline-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared "
            "storage (for example with SparkContext.setCheckpointDir)")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh folder name under the work root for one run."""
    return f"{work_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder under the work root that a job over one source always uses, so
    that a call after a stop finds what is done."""
    return f"{work_root(spark)}/{job}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def input_version(df) -> str:
    """A digest of the files that a DataFrame reads: names, sizes and times.
    Each folder is listed once, and its listing comes over as one text."""
    spark = df.sparkSession
    found, folders = hashlib.sha256(), {}
    for path in df.inputFiles():
        folder, _, name = path.rpartition("/")
        folders.setdefault(folder, set()).add(unquote(name))
    for folder, names in sorted(folders.items()):
        fs, jpath = _fs(spark, folder)
        listed = spark.sparkContext._jvm.org.apache.commons.lang3.ArrayUtils.toString(fs.listStatus(jpath))
        files = re.findall(r"path=([^;]*); isDirectory=false; length=(\d+);.*?modification_time=(\d+)", listed)
        found.update(repr(sorted(f for f in files if f[0].rpartition("/")[2] in names)).encode())
    return found.hexdigest()[:16]


def newest_version(spark: SparkSession, path: str) -> int | None:
    """The number of the newest complete folder ``v<number>`` under ``path``."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(jpath)]
    done = [int(n[1:]) for n in names if re.fullmatch(r"v[0-9]+", n)
            and path_exists(spark, f"{path}/{n}/_SUCCESS")]
    return max(done, default=None)


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file under a temporary name, then put it in place of
    an earlier one in a single step: a stop leaves the old file or the new one."""
    fs, jpath = _fs(spark, path)
    sc = spark.sparkContext
    jvm = sc._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}._tmp-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    how = sc._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(tmp), fs.makeQualified(jpath), how)


@contextlib.contextmanager
def scoped_conf(spark: SparkSession, **settings):
    """Set SQL settings for the actions inside the block, then restore them."""
    old = {}
    for key, value in settings.items():
        key = key.replace("__", ".")
        old[key] = spark.conf.get(key, None)
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


_SHIPPED: set = set()

# One BLAS thread per Python worker: parallelism comes from Spark tasks, and
# the kernels' many small matrix products lose most of their time to thread
# synchronisation otherwise.
WORKER_ENV = {"OPENBLAS_NUM_THREADS": "1", "OMP_NUM_THREADS": "1", "MKL_NUM_THREADS": "1"}


def single_threaded_workers(spark: SparkSession) -> None:
    """Start Python workers of later jobs with single-threaded BLAS."""
    env = spark.sparkContext.environment
    for k, v in WORKER_ENV.items():
        env.setdefault(k, v)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it
    installed: zip it once per application and add it like --py-files."""
    import os
    import tempfile
    import zipfile
    single_threaded_workers(spark)
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    fd, zpath = tempfile.mkstemp(prefix="pawline-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(zpath, "w") as z:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(zpath)
    _SHIPPED.add(app)
