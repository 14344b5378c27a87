"""Where jobs keep their outputs, and helpers for small files and folders there.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``, so every
executor and a restarted driver see the same files. The setting is read from the session;
nothing here invents a machine-local folder.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "ratinglab.output.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for outputs: ``ratinglab.output.dir`` if set, else ``spark.checkpoint.dir``."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No shared output folder: set spark.checkpoint.dir (or ratinglab.output.dir) "
            "to a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpointing at the shared root if it has no folder yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(join(shared_root(spark), "checkpoints"))


def dataset_key(tables_dir: str) -> str:
    """A stable folder name for the outputs derived from one folder of input tables."""
    path = os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir
    name = re.sub(r"[^A-Za-z0-9._-]+", "_", os.path.basename(path.rstrip("/"))) or "tables"
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:10]
    return f"{name}-{digest}"


def join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


def output_dir(spark: SparkSession, tables_dir: str, *names: str) -> str:
    """Folder for an output derived from ``tables_dir``: ``<root>/ratinglab/<key>/<names...>``."""
    return join(shared_root(spark), "ratinglab", dataset_key(tables_dir), *names)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def create_marker(spark: SparkSession, path: str, text: str = "") -> bool:
    """Create a small file atomically; False if it already exists."""
    fs, hpath, _ = _hadoop_fs(spark, path)
    try:
        out = fs.create(hpath, False)
    except Exception:
        if fs.exists(hpath):
            return False
        raise
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself made in this run."""
    fs, hpath, _ = _hadoop_fs(spark, path)
    fs.delete(hpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it."""
    fs, hpath, _ = _hadoop_fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hpath, _ = _hadoop_fs(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def latest_version(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    """Number and text of the newest version published in ``folder``."""
    versions = [int(n) for n in list_names(spark, folder) if n.isdigit()]
    return (max(versions), read_text(spark, join(folder, str(max(versions))))) if versions else None


def publish_version(spark: SparkSession, folder: str, version: int, text: str) -> bool:
    """Publish ``text`` as a version, whole or not at all; False if another writer has that number.

    The text is written aside first and then renamed, which fails where the name is taken.
    """
    aside = join(folder, f"_writing-{uuid.uuid4().hex}")
    write_text(spark, aside, text)
    fs, source, jvm = _hadoop_fs(spark, aside)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    plain = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    target = join(folder, str(version))
    try:
        files.rename(source, jvm.org.apache.hadoop.fs.Path(target), plain)
    except Exception:
        fs.delete(source, False)
        if path_exists(spark, target):
            return False
        raise
    return True
