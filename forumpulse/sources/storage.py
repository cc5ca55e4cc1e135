"""Small file-system queries through Hadoop's FileSystem API.

These go through the session's Hadoop configuration, so they work the same
on local disk, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it exists."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, False).close()


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file rather than a folder."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Paths of the folders directly under ``path`` whose writing job has finished."""
    fs, hpath = _fs_and_path(spark, f"{path}/*/_SUCCESS")
    return sorted(s.getPath().getParent().toString() for s in fs.globStatus(hpath) or ())


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it is missing)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def files_under(spark: SparkSession, path: str) -> dict[str, str]:
    """Data files under ``path``, or the file itself: name, size and modification time of each, and its path."""
    fs, hpath = _fs_and_path(spark, path)
    found, files = {}, fs.listFiles(hpath, True)
    while files.hasNext():
        st = files.next()
        if not st.getPath().getName().startswith(("_", ".")):
            found[f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}"] = st.getPath().toString()
    return found


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove ``path`` and what it holds. Only for folders that the calling run wrote itself."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the files under ``paths``: names, sizes and modification times.

    It changes whenever a file is added, removed or rewritten, so it can key
    results derived from those files.
    """
    import hashlib

    digest = hashlib.sha1()
    for path in paths:
        fs, hpath = _fs_and_path(spark, path)
        if not fs.exists(hpath):
            digest.update(f"{path}:missing".encode())
            continue
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode())
    return digest.hexdigest()[:16]
