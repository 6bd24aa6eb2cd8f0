"""File system checks through Hadoop, so shared folders (HDFS, S3, ...) work."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Entry names directly under ``folder``; empty when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create one small file with ``text``; fails rather than overwrite.

    Used for ledger changes: a file per change, visible whole once closed,
    with no Spark job per write.
    """
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create one small file that readers see whole or not at all; ``path`` must be new."""
    folder, name = path.rsplit("/", 1)
    hidden = f"{folder}/.{name}"
    write_text(spark, hidden, text)
    fs, p = _fs(spark, path)
    if not fs.rename(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hidden), p):
        raise OSError(f"cannot create {path}")


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def read_text(spark: SparkSession, path: str) -> str:
    """Whole content of a small file, read through Hadoop without a Spark job."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for folders that the caller itself made in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
