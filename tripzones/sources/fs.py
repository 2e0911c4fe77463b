"""Small filesystem helpers through Hadoop's FileSystem API (local, HDFS or object stores)."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst``; false when ``dst`` already exists or the move fails."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        return False
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        data = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file; fails if it already exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def count_matches(spark: SparkSession, pattern: str) -> int:
    """How many files and folders match ``pattern``."""
    fs, p = _fs(spark, pattern)
    return len(fs.globStatus(p) or [])


def version(spark: SparkSession, path: str) -> tuple[int, int]:
    """The size of a file or folder and when it last changed, to tell whether its content is still the same."""
    fs, p = _fs(spark, path)
    changed = [st.getModificationTime() for st in [fs.getFileStatus(p), *fs.listStatus(p)]]
    return fs.getContentSummary(p).getLength(), max(changed)


def parquet_columns(spark: SparkSession, path: str) -> str | None:
    """The columns in the footer of a Parquet file, or of the first file in a folder, read without a Spark job.

    Where these texts are equal, Spark gives the files the same schema. None
    for a folder with more in it than plain files, or a footer that can't be read.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    parquet = jvm.org.apache.parquet
    no_row_groups = parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
    options = parquet.HadoopReadOptions.builder(conf).withMetadataFilter(no_row_groups).build()
    fs, p = _fs(spark, path)
    try:
        found = {st.getPath().getName(): st for st in fs.listStatus(p)}
        files = {name: st for name, st in found.items() if name != "_SUCCESS" and not name.startswith(".")}
        if not files or any(name.startswith("_") or st.isDirectory() for name, st in files.items()):
            return None
        reader = parquet.hadoop.ParquetFileReader.open(parquet.hadoop.util.HadoopInputFile.fromStatus(files[min(files)], conf), options)
    except Py4JJavaError:
        return None
    try:
        footer = reader.getFileMetaData()
        return f"{footer.getSchema()} {footer.getKeyValueMetaData().get('org.apache.spark.sql.parquet.row.metadata')}"
    finally:
        reader.close()
