"""File-system helpers over the Hadoop FileSystem API of the session.

Only metadata operations run here (list, rename, small header files); data
always moves through Spark tasks.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return _fs(spark, path).exists(_path(spark, path))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs = _fs(spark, path)
    p = _path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder``; empty when it does not exist."""
    fs = _fs(spark, folder)
    p = _path(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def list_partition_files(spark: SparkSession, folder: str, column: str) -> dict[str, list[str]]:
    """Data files of each ``column=value`` sub-folder of a partitioned write, by value, from one listing."""
    fs = _fs(spark, folder)
    found: dict[str, list[str]] = {}
    if not fs.exists(_path(spark, folder)):
        return found
    listing = fs.listFiles(_path(spark, folder), True)
    while listing.hasNext():
        path = listing.next().getPath().toString()
        parent, name = path.rsplit("/", 2)[1:]
        if parent.startswith(column + "=") and not name.startswith(("_", ".")):
            found.setdefault(unquote(parent[len(column) + 1 :]), []).append(path)
    return found


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def move_replacing(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``, replacing a file already at ``dst`` in one step."""
    jvm = _jvm(spark)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    dst_path = _path(spark, dst)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst_path.toUri(), conf)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    rename_options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_options[0] = overwrite
    context.rename(_path(spark, src), dst_path, rename_options)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small UTF-8 text file (header-only files, notes on how a table is stored)."""
    out = _fs(spark, path).create(_path(spark, path), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small UTF-8 text file, or None if it does not exist."""
    if not exists(spark, path):
        return None
    source = _fs(spark, path).open(_path(spark, path))
    try:
        return _jvm(spark).org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that the calling job created in this run."""
    _fs(spark, path).delete(_path(spark, path), True)
