"""Small files that are written whole or not at all, and never replaced."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The path as Hadoop has it, and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Write ``text`` to the new file ``path``; False, and nothing changed, if it exists.

    The text goes to a temporary file first, so readers never see a part of it."""
    final, fs = hadoop_path(spark, path)
    folder = final.getParent()
    fs.mkdirs(folder)
    tmp, _ = hadoop_path(spark, f"{folder}/.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    try:
        return fs.rename(tmp, final) if fs.getUri().getScheme() != "file" else _link(spark, tmp, final)
    finally:
        fs.delete(tmp, False)


def _link(spark: SparkSession, tmp, final) -> bool:
    """On local disks: a rename would replace an existing file, a link never does."""
    java = spark.sparkContext._jvm.java
    target, source = (java.io.File(p.toUri().getPath()).toPath() for p in (final, tmp))
    try:
        java.nio.file.Files.createLink(target, source)
    except Py4JJavaError as e:
        if "FileAlreadyExistsException" in e.java_exception.getClass().getName():
            return False
        raise
    return True
