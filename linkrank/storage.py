"""Small file-system helpers over Hadoop's FileSystem API.

Jobs that must survive a stop mark finished work with marker files and look
for the newest finished version of a table.  Going through Hadoop's API
(rather than Python's ``os``) keeps this working on HDFS and object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that readers see either whole or not at all."""
    part = path.rsplit("/", 1)[0] + "/_part-" + uuid.uuid4().hex
    fs, p = _fs(spark, part)
    out = fs.create(p, True)
    out.write(bytearray(text, "utf-8"))
    out.close()
    if not fs.rename(p, _fs(spark, path)[1]):
        raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    return spark.read.text(path, wholetext=True).first()[0]


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def finished_versions(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers ``N`` of sub-folders ``<prefix>N`` whose write completed (``_SUCCESS``)."""
    out = []
    for name in child_names(spark, path):
        if name.startswith(prefix):
            try:
                n = int(name[len(prefix):])
            except ValueError:
                continue
            if exists(spark, f"{path}/{name}/_SUCCESS"):
                out.append(n)
    return sorted(out)
