"""A minimal commit log: which version of a stored table is complete, and up to
which feed position it has consumed.

Each commit is one small JSON file, written under a temporary name and renamed
into place, so a run that dies before its commit leaves the previous commit in
force and its half-written version is simply rewritten by the next run.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_commit(spark: SparkSession, root: str, below: int | None = None) -> tuple[int, dict] | None:
    """The highest committed version under ``root`` (optionally below ``below``)
    and its payload, if any."""
    p, fs = _fs(spark, f"{root}/_commits")
    if not fs.exists(p):
        return None
    versions = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.endswith(".json") and name[:-5].isdigit():
            if below is None or int(name[:-5]) < below:
                versions.append(int(name[:-5]))
    if not versions:
        return None
    version = max(versions)
    f, _ = _fs(spark, f"{root}/_commits/{version}.json")
    stream = fs.open(f)
    try:
        data = bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    finally:
        stream.close()
    return version, json.loads(data.decode("utf-8"))


def commit(spark: SparkSession, root: str, version: int, payload: dict) -> None:
    """Atomically record ``version`` as complete with ``payload``."""
    tmp, fs = _fs(spark, f"{root}/_commits/.{version}.json.tmp")
    final, _ = _fs(spark, f"{root}/_commits/{version}.json")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(json.dumps(payload).encode("utf-8")))
    finally:
        out.close()
    if fs.exists(final):
        # Already committed by an earlier attempt of the same step, which wrote
        # the same content; keep it and drop only the file made just now.
        fs.delete(tmp, False)
        return
    if not fs.rename(tmp, final):
        raise OSError(f"could not commit version {version} under {root}")
