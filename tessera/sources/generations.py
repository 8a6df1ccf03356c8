"""Generation folders: replace a set of tables together.

A store holds numbered folders ``gen-NNNNNN``; the newest one carrying a
``_READY`` marker is current. Writers fill a new generation and create the
marker last, so readers switch from the old set of tables to the new set at
once, and a run that stops half way leaves the current set untouched.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

READY_MARKER = "_READY"
GENERATION_PREFIX = "gen-"


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def generations(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """(number, ready) of every generation folder under ``root``, oldest first."""
    fs, p = file_system(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(GENERATION_PREFIX):
            ready = fs.exists(st.getPath().suffix("/" + READY_MARKER))
            out.append((int(name[len(GENERATION_PREFIX):]), ready))
    return sorted(out)


def generation_path(root: str, n: int) -> str:
    return f"{root.rstrip('/')}/{GENERATION_PREFIX}{n:06d}"


def current_generation(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest ready generation under ``root``, or None."""
    ready = [n for n, ok in generations(spark, root) if ok]
    return generation_path(root, ready[-1]) if ready else None


def next_generation(spark: SparkSession, root: str) -> str:
    """Folder for a new generation (not yet ready)."""
    gens = generations(spark, root)
    return generation_path(root, (gens[-1][0] + 1) if gens else 1)


def mark_ready(spark: SparkSession, generation: str) -> None:
    fs, p = file_system(spark, f"{generation}/{READY_MARKER}")
    fs.create(p, False).close()


def file_mark(spark: SparkSession, path: str) -> str:
    """A short text that stands for the files at ``path`` by their names, sizes and times."""
    fs, p = file_system(spark, path)
    files = fs.listStatus(p) if fs.exists(p) else fs.globStatus(p) or []
    known = sorted(f"{f.getPath().toString()} {f.getLen()} {f.getModificationTime()}" for f in files)
    return hashlib.md5("\n".join(known).encode()).hexdigest()
