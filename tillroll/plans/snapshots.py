"""Derived tables written once per input snapshot and session.

Several jobs start from the same derived table (clean invoice lines,
encoded films).  Writing it once under the checkpoint folder and letting
every job scan it cuts the lineage and avoids recomputing shuffles.  The
input is identified by its files with their sizes and times, so a file that
is replaced in place means a new derived table.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

_TABLES: dict[tuple[str, str], str] = {}
_LOCK = threading.Lock()


def snapshot_id(spark: SparkSession, source_path: str) -> str:
    """A short fingerprint of the files of the table at ``source_path``: their
    paths, sizes and modification times.  Files are listed, not opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source_path)
    listed = files.select("path", "length", "modificationTime")
    state = listed.agg(F.count("*"), F.sum(F.xxhash64(*listed.columns).cast("decimal(20,0)"))).first()
    return hashlib.sha256(f"{tuple(state)}".encode()).hexdigest()[:16]


def derived_path(spark: SparkSession, name: str, source_path: str, build: Callable[[str], None], variant: str = "") -> str:
    """Folder holding ``name`` derived from the table at ``source_path``, built
    by ``build(path)`` into a fresh folder on first use in this process."""
    root = checkpoint_root(spark)
    key = (root, f"{name}|{snapshot_id(spark, source_path)}|{variant}")
    with _LOCK:
        path = _TABLES.get(key)
        if path is None:
            path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
            build(path)
            _TABLES[key] = path
        return path
