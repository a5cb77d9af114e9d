"""Where jobs keep the tables they write, and how repeated requests reuse them.

A job that builds a table several later jobs read (a base snapshot, a history,
a warehouse dimension) writes it once under a shared folder and reads it back.
Writing cuts the lineage, so a lost executor only recomputes from that table,
and the read-back plan is a plain Parquet scan that Catalyst can prune.

The folder is the session's ``spark.checkpoint.dir``, which a cluster points at
shared storage.  Only a local session without that setting gets a private
temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_LOCK = threading.Lock()
_KEY_LOCKS: dict[tuple[str, str], threading.RLock] = {}
_MEMO: dict[tuple[str, str], object] = {}
_RUN_IDS: dict[str, str] = {}


def _key_lock(key: tuple[str, str]) -> threading.RLock:
    """A lock per memo key, so independent tables build side by side."""
    with _LOCK:
        lock = _KEY_LOCKS.get(key)
        if lock is None:
            lock = _KEY_LOCKS[key] = threading.RLock()
        return lock


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint directory).
    A local session without one gets a fresh temporary folder; a cluster
    session without one is an error, since executors cannot share a
    machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage before running jobs"
            )
        root = tempfile.mkdtemp(prefix="hirescope-")
        spark.sparkContext.setCheckpointDir(root)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def run_dir(spark: SparkSession) -> str:
    """A folder private to this Spark application, under the checkpoint root."""
    app = spark.sparkContext.applicationId
    with _LOCK:
        if app not in _RUN_IDS:
            _RUN_IDS[app] = f"{app}-{uuid.uuid4().hex[:8]}"
        return os.path.join(checkpoint_root(spark), "hirescope", _RUN_IDS[app])


def table_path(spark: SparkSession, scope: str, name: str) -> str:
    """Path of the table ``name`` built from input ``scope`` in this application."""
    digest = hashlib.sha1(scope.encode()).hexdigest()[:12]
    return os.path.join(run_dir(spark), digest, name)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under this application's run folder."""
    return os.path.join(run_dir(spark), "scratch", f"{name}-{uuid.uuid4().hex[:10]}")


def materialize(
    spark: SparkSession,
    scope: str,
    name: str,
    build: Callable[[str], None],
    reader: Callable[[str], DataFrame] | None = None,
) -> DataFrame:
    """Build a table once per application and input, then read it back.

    ``build(path)`` writes the table at ``path``; later calls with the same
    ``scope`` and ``name`` skip it and read what was written.
    """
    key = (spark.sparkContext.applicationId + "|" + scope, name)
    with _key_lock(key):
        path = _MEMO.get(key)
        if path is None:
            path = table_path(spark, scope, name)
            build(path)
            _MEMO[key] = path
    if reader is not None:
        return reader(path)
    return spark.read.parquet(path)


def memo_value(spark: SparkSession, scope: str, name: str, compute: Callable[[], object]):
    """Compute a small driver-side value (a width, a list of days) once per input."""
    key = (spark.sparkContext.applicationId + "|" + scope, "value:" + name)
    with _key_lock(key):
        if key not in _MEMO:
            _MEMO[key] = compute()
        return _MEMO[key]
