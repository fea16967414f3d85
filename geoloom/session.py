"""Session settings every job relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs depend on for correct results: timestamps are UTC, map
# merges keep the right-hand value, AQE re-plans joins and splits skewed ones.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in REQUIRED_CONF to a running session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "geoloom", checkpoint: str | None = None) -> SparkSession:
    """A local session for tests and single-machine runs (no web UI).

    ``checkpoint`` becomes ``spark.checkpoint.dir`` when the session is
    created here; a running session keeps the folder it was started with.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint:
        builder = builder.config("spark.checkpoint.dir", checkpoint)
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job state: ``spark.checkpoint.dir``.

    The setting is read from the session (it is fixed when the session
    starts).  A session without it only works on a local master, where a new
    temporary folder is taken; on a cluster an unset setting is an error,
    because a machine-local folder is not shared by executors.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(value)
        return value
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set")
    import tempfile
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="geoloom-ckpt-"))
    return sc.getCheckpointDir()


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context).

    Grouped pandas functions defined here are pickled by reference, so the
    workers must import the package; it is zipped on the driver and added
    with ``addPyFile``, which distributes it through Spark's file server.
    """
    import io
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, dirs, files in os.walk(pkg_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, root))
    out = os.path.join(tempfile.mkdtemp(prefix="geoloom-py-"), "geoloom.zip")
    with open(out, "wb") as fh:
        fh.write(buf.getvalue())
    sc.addPyFile(out)
    _SHIPPED.add(key)


# Tables of up to this many rows are broadcast by ``joinable``.
MAX_BROADCAST_ROWS = 2_000_000


def joinable(df):
    """``df``, made now and broadcast to joins if it has few rows.

    Spark can't tell beforehand how few rows a filter or an aggregation leaves,
    and would shuffle and sort the large table on the other side of the join.
    """
    made = cut(df)
    if made.count() > MAX_BROADCAST_ROWS:
        return made
    from pyspark.sql import functions as F
    return F.broadcast(made)


def cut(df):
    """Materialise ``df`` and cut its lineage with a reliable checkpoint.

    The checkpoint lands in the shared ``spark.checkpoint.dir``, so a lost
    executor is recovered from it rather than by replaying the whole plan;
    it also keeps logical plans small when a stage is reused many times.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
