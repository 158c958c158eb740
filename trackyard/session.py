"""Session settings the jobs rely on, and the shared folders they write to."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every job needs: UTC session time, ANSI-safe reads and adaptive execution.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.maxPlanStringLength": "200000",
    # In memory a table can be many times its Parquet size, and every broadcast passes through the driver.
    # So only tables of configuration size are broadcast; those that grow with the log are shuffled.
    "spark.sql.autoBroadcastJoinThreshold": "64k",
    # The JVM never compiles methods above 8000 bytes; the cleaning rules would run interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "trackyard", extra: dict | None = None) -> SparkSession:
    """A session for local runs and tests; on a cluster use the cluster's own builder."""
    b = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions)).config("spark.driver.memory", "8g")
    for k, v in {**REQUIRED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to an existing session."""
    for k, v in REQUIRED_CONF.items():
        spark.conf.set(k, v)
    return spark


def app_id(spark: SparkSession) -> str:
    """The running application's id (a fixed tag when the session does not expose one)."""
    try:
        return spark.sparkContext.applicationId
    except Exception:
        return spark.conf.get("spark.app.id", "app")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file rather than a folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def folder_state(spark: SparkSession, folder: str) -> str:
    """Digest of the names, sizes and change times of all files below ``folder``, on whatever file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = system.listFiles(path, True), []
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:16]


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), used for job state.

    A session without one must be given it first, as tests do.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    try:
        spark.sparkContext.setCheckpointDir(d)
    except Exception:
        # A session without a local SparkContext (Spark Connect) reads the folder from its configuration.
        return d.rstrip("/")
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's ``spark.checkpoint.dir``; set ``default`` only when it is unset."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        spark.conf.set("spark.checkpoint.dir", default)
    return shared_dir(spark)


# Layout version of the folders jobs and streams keep state in; a new layout starts fresh folders.
STATE_VERSION = "2"


def run_folder(spark: SparkSession, *keys: str) -> str:
    """A folder under the shared checkpoint folder that is stable for the same inputs."""
    h = hashlib.sha1("|".join(keys).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/trackyard/v{STATE_VERSION}/{h}"
