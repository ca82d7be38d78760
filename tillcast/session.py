"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.tillcast.work.dir"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "tillcast") -> SparkSession:
    """A local session with AQE on, UTC time and no web UI, for tests and single machines."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this setting names shared storage and must be set. Only a
    local session without it gets a fresh folder of its own.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current is None:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current is None:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tillcast jobs")
            current = tempfile.mkdtemp(prefix="tillcast-ckpt-")
        spark.sparkContext.setCheckpointDir(current)
        current = spark.sparkContext.getCheckpointDir()
    return current


def work_dir(spark: SparkSession) -> str:
    """Folder for tables, models and forecasts that jobs write.

    ``spark.tillcast.work.dir`` wins when set; otherwise a folder next to the
    checkpoint data, so it lies on the same shared storage.
    """
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "-work"


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the running job made itself."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


class RunFolder:
    """Successive versions of one table below a folder, of which only the latest is kept."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path, self._latest = spark, f"{path}/steps-{uuid.uuid4().hex[:12]}", None

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df``, which may read the version before, then delete that version."""
        before, self._latest = self._latest, f"{self._path}/{uuid.uuid4().hex[:12]}"
        df.write.parquet(self._latest)
        if before:
            delete_folder(self._spark, before)
        return self._spark.read.schema(df.schema).parquet(self._latest)

    def delete(self) -> None:
        delete_folder(self._spark, self._path)


def run_folder(spark: SparkSession, path: str) -> RunFolder:
    return RunFolder(spark, path)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique output folder below the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex[:12]}"
