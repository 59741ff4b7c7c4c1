"""Named input tables and the shared folder jobs write to.

Inputs are Parquet tables named ``<data_dir>/<name>.parquet``.  Jobs write their
outputs and progress under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

PAGE_EVENT_COLUMNS = ["event_id", "user_id", "category", "product", "event_time", "event_type", "received_at"]
CAR_UPDATE_COLUMNS = ["update_id", "bank_id", "car_id", "floor", "goal_floors", "reported_at"]
PICKUP_COLUMNS = ["request_id", "bank_id", "floor", "direction", "requested_at"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def page_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_events")


def car_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_updates")


def pickup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pickup_requests")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables and job outputs.

    Taken from ``spark.checkpoint.dir``.  When it is unset, a local-mode session
    gets a fresh folder under the system temporary directory (one machine, so it
    is shared); any other master must name a shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        import tempfile

        folder = tempfile.mkdtemp(prefix="clickpath-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job`` in the shared folder."""
    return f"{shared_dir(spark)}/clickpath-runs/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


#: Fields of a progress marker; those that a job doesn't use are null.
MARKER = "step string, version string, output string, last_id string"


def mark_done(spark: SparkSession, folder: str, step: str, **info: str) -> None:
    """Record that ``step`` finished, as a one-row JSON table under ``folder/_progress``.

    Written after the step's output, so a marker always names a complete output.
    Every attempt has a path of its own, so one cut short is no obstacle to the next.
    """
    fields = [F.lit(str(value)).alias(name) for name, value in {"step": step, **info}.items()]
    spark.range(1, numPartitions=1).select(*fields).write.json(f"{folder}/_progress/{step}-{uuid.uuid4().hex[:12]}")


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """A table without rows, made without Python workers."""
    return spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")


def read_or_empty(reader: DataFrameReader, path: str, schema: str, file_format: str = "parquet") -> DataFrame:
    """The table at ``path``; no rows if there is no such path.  Any other failure is raised."""
    from pyspark.errors import AnalysisException

    try:
        return reader.schema(schema).format(file_format).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return no_rows(SparkSession.active(), schema)


def done_steps(spark: SparkSession, folder: str) -> DataFrame:
    """The progress markers under ``folder``, one row per finished step."""
    return read_or_empty(spark.read, f"{folder}/_progress/*", MARKER, "json").dropDuplicates(["step"])


def finished(spark: SparkSession, folder: str) -> set[str]:
    """Names of the finished steps under ``folder`` (one marker row each)."""
    return {r["step"] for r in done_steps(spark, folder).select("step").collect()}
