"""Where jobs write, and how the seven model tables are stored and read back.

Every writing job gets a new folder of its own under the output root, so a run
never deletes or overwrites files it did not create. The output root is, in
order: the session setting ``spark.touchline.output.dir``, the cluster's shared
``spark.checkpoint.dir``, then ``spark.sql.warehouse.dir``.

Jobs whose results outlive a run (the model, the merged registers, the streams)
keep them under the session setting ``spark.touchline.state.dir``, if it is set:
streams then resume, and the other jobs start from what the last run left.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans.schema import TABLE_NAMES, Model

OUTPUT_DIR_SETTING = "spark.touchline.output.dir"
STATE_DIR_SETTING = "spark.touchline.state.dir"


def _setting(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def output_root(spark: SparkSession) -> str:
    """The shared folder under which jobs create their run folders."""
    for key in (OUTPUT_DIR_SETTING, "spark.checkpoint.dir", "spark.sql.warehouse.dir"):
        value = _setting(spark, key)
        if value:
            return value.rstrip("/")
    raise RuntimeError("no output folder: set spark.touchline.output.dir or spark.checkpoint.dir")


def new_run_folder(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    base = (root or output_root(spark)).rstrip("/")
    return f"{base}/touchline/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def state_root(spark: SparkSession) -> str | None:
    """The folder for results that later runs go on from; None if the session names none."""
    value = _setting(spark, STATE_DIR_SETTING)
    return value.rstrip("/") if value else None


def lasting_folder(spark: SparkSession, job: str) -> str:
    """The folder in which ``job`` goes on from its last run, or a new one without a state folder."""
    root = state_root(spark)
    return f"{root}/{job}" if root else new_run_folder(spark, job)


def publish(spark: SparkSession, name: str, folder: str, root: str | None = None) -> None:
    """Make ``folder`` the current version of ``name`` for later runs.

    Versions are kept under ``root``, or under the state folder; without either nothing happens.
    The new version counts from the moment its entry is written, so a run that fails before leaves
    the last one in place.
    """
    root = root or state_root(spark)
    if root:
        entry = spark.range(1).select(F.current_timestamp().alias("published_at"), F.lit(folder).alias("folder"))
        entry.write.mode("append").parquet(f"{root}/versions/{name}")


def published(spark: SparkSession, name: str, root: str | None = None) -> str | None:
    """The folder published last as ``name``, or None."""
    root = root or state_root(spark)
    if not root:
        return None
    try:
        versions = spark.read.parquet(f"{root}/versions/{name}")
    except AnalysisException:
        return None
    return versions.agg(F.max_by("folder", "published_at")).first()[0]


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table read back."""
    df.write.mode(mode).option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_model(spark: SparkSession, folder: str) -> Model:
    """The seven tables stored under ``folder``."""
    return Model(**{name: spark.read.parquet(f"{folder}/{name}") for name in TABLE_NAMES})


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; when the cluster names none, one under the output root."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _setting(spark, "spark.checkpoint.dir")
    target = configured or f"{output_root(spark)}/touchline/checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()
