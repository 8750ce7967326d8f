"""Session helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "vitrina", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs expect.

    Adaptive execution re-plans joins at run time (small sides become broadcasts,
    skewed partitions are split) and the session time zone is UTC because stored
    timestamps are UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               # Spark deletes checkpoint files once no plan refers to them.
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate results: the one ``spark.checkpoint.dir`` names.

    A context whose checkpoint folder was set in code uses that one. A local session
    with neither gets a folder under its SQL warehouse directory; on a cluster that
    directory may be local to one machine, so there a missing setting is an error.
    """
    sc = spark.sparkContext
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or sc.getConf().get("spark.checkpoint.dir", None)
            or sc.getCheckpointDir())
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_checkpoint_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and return a scan of it.

    Used where a result feeds several later stages: they read the stored columns they
    need instead of recomputing them, and a lost executor does not send the job back to
    the raw scan. The files stay until the folder's own clean-up removes them.
    """
    spark = df.sparkSession
    path = fresh_checkpoint_path(spark, "stored")
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
