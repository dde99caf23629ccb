"""Session settings and the shared work folder.

Jobs that write snapshots put them under the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors, so a lost
executor never takes written state with it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every staykit job relies on: UTC dates for booked_at, AQE for
# runtime broadcast / skew handling, bounded optimizer work, and no web UI.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Constraint inference over the ingest plans' long alias chains (dozens of
    # JSON fields, each tested and picked) grows exponentially in the optimizer;
    # the inferred filters are worth nothing there.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "staykit",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with staykit's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_sql_settings(spark)
    return spark


def apply_sql_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; jobs write their snapshots here."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; staykit writes snapshots under it")
    return path.rstrip("/")
