"""SparkSession defaults tuned for this project's jobs. The jobs also run without them."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Use Kryo because the random forest shuffles many small objects.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Checkpoints from iterative training are no longer needed once the model is fitted.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs have more codegen stages than the default cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Single-user application: disable per-session class loaders so code is compiled only once.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of every column expression doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the SparkSession.

    Set the master, memory and shared directory through ``spark-submit``.
    """
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName("hustings").config(map=conf).getOrCreate()
