"""Start a Spark session, and make this package available to its Python workers."""

import io
import threading
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from riskloom.sources.storage import scratch_folder, write_bytes

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def start_session(app_name: str = "riskloom") -> SparkSession:
    """Get or create a Spark session. The master, memory and shared folder are set at submit time."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # Cap codegen method size: wide rows can generate methods too large for the JVM to JIT-compile.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Training runs thousands of short Python tasks; Unix domain sockets avoid per-task TCP latency.
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it need not be installed on them."""
    sc = spark.sparkContext
    package_path = Path(__file__).parent
    with _ship_lock:
        # If the package is not a directory, it was submitted as an archive, which Spark already distributes.
        if sc.applicationId in _shipped_app_ids or not package_path.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_path.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_path.parent))
        zip_path = f"{scratch_folder(spark, 'code')}/{package_path.name}-workers.zip"
        write_bytes(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)
