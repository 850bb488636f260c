"""Spark session setup for the feed, with optional access to an S3-compatible object store."""

import io
import os
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from rosterflow.errors import FeedError
from rosterflow.storage import Location, OwnFolder, get_shared_folder

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Unlike the default INT96, this type has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column operation often takes longer than the micro-batch itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CREDENTIAL_ENV_VARS = {
    "access.key": "AWS_ACCESS_KEY_ID",
    "secret.key": "AWS_SECRET_ACCESS_KEY",
}

_applications_with_package: set[str] = set()


def object_store_settings(
    endpoint: str, path_style: bool = True, environment: Mapping[str, str] = os.environ
) -> dict[str, str]:
    """Return the Spark settings that point ``s3a://`` paths at ``endpoint``, with credentials from the environment."""
    missing_vars = [
        env_var
        for env_var in _CREDENTIAL_ENV_VARS.values()
        if not environment.get(env_var)
    ]
    if missing_vars:
        raise FeedError(
            f"the object store needs {' and '.join(missing_vars)} in the environment"
        )
    options = {
        "endpoint": endpoint,
        "path.style.access": str(path_style).lower(),
        "connection.ssl.enabled": str(not endpoint.startswith("http://")).lower(),
        **{
            option: environment[env_var]
            for option, env_var in _CREDENTIAL_ENV_VARS.items()
        },
    }
    return {f"spark.hadoop.fs.s3a.{option}": value for option, value in options.items()}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master and resource settings are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so that Python workers can import it without installing it."""
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_package:
        return
    package_dir = Path(__file__).parent
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        target = (
            OwnFolder(Location(spark, get_shared_folder(spark)), "code-")
            / f"{package_dir.name}-modules.zip"
        )
        target.write_bytes(buffer.getvalue())
        sc.addPyFile(target.qualified())
    _applications_with_package.add(sc.applicationId)
