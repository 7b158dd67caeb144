"""Distribute the package so that Python tasks can import it on executors where it is not installed."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from adfunnel.scratch import create_scratch_dir

ARCHIVE_NAME = "adfunnel-tasks.zip"

_distribution_lock = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Ship the package once per application. A package imported from an archive is assumed to be shipped already."""
    package_dir = Path(__file__).parent
    context = spark.sparkContext
    with _distribution_lock:
        if package_dir.is_dir() and not any(
            path.endswith(ARCHIVE_NAME) for path in context.listFiles
        ):
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
                for module in package_dir.rglob("*.py"):
                    archive.writestr(
                        module.relative_to(package_dir.parent).as_posix(),
                        module.read_bytes(),
                    )
            archive_file = create_scratch_dir(spark, "code") / ARCHIVE_NAME
            archive_file.write_bytes(buffer.getvalue())
            context.addPyFile(archive_file.path)
