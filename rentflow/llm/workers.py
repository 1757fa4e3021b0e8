"""Workers that can import this package, wherever it was started from."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_PACKAGE = Path(__file__).resolve().parents[1]
_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Let Spark hand this package to all its workers, once per application.

    Functions travel by value, but what a worker keeps between tasks (vocabularies, remembered
    words) has to live in a module that it imports. Installed packages and archives are left alone.
    """
    application = spark.sparkContext.applicationId
    if application in _sent or not _PACKAGE.is_dir():
        return
    # Only this process reads the file; Spark serves it to the executors.
    archive = os.path.join(tempfile.mkdtemp(prefix="package-"), f"{_PACKAGE.name}.zip")
    with zipfile.ZipFile(archive, "w") as file:
        for source in sorted(_PACKAGE.rglob("*.py")):
            file.write(source, source.relative_to(_PACKAGE.parent))
    spark.sparkContext.addPyFile(archive)
    _sent.add(application)
