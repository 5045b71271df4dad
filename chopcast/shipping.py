"""Distribute this package to executors so that their Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from chopcast.session import get_shared_dir
from chopcast.sources import files

_PACKAGE_DIR = Path(__file__).resolve().parent
_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and ship it to all current and future executors, once per application.

    Skipped if the package was loaded from an archive, since ``--py-files`` already distributed it.
    """
    zip_path = f"{get_shared_dir(spark)}/{_PACKAGE_DIR.name}-source.zip"
    with _lock:
        if zip_path in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
        files.write_bytes(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_app_ids.add(zip_path)
