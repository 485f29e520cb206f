"""Distribute this package to the executors for the few steps that run Python code there."""

from io import BytesIO
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

from pyspark.sql import SparkSession

from acctlens import filesystem
from acctlens.plans.scratch import shared_folder

_shipped_contexts = WeakSet()
_shipping_lock = Lock()


def _build_archive() -> bytes:
    package_dir = Path(filesystem.__file__).parent
    buffer = BytesIO()
    with ZipFile(buffer, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to executors once per application, so no cluster install is needed."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        # Executors added later also fetch the archive, so it must outlive any scratch scope.
        name = f"acctlens-code-{uuid4().hex}"
        folder = f"{shared_folder(spark)}/{name}"
        filesystem.make_temporary_folder(spark, folder)
        filesystem.write_bytes(spark, f"{folder}/{name}.zip", _build_archive())
        spark.sparkContext.addPyFile(
            filesystem.qualify_path(spark, f"{folder}/{name}.zip")
        )
        _shipped_contexts.add(spark.sparkContext)
