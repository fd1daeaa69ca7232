"""Small JSON metadata files stored alongside the tables, on the same file system."""

import json
from typing import Any

from pyspark.sql import SparkSession


class MetadataStore:
    """A directory-backed key-value store. Values are replaced atomically by renaming a file."""

    def __init__(self, spark: SparkSession, directory: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._folder = self._hadoop.Path(directory)
        self._system = self._folder.getFileSystem(self._settings)
        if self._system.getUri().getScheme() == "file":
            # The default local file system renames its checksum file in a second, non-atomic step.
            self._system = self._system.getRawFileSystem()

    def get(self, key: str, default: Any = None) -> Any:
        """Return the value for `key`, or `default` if it is not set."""
        path = self._folder.suffix(f"/{key}.json")
        if not self._system.exists(path):
            return default
        stream = self._system.open(path)
        try:
            value = json.loads(stream.readAllBytes())
        finally:
            stream.close()
        return default if value is None else value

    def put(self, key: str, value: Any) -> None:
        """Set `key` to `value`, overwriting any existing value. None unsets the key."""
        path, temp_path = (
            self._folder.suffix(f"/{key}.{ext}") for ext in ("json", "draft")
        )
        stream = self._system.create(temp_path, True)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, path):
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                path.toUri(), self._settings
            )
            context.rename(temp_path, path, options)
