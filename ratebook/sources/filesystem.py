"""Lightweight metadata operations on any file system that Spark can read."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop.Path(str(location))
        self._fs = self._path.getFileSystem(self._conf)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        """Return whether the folder exists and contains an entry called `name`."""
        entry_path = self._hadoop.Path(self._path, name)
        return self._fs.isDirectory(self._path) and self._fs.exists(entry_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.isDirectory(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._hadoop.Path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small file, or raise `FileExistsError` if it already exists."""
        self._write_whole(name, text, self._hadoop.Options.Rename.NONE)

    def update_text(self, name: str, text: str) -> None:
        """Atomically create or overwrite a small file, so readers never see a partial write."""
        self._write_whole(name, text, self._hadoop.Options.Rename.OVERWRITE)

    def _write_whole(self, name: str, text: str, rename_option: object) -> None:
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = rename_option
        temp_path = self._hadoop.Path(self._path, f".{uuid4().hex}.draft")
        target_path = self._hadoop.Path(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        # FileContext.rename only overwrites on request; FileSystem.rename always does on some stores.
        context = self._hadoop.FileContext.getFileContext(self._fs.getUri(), self._conf)
        try:
            context.rename(temp_path, target_path, options)
        except Py4JJavaError as error:
            self._fs.delete(temp_path, False)
            if self._fs.exists(target_path):
                raise FileExistsError(target_path.toString()) from error
            raise

    def new_child(self, prefix: str, *, until_exit: bool = False) -> str:
        """Create a uniquely named subfolder, deleted on application exit if `until_exit` is set."""
        child_path = self._hadoop.Path(self._path, f"{prefix}-{uuid4().hex}")
        self._fs.mkdirs(child_path)
        if until_exit:
            self._fs.deleteOnExit(child_path)
        return child_path.toString()

    def remove_early(self) -> None:
        """Delete the folder now, but only if this application created it with `until_exit`."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)

    @contextmanager
    def short_lived_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named temporary subfolder and delete it when the `with` block exits."""
        child_path = self.new_child(prefix)
        try:
            yield child_path
        finally:
            self._fs.delete(self._hadoop.Path(child_path), True)
