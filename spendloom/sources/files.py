"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on cluster storage. Methods take paths relative to this folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._path(".").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._own: set[str] = set()

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._path(name))

    def names(self, pattern: str) -> Iterator[str]:
        """Return the names of entries matching a glob, in descending order. Names are fetched lazily from the JVM."""
        matches = self._file_system.globStatus(self._path(pattern)) or []
        return (
            matches[index].getPath().getName()
            for index in reversed(range(len(matches)))
        )

    def make_subfolder(self, name: str) -> None:
        self._file_system.mkdirs(self._path(name))

    def make_temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit, and return its location."""
        name = f"{prefix}-{uuid4().hex}"
        self.make_subfolder(name)
        self._file_system.deleteOnExit(self._path(name))
        return f"{self.location}/{name}"

    def make_own_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that :meth:`discard_if_own` can delete, and return its name."""
        name = f"{prefix}-{uuid4().hex}"
        self.make_subfolder(name)
        self._own.add(name)
        return name

    def discard_if_own(self, name: str) -> None:
        """Delete a subfolder only if this instance created it with :meth:`make_own_subfolder`."""
        if name in self._own:
            self._file_system.delete(self._path(name), True)

    @contextmanager
    def passing_subfolder(self, prefix: str) -> Iterator[str]:
        """Yield the location of a temporary subfolder that is deleted when the context exits."""
        name = self.make_own_subfolder(prefix)
        try:
            yield f"{self.location}/{name}"
        finally:
            self.discard_if_own(name)

    def touch(self, name: str) -> None:
        self._file_system.createNewFile(self._path(name))

    def write(self, name: str, content: bytes) -> None:
        """Create a small file, which must not exist yet."""
        with closing(self._file_system.create(self._path(name), False)) as stream:
            stream.write(content)

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._file_system.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes())

    def move(self, name: str, new_name: str) -> None:
        if not self._file_system.rename(self._path(name), self._path(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.location}")

    def _path(self, name: str):
        return self._path_class(f"{self.location}/{name}")
