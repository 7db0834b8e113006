"""File operations on any Spark-accessible storage, using the Hadoop FileSystem API."""

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. Names are paths relative to it.

    An instance only deletes paths that were written through that same instance; see `claim`.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        hadoop = spark._jvm.org.apache.hadoop
        self._new_path = hadoop.fs.Path
        self._paths_of = hadoop.fs.FileUtil.stat2Paths
        self._braced_list = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString
        self._files = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._claimed: set[str] = set()
        self._delete_at: dict[str, float] = {}

    def qualified_path(self) -> str:
        """Return the fully qualified path, which resolves the same way in any process."""
        return self._files.makeQualified(self._new_path(self.path)).toString()

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._files.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match `pattern`."""
        statuses = self._files.globStatus(self._child(pattern))
        if not statuses:
            return []
        # Fetch all paths as one string; a JVM call per path would take longer than the listing.
        root = statuses[0].getPath().toString().rsplit("/", pattern.count("/") + 1)[0]
        joined_paths = self._braced_list(self._paths_of(statuses))[1:-1]
        return sorted(f",{joined_paths}".split(f",{root}/")[1:])

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The target must not already exist."""
        staging_name = new_staging_name()
        stream = self._files.create(self._child(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(staging_name, name)

    def create_folder(self, name: str) -> None:
        """Create an empty subdirectory."""
        self._files.mkdirs(self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or directory, creating parents as needed. The target must not exist."""
        target = self._child(new_name)
        if self._files.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._child(name), target):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time, if the file system supports it."""
        self._files.setTimes(self._child(name), epoch_millis, -1)

    def claim(self, names: Iterable[str]) -> None:
        """Take ownership of paths the caller has just created, so `discard` may delete them."""
        self._claimed.update(names)

    def discard(self, names: Iterable[str], grace_seconds: float = 0) -> None:
        """Delete the claimed paths in `names` after a grace period that lets readers finish.

        Paths still in their grace period are deleted by a later call. Unclaimed paths are ignored.
        """
        now = time.monotonic()
        for name in self._claimed.intersection(names):
            self._claimed.remove(name)
            self._delete_at[name] = now + grace_seconds
        for name in [
            name for name, deadline in self._delete_at.items() if deadline <= now
        ]:
            self._files.delete(self._child(name), True)
            del self._delete_at[name]

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")


def new_staging_name() -> str:
    """Return a unique name for staged output. The underscore prefix makes Parquet readers skip it."""
    return f"_draft-{uuid.uuid4().hex}"
