"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_of(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(hadoop_path)

    @property
    def uri_path(self) -> str:
        """The absolute path, without scheme and host."""
        return self._root.toUri().getPath()

    @property
    def qualified(self) -> str:
        """The fully qualified path, including scheme and host."""
        return self._root.toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._root)

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in sorted order."""
        matches = self._fs.globStatus(self._path_of(self._root, pattern)) or []
        prefix = f"{self.uri_path.rstrip('/')}/"
        return [
            match.getPath().toUri().getPath().removeprefix(prefix) for match in matches
        ]

    def find_at_any_depth(self, pattern: str) -> list[str]:
        """Recursively find the relative paths whose base name matches a glob pattern."""
        paths, parent_glob = [], ""
        while self._fs.globStatus(self._path_of(self._root, f"{parent_glob}*")):
            paths += self.find(parent_glob + pattern)
            parent_glob += "*/"
        return paths

    def last_name(self, pattern: str) -> str | None:
        """Return the last file name, in sorted order, that matches a glob pattern, or None if none match."""
        matches = self._fs.globStatus(self._path_of(self._root, pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path_of(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Write a new file. An existing file is never overwritten."""
        stream = self._fs.create(self._path_of(self._root, name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, name: str, text: str, temp_name: str) -> None:
        """Create a text file atomically by renaming a temporary file. An existing file is never overwritten."""
        self.create_file(temp_name, text.encode())
        temp_path = self._path_of(self._root, temp_name)
        target_path = self._path_of(self._root, name)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())
