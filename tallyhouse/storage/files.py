"""Hadoop file system operations that Spark's readers and writers do not provide."""

from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory at any path supported by Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(path)
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def exists(self) -> bool:
        """Return whether the path exists. Errors other than a missing path propagate."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._path)

    def find(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this directory."""
        matches = self._files.globStatus(self._path_class(self._path, pattern)) or []
        return [
            match.getPath().toString().removeprefix(f"{self.uri}/") for match in matches
        ]

    def touch(self, name: str) -> None:
        """Create an empty file under this directory."""
        self._files.create(self._path_class(self._path, name), True).close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small text file under this directory."""
        with closing(
            self._files.create(self._path_class(self._path, name), True)
        ) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        """Read a small text file under this directory."""
        with closing(self._files.open(self._path_class(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def size(self, name: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._files.getContentSummary(
            self._path_class(self._path, name)
        ).getLength()

    def new_temporary_folder(self, name: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its URI."""
        temp_dir = self._path_class(self._path, name)
        if self._files.exists(temp_dir):
            raise FileExistsError(temp_dir.toString())
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()
