"""Directory operations built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on cluster storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self.location: str = self._path.toString()

    def exists(self) -> bool:
        """Return whether a directory exists at this location."""
        return self._fs.isDirectory(self._path)

    def is_taken(self) -> bool:
        """Return whether a directory or file exists at this location."""
        return self._fs.exists(self._path)

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Fetch the listing as a single "{path,path}" string to avoid several Py4J calls per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(
            name_and_separator[:-1]
            for name_and_separator in listing.split(f"{self.location}/")[1:]
        )

    def touch(self, name: str) -> None:
        """Create an empty file, which is atomic on all storage backends."""
        self.write(name, "")

    def write(self, name: str, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        with closing(
            self._fs.create(self._new_path(self._path, name), False)
        ) as stream:
            stream.write(text.encode())

    def read(self, name: str) -> str:
        """Return the contents of a small text file."""
        with closing(self._fs.open(self._new_path(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()
