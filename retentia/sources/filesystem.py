"""Small-file I/O and directory listing through Spark's Hadoop FileSystem API."""

from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import SparkSession

from retentia.errors import SettingsError


def to_safe_folder_name(text: str) -> str:
    """Percent-encode untrusted ``text`` as a single directory name to prevent path traversal."""
    return quote(text, safe="").replace(".", "%2E")


class Location:
    """A file or directory path, resolved the same way as by Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, so it resolves the same way on every node."""
        return self._system.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._system.isFile(self._hadoop_path)

    def claim(self) -> str:
        """Mark this directory as managed by the library and return its path.

        Overwriting a table deletes its files, so a non-empty directory without a marker is rejected.
        The marker file is stored in the parent directory so that it survives a failed write.
        """
        parent = self._system.makeQualified(self._hadoop_path).getParent()
        marker_file = (
            Location(self.spark, parent.toString())
            / f".{self._hadoop_path.getName()}.retentia"
        )
        if not marker_file.exists():
            if (
                self.exists()
                and self._system.listStatusIterator(self._hadoop_path).hasNext()
            ):
                raise SettingsError(
                    f"Refusing to replace {self.path}, which this library did not write."
                )
            marker_file.write_text("")
        return self.path

    def folders_holding(self, file_name: str) -> list[str]:
        """Return the sorted names of the immediate subdirectories that contain ``file_name``."""
        matches = self._system.globStatus((self / f"*/{file_name}")._hadoop_path) or []
        return sorted(match.getPath().getParent().getName() for match in matches)

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        """Read a small file as bytes."""
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file."""
        stream = self._system.create(self._hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def required_parquet_columns(self) -> set[str]:
        """Return the non-nullable columns from a Parquet footer, since Spark reads all columns as nullable."""
        first_file = next(self._data_files(), None)
        if first_file is None:
            return set()
        reader = getattr(self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        footer = reader.readFooter(self.spark._jsc.hadoopConfiguration(), first_file)
        fields = footer.getFileMetaData().getSchema().getFields()
        return {
            field.getName()
            for field in fields
            if field.getRepetition().name() == "REQUIRED"
        }

    def _data_files(self) -> Iterator:
        file_statuses = self._system.listFiles(self._hadoop_path, True)
        while file_statuses.hasNext():
            path = file_statuses.next().getPath()
            if not path.getName().startswith(("_", ".")):
                yield path
