"""Small-file I/O and directory listing on any Hadoop-compatible file system. Existing files are never overwritten."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from accordant.dataflow.storage import new_temp_path, new_id
from accordant.errors import UnreadableInputError


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, including the file system scheme Spark resolves it to."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted paths of the files Spark discovers at ``path``, including empty files."""
    try:
        input_files = spark.read.text(path)._jdf.inputFiles()
    except AnalysisException as error:
        raise UnreadableInputError(f"{path} was not found") from error
    # Join in the JVM to avoid one Py4J call per file. The URIs are percent-encoded, so none contains a newline.
    joined_uris = getattr(spark._jvm, "org.apache.hadoop.util.StringUtils").join(
        "\n", input_files
    )
    return [unquote(uri) for uri in sorted(joined_uris.split("\n")) if uri]


def get_total_bytes(spark: SparkSession, path: str) -> int:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def read_bytes(spark: SparkSession, path: str, max_bytes: int | None = None) -> bytes:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(
            stream.readAllBytes() if max_bytes is None else stream.readNBytes(max_bytes)
        )
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode("utf-8-sig")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
    temp_path = f"{path}.{new_id()}.draft"
    filesystem, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    commit_path(spark, temp_path, path)


def commit_path(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a fully written file or folder to its final path."""
    filesystem, target = _get_filesystem_and_path(spark, path)
    if filesystem.exists(target) or not filesystem.rename(
        _get_filesystem_and_path(spark, temp_path)[1], target
    ):
        raise FileExistsError(path)


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path on shared storage for intermediate files, and delete it on exit."""
    path = new_temp_path(spark, "scratch")
    try:
        yield path
    finally:
        filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
        filesystem.delete(hadoop_path, True)
