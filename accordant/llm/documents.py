"""Helpers for applying batch functions to document text and joining the results back to the documents."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from importlib.resources import files as package_files
from importlib.resources.abc import Traversable
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from accordant.dataflow.joins import Dimension
from accordant.dataflow.storage import new_temp_path
from accordant.functions.columns import quoted
from accordant.llm.arrays import slice_by_size, to_numpy
from accordant.llm.texts import Texts
from accordant.sources import files

# Approximate amount of text a task processes at a time. Bounds memory use regardless of Spark's batch size.
SLICE_BYTES = 2 << 20
_BYTES_PER_ROW = 64
_LIBRARY = "accordant"
_LIBRARY_ARCHIVE = "accordant-tasks.zip"
_SHIP_LOCK = Lock()

NamedColumns = Mapping[str, Sequence | np.ndarray | pa.Array]


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def document_key() -> Column:
    """Return the composite key that identifies a document. It is never null and sorts by id, nulls last."""
    doc_id = F.col("doc_id").cast("long")
    key_fields = [
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("digest"),
    ]
    return F.struct(*key_fields).alias("document")


def key_documents(documents: DataFrame) -> DataFrame:
    """Return each ``document`` key with its ``original`` row, nested in a struct to avoid column name collisions."""
    return documents.select(
        document_key(), F.struct(*map(quoted, documents.columns)).alias("original")
    )


def join_findings(
    documents: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the output of :func:`key_documents` with ``findings``, which must have at most one row per ``document``."""
    return Dimension(findings, ["document"]).join_wide(key_documents(documents), how)


def map_texts(
    documents: DataFrame,
    func: Callable[[Texts, pa.RecordBatch], NamedColumns],
    schema: str,
    *extra_columns: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of texts and the corresponding record batch, which includes ``extra_columns``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[NamedColumns]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], slice_bytes):
                yield func(Texts(batch["text"][row_slice]), batch[row_slice])

    return map_batches(
        documents.select(*extra_columns, sanitized_text().alias("text")),
        process_batches,
        schema,
    )


def map_documents(
    documents: DataFrame,
    func: Callable[[Texts], NamedColumns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id`` and the columns that ``func`` computes from its text."""
    return map_texts(
        documents,
        lambda texts, batch: {"doc_id": batch["doc_id"], **func(texts)},
        f"doc_id long, {schema}",
        F.col("doc_id").cast("long"),
        slice_bytes=slice_bytes,
    )


def filter_texts(
    documents: DataFrame, predicate: Callable[[Texts], np.ndarray]
) -> DataFrame:
    """Keep documents whose text satisfies ``predicate``. Only text is sent to Python, and only booleans come back."""

    @F.arrow_udf("boolean")
    def matches_predicate(strings: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    predicate(Texts(strings[row_slice]))
                    for row_slice in text_slices(strings)
                ]
            )
        )

    ship_library(documents.sparkSession)
    return documents.where(matches_predicate(sanitized_text()))


def text_slices(strings: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_size(
        to_numpy(pc.binary_length(strings)).astype(np.int64) + _BYTES_PER_ROW,
        slice_bytes,
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[NamedColumns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns by name."""
    arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        # The Python worker is reused, and its next task may need this memory for NumPy instead of Arrow.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], NamedColumns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns columns by name. The caller must keep group sizes bounded."""
    arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), arrow_schema)), schema
    )


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in Python tasks, whether or not it is installed on the executors."""
    with _SHIP_LOCK:
        if not any(
            path.endswith(_LIBRARY_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            archive_path = f"{new_temp_path(spark, 'library')}/{_LIBRARY_ARCHIVE}"
            files.write_bytes(spark, archive_path, _zip_library())
            spark.sparkContext.addPyFile(archive_path)


def _prepare_arrow_udf(spark: SparkSession, schema: str) -> pa.Schema:
    ship_library(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: NamedColumns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in arrow_schema],
        schema=arrow_schema,
    )


@cache
def _zip_library() -> bytes:
    def iter_modules(directory: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
        for entry in directory.iterdir():
            if entry.is_dir():
                yield from iter_modules(entry, f"{path}/{entry.name}")
            elif entry.name.endswith(".py"):
                yield f"{path}/{entry.name}", entry.read_bytes()

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in iter_modules(package_files(_LIBRARY), _LIBRARY):
            archive.writestr(name, source)
    return buffer.getvalue()
