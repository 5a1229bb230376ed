"""Deduplicate multi-line passages with content-defined chunking, using only built-in Spark functions.

A rolling hash is computed over the line hashes, and a chunk ends at each local minimum. A boundary therefore depends
on the surrounding lines and not on their position, so a passage is chunked the same way wherever it appears. Hashes
only select candidates: a chunk is removed only if it matches an earlier one byte for byte.

Short passages and the edges of long ones share their chunks with unrelated lines. To catch these, sliding windows of
a few lines are also checked unless they fall inside a removed chunk, and lines in duplicate windows are removed too.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accordant.dataflow.frames import compute_once, full_outer_join
from accordant.dataflow.joins import Dimension
from accordant.dataflow.storage import releasing_shuffles, spool
from accordant.errors import ConfigError
from accordant.functions.columns import quoted
from accordant.llm.documents import join_findings, document_key

WINDOW_LINES = 2
RADIUS = 1

_MODULUS = 2**31 - 1
_BASE = 1_000_003
_MAX_LINES = 2**31
# Blank lines stay attached to the preceding line, so they neither count as lines nor create chunk boundaries.
_LINE_BREAK = r"r'\n(?=[^\S\n]*+\S)'"


def remove_repeated_chunks(
    documents: DataFrame, window_lines: int = WINDOW_LINES, radius: int = RADIUS
) -> DataFrame:
    """Return each row's ``original`` struct, deduplicated ``text``, ``n_chunks_removed`` and ``n_lines_removed``.

    A passage of more than ``radius`` lines is removed if it also occurs in a document with a lower id or earlier in
    the same document. Chunks average ``2 * radius + 1`` lines. Single-line and null texts are unchanged, and a copy
    of an earlier multi-line text becomes empty. Duplicate rows are treated as one document.
    """
    if window_lines < 1 or radius < 1:
        raise ConfigError("window_lines and radius must be at least 1")
    with releasing_shuffles(documents.sparkSession):
        chunks = spool(cut_into_chunks(documents, window_lines, radius))
        duplicate_chunks = spool(
            _find_duplicate_chunks(
                documents, _find_candidate_chunks(chunks)
            ).withColumnRenamed("surplus", "whole")
        )
        candidate_windows = _outside(
            duplicate_chunks,
            _find_candidate_chunks(spool(cut_into_windows(documents, radius + 1))),
            radius + 1,
        )
        annotated = join_findings(
            documents,
            _add_window_chunks(
                duplicate_chunks,
                _find_duplicate_chunks(documents, candidate_windows, overlap=radius),
            ),
        )

    lines = F.expr(f"if(surplus IS NULL, NULL, split(original.text, {_LINE_BREAK}))")
    # Keep the lines between the end of each duplicate chunk and the start of the next.
    starts = "array_prepend(transform(surplus, chunk -> chunk.start + chunk.size), 0)"
    stops = "array_append(surplus.start, size(lines))"
    retained_lines = f"flatten(zip_with({starts}, {stops}, (start, stop) -> slice(lines, start + 1, stop - start)))"
    return compute_once(annotated, lines=lines).selectExpr(
        "original",
        f"if(surplus IS NULL, original.text, array_join({retained_lines}, '\\n')) AS text",
        "bigint(coalesce(array_size(surplus), 0)) AS n_chunks_removed",
        "coalesce(aggregate(surplus, 0L, (total, chunk) -> total + chunk.size), 0) AS n_lines_removed",
    )


def without_repeated_chunks(
    documents: DataFrame, window_lines: int = WINDOW_LINES, radius: int = RADIUS
) -> DataFrame:
    """Return the documents with deduplicated ``text`` and, if present, updated ``n_chars``. No rows are dropped."""
    deduplicated = remove_repeated_chunks(documents, window_lines, radius)
    columns = {
        name: F.col(f"original.{quoted(name)}") for name in documents.columns
    } | {"text": F.col("text")}
    if "n_chars" in columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.expr("n_chunks_removed > 0"), length).otherwise(
            columns["n_chars"]
        )
    return deduplicated.select(
        *[column.alias(name) for name, column in columns.items()]
    )


def cut_into_chunks(
    documents: DataFrame, window_lines: int = WINDOW_LINES, radius: int = RADIUS
) -> DataFrame:
    """Return one row per multi-line chunk: ``document``, ``chunk`` (``start`` and ``size``) and ``chunk_hash``."""
    rolling_sum = " + ".join(
        f"coalesce(pmod(get(hashes, line - {lag}), {_MODULUS}), 0) * {pow(_BASE, lag, _MODULUS)} % {_MODULUS}"
        for lag in range(window_lines)
    )
    # Out-of-range comparisons evaluate to null, so no split is made near either end of the text.
    is_local_min = " AND ".join(
        f"get(rolling, cut - 1) {'<' if offset < 0 else '<='} get(rolling, cut - 1 + {offset})"
        for offset in range(-radius, radius + 1)
        if offset
    )
    is_boundary = (
        f"cut IN (0, size(hashes)) OR cut + {radius} < size(hashes) AND {is_local_min}"
    )
    column_exprs = {
        "hashes": f"transform(split(text, {_LINE_BREAK}), line -> xxhash64(line))",
        "rolling": f"transform(hashes, (own, line) -> ({rolling_sum}) % {_MODULUS})",
        "cuts": f"filter(sequence(0, size(hashes)), cut -> {is_boundary})",
    }
    df = documents.filter(r"text RLIKE r'\A\s*+[^\n]*+\n\s*+\S'").select(
        document_key(), "text"
    )
    for name, expression in column_exprs.items():
        df = compute_once(df, **{name: F.expr(expression)})
    spans = "transform(slice(cuts, 2, size(cuts)), (stop, n) -> struct(cuts[n] AS start, stop - cuts[n] AS size))"
    hashed_chunks = f"transform({spans}, chunk -> struct(chunk, xxhash64(slice(hashes, chunk.start + 1, chunk.size))))"
    return df.selectExpr("document", f"inline({hashed_chunks}) AS (chunk, chunk_hash)")


def cut_into_windows(documents: DataFrame, size: int) -> DataFrame:
    """Like :func:`cut_into_chunks`, but each ``chunk`` is a sliding window of ``size`` lines with a stride of 1."""
    df = compute_once(
        documents.filter(F.col("text").contains("\n")).select(document_key(), "text"),
        hashes=F.expr(
            f"transform(split(text, {_LINE_BREAK}), line -> xxhash64({_strip_line_ending('line')}))"
        ),
        # Leading blank lines have no preceding line to attach to and do not start a window.
        opening=F.expr(r"int(text RLIKE r'\A[^\S\n]*+\n')"),
    )
    window = f"struct(struct(start AS start, {size} AS size), xxhash64(slice(hashes, start + 1, {size})))"
    windows = f"inline(transform(sequence(opening, size(hashes) - {size}), start -> {window})) AS (chunk, chunk_hash)"
    return df.filter(f"size(hashes) - opening >= {size}").selectExpr(
        "document", windows
    )


def _strip_line_ending(line: str) -> str:
    """Build SQL that strips a line's ending and trailing blank lines, which vary with what follows a passage."""
    return f"trim(TRAILING '\\r' FROM substring_index({line}, '\\n', 1))"


def _find_candidate_chunks(chunks: DataFrame) -> DataFrame:
    """Collect the chunks whose hash occurs more than once, grouped by ``document``."""
    duplicate_hashes = (
        chunks.groupBy("chunk_hash").count().filter("count > 1").select("chunk_hash")
    )
    candidates = Dimension(duplicate_hashes, ["chunk_hash"]).join(
        chunks, apart_by=["document", "chunk"]
    )
    return candidates.groupBy("document").agg(F.collect_set("chunk").alias("suspects"))


def _find_duplicate_chunks(
    documents: DataFrame, candidates: DataFrame, overlap: int = 0
) -> DataFrame:
    """Return, per ``document``, the sorted candidates that are exact duplicates of an earlier chunk.

    Matches that start within ``overlap`` lines of the first occurrence are excluded. With partial aggregation, each
    task shuffles only its first occurrence of each content, so a very common chunk does not become a hot key.
    """

    def build_content_sql(start: str) -> str:
        last_line = _strip_line_ending(f"get(lines, {start} + chunk.size - 1)")
        return f"binary(array_join(slice(lines, {start} + 1, chunk.size - 1), '\\n') || '\\n' || {last_line})"

    candidates = spool(candidates)
    df = compute_once(
        join_findings(documents, candidates, "inner"),
        lines=F.expr(f"split(original.text, {_LINE_BREAK})"),
    )
    is_equal = f"get(lines, near) = lines[chunk.start] AND {build_content_sql('near')} = {build_content_sql('chunk.start')}"
    starts = f"filter(sequence(chunk.start, chunk.start + {overlap}), near -> near = chunk.start OR {is_equal})"
    positions = f"transform({starts}, near -> {_pack_chunk('near')}) AS places"
    exploded_chunks = f"inline(transform(suspects, chunk -> ({positions}, {build_content_sql('chunk.start')} AS content)))"
    earliest = F.min(F.struct("document", "places")).alias("first")
    first_occurrences = (
        df.selectExpr("document", exploded_chunks)
        .groupBy("content")
        .agg(earliest)
        .select("first.*")
    )

    packed_candidates = (
        f"transform(any_value(suspects, true), chunk -> {_pack_chunk('chunk.start')})"
    )
    packed_duplicates = (
        f"sort_array(array_except({packed_candidates}, flatten(collect_list(places))))"
    )
    unpacked_chunk = f"struct(int(place DIV {_MAX_LINES}) AS start, int(place % {_MAX_LINES}) AS size)"
    duplicates = F.expr(
        f"transform({packed_duplicates}, place -> {unpacked_chunk}) AS surplus"
    )
    combined = candidates.unionByName(first_occurrences, allowMissingColumns=True)
    return combined.groupBy("document").agg(duplicates).filter("size(surplus) > 0")


def _pack_chunk(start: str) -> str:
    """Build SQL that packs a chunk into a bigint. ``array_except`` is linear on numbers but quadratic on structs."""
    return f"bigint({start}) * {_MAX_LINES} + chunk.size"


def _covered_window_starts(chunks: str, size: int = 1) -> str:
    """Build SQL for the start of every window of ``size`` lines that is contained in one of the ``chunks``."""
    starts = f"chunk -> sequence(chunk.start, chunk.start + chunk.size - {size})"
    return f"coalesce(flatten(transform(filter({chunks}, chunk -> chunk.size >= {size}), {starts})), array())"


def _outside(whole: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """Drop candidate ``windows`` inside a duplicate chunk in ``whole``, since they cannot be first occurrences."""
    starts = f"array_except(suspects.start, {_covered_window_starts('whole', size)})"
    candidates = f"transform({starts}, start -> struct(start AS start, {size} AS size)) AS suspects"
    return (
        windows.join(whole, "document", "left")
        .selectExpr("document", candidates)
        .filter("size(suspects) > 0")
    )


def _add_window_chunks(whole: DataFrame, windows: DataFrame) -> DataFrame:
    """Return sorted chunks per ``document``: ``whole`` plus one per run of other lines in duplicate ``windows``."""
    extra_lines = F.expr(
        f"sort_array(array_except({_covered_window_starts('surplus')}, {_covered_window_starts('whole')}))"
    )
    starts, ends = (
        f"filter(further, (line, n) -> NOT get(further, n + {step}) <=> line + {step})"
        for step in (-1, 1)
    )
    runs = f"zip_with({starts}, {ends}, (start, final) -> struct(start AS start, final - start + 1 AS size))"
    df = compute_once(
        full_outer_join([whole, windows], ["document"]), further=extra_lines
    )
    return df.selectExpr(
        "document", f"sort_array(concat(coalesce(whole, array()), {runs})) AS surplus"
    )
