"""Write pages as WARC archives, and read archives while recovering records from corrupt files.

I/O goes through Spark's built-in text sink and source, so archives can live in any storage Spark
supports, and an executor failure leaves no partial or duplicate files. Each record is a separate
gzip member. Each file is streamed by a single task, regardless of size (see ``warc_salvage``).

Pages are never truncated. Null html is written as an empty payload, and a null url as
``about:blank``. A null page id sorts first and is omitted from the record. Rows with the same id
and html are all written and share a record id. Other columns are ignored, whatever their names.
Empty input produces a folder with no records.
"""

import codecs
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import reduce
from itertools import groupby, pairwise
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from punchloom.functions.columns import named
from punchloom.llm.warc_format import (
    Segment,
    gzip_member,
    serialize_record,
    sha1_base32,
)
from punchloom.llm.warc_salvage import recover_records
from punchloom.operators.sieve import sparse_join
from punchloom.sources.folders import Folder
from punchloom.sources.workspace import materialize

PAGE_ID_FIELD = "page-id"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The standard WARC profile for a revisit whose payload matches an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 8 << 20
# Spark rolls files by row count, so records are packed into rows of roughly equal size.
_ROWS_PER_ARCHIVE = 64

_WHOLE_FILE_SUFFIXES = (".gz", ".warc")
# This codec stops Hadoop from decompressing or splitting files with a given suffix. The suffix
# option has a second name in the shaded Hadoop client bundled with Spark.
_PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec"
}
_SUFFIX_OPTIONS = (
    "io.compress.passthrough.extension",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension",
)

_SEGMENT_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "member": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 256 << 20,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per page to ``.warc.gz`` files in the new folder ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    id gets a response record and the others get revisit records that refer to it. Files roll over
    at about ``archive_bytes``, or after 64 records if those exceed that size.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(html_col, F.lit("")).cast("binary")
    captures = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).cast("string").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(*named(original="max(id)", copies="count(*)"))
        .where("copies > 1")
    )

    def encode_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _record(capture, warc_date)
            for batch in batches
            for capture in batch.to_pylist()
        )
        for row in _pack_members(
            map(gzip_member, records), -(-archive_bytes // _ROWS_PER_ARCHIVE)
        ):
            yield pa.record_batch({"member": [_strip_trailing_zero(row)]})

    lines = sparse_join(captures, materialize(originals), "content", "left")
    lines = lines.mapInArrow(encode_members, "member binary").select(
        F.col("member").cast("string")
    )
    writer = lines.write.option("maxRecordsPerFile", _ROWS_PER_ARCHIVE)
    writer.text(path, compression="none", lineSep="\0")
    Folder(pages.sparkSession, path).change_suffix(".txt", ".warc.gz")


def _pack_members(members: Iterable[bytes], target_bytes: int) -> Iterator[bytes]:
    """Concatenate whole gzip members into chunks that average ``target_bytes``."""
    buffer, byte_count = [], 0
    for member in members:
        buffer.append(member)
        if (byte_count := byte_count + len(member)) >= target_bytes:
            yield b"".join(buffer)
            buffer, byte_count = [], byte_count % target_bytes
    if buffer:
        yield b"".join(buffer)


def _strip_trailing_zero(members: bytes) -> bytes:
    """Strip the final zero byte, which the text sink adds back as its line separator.

    This is the most significant byte of the gzip size field. From 16 MiB it can be nonzero, in
    which case an empty member is appended to supply the zero.
    """
    return (members + gzip_member(b"") if members[-1] else members)[:-1]


def _record(capture: dict, warc_date: str) -> bytes:
    def make_record_id(page_id: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_date}/{page_id}/{capture["content"]}').urn}>"

    page_id = capture["id"]
    original_id = capture["original"]
    payload = capture["payload"]
    is_revisit = original_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(capture["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers[PAGE_ID_FIELD.title()] = quote(str(page_id))
    if is_revisit:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(original_id),
        }
    return serialize_record(
        headers, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def scan_archives(
    spark: SparkSession, path: str, *, max_payload_bytes: int = 1 << 30
) -> DataFrame:
    """Return one row per valid record or gap in the files under ``path``. Gaps have ``damage`` set.

    ``offset`` and ``length`` give a byte range in ``archive``, after any byte order mark. If
    ``member`` is set, the range is within the decompressed gzip member at that offset.
    ``payload_digest`` is the base-32 SHA-1 of the payload, or of the referenced payload for revisits.

    Spark rows are limited to 2 GiB, so records above ``max_payload_bytes`` are validated while
    streaming and returned with ``payload_bytes`` and a digest but a null ``payload``.
    """

    def parse_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (archive, file_size), groups in groupby(
            _group_lines_by_file(batches), key=lambda group: group[:2]
        ):
            content = _reassemble_file((lines for *_, lines in groups), file_size)
            yield from (
                _segment_to_row(archive, segment)
                for segment in recover_records(content, max_payload_bytes)
            )

    return _read_file_lines(spark, path).mapInArrow(
        lambda batches: _to_record_batches(parse_segments(batches)),
        from_arrow_schema(_SEGMENT_SCHEMA),
    )


def quarantine_gaps(segments: DataFrame, log_path: str) -> DataFrame:
    """Write gaps from :func:`scan_archives` to a new table at ``log_path``; return valid records."""
    gaps = segments.where("damage IS NOT NULL")
    gaps.select("archive", "member", "offset", "length", "damage").write.parquet(
        log_path
    )
    return segments.where("damage IS NULL").drop("damage")


def _read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw bytes split on line feeds, keeping each file's rows ordered in one partition."""

    def read_lines(suffix: str, file_filter: Column) -> DataFrame:
        reader = spark.read.options(
            **_PASSTHROUGH_CODEC_OPTIONS, **dict.fromkeys(_SUFFIX_OPTIONS, suffix)
        )
        columns = named(
            archive="_metadata.file_path",
            size="_metadata.file_size",
            line="binary(value)",
            order="(_metadata.file_block_start, monotonically_increasing_id())",
        )
        return reader.text(path, lineSep="\n").where(file_filter).select(columns)

    file_name = F.col("_metadata.file_name")
    suffix_filters = {
        suffix: file_name.endswith(suffix) for suffix in _WHOLE_FILE_SUFFIXES
    }
    unsplit_dfs = [
        read_lines(suffix, has_suffix) for suffix, has_suffix in suffix_filters.items()
    ]
    # Spark splits files with other suffixes across tasks, so repartition their lines by file.
    regrouped_df = read_lines(".gz", ~F.greatest(*suffix_filters.values())).repartition(
        "archive"
    )
    dfs = (*unsplit_dfs, regrouped_df.sortWithinPartitions("archive", "order"))
    return reduce(DataFrame.union, (df.drop("order") for df in dfs))


def _group_lines_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, int, list[bytes]]]:
    """Yield ``(archive, file_size, lines)`` for consecutive rows from the same file in each batch."""
    for batch in batches:
        run_ends = pc.run_end_encode(batch["archive"]).run_ends.to_pylist()
        for start, end in pairwise([0, *run_ends]):
            archive = batch["archive"][start].as_py()
            file_size = batch["size"][start].as_py()
            yield archive, file_size, batch["line"][start:end].to_pylist()


def _reassemble_file(line_groups: Iterable[list[bytes]], size: int) -> Iterator[bytes]:
    """Rebuild a file's bytes from its lines. ``size`` is needed to detect a trailing line feed."""
    for index, lines in enumerate(line_groups):
        chunk = b"\n".join([b"", *lines] if index else lines)
        size -= len(chunk)
        yield chunk
    if size not in (0, len(codecs.BOM_UTF8)):
        yield b"\n"


def _segment_to_row(archive: str, segment: Segment) -> dict:
    headers, row = segment.headers, dict(vars(segment), archive=archive)
    if headers.get("warc-type") == "revisit":
        row["payload_digest"] = (
            headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
    return row | {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
    }


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 1024 + len(row["payload"] or b"")
        if buffered_bytes > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _SEGMENT_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _SEGMENT_SCHEMA)
