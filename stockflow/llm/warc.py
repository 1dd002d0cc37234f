"""Write pages as deduplicated WARC 1.1 archives, read archives, and resolve their revisit records.

Choosing which page keeps its payload shuffles only the headers, keyed by payload digest. Unique
payloads are written without a shuffle. All I/O uses Spark's built-in writer and reader, so archives
work on any file system Spark supports and failed tasks leave no partial files.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.columns import text_or_empty
from stockflow.llm.sieve import BloomFilter
from stockflow.operators.joins import splittable_join
from stockflow.session import materialize, register_module_by_value
from stockflow.sources.filesystem import Folder, escape_glob

register_module_by_value(__name__)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "X-Page-ID"

_DOUBLE_CRLF = b"\r\n\r\n"
_BATCH_BYTES = 8 << 20

# Maps the reader's output columns to their WARC header fields.
_HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "page_id": PAGE_ID_FIELD.lower(),
    "digest": "warc-payload-digest",
    "refers_to_id": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        *[(name, pa.string()) for name in _HEADER_FIELDS],
        ("payload", pa.binary()),
    ]
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
) -> None:
    """Write one record per row of ``pages(page_id, url, html)`` to ``*.warc.gz`` files in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated. The page with the highest
    ``page_id`` (nulls lowest, ties broken by URL) is written as a response, and the others as revisits
    that refer to it. Exact duplicate rows are written again with the same record id. Null HTML becomes
    an empty payload, a null URL becomes ``about:blank``, and spaces and line breaks in URLs are
    percent-encoded. Payloads may be any length, other columns are ignored, and empty input writes no records.
    """
    payload = text_or_empty("html")
    captures = pages.select(
        F.struct(
            "page_id",
            _escape_header_url(F.coalesce("url", F.lit("about:blank"))).alias("url"),
        ).alias("capture"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    large_captures = captures.filter(F.octet_length("payload") >= min_revisit_bytes)
    digest_counts = large_captures.groupBy("digest").agg(
        F.max("capture").alias("original"), F.count("*").alias("captures")
    )
    originals = materialize(
        digest_counts.filter(F.col("captures") > 1).drop("captures")
    )

    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    possible_duplicates, unique_captures = BloomFilter(originals, "digest").split(
        captures
    )
    resolved = splittable_join(possible_duplicates, originals, ["digest"], "left")
    records = resolved.unionByName(unique_captures, allowMissingColumns=True).select(
        _record(warc_date)
    )
    writer = records.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(output_dir, compression="gzip", lineSep=_DOUBLE_CRLF.decode())

    archive_folder = Folder(pages.sparkSession, output_dir)
    for name in archive_folder.names():
        if name.endswith(".txt.gz"):
            (archive_folder / name).move_to(
                archive_folder / f"{name.removesuffix('.txt.gz')}.warc.gz"
            )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the ``*.warc.gz`` files in a directory, including those written by other tools.

    Returns one row per record: ``archive, record_type, record_id, url, captured_at, page_id, digest,
    refers_to_id, payload``, with null for missing fields. The payload excludes the HTTP header. Files
    are streamed, so they may be any size. A malformed or truncated record raises an error.
    """
    options = {
        "lineSep": _DOUBLE_CRLF.decode(),
        "pathGlobFilter": "*.warc.gz",
        "recursiveFileLookup": True,
    }
    fragments = spark.read.text(escape_glob(input_dir), **options)
    fragments = fragments.select("_metadata.file_path", F.col("value").cast("binary"))
    records = fragments.mapInArrow(
        _parse_archives,
        ", ".join(f"{field.name} {field.type}" for field in _RECORD_SCHEMA),
    )
    typed_columns = {
        "page_id": F.col("page_id").try_cast("long"),
        "captured_at": F.try_to_timestamp("captured_at"),
    }
    return records.withColumns(typed_columns)


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add an ``original`` struct with the given ``columns`` of the response that holds each record's payload.

    A response is its own original. A revisit is joined to its original on payload digest and record
    id, or on digest alone if it has no ``refers_to_id``. If there is no match, ``original`` is null.
    Only the columns of ``records`` are shuffled, so drop ``payload`` first unless it is in ``columns``.
    """
    record_type = F.col("record_type")
    original = F.struct(*columns)
    revisits = records.drop("original").filter(record_type == "revisit")
    refers_to_id = F.explode(F.array("record_id", F.lit(None))).alias("refers_to_id")
    responses = records.filter(
        (record_type == "response") & F.col("digest").isNotNull()
    )
    candidates = responses.select(
        "digest", refers_to_id, "record_id", original.alias("original")
    )
    originals = candidates.groupBy("digest", "refers_to_id").agg(
        F.max_by("original", "record_id").alias("original")
    )

    non_revisits = records.filter(~record_type.eqNullSafe("revisit")).withColumn(
        "original", F.when(record_type == "response", original)
    )
    return non_revisits.unionByName(
        splittable_join(revisits, originals, ["digest", "refers_to_id"], "left")
    )


def _escape_header_url(url: Column) -> Column:
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return url


def _record_id(capture: Column, warc_date: str) -> Column:
    """Build a deterministic, name-based UUID so a revisit can reference a response written by another task."""
    name_hash = F.md5(F.concat(F.to_json(capture), "digest", F.lit(warc_date)))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _record(warc_date: str) -> Column:
    """Serialize a record's header and content block. The writer appends the terminating blank line."""
    capture = F.col("capture")
    original = F.col("original")
    is_revisit = original != capture
    http_header = F.concat(
        F.lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        F.octet_length("payload").cast("string"),
        F.lit("\r\n\r\n"),
    )
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(capture, warc_date),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": capture["url"],
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original, warc_date)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original["url"]),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "WARC-Truncated": F.when(is_revisit, "length"),
        PAGE_ID_FIELD: capture["page_id"],
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines),
        F.lit("\r\n\r\n"),
        http_header,
        body,
    )


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse file fragments into batches of WARC records.

    Gzip files are not splittable, so each file's fragments arrive contiguously and in order.
    """
    fragments = (
        row
        for batch in batches
        for row in zip(batch[0].to_pylist(), batch[1].to_pylist())
    )
    rows, buffered_bytes = [], 0
    for archive, archive_fragments in groupby(fragments, itemgetter(0)):
        for fields, block in _split_records(
            archive, map(itemgetter(1), archive_fragments)
        ):
            is_http = fields.get("content-type", "").startswith("application/http")
            payload = block.partition(_DOUBLE_CRLF)[2] if is_http else block
            header_values = {
                column: fields.get(field) for column, field in _HEADER_FIELDS.items()
            }
            rows.append({"archive": archive, **header_values, "payload": payload})
            buffered_bytes += len(block) + sum(map(len, fields.values()))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _split_records(
    archive: str, fragments: Iterable[bytes]
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and content block. Only ``Content-Length`` determines where a block ends."""
    buffer, fields = bytearray(), None
    for fragment in fragments:
        buffer += fragment + _DOUBLE_CRLF
        if fields and len(buffer) >= (length := int(fields["content-length"])) + len(
            _DOUBLE_CRLF
        ):
            yield fields, bytes(buffer[:length])
            buffer, fields = buffer[length:], None
        if not fields and (header := buffer.strip()):
            version, *lines = header.decode(errors="replace").split("\r\n")
            fields = {
                name.lower(): value.strip(" \t")
                for name, _, value in (line.partition(":") for line in lines)
            }
            if (
                not version.startswith("WARC/")
                or not fields.get("content-length", "").isdecimal()
            ):
                raise ValueError(
                    f"{archive} has a malformed record header: {bytes(header[:80])!r}"
                )
            buffer = bytearray()
    if fields:
        raise ValueError(f"{archive} ends within a record.")
