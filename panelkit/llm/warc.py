"""Read and write WARC archives with payload deduplication."""

import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelkit.functions.sql import quoted
from panelkit.llm.warc_format import (
    CorruptArchiveError,
    build_message,
    pack_record,
    parse_message,
    unpack_records,
)
from panelkit.llm.words import CHUNK_BYTES, chunks
from panelkit.operators.columns import aggregate
from panelkit.storage import Location, ScratchSpace, spool

CAPTURE_SCHEMA = (
    "page_id long, url string, fetched_at string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, file string, offset long, length long"
)


@dataclass(frozen=True)
class ArchiveConfig:
    """WARC writer settings. `crawl_time` is the default for pages without a timestamp. Files roll at `file_bytes`."""

    crawl_time: str = "1970-01-01T00:00:00Z"
    time_column: str | None = None
    min_revisit_bytes: int = 100
    file_bytes: int = 256 << 20
    compression_level: int = 3


def write_archives(
    pages: DataFrame, output_dir: str, config: ArchiveConfig = ArchiveConfig()
) -> DataFrame:
    """Write a record for each row of `page_id`, `url` and `html`, and return the manifest: `file` and `n_records`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the smallest id gets a response record and the rest get
    revisit records. Null `html` becomes an empty payload, a missing URL becomes `about:blank`, and a page with a null
    id is always a response. Duplicate rows produce duplicate records, and other columns are ignored.

    Each task attempt writes its own files, and the manifest lists only those of successful attempts. Always read
    through the manifest, since the directory may contain orphaned files after an executor is lost.
    """
    spark, output_dir = (
        pages.sparkSession,
        Location(pages.sparkSession, output_dir).uri(),
    )
    page_time = quoted(config.time_column) if config.time_column else "NULL"
    utc_time = f"convert_timezone('UTC', cast({page_time} AS timestamp_ntz))"
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.expr("coalesce(nullif(url, ''), 'about:blank') AS url"),
        F.coalesce(
            F.date_format(F.expr(utc_time), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
            F.lit(config.crawl_time),
        ).alias("time"),
        F.expr("binary(coalesce(html, '')) AS payload"),
    ).withColumn("digest", F.sha2("payload", 256))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(output_dir)
        file_system.create_dir(path)
        rows = (
            row
            for batch in batches
            for part in chunks(batch["payload"])
            for row in batch[part].to_pylist()
        )
        records = (_build_record(row, config.compression_level) for row in rows)
        for first_record in records:
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            with file_system.open_output_stream(
                f"{path}/{file_name}", None, CHUNK_BYTES
            ) as stream:
                for n_records, record in enumerate(chain([first_record], records), 1):
                    stream.write(record)
                    if stream.tell() >= config.file_bytes:
                        break
            yield pa.record_batch(
                {"file": [f"{output_dir}/{file_name}"], "n_records": [n_records]}
            )

    with ScratchSpace(spark) as scratch:
        eligible = captures.where(
            f"length(payload) >= {config.min_revisit_bytes} AND page_id IS NOT NULL"
        )
        aggs = {
            "original": "min(struct(page_id, url, time))",
            "last_id": "max(page_id)",
        }
        duplicate_digests = scratch.spool(
            aggregate(eligible, ["digest"], aggs).where("last_id > original.page_id")
        )
        joined = captures.join(duplicate_digests, "digest", "left")
        joined = joined.withColumn(
            "original", F.expr("if(page_id > original.page_id, original, NULL)")
        )
        return spool(joined.mapInArrow(write_files, "file string, n_records long"))


def read_archives(manifest: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Return one row per response or revisit record in the manifest's files, with its `file`, `offset` and `length`.

    `payload_bytes` and `payload_digest` describe the full payload, even for revisit records, whose `payload` is null.
    Files are streamed, and a corrupt file raises an error.
    """
    schema = StructType.fromDDL(
        CAPTURE_SCHEMA + (", payload binary" if with_payloads else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch["file"].to_pylist()):
            file_system, path = _resolve_filesystem(file)
            rows, buffered_bytes = [], 0
            with file_system.open_input_stream(path, None, CHUNK_BYTES) as stream:
                for offset, length, headers, block in unpack_records(stream):
                    if headers.get("warc-type") in ("response", "revisit"):
                        rows.append(
                            _parse_capture(headers, block)
                            | {"file": file, "offset": offset, "length": length}
                        )
                    if (
                        buffered_bytes := buffered_bytes + length + len(block)
                    ) >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        manifest.select("file")
        .repartition(max(manifest.count(), 1))
        .mapInArrow(read_files, schema)
    )


def _build_record(page: dict, level: int) -> bytes:
    original = page["original"]
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_record_id(page["page_id"]),
        "WARC-Date": page["time"],
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        warc_headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _format_record_id(original["page_id"]),
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": original["time"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    return pack_record(
        warc_headers,
        build_message(
            "HTTP/1.1 200 OK", http_headers, b"" if original else page["payload"]
        ),
        level,
    )


def _parse_capture(warc_headers: dict[str, str], block: bytes) -> dict:
    http_headers, payload = parse_message(block)
    digest_match = re.fullmatch(
        "sha256:([0-9a-f]{64})", warc_headers.get("warc-payload-digest", "")
    )
    if warc_headers["warc-type"] == "revisit":
        length = http_headers.get("content-length", "")
        payload = None
        n_bytes = int(length) if length.isdecimal() else None
        digest = digest_match and digest_match[1]
    else:
        n_bytes = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
        if digest_match and digest_match[1] != digest:
            raise CorruptArchiveError(
                f"The payload of {warc_headers.get('warc-record-id')} does not match its digest"
            )
    return {
        "page_id": _parse_page_id(warc_headers.get("warc-record-id", "")),
        "url": warc_headers.get("warc-target-uri"),
        "fetched_at": warc_headers.get("warc-date"),
        "record_type": warc_headers["warc-type"],
        "refers_to": _parse_page_id(warc_headers.get("warc-refers-to", "")),
        "payload_bytes": n_bytes,
        "payload_digest": digest,
        "payload": payload,
    }


def _format_record_id(page_id: int | None) -> str:
    return f"<{uuid.uuid4().urn}>" if page_id is None else f"<urn:page:{page_id}>"


def _parse_page_id(record_id: str) -> int | None:
    match = re.fullmatch(r"<urn:page:(-?\d+)>", record_id)
    return match and int(match[1])


def _escape_url(url: str) -> str:
    """Percent-encode invalid URL characters, especially line breaks, which would terminate the header field."""
    return quote(url, safe="!#$%&'()*+,/:;=?@[]")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, mapping the `s3a` and `s3n` schemes to Arrow's `s3`."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
