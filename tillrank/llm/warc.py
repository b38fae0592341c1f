"""Read and write WARC archives, deduplicating payloads with revisit records."""

from datetime import UTC, datetime
from string import punctuation
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.llm import warc_records
from tillrank.llm.corpus import id_to_sort_key, materialize_stage
from tillrank.llm.tasks import SLICE_BYTES, map_batches
from tillrank.operators.joins import lookup_join
from tillrank.storage import Folder

_RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to_record string, "
    "payload_digest string, payload_bytes long, payload binary, archive string"
)


def write_archives(
    captures: DataFrame,
    path: str,
    *,
    min_payload_bytes: int = 0,
    date: datetime | None = None,
    gzip_level: int = 3,
) -> None:
    """Write each capture as a record with new headers to ``.warc.gz`` files in a new directory.

    Payloads of at least ``min_payload_bytes`` are deduplicated: the capture with the lowest
    ``page_id`` (nulls last) is written as a response, and the rest as revisits that refer to it.
    Rows tied for the lowest ID are all responses. Only headers are shuffled by digest. Null payloads
    are written as empty, null URLs become ``about:blank``, and duplicate rows share a record ID.

    Each partition becomes one file. Spark commits the files, so failed tasks leave no partial output.

    Args:
        captures: Rows with ``page_id``, ``url`` and a binary ``payload``, such as the output of
            :func:`read_archives`.
        date: The timestamp for all records. Defaults to the current time.
    """
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    records = (
        captures.select(
            F.col("page_id").cast("long"),
            F.coalesce("url", F.lit("about:blank")).alias("url"),
            F.coalesce("payload", F.lit(b"")).alias("payload"),
        )
        .withColumn("digest", F.sha1("payload"))
        .withColumn(
            "record_id",
            _make_record_id(
                F.lit(timestamp), id_to_sort_key("page_id"), "digest", "url"
            ),
        )
    )
    headers = records.filter(F.length("payload") >= min_payload_bytes).select(
        "digest", id_to_sort_key("page_id").alias("rank"), "record_id", "url"
    )
    headers = materialize_stage(headers, "warc-headers")
    originals = (
        headers.groupBy("digest")
        .agg(
            F.min(F.struct("rank", "record_id", "url")).alias("original"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    revisits = (
        lookup_join(headers, materialize_stage(originals, "warc-originals"), "digest")
        .filter(F.col("rank") > F.col("original.rank"))
        .select("record_id", "original")
        .distinct()
    )

    def serialize_batches(batches):
        for batch in batches:
            members = (
                _serialize_row(row, timestamp, gzip_level) for row in batch.to_pylist()
            )
            yield {"value": [member[:-1] for member in members]}

    # The text writer passes bytes through, and its NUL separator restores each record's last byte.
    output_records = records.drop("digest").join(
        materialize_stage(revisits, "warc-revisits"), "record_id", "left"
    )
    lines = map_batches(output_records, serialize_batches, "value binary").select(
        F.col("value").cast("string")
    )
    lines.write.text(path, compression="none", lineSep="\0")
    folder = Folder(captures.sparkSession, path)
    for name in folder.names():
        (folder / name).move_to(folder / f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(
    spark: SparkSession, path: str, *, payloads: bool = True
) -> DataFrame:
    """Read response and revisit records from a directory of archives and resolve the revisits.

    Each revisit is joined on payload digest to the earliest matching response across all files.
    Unmatched revisits have null ``refers_to``, ``payload_bytes`` and ``payload``. Each task holds
    one compressed file in memory at a time. A corrupt record fails the job.

    Args:
        payloads: If False, omit ``payload`` so that only headers are stored and joined.

    Returns:
        ``page_id``, ``url``, ``record_id``, ``record_type``, ``payload_digest``, ``payload_bytes``,
        ``payload`` and ``archive`` (the source file). Revisits also have ``refers_to_record`` (from
        the record header) and ``refers_to`` (the page ID of the matching response).
    """

    def parse_batches(batches):
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                yield from _parse_archive(file_path.as_py(), content.as_py(), payloads)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    records = materialize_stage(
        map_batches(files, parse_batches, _RECORD_SCHEMA), "warc-records"
    )
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload"
    )

    content = F.struct(F.col("page_id").alias("refers_to"), "payload_bytes", "payload")
    originals = (
        responses.join(
            revisits.select("payload_digest").distinct(), "payload_digest", "left_semi"
        )
        .groupBy("payload_digest")
        .agg(F.min_by(content, id_to_sort_key("page_id")).alias("content"))
        .select("payload_digest", "content.*")
    )
    resolved = lookup_join(
        revisits,
        materialize_stage(originals, "warc-originals"),
        "payload_digest",
        "left",
    )
    result = responses.unionByName(resolved, allowMissingColumns=True)
    return result if payloads else result.drop("payload")


def _make_record_id(*columns: Column | str) -> Column:
    """Build a WARC record ID as a name-based (version 3) UUID of the given columns."""
    hex_digest = F.md5(F.concat_ws(" ", *columns))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _serialize_row(row: dict, timestamp: str, gzip_level: int) -> bytes:
    payload = row["payload"]
    original = row["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": timestamp,
        "WARC-Target-URI": quote(row["url"], punctuation),
        "WARC-Payload-Digest": f"sha1:{warc_records.digest(payload)}",
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": warc_records.REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": quote(original["url"], punctuation),
            "WARC-Refers-To-Date": timestamp,
            "WARC-Truncated": "length",
        }
    block = warc_records.build_http_header(len(payload)) + (
        b"" if original else payload
    )
    return warc_records.format_record(headers, block, gzip_level)


def _parse_archive(file_path: str, archive: bytes, payloads: bool):
    rows, buffered_bytes = [], 0
    for headers, block in warc_records.parse_records(archive):
        record_type = headers.get("warc-type")
        if record_type not in ("response", "revisit"):
            continue
        payload = warc_records.extract_payload(block)
        header_digest = (
            headers.get("warc-payload-digest", "").rpartition(":")[2].upper()
        )
        rows.append(
            {
                "page_id": int(headers["page-id"]) if "page-id" in headers else None,
                "url": headers.get("warc-target-uri"),
                "record_id": headers.get("warc-record-id"),
                "record_type": record_type,
                "refers_to_record": headers.get("warc-refers-to"),
                "payload_digest": (
                    warc_records.digest(payload)
                    if record_type == "response"
                    else header_digest
                ),
                "payload_bytes": len(payload),
                "payload": payload if payloads else None,
                "archive": file_path,
            }
        )
        buffered_bytes += len(block) + 256
        if buffered_bytes > SLICE_BYTES:
            yield _rows_to_columns(rows)
            rows, buffered_bytes = [], 0
    if rows:
        yield _rows_to_columns(rows)


def _rows_to_columns(rows: list[dict]) -> dict:
    return {name: [row[name] for row in rows] for name in rows[0]}
