"""HTTP source for the JSON feed."""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.schemas import FEED_RESPONSES_SCHEMA
from tillrank.storage import materialize

_ARROW_RESPONSE_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "url": pa.string(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)


def fetch_responses(
    spark: SparkSession,
    urls: Sequence[str],
    timeout: float = 30.0,
    max_connections: int = 32,
) -> DataFrame:
    """GET every URL on the executors and return one row per request.

    Failed requests also produce a row, with a null body on a timeout or connection error.
    ``response_id`` is the URL's 1-based position in the list. The query string is stripped from the
    recorded ``url`` because it often contains an API key.

    The feed is non-deterministic, so the responses are materialized to ensure that downstream
    stages and task retries all see the same data.
    """

    # Nested and based on the standard library so executors don't need this package installed.
    def http_get(url: str) -> tuple[int | None, bytes | None]:
        try:
            try:
                response = urlopen(url, timeout=timeout)
            except HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read()
        except (OSError, HTTPException):
            return None, None

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for request in (row for batch in batches for row in batch.to_pylist()):
            fetched_at = datetime.now(UTC)
            status, content = http_get(request["url"])
            response = {
                "response_id": request["position"] + 1,
                "fetched_at": fetched_at,
                "url": request["url"].partition("?")[0],
                "http_status": status,
                "body": (
                    None if content is None else content.decode("utf-8-sig", "replace")
                ),
            }
            yield pa.RecordBatch.from_pylist([response], _ARROW_RESPONSE_SCHEMA)

    requests_df = spark.createDataFrame(
        list(enumerate(urls)), "position bigint, url string"
    )
    partitioned_df = requests_df.repartitionByRange(
        max(1, min(len(urls), max_connections)), F.col("position")
    )
    return materialize(
        partitioned_df.mapInArrow(fetch_partition, FEED_RESPONSES_SCHEMA), "responses"
    )
