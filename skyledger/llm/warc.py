"""Indexed web archive storage: pages are written as WARC records and retrieved with byte-range reads."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from datetime import UTC, datetime
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.arrays import split_batches_by_size
from skyledger.llm.corpus import MAX_DOC_ID, null_to_empty
from skyledger.llm.lookup import salted_join
from skyledger.llm.warc_records import (
    RESPONSE,
    REVISIT,
    decode_record,
    encode_record,
    scan_records,
)
from skyledger.session import (
    materialize,
    register_module_by_value,
    get_shuffle_partitions,
)
from skyledger.sources.files import Files

register_module_by_value(__name__)

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1024**3
# Reading through a gap up to this size is cheaper than issuing another request.
MAX_GAP_BYTES = 64 * 1024
CHUNK_BYTES = 4 * 1024**2
ENTRIES_PER_BATCH = 4096

LOCATION_COLUMNS = ("archive", "offset", "length")
PAGE_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_digest": pa.string(),
}
INDEX_SCHEMA = pa.schema(
    PAGE_FIELDS | {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
RECORDS_SCHEMA = pa.schema(
    PAGE_FIELDS
    | {"target_uri": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()}
)


class WarcStore:
    """A directory of WARC `archives` and their Parquet `index`, on a filesystem all executors can access via Arrow.

    Each task attempt writes uniquely named archives, and Spark commits the index rows of only one attempt,
    so files orphaned by a lost executor are never indexed or read. Pass `archives` to use external
    archives, such as a crawler's output, as a read-only source.
    """

    def __init__(
        self, spark: SparkSession, folder: str, archives: str | None = None
    ) -> None:
        archives = archives or f"{folder}/archives"
        files = Files(spark, archives)
        self._spark = spark
        self._index = f"{folder}/index"
        self._archives = files.uri(archives)
        self._archives_for_spark = files.qualified(archives)

    def write(
        self,
        pages_df: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        archive_bytes: int = ARCHIVE_BYTES,
    ) -> None:
        """Write one record per row of `pages_df` (`page_id`, `url`, `html`) to a new store.

        Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id becomes the
        response record and the rest become revisits. Rows tied for that id are all responses, and null ids
        sort last. A null `html` is stored as an empty payload, and payloads are never truncated. The index
        keeps the original URL; the record stores it percent-encoded, or `about:blank` if it is null or empty.
        Other columns are ignored, and empty input produces an empty index.
        """
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_partition = partial(
            _write_archives,
            folder=self._archives,
            date=date,
            archive_bytes=archive_bytes,
        )
        _assign_record_types(pages_df, min_revisit_bytes).mapInArrow(
            write_partition, from_arrow_schema(INDEX_SCHEMA)
        ).write.parquet(self._index)

    def index_archives(self) -> None:
        """Build a new store's index from existing `*.warc.gz` files, listed recursively and streamed once each.

        Indexes WARC 1.0 and 1.1 response and revisit records. `page_id` and `payload_digest` are null if the
        record omits them, and non-SHA-256 digests keep their algorithm prefix. Empty files produce no rows.
        A file that is corrupt or not compressed per record raises an error that includes its name.
        """
        files_df = self._spark.read.load(
            self._archives_for_spark,
            "binaryFile",
            pathGlobFilter="*.warc.gz",
            recursiveFileLookup=True,
        )
        relative_path = F.substr(
            "path", F.lit(len(self._archives_for_spark.rstrip("/")) + 2)
        )
        scan_partition = partial(_scan_archives, folder=self._archives)
        files_df.select(relative_path.alias("archive")).mapInArrow(
            scan_partition, from_arrow_schema(INDEX_SCHEMA)
        ).write.parquet(self._index)

    def index(self) -> DataFrame:
        """Return one row per record, with its page id, URL, digest and location (`archive`, `offset`, `length`)."""
        return self._spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            self._index
        )

    def read(
        self, entries_df: DataFrame, max_gap_bytes: int = MAX_GAP_BYTES
    ) -> DataFrame:
        """Read the record for each index entry in `entries_df` and verify its digest. Revisits have a null `payload`.

        Entries are range-partitioned by location, and each task coalesces nearby records into a single read.
        """
        return self._fetch(entries_df.select(*LOCATION_COLUMNS, "url"), max_gap_bytes)

    def pages(
        self, entries_df: DataFrame, max_gap_bytes: int = MAX_GAP_BYTES
    ) -> DataFrame:
        """Return `page_id`, `url` and `html` for each index entry in `entries_df`, including revisits.

        A revisit resolves to the response with the same digest, even if that response is not in `entries_df`.
        Only the response's location is joined, so payloads are never shuffled. An `html` written as null is
        returned as an empty string, and a revisit with no response in the store has a null `html`. Payloads
        are returned as stored, without decoding.
        """
        is_revisit = F.col("record_type") == REVISIT
        locations_df = (
            self.index()
            .where(~is_revisit)
            .groupBy("payload_digest")
            .agg(F.min(F.struct(*LOCATION_COLUMNS)).alias("place"))
        )
        revisits_df = entries_df.where(is_revisit).select(
            "page_id", "url", "payload_digest"
        )
        joined_df = materialize(
            salted_join(
                revisits_df, locations_df, "payload_digest", ["page_id", "url"], "left"
            ),
            "revisits",
        )
        matched_df = joined_df.where("place IS NOT NULL").select(
            "place.*", "url", "page_id"
        )
        responses_df = entries_df.where(~is_revisit).select(
            *LOCATION_COLUMNS, "url", "page_id"
        )
        records_df = self._fetch(responses_df.unionByName(matched_df), max_gap_bytes)
        pages_df = records_df.select(
            "page_id", "url", F.col("payload").cast("string").alias("html")
        )
        return pages_df.unionByName(
            joined_df.where("place IS NULL").select("page_id", "url"),
            allowMissingColumns=True,
        )

    def _fetch(self, entries_df: DataFrame, max_gap_bytes: int) -> DataFrame:
        """Fetch the records for `entries_df`, which must start with the location columns.

        Partitioning on the remaining columns as well spreads the requests for a hot record across tasks.
        """
        read_partition = partial(
            _read_ranges, folder=self._archives, max_gap_bytes=max_gap_bytes
        )
        return (
            entries_df.repartitionByRange(
                get_shuffle_partitions(self._spark), *entries_df.columns
            )
            .sortWithinPartitions("archive", "offset")
            .mapInArrow(read_partition, from_arrow_schema(RECORDS_SCHEMA))
        )


def coalesce_ranges(
    entries: Iterable[dict], max_gap_bytes: int, max_read_bytes: int
) -> Iterator[list[dict]]:
    """Group one archive's index entries, which must be sorted by offset, into byte-range reads.

    Duplicate entries each count towards `max_read_bytes`, which also bounds the number of rows per group.
    """
    group, requested_bytes = [], 0
    for entry in entries:
        if group:
            gap_bytes = entry["offset"] - _end_offset(group[-1])
            range_bytes = _end_offset(entry) - group[0]["offset"]
            if (
                gap_bytes > max_gap_bytes
                or max(range_bytes, requested_bytes + entry["length"]) > max_read_bytes
            ):
                yield group
                group, requested_bytes = [], 0
        group.append(entry)
        requested_bytes += entry["length"]
    if group:
        yield group


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _assign_record_types(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Identify revisits from digests alone, then join back to the payloads on digest and page id to avoid hot keys."""
    payload = null_to_empty("html").cast("binary")
    records_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.coalesce("page_id", F.lit(MAX_DOC_ID)).alias("id_key"),
        F.make_valid_utf8("url").alias("url"),
        F.sha2(payload, 256).alias("payload_digest"),
        payload.alias("payload"),
    )
    join_keys = ["payload_digest", "id_key"]
    digests_df = materialize(
        records_df.where(F.length("payload") >= min_revisit_bytes).select(*join_keys),
        "digests",
    )
    counts_df = digests_df.groupBy("payload_digest").agg(
        F.min("id_key").alias("refers_to"), F.count("*").alias("copies")
    )
    duplicates_df = salted_join(
        digests_df,
        counts_df.where("copies > 1").drop("copies"),
        "payload_digest",
        ["id_key"],
        "inner",
    )
    revisits_df = duplicates_df.where("id_key != refers_to").distinct()
    record_type = F.when(F.col("refers_to").isNull(), RESPONSE).otherwise(REVISIT)
    return (
        records_df.join(revisits_df, join_keys, "left")
        .withColumn("record_type", record_type)
        .select(*PAGE_FIELDS, "payload")
    )


def _write_archives(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    offset = archive_bytes
    with ExitStack() as stack:
        for batch in split_batches_by_size(batches, "payload", CHUNK_BYTES):
            pages = batch.to_pylist()
            for page in pages:
                if offset >= archive_bytes:
                    stack.close()
                    fs.create_dir(path)
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    archive = stack.enter_context(
                        fs.open_output_stream(f"{path}/{name}", compression=None)
                    )
                length = archive.write(encode_record(page, page.pop("payload"), date))
                page.update(archive=name, offset=offset, length=length)
                offset += length
            yield pa.RecordBatch.from_pylist(pages, INDEX_SCHEMA)


def _scan_archives(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    for name in (name for batch in batches for name in batch["archive"].to_pylist()):
        with fs.open_input_stream(
            f"{path}/{name}", compression=None, buffer_size=CHUNK_BYTES
        ) as archive:
            entries = (
                page | {"url": page["target_uri"], "archive": name}
                for page in scan_records(archive)
            )
            try:
                while chunk := list(islice(entries, ENTRIES_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, INDEX_SCHEMA)
            except ValueError as error:
                raise ValueError(f"{name}: {error}") from error


def _read_ranges(
    batches: Iterator[pa.RecordBatch], folder: str, max_gap_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    for name, entries in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("archive")
    ):
        with fs.open_input_file(f"{path}/{name}") as archive:
            for group in coalesce_ranges(entries, max_gap_bytes, CHUNK_BYTES):
                start = group[0]["offset"]
                data = archive.read_at(_end_offset(group[-1]) - start, start)
                records = [
                    decode_record(
                        data[row["offset"] - start : _end_offset(row) - start]
                    )
                    | row
                    for row in group
                ]
                yield pa.RecordBatch.from_pylist(records, RECORDS_SCHEMA)
