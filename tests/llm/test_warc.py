from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from skyledger.llm.queries import archived_pages
from skyledger.llm.warc import WarcStore, coalesce_ranges
from skyledger.llm.warc_records import decode_record, encode_record, scan_records
from tests.llm.corpora import pages, generate_text, records, sample_rows, collect_tuples

SHARED, TOO_SMALL = "é" * 50, "x" * 99
# (page, expected revisit target). Page 8 is crafted to look like a WARC record header.
CASES = [
    ((5, "http://a.example/5", SHARED), 3),
    ((3, "http://a.example/3", SHARED), None),
    ((3, "http://a.example/3", SHARED), None),
    ((4, None, SHARED), 3),
    ((4, None, SHARED), 3),
    ((None, "", SHARED), 3),
    ((1, "http://a.example/1", TOO_SMALL), None),
    ((2, "http://a.example/2", TOO_SMALL), None),
    ((6, "http://a.example/6", None), None),
    ((7, "http://a.example/7", ""), None),
    (
        (8, "http://ä.example/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
        None,
    ),
    ((9, "http://a.example/9", generate_text(9, 200_000)), None),
    ((None, None, None), None),
]


def compute_size_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), hashlib.sha256(payload).hexdigest()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("archives") / "with space"


@pytest.fixture(scope="module")
def store(spark, folder):
    store = WarcStore(spark, str(folder))
    store.write(pages(spark, [page for page, _ in CASES]), archive_bytes=1000)
    # Simulate a partial file left by a task attempt on a lost executor.
    (folder / "archives" / "abandoned.warc.gz").write_bytes(b"half a record")
    return store


def test_round_trip(store):
    columns = (
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    expected = [
        (
            page_id,
            url,
            *compute_size_and_digest(html),
            *(
                ("revisit", original_id, None)
                if original_id
                else ("response", None, payload)
            ),
        )
        for (page_id, url, html), original_id in CASES
        for payload in [(html or "").encode()]
    ]
    assert Counter(collect_tuples(store.read(store.index()), *columns)) == Counter(
        expected
    )


def test_resolves_revisits_when_original_response_is_not_selected(store):
    expected = [
        (page_id, url, html or "") for (page_id, url, html), _ in CASES if page_id != 3
    ]
    assert Counter(
        collect_tuples(store.pages(store.index().filter("NOT page_id <=> 3")))
    ) == Counter(expected)


def test_duplicate_ranges_count_toward_max_read_size():
    reads = coalesce_ranges(
        [{"offset": 0, "length": 10}] * 10, max_gap_bytes=5, max_read_bytes=40
    )
    assert list(map(len, reads)) == [4, 4, 2]


def test_reads_only_selected_records(store):
    selected_df = store.index().filter(
        "url IN ('http://a.example/1', 'http://a.example/9')"
    )
    assert sorted(
        collect_tuples(store.read(selected_df, max_gap_bytes=0), "page_id")
    ) == [(1,), (9,)]


def test_archives_are_valid_gzip_and_indexed_contiguously(store, folder):
    end_offsets = Counter()
    for archive, offset, length in sorted(
        collect_tuples(store.index(), "archive", "offset", "length")
    ):
        assert offset == end_offsets[archive]
        end_offsets[archive] += length
    assert len(end_offsets) > 2
    for archive, end_offset in end_offsets.items():
        data = (folder / "archives" / archive).read_bytes()
        assert len(data) == end_offset and gzip.decompress(data).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )


def test_coalesces_ranges_across_small_gaps_up_to_max_read_size():
    entries = [
        {"offset": offset, "length": 10} for offset in (0, 10, 25, 41, 51, 61, 71, 81)
    ]
    reads = coalesce_ranges(entries, max_gap_bytes=5, max_read_bytes=40)
    assert [[entry["offset"] for entry in read] for read in reads] == [
        [0, 10, 25],
        [41, 51, 61, 71],
        [81],
    ]


def test_rejects_payload_with_digest_mismatch():
    page = {"page_id": 1, "url": None, "record_type": "response", "refers_to": None}
    with pytest.raises(ValueError, match="digest"):
        decode_record(
            encode_record(
                page | {"payload_digest": compute_size_and_digest("a")[1]},
                b"b",
                "2026-01-01T00:00:00Z",
            )
        )


def test_handles_empty_input(spark, tmp_path):
    store = WarcStore(spark, str(tmp_path))
    store.write(pages(spark, []))
    assert not records(store.read(store.index()))


def test_query_returns_every_page(spark, sample_dir):
    expected, first_id_by_html = [], {}
    for page_id, html in sorted(sample_rows(sample_dir, "pages", "page_id", "html")):
        original_id = (
            first_id_by_html.setdefault(html, page_id)
            if compute_size_and_digest(html)[0] >= 100
            else page_id
        )
        expected.append(
            (
                page_id,
                *compute_size_and_digest(html),
                *(
                    ("response", None)
                    if original_id == page_id
                    else ("revisit", original_id)
                ),
            )
        )
    assert sorted(collect_tuples(archived_pages(spark, sample_dir))) == expected


def make_warc_record(
    record_type: str, uri: str, payload: bytes, with_digest: bool = True
) -> bytes:
    """Build a synthetic, uncompressed crawler-style record with WARC 1.0, SHA-1 and malformed HTTP headers."""
    block = b"HTTP/1.1 200 OK\r\nserver:caf\xe9\r\nno colon\r\n\r\n" + (
        b"" if record_type == "revisit" else payload
    )
    header_lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Target-URI: <{uri}>",
        "Content-Type: application/http",
    ]
    header_lines += [
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    ] * with_digest
    return (
        "\r\n".join([*header_lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def test_indexes_and_reads_external_crawler_archives(spark, tmp_path):
    long_text = generate_text(1, 50_000)
    crawl_dir = tmp_path / "the crawl"
    archives = {
        "one.warc.gz": [
            ("warcinfo", "", b""),
            ("request", "a:1", b""),
            ("response", "a:1", long_text.encode()),
        ],
        "deep/two.warc.gz": [
            ("revisit", "a:2", long_text.encode()),
            ("revisit", "a:3", b"?"),
            ("response", "a:4", b"x", 0),
        ],
        "empty.warc.gz": [],
    }
    (crawl_dir / "deep").mkdir(parents=True)
    for name, contents in archives.items():
        (crawl_dir / name).write_bytes(
            b"".join(gzip.compress(make_warc_record(*record)) for record in contents)
        )
    store = WarcStore(spark, str(tmp_path / "store"), str(crawl_dir))
    store.index_archives()
    actual = collect_tuples(store.pages(store.index()), "url", "html")
    assert sorted(actual) == [
        ("a:1", long_text),
        ("a:2", long_text),
        ("a:3", None),
        ("a:4", "x"),
    ]


def test_scanning_archives_reproduces_written_index(store, folder):
    columns = (
        "archive",
        "offset",
        "length",
        "page_id",
        "record_type",
        "refers_to",
        "payload_digest",
    )
    written_entries = collect_tuples(store.index(), *columns)
    scanned_entries = []
    for archive in {entry[0] for entry in written_entries}:
        entries = scan_records(io.BytesIO((folder / "archives" / archive).read_bytes()))
        scanned_entries += [
            (archive, *map(entry.get, columns[1:])) for entry in entries
        ]
    assert Counter(scanned_entries) == Counter(written_entries)


def test_rejects_corrupt_archives_and_reports_filename(spark, tmp_path):
    record = make_warc_record("response", "a:1", b"text")
    # Deliberately corrupted for the test.
    corrupt_archives = {
        "cut off": gzip.compress(record)[:-3],
        "damaged": record,
        "not one whole": gzip.compress(record * 2),
    }
    for expected_error, data in corrupt_archives.items():
        with pytest.raises(ValueError, match=expected_error):
            list(scan_records(io.BytesIO(gzip.compress(record) + data)))
    (tmp_path / "archives").mkdir()
    (tmp_path / "archives" / "half.warc.gz").write_bytes(corrupt_archives["cut off"])
    with pytest.raises(PySparkException, match="half.warc.gz: .* cut off"):
        WarcStore(spark, str(tmp_path)).index_archives()
