"""All pages and URLs in these tests are synthetic."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from cytolake.llm import queries, warc
from cytolake.llm.frames import read_table
from tests.llm.made_up import prose

PAGES_SCHEMA = "page_id long, url string, html string"
TEXT_WITH_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def expected_report(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html, *_ in pages]
    report = []
    for page_id, payload in payloads:
        canonical_id = max(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        report.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return sorted(report, key=repr)


def collect_report(spark, data_dir):
    return sorted(
        map(tuple, queries.archived_pages(spark, data_dir).collect()), key=repr
    )


def test_ranges_are_coalesced_across_small_gaps_only():
    ranges = [
        warc.ByteRange(*pair)
        for pair in [(0, 10), (10, 5), (19, 1), (30, 5), (35, warc.SECTION_BYTES)]
    ]
    reads = [
        (tuple(merged), len(parts))
        for merged, parts in warc.coalesce_ranges(ranges, max_gap=4)
    ]
    assert reads == [((0, 20), 3), ((30, 5), 1), ((35, warc.SECTION_BYTES), 1)]


def test_selected_records_round_trip_through_standard_warc_files(table, tmp_path):
    archive_dir = tmp_path / "crawl 1"
    pages = [(i, f"http://example.org/{i}", prose(i, 50)) for i in range(30)]
    pages += [
        (30, "http://example.org/é \r\nX: y", TEXT_WITH_WARC_HEADER),
        (31, None, "tiny"),
        (33, None, "tiny"),
    ]
    pages += [(36, "http://example.org/copy", pages[0][2])]
    index_df = warc.write_archives(
        table(PAGES_SCHEMA, *pages).coalesce(2),
        str(archive_dir),
        min_revisit_bytes=5,
        max_file_bytes=2000,
    )
    assert len(list(archive_dir.glob("*.warc.gz"))) > 4
    for entry in index_df.collect():
        record = gzip.decompress(
            (archive_dir / entry.file).read_bytes()[entry.offset :][: entry.length]
        )
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\n".encode()
        )
        assert (entry.record_type == "revisit") == (entry.page_id == 0)

    records = {
        row.page_id: row
        for row in warc.read_records(
            index_df.filter("page_id % 3 = 0"), str(archive_dir)
        ).collect()
    }
    expected = {
        page_id: html.encode() for page_id, _, html in pages if page_id % 3 == 0
    }
    assert {page_id: row.payload for page_id, row in records.items()} == {
        **expected,
        0: None,
    }
    assert records[0].refers_to == records[36].record_id
    assert (records[30].url, records[33].url) == (
        "http://example.org/%C3%A9%20%0D%0AX:%20y",
        None,
    )


def test_reading_corrupt_archive_raises(table, tmp_path):
    index_df = warc.write_archives(
        table(PAGES_SCHEMA, (1, "http://example.org/", prose(1, 50))), str(tmp_path)
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    archive.write_bytes(archive.read_bytes()[:-20] + bytes(20))
    with pytest.raises(PythonException, match="DamagedRecord"):
        warc.read_records(index_df, str(tmp_path)).collect()


@pytest.mark.parametrize("n_rows", [0, 11])
def test_archived_pages_handles_edge_cases_and_empty_table(
    spark, table, tmp_path, n_rows
):
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "a", TEXT_WITH_WARC_HEADER),
        (4, "b", TEXT_WITH_WARC_HEADER),
        (4, "b", TEXT_WITH_WARC_HEADER),
        (4, "c", TEXT_WITH_WARC_HEADER),
    ]
    pages += [
        (None, "d", TEXT_WITH_WARC_HEADER),
        (None, "e", "alone"),
        (3, "f", "same id"),
        (5, "g", "long " * 10**6),
        (6, "h", "x"),
    ]
    rows = [(*page, 0) for page in pages[:n_rows]]
    table(f"{PAGES_SCHEMA}, payload int", *rows).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert collect_report(spark, str(tmp_path)) == expected_report(rows)


def test_query_on_stored_pages(spark, medium_study):
    assert collect_report(spark, medium_study) == expected_report(
        read_table(spark, medium_study, "pages").collect()
    )
