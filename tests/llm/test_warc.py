import base64
import gzip
import hashlib
import io
import zlib

import pytest

from tapledger.llm import warc
from tapledger.llm.queries import read_table, warc_round_trip
from tapledger.llm.warc import read_archive, write_archive
from tapledger.llm.warc_records import parse_pages
from tests.llm.corpora import make_corpus, sorted_tuples, random_text

PAGES_SCHEMA = "page_id long, url string, html string"
CRAWL_ROWS = [
    (
        n,
        f"http://example.com/{n}",
        "<p>the same</p>" if n % 3 == 0 else random_text(n, 2000),
    )
    for n in range(900)
]


def sha1(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read_archive_files(folder):
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def test_query_round_trips_every_page(spark, sample_dir):
    pages = read_table(spark, sample_dir, "pages").collect()
    expected = [
        (page.page_id, len(page.html.encode()), sha1(page.html), "response", None)
        for page in pages
    ]
    assert sorted_tuples(
        row[:5] for row in warc_round_trip(spark, sample_dir).collect()
    ) == sorted_tuples(expected)


def test_edge_cases_round_trip_and_revisits_refer_to_max_page_id(spark, tmp_path):
    # Page 4's URL and payload are crafted to mimic WARC record syntax.
    warc_like_html = "é\r\n\r\nWARC/1.1\r\n"
    long_html = random_text(1, 200_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "u", "a"),
        (3, "u", "a"),
        (3, "v", "a"),
        (3, "v", "a"),
        (3, "v", "b"),
    ]
    rows += [
        (4, "http://x/a b\r\nWARC-Type: é", warc_like_html),
        (5, "w", long_html),
        (None, None, "c"),
        (None, None, "c"),
    ]
    folder = str(tmp_path / "odd 100%")
    write_archive(make_corpus(spark, rows, schema=PAGES_SCHEMA), folder)
    records = read_archive(spark, folder).collect()
    assert sorted_tuples(
        (r.page_id, r.url, r.record_type, r.refers_to, r.payload) for r in records
    ) == [
        (None, "about:blank", "response", None, b"c"),
        (None, "about:blank", "revisit", None, None),
        (None, "u", "revisit", 3, None),
        (1, "about:blank", "revisit", 2, None),
        (2, "about:blank", "response", None, b""),
        (3, "u", "revisit", 3, None),
        (3, "v", "response", None, b"a"),
        (3, "v", "response", None, b"b"),
        (3, "v", "revisit", 3, None),
        (
            4,
            "http://x/a%20b%0D%0AWARC-Type:%20%C3%A9",
            "response",
            None,
            warc_like_html.encode(),
        ),
        (5, "w", "response", None, long_html.encode()),
    ]
    expected_metadata = sorted_tuples(
        (page_id, len((html or "").encode()), sha1(html)) for page_id, _, html in rows
    )
    assert (
        sorted_tuples((r.page_id, r.payload_bytes, r.payload_digest) for r in records)
        == expected_metadata
    )
    records_by_id = {record.record_id: record for record in records}
    assert len(records_by_id) == len(rows)
    for revisit in (record for record in records if record.record_type == "revisit"):
        assert (
            sha1(records_by_id[revisit.refers_to_record].payload.decode())
            == revisit.payload_digest
        )


def test_small_payloads_are_always_responses(spark, tmp_path):
    rows = [
        (1, "u", "ab"),
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (4, "u", "abc"),
    ]
    write_archive(
        make_corpus(spark, rows, schema=PAGES_SCHEMA),
        str(tmp_path),
        min_revisit_bytes=3,
    )
    revisits_df = read_archive(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert sorted_tuples(revisits_df.select("page_id", "refers_to").collect()) == [
        (3, 4)
    ]


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, tmp_path, tiny_tasks
):
    manifest = write_archive(
        make_corpus(spark, CRAWL_ROWS, 2, PAGES_SCHEMA),
        str(tmp_path / "one"),
        file_bytes=200_000,
    ).collect()
    write_archive(
        make_corpus(spark, CRAWL_ROWS[::-1], 7, PAGES_SCHEMA),
        str(tmp_path / "other"),
        file_bytes=200_000,
    )
    archive_files = read_archive_files(tmp_path / "one")
    assert archive_files == read_archive_files(tmp_path / "other")
    assert {path.name for path in (tmp_path / "one").iterdir()} == {
        "manifest",
        *archive_files,
    }
    expected_entries = [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in archive_files.items()
    ]
    assert [row[:3] for row in manifest] == expected_entries
    assert {
        "pages-00000-00001.warc.gz",
        "pages-00001-00000.warc.gz",
    } <= archive_files.keys()
    assert 190_000 < max(map(len, archive_files.values())) <= 200_000

    members = [
        member for data in archive_files.values() for member in gzip_members(data)
    ]
    assert len(members) == len(CRAWL_ROWS) + len(archive_files)
    assert [
        page["page_id"]
        for member in members
        for page in parse_pages(io.BytesIO(member))
    ] == list(range(900))


def test_failed_write_leaves_no_manifest_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    pages_df = make_corpus(spark, CRAWL_ROWS[:30], schema=PAGES_SCHEMA)
    original_page_record = warc.page_record
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(
            warc,
            "page_record",
            lambda page, *args: (
                original_page_record(page, *args) if page["page_id"] < 20 else 1 / 0
            ),
        )
        write_archive(pages_df, str(tmp_path), file_bytes=30_000)
    assert not (tmp_path / "manifest").exists()
    write_archive(pages_df, str(tmp_path), file_bytes=30_000)
    assert read_archive(spark, str(tmp_path)).count() == 30
    with pytest.raises(FileExistsError):
        write_archive(pages_df, str(tmp_path))


@pytest.mark.parametrize(
    ("old", "complaint"),
    [(b"hello", "is damaged"), (b"site", "differs from the manifest")],
)
def test_detects_corrupted_file(spark, tmp_path, old, complaint):
    write_archive(
        make_corpus(spark, [(1, "site", "hello")], schema=PAGES_SCHEMA), str(tmp_path)
    )
    (path,) = tmp_path.glob("*.warc.gz")
    # Deliberately corrupted for the test.
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(old, old.upper()))
    )
    with pytest.raises(Exception, match=complaint):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        write_archive(
            make_corpus(spark, [], schema=PAGES_SCHEMA), str(tmp_path)
        ).collect()
        == []
    )
    assert read_archive(spark, str(tmp_path)).collect() == []
