import base64
import gzip
import hashlib
import re

import pytest
from pyspark.sql.functions import col

from tests.llm.samples import sort_rows, make_text, table, collect_sorted
from textmatrix.llm import urls, warc, warc_records

PAGES_SCHEMA = "page_id long, url string, html string"
ROWS = [
    *(
        (k, f"https://{'m.' * (k % 2)}site{k % 5}.example/{k}", f"<p>é{k % 70}")
        for k in range(100)
    ),
    *((200 + k, "http://hot.example/", f"capture {k}") for k in range(60)),
    (300, None, None),
    (301, "", ""),
    (302, "http://odd.example/a b\r\nWARC-Type: é ", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (303, "http://odd.example/" + "x" * 5000, make_text(100_000, 0)),
    (None, "http://odd.example/no-id", "<p>é0"),
    *[(304, "http://odd.example/twice", "twice")] * 2,
]


@pytest.fixture(scope="module")
def collection(session, tmp_path_factory):
    collection_dir = tmp_path_factory.mktemp("warc") / "a collection"
    pages = table(session, ROWS, PAGES_SCHEMA)
    warc.write_collection(pages, str(collection_dir), archive_bytes=9000, block_lines=4)
    return collection_dir


def fetch_ids(spark, collection_dir, *lookup_urls):
    fetched_df = warc.fetch(
        table(spark, [(url,) for url in lookup_urls], "url string"), str(collection_dir)
    )
    return sorted(row.page_id for row in fetched_df.collect())


def test_round_trip(spark, collection):
    expected = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        original_id = min(
            k for k, _, other in ROWS if k is not None and (other or "") == (html or "")
        )
        type_and_ref = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        stored_payload = payload if page_id == original_id else None
        expected.append((page_id, *type_and_ref, len(payload), digest, stored_payload))
    fetched_df = warc.fetch(table(spark, ROWS, PAGES_SCHEMA), str(collection))
    assert collect_sorted(fetched_df.drop("url")) == sort_rows(expected)


def test_archives_are_readable_without_index(collection):
    records = []
    for archive in (collection / "archives").iterdir():
        data = gzip.decompress(archive.read_bytes())
        assert data.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        while data:
            header, data = data.split(b"\r\n\r\n", 1)
            records.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            data = data[int(records[-1]["Content-Length"]) + 4 :]
    responses = {
        r["WARC-Record-ID"]: r for r in records if r["WARC-Type"] == "response"
    }
    revisits = [r for r in records if r["WARC-Type"] == "revisit"]
    assert (
        sum(r["WARC-Type"] != "warcinfo" for r in records) == len(ROWS)
        and len(revisits) == 32
    )
    for revisit in revisits:
        original = responses[revisit["WARC-Refers-To"]]
        assert original["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]


def test_fetch_by_url_and_domain(spark, collection):
    assert fetch_ids(spark, collection, "https://WWW.hot.example:443#top") == list(
        range(200, 260)
    )
    missing_urls = "a.aaa/", "z.zzz/", "hot.example/1"
    assert fetch_ids(spark, collection, "site2.example/12", *missing_urls) == [12]
    domain_df = warc.fetch_domain(spark, str(collection), "site3.example")
    assert sorted(row.page_id for row in domain_df.collect()) == list(range(3, 100, 5))


def test_block_index_points_to_sorted_cdx_blocks(collection):
    block_indexes = [
        path.read_bytes().split(b"\n")[:-1] for path in collection.glob("index/*.idx")
    ]
    assert len(ROWS) / 4 <= sum(map(len, block_indexes)) < len(ROWS) / 2
    for path in collection.glob("index/*.cdx.gz"):
        keys = [
            line.split(b" ")[0]
            for line in gzip.decompress(path.read_bytes()).splitlines()
        ]
        assert keys == sorted(keys)
        assert keys[::4] in [
            [line.split(b" ")[0] for line in lines] for lines in block_indexes
        ]


def test_url_keys(spark):
    expected_keys = {
        "https://user@WWW.Blog.Example.org:443/A?b=1#c": "org,example,blog)/A?b=1",
        "http://example.org:8080?q": "org,example:8080)/?q",
        "example.org/a b": "org,example)/a%20b",
        None: ")/",
    }
    urls_df = table(spark, [(url,) for url in expected_keys], "url string")
    result_df = urls_df.select("url", urls.url_key(col("url")))
    assert dict(collect_sorted(result_df)) == expected_keys


def test_small_payloads_empty_table_and_existing_output_dir(spark, tmp_path):
    for name, rows in {
        "empty": [],
        "small": [(1, "a.test", "x"), (2, "b.test", "x")],
    }.items():
        pages, collection_dir = table(spark, rows, PAGES_SCHEMA), str(tmp_path / name)
        warc.write_collection(pages, collection_dir, min_revisit_bytes=2)
        record_types = [
            row.record_type for row in warc.fetch(pages, collection_dir).collect()
        ]
        assert record_types == ["response"] * len(rows)
    with pytest.raises(FileExistsError):
        warc.write_collection(pages, collection_dir)


def test_corrupted_payload_fails_digest_check():
    record = gzip.decompress(
        warc_records.page_record(1, "a.test", b"right", "2024-01-01")
    )
    # Deliberately corrupt the payload so it no longer matches its digest.
    with pytest.raises(ValueError, match="digest"):
        warc_records.parse_page_record(
            gzip.compress(record.replace(b"right", b"wrong"))
        )
