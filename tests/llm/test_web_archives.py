"""All pages and archive corruption in these tests are synthetic."""

import base64
import gzip
import hashlib
import json
import random
import zipfile
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rimcast.llm import warc, web_archives, zip_directory
from rimcast.llm.joins import BROADCAST_LIMIT_KEY
from rimcast.llm.web_archives import (
    fetch_records,
    read_index,
    read_packages,
    write_packages,
)
from tests.support import assert_same_rows, configured, make_df, collect_sorted_rows

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
RESULT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
    "error",
)


def brute_force_records(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    min_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(row for row in payloads if row[0] is not None)[
            ::-1
        ]
    }
    for page_id, payload in payloads:
        original_id = (
            None
            if min_id_by_payload.get(payload) == page_id
            else min_id_by_payload[payload]
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, (
            "response" if original_id is None else "revisit"
        ), original_id, None


def make_resource_record(url, body):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n {url}\r\nContent-Length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


def write_third_party_package(path, members):
    """Simulate a third-party WACZ with multiple members, a gzipped index and an EOCD signature in its ZIP comment."""
    index_lines = ["!meta 0 {}"]
    with zipfile.ZipFile(path, "w") as package:
        for name, records in members.items():
            package.writestr(f"archive/{name}", b"".join(records))
            for i, record in enumerate(records):
                index_entry = {
                    "filename": name,
                    "offset": str(sum(map(len, records[:i]))),
                    "length": len(record),
                }
                index_lines.append(f"org,example)/ 2020 {json.dumps(index_entry)}")
        package.writestr(
            "indexes/index.cdx.gz",
            b"".join(gzip.compress(f"{line}\n".encode()) for line in index_lines),
        )
        package.comment = b"PK\x05\x06 looks like an end record but is a comment"


@pytest.mark.parametrize("limit", ["1000000", "0"], ids=["broadcast", "shuffled"])
def test_edge_case_and_duplicate_pages_round_trip(spark, tmp_path, limit):
    adversarial_html = "é\r\n\r\nWARC/1.1\r\n\x00PK\x05\x06"
    pages = [
        (page_id, f"http://example.org/{page_id}", "<p>copy</p>")
        for page_id in range(10, 40)
    ]
    pages += [
        (1, None, None),
        (0, "", ""),
        (2, "http://a.example/ b\r\nX: é", adversarial_html),
        (3, "x", "long " * 10**6),
    ]
    pages += [
        (4, "twice", "same row"),
        (4, "twice", "same row"),
        (None, "no id", adversarial_html),
        (None, None, "alone"),
    ]
    pages_df = make_df(
        spark,
        PAGE_SCHEMA | dict.fromkeys(("payload", "content", "refers_to"), "string"),
        pages,
    )
    archive_dir = str(tmp_path / "my archives")
    with configured(spark, {BROADCAST_LIMIT_KEY: limit}):
        write_packages(pages_df, archive_dir, records_per_package=3)
    records = read_packages(spark, archive_dir).toArrow()
    assert_same_rows(
        collect_sorted_rows(records, *RESULT_COLUMNS), list(brute_force_records(pages))
    )
    assert {
        (2, "http://a.example/%20b%0D%0AX:%20%C3%A9", adversarial_html.encode()),
        (1, "about:blank", None),
    } < set(collect_sorted_rows(records, "page_id", "url", "payload"))


def test_packages_open_with_standard_tools_and_support_random_access(spark, tmp_path):
    bodies = [random.Random(seed).randbytes(50_000).hex() for seed in range(9)]
    pages = [
        (page_id, f"https://www.example.org/{page_id}", html)
        for page_id, html in enumerate(bodies)
    ]
    write_packages(make_df(spark, PAGE_SCHEMA, pages).coalesce(1), str(tmp_path))
    (path,) = tmp_path.glob("*.wacz")
    with zipfile.ZipFile(path) as package:
        assert package.testzip() is None
        assert (
            gzip.decompress(package.read("archive/data.warc.gz")).count(b"WARC/1.1\r\n")
            == 9
        )
        assert package.read("indexes/index.cdxj").startswith(
            b"org,example)/0 19700101000000 {"
        )
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
            )

    (tmp_path / "left-by-a-lost-task.wacz").write_bytes(path.read_bytes())
    filtered_index_df = read_index(spark, str(tmp_path)).filter("url RLIKE '/[0178]'")
    assert collect_sorted_rows(
        fetch_records(filtered_index_df), "page_id", "payload"
    ) == [(page_id, bodies[page_id].encode()) for page_id in (0, 1, 7, 8)]
    with pytest.raises(FileExistsError):
        write_packages(make_df(spark, PAGE_SCHEMA, pages), str(tmp_path))


def test_reads_third_party_packages_and_reports_corruption(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    first_record = make_resource_record("urn:one", b"1")
    second_record = make_resource_record("urn:two", b"22")
    write_third_party_package(
        tmp_path / "good one.wacz",
        {
            "a.warc": [first_record, second_record],
            "b.warc.gz": [gzip.compress(second_record)],
        },
    )
    write_third_party_package(
        tmp_path / "partly.zip",
        {"a.warc": [b"not a record", first_record, gzip.compress(second_record)[:-9]]},
    )
    (tmp_path / "cut.wacz").write_bytes((tmp_path / "partly.zip").read_bytes()[:200])
    records_df = read_packages(spark, str(tmp_path)).selectExpr(
        "url", "payload", "error IS NOT NULL AS damaged"
    )
    valid_rows = [("urn:one", b"1", False), ("urn:two", b"22", False)]
    assert_same_rows(
        collect_sorted_rows(records_df), 2 * valid_rows + 3 * [(None, None, True)]
    )


@pytest.mark.parametrize("zip64_from", [10, 200, zipfile.ZIP64_LIMIT])
def test_central_directory_locates_every_member(tmp_path, monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {
        "empty": b"",
        "größe": b"x" * 300,
        "small": b"y",
        "packed": b"z" * 5_000_000,
    }
    with zipfile.ZipFile(tmp_path / "some.zip", "w") as package:
        for name, content in contents.items():
            package.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name == "packed" else zipfile.ZIP_STORED,
            )
    assert (b"PK\x06\x06" in (tmp_path / "some.zip").read_bytes()) == (
        zip64_from < 1000
    )
    with pa.memory_map(str(tmp_path / "some.zip")) as file:
        members = zip_directory.read_directory(file)
        assert {
            member.name: b"".join(zip_directory.stream_member(file, member))
            for member in members
        } == contents


@pytest.mark.parametrize("zip64_from", [10, zipfile.ZIP64_LIMIT])
def test_corrupting_any_central_directory_byte_yields_records_or_error_rows(
    spark, tmp_path, monkeypatch, zip64_from
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    write_third_party_package(
        tmp_path / "intact.wacz", {"a.warc": [make_resource_record("urn:one", b"1")]}
    )
    original_bytes = (tmp_path / "intact.wacz").read_bytes()
    for offset, bitmask in product(
        range(original_bytes.index(b"PK\x01\x02"), len(original_bytes)),
        (0x01, 0x80, 0xFF),
    ):
        (tmp_path / f"{offset}-{bitmask}.wacz").write_bytes(
            original_bytes[:offset]
            + bytes([original_bytes[offset] ^ bitmask])
            + original_bytes[offset + 1 :]
        )
    records = collect_sorted_rows(
        read_packages(spark, str(tmp_path)), "package", "payload", "error"
    )
    assert len({package for package, *_ in records}) == len(list(tmp_path.iterdir()))
    assert {(payload, error is None) for _, payload, error in records} == {
        (b"1", True),
        (None, False),
    }


def test_malformed_index_lines_and_missing_packages_yield_error_rows(spark, tmp_path):
    record = make_resource_record("urn:one", b"1")
    overrides = [
        {},
        {"url": 7},
        {"filename": ["a.warc"]},
        {"mime": {}},
        {"offset": 1e999},
        {"url": "\ud800"},
    ]
    index_lines = [
        json.dumps(
            {"filename": "a.warc", "offset": 0, "length": len(record)} | override
        )
        for override in overrides
    ]
    with zipfile.ZipFile(tmp_path / "odd.wacz", "w") as package:
        package.writestr("archive/a.warc", record)
        package.writestr(
            "indexes/index.cdxj",
            "".join(f"key 2020 {line}\n" for line in [*index_lines, "[]", "7"]),
        )
    pq.write_table(
        pa.table({"name": ["odd.wacz", "gone.wacz"]}), tmp_path / "manifest.parquet"
    )
    records_df = read_packages(spark, str(tmp_path)).selectExpr(
        "payload", "error IS NULL"
    )
    assert_same_rows(
        collect_sorted_rows(records_df), [(b"1", True)] + 8 * [(None, False)]
    )


def test_coalesces_only_nearby_byte_ranges():
    locations = [(0, 10), (10, 5), (1000, 1), (10**6, 9 << 20), (10**6 + (9 << 20), 7)]
    ranges = web_archives._coalesce_ranges(
        {"offset": offset, "length": length} for offset, length in locations
    )
    assert [(end - start, len(entries)) for start, end, entries in ranges] == [
        (1001, 3),
        (9 << 20, 1),
        (7, 1),
    ]


def test_modified_payload_fails_digest_check():
    record, _ = warc.encode_page(
        {"page_id": 1, "url": "u", "payload": b"true", "refers_to": None}, "2020"
    )
    with pytest.raises(zip_directory.CorruptArchiveError, match="digest"):
        warc.decode_record(gzip.decompress(record).replace(b"true", b"fake"))


def test_empty_input_writes_no_packages(spark, tmp_path):
    write_packages(make_df(spark, PAGE_SCHEMA, []), str(tmp_path))
    assert read_packages(spark, str(tmp_path)).isEmpty() and not list(
        tmp_path.glob("*.wacz")
    )
