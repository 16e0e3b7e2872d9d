"""Tests for lossless WARC round trips and for reading third-party or corrupt archives."""

import base64
import gzip
import hashlib
import zlib
from functools import partial

import pytest

from marketgraph.llm import jobs, warc
from marketgraph.llm.warc_files import iter_raw_records
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, table

SCHEMA = "page_id bigint, url string, html string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"4;note=1\r\nWiki\r\nA\r\npedia \r\nin\r\n0\r\nExpires: never\r\n\r\n"
)
COMPRESSORS = [bytes, gzip.compress, partial(gzip.compress, compresslevel=0)]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def stored(
    record_id: str, block: bytes, number=None, total=None, **extra_headers
) -> bytes:
    """Build a synthetic WARC record or segment. Some tests make these corrupt on purpose."""
    fields = {
        "WARC-Type": "continuation" if (number or 1) > 1 else "response",
        "WARC-Segment-Origin-ID" if (number or 1) > 1 else "warc-record-id": record_id,
        "WARC-Segment-Number": number,
        "WARC-Segment-Total-Length": total,
        "Content-Type": "application/http;\r\n msgtype=response",
        "Content-Length": len(block),
        **extra_headers,
    }
    header = "".join(
        f"{key}: {value}\r\n" for key, value in fields.items() if value is not None
    )
    return b"WARC/1.0\r\n" + header.encode() + b"\r\n" + block + b"\r\n\r\n"


def expected_rows(pages):
    max_id_by_html = {
        html or "": page_id
        for page_id, _, html in sorted(pages, key=lambda page: page[0])
    }
    for page_id, _, html in set(map(tuple, pages)):
        payload = (html or "").encode()
        original_id = max_id_by_html[html or ""]
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), digest(payload), *type_and_reference, None


def test_job_returns_every_page(spark, medium):
    result_df = jobs.archive_round_trip(spark, medium)
    assert_rows_equal(
        result_df.drop("segments"),
        expected_rows(jobs.read(spark, medium, "pages").collect()),
    )
    assert result_df.filter("segments > 1").count() > 0


def test_duplicates_become_revisit_records_of_max_page_id(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n0\r\n\r\n",
        generate_text(1, 100_000),
    ] * 2
    urls = [None, "", "http://a.example/é b\r\nWARC-Type: x"]
    pages = [(n - 3, urls[n % 3], html) for n, html in enumerate(htmls)]
    pages_df = with_conflicting_columns(table(spark, pages + pages[-2:], SCHEMA))
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    result_df = jobs.archive_round_trip(spark, str(tmp_path))
    assert_rows_equal(result_df.drop("segments"), expected_rows(pages))


def test_payloads_round_trip_as_small_segments_in_standard_gzip_members(
    spark, tmp_path
):
    pages = [
        (None, "http://a.example/", "né " * 900),
        (1, None, "same"),
        (None, None, "same"),
    ]
    warc.write_archive(table(spark, pages, SCHEMA), f"{tmp_path}/out", segment_bytes=50)
    records = warc.resolve_revisits(
        warc.read_archive(spark, f"{tmp_path}/out"), "payload"
    )
    result_df = records.selectExpr(
        "page_id", "url", "string(coalesce(payload, original.payload))"
    )
    assert_rows_equal(
        result_df,
        [(page_id, url or "about:blank", html) for page_id, url, html in pages],
    )
    content = max((file.read_bytes() for file in tmp_path.glob("out/part-*")), key=len)
    assert zlib.decompressobj(31).decompress(content).count(b"WARC/1.1\r\n") == 1
    assert gzip.decompress(content).count(b"WARC-Type: continuation") > 50


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    a = CHUNKED_RESPONSE[:52]
    b = CHUNKED_RESPONSE[52:70]
    c = CHUNKED_RESPONSE[70:]
    total = len(CHUNKED_RESPONSE)
    plain_records = [
        stored("whole", c, 3, total),
        stored("whole", b, 2),
        stored("gap", c, 3, total),
    ]
    plain_records += [stored("short", c, 2, total), stored("orphan", b, 2)]
    plain_records += [
        stored("split", b + c, 2, total),
        stored(None, a, 1),
        stored(None, b + c, 2, total),
    ]
    gzip_records = [
        stored(record_id, a, 1)
        for record_id in ("whole", "gap", "short", "endless", "split")
    ]
    gzip_records += [
        stored("whole", b, 2),
        stored("split", c + b, 2, total),
        stored("cut", a + b),
    ]
    gzip_records += [
        stored(
            "forged", CHUNKED_RESPONSE, **{"WARC-Payload-Digest": f"sha1:{digest(b'')}"}
        )
    ]
    gzip_records += [stored("unframed", b"HTTP/1.0 200 OK\r\n\r\n4\r\nas is")]
    (tmp_path / "a.warc").write_bytes(
        b"".join(plain_records) + stored("last", CHUNKED_RESPONSE)[:-20]
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    result_df = warc.read_archive(spark, str(tmp_path))
    assert_rows_equal(
        result_df.selectExpr("record_id", "string(payload)", "problem"),
        [
            ("whole", "Wikipedia \r\nin", None),
            ("unframed", "4\r\nas is", None),
            *(
                (record_id, None, "missing segments")
                for record_id in ("gap", "orphan", "endless")
            ),
            *[(None, None, "missing segments")] * 2,
            ("short", None, "wrong total length"),
            ("split", None, "conflicting segments"),
            ("cut", None, "broken chunks"),
            ("forged", None, "wrong digest"),
            (None, None, "damaged file"),
        ],
    )


def get_record_ids(content: bytes) -> list[str | None]:
    return [fields.get("warc-record-id") for fields, _ in iter_raw_records(content)]


@pytest.mark.parametrize("pack", COMPRESSORS)
@pytest.mark.parametrize("place", range(3))
def test_corrupt_byte_does_not_drop_other_records(pack, place):
    records = [pack(stored(record_id, CHUNKED_RESPONSE)) for record_id in "abc"]
    intact_ids = [record_id for record_id in "abc" if record_id != "abc"[place]]
    for offset in range(len(records[place])):
        corrupted = bytearray(records[place])
        corrupted[offset] ^= 0xFF
        actual_ids = get_record_ids(
            b"".join([*records[:place], corrupted, *records[place + 1 :]])
        )
        assert [
            record_id for record_id in actual_ids if record_id in intact_ids
        ] == intact_ids and len(actual_ids) > 2


@pytest.mark.parametrize("pack", COMPRESSORS)
@pytest.mark.parametrize("length", [3, len(CHUNKED_RESPONSE) + 30, 10**6, -1, "many"])
def test_invalid_content_length_does_not_drop_later_records(pack, length):
    malformed = stored("wrong", CHUNKED_RESPONSE, **{"Content-Length": length})
    records = [
        stored("a", CHUNKED_RESPONSE),
        malformed,
        malformed,
        stored("b", CHUNKED_RESPONSE),
        malformed,
        stored("c", CHUNKED_RESPONSE),
    ]
    assert get_record_ids(b"".join(map(pack, records))) == ["a", None, "b", None, "c"]


@pytest.mark.parametrize("member_bytes", [1000, 10**9])
def test_gzip_members_need_not_align_with_records(member_bytes):
    blocks = [b"", generate_text(1, 20_000).encode(), CHUNKED_RESPONSE]
    uncompressed = b"".join(stored("any", block) for block in blocks)
    offsets = range(0, len(uncompressed), member_bytes)
    padded = b"".join(
        gzip.compress(uncompressed[offset : offset + member_bytes]) + bytes(3)
        for offset in offsets
    )
    assert [block for _, block in iter_raw_records(padded)] == blocks
    assert get_record_ids(padded[:-8])[-1] is None and get_record_ids(b"") == []


@pytest.mark.parametrize(
    "body", [b"", b"2\r\nab\r\n", b"3\r\nab\r\n0\r\n\r\n", b"-1\r\n\r\n0\r\n"]
)
def test_malformed_chunked_body_decodes_to_none(body):
    assert warc.decode_chunked_body(body) is None


def test_empty_input(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert jobs.archive_round_trip(spark, str(tmp_path)).count() == 0
