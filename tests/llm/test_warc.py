import re
import struct

import pytest
import zstandard

from cohortkit.llm.queries import archived_records
from cohortkit.llm.warc import read_archives, read_index, read_record, write_archives
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    PAGE_SCHEMA,
    collect_row_counts,
    make_text,
    run_reference_sql,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def archived(spark, data_dir, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "crawl 1"
    return archive_dir, archived_records(spark, data_dir, str(archive_dir)).toArrow()


def test_query_matches_reference_sql(archived, data_dir):
    assert_same_rows(archived[1], run_reference_sql("archived_records", data_dir))


def test_archive_stores_dictionary_then_one_zstd_frame_per_record(
    spark, archived, pages
):
    size_with_dictionary = size_without_dictionary = 0
    for entry in read_index(spark, str(archived[0])).collect():
        data = (archived[0] / entry.archive).read_bytes()
        magic, size = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + size])
        frame = data[entry.offset : entry.offset + entry.size]
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        header, block = record.split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert len(block) == int(re.search(rb"Content-Length: (\d+)", header)[1]) + 4
        assert block.endswith(
            b"\r\n\r\n" + pages.html[entry.page_id].encode() + b"\r\n\r\n"
        )
        size_with_dictionary += entry.size
        size_without_dictionary += len(zstandard.compress(record))
    assert size_with_dictionary < 0.8 * size_without_dictionary


def test_reads_record_by_offset_and_detects_corruption(
    spark, archived, pages, tmp_path
):
    entry = read_index(spark, str(archived[0])).first()
    record = read_record(str(archived[0] / entry.archive), entry.offset, entry.size)
    assert (record["url"], record["payload"].decode()) == tuple(
        pages.loc[entry.page_id]
    )

    # Deliberately corrupt one byte in a copy of the archive.
    data = bytearray((archived[0] / entry.archive).read_bytes())
    data[entry.offset + entry.size // 2] ^= 1
    (tmp_path / entry.archive).write_bytes(data)
    with pytest.raises(zstandard.ZstdError):
        read_record(str(tmp_path / entry.archive), entry.offset, entry.size)


def test_edge_case_rows_round_trip(spark, table, tmp_path):
    long_text = make_text("long", 300_000)
    warc_like_text = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    rows = [
        (0, None, None),
        (1, "", ""),
        (2, "x://é/a b\r\nPage-ID: 9", warc_like_text),
        (-3, "u", long_text),
    ]
    rows += [(4, "u", long_text), (4, "u", long_text), (None, "u", long_text)]
    write_archives(
        with_conflicting_columns(table(PAGE_SCHEMA, rows), "payload digest refers_to"),
        str(tmp_path),
    )
    # Simulate a partial file left by a failed task.
    (tmp_path / "pages-00000-lost.warc.zst").write_bytes(b"cut short")
    records_df = read_archives(spark, str(tmp_path))
    assert collect_row_counts(
        records_df.selectExpr(
            "page_id", "url", "refers_to", "payload_bytes", "string(payload)"
        )
    ) == {
        (0, None, None, 0, ""): 1,
        (1, "", 0, 0, None): 1,
        (
            2,
            "x://é/a%20b%0D%0APage-ID:%209",
            None,
            len(warc_like_text) + 1,
            warc_like_text,
        ): 1,
        (-3, "u", None, len(long_text), long_text): 1,
        (4, "u", -3, len(long_text), None): 2,
        (None, "u", None, len(long_text), long_text): 1,
    }


def test_respects_min_revisit_size_and_archive_size_limit(spark, table, tmp_path):
    rows = [(n, "u", "x" * (9 + n % 2)) for n in range(600)]
    limits = {
        "min_revisit_bytes": 10,
        "archive_bytes": 4_000,
        "dictionary_bytes": 2_000,
    }
    entries = write_archives(
        table(PAGE_SCHEMA, rows).coalesce(1), str(tmp_path), **limits
    ).collect()
    assert (
        max(entry.offset for entry in entries)
        < 4_000
        < sum(entry.size for entry in entries) / 5
    )
    records_df = read_archives(spark, str(tmp_path)).select(
        "payload_bytes", "record_type", "refers_to"
    )
    assert collect_row_counts(records_df) == {
        (9, "response", None): 300,
        (10, "response", None): 1,
        (10, "revisit", 1): 299,
    }


def test_empty_input_returns_no_rows(spark, table, tmp_path):
    assert write_archives(table(PAGE_SCHEMA, []), str(tmp_path)).collect() == []
    assert read_archives(spark, str(tmp_path)).collect() == []
