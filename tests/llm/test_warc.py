"""Archives written and read back, and archives made up by hand."""

import gzip
import hashlib

import pytest

from quarry.llm import jobs, warc

SCHEMA = "page_id long, url string, html string, record_type int"


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def pages() -> list[tuple]:
    """Made-up pages: copies, short ones, long ones, nulls and repeated rows."""
    rows = [(i * 7 % 200, f"https://example.org/{i}", f"<p>{i % 40}</p>" * (i % 40), 0) for i in range(200)]
    return rows + [
        (300, None, None, 0), (301, "", "", 0), (302, "http://a b\r\nX: y", "é" * 40_000, 0),
        (303, "http://c", "\r\n\r\nWARC/1.1\r\n\r\n0\r\n\r\n" * 3000, 0), (None, "http://d", "z" * 150, 0),
        (304, "http://e", "z" * 150, 0), (305, "http://f", "q" * 99, 0), (306, "http://g", "q" * 99, 0),
        (307, "http://h", "w" * 100, 0), (307, "http://h", "w" * 100, 0)]


def expected(rows: list[tuple]) -> list[tuple]:
    first, out = {}, []
    for key, _, html, _ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (html or "").encode()
        shared = len(data) >= 100 and data in first
        out.append((key, len(data), sha(data), "revisit" if shared else "response", first[data] if shared else None, None))
        first.setdefault(data, key)
    return sorted(out, key=repr)


@pytest.mark.parametrize("hot_share", [1, 10, 1000])
def test_pages_come_back_as_they_were(spark, tmp_path, monkeypatch, hot_share):
    monkeypatch.setattr(warc, "HOT_SHARE", hot_share)
    spark.createDataFrame(pages(), SCHEMA).repartition(5).write.parquet(str(tmp_path / "pages.parquet"))
    found = jobs.archived_pages(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=repr) == expected(pages())


def test_contents_and_urls(spark, tmp_path):
    warc.write_archives(spark.createDataFrame(pages(), SCHEMA), str(tmp_path / "a"), segment=1000, chunk=300)
    found = warc.read_archives(spark, str(tmp_path / "a"))
    by_key = {r.key: r for r in found.select(warc.page_key("record_id").alias("key"), "*").collect()}
    assert by_key[302].payload.decode() == "é" * 40_000 and by_key[302].target_uri == "http://a%20b%0D%0AX:%20y"
    assert by_key[303].payload.decode() == pages()[-7][2] and by_key[300].target_uri is None
    warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).collect() == []


def record(kind: str, name: str, block: bytes, **fields) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": name, "Content-Type": "application/http; msgtype=response",
            **{k.replace("_", "-"): v for k, v in fields.items()}, "Content-Length": len(block)}
    return "\r\n".join(["WARC/1.0", *(f"{k}: {v}" for k, v in head.items()), "", ""]).encode() + block + b"\r\n\r\n"


def test_segments_in_any_place_and_faults(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    block = http + b"5;note=1\r\nhello\r\n6\r\n world\r\n0\r\nTrailer: x\r\n\r\n"
    parts = [block[:20], block[20:60], block[60:]]

    def segments(name: str, keep: tuple[int, ...], total: int) -> list[bytes]:
        made = [record("response", name, parts[0], WARC_Segment_Number=1)]
        made += [record("continuation", f"{name}{i}", p, WARC_Segment_Origin_ID=name, WARC_Segment_Number=i,
                        **({"WARC_Segment_Total_Length": total} if i == 3 else {})) for i, p in enumerate(parts[1:], 2)]
        return [made[i - 1] for i in keep]

    records = [
        *segments("whole", (3, 1, 2), len(block)), *segments("twice", (2, 1, 3, 2), len(block)),
        *segments("gap", (1, 3), len(block)), *segments("open", (1, 2), len(block)),
        *segments("headless", (2, 3), len(block)), *segments("short", (1, 2, 3), len(block) + 1),
        record("response", "chunks", http + b"5\r\nhel"), record("warcinfo", "info", b"a: b"),
        record("response", "forged", http + b"0\r\n\r\n", WARC_Payload_Digest="sha256:" + sha(b"else"))]
    for i in range(4):
        # The last archive has each record compressed by itself.
        made = [gzip.compress(r) if i == 3 else r for r in records[i::4]]
        (tmp_path / f"{i}.warc").write_bytes(b"".join(made))
    found = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert {k: r.problem for k, r in found.items()} == {
        "whole": None, "twice": None, "gap": "missing segment", "open": "missing segment", "headless": "missing segment",
        "short": "another total length", "chunks": "broken chunk", "info": None, "forged": "another digest"}
    assert found["whole"].payload == found["twice"].payload == b"hello world"
    assert found["whole"].payload_digest == sha(b"hello world") and found["info"].payload == b"a: b"
