import hashlib
import io
from pathlib import Path

import pytest
import zstandard

from mercato.llm import warc_bundles as wb


def expected(rows):
    """Records by comparing all payloads."""
    out = []
    for page, _, html in rows:
        data = (html or "").encode()
        same = [p for p, _, h in rows if (h or "").encode() == data and p is not None]
        holder = max(same, default=None) if len(data) >= 1000 and sum((h or "") == html for *_, h in rows) > 1 else None
        refers = holder if holder is not None and holder != page else None
        out.append((page, len(data), hashlib.sha1(data).hexdigest(), "response" if refers is None else "revisit", refers))
    return sorted(out, key=str)


def test_round_trip_and_seeking(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(wb, "FRAME_BYTES", 3000)
    monkeypatch.setattr(wb, "BUNDLE_BYTES", 9000)
    long = "<p>é\r\n\r\nWARC/1.1</p>" * 80
    rows = [(i, f"http://a/{i}\r\nX: y é", t) for i, t in enumerate([long, long, "short", "short", None, "", long + "x", long] * 3)]
    rows += [(None, None, "no id"), (50, None, long), (50, None, long), (51, "u", "z" * 100_000)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, size int")
    path = tmp_path / "warc"
    wb.write_bundles(pages, str(path))
    assert sorted(map(tuple, wb.read_bundles(spark, str(path)).collect()), key=str) == expected(rows)

    bundles = [f.read_bytes() for f in Path(path).glob("part-*") if f.stat().st_size]
    assert len(bundles) > 1
    texts = {page: html for page, _, html in rows}
    for bundle in bundles:
        for page, _, _ in wb.record_index(bundle):
            if page is not None:
                headers, payload = wb.read_record(bundle, page)
                assert payload == (b"" if headers["WARC-Type"] == "revisit" else (texts[page] or "").encode())
        # Any Zstandard tool reads a bundle as a plain WARC file.
        plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(bundle), read_across_frames=True).read()
        assert plain.startswith(b"WARC/1.1\r\n") and plain.count(b"WARC-Record-ID") == len(wb.record_index(bundle))
        with pytest.raises(ValueError):
            wb.frame_table(bundle[:-1])


def test_pages_of_a_source_and_an_empty_table(spark, sf0001, tmp_path):
    pages = spark.read.parquet(f"{sf0001}/pages.parquet")
    rows = [tuple(r) for r in pages.select("page_id", "url", "html").collect()]
    assert sorted(map(tuple, wb.page_archives(spark, sf0001).collect()), key=str) == expected(rows)
    wb.write_bundles(pages.limit(0), str(tmp_path / "none"))
    assert wb.read_bundles(spark, str(tmp_path / "none")).count() == 0
