"""Archives read back, by this library and by plain Zstandard."""

import base64
import hashlib
import random

import zstandard

from stockflow.llm import archive


def _pages(rng, n):
    """Made-up pages, some with equal content."""
    shared = ["", None, "<p>same</p>"]
    return [(i, f"http://x.example/{i} ü\r\n", rng.choice([*shared, f"<html><body>{' '.join(rng.choices(['river', 'light', 'ö'], k=rng.randrange(200)))} {i}</body></html>"])) for i in range(n)]


def test_archives_give_back_every_page(spark, scratch):
    pages = [*_pages(random.Random(1), 400), (None, None, "no id"), (500, None, "x" * 300_000), (7, None, "again"), (7, None, "again")]
    folder = f"file://{scratch}"
    files = archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder).persist()
    found = archive.read_archives(files, folder).collect()
    assert len(found) == len(pages) == sum(r["records"] for r in files.collect())
    last = {}
    for page, _, html in pages:
        last[html or ""] = max(last.get(html or "", -1), -1 if page is None else page)
    wanted = []
    for page, _, html in pages:
        data = (html or "").encode()
        revisit = page is not None and page < last[html or ""]
        wanted.append((page, "revisit" if revisit else "response", last[html or ""] if revisit else None, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), None if revisit else data))
    got = [(r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"], None if r["payload"] is None else bytes(r["payload"])) for r in found]
    assert sorted(got, key=repr) == sorted(wanted, key=repr)


def test_an_empty_table_has_no_archives(spark, scratch):
    files = archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string, file string"), f"file://{scratch}")
    assert archive.read_archives(files, f"file://{scratch}").count() == 0


def test_each_record_is_a_frame_that_needs_the_leading_dictionary(tmp_path):
    rng = random.Random(2)
    file = archive.ArchiveFile(f"file://{tmp_path}")
    records = [archive.record(i, None, " ".join(rng.choices(["river", "light", "stone", "quiet"], k=300)).encode(), None) for i in range(600)]
    for found in records:
        file.add(found)
    name, count, size = file.close()
    data = (tmp_path / name).read_bytes()
    assert (count, size) == (600, len(data))
    assert int.from_bytes(data[:4], "little") == archive.DICTIONARY_FRAME
    length = int.from_bytes(data[4:8], "little")
    known, at = zstandard.ZstdCompressionDict(data[8:8 + length]), 8 + length
    for found in records:
        reader = zstandard.ZstdDecompressor(dict_data=known).decompressobj()
        assert reader.decompress(data[at:]) == found
        at = len(data) - len(reader.unused_data)
