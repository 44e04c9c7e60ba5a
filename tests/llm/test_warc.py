import hashlib
import random
import string

from propel.llm import warc


def test_pages_come_back_from_the_archives(spark, tmp_path):
    body = "<html>" + "same é " * 40
    rows = [(i, f"http://h/{i}", f"<p>page {i} " + "text " * (i % 50), 0) for i in range(100, 400)]
    rows += [(7, "http://a\r\nb", body, 0), (5, None, body, 0), (9, "u", body, 0), (None, "u", body, 0), (5, None, body, 0),
             (1, "u", None, 0), (2, "u", "", 0), (3, "u", "tiny", 0), (4, "u", "tiny", 0), (6, "u", "x" * 3_000_000, 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    warc.write_archives(pages, str(tmp_path / "archives"))
    got = warc.read_archives(spark, str(tmp_path / "archives")).collect()
    assert len(got) == len(rows)
    html = {r[0]: (r[2] or "").encode() for r in rows}
    for r in got:
        payload = html[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        if r.page_id in (7, 9, None):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", 5, None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)


def test_archives_are_closed_at_their_size(spark, tmp_path):
    """Made-up pages of random letters, which hardly shrink."""
    rng = random.Random(4)
    rows = [(i, "u", "".join(rng.choices(string.ascii_letters, k=20_000))) for i in range(600)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, str(tmp_path / "archives"), archive_bytes=1 << 20)
    sizes = [f.stat().st_size for f in (tmp_path / "archives").glob("part-*")]
    assert len(sizes) > 4 and max(sizes) < 3 << 20
    got = {r.page_id: bytes(r.payload).decode() for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    assert got == {i: html for i, _, html in rows}


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
