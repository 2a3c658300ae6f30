"""Archives, page texts and nearest neighbours; all pages and vectors are made up for the tests."""

import gzip
import hashlib
import os

import numpy as np
from pyspark.sql import functions as F

from roadlake.llm import nearest, page_text, warc

RECORDS = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def test_archive_round_trip_and_pushed_filters(spark, scratch):
    payloads = [b"", b"\r\n\r\nWARC/1.1\r\n", os.urandom(300000), "é".encode() * 50]
    rows = [(f"urn:r:{i}", "response", f"http://h/{i}\r\nx%0A", None, None, None, bytearray(p)) for i, p in enumerate(payloads)]
    rows.append(("urn:r:9", "revisit", None, "urn:r:2", hashlib.sha256(payloads[2]).hexdigest(), 300000, None))
    warc.write_archives(spark.createDataFrame(rows, RECORDS).repartition(3), scratch)
    got = {r.record_id: r for r in warc.read_archives(spark, scratch).collect()}
    assert len(got) == 5
    for i, p in enumerate(payloads):
        r = got[f"urn:r:{i}"]
        assert bytes(r.payload) == p and r.payload_bytes == len(p) and r.payload_digest == hashlib.sha256(p).hexdigest()
        assert r.target_uri == f"http://h/{i}\r\nx%0A"
    assert got["urn:r:9"].refers_to == "urn:r:2" and got["urn:r:9"].payload_bytes == 300000 and got["urn:r:9"].payload is None
    revisits = warc.read_archives(spark, scratch).where(F.col("record_type") == "revisit")
    assert [r.record_id for r in revisits.collect()] == ["urn:r:9"]


def test_reading_without_payloads_skips_their_bytes(spark, scratch):
    rows = [(f"urn:r:{i}", "response", None, None, None, None, bytearray(os.urandom(400000))) for i in range(3)]
    rows.append(("urn:r:3", "revisit", None, "urn:r:2", "ab", 400000, None))
    warc.write_archives(spark.createDataFrame(rows, RECORDS).coalesce(1), scratch)

    def described(**options: str) -> list:
        return warc.read_archives(spark, scratch, **options).drop("payload").orderBy("record_id").collect()

    whole = described()
    assert len(whole) == 4 and {r.payload_bytes for r in whole} == {400000}
    # Damage made up for the test: in the middle of a payload it shows only when it is unpacked.
    name = next(f"{scratch}/{f}" for f in os.listdir(scratch) if f.endswith(".warc.gz"))
    with open(name, "r+b") as file:
        file.seek(300000)
        file.write(bytes(50000))
    assert described(payload="false") == whole


def test_archives_of_other_writers(spark, scratch):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:a:%d>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    with open(f"{scratch}/plain.warc", "wb") as plain, open(f"{scratch}/packed.warc.gz", "wb") as packed:
        for i in range(3):
            plain.write(record % i)
            packed.write(gzip.compress(record % (i + 10)))
    rows = warc.read_archives(spark, scratch).collect()
    assert sorted(r.record_id for r in rows) == ["urn:a:0", "urn:a:1", "urn:a:10", "urn:a:11", "urn:a:12", "urn:a:2"]
    assert {bytes(r.payload) for r in rows} == {b"hello"}
    assert warc.read_archives(spark, scratch).where("record_id = 'urn:a:11'").count() == 1


def page(title: str, *paragraphs: str) -> str:
    text = "".join(f"<p>{p}" for p in paragraphs)
    return (f"<html><head><title>{title}</title></head><body><div id=top>Our site</div><div class='menu'><ul><li>Home</ul></div>"
            f"<div class=wrap><div class=story><h2>{title}</h2>{text}<script>var a='<p>no</p>'</script></div>"
            f"<div class='comments'><p>First! {title}</div></div><div id=end>All rights reserved</div></body>")


def test_wrapper_finds_content_without_named_elements(spark):
    rows = [(i, "http://h.example/%d" % i, page(f"Title {i}", f"Text &amp; more {i}", "a <b>b</b>c\n d")) for i in range(12)]
    rows += [(20, None, None), (21, "x", ""), (22, "http://one.example/", "<article>Only\n<i>one</i><p>page</article>junk"),
             (0, "http://h.example/0", rows[0][2])]
    got = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Title {i}\n\nText & more {i}\n\na bc d" for i in range(12))
    assert got[20] == got[21] == "" and got[22] == "Only one\n\npage"


def test_names_of_wrappers_and_headings_leave_the_article_whole():
    article = ("<article><h1>Title</h1><p>Lead</p><h2 id=related-work>Related work</h2><section id='search-and-rescue'><p>Rescue"
               "</section><div class=share>Share this</div></article>")
    whole = "Title\n\nLead\n\nRelated work\n\nRescue"
    for around in ("<div class='layout no-sidebar'>%s</div>", "<div class=social-widget>%s</div>", "<form action=/>%s</form>",
                   "<nav><ul><li>Home</ul>%s", "%s<aside><article>Teaser</article></aside>"):
        page_html = "<body><div>Our site</div>" + around % article
        assert page_text.main_text(page_html) == whole, around
    unnamed = "<body><div class=search-page><h1>Title</h1><p>A text without an article element</div><div class=comments>First!</div>"
    assert page_text.main_text(unnamed) == "Title\n\nA text without an article element"


def test_title_lead_and_closing_beside_a_long_body_are_kept(spark):
    rows, whole = [], {}
    for i in range(10):
        parts = [f"Title {i}", f"Lead {i}", f"Body {i} " + "long text " * 200 + "end", f"Closing {i}"]
        inner = "<h1>{}</h1><p class=lead>{}</p><div class=body><p>{}</p></div><section><p>{}</p></section>".format(*parts)
        for n, tag in enumerate(("article", "div")):
            rows.append((2 * i + n, f"http://{tag}.example/{i}", f"<body><div id=top>Our site</div><{tag}>{inner}</{tag}></body>"))
            whole[2 * i + n] = "\n\n".join(parts)
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == whole


def test_copies_and_other_layouts_do_not_hide_a_template(spark):
    def story(i: int, top: str, kind: str) -> str:
        return f"<body><div>{top}</div><div class={kind}><div class=story><h2>Title {i}</h2><p>Text {i}</div></div><div>The end of {top}</div>"

    rows = [(i, f"http://h.example/{i}", story(i, *(("News", "a"), ("Sports", "b"))[i % 2])) for i in range(12)]
    rows += [(100 * n + i, url, text) for i, url, text in rows for n in range(1, 10)]
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 120 and all(r.text == f"Title {r.page_id % 100}\n\nText {r.page_id % 100}" for r in got)


def test_boxes_that_all_articles_carry_are_left_out(spark):
    rows = [(i, f"http://h.example/{i}", f"<body><article><h1>Title {i}</h1><p>Text {i}<div class=box><p>Sign up<p>Every Monday</div>"
             f"<h2>Method</h2><p>More {i}</p><div>By our staff</div></article></body>") for i in range(9)]
    # Pages that differ only beside their equal articles keep their text.
    rows += [(20 + i, "http://two.example/", f"<body><div>{i}</div><article><p class=lead>Lead<p>Text</article>") for i in range(4)]
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {
        i: f"Title {i}\n\nText {i}\n\nMethod\n\nMore {i}" if i < 9 else "Lead\n\nText" for i, _, _ in rows}


def test_broken_and_deep_markup():
    assert page_text.main_text("<div>" * 5000 + "deep") == "deep"
    assert page_text.main_text("a < b <!-- open") == "a < b"


def test_neighbours_reach_the_recall_and_order_ties(spark):
    rng = np.random.default_rng(4)
    centers = rng.standard_normal((8, 16))
    x = np.concatenate([centers[i % 8] + 0.3 * rng.standard_normal(16) for i in range(900)]).reshape(900, 16).astype(np.float32)
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 900, 20))
    exact = x.astype(float) @ x.astype(float).T
    hits = 0
    for q, found in got.items():
        best = sorted((i for i in range(900) if i != q), key=lambda i: (-round(exact[q, i], 12), i))[:10]
        hits += len({i for i, _ in found} & set(best))
        assert all(abs(s - exact[q, i]) < 1e-9 for i, s in found) and found == sorted(found, key=lambda f: (-f[1], f[0]))
    assert hits >= 0.95 * 10 * len(got)
    assert nearest.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def page_texts(spark, pages):
    rows = spark.createDataFrame([(i, f"http://h.org/{i}", page, "clash", 1) for i, page in enumerate(pages)],
                                 "page_id long, url string, html string, host string, pages int")
    return [r.text for r in page_text.extract_main_text(rows).orderBy("page_id").collect()]


def test_pages_that_share_their_article_keep_it(spark):
    body = "<p>The council met on Monday and spoke at length about the new bridge over the river.</p>" * 3
    plain = [f"<h1>Title {i}</h1><div>{body}</div>" for i in "ab"]
    assert all("new bridge" in text for text in page_texts(spark, plain))
    articles = [f"<article><h1>Title {i}</h1>{body}</article>" for i in "abc"]
    assert all("new bridge" in text for text in page_texts(spark, articles))


def test_names_that_only_hold_a_marking_word_are_text(spark):
    kept = ['<div class="market-share">A</div>', '<div id="related-work">B</div>', '<p class="notice-period">C</p>',
            '<ul class="comments-on-law"><li>D</li></ul>']
    left_out = ['<div class="share-buttons">V</div>', '<div class="comment-list2">W</div>', '<div id="top_ad">X</div>', '<div class="widget">Y</div>']
    assert page_texts(spark, [f"<article><p>Start</p>{''.join(kept + left_out)}</article>"]) == ["Start\n\nA\n\nB\n\nC\n\nD"]
