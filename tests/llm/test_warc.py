from __future__ import annotations

import hashlib
import os
from collections import defaultdict

from tests.llm.texts import documents
from vecatlas.llm import warc

PAGES = "page_id bigint, url string, html string, payload string"


def pages():
    texts = [t for _, t, *_ in documents()]
    texts += [texts[40] * 9, "é" * 500, "é" * 499 + "a", "same " * 300, "same " * 300, "same " * 300]
    rows = [(7 * i % 1000, None if i % 5 == 0 else f"https://site.example/{i}\r\nX: 1", t, "clash") for i, t in enumerate(texts)]
    return rows + [rows[-1], (None, None, "same " * 300, None), (None, None, None, None)]


def plain(rows):
    same = defaultdict(list)
    for key, _, html, _ in rows:
        same[html or ""].append(-1 if key is None else key)
    out = []
    for key, _, html, _ in rows:
        body, own = (html or "").encode(), -1 if key is None else key
        last = max(same[html or ""]) if len(body) >= 1000 else own
        out.append((own, len(body), hashlib.sha1(body).hexdigest(), "response" if last == own else "revisit",
                    -1 if last == own else last))
    return sorted(out)


def test_round_trip(spark, tmp_path):
    rows = pages()
    frame = spark.createDataFrame(rows, PAGES)
    folder = str(tmp_path / "one")
    manifest = warc.write_archives(frame, folder, file_bytes=20_000, shard_pages=50).collect()
    assert sum(r.records for r in manifest) == len(rows)
    assert len(manifest) > 4
    found = warc.read_archives(spark, folder).collect()
    assert sorted((-1 if r.key is None else r.key, r.payload_bytes, r.payload_digest, r.record_type,
                   -1 if r.refers_to is None else r.refers_to) for r in found) == plain(rows)
    texts = defaultdict(set)
    for key, _, html, _ in rows:
        texts[key].add((html or "").encode())
    assert all(r.payload in texts[r.key] for r in found if r.record_type == "response")


def test_reruns_write_the_same_bytes_and_leave_no_drafts(spark, tmp_path):
    rows = pages()[:100]
    folders = [tmp_path / "a", tmp_path / "b"]
    for folder, order in zip(folders, (rows, rows[::-1]), strict=True):
        frame = spark.createDataFrame(order, PAGES).repartition(len(str(folder)) % 3 + 2)
        warc.write_archives(frame, str(folder), file_bytes=10_000, shard_pages=30)
    names = [sorted(n for n in os.listdir(f) if "manifest" not in n and not n.endswith(".crc")) for f in folders]
    assert names[0] == names[1] and all(n.endswith(".warc.gz") for n in names[0])
    assert all((folders[0] / n).read_bytes() == (folders[1] / n).read_bytes() for n in names[0])


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path / "none")
    warc.write_archives(spark.createDataFrame([], PAGES), folder)
    assert warc.read_archives(spark, folder).count() == 0
