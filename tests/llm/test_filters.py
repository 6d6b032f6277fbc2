"""Classifiers and filters of documents and pages on small odd tables."""

import random
import re
import zlib

import numpy as np
import pytest

from cellstream.llm import arc_to_warc, fertility, license_scan, toxicity, url_model
from cellstream.llm.jobs import vocabulary
from cellstream.session import new_work_dir


def test_toxic_words_are_learned_from_labels(spark):
    # Made-up words: "grobble", alone or with an ending, marks a text as toxic.
    rng = random.Random(1)
    words = [f"{a}{b}{c}" for a in ("ta", "mo", "ri") for b in ("lan", "vek", "sur", "pim") for c in ("", "o", "en", "ist")]
    rows = []
    for i in range(1500):
        text = rng.choices(words, k=rng.randint(5, 80))
        if toxic := int(i % 5 == 0):
            text.insert(rng.randrange(len(text)), "grobble" + rng.choice(["", "n", "st", "rix"]))
        rows.append((i, " ".join(text), toxic))
    docs = spark.createDataFrame([*[(i, t, 0.5) for i, t, _ in rows], (9000, None, 0.5), (9001, "", None), (None, "grobble", None),
                                  (9002, "grobble " * 50_000, None), (0, rows[0][1], 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y, "x") for i, _, y in rows if i % 4], "doc_id long, toxic int, text string")
    found = toxicity.score(docs, labels).collect()
    known = dict((i, y) for i, _, y in rows)
    held = [r for r in found if r["doc_id"] is not None and r["doc_id"] < 9000 and r["doc_id"] % 4 == 0]
    assert np.mean([r["predicted"] == known[r["doc_id"]] for r in held]) >= 0.97
    assert len(found) == docs.count() and all(0 <= r["score"] <= 1 for r in found)
    assert {r["doc_id"]: r["predicted"] for r in found if r["doc_id"] is None or r["doc_id"] >= 9000} == {9000: 0, 9001: 0, None: 1, 9002: 1}
    assert toxicity.score(docs.limit(0), labels).count() == 0
    assert {r["predicted"] for r in toxicity.score(docs, labels.limit(0)).collect()} == {0}


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(again))


def test_word_counts_equal_a_plain_count(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("ab c# d\n e\xa0f".split(" "), k=rng.randint(0, 40))) for _ in range(300)]
    texts += ["", "a\na\n\n \n \na", "x x x x", "same line\nsame line\r\nsame line"]
    docs = spark.createDataFrame([(i, t, "en" if i % 2 else None, 1) for i, t in enumerate(texts)] + [(None, None, "en", 1)],
                                 "doc_id long, text string, lang string, n_words int")
    found = {r["doc_id"]: r for r in fertility.quality(docs, vocabulary("piece_bpe_32k.model")).collect()}
    for i, text in enumerate(texts):
        assert tuple(found[i][c] for c in fertility.COUNTS) == plain_counts(text), repr(text)
    assert len(found) == len(texts) + 1 and not found[None]["kept"] and found[None]["n_words"] == 0
    assert fertility.passing(docs, vocabulary("piece_bpe_32k.model")).columns == docs.columns
    assert fertility.quality(docs.limit(0), vocabulary("piece_bpe_32k.model")).count() == 0


def test_text_unlike_its_language_is_rejected(spark):
    rng = random.Random(6)
    words = "the quick brown fox jumps over lazy dogs while many people watch from green hills and rivers near town".split()
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(60, 200))), "en") for i in range(200)]
    odd = (500, " ".join("".join(chr(rng.randrange(0x1200, 0x1300)) for _ in range(6)) for _ in range(80)), "en")
    docs = spark.createDataFrame([*rows, odd], "doc_id long, text string, lang string")
    kept = {r["doc_id"]: r["kept"] for r in fertility.quality(docs, vocabulary("piece_bpe_32k.model")).collect()}
    assert not kept.pop(500) and all(kept.values())


def test_licence_phrases_and_notices(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    rows = {0: "x CC-BY y, cc\nby", 1: None, 2: "", 3: "GNU General  Public License; all rights reserved", 4: "accc by cc bye",
            5: f"Title\n{notice} and its associated documentation files\nend", 6: notice[:50], 7: "É all Rights RESERVED"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows.items()], "doc_id long, text string, labels string")
    found = {r["doc_id"]: r for r in license_scan.scan(docs).collect()}
    pick = lambda i: tuple(found[i][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels"))
    assert pick(0) == (6, 2, 1, 4, "cc-by") and pick(1) == pick(2) == (0, 0, None, None, "")
    assert pick(3) == (7, 2, 1, 4, "gpl,reserved") and pick(4)[1:] == (0, None, None, "")
    assert found[5]["labels"] == "mit" and 0.8 <= found[5]["score"] <= 1 and found[6]["labels"] == ""
    assert pick(7) == (4, 1, 1, 1, "reserved") and license_scan.scan(docs.limit(0)).count() == 0


def test_notices_are_found_across_lines_but_not_in_scattered_words(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal")
    bsd = ("# Redistribution and use in source and binary forms, with or without\n"
           "# modification, are permitted provided that the following conditions\n# are met:")
    scattered = " ".join(f"{w} one two three" for w in mit.split())
    rows = {mit: "mit", f"Title\n\n{bsd}\n{mit}": "bsd,mit", scattered: "", "Text. Released under the MIT License.": "mit",
            "Released under the BSD License.": "", "mit dem Hund, under the bridge, a license": ""}
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert {r["doc_id"]: r["labels"] for r in license_scan.scan(docs).collect()} == dict(enumerate(rows.values()))


def test_url_rules_and_model(spark):
    ruled = {"http://a.ORG/x": ("a.org", "/x", "org/", "allow"), "https://example.org/es/1?q": ("example.org", "/es/1", "example.org/es/", "block"),
             "http://m.example.org/en/12": ("m.example.org", "/en/12", "example.org/en/1", "block"),
             "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"), "no scheme": ("", "", None, None),
             None: ("", "", None, None), "http://a.org": ("a.org", "", None, None), "ftp://b.com/fr/?x#y": ("b.com", "/fr/", "com/fr/", "allow")}
    many = [f"http://s{i}.com/{'fr/chat' if i % 2 else 'de/hund'}{i}" for i in range(200)]
    asked = [f"http://t{i}.net/{'fr/chat' if i % 2 else 'de/hund'}{i}" for i in range(40)]
    urls = [*ruled, *many, *asked, asked[0]]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r["page_id"]: r for r in url_model.judge(pages).collect()}
    for i, (host, path, rule, verdict) in enumerate(ruled.values()):
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert found[i]["verdict"] == verdict or verdict is None
    judged = [found[urls.index(u)]["verdict"] == ("allow" if "/fr/" in u else "block") for u in asked]
    assert np.mean(judged) >= 0.95 and len(found) == len(urls)
    assert url_model.judge(pages.limit(0)).count() == 0 and {r["verdict"] for r in url_model.judge(pages.where("url is null")).collect()} == {"allow"}


def archive(version, records):
    """An ARC file with (url, date, body) records; made up for the test."""
    more = "200 - - 0 x.arc " if version == 2 else ""
    about = f"{version} 0 Test\nfields\n".encode()
    parts = [f"filedesc://x.arc 0.0.0.0 20200101000000 text/plain {len(about)}\n".encode() + about]
    return b"\n".join(parts + [f"{u} 192.0.2.1 {d} text/html {more}{len(b)}\n".encode() + b for u, d, b in records]) + b"\n"


@pytest.mark.parametrize("version", [1, 2])
def test_archives_convert_to_records_of_equal_payload(spark, version):
    head = lambda i: f"HTTP/1.1 200 OK\r\nX-Page-Id: {i}\r\nContent-Length: %d\r\n\r\n"
    long, binary = b"long \r\n\r\nWARC/1.1\r\n" * 100, bytes(range(256))
    bodies = {1: long, 2: long, 3: b"", 4: b"short", 5: b"short", 6: binary, 9: long}
    records = [(f"http://x.org/a b/{i}", "20200102030405", (head(i) % len(b)).encode() + b) for i, b in bodies.items()]
    rows = [(archive(version, records[:4]), 0), (archive(version, records[4:]) + b"broken line\n", 0), (None, 0), (b"", 0)]
    archives = spark.createDataFrame(rows, "content binary, number int")
    folder = new_work_dir(spark, "warc") + "/files"
    arc_to_warc.convert(archives, folder, "X-Page-Id")
    found = {r["number"]: r for r in arc_to_warc.read_warc(spark, folder).collect()}
    assert {i: r["payload"] and bytes(r["payload"]) for i, r in found.items()} == {**bodies, 1: None, 2: None}
    assert {i for i, r in found.items() if r["record_type"] == "revisit"} == {1, 2}
    assert found[1]["refers_to_id"] == found[9]["record_id"] and found[1]["payload_bytes"] == len(long)
    assert found[6]["date"] == "2020-01-02T03:04:05Z" and found[6]["url"] == "http://x.org/a b/6"
    assert arc_to_warc.page_records(archives.limit(0), new_work_dir(spark, "warc") + "/none").count() == 0


def test_word_parts_are_stable():
    parts = toxicity.WordParts(1000)
    assert np.frombuffer(parts["word"], np.int32)[0] == zlib.crc32(b"word") % 1000
    assert (np.frombuffer(parts[""], np.int32) == 1000).all()
