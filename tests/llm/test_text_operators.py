"""Corpus operators against brute force, exact round trips or held-out accuracy. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarlab.llm import common, decontaminate, exact_dedup, html_text, licenses, near_dedup, personal_data, pieces, shards, token_files, toxicity

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = ["", None, " ", "a", "a  b", " a", "a ", "   ", "  x   y ", "\tx\n\ny", "one\n two", "a \n\n  \n c ", "don't it's", "é̂x ﬁ Å", "\x00a", "１ ２",
       "日本語のテキスト", "😀 a😀b", "<s> </s>", "▁x y ▁▁", "x" * 3000, "1234 5", "a\t \tb"]


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def frame(spark, texts, key="doc_id", start=0):
    """Texts with ids, and columns whose names clash with those that operators make."""
    rows = [(start + i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"{key} long, text string, shingle string, kept int")


@pytest.fixture(scope="module")
def corpus():
    random = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["Élan", "straße", "the"]
    texts = [" ".join(random.choice(vocabulary, random.integers(1, 120))) for _ in range(80)]
    for i in range(40):  # copies with a few other words, and copies in other case
        words = texts[i].split(" ")
        words[len(words) // 2] = "changed"
        texts += [" ".join(words), texts[i].upper() if i % 3 == 0 else texts[i]]
    return texts + ODD


def test_exact_dedup_keeps_largest_id_and_continues(spark, tmp_path, corpus):
    index = exact_dedup.DigestIndex(spark, f"file://{tmp_path}/index", buckets=4)
    got = index.add(frame(spark, corpus)).collect()
    texts = [lower(t) for t in corpus]
    largest, size = {t: i for i, t in enumerate(texts)}, Counter(texts)
    assert sorted(map(tuple, got)) == [
        (i, largest[t], size[t], largest[t] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(texts)]
    later = exact_dedup.DigestIndex(spark, f"file://{tmp_path}/index", buckets=4).add(frame(spark, [corpus[0], "new text"], start=1000))
    assert {r["doc_id"]: (r["keep_id"], r["kept"]) for r in later.collect()} == {1000: (largest[texts[0]], False), 1001: (1001, True)}


def brute_contamination(docs, items, window=10):
    windows = {}
    for item, text in items:
        words = WORD.findall(lower(text))
        for s in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[s:s + window]), set()).add(str(item))
    out = []
    for i, text in enumerate(docs):
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for s in range(len(words) - n + 1):
                if (run := tuple(words[s:s + n])) in windows:
                    hit.update(range(s, s + n))
                    found |= windows[run]
        out.append((i, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return out


def test_contamination_equals_brute_force(spark, corpus):
    items = [(3, corpus[0]), (20, corpus[1]), (100, corpus[0]), (4, "w5"), (5, "w7 w8"), (6, None), (7, "..."), (8, "日本語のテキスト")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = [*corpus, "x " + corpus[1] + " " + corpus[1]]
    assert sorted(map(tuple, decontaminate.find_contamination(frame(spark, docs), benchmark).collect())) == brute_contamination(docs, items)
    none = decontaminate.find_contamination(frame(spark, docs), benchmark.limit(0)).collect()
    assert len(none) == len(docs) and not any(r["contaminated"] for r in none)


def brute_near_duplicates(rows):
    sets = []
    for _, text in rows:
        words = WORD.findall(lower(text))
        sets.append({tuple(words[s:s + 5]) for s in range(max(1, len(words) - 4))} if words else set())
    similar = [[j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    least = [i for i, _ in rows]
    for _ in rows:
        least = [min([least[i], *(least[j] for j in similar[i])]) for i in range(len(rows))]
    return sorted((i, k, len(s)) for (i, _), k, s in zip(rows, least, similar, strict=True))


def test_near_duplicates_equal_brute_force(spark, corpus, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 3)  # groups then span several blocks
    docs = [*corpus, *(" ".join(["same"] * 3 + [f"v{k}" if i == k else f"u{i}" for i in range(80)]) for k in range(12))]
    got = near_dedup.near_duplicates(frame(spark, docs)).collect()
    assert sorted(map(tuple, got)) == brute_near_duplicates(list(enumerate(docs)))


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    near = [" ".join(f"{'x' if i == k else 'w'}{i}" for i in range(90)) for k in (0, 1, 2, 90)]
    rows = [(5, near[0]), (5, near[0]), (5, near[1]), (5, "other text"), (7, near[2]), (7, near[2]), (3, near[1]), (9, "other text")]
    odd = [(None, "a text of its own that has no id"), (None, near[3]), (None, None)]
    got = sorted(map(tuple, near_dedup.near_duplicates(spark.createDataFrame(rows + odd, "doc_id long, text string")).collect()), key=str)
    assert [r for r in got if r[0] is not None] == brute_near_duplicates(rows) and [r for r in got if r[0] is None] == [(None, None, 0)] * 3


def test_pieces_equal_the_library(spark, corpus):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    for row in pieces.encode_pieces(frame(spark, corpus), path).collect():
        text = corpus[row["doc_id"]] or ""
        assert row["ids"] == model.encode(text), repr(text[:50])
        assert row["decoded"] == text.replace("▁", " ") and row["n_pieces"] == len(row["ids"])


def test_token_files_give_back_all_ids(spark, tmp_path, corpus, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "FILE_BLOCKS", 1)  # several files in a partition
    monkeypatch.setattr(token_files, "PARTITION_BYTES", 10**9)
    corpus = [*corpus, "one <|endoftext|> two", "<|endoftext|>", "a<|endoftext|>b c", " ".join(f"word{i}" for i in range(90_000)), " ".join(f"word{i}" for i in range(90_000))]

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    token_files.write_token_files(frame(spark, corpus).orderBy("text"), f"file://{tmp_path}/files", path)
    start, want = 0, []
    for i, text in enumerate(corpus):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(spark, f"file://{tmp_path}/files").collect())) == want
    assert max(Counter(re.findall(r"part-(\d+)", " ".join(x for x in os.listdir(f"{tmp_path}/files") if x.startswith("part")))).values()) > 1


def test_token_files_of_documents_without_an_id(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = spark.createDataFrame([(None, "b"), (2**60 + 1, "a"), (3, None)], "doc_id long, text string")
    token_files.write_token_files(rows, f"file://{tmp_path}/files", path)
    assert [(r["doc_id"], r["start"]) for r in token_files.read_token_files(spark, f"file://{tmp_path}/files").orderBy("start").collect()] == [(None, 0), (3, 2), (2**60 + 1, 3)]


def test_texts_cut_at_spaces_and_line_feeds_have_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    random = np.random.default_rng(11)  # the texts are made up, odd white space included
    parts = ["a", "Word", "é", "ß", "ж", "日", "12", "²", "'s", "'", ".", "--", "_", " ", " ", " ", "\n", "\n", "\t", "\r", "\x1f", "\x85", "\xa0", "\u3000", "\u200b", "\x00", "😀", "<|endoftext|>", "Ġ"]
    texts = ["".join(random.choice(parts, random.integers(0, 12))) for _ in range(20_000)]
    want = [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in token_files.ChunkEncoder(path).encode(texts)] == want


def test_words_beside_line_feeds_are_encoded_once():
    encoder = token_files.ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    words = [f"{a}{b}ing" for a in "bcdfg" for b in "aeiou"]
    encoder.encode([f"The {a}.\n{b} is" for a in words for b in words])
    assert len(encoder.known) < 5 * len(words)  # not one for each pair
    before = len(encoder.known)
    encoder.encode(["日本語のテキスト" * 50, "x" * 3000])
    assert len(encoder.known) == before  # long chunks aren't kept


def test_packing_round_trip():
    random = np.random.default_rng(3)
    ids = (2.0 ** random.uniform(0, 31.9, 5000)).astype(np.int64)
    lengths = np.array([0, 1, 2500, 0, 2499, 0])
    words, offsets = token_files.pack(ids, lengths)
    assert (token_files.unpack(words, offsets, lengths) == ids).all()


def test_placement_is_even_stable_and_complete(spark):
    before, after = np.array(shards.lookup_table(10, 1009)), np.array(shards.lookup_table(11, 1009))
    assert np.ptp(np.bincount(before)) <= 1 and (before != after).mean() < 0.35
    rows = spark.createDataFrame([(i if i else None, "a") for i in range(500)], "doc_id long, shard string")
    placed = {r["doc_id"]: r["shard"] for r in shards.place(rows, "doc_id", shards=10, slots=1009).collect()}
    again = {r["doc_id"]: r["shard"] for r in shards.place(rows.repartition(7), "doc_id", shards=10, slots=1009).collect()}
    assert placed == again and len(placed) == 500 and set(placed.values()) == set(range(10))


def test_write_shards_keeps_every_row(spark, tmp_path):
    placed = shards.place(spark.range(200).withColumnRenamed("id", "doc_id"), "doc_id", shards=4, slots=101)
    shards.write_shards(placed, f"file://{tmp_path}/shards", files_per_shard=2)
    assert sorted(map(tuple, spark.read.parquet(f"file://{tmp_path}/shards").select("doc_id", "shard").collect())) == sorted(map(tuple, placed.select("doc_id", "shard").collect()))


def test_license_scan_and_inheritance(spark):
    files = [("LICENSE", "Released under the MIT License."), ("a/b/x.py", None), ("a/LICENSE.txt", "x\nLicensed under CC BY-NC 4.0."), ("a/b/c.py", ""),
             ("z.py", "no license here"), (None, "text"), ("a/g.py", "w. This work is licensed under the GNU General Public License, version 3.")]
    got = {r["path"]: (r["license"], r["basis"], r["license_path"]) for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {
        "LICENSE": ("MIT", "notice", "LICENSE"), "a/LICENSE.txt": ("CC-BY-NC-4.0", "notice", "a/LICENSE.txt"), "a/g.py": ("GPL-3.0", "notice", "a/g.py"),
        "a/b/x.py": ("CC-BY-NC-4.0", "inherited", "a/LICENSE.txt"), "a/b/c.py": ("CC-BY-NC-4.0", "inherited", "a/LICENSE.txt"),
        "z.py": ("MIT", "inherited", "LICENSE"), None: (None, "none", None)}


def test_main_text_of_pages(spark):
    site = "http://a.example/{}"
    shared = "<div class='x'>Every page of this site says so</div>"
    pages = [(i, site.format(i), f"<nav>menu</nav><div class='body'><h2>Title {i}</h2>A &amp; B {i}<br>c</div>{shared}<footer>f</footer>", "t") for i in range(6)]
    pages += [(6, None, None, "t"), (7, "b", "", "t"), (8, "http://c.example/", "<header>site</header><article><header><h1> T\n t</h1></header><p>one<p>two <b>x</b>y<section id='comments'><p>me</section></article>out", "t")]
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string, text string")).collect()}
    want = {i: f"Title {i}\nA & B {i} c" for i in range(6)} | {6: "", 7: "", 8: "T t\none\ntwo xy"}
    assert got == {i: (t, len(t)) for i, t in want.items()}


def test_large_shards_are_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(40_000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 512).alias("text"))
    placed = shards.place(rows, "doc_id", shards=2, slots=101)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "500k")
    try:
        shards.write_shards(placed, f"{tmp_path}/shards")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert back.select("doc_id", "text").exceptAll(rows).isEmpty() and back.count() == 40_000
    files = [r["n"] for r in back.select("shard", F.input_file_name().alias("file")).distinct().groupBy("shard").agg(F.count("file").alias("n")).collect()]
    assert len(files) == 2 and min(files) > 1


def test_whole_documents_are_put_on_shards(spark, tmp_path, corpus):
    frame(spark, corpus).write.parquet(f"{tmp_path}/documents.parquet")
    placed = shards.place_documents(spark, str(tmp_path))
    assert placed.columns == ["doc_id", "text", "shingle", "kept", "slot", "shard"]
    rows = placed.withColumn("file", F.input_file_name()).collect()
    assert sorted((r["doc_id"], r["text"]) for r in rows) == list(enumerate(corpus))
    assert all(f"/shard={r['shard']}/" in r["file"] for r in rows)


WRAPPED = {
    "MIT": """MIT License

Copyright (c) 2020 A. Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
""",
    "BSD-3-Clause": """Copyright (c) 2020, A. Author
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
""",
    "GPL-3.0": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
}
WRAPPED["GPL-2.0"] = WRAPPED["GPL-3.0"].replace("software:", "software;").replace("Foundation,", "Foundation;").replace("version 3", "version 2")
WRAPPED["AGPL-3.0"] = WRAPPED["GPL-3.0"].replace("GNU General", "GNU Affero General")


def test_wrapped_licenses(spark):
    files = [(f"{name}/{kind}", "".join(f"{mark}{line}\n" for line in text.splitlines()))
             for name, text in WRAPPED.items() for kind, mark in (("LICENSE", ""), ("a.py", "# "), ("a.c", " * "))]
    files += [(f"{name}/src/b.py", "x = 1") for name in WRAPPED] + [("crlf", WRAPPED["MIT"].replace("\n", "\r\n"))]
    got = {r["path"]: (r["license"], r["basis"]) for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {path: (path.split("/")[0] if "/" in path else "MIT", "inherited" if "src" in path else "notice") for path, _ in files}


BSD_2 = WRAPPED["BSD-3-Clause"].split("3. Neither")[0]
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
SIMILAR = [
    ("BSD-2-Clause", BSD_2), ("BSD-3-Clause", WRAPPED["BSD-3-Clause"].replace("the copyright holder", "Example Inc.")),
    (None, "3. Neither" + WRAPPED["BSD-3-Clause"].split("3. Neither")[1]),
    ("ISC", ISC), ("0BSD", ISC.split(", provided")[0] + "."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0 which is available at\nhttps://www.eclipse.org/legal/epl-2.0/"),
    ("Unlicense", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish, use it."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-Non Commercial-Share Alike 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"), ("CC-BY-NC-ND-4.0", "This work is licensed under CC BY-NC-ND 4.0."),
    (None, "This work is not licensed under a Creative Commons Attribution 4.0 International License."), (None, "It isn't licensed under CC BY 4.0."),
    (None, "This work is licensed under a Creative Commons Attribution 3.0 International License."), ("Apache-2.0", "Licensed under the Apache License, Version 2"),
]


def test_similar_licenses_are_told_apart(spark):
    files = [(str(i), text) for i, (_, text) in enumerate(SIMILAR)]
    got = {r["path"]: r["license"] for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert [got[str(i)] for i in range(len(SIMILAR))] == [name for name, _ in SIMILAR]


def test_licenses_of_long_texts_and_empty_tables(spark):
    long = "word " * 400_000 + "\nReleased under the MIT License.\n" + "x" * 1_000_000
    files = spark.createDataFrame([("a", long, 1), ("a", long, 2), ("b", "", 3)], "path string, text string, license int")
    assert sorted((r["path"], r["license"] or "") for r in licenses.scan_licenses(files).collect()) == [("a", "MIT"), ("a", "MIT"), ("b", "")]
    assert licenses.scan_licenses(files.limit(0)).count() == 0


def main_text(html):
    return [text for *_, text in html_text.candidate_blocks(html)]


def test_names_that_only_contain_a_mark_drop_nothing():
    assert main_text("<div class='layout has-sidebar'><div class='sidebar'>links</div><p>text</p></div>") == ["text"]
    assert main_text("<article class='post category-social'><h2 id='search-engines'>Search engines</h2><p>one<h2 id='related'>Related work</h2><p>two</article>") == [
        "Search engines", "one", "Related work", "two"]
    assert main_text("<div id='menu'><article><h1>Title</h1><p>text<div class='comments'>me</div></article></div>") == ["Title", "text"]
    assert main_text("<article><section id='login'><h2>Login</h2><p>how to</section><p class='notice'>mind the step<p>a <span class='ad'>buy</span>b</article>") == [
        "Login", "how to", "mind the step", "a b"]
    assert main_text("<p>text</p><div class='related'><article><h3>Other</h3></article></div>") == ["text"]


def test_notices_that_all_articles_of_a_host_repeat(spark):
    page = "<body class='postid-{0}'><article id='post-{0}' class='post-{0} tag-{1}'><h1>Title {0}</h1><p>text {0}</p><p>All rights reserved</p></article>"
    pages = [(i, f"http://a.example/{i}", page.format(i, "ab"[i % 2])) for i in range(6)]
    pages += [(10 + i, f"http://b.example/?ref={i}", page.format(0, "a")) for i in range(6)]  # one page under six addresses
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\ntext {i}" for i in range(6)} | {10 + i: "Title 0\ntext 0\nAll rights reserved" for i in range(6)}


def test_personal_data_spans(spark):
    texts = ["mail a.b@c.example now", "at 10.0.0.1 or 300.1.1.1", "card 4111 1111 1111 1111, not 4111111111111112", "+1 (555) 123-4567", None, "", "no 1. 2. 3.", "ring (555) 123-4567"]
    field = personal_data.train([f"mail u{i}@h{i}.example 10.1.{i}.7 card 4111111111111111 call +1 (555) 010-{1000 + i} item {i}. deadbeef{i}9" for i in range(60)])
    got = [(r["n_email"], r["n_ip"], r["n_card"], r["n_phone"], r["spans"]) for r in personal_data.find_personal_data(frame(spark, texts), field).orderBy("doc_id").collect()]
    assert got == [(1, 0, 0, 0, "email:5:18"), (0, 1, 0, 0, "ip:3:11"), (0, 0, 1, 0, "card:5:24"), (0, 0, 0, 1, "phone:0:17"), (0, 0, 0, 0, ""), (0, 0, 0, 0, ""),
                   (0, 0, 0, 0, ""), (0, 0, 0, 0, "phone:5:19")]


def test_personal_data_after_a_text_full_of_numbers():
    texts = [" word ".join(map(str, range(1000, 3000)))]  # made-up data, as below
    texts += [f"mail u{i}@h{i}.example or 10.1.{i}.7 or card 4111111111111111 or call +1 (555) 010-{1000 + i} now" for i in range(60)]
    field = personal_data.train(texts)
    for text, want in (("write to john (at) example.com today", "john (at) example.com"), ("john.d [at] example (dot) com", "john.d [at] example (dot) com"), ("ring (555) 123-4567", "(555) 123-4567")):
        assert [text[a + x:a + y] for a, b in personal_data.regions(text) for x, y, _ in field.best(text[a:b], [])] == [want]


def test_toxicity_on_unseen_texts(spark):
    random = np.random.default_rng(2)
    mild, rude = [f"w{i}" for i in range(400)], ["grobian", "grobianus", "flegel", "ruepel"]  # invented insults
    labels = (np.arange(700) % 5 == 0).astype(int)
    texts = [" ".join(random.permutation([*random.choice(mild, random.integers(10, 200)), *(random.choice(rude, 3) if toxic else [])])) for toxic in labels]
    model = toxicity.train(texts[:500], labels[:500])
    scored = toxicity.score_toxicity(frame(spark, [*texts[500:], *ODD]), *model).orderBy("doc_id").collect()
    assert np.mean([r["predicted"] == y for r, y in zip(scored[:200], labels[500:], strict=True)]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in scored) and not any(r["predicted"] for r in scored[200:])
    clean = toxicity.drop_toxic(frame(spark, texts[500:]), *model)
    assert clean.columns == ["doc_id", "text", "shingle", "kept"] and {r["doc_id"] for r in clean.collect()} == {r["doc_id"] for r in scored[:200] if not r["predicted"]}


def test_toxicity_of_texts_without_spaces(spark):
    random = np.random.default_rng(4)
    latin, rude = ["".join(random.choice(list("abcdehilmnst"), 5)) for _ in range(300)], ["grobian", "flegelei"]  # invented insults
    signs, bad = [chr(0x4E00 + i) for i in range(400)], ["\u9f98\u9f99", "\u9f9a\u9f9b\u9f9c"]  # invented words
    labels = (np.arange(900) % 5 == 0).astype(int)
    texts = []
    for i, toxic in enumerate(labels):
        mild, insults = ((latin, rude), (signs, bad))[i // 10 % 2]
        texts.append("".join([*random.choice(mild, 60), *(random.choice(insults, 2) if toxic else []), *random.choice(mild, 200)]))
    assert all(set("".join(toxicity._words(x))) >= set(x) for x in texts)
    scored = toxicity.score_toxicity(frame(spark, texts[600:]), *toxicity.train(texts[:600], labels[:600])).orderBy("doc_id").collect()
    assert np.mean([r["predicted"] == y for r, y in zip(scored, labels[600:], strict=True)]) > 0.95


def test_recurrent_gradients():
    random = np.random.default_rng(1)
    network = toxicity.Network()
    network.p = {k: v.astype(float) for k, v in network.p.items()}
    x, real, y = random.normal(size=(5, 3, toxicity.INPUTS)), np.arange(5)[:, None] < [5, 3, 1], np.array([0, 1, 1])
    gradients = network.gradients(x, real, y)
    for name, weights in network.p.items():
        at = tuple(random.integers(n) for n in weights.shape)
        losses = []
        for step in (1e-4, -1e-4):
            weights[at] += step
            logits = network.logits(x, real)
            losses.append(np.mean(np.log1p(np.exp(logits)) - y * logits))
            weights[at] -= step
        assert abs((losses[0] - losses[1]) / 2e-4 - gradients[name][at]) < 1e-5


def test_empty_tables(spark):
    empty = frame(spark, ["a"]).limit(0)
    path = os.environ["TOKENIZER_DIR"]
    assert exact_dedup.exact_duplicates(empty).isEmpty() and near_dedup.near_duplicates(empty).isEmpty()
    assert pieces.encode_pieces(empty, os.path.join(path, "piece_bpe_32k.model")).isEmpty()
    assert toxicity.score_toxicity(empty, *toxicity.train([], np.zeros(0, int))).isEmpty()
    assert personal_data.find_personal_data(empty, personal_data.train([])).isEmpty()
    target = f"{common.shared_folder(spark)}/no-tokens"
    token_files.write_token_files(empty, target, os.path.join(path, "byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, target).isEmpty()


def test_articles_keep_headings_and_items_that_all_pages_share(spark):
    notice = "<p>All recipes of this site may be cooked at home but not sold.</p>"
    pages = [f"<html><body><article><h1>Soup {i}</h1><p>Soup number {i} is warm.</p><h2>Ingredients</h2><ul><li>Salt</li><li>{i} carrots</li></ul>"
             f"<h2>Method</h2><p>Boil for {i} minutes.</p>{notice}</article></body></html>" for i in range(8)]
    rows = [(i, "https://soup.example/x", page) for i, page in enumerate(pages)] + [(7, "https://soup.example/x", pages[7]), (8, None, None)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    want = [(i, f"Soup {i}\nSoup number {i} is warm.\nIngredients\nSalt\n{i} carrots\nMethod\nBoil for {i} minutes.") for i in range(8)]
    assert sorted((r["page_id"], r["text"]) for r in got) == sorted([*want, want[7], (8, "")])
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()


def test_deeply_nested_pages_are_read(spark):
    page = "<div>" * 20_000 + "text" + "</div>" * 20_000
    assert [x[-1] for x in html_text.candidate_blocks(page)] == ["text"]


def plain_personal_data(text):
    """Start, end and kind of what the patterns of the four kinds find, each tried at every character."""
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    found = []
    for order, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")), "card": 14 <= len(digits) <= 19 and total % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), order, m.end(), kind))
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


def test_strict_spans_equal_the_plain_patterns(spark):
    random = np.random.default_rng(9)  # all addresses and numbers are made up
    parts = ["a@b.c", "_d@e.f", "@", "x", ".", "1.2.3.4", "300.1.1.1", "12", " ", "+351 912 345 678", "4111 1111 1111 1111", "-", "q.w%e@r-t.y.z", "\n", "(at)", "7", "+"]
    texts = ["".join(random.choice(parts, random.integers(0, 14))) for _ in range(3000)]
    for text in texts:
        assert personal_data.strict_spans(text) == plain_personal_data(text), text
    rows = personal_data.find_personal_data(frame(spark, [*texts[:200], None]), personal_data.SpanField()).collect()
    for r, text in zip(sorted(rows, key=lambda r: r["doc_id"]), [*texts[:200], ""], strict=True):
        written = ",".join(f"{kind}:{a}:{b}" for a, b, kind in plain_personal_data(text))
        assert r["base_sha256"] == hashlib.sha256(written.encode()).hexdigest()


def test_personal_data_takes_time_in_proportion_to_the_text():
    field, begun = personal_data.SpanField(), time.process_time()
    for text in ("a" * 1_000_000 + " x@y.z", "7" * 300_000, ",".join(["10.20.30.40"] * 20_000)):
        base = personal_data.strict_spans(text)
        for a, b in personal_data.regions(text):
            field.best(text[a:b], [(x - a, y - a) for x, y, _ in base if a <= x < b])
    assert time.process_time() - begun < 60
