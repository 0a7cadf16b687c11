"""Repeated passages, vector codes and texts to fill in, against brute force. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from cellarlab.llm import infill, repeats, vector_codes

ODD = ["", None, "a", "\n", "\n\n\nx", "é̂x ﬁ\nÅ 日本\n", "\x00a\x00" * 60, "a" * 700, "ab" * 200, "<P> a\nb", "x\n<M>"]


def frame(spark, rows):
    """Texts with ids, and columns whose names clash with those that operators make."""
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "doc_id long, text string, place string, start int, n int")


def brute_removal(rows, length):
    """Rows in the order of their turn; bytes that a passage covers which started earlier are removed."""
    seen, out = set(), []
    for doc_id, text in rows:
        raw = (text or "").encode()
        covered = np.zeros(len(raw), bool)
        for i in range(len(raw) - length + 1):
            if raw[i:i + length] in seen:
                covered[i:i + length] = True
            seen.add(raw[i:i + length])
        edges = np.flatnonzero(np.diff(covered.astype(int), prepend=0, append=0))
        out.append((doc_id, len(raw), [(int(a), int(b)) for a, b in edges.reshape(-1, 2)], bytes(np.frombuffer(raw, np.uint8)[~covered])))
    return out


def removal(spark, rows, **options):
    got = repeats.remove_repeats(frame(spark, rows), **options).collect()
    return [(r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in got]


def order(rows):
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def documents():
    random = np.random.default_rng(3)
    words = [f"wörd{i} " for i in range(50)]
    passages = ["".join(random.choice(words, 40)) for _ in range(4)]
    texts = ["".join(random.choice(words, random.integers(0, 30))) + passages[i % 4][random.integers(0, 30):] + "".join(random.choice(words, random.integers(0, 30)))
             for i in range(120)]
    texts += [texts[3], texts[3], passages[0] + passages[0], *ODD]
    return [(int(i), t) for i, t in zip(random.permutation(len(texts)), texts, strict=True)]


@pytest.mark.parametrize("options", [{}, {"largest_group": 3}])
def test_repeats_are_removed_but_for_their_first_occurrence(spark, documents, options):
    assert order(removal(spark, documents, **options)) == order(brute_removal(sorted(documents), 100))


def test_passages_of_very_many_documents(spark):
    notice = "This notice stands in every document and says the same to all who read it, line by line and word by word."
    rows = [(i, f"{i * 7919} {notice} {i * 104729}") for i in range(3000)]
    assert order(removal(spark, rows)) == order(brute_removal(rows, 100))


def test_documents_without_an_id_come_last_and_repeated_rows_are_one(spark):
    text = "".join(chr(97 + i * i % 26) + str(i) for i in range(80))
    got = removal(spark, [(None, text), (7, text), (7, text), (9, text + "end")])
    raw = text.encode()
    assert order(got) == order([(None, len(raw), [(0, len(raw))], b""), *[(7, len(raw), [], raw)] * 2, (9, len(raw) + 3, [(0, len(raw))], b"end")])
    assert removal(spark, []) == []


def brute_codes(rows):
    sound = sorted((r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    cells = np.floor(np.array([r[1] for r in sound], np.float32).astype(float) * 1024).astype(int).reshape(len(sound), 4, -1)
    codes, errors, books = [], 0, []
    for part in range(4):
        points, book = cells[:, part], cells[:256, part].copy()
        for step in range(5):
            apart = ((points[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = apart.argmin(axis=1)
            if step < 4:
                for entry in set(nearest.tolist()):
                    book[entry] = points[nearest == entry].sum(axis=0) // (nearest == entry).sum()
        codes.append(nearest)
        errors = errors + apart.min(axis=1)
        books.append(book)
    return {r[0]: ("".join(f"{c[i]:02x}" for c in codes), int(errors[i])) for i, r in enumerate(sound)}, np.array(books)


def test_vector_codes(spark):
    random = np.random.default_rng(8)
    rows = [(2**60 + i, random.integers(-9, 9, 8).astype(float).tolist() if i % 3 else random.normal(0, 1, 8).tolist(), i % 4 or None) for i in range(600)]
    rows += [(1, None, 1), (2, [1.0, None] * 4, 2), (3, [float("nan")] * 8, 2), (4, [float("inf")] * 8, None), (2**61, rows[5][1], 1)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int, error int").repartition(5)
    kept = vector_codes.integer_vectors(table)
    books = vector_codes.fit_codebooks(kept)
    expected, expected_books = brute_codes(rows)
    assert (books == expected_books).all()
    got = vector_codes.encode_vectors(kept, books).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == expected and len(got) == len(expected)
    assert {r.vec_id: r.label for r in got} == {r[0]: r[2] for r in rows if r[0] in expected}


def test_vector_codes_of_a_table(spark, tmp_path):
    schema = "vec_id long, embedding array<float>, label int"
    spark.createDataFrame([(1, [1.0] * 4, None), (2, [1.5] * 4, None), (3, None, 1)], schema).write.parquet(f"{tmp_path}/some/embeddings.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    got = vector_codes.compress_embeddings(spark, f"{tmp_path}/some").collect()
    digest = hashlib.sha256(",".join(["1024", "1536"] * 4).encode()).hexdigest()
    assert sorted(map(tuple, got)) == [(1, "00000000", 0, 0, digest), (2, "01010101", 0, 0, digest)]
    assert vector_codes.compress_embeddings(spark, f"{tmp_path}/none").collect() == []


def test_search_ends_at_the_first_of_equally_near_entries():
    book = vector_codes.Codebook(np.array([[4], [0], [0], [2], [4]]))
    assert [x.tolist() for x in book.nearest(np.array([[0], [1], [3], [9], [2]]))] == [[1, 1, 0, 0, 3], [0, 1, 1, 25, 0]]


def brute_infill(doc_id, text, rate=100):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    digest = hashlib.sha256(f"7:{'null' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(d % (len(lines) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= rate:
        return doc_id, len(lines), "plain", None, None, text or ""
    if draws[3] % 100 < 50:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("rate", [100, 40])
def test_texts_to_fill_in(spark, documents, rate):
    random = np.random.default_rng(2)
    shared = "\n".join("ü" * int(n) for n in random.integers(0, 90, 300))
    rows = [*documents, (None, "a\nb"), (None, "a\nb"), *[(1000 + i, "x\n" * i + shared + "\n" * (i % 2)) for i in range(20)], (2000, "".join(random.choice(list("ab\n"), 40_000)))]
    out = infill.fill_in_middle(frame(spark, rows), rate=rate)
    got = out.withColumn("text", infill.restored(out["output"], out["form"])).collect()
    assert order(tuple(r)[:-1] for r in got) == order(brute_infill(*r, rate) for r in rows)
    assert order((r.doc_id, r.text) for r in got) == order((i, t or "") for i, t in rows)


def test_chunks_depend_on_content_alone():
    text = np.random.default_rng(1).integers(0, 256, 200_000).astype(np.uint8).tobytes()
    borders, moved = infill.chunk_borders(text), infill.chunk_borders(b"begin" * 7 + text)
    assert 20 < len(borders) and {x + 35 for x in borders[1:]} <= set(moved)
