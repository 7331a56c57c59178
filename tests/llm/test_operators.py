"""Corpus operators against brute-force versions and on odd rows: NULLs, empty texts, repeats, empty tables."""

import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quire.llm import (
    decontamination,
    host_quality,
    language_model,
    licenses,
    main_text,
    near_duplicates,
    personal_data,
    repeated_passages,
    source_mix,
    textbytes,
    toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, score string"


def words(n, seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghiklmnoprstu", k=pick.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Invented rows: NULLs, empty and repeated texts and ids, and a column that clashes with result names."""
    base = words(120, 1)
    near = base.replace(base.split()[60], "changed", 1)
    rows = [(1, base, "a", "x"), (2, near, "a", None), (3, base, None, "x"), (3, base, None, "x"), (None, None, None, None),
            (4, "", "b", ""), (5, " \n\t ", "b", ""), (6, words(3, 2), "b", ""), (7, words(90, 3), "c", ""), (None, words(60, 4), "c", "")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("operator", [
    host_quality.judge, source_mix.mix_sources, personal_data.find_personal_data, personal_data.mask_personal_data,
    repeated_passages.remove_repeated, near_duplicates.find_classes])
def test_every_row_has_a_result(spark, odd_docs, operator):
    assert operator(odd_docs).count() == odd_docs.count()
    assert operator(odd_docs.limit(0)).count() == 0


def test_words_are_found_and_hashed_alike_in_any_batch():
    texts = ["a b  c", None, "", " b c ", "éa\tb", "x" * 3000]
    data, offsets = textbytes.text_bytes(pa.array(texts))
    starts, ends, first = textbytes.find_words(data, offsets)
    found = [bytes(data[s:e]).decode() for s, e in zip(starts, ends)]
    assert found == [w for t in texts for w in WORD.findall(t or "")]
    assert np.diff(first).tolist() == [len(WORD.findall(t or "")) for t in texts]
    hashes = textbytes.hash_ranges(data, starts, ends)
    assert len(set(hashes.tolist())) == len(set(found)) and hashes[1] == hashes[3]


def test_near_duplicates_meet_in_one_class_and_one_stays(spark, odd_docs):
    classes = near_duplicates.find_classes(odd_docs).filter("doc_id < 4").collect()
    assert {(r.class_id, r.class_size) for r in classes} == {(1, 4)}
    kept = near_duplicates.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.filter("doc_id is not null").collect()) == [1, 4, 5, 6, 7]


def test_near_duplicates_are_found_among_many_similar_letters(spark):
    # Invented form letters with a similarity of 0.75; the first sixteen are pairs with one of 0.84.
    form = words(100, 1)
    letters = [(i, f"{form} {words(6, 10_000 + (i // 2 if i < 16 else i))} {words(10, 20_000 + i)}") for i in range(1000)]
    docs = spark.createDataFrame(letters, "doc_id long, text string")
    found = near_duplicates.find_classes(docs).filter("class_size > 1").collect()
    assert {(r.doc_id, r.class_id, r.class_size) for r in found} == {(i, i // 2 * 2, 2) for i in range(16)}


def test_comparing_all_pairs_at_once_finds_the_same_as_one_by_one():
    texts = pa.array(["a b " * 9, "a b " * 12, "a b " * 13, "", None, "a", *(words(40, 1) + " " + words(n, n) for n in range(1, 12))])
    row, column = np.divmod(np.arange(len(texts) ** 2), len(texts))
    alike = near_duplicates.similarities(texts.take(pa.array(row)), texts.take(pa.array(column))) >= 0.8
    assert near_duplicates.all_similar(texts, texts, 0.8).tolist() == np.stack([row, column], axis=1)[alike].tolist()


def test_dart_signatures_estimate_weighted_similarity():
    pick = np.random.default_rng(1)
    elements = pick.integers(1, 1 << 62, 400, dtype=np.uint64)
    one, other = pick.uniform(0.5, 3, 400), pick.uniform(0.5, 3, 400)
    both = near_duplicates.dart_signatures(np.tile(elements, 2), np.concatenate([one, other]), np.repeat([0, 1], 400), 3, 2000)
    assert np.mean(both[0] == both[1]) == pytest.approx(np.minimum(one, other).sum() / np.maximum(one, other).sum(), abs=0.05)
    assert not both[2].any()


def removed(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = collections.Counter(r[p : p + length] for r in raw for p in range(len(r) - length + 1))
    for r in raw:
        gone = [False] * len(r)
        for p in range(len(r) - length + 1):
            if seen[r[p : p + length]] > 1:
                gone[p : p + length] = [True] * length
        kept = bytes(b for b, g in zip(r, gone) if not g)
        yield len(r), sum(gone), sum(g and not gone[i - 1] if i else g for i, g in enumerate(gone)), kept


def test_repeated_passages_match_brute_force(spark):
    pick = random.Random(5)
    base = ["".join(pick.choices("abé ", k=400)) for _ in range(4)]
    texts = [None, "", "a" * 199, "a" * 200, "b" * 201, "ab" * 150, "c" * 700]
    texts += [pick.choice(base)[pick.randrange(200):][: pick.randint(100, 400)] + "x" * pick.randint(0, 5)
              + pick.choice(base)[: pick.randint(10, 300)] for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = repeated_passages.remove_repeated(docs).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == list(removed(texts, 200))


def test_quality_measures_match_direct_counts(spark):
    pick = random.Random(2)
    texts = [None, "", "a b c a b c", "x\nx\n \n \nx"] + [
        "".join(pick.choices(["a", "b", "cc", " ", " ", "\n", "#", "é"], k=120)) for _ in range(60)]

    def direct(text):
        found, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = collections.Counter(zip(found, found[1:], found[2:]))
        repeat = {i + k for i in range(len(found) - 2) if runs[tuple(found[i : i + 3])] > 1 for k in range(3)}
        return len(found), sum(map(len, found)), (text or "").count("#"), len(lines) - len(set(lines)), len(repeat)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = host_quality.measure(docs).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got] == list(map(direct, texts))


def test_fixed_patterns_match_plain_expressions():
    plain = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    digits = lambda t: sum(c in "0123456789" for c in t)
    valid = (lambda t: True, lambda t: all(int(p) <= 255 for p in t.split(".")), personal_data.valid_card,
             lambda t: 9 <= digits(t) <= 15)
    pick = random.Random(1)
    for _ in range(5000):
        text = "".join(pick.choices("aé@@..--+ 1234567 ()5_", k=pick.randint(1, 40)))
        expected = [(k, *m.span()) for k, p in enumerate(plain) for m in re.finditer(p, text) if valid[k](m[0])]
        assert personal_data.fixed_spans(text) == expected


def test_masking_covers_patterns_and_learnt_forms(spark):
    # Invented personal data; the card number fails its checksum.
    docs = spark.createDataFrame([("mail anna@post.example or card 9807915762804490 now, version 2.0.1",)], "text string")
    assert personal_data.mask_personal_data(docs).first()[0] == "mail [email] or card [card] now, version 2.0.1"


def test_mix_meets_targets_and_repeats_exactly(spark):
    docs = spark.createDataFrame([(i, words(20 + i % 30, i), "abc"[i % 3] if i % 9 else None) for i in range(900)],
                                 "doc_id long, text string, source string")
    mix = source_mix.mix_sources(docs)
    rows = mix.collect()
    total = sum(r.size for r in rows)
    by_source = {r.source: (r.target, sum(x.taken for x in rows if x.source == r.source), r.source_size) for r in rows}
    assert sum(t for t, _, _ in by_source.values()) == pytest.approx(total)
    assert all(abs(taken - target) <= 100 and target <= 3 * size + 1e-6 for target, taken, size in by_source.values())
    assert all(r.taken % r.size == 0 and r.taken <= 3 * r.size for r in rows)
    assert sorted(map(str, source_mix.mix_sources(docs.repartition(7)).collect())) == sorted(map(str, rows))


def test_language_model_prefers_the_order_it_has_seen(spark):
    seen = words(300, 8).split()
    docs = spark.createDataFrame([(i, " ".join(seen[i : i + 30])) for i in range(0, 270, 3)], "doc_id long, text string")
    model = language_model.train(docs)
    tests = spark.createDataFrame([(" ".join(seen[:30]),), (" ".join(sorted(seen[:30])),), (None,), ("unseen words",)], "text string")
    ordered, shuffled, empty, unknown = language_model.score(tests, model).collect()
    assert ordered.score > shuffled.score and ordered.unigram_score == pytest.approx(shuffled.unigram_score)
    assert (empty.n_tokens, unknown.n_known) == (1, 1)


def test_benchmark_items_are_found_whole_or_changed(spark, odd_docs):
    item = words(60, 11)
    changed = item.replace(item.split()[2], "other", 1)
    docs = spark.createDataFrame([(1, words(40, 12) + " " + item + " " + words(30, 13)), (2, words(50, 14) + "\n" + changed),
                                  (3, words(200, 15)), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "too short"), (None, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word) for r in decontamination.find_items(docs, items).collect()}
    assert found == {(1, 7, 40), (2, 7, 50)}  # no text has the short item
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {3, None}
    assert decontamination.find_items(docs, items.limit(0)).count() == 0


def test_repeated_and_similar_items_are_found_with_a_changed_word(spark):
    item, form = words(50, 21), words(40, 22)
    changed = " ".join("other" if i == 25 else w for i, w in enumerate(item.split()))
    letter = " ".join("other" if i == 20 else w for i, w in enumerate((form + " " + words(10, 30)).split()))
    docs = spark.createDataFrame([(1, f"{words(20, 23)} {changed} {words(20, 24)}"), (2, letter)], "doc_id long, text string")
    items = spark.createDataFrame([*((i, item) for i in range(5)), *((i, f"{form} {words(10, i)}") for i in range(30, 35))],
                                  "item_id long, text string")
    for block in (20_000, 3):  # weights do not depend on how the benchmark is cut
        found = {(r.doc_id, r.item_id, r.first_word, round(r.similarity, 2)) for r in decontamination.find_items(docs, items, block=block).collect()}
        assert {x[:3] for x in found} == {*((1, i, 20) for i in range(5)), (2, 30, 0)}
        assert {x[3] for x in found if x[0] == 1} == {0.8}


def test_texts_that_are_shortened_items_are_found(spark):
    item = words(60, 25)
    docs = spark.createDataFrame([(1, item.rpartition(" ")[0]), (2, words(40, 26)), (3, " ".join(item.split()[:4]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [(r.doc_id, r.first_word, r.n_words) for r in decontamination.find_items(docs, items).collect()] == [(1, 0, 59)]


def test_licenses_are_found_anywhere(spark, odd_docs):
    texts = [words(n, n) + ". Licensed under the Apache License, Version 2.0. " + words(9, 5) for n in range(1, 12)]
    docs = spark.createDataFrame([*enumerate(texts), (99, words(80, 3)), (None, None)], "doc_id long, text string")
    got = {(r.doc_id, r.license, r.first_word) for r in licenses.find_licenses(docs).collect()}
    assert got == {(i, "Apache-2.0", i + 1) for i in range(len(texts))}
    assert licenses.find_licenses(odd_docs).count() == 0


def test_main_text_keeps_the_article_only(spark):
    body = [words(40, k) for k in range(3)]
    page = (f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><a href='#'>Home</a></nav><div class='cookie notice'>"
            f"{words(30, 9)}</div><article><h1>Head &amp; more</h1><p>{body[0]}<br>x<p><b>{body[1]}</b></p><aside>ad</aside>"
            f"<p>{body[2]}</article><div id='comments'><p>{words(50, 8)}</p></div><footer>end</footer>")
    assert main_text.main_text(page) == "\n\n".join(["Head & more", body[0] + " x", body[1], body[2]])
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>"), (4, "plain")], "page_id long, html string")
    assert [r.text for r in main_text.extract_main_text(pages).orderBy("page_id").collect()] == ["", "", "", "plain"]


def test_main_text_keeps_all_parts_of_a_page_without_article():
    parts = [[words(40, 10 * part + k) for k in range(n)] for part, n in enumerate((6, 4))]
    divs = "".join("<div>" + "".join(f"<p>{text}</p>" for text in part) + "</div>" for part in parts)
    page = f"<body><div><a href='#'>Home</a></div><div><h1>Head</h1>{divs}</div><div><a href='#'>Next</a></div></body>"
    assert main_text.main_text(page) == "\n\n".join(["Head", *parts[0], *parts[1]])


def test_toxicity_is_learnt_from_whole_texts():
    # Invented insults, one of them with changing endings.
    pick = random.Random(4)
    texts, labels = [], []
    for i in range(900):
        text = words(60, i).split()
        if i % 3 == 0:
            text[pick.randrange(60)] = pick.choice(["grumblor", "zwixx" + pick.choice(["a", "en", "ish", "ot", "u"])])
        texts.append(" ".join(text))
        labels.append(int(i % 3 == 0))
    model = toxicity.ToxicityModel(texts[:700], labels[:700])
    scores = model.score(pa.array(texts[700:]))
    right = np.mean((scores >= 0.5) == np.array(labels[700:], bool))
    assert right > 0.9
    plain, dotted, spaced, empty = model.score(pa.array(["you grumblor", "you g.r.u.m.b.l.o.r", "you g r u m b l o r", None]))
    assert plain == pytest.approx(dotted) == pytest.approx(spaced) and plain > 0.5 > empty


def test_digest_of_no_spans_is_that_of_the_empty_string(spark):
    found = personal_data.find_personal_data(spark.createDataFrame([(None,)], "text string")).first()
    assert found.fixed_sha256 == hashlib.sha256(b"").hexdigest() and found.spans == ""


@pytest.mark.parametrize("page, text", [
    ("<p>One <![foo[x]]> two</p>", "One two"),
    ("<article><header><h1>Title</h1></header><p>Body of it.</p><div class='related-work'>More.</div></article>", "Title\n\nBody of it.\n\nMore."),
    ("<nav>menu</nav><p>Text &amp; more <!-- a", "Text & more"),
    ("<table><tr><td>a<td>b<tr><td>c</table>", "a\n\nb\n\nc"),
    ("<p>Text <a href='x", "Text"),
])
def test_malformed_pages_are_read_as_browsers_do(page, text):
    assert main_text.main_text(page) == text


def test_any_page_gives_a_text():
    parts = ["<![", "]]>", "<!", "<?", "</", "<", ">", "&#xZ;", "<td>", "<li>", "</div>", "<table>", "word", "\"", "<!--", "<script>", "<a b=c"]
    pick = random.Random(4)
    for _ in range(3000):
        main_text.main_text("".join(pick.choices(parts, k=12)))
    assert len(main_text.main_text("<table>" + "<tr><td>some words" * 50_000)) == 50_000 * 12 - 2
    assert main_text.main_text("<!--" * 100_000) == ""


def test_long_words_and_long_tables_of_numbers():
    # Invented addresses without a dot in their domain, which only the model finds.
    model = personal_data.trained_model()
    for name in ("aaa", "a" * 70):
        assert personal_data.all_spans([f"mail {name}@localhost now"], model)[0][1] == [(0, 5, 15 + len(name))]
    numbers = "12 345 " * 20_000
    assert personal_data.all_spans([numbers, "call (020) 7946 0018 now"], model) == [([], []), ([], [(3, 5, 20)])]


def test_items_are_found_by_fingerprint_as_by_comparing_every_window(spark):
    # Invented items, and documents that hold one of them with up to six words changed, removed or added.
    pick = random.Random(9)
    items = [(i, words(pick.randint(12, 70), 100 + i)) for i in range(60)]
    docs = []
    for i in range(400):
        passage = items[i % 60][1].split()
        for _ in range(pick.randint(0, 6)):
            at = pick.randrange(len(passage))
            passage[at : at + pick.randint(0, 1)] = ["new"] * pick.randint(0, 1)
        docs.append((i, f"{words(pick.randint(0, 50), i)} {' '.join(passage)} {words(pick.randint(0, 50), 500 + i)}"))

    def shingles(text):
        return [tuple(text[i : i + 5]) for i in range(len(text) - 4)]

    expected = set()
    for i, text in docs:
        own = shingles(text.split())
        for item, item_text in items:
            known = set(shingles(item_text.split()))
            if known & set(own):
                windows = [set(own[s : s + len(item_text.split()) - 4]) for s in range(max(1, len(own) - len(item_text.split()) + 5))]
                if max(len(w & known) / len(w | known) for w in windows) >= 0.8:
                    expected.add((i, item))
    found = decontamination.find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    found = {(r.doc_id, r.item_id) for r in found}
    assert found <= expected and len(expected) > 100 and len(found) >= 0.98 * len(expected)


def test_short_items_are_found_word_for_word(spark):
    docs = spark.createDataFrame([(1, "a too Short b too short"), (2, "too shorter"), (3, "yes"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(8, "Too short"), (9, "yes"), (10, words(20, 1))], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in decontamination.find_items(docs, items).collect()}
    assert found == {(1, 8, 1, 2), (3, 9, 0, 1)}
    assert decontamination.drop_contaminated(docs, items).count() == 4


@pytest.mark.parametrize("notice, license", [
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
     "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", "GPL-3.0"),
    ("# SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
    ("MIT License\n\nCopyright (c) 2020", "MIT"),
    ("Licensed under the MIT license.", "MIT"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
])
def test_common_license_notices_are_found(spark, notice, license):
    docs = spark.createDataFrame([(1, f"{words(40, 1)}\n{notice}\n{words(30, 2)}"), (2, words(50, 3))], "doc_id long, text string")
    assert [(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()] == [(1, license)]


def test_poor_documents_go_and_clashing_columns_stay(spark, odd_docs):
    docs = odd_docs.withColumn("n_words", F.lit(777)).withColumn("kept", F.lit("mine"))
    kept = host_quality.drop_poor(docs)
    judged = host_quality.judge(odd_docs).filter("kept").select("doc_id").collect()
    assert kept.columns == docs.columns and {(r.n_words, r.kept) for r in kept.collect()} == {(777, "mine")}
    assert sorted(map(str, kept.select("doc_id").collect())) == sorted(map(str, judged))
