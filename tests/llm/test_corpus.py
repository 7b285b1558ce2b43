"""Text operators on small rows built here.  All personal data, keys and insults in them are made up."""

from __future__ import annotations

import math
import os
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from churnlift.llm import (common, decontamination, jaccard, language, licenses, lm, pieces, pii, quality, toxicity,
                           webpages)

# Null, empty, blank, very long and repeated rows, and extra columns named like the operators' own.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "x" * 100_000), (5, "é𝔸 one two"), (5, "é𝔸 one two"), (6, "a b " * 20_000)]


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", "s", 0, "score", "spans") for i, text in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, "
                                 "score string, spans string")


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD).persist()


@pytest.fixture(scope="module")
def none(spark):
    return documents(spark, [])


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_misspelt_notices_are_found_and_located(spark, odd, none):
    for other in ("under the MPL license", "under the cache license"):
        assert licenses.license_report(documents(spark, [(1, other)])).first()["labels"] == ""
    text = "é Licensed undr the Apache Licence! CC-BY. All rights reserved"
    row = licenses.license_report(documents(spark, [(1, text)])).first()
    assert (row["n_base"], row["first_word"], row["last_word"]) == (2, 6, 8)
    assert row["base_labels"] == "cc-by,reserved" and row["labels"] == "apache,cc-by,reserved"
    apache = next(m for m in row["matches"] if m["label"] == "apache")
    assert text[apache["start"]:apache["end"]] == "undr the Apache Licence" and apache["edits"] == 2
    assert licenses.license_report(odd).count() == len(ODD) and licenses.license_report(none).count() == 0


STRICT = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
          "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
          "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def strict_spans(text):
    for kind, pattern in STRICT.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
                    "phone": 9 <= len(digits) <= 15}[kind]:
                yield m.start(), list(STRICT).index(kind), m.end(), kind


def test_strict_personal_data_equals_a_plain_search(spark, odd, none):
    texts = ["a@b.com_x@y.com.@z.com 1.2.3.4.5.6.7.8 300.1.2.3.4 001.2.3.4", "𝔸 4111 1111 1111 1111 12/25",
             "+1 (521) 555-6210. +49 30 1234567-", "x@y@z.com b@c..com", "4111111111111111-5 4111-1111-1111-1111"]
    found = by_id(pii.find_pii(documents(spark, list(enumerate(texts))), {}))
    for i, text in enumerate(texts):
        assert [tuple(s) for s in found[i]["strict"]] == sorted(strict_spans(text)), text
    assert pii.pii_report(odd).count() == len(ODD) and pii.pii_report(none).count() == 0


def test_votes_teach_the_classifier_to_find_keys(spark):
    key = "0123456789abcdef0123456789abcdef01234567"
    rows = [(i, f'token = "{key}" and thing{i:012d}') for i in range(30)]
    row = pii.find_pii(documents(spark, rows)).withColumn("text", pii.mask()).first()
    assert row["text"].startswith('token = "<SECRET>" and thing')


def test_numbers_after_words_and_long_keys_are_masked(spark):
    key = "aB3_dE6-" * 40
    rows = [(i, f"please call 415-555-01{i:02d} with token {key} and thing{i:012d}") for i in range(30)]
    row = pii.find_pii(documents(spark, rows)).withColumn("text", pii.mask()).first()
    assert row["text"].startswith("please call <PHONE> with token <SECRET> and thing")


def test_quality_limits_follow_the_group(spark, odd, none):
    good = [(i, " ".join(f"word{j}" for j in range(i, i + 80))) for i in range(300)]
    noisy = [(1000, " ".join(f"w{j}###" for j in range(80)))]
    report = by_id(quality.quality_report(documents(spark, good + noisy)))
    assert all(report[i]["kept"] for i, _ in good)
    assert not report[1000]["kept"] and not report[1000]["base_failed"]
    assert quality.measure("a b c\na b c\né #\n".encode()) == {
        "n_words": 8, "word_chars": 8, "n_symbols": 1, "n_lines": 3, "n_dup_lines": 1, "n_repeat_words": 6, "n_capitals": 0}
    lines = [" ".join(f"line{i}word{j}" for j in range(20)) for i in range(5)]
    repeated = documents(spark, [*good, (1001, "\n".join([*lines, *["read more"] * 4]))])
    row = by_id(quality.quality_report(repeated))[1001]
    assert row["dup_line_ratio"] == pytest.approx(3 / 9) and not row["base_failed"] and not row["kept"]
    assert quality.quality_report(odd).count() == len(ODD) and quality.quality_report(none).count() == 0


def test_languages_are_told_apart(spark, odd, none):
    words = {"en": "the house and this thing with that", "de": "das haus und dieses ding für größe"}
    rows = [(i, words[lang], lang) for i, lang in enumerate(["en", "de"] * 20)]
    model = language.LanguageModel.fit(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    found = by_id(language.identify_language(documents(spark, [(1, "with this house"), (2, "für das ding"), (3, "12 +"),
                                                               (4, None)]), model))
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert language.identify_language(odd, model).count() == len(ODD)
    empty = language.LanguageModel.fit(none)
    assert {r["lang_pred"] for r in language.identify_language(odd, empty).collect()} == {"und"}


def test_page_text_leaves_out_the_frame(spark):
    page = ("<html><body><nav><a>Menu</a></nav><div class='cookie-notice'>Accept</div><div class='post x12'><h1>A &amp; B"
            "</h1><p>First\n  part<br>more<p>Second &lt;b&gt;<script>var a='</p>';</script></div>"
            "<div id=comments><p>Reader comment that is rather long, longer than all</div><footer>(c)</footer>")
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "no host", ""), (4, "http://a.example/2", "<p cla")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r["page_id"]: r["text"] for r in webpages.extract_pages(pages).collect()}
    assert found == {1: "A & B\n\nFirst part more\n\nSecond <b>", 2: "", 3: "", 4: ""}
    assert webpages.extract_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("wrapper", [
    "body class='single-post right-sidebar'", "div class='content-with-sidebar'", "article class='post category-social'",
    "div class='post has-comments'"])
def test_page_wrappers_are_never_skipped(wrapper):
    text = "The article itself, which is all that this page is about."
    page = (f"<{wrapper}><div class=text><p>{text}</div><div class=sidebar>Other news</div>"
            f"<div class=comments><p>{'A reader has much to say. ' * 9}</div></{wrapper.split()[0]}>")
    assert webpages.extract(page.encode(), []) == text


@pytest.mark.parametrize("page", [
    "<body><article><h1>Title</h1><p>Lead</p><section>{}</section></article><div>Imprint</div></body>",
    "<body><div class=page><h1>Title</h1><div class=lead>Lead</div><div class=text>{}</div></div><div>Imprint</div></body>"])
def test_articles_in_several_containers_stay_whole(spark, page):
    rows = [(i, "http://a.example/", page.format(f"Long text {i}. " * 20)) for i in range(3)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r["page_id"]: r["text"] for r in webpages.extract_pages(pages).collect()}
    assert found == {i: "Title\n\nLead\n\n" + (f"Long text {i}. " * 20).strip() for i in range(3)}


def test_toxic_examples_decide_the_score(spark, odd, none):
    rows = [(i, f"plain words here {i}" + (" rotten fool" if i % 4 == 0 else "")) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id bigint, toxic int")
    index = toxicity.fit_examples(documents(spark, rows), labels)
    found = by_id(toxicity.score_toxicity(documents(spark, [(1, "you rotten fool"), (2, "plain words"), (3, None)]), index))
    assert found[1]["score"] > 0.9 and found[2]["score"] < 0.2 and found[3]["score"] < 0.2 and found[1]["evidence"]
    assert toxicity.score_toxicity(odd, toxicity.fit_examples(none, labels)).count() == len(ODD)


def test_pieces_equal_the_tokenizers_own(spark, odd, none):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    texts = ["Hello  world", " leading", "a▁b", "\n\nx\t1", "𝔸é" * 50, "aaaaaaaaaaaaaaaaaaa", "Ünïcödé, naïve."]
    tokenizer = pieces.PieceTokenizer.load(pieces.default_model())
    for text in texts:
        ids = tokenizer.encode(text)
        assert list(ids) == library.encode(text) and tokenizer.decode(ids) == text.replace("▁", " ")
    assert all(r["decoded"] == (r["text"] or "") for r in pieces.encode_texts(odd).collect())
    assert pieces.encode_texts(none).count() == 0


def test_unigram_pieces_take_the_best_sum():
    vocabulary = [("a", -1.5), ("b", -2.5), ("ab", -3.2), ("aba", -9.5), ("▁", -1.0), ("ba", -3.0)]
    found = pieces.PieceTokenizer(vocabulary, {}, 99).encode("abac")
    assert list(found) == [4, 0, 5, 99]     # a + ba beats ab + a; c is unknown


def test_word_scores_equal_plain_sums(spark, odd, none):
    rows = [(i, f"the cat number{i} sat on the mat") for i in range(40)] + ODD
    docs = documents(spark, rows)
    model = lm.fit(docs.filter("doc_id < 30"))
    tokens = [(i, [*(t or "").encode().lower().split(), b""]) for i, t in rows]
    counts = Counter(w for i, words in tokens if i < 30 for w in words)
    scale = math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    found = by_id(lm.score_texts(docs, model))
    for i, words in tokens[:-len(ODD)]:
        if i > 6:
            assert found[i]["base_score"] == pytest.approx(sum(math.log10(counts[w] + 0.5) - scale for w in words))
            assert found[i]["n_known"] == sum(counts[w] > 0 for w in words)
    assert (10 ** model.log_prob).sum(axis=1) == pytest.approx(1)
    # Over all known words and one unknown word of every class, the probabilities after any context add up to one.
    shares = Counter()
    for word, n in counts.items():
        shares[int(model.classes[model.words.places([word])[0]])] += n + 0.5
    for c, total in shares.items():
        assert (total + 0.5) / 10 ** model.shares[c] == pytest.approx(1)
    assert lm.score_texts(odd, lm.fit(none)).count() == len(ODD)


def test_leaked_items_are_found_wherever_they_stand(spark, odd, none):
    items = [(i, " ".join(f"w{(i * 37 + j) % 900}" for j in range(20 + i))) for i in range(30)]
    benchmark = spark.createDataFrame([*items, (90, None), (91, "")], "item_id bigint, text string")
    noise = [f"n{j}" for j in range(500)]
    rows = [(i, " ".join([*noise[:i * 11], text.upper() + ".", *noise[i * 11:]])) for i, text in items]
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(documents(spark, rows), benchmark).collect()}
    assert {(i, i) for i, _ in items} <= found
    assert decontamination.find_leaks(odd, benchmark).count() == 0
    assert decontamination.find_leaks(odd, benchmark.limit(0)).count() == 0


def test_leaks_with_short_answers_are_found(spark):
    items = [(1, "What is the capital of France? Paris"), (2, "Who wrote the novel Emma? Jane Austen"), (3, "one small step")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = [*items, (4, "What is the capital of France? Lyon"), (5, "Who wrote the novel Emma? Austen, not Jane")]
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(documents(spark, rows), benchmark).collect()}
    assert found == {(1, 1), (2, 2), (3, 3)}


def test_other_items_do_not_change_what_counts_as_leaked(spark, monkeypatch):
    short = "which of the two rivers is the longer one in the north? it is the first of the two"
    items = [(1, short), *((i, " ".join(f"w{i * 7 + j}" for j in range(20))) for i in range(2, 30)),
             (99, " ".join(f"long{j}" for j in range(3000)))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    # The short item's word triples, each far from the next.
    apart = short.replace("?", "").split()
    scattered = " ".join(" ".join([*apart[j:j + 3], *(f"n{j}x{k}" for k in range(150))]) for j in range(len(apart)))
    docs = documents(spark, [(1, scattered), (2, scattered + " " + short), (3, items[-1][1]), (4, items[7][1])])

    def found():
        return {(r["doc_id"], r["item_id"]): r["score"] for r in decontamination.find_leaks(docs, benchmark).collect()}

    whole = found()
    assert set(whole) == {(2, 1), (3, 99), (4, 8)}
    monkeypatch.setattr(decontamination, "MAX_ITEMS", 8)
    assert found() == pytest.approx(whole)


@pytest.mark.parametrize("sizes", [(3, 4), (140, 150), (600, 700), (9000, 9500)])
def test_sketches_never_rule_out_a_link(sizes):
    random = np.random.default_rng(5)
    values = np.unique(random.integers(0, 1 << 63, sizes[1], np.uint64))
    a, b = values[:sizes[0]], values[sizes[0] // 20:]
    left, right = jaccard._folded([jaccard.sketch(a), jaccard.sketch(b)])
    assert np.bitwise_count(left ^ right).sum() <= len(np.setxor1d(a, b))


def test_sets_of_a_common_signature_meet_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "MEETING", 20)
    group = {i: 0 if i < 250 else i for i in range(300)}
    placed = spark.createDataFrame([(7, i, g) for i, g in group.items()] + [(8, 1, 0), (8, 299, 299), (9, 1, 0), (9, 2, 0)],
                                   "sign bigint, set_id bigint, grouped bigint")
    tasks = {}
    for row in jaccard._meetings(placed, 1).collect():
        tasks.setdefault((row["bucket"], row["sign"]), set()).add(row["set_id"])
    assert max(map(len, tasks.values())) < 80 and tasks.pop((0, 8)) == {1, 299}
    met = {(a, b) for sets in tasks.values() for a in sets for b in sets}
    assert all((a, b) in met for a in group for b in group if group[a] != group[b])


@pytest.mark.parametrize("meeting", [4000, 3])
def test_near_copies_equal_brute_force(spark, odd, none, monkeypatch, meeting):
    monkeypatch.setattr(jaccard, "MEETING", meeting)
    words = [f"w{j * j % 997}" for j in range(400)]
    rows = [(i, " ".join([*words[:i % 9 * 3], f"edit{i}", *words[i % 9 * 3 + 1:40 + i % 5 * 60]])) for i in range(10, 60)]
    rows += ODD
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = jaccard.link_documents(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert jaccard.link_documents(none).count() == 0


def test_jobs_run_on_the_small_tables(spark, tiny_dir):
    from corpus_pipeline import run
    result = run(spark, tiny_dir)
    assert result.columns == ["doc_id", "n_tokens", "token_ids"] and result.count() > 0
    assert result.agg(F.min("n_tokens")).first()[0] > 0 and os.path.isdir(tiny_dir)


def test_items_of_few_words_match_whole_texts_only(spark):
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "New York")], "item_id bigint, text string")
    rows = [(1, "yes!"), (2, "Yes, we went to New York"), (3, "new york")]
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(documents(spark, rows), benchmark).collect()}
    assert found == {(1, 1), (3, 2)}


@pytest.mark.parametrize("page, text", [
    ("<article><p>Read <span class='ad'>Buy <span>now</span></span>this.</p></article>", "Read this."),
    ("<article><p>Read <span class='ad'>Buy now</p><p>this.</article>", "Read\n\nthis."),
    ("<article><h1 class='page-header'>Title</h1><section id='related-work'>Others did it.</section></article>",
     "Title\n\nOthers did it."),
    ("<main><table><tr><td>a<td>b<tr><td>c</table><p>End</main>", "a\n\nb\n\nc\n\nEnd")])
def test_adverts_go_and_the_rest_of_the_article_stays(page, text):
    assert webpages.extract(page.encode(), []) == text


@pytest.mark.parametrize("tag", ["td", "div", "span", "b class=ad"])
def test_pages_of_unclosed_elements_need_little_memory(tag):
    tracemalloc.start()
    found = webpages.blocks(f"<{tag}>x" * 100_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == {"td": 100_000, "div": 100_000, "span": 1}.get(tag, 0) and peak < 1e8


def test_word_order_makes_held_out_texts_likelier(spark):
    rng = np.random.default_rng(3)
    kinds = [[f"{start}{i}" for i in range(300)] for start in ("noun", "verb", "name")]
    rows = [(i, " ".join(str(rng.choice(kinds[j % 3])) for j in range(60))) for i in range(600)]
    docs = documents(spark, rows)
    found = lm.score_texts(docs.filter("doc_id >= 500"), lm.fit(docs.filter("doc_id < 500"))).agg(
        F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (found[0] - found[1]) / found[2] > 0.2      # 0.477, log10(3), at most


def test_nearest_examples_equal_a_full_comparison_over_many_blocks():
    rng = np.random.default_rng(8)
    weights = {f"w{i}".encode(): (i, w) for i, w in enumerate(rng.random(400) ** 4 + 0.01)}
    texts = [" ".join(f"w{int(400 * rng.random() ** 3)}" for _ in range(rng.integers(0, 40))).encode() for _ in range(3000)]
    vectors = [toxicity.vector(text, weights) for text in texts]
    ids = rng.permutation(3000)
    index = toxicity.ExampleIndex(weights, ids, ids % 2, vectors)
    dense = np.zeros((3000, 400))
    for row, (terms, values) in zip(dense, vectors):
        row[terms] = values / max(1e-12, np.sqrt((values ** 2).sum()))
    for i in range(0, 3000, 20):
        cosines = (dense @ dense[i]).round(9)
        expected = [ids[j] for j in np.lexsort((ids, -cosines))[:25] if cosines[j] > 0]
        assert list(index.ids[index.nearest(*vectors[i])[0]]) == expected
    # Texts that are scored together get the scores that they get alone.
    some = [b"", *texts[:2 * toxicity.BATCH]]
    together = index.score(some)
    assert len(together) == len(some)
    for text, found in zip(some, together):
        alone = index.score([text])[0]
        assert found["score"] == pytest.approx(alone["score"], abs=1e-12)
        assert [e["doc_id"] for e in found["evidence"]] == [e["doc_id"] for e in alone["evidence"]]


def test_long_texts_take_time_in_proportion():
    line = "All rights reserved, é @x under the mit licence of somebody else entirely.\n"

    def seconds(repeats):
        data = (line * repeats).encode()
        start = time.process_time()
        found = licenses.find_notices(data, licenses.PHRASES, licenses.NOTICES)
        assert len(found["matches"]) == 2 * repeats
        last = [m for m in found["matches"] if m["exact"]][-1]
        assert last["start"] == len(line) * (repeats - 1)
        return time.process_time() - start

    seconds(100)
    assert seconds(8000) < 4 * 2 * max(seconds(4000), 0.05)


def test_ngrams_of_long_texts_are_counted_whole(monkeypatch):
    text = "Größe und das Haus 12 " * 40
    buckets, counts = language.ngram_counts(text)
    monkeypatch.setattr(language, "PIECE", 7)
    again = language.ngram_counts(text)
    assert (buckets == again[0]).all() and (counts == again[1]).all()
    assert counts.sum() == 3 * (len(text) + 2) - 3


def test_personal_data_is_placed_right_in_texts_with_many_matches(spark):
    text = "".join(f"é write to user{i}@example.com or +1 (521) 555-{i:04d}\n" for i in range(1500))
    row = pii.find_pii(documents(spark, [(1, text)]), {}).first()
    assert [tuple(s) for s in row["strict"]] == sorted(strict_spans(text))


def test_quality_limits_are_as_wide_as_the_group(spark):
    """The same long words are far out where texts are alike, and usual where they differ."""
    def text(size):
        return " ".join(f"{j:02d}".ljust(size, "x") for j in range(60))

    rows = [(i, text(5), "en", "alike") for i in range(1500)]
    rows += [(2000 + i, text(4 + i % 8), "en", "mixed") for i in range(1500)]
    rows += [(5000, text(10), "en", "alike"), (5001, text(10), "en", "mixed")]
    report = by_id(quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert [i for i, row in report.items() if not row["kept"]] == [5000]


def test_memory_does_not_grow_with_the_texts_of_a_batch():
    """The words of a whole batch never exist as Python objects at the same time."""
    words = lm.Words([lm.END, b"a"], [b"b"])

    def peaks(n):
        texts = pa.array([b"a b c d " * 25] * n, pa.binary())
        found = []
        for run in (lambda: list(lm._surroundings(words)(iter([pa.record_batch([texts], names=["text"])]))),
                    lambda: common.map_texts(lm.tokens, pa.list_(pa.binary()), texts)):
            tracemalloc.start()
            run()
            found.append(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()
        return found

    assert all(many < 2 * few for few, many in zip(peaks(256), peaks(2560)))
