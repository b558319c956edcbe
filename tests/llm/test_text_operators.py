"""Corpus operators against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import collections
import itertools
import math
import os
import random
import re
import string
import time

import pyarrow as pa
import pytest
import xxhash

from logsignal.llm import (decontamination, html_text, line_dedup, lm_scoring, quality, repeated_spans, simhash)
from logsignal.llm.text import text_blocks
from tests.conftest import sf_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, kept string, id long"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, near copies, shared passages, repeated lines, and odd values."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéßÀZ", k=rng.randint(1, 7))) for _ in range(150)]

    def words(n):
        return rng.choices(vocabulary, k=n)

    passage, rows = words(60), {}
    for i in range(60):
        own = words(rng.randint(1, 120))
        if i % 4 == 0:
            own[len(own) // 2:len(own) // 2] = passage
        rows[i] = "".join(w + rng.choice([" ", " ", " ", "\n", "\t"]) for w in own)
    for i in range(60, 70):
        copy = rows[i - 60].split(" ")
        copy[rng.randrange(len(copy))] = "changed"
        rows[i] = " ".join(copy)
    rows |= {70: rows[3], 71: rows[3], 72: None, 73: "", 74: " \t\n", 75: "one", 76: "A a\nA a\nlonger line here\nLONGER LINE HERE ",
             77: "longer line here\n\n\n", 78: "ab" * 700, 79: "x ab " * 3000, 80: "é" * 120, 81: "\u2028 \u00a0 \u3000\u0000 *"}
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "clash", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Rows without an id, and whole rows that repeat."""
    return spark.createDataFrame([(None, "a b c d", None, None, None)] * 2 + [(5, "a b c d", "s", "k", 2)] * 2, SCHEMA)


def test_fingerprints_and_groups(documents, texts):
    def fingerprint(text):
        words = WORD.findall(lowered(text or ""))
        if not words:
            return 0
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    for pair_limit in (64, 1):
        found = {r.doc_id: (int(r.fingerprint, 16), r.component_id)
                 for r in simhash.near_duplicate_groups(documents, pair_limit=pair_limit).collect()}
        assert found == {i: (prints[i], group[i]) for i in prints}


@pytest.mark.parametrize("bits,pair_limit", [(1, 64), (1, 1), (2, 1)])
def test_links_connect_a_crowded_block(spark, bits, pair_limit):
    rng = random.Random(bits)
    prints = sorted({0x0123456789ABCDEF ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 4))) for _ in range(150)})
    links = simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "fp long"), bits, pair_limit).collect()
    assert all((r.a ^ r.b).bit_count() <= bits for r in links)

    def groups(pairs):
        label = {p: p for p in prints}
        for _ in prints:
            for a, b in pairs:
                label[a] = label[b] = min(label[a], label[b])
        return label

    close = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= bits]
    assert groups([(r.a, r.b) for r in links]) == groups(close)


def test_groups_of_rows_without_id_and_repeated_rows(odd_rows):
    found = simhash.near_duplicate_groups(odd_rows).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (5, 5), (5, 5)]
    assert simhash.one_of_each_group(odd_rows).count() == 4
    assert simhash.near_duplicate_groups(odd_rows.limit(0)).count() == 0


@pytest.mark.parametrize("batches,fan_in", [(1, 2), (4, 2), (5, 3)])
def test_repeated_lines(documents, texts, batches, fan_in):
    def key(line):
        return lowered(line.strip(" \t\n\x0b\x0c\r"))

    first = {}
    for i in sorted(texts):
        for line in (texts[i] or "").split("\n"):
            first.setdefault(key(line), i)
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(documents, batches=batches, fan_in=fan_in).collect()}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == i]
        assert (found[i].n_lines, found[i].n_dropped, found[i].kept_text) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_repeated_lines_without_ansi_mode_and_with_clashing_names(spark):
    rows = spark.createDataFrame([(1, "a long line\nb", 1, 2, 3), (2, "a long line", 4, 5, 6)], "doc_id long, text string, text_hash int, _id int, id int")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        found = line_dedup.drop_repeated_lines(rows).orderBy("doc_id").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert [tuple(r) for r in found] == [(1, "a long line\nb", 1, 2, 3, 2, 0, "a long line\nb"), (2, "a long line", 4, 5, 6, 1, 1, "")]


def test_repeated_lines_of_odd_rows(spark, odd_rows):
    assert line_dedup.drop_repeated_lines(odd_rows.limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "a line of text"), (None, "a line of text"), (1, "a line of text"), (1, "a line of text"),
                                  (1, "x\na line of text")], "doc_id long, text string")
    assert {r.n_dropped for r in line_dedup.drop_repeated_lines(rows).collect()} == {0}


@pytest.mark.parametrize("bucket_segments", [20_000, 2])
def test_repeated_spans(documents, texts, bucket_segments):
    seen, expected = set(), {}
    for i in sorted(texts):
        text = (texts[i] or "").encode()
        gone = bytearray(len(text))
        for at in range(len(text) - 99):
            window = text[at:at + 100]
            if window in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(window)
        expected[i] = bytes(b for b, g in zip(text, gone, strict=True) if not g)
    found = repeated_spans.remove_repeated_spans(documents, bucket_segments=bucket_segments).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected


def test_repeated_spans_of_odd_rows(spark, odd_rows):
    assert repeated_spans.remove_repeated_spans(odd_rows.limit(0)).count() == 0
    long = "".join(random.Random(1).choices("abcdefgh ", k=300))
    rows = spark.createDataFrame([(None, long), (None, long), (2, long), (2, long), (3, long)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, len(r.kept)) for r in repeated_spans.remove_repeated_spans(rows).collect()) == [
        (0, 300), (0, 300), (2, 300), (2, 300), (3, 0)]


@pytest.mark.parametrize("broadcast_grams", [500_000, 20, 0])
def test_language_model_scores(documents, texts, broadcast_grams):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    one = collections.Counter(w for t in words.values() for w in t)
    two = collections.Counter(p for t in words.values() for p in zip(t, t[1:], strict=False))
    found = {r.doc_id: r for r in lm_scoring.score_documents(documents, broadcast_grams=broadcast_grams).collect()}
    assert found.keys() == texts.keys()
    for i, t in words.items():
        # The counts of all other texts.
        own = collections.Counter(t), collections.Counter(zip(t, t[1:], strict=False))
        rest, score = one.total(), 0
        for a, b in zip([None, *t], t, strict=False):
            if two[a, b] > own[1][a, b]:
                score += math.log((two[a, b] - own[1][a, b]) / (one[a] - own[0][a]))
            elif one[b] > own[0][b]:
                score += math.log(0.4 * (one[b] - own[0][b]) / rest)
            else:
                score += math.log(0.4 * 0.4 / rest)
        assert found[i].n_words == len(t) and found[i].log_score == pytest.approx(score, abs=1e-6)


def test_random_text_scores_below_real_text(spark):
    rng = random.Random(1)
    stored = spark.read.parquet(os.path.join(sf_dir("sf0.01"), "documents.parquet")).select("doc_id", "text")
    noise = [(-i, " ".join("".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(200))) for i in range(1, 6)]
    scores = lm_scoring.score_documents(stored.unionByName(spark.createDataFrame(noise, stored.schema))).filter("n_words >= 50").toPandas()
    made_up = scores[scores.doc_id < 0].mean_log_score
    assert len(made_up) == 5 and (scores[scores.doc_id >= 0].mean_log_score > made_up.max()).mean() > 0.98


def test_language_model_scores_of_odd_rows(odd_rows):
    assert [(r.doc_id, r.n_words) for r in lm_scoring.score_documents(odd_rows).collect()] == [(5, 8)]
    assert lm_scoring.score_documents(odd_rows.limit(0)).count() == 0


def test_text_counts(documents, texts):
    found = {r.doc_id: r for r in quality.score_quality(documents, quality.QualityModel()).collect()}
    for i, text in texts.items():
        text = text or ""
        words, seen, repeated_lines = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                repeated_lines += line in seen
                seen.add(line)
        windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for k in range(3)}
        expected = [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated_lines, len(repeated)]
        assert [found[i][c] for c in quality.COUNTS] == expected
        assert found[i].base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) != found[i].kept


def test_quality_model_on_held_out_rows(spark):
    rng = random.Random(5)

    def row(i):  # invented texts: good ones of plain words, bad ones with symbols mixed in
        good = i % 2
        return i, " ".join(rng.choice(["river", "stone", "walks", "under", "light"]) + ("" if good else rng.choice("#*%"))
                           + str(rng.randrange(40)) for _ in range(80)), good

    rows = [row(i) for i in range(300)]
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q if i % 9 else None) for i, _, q in rows[:200]], "doc_id long, quality int")
    model = quality.fit_quality_model(documents, labels)
    kept = {r.doc_id for r in quality.keep_good(documents.filter("doc_id >= 200"), model).collect()}
    assert kept == {i for i, _, q in rows[200:] if q}
    assert quality.fit_quality_model(documents, labels.limit(0)).probability(0) > 0.99
    assert quality.keep_good(documents.limit(0), model).columns == ["doc_id", "text"]


def test_benchmark_overlaps(spark, documents):
    rng = random.Random(8)
    item = [f"w{rng.randrange(900)}" for _ in range(30)]
    changed = ["other" if k in (9, 20) else w.upper() for k, w in enumerate(item)]
    noise = [f"n{rng.randrange(900)}" for _ in range(200)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "too short to count"), (None, " ".join(item))],
                                      "item_id long, text string")
    rows = spark.createDataFrame([
        (1, " ".join(noise + item + noise)), (2, " ".join(noise[:7] + changed)), (3, " ".join(noise)), (4, " ".join(item[:12] + noise)),
        (5, None), (None, " ".join(item))], "doc_id long, text string")
    found = decontamination.benchmark_overlaps(rows, benchmark)
    expected = {(1, 200, 30, 30), (2, 7, 30, 28), (None, 0, 30, 30)}
    assert {(r.doc_id, r.first_word, r.n_words, r.n_equal) for r in found.collect()} == expected
    assert {r.item_id for r in found.collect()} == {1, None}
    sliced = decontamination.benchmark_overlaps(rows, benchmark, slice_words=40)
    assert sorted(map(str, sliced.collect())) == sorted(map(str, found.collect()))
    left = decontamination.remove_contaminated(rows, benchmark)
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 3, 4, 5] and left.columns == rows.columns
    assert decontamination.benchmark_overlaps(documents, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("length", range(13, 31))
def test_overlaps_with_changed_words_anywhere(length):
    item = [f"w{k}" for k in range(length)]
    index = decontamination.BenchmarkIndex([(1, " ".join(item))])
    changes = [c for n in (1, 2, 3) for c in itertools.combinations(range(length), n)]
    texts = [" ".join(["before", *("other" if k in c else w for k, w in enumerate(item)), "after"]) for c in changes]
    found = {}
    for block in text_blocks(pa.array(texts)):
        found |= {block.first_row + row: tuple(rest) for row, _, *rest in decontamination.overlaps_in(block, index, 13)}
    for row, changed in enumerate(changes):
        stretches = ((begin, begin + size) for size in range(length, 12, -1) for begin in range(length - size + 1))
        longest = next(((b, e) for b, e in stretches if b not in changed and e - 1 not in changed
                        and 5 * sum(b <= k < e for k in changed) <= e - b), None)
        if not longest and 5 * len(changed) <= length:
            longest = 0, length
        expected = longest and (1 + longest[0], longest[1] - longest[0],
                                sum(k not in changed for k in range(*longest)))
        assert found.get(row) == expected, changed


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href=/a>Home, page</a></li></ul></nav>%s
<footer>&copy; someone, 2020. All rights reserved, and so on.</footer></body></html>"""
ARTICLE = """<h1>Title &amp; more</h1><p>First <b>para</b>graph,\n  with &lt;tags&gt;.<p>Short.<ul><li>One item, here.<li>Two</ul>
<div class="share">Share this, now.</div><section id=comments><p>Nice one, thanks. I liked it.</p></section>"""
EXPECTED = "Title & more\nFirst paragraph, with <tags>.\nShort.\nOne item, here.\nTwo"


@pytest.mark.parametrize("page,text", [
    (PAGE % f"<article>{ARTICLE}</article><aside>Other, things.</aside>", EXPECTED),
    (PAGE % f"<div class=story>{ARTICLE}</div><div class='ad box'>Buy, now.</div>", EXPECTED),
    (None, ""), ("", ""), ("<p>a &am", "a &am"), ("plain, text", "plain, text"), ("<script>x", ""), ("</p></b><p>x</i> y", "x y"),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("around", [
    "<article>%s</article>", "<main>%s</main>", "<div>%s</div>", "<div class='page has-sidebar comments-open'><article>%s</article></div>",
    "<div id=no-sidebar>%s</div>"])
@pytest.mark.parametrize("paragraphs", [1, 3, 40])
def test_text_around_a_long_section_stays(around, paragraphs):
    texts = ["Title", "A lead, as long as any other paragraph here.", *["One more paragraph, as long as the lead is."] * paragraphs]
    section = "".join(f"<p>{t}</p>" for t in texts[2:])
    page = PAGE % around % f"<h1>{texts[0]}</h1><p>{texts[1]}</p><section>{section}</section>"
    assert html_text.main_text(page) == "\n".join(texts)


def test_short_lists_outside_the_article_go():
    links = "".join(f"<li><a href=/{i}>Page {i}</a></li>" for i in range(200))
    story = "<p>A paragraph of the story, with marks, and of some length.</p>" * 3
    found = html_text.main_text(PAGE % f"<div><ul>{links}</ul></div><div><section>{story}</section></div>")
    assert found.count("story") == 3 and "Page" not in found


STORY = "<p>A paragraph of the story, with marks, and of some length.</p>" * 3


@pytest.mark.parametrize("name", ["comment-list", "cookie-banner", "site-footer", "related-posts", "top_menu", "ad-slot"])
def test_blocks_beside_the_story_go(name):
    other = "<p>Words of someone else, with marks, and of some length too.</p>" * 4
    assert "someone" not in html_text.main_text(PAGE % f"<div>{STORY}</div><div class='box {name}'>{other}</div>")
    assert "someone" not in html_text.main_text(PAGE % f"<article>{STORY}<div id={name}>{other}</div></article>")


def test_a_menu_in_an_equal_element_goes():
    menu = "".join(f"<p><a href=/{i}>Page {i}</a></p>" for i in range(9))
    found = html_text.main_text(PAGE % f"<div><div>{menu}</div></div><div><div><div class=entry-header><h1>Title</h1></div>{STORY}</div></div>")
    assert found.count("story") == 3 and "Title" in found and "Page" not in found


@pytest.mark.parametrize("piece", ["<div>", "<div>x ", "<b>", "<b>x", "<p><b>", "<div></i>", "<ul><li>x", "</div>"])
def test_deep_nesting_takes_linear_time(piece):
    begin = time.process_time()
    html_text.main_text(piece * 20_000 + "end")
    assert time.process_time() - begin < 3


def test_extracted_pages(spark):
    assert html_text.extract_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
    pages = spark.createDataFrame([(1, "u", PAGE % "<p>Some text, here.</p>", "old"), (None, None, None, None)],
                                  "page_id long, url string, html string, text string")
    found = html_text.extract_main_text(pages)
    assert [tuple(r) for r in found.orderBy("page_id").collect()] == [(None, None, "", 0), (1, "u", "Some text, here.", 16)]
