"""The corpus operators against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
from collections import Counter
from urllib.parse import unquote, urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from tallygate.llm import lines, main_text, ppm, pseudonyms, repeats, storage, suffixes
from tallygate.llm.components import connected_components
from tallygate.llm.decontamination import benchmark_leaks
from tallygate.llm.mixing import mixing_rates
from tallygate.llm.near_duplicates import near_duplicates
from tallygate.llm.quality import quality_rules, text_measures
from tallygate.llm.substrings import remove_repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, part int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("aeioubcdfgklmnprst") for _ in range(draw.randint(2, 9))) for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Copies, edits, shared passages, repeats inside a text, odd white space, empty, null and long texts."""
    base, other, shared = invented(1, 300), invented(2, 90), invented(3, 70)
    edited = base[:100] + ["changed"] + base[101:]
    return [
        " ".join(base), " ".join(base), " ".join(edited), None, "", " \n\t ", "one", "One", "two words", "one\x0btwo\x1cthree four",
        " ".join(other[:40] + shared + other[40:]), "\n".join(shared) + " end", " ".join(shared + other[:30] + shared), "ab " * 200,
        " ".join(invented(4, 9000)), "é漢字 " * 40 + " ".join(shared), " ".join(other[:60]) + "\n" + " ".join(other[:60]),
    ]


@pytest.fixture(scope="module")
def documents(spark):
    """Text columns beside columns whose names the operators use themselves."""
    rows = [(i * 3, t, "en" if i % 4 else None, None, None, "x", i) for i, t in enumerate(odd_texts())]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(documents):
    return {r.doc_id: r.text or "" for r in documents.collect()}


def test_text_measures(documents, texts):
    got = {r.doc_id: r for r in text_measures(documents).collect()}
    for i, text in texts.items():
        words, full = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[p : p + 8]) for p in range(len(words) - 7))
        repeated = {q for p in range(len(words) - 7) if windows[tuple(words[p : p + 8])] > 1 for q in range(p, p + 8)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want


def test_quality_rules_reject_bad_and_bound_false_rejection(spark):
    """2,000 good texts, a few with symbols, and 400 bad ones full of them."""
    text = lambda i: " ".join(w + ("#" if i >= 2000 or i % 500 == 0 else "") for w in invented(i, 30))
    docs = spark.createDataFrame([(i, text(i), "en") for i in range(2400)], "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") < 2000).cast("int").alias("quality"))
    kept = {r.doc_id for r in quality_rules(docs, labels).where("kept").collect()}
    assert not [i for i in kept if i >= 2000] and len(kept) >= 0.95 * 2000
    unlabelled = quality_rules(docs, labels.limit(0))
    assert unlabelled.where("kept").count() == 2400


def labelled_texts(spark):
    """Good texts, bad ones full of symbols, and three without a word; (documents, labels)."""
    text = lambda i: " ".join(w + ("#" if i >= 2000 else "") for w in invented(i, 30))
    rows = [(i, text(i), "en") for i in range(2400)] + [(2400, "", "en"), (2401, " \n\t", "en"), (2402, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return docs, docs.select("doc_id", (F.col("doc_id") < 2000).cast("int").alias("quality"))


def test_quality_rules_measure_texts_without_words(spark):
    docs, labels = labelled_texts(spark)
    got = quality_rules(docs, labels).where("doc_id >= 2400").orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed, r.kept) for r in got] == [
        (i, 0, 0, 0, 0, 0, True, False) for i in (2400, 2401, 2402)
    ]


def near_duplicate_groups(texts: dict[int, str]) -> dict[int, tuple[int, int, bool]]:
    """Number of two-word shingles, smallest id of the group, and whether it is the row's own, from all pairs."""
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]))[::-1]
                group = {k: new if v == old else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates(documents, texts):
    got = near_duplicates(documents, 2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == near_duplicate_groups(texts)


def test_large_group_of_texts_close_to_the_threshold(spark):
    """Variants of one text, some of which resemble only few others enough."""
    draw, base = random.Random(5), invented(8, 150)
    texts = {i: " ".join("x" + str(draw.random()) if draw.random() < draw.choice([0.02, 0.05, 0.08]) else w for w in base) for i in range(250)}
    got = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 2).collect()
    want = near_duplicate_groups(texts)
    assert 3 < len({component for _, component, _ in want.values()}) < 200
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == want


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(7, 7), (None, 3), (90, 80)], "u long, v long")
    assert {(r.node, r.component) for r in connected_components(edges).collect()} == {(i, 0) for i in range(41)} | {(80, 80), (90, 80)}


def test_repeated_passages(documents, texts):
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        words = [w.decode() for w in text.encode().split()]
        gone = [False] * len(words)
        for p in range(len(words) - 19):
            key = tuple(words[p : p + 20])
            gone[p : p + 20] = [True] * 20 if key in seen else gone[p : p + 20]
            seen.add(key)
        want[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    got = remove_repeated_passages(documents, 20).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == want


def test_shared_strings(documents, texts):
    first, want = {}, {}
    for i, text in sorted(texts.items()):
        data = text.encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if first.setdefault(data[p : p + 50], i) != i:
                gone[p : p + 50] = b"\x01" * 50
        kept = bytes(a for a, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(kept).hexdigest())
    got = suffixes.remove_shared_strings(documents).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want


def test_shared_strings_in_small_parts_and_shares(monkeypatch, spark, documents, texts):
    """More text makes more parts, and many equal suffixes are sorted in shares; neither changes what is removed."""
    want = {r.doc_id: r.kept_sha256 for r in suffixes.remove_shared_strings(documents).collect()}
    monkeypatch.setattr(repeats, "PART_BYTES", 4000)
    monkeypatch.setattr(suffixes, "SORTED_SUFFIXES", 20)
    monkeypatch.setattr(suffixes, "BLOCK_RUNS", 3)
    size = sum(len(t.encode()) for t in texts.values())
    assert repeats.parts(documents) == -(-size // 4000) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {r.doc_id: r.kept_sha256 for r in suffixes.remove_shared_strings(documents).collect()} == want


def test_radix_groups_are_the_equal_rows():
    digits = np.random.default_rng(0).integers(0, 3, (200, 4), dtype=np.uint64)
    rows, group = suffixes.equal_suffixes(digits)
    found = {frozenset(rows[group == g].tolist()) for g in set(group.tolist())}
    keys = [tuple(d) for d in digits.tolist()]
    assert found == {frozenset(i for i, k in enumerate(keys) if k == key) for key, n in Counter(keys).items() if n > 1}


def test_language_scores(documents, texts):
    training = documents.where("doc_id % 2 = 0")
    words = {i: t.encode().lower().split() + [None] for i, t in texts.items()}
    counts = Counter(w for i in words if i % 2 == 0 for w in words[i])
    total = sum(counts.values())
    for r in ppm.language_scores(documents, training, max_words=50).collect():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words[r.doc_id])
        assert (r.n_tokens, r.train_tokens) == (len(words[r.doc_id]), total)
        assert r.n_known == sum(counts[w] > 0 for w in words[r.doc_id]) and r.base_score == pytest.approx(base) and r.score < 0


def ppm_score(text: str, training: list[str]) -> float:
    """log10 of the probability of a text's bytes, from the counts of every context in dictionaries."""
    pad = lambda t: b"\n" * 5 + b" ".join(t.encode().lower().split()) + b"\n"
    seen: dict[bytes, Counter] = {}
    for data in map(pad, training):
        for i in range(5, len(data)):
            for order in range(6):
                seen.setdefault(data[i - order : i], Counter())[data[i]] += 1
    data, score = pad(text), 0.0
    for i in range(5, len(data)):
        coded: set[int] = set()
        for order in range(5, -1, -1):
            left = {b: n for b, n in seen.get(data[i - order : i], {}).items() if b not in coded}
            if data[i] in left:
                score += math.log10((left[data[i]] - 0.5) / sum(left.values()))
                break
            if left:
                score += math.log10(len(left) / 2 / sum(left.values()))
            coded |= set(left)
        else:
            score -= math.log10(256 - len(coded))
    return score


@pytest.mark.parametrize("max_strings", [0, 300, 1_000_000])
def test_language_scores_of_all_strings(spark, max_strings):
    """The scores do not depend on how many strings the tasks hold; a repeated row changes no other score."""
    words = invented(31, 60)
    texts = [" ".join(words[:40]), " ".join(words[20:]), " ".join(words[30:] + invented(32, 20)), "é漢 new", ""]
    rows = [*enumerate(texts), (2, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = ppm.language_scores(docs, docs.where("doc_id < 2"), max_strings=max_strings, max_words=10).collect()
    assert sorted(r.doc_id for r in got) == [0, 1, 2, 2, 3, 4]
    for r in got:
        assert r.score == pytest.approx(ppm_score(texts[r.doc_id], texts[:2]))
        assert r.n_known == sum(w in set(words[:60]) for w in texts[r.doc_id].split()) + 1


def test_ppm_probabilities_sum_to_one():
    data = np.frombuffer(" ".join(invented(5, 2000)).encode(), np.uint8)
    keys = ppm._streams(data, np.array([0, len(data)]))[0]
    contexts = np.r_[keys[:200], np.random.default_rng(1).integers(0, 1 << 48, 20, dtype=np.uint64)] & ~np.uint64(255)
    model = ppm.Model(*np.unique(keys, return_counts=True))
    every = (contexts[:, None] | np.arange(256, dtype=np.uint64)).ravel()
    assert np.allclose((10 ** model.log10(every)).reshape(-1, 256).sum(axis=1), 1, atol=1e-5)


def test_lines(spark):
    long = invented(6, 40)
    near = long[:20] + ["of"] + long[20:]
    rows = [(1, " ".join(long) + "\nshort line\n\nkeep me as I am here"), (2, "SHORT line\n" + " ".join(near) + "\nnew words stand in this one"),
            (3, " ".join(long).upper()), (4, None), (None, " ".join(long))]
    got = {r.doc_id: r.text for r in lines.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "SHORT line\nnew words stand in this one", 3: "", 4: None, None: rows[4][1]}


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_with_changed_long_words(spark):
    """Lines of 5 to 49 words, each with a copy made up with a changed letter or a replaced long word."""
    draw, pairs = random.Random(4), []
    for n in range(5, 50):
        for whole in (False, True):
            line = invented(100 + n + 50 * whole, n)
            at = draw.choice([i for i, w in enumerate(line) if len(w) > 4] or [0])
            changed = "z" * len(line[at]) if whole else "z" + line[at][1:]
            pairs.append((" ".join(line), " ".join(line[:at] + [changed] + line[at + 1 :])))
    alike = [edit_distance(a, b) <= max(len(a), len(b)) // 10 for a, b in pairs]
    rows = [(2 * i + k, text) for i, pair in enumerate(pairs) for k, text in enumerate(pair)]
    got = {r.doc_id: r.text for r in lines.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(alike) > 70 and [got[2 * i + 1] == "" for i in range(len(pairs))] == alike


def lines_with_a_common_phrase() -> list[tuple[int, str]]:
    """Pairs made up with a changed letter in every word but those of a phrase that all lines have."""
    rows = []
    for n in range(40):
        own = ["".join(invented(1000 + 10 * n + i, 9))[:14] for i in range(7)]
        rows += [(2 * n + k, " ".join(["according", "general", "conditions"] + x)) for k, x in enumerate((own, ["Z" + w[1:] for w in own]))]
    return rows


def test_lines_that_share_only_a_common_phrase(monkeypatch, spark):
    monkeypatch.setattr(lines, "PART_ROWS", 7)
    rows = lines_with_a_common_phrase()
    got = {r.doc_id: r.text for r in lines.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: "" if i % 2 else text for i, text in rows}


def test_long_lines_that_share_only_one_phrase(spark):
    """Pairs made up with a changed letter in every word but those of one phrase among many."""
    rows = []
    for n in range(30):
        own = ["".join(invented(3000 + 30 * n + i, 9))[:14] for i in range(27)]
        rows += [(2 * n, " ".join(own)), (2 * n + 1, " ".join(w if 12 <= i < 15 else "Z" + w[1:] for i, w in enumerate(own)))]
    got = {r.doc_id: r.text for r in lines.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: "" if i % 2 else text for i, text in rows}


def test_unlike_lines_leave_little_on_disk(monkeypatch, spark):
    """The word runs of all lines take about as much room as the texts, so they must be gone before lines are compared."""
    rows, files, left = [(n, " ".join(invented(9000 + n, 60))) for n in range(1500)], [], {}
    save = storage.saved

    def watched(df, name):
        left[name] = sum(os.path.getsize(f) for f in files if os.path.exists(f))
        made = save(df, name)
        files.extend(unquote(urlparse(f).path) for f in made.inputFiles())
        return made

    monkeypatch.setattr(storage, "saved", watched)
    monkeypatch.setattr(lines, "saved", watched)
    assert lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
    assert files and left["compared-lines"] < sum(len(text) for _, text in rows) / 4


def test_likeness_of_lines_is_their_edit_distance(spark):
    """Pairs made up with letters changed, added and left out, about as many as are allowed."""
    draw, pairs = random.Random(8), []
    for n in range(80):
        a = " ".join(invented(7000 + n, 12))
        b = list(a)
        for _ in range(draw.randint(len(a) // 15, len(a) // 7)):
            at = draw.randrange(len(b))
            b[at : at + 1] = draw.choice([["z"], [], ["z", b[at]]])
        pairs.append((a, " ".join("".join(b).split())))
    near = lines._within(F.col("a"), F.col("b"), 10)
    got = [r.near for r in spark.createDataFrame(pairs, "a string, b string").select(near.alias("near")).collect()]
    want = [edit_distance(a, b) <= max(len(a), len(b)) // 10 for a, b in pairs]
    assert got == want and 10 < sum(want) < 70


def test_benchmark_leaks(spark):
    item, other = invented(7, 40), invented(8, 200)
    swapped = [w if i % 9 else "other" for i, w in enumerate(item)]
    docs = [(1, " ".join(other[:50] + item + other[50:])), (2, " ".join(other[:50] + swapped)), (3, " ".join(other)), (4, " ".join(item[:9] + other)), (5, None)]
    benchmark = spark.createDataFrame([(70, " ".join(item)), (71, " ".join(item)), (72, None), (73, " ".join(other[90:94])), (74, "")], "item_id long, text string")
    got = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(1, 70), (1, 71), (1, 73), (2, 70), (2, 71), (3, 73), (4, 73)]


def test_pseudonyms_keep_format_and_links(spark):
    """Invented personal values, valid in form only."""
    values = ["+1 (017) 555-7713", "4845168114407329", "97.51.17.173", "ann.lee23@mail.example.com", "2024-02-29", "9b0b3c6a43eb78aa99cbd7049c572391"]
    untouched = ["4845168114407328", "999.1.2.3", "2023-02-30", "12345"]
    rows = [(1, " ; ".join(values + untouched)), (2, " ; ".join(values[::-1])), (3, None), (4, "")]
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    new = got[1].text.split(" ; ")
    shape = lambda x: re.sub("[a-z]", "a", re.sub("[0-9]", "0", x))
    assert new[6:] == untouched and not set(new[:6]) & set(values) and got[2].text.split(" ; ") == new[:6][::-1]
    assert [shape(a) for a in (new[0], new[1], new[3], new[4])] == [shape(a) for a in (values[0], values[1], values[3], values[4])]
    assert (got[1].n_replaced, got[3].text, got[4].text) == (6, None, "")


def test_card_numbers_between_other_numbers(spark):
    """Invented card numbers, valid in form only."""
    card, grouped = "4111111111111111", "4111 1111 1111 1111"
    around = ["%s 12/27", "order 7 %s", "12345 %s", "7 %s 12 27", "%s 10.0.0.1", "2024-02-29 %s 123", "12 34 56 78 %s 90 12 34 56", "%s %s"]
    rows = [(i, a.replace("%s", c)) for i, (a, c) in enumerate((a, c) for a in around for c in (card, grouped))]
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows + [(99, card), (98, grouped)], "doc_id long, text string"), "key").collect()}
    for i, text in rows:
        other = got[98 if grouped in text else 99].text
        want = text.replace(grouped, other).replace(card, other)
        if "10.0.0.1" in text or "2024" in text:
            assert other in got[i].text and "10.0.0.1" not in got[i].text and "2024-02-29" not in got[i].text
        else:
            assert got[i].text == want


def test_permutation_is_one_to_one(spark):
    place = lambda v, r: F.struct(v.cast("long").alias("value"), F.lit(r).cast("long").alias("radix"))
    pairs = spark.range(70).select(pseudonyms.permute(F.array(place(F.floor(F.col("id") / 10), 7), place(F.col("id") % 10, 10)), F.lit("k")).alias("p"))
    assert pairs.select(F.expr("p[0].value * 10 + p[1].value").alias("v")).distinct().where("v BETWEEN 0 AND 69").count() == 70


def test_minimum_cut_against_all_labellings():
    draw = random.Random(3)
    for _ in range(60):
        n = 7
        gain = [draw.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, draw.uniform(0, 2)) for a in range(n) for b in range(a) if draw.random() < 0.4]
        cost = lambda s: sum(g for g, k in zip(gain, s) if g > 0 and not k) - sum(g for g, k in zip(gain, s) if g < 0 and k) + sum(c for a, b, c in edges if s[a] != s[b])
        best = min(cost([m >> i & 1 for i in range(n)]) for m in range(1 << n))
        assert cost(main_text.minimum_cut(gain, edges)) == pytest.approx(best)


def test_main_text(spark):
    """Invented pages, with and without elements that name their parts."""
    story = "This is the story, told in a long and full sentence about nothing at all."
    page = ('<html><body><div class="navbar"><a href="/">Home</a></div><div id="post"><h1>A &amp; B</h1><p>%s<p>Short&nbsp;end.</div>'
            '<div class="comments"><p>%s</p></div><script>var x="</p>";</script><div id="footer">All rights.</div>')
    rows = [(1, "u", page % (story, story)), (2, "u", None), (3, None, ""), (4, "u", f"<article><p>x<b>y</b>\n z</p></article><nav>{story}</nav>"), (5, "u", "<p <<< &#x; broken")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1].endswith(f"{story} Short end.") and got[1].count(story) == 1 and "Home" not in got[1] and "rights" not in got[1]
    assert (got[2], got[3], got[4]) == ("", "", "xy z") and 5 in got


@pytest.mark.parametrize("start, end", [
    ("<form action='/'><article>", "</article></form>"), ("<div class='content with-sidebar'><article>", "</article></div>"),
    ("<article><div class='md hidden lg:block'>", "</div></article>"), ("<form><main>", "</main></form>"),
])
def test_articles_in_wrappers(start, end):
    """Invented pages whose article stands in an element named like something else."""
    story = "This is the story, told in a long and full sentence about nothing at all."
    html = f"<body>{start}<p>{story}</p>{end}<aside class='related'><article>Another story, for another day.</article></aside></body>"
    assert main_text.main_text(html, main_text.PRIOR) == story


@pytest.mark.parametrize("piece", ["<a ", "<button>", "<!", "<div hidden>", "</", "&amp"])
def test_broken_markup_takes_linear_time(piece):
    started = time.monotonic()
    main_text.blocks("<p>text</p>" + piece * (400_000 // len(piece)))
    assert time.monotonic() - started < 5


def test_mixing_reaches_its_targets(spark):
    kinds = {"a": invented(9, 50), "b": invented(10, 50)}
    rows = [(i, " ".join(random.Random(i).choices(kinds["a" if i % 4 else "b"], k=20 + i % 30))) for i in range(400)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = docs.where("doc_id < 200").select("doc_id", F.when(F.col("doc_id") % 4 == 0, "b").otherwise("a").alias("domain"))
    got = mixing_rates(docs, labelled, {"a": 0.4, "b": 0.6}).toPandas()
    share = sum(n * r * p[1] for n, r, p in zip(got.n_tokens, got.rate, got.posterior)) / got.n_tokens.sum()
    assert len(got) == 402 and share == pytest.approx(0.6, abs=0.01) and (got.rate >= 0).all()
    assert mixing_rates(docs, labelled.limit(0), {"a": 0.4, "b": 0.6}).count() == 402


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    benchmark, labels = (spark.createDataFrame([], s) for s in ("item_id long, text string", "doc_id long, quality int, domain string"))
    results = [near_duplicates(none), lines.deduplicate_lines(none), remove_repeated_passages(none), suffixes.remove_shared_strings(none),
               quality_rules(none, labels), benchmark_leaks(none, benchmark), benchmark_leaks(documents, benchmark), mixing_rates(none, labels, {"a": 1.0}),
               ppm.language_scores(none, none), pseudonyms.pseudonymise(none, "k"),
               main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string"))]
    assert [r.count() for r in results] == [0] * len(results)
