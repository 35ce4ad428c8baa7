"""The corpus operators against plain versions of themselves, on small tables with odd rows and on the sample tables."""

from __future__ import annotations

import hashlib
import random
import re
import time
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import decontamination, graph, html, jaccard, licenses, lines, mixing, repeats, roles, topk, toxicity
from starmart.session import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS = "doc_id long, text string, source string, row string, lang string"


def words(text):
    return WORD.findall(text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_texts():
    """Texts invented for the tests: copies, near copies, shared lines and passages, nulls, empty and very long ones."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéÉXYßñ", k=rng.randint(1, 5))) for _ in range(400)]

    def prose(n):
        return "".join(w + rng.choice([" ", " ", " ", "  ", "\n", "\t"]) for w in rng.choices(vocabulary, k=n))

    passage, line = prose(60), "Subscribe NOW"
    texts = [None, "", " \n\t", "one", "One ", "two words", prose(20_000)]
    base = prose(200)
    texts += [base] * 15 + [base.upper(), base.lower()]
    for _ in range(40):
        changed = base.split(" ")
        for _ in range(rng.randint(1, 8)):
            changed[rng.randrange(len(changed))] = "new" + str(rng.randrange(999))
        texts.append(" ".join(changed))
    for i in range(60):
        text = prose(rng.randint(1, 300))
        text += passage if i % 3 == 0 else ""
        text += f"\n \t{line}\x0b\n" if i % 4 == 0 else ""
        text += f"\n{line.lower()} \n" * 2 if i < 3 else ""
        texts.append(text + prose(40))
    texts.append(passage + prose(30) + passage)
    return texts


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    return [(i, t, None if i % 7 == 0 else f"s{i % 3}", "clash", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module", params=["made up", "sample"])
def both(request, spark, rows, documents, sf001):
    """A table and its (doc_id, text) rows."""
    if request.param == "made up":
        return documents, [r[:2] for r in rows]
    sample = spark.read.parquet(f"{sf001}/documents.parquet")
    return sample, [(r.doc_id, r.text) for r in sample.select("doc_id", "text").collect()]


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_mix_meets_every_target(spark, both, nothing):
    df, texts = both
    got = mixing.mix_sources(df).collect()
    assert {r.doc_id: r.size for r in got} == {i: len(words(t)) for i, t in texts}
    sizes = defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-32-be")))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, free, budget = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        level = (budget - sum(target.values())) / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] for s in over} or {s: level * weight[s] for s in free}
        free = free - over if over else set()
    taken = Counter()
    for r in got:
        taken[r.source] += r.taken
        assert r.target == pytest.approx(target[r.source]) and r.source_size == sizes[r.source] and 0 <= r.taken <= 2 * r.size
    assert all(abs(taken[s] - target[s]) <= 1 for s in names)
    again = mixing.mix_sources(df.repartition(3)).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in got}
    assert mixing.mix_sources(nothing).count() == 0


def test_the_corpus_holds_only_what_the_mix_takes(spark):
    import corpus_pipeline
    docs = spark.createDataFrame([(i, f"word{i} " * 10, "a" if i < 100 else "b") for i in range(180)], "doc_id long, text string, source string")
    taken = {r.doc_id: r.taken for r in mixing.mix_sources(docs).collect()}
    assert 0 in taken.values()
    got = [r.taken for r in corpus_pipeline.mix(spark, docs, "").collect()]
    assert 0 not in got and sum(got) == sum(taken.values())


def near_duplicates(texts):
    """(set size, smallest id of the group) of each text by comparing all pairs."""
    sets = {}
    for i, t in texts:
        w = words((t or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    holders = defaultdict(list)
    for i, s in sets.items():
        for token in s:
            holders[token].append(i)
    shared = Counter((a, b) for h in holders.values() for a in h for b in h if a < b)
    for (a, b), n in shared.items():
        if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n) and root(a) != root(b):
            a, b = sorted((root(a), root(b)))
            group[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_ngram_groups(both, nothing):
    df, texts = both
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.ngram_groups(df).collect()}
    assert got == near_duplicates(texts)
    assert jaccard.ngram_groups(nothing).count() == 0


def test_similar_sets_meet_in_the_tokens_that_few_hold():
    rng = random.Random(5)
    similar = 0
    for _ in range(5000):
        percent, core = rng.choice([50, 75, 90]), set(rng.sample(range(80), rng.randint(1, 60)))
        small, large = sorted((sorted(core ^ set(rng.sample(range(80), rng.randint(0, 1 + len(core) // 6)))) for _ in "ab"), key=len)
        shared = set(small) & set(large)
        if not small or 100 * len(shared) < percent * len(set(small) | set(large)):
            continue
        similar += 1
        # The worst case: what the two share is held by most.
        places = np.array([k for k, token in enumerate(small) if token in shared or rng.random() < 0.5])
        holders = np.array([1000 if small[k] in shared else 2 for k in places])
        joined = places[jaccard.least_held(len(small), places, holders, percent)]
        assert {small[k] for k in joined} & set(large[:jaccard._shortest(len(large), percent)])
    assert similar > 1000


def test_a_passage_that_many_quote_is_not_joined_on():
    places = np.arange(76)
    holders = np.where(places % 4 == 3, 500, 2)
    joined = jaccard.least_held(300, places, holders, 75)
    assert joined[holders == 2].sum() > 30 and joined[holders == 500].sum() <= 2


def test_a_second_passage_that_many_of_one_home_quote_is_not_joined_on(spark):
    """Each set has 20 tokens of its home, 30 that all have, and 50 of its own; two share 40 of these."""
    rows = [(k, k, 0, 100, 20, [*range(30), *range(1000 * k, 1000 * k + 50)]) for k in range(1, 61)]
    rows += [(k, k, 0, 100, 20, [*range(30), *range(100, 140), *range(1000 * k, 1000 * k + 10)]) for k in (70, 71)]
    homes = spark.createDataFrame(rows, "row long, group long, home long, n int, held int, outside array<bigint>")
    assert [tuple(r) for r in jaccard.met_beyond_home(homes, 75).collect()] == [(71, 70)]


def test_similar_sets_of_one_home_meet_outside(spark):
    rng = random.Random(8)
    home, sets = set(range(40)), []
    for _ in range(40):
        core = set(rng.sample(range(40), rng.randint(5, 35))) | set(rng.sample(range(40, 90), rng.randint(5, 30)))
        sets += [core ^ set(rng.sample(range(100), rng.randint(0, 1 + len(core) // 7))) for _ in range(4)]
    rows = [(k, k, 0, len(x), len(x & home), sorted(x - home)) for k, x in enumerate(sets)]
    homes = spark.createDataFrame(rows, "row long, group long, home long, n int, held int, outside array<bigint>")
    similar = {frozenset((a, b)) for a, x in enumerate(sets) for b, y in enumerate(sets[:a])
               if 100 * len(x & y) >= 75 * len(x | y) and len(x & y) > min(len(x & home), len(y & home))}
    met = {frozenset(r) for r in jaccard.met_beyond_home(homes, 75).collect()}
    assert len(similar) > 50 and similar <= met


def test_few_links_are_grouped_in_few_files(spark):
    """A chain of links takes several rounds; their results aren't spread over all shuffle partitions."""
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 30)], "a long, b long")
    files = []
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(graph, "materialize", lambda df: files.append((out := materialize(df)).rdd.getNumPartitions()) or out)
            groups = graph.connected_components(links).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {tuple(r) for r in groups} == {(k, 1) for k in range(1, 31)}
    assert len(files) > 2 and set(files[1:]) == {1}


def test_versions_of_one_text_around_the_limit(spark):
    rng = random.Random(3)
    texts = []
    for family in range(3):
        # Half of the versions come from a second edition, and some lack their end.
        first = [f"{family}x{rng.randrange(400)}" for _ in range(120)]
        second = first[:70] + [f"{family}y{rng.randrange(400)}" for _ in range(50)]
        for n in range(90):
            version = list(rng.choice([first, second]))
            for _ in range(rng.randrange(8)):
                version[rng.randrange(120)] = f"edit{rng.randrange(3)}"
            texts.append((len(texts), " ".join(version[:rng.choice([120, 120, 100, 92])])))
    want = near_duplicates(texts)
    assert 10 < len({group for _, group in want.values()}) < 200
    df = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.ngram_groups(df).collect()} == want


def test_parities_differ_in_no_more_bits_than_the_sets_in_tokens():
    rng = np.random.default_rng(5)
    for size in (1, 40, 3000):
        tokens = np.unique(rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64))
        for own in (0, 1, size // 2):
            left, right = tokens[own:], tokens[:len(tokens) - own]
            bits = np.bitwise_count((jaccard.parity(left) ^ jaccard.parity(right)).view(np.uint64)).sum()
            assert bits <= len(np.setxor1d(left, right))
            assert own or bits == 0


def test_compared_texts_are_shuffled_packed():
    words = [f"w{n * n % 997}" for n in range(2000)]
    texts = pa.array([" ".join(words), None, "", "Grüße, 東京\n"])
    packed = jaccard.pack_texts(texts)
    assert jaccard.unpack_texts(packed).equals(texts)
    assert len(packed[0].as_py()) * 2 < len(texts[0].as_py())


def test_tokens_are_dealt_out_once(spark, monkeypatch):
    """The table of prefix tokens, the largest of the join, is shuffled a single time."""
    plans = []
    store = jaccard.materialize
    monkeypatch.setattr(jaccard, "materialize", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or store(df))
    jaccard.ngram_groups(spark.createDataFrame([(n, f"a b c d e f g h i {n % 2}") for n in range(4)], "doc_id long, text string"))
    found = [p for p in plans if "Generate" in p and "arrays_zip" in p]
    assert len(found) == 1 and found[0].count("Exchange") == 1


def test_only_shared_tokens_become_rows(spark, monkeypatch):
    """What one document holds alone stays packed, even if the document is given twice."""
    rows = []
    store = jaccard.materialize

    def counted(df):
        out = store(df)
        if "arrays_zip" in df._jdf.queryExecution().executedPlan().toString():
            rows.append(out.count())
        return out

    monkeypatch.setattr(jaccard, "materialize", counted)
    alone = [(n, " ".join(f"{n}w{k}" for k in range(40))) for n in range(3)]
    got = jaccard.ngram_groups(spark.createDataFrame(alone * 2, "doc_id long, text string")).collect()
    assert sorted(r.component_id for r in got) == [0, 0, 1, 1, 2, 2]
    assert rows == [0]


def test_documents_that_share_one_passage_are_not_paired(spark, monkeypatch):
    """They meet in too few tokens to be similar to anything, so no pair of them is looked at."""
    plans = []
    store = jaccard.materialize
    monkeypatch.setattr(jaccard, "materialize", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or store(df))
    passage = " ".join(f"p{k}" for k in range(6))
    texts = [(n, f"{passage} " + " ".join(f"{n}w{k}" for k in range(60))) for n in range(30)]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.ngram_groups(df).collect()} == near_duplicates(texts)
    joins = [line for p in plans for line in p.splitlines() if "Join Inner" in line and "token" in line and "at#" in line]
    assert joins and all("least(met#" in line for line in joins)


def test_shared_tokens_of_many_blocks(monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 50)
    rng = np.random.default_rng(7)
    rows, tokens = rng.integers(-40, 40, 2000), rng.integers(0, 1 << 64, 1500, dtype=np.uint64)[rng.integers(0, 1500, 2000)]
    holders = defaultdict(set)
    for row, token in zip(rows.tolist(), (tokens >> np.uint64(30)).tolist(), strict=True):
        holders[token].add(row)
    blocks = [jaccard._by_part(rows[k:k + 20], tokens[k:k + 20], np.arange(k, k + 20, dtype=np.int32), 2) for k in range(0, 2000, 20)]
    got = []
    for part in range(4):
        own = [b.filter(pa.array(b["part"].to_numpy() == part)) for b in blocks]
        for found in jaccard._shared(iter(own)):
            got += zip(*(np.concatenate([np.zeros(0, np.int64), *found[c].to_pylist()]).astype(int).tolist() for c in ("tokens", "rows")), strict=True)
    assert set(got) == {(token, row) for token, found in holders.items() if len(found) > 1 for row in found}


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_lines(both, nothing, keep_first):
    df, texts = both
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    found = Counter(k for _, t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    got = lines.drop_lines(df, lines.keep_bitmaps(df, keep_first=keep_first), into="kept").select("doc_id", "text", "kept").collect()
    assert len(got) == len(texts)
    stays = Counter()
    for r in got:
        all_lines = (r.text or "").split("\n")
        rest = [x for x in all_lines if found[key(x)] < 10]
        assert r.kept.n_lines == len(all_lines)
        if keep_first:
            kept = r.kept.text.split("\n") if r.kept.text else []
            stays.update(k for k in map(key, kept) if found[k] >= 10)
        else:
            assert r.kept.text == "\n".join(rest) and r.kept.n_dropped == len(all_lines) - len(rest)
    if keep_first:
        assert stays == {k: 1 for k, n in found.items() if n >= 10}
    assert lines.keep_bitmaps(nothing).count() == 0


def test_repeated_passages(both, nothing):
    df, texts = both
    seen = Counter()
    for _, t in texts:
        w = words(t)
        seen.update(tuple(w[k:k + 35]) for k in range(len(w) - 34))
    got = {r.doc_id: r.kept for r in repeats.remove_repeats(df, repeats.repeated_passages(df)).select("doc_id", "kept").collect()}
    for i, t in texts:
        w = words(t)
        gone = set()
        for k in range(len(w) - 34):
            if seen[tuple(w[k:k + 35])] > 1:
                gone.update(range(k, k + 35))
        assert got[i].text == " ".join(x for k, x in enumerate(w) if k not in gone), i
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
    assert repeats.repeated_passages(nothing).count() == 0


def test_long_prefixes_find_the_same_passages(documents, monkeypatch):
    plain = {r.row: sorted(r.spans) for r in repeats.repeated_passages(documents).collect()}
    monkeypatch.setattr(repeats, "GROUP_PIECES", 1)
    assert {r.row: sorted(r.spans) for r in repeats.repeated_passages(documents).collect()} == plain


def test_a_passage_between_different_words_makes_no_large_group(spark, monkeypatch):
    """Each text has words of its own on both sides of one passage."""
    monkeypatch.setattr(repeats, "GROUP_PIECES", 20)
    sizes, dealt = [], repeats.prefix_groups

    def measured(pieces, window):
        groups, single = dealt(pieces, window)
        sizes.append(groups.groupBy("prefix").count().agg({"count": "max"}).first()[0])
        return groups, single

    monkeypatch.setattr(repeats, "prefix_groups", measured)
    passage = [f"p{k}" for k in range(45)]
    texts = [" ".join([*(f"a{i}.{k}" for k in range(40)), *passage, *(f"b{i}.{k}" for k in range(40))]) for i in range(200)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = repeats.remove_repeats(df, repeats.repeated_passages(df)).select("doc_id", "kept.*").collect()
    assert all(r.n_removed == 45 and r.text == texts[r.doc_id].replace(" ".join(passage) + " ", "") for r in got)
    assert max(sizes) <= 20


def test_license_phrases(spark, both, nothing):
    df, texts = both
    notice = licenses.NOTICES["gpl"].replace("redistribute", "now redistribute")
    more = [(10_000, "Under the MIT-License! (under  the mit license) CC BY-NC, cc by nc", "s", "", ""), (10_001, notice.upper(), "s", "", ""),
            (10_002, None, None, None, None)]
    more_df = spark.createDataFrame(more, DOCS)
    texts = texts + [r[:2] for r in more]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    got = {r.doc_id: r for r in licenses.license_scan(df.select("doc_id", "text").union(more_df.select("doc_id", "text"))).collect()}
    for i, t in texts:
        w = word.findall((t or "").translate(LOWER))
        places = [(k, label) for label, phrase in licenses.PHRASES.items() for p in [phrase.split()]
                  for k in range(len(w)) if w[k:k + len(p)] == p]
        r = got[i]
        assert (r.n_words, r.n_base, r.base_labels) == (len(w), len(places), ",".join(sorted({p[1] for p in places}))), i
        assert (r.first_word, r.last_word) == (min(places)[0] if places else None, max(places)[0] if places else None)
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert got[10_001].labels == "gpl" and got[10_001].score > 0.9
    assert licenses.license_scan(nothing).count() == 0


def test_similar_licenses_are_told_apart(spark):
    commons = "This work is licensed under a Creative Commons {} 4.0 International License."
    gnu = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
           "as published by the Free Software Foundation")
    texts = {
        "cc-by": commons.format("Attribution"), "cc-by-sa": commons.format("Attribution-ShareAlike"),
        "cc-by-nc": commons.format("Attribution-NonCommercial"), "cc-by-nd": commons.format("Attribution-NoDerivatives"),
        "cc-by-nc-sa": commons.format("Attribution-NonCommercial-ShareAlike"), "gpl": gnu.format("program", "General"),
        "lgpl": gnu.format("library", "Lesser General"), "agpl": gnu.format("program", "Affero General")}
    texts["cc-by,gpl"] = f"{texts['gpl']}. Not the GNU Lesser General Public License. {texts['cc-by']}"
    df = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    assert {r.doc_id: r.labels for r in licenses.license_scan(df).collect()} == {label: label for label in texts}


def edit_distance_to_part(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_benchmark_items_with_edits(spark, documents):
    rng = random.Random(5)
    for _ in range(200):
        item, text = ("".join(rng.choices("ab c", k=rng.randint(1, 70))) for _ in range(2))
        assert decontamination.edit_distance_within(item, text) == edit_distance_to_part(item, text)
    items = ["".join(rng.choices("abcdefgh ", k=200)) for _ in range(20)]
    benchmark = spark.createDataFrame([*enumerate(items), (77, None), (78, ""), (None, "abc")], "item_id long, text string")
    rows = []
    for i, item in enumerate(items):
        changed = list(item)
        for _ in range(i):
            changed[rng.randrange(len(changed))] = rng.choice("xyz")
        rows.append((i, "before " * i + "".join(changed).upper() + "! after", "s", "", ""))
    table = spark.createDataFrame([*rows, (99, None, None, None, None)], DOCS)
    for r in decontamination.benchmark_matches(table, benchmark).collect():
        expected = {}
        for k, item in enumerate(items):
            item = decontamination.normal_form(item)
            distance = edit_distance_to_part(item, decontamination.normal_form(r.text)) if r.doc_id < 20 and k == r.doc_id else 999
            if distance <= len(item) // decontamination.CHARACTERS_PER_EDIT:
                expected[k] = distance
        assert {m.item_id: m.distance for m in r.matches} == expected
    assert decontamination.benchmark_matches(documents, benchmark.limit(0)).where("size(matches) > 0").count() == 0


def test_top_k(spark):
    rng = random.Random(2)
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(8)]) for i in range(300)]
    vectors += [(i, vectors[0][1]) for i in range(300, 400)]
    vectors += [(400, None), (401, [0.1, None] * 4), (450, [float("nan")] * 8), (500, [float("inf")] * 8), (550, [1.0, 2.0]), (551, [3.0, 1.0])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(4)
    exact = {r.vec_id: [int(256 * float(x) // 1) for x in r.embedding] for r in df.collect()
             if r.embedding and all(x is not None and abs(x) < 9 for x in r.embedding)}
    got = defaultdict(list)
    for r in topk.top_k(df, df.where("vec_id % 50 = 0"), block_queries=3).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    expected = {}
    for q in exact:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(exact[q], v, strict=True)), i) for i, v in exact.items()
                            if i != q and len(v) == len(exact[q]))[:5]
            expected[q] = [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert got == expected
    assert topk.top_k(df.limit(0), df.limit(0)).count() == 0


def test_queries_multiplied_in_parts_find_the_same(monkeypatch):
    rng = np.random.default_rng(1)
    queries = {4: (np.arange(23), np.floor(rng.normal(0, 9, (23, 4))))}
    batch = pa.record_batch({"id": np.arange(60), "vector": pa.array(rng.normal(0, 1, (60, 4)).tolist())})
    bounds, least = dict.fromkeys(range(23), (-40_000, 41_920, 80)), dict.fromkeys(range(23), -10 ** 9)

    def found(part):
        monkeypatch.setattr(topk, "PART_QUERIES", part)
        counts = [b.to_pylist() for b in topk._histogram([batch, batch], queries, bounds, 5)]
        return counts, [r for b in topk._best([batch], queries, least, 5) for r in b.to_pylist()]

    assert found(5) == found(100)
    assert len(found(5)[1]) == 23 * 5


def test_toxicity_on_held_out_documents(spark, sf001, nothing):
    from starmart.llm import jobs
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    got = [r for r in jobs.toxicity_scores(spark, sf001).collect() if r.held_out and labels.get(r.doc_id) is not None]
    right = sum(r.predicted == labels[r.doc_id] for r in got) / len(got)
    assert len(got) > 50 and right > 0.94
    model = toxicity.fit_toxicity(nothing, nothing.selectExpr("doc_id", "1 as toxic"))
    assert nothing.select(toxicity.toxicity_score(model, nothing.text, spark)).count() == 0


def test_terms_count_together():
    """Neither of two invented words is toxic, but both together are."""
    rows = [np.array(x, int) for x in ([0], [1], [0, 1], [])] * 50
    model = toxicity._fit(np.arange(2, dtype=np.uint64), rows, np.array([0, 0, 1, 0] * 50, float), rounds=1500, shrink=0)
    v = model.factors
    margin = lambda at: model.bias + model.weights[at].sum() + (v[0] @ v[1] if len(at) == 2 else 0)
    assert margin([0, 1]) > 0 > max(margin([0]), margin([1]), margin([]))


def test_fitting_long_texts_needs_little_memory():
    rng = np.random.default_rng(2)
    rows = [np.flatnonzero(rng.random(1000) < 0.5) for _ in range(2000)]
    tracemalloc.start()
    toxicity._fit(np.arange(1000, dtype=np.uint64), rows, np.arange(2000) % 2.0, rounds=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 * sum(map(len, rows))


PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href=/>Menu</a></ul></nav>
<div class="ad">Buy</div><div class="post-{0}"><h1>Head &amp; {0}</h1><p>Some  long\n text of the page, quite long.<br><p>More &lt;b&gt; text
<b>bold</b>, also long enough.</p><script>var x="</p>"</script></div><div class="comments"><p>A reader says something very long indeed,
longer than the article itself, again and again, and again.</p></div><footer>Foot</footer></body></html>"""


def test_main_text(spark):
    pages = [(i, f"http://a.example/{i}", PAGE.format(i)) for i in range(5)]
    pages += [(10, None, None), (11, "x", ""), (12, "http://a.example/", "plain  text"), (13, "http://b.example", "<p>open <div>a<br>b")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in html.main_texts(df).collect()}
    for i in range(5):
        assert got[i].text == f"Head & {i}\nSome long text of the page, quite long.\nMore <b> text bold, also long enough."
        assert got[i].n_chars == len(got[i].text)
    assert [got[i].text for i in (10, 11, 12, 13)] == ["", "", "plain text", "open\na b"]
    assert html.main_texts(df.limit(0)).count() == 0


def test_all_parts_of_an_article_are_kept(spark):
    long = "A sentence of the article that goes on for a while. " * 20
    body = f"<div class=entry-content><p>{long}</p></div>"
    pages = {
        f"<article><h1>Head</h1><p>Lead</p>{body}</article>": f"Head\nLead\n{long.strip()}",
        f"{body}<div class=more><p>{long}</p></div>": f"{long.strip()}\n{long.strip()}",
        f"<div class='content has-sidebar'>{body}<div class=sidebar>Beside</div></div>": long.strip(),
        f"<div class='layout no-sidebar'>{body}<h2 id='related-work'>Related work</h2><h2 id=search>Search</h2></div>":
            f"{long.strip()}\nRelated work\nSearch",
        f"<div class=search><article>{body}</article></div><div class='related-posts'>Others</div>": long.strip(),
        f"<form><nav>Menu</nav>{body}</form>": long.strip()}
    df = spark.createDataFrame([(i, "http://a.example/", f"<body>{p}</body>") for i, p in enumerate(pages)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html.main_texts(df).collect()} == dict(enumerate(pages.values()))


def test_reader_comments_never_stand_for_a_short_article():
    # Made-up pages.
    remarks = "<p>I read this twice and still disagree.</p>" * 40
    for attribute in ("class=comments", "class=discussion", "id=responses"):
        page = f"<body><article><p>Short piece.</p></article><div {attribute}>{remarks}</div><div class=top-links>Hello</div></body>"
        assert html.main_text(page, None) == "Short piece."


def test_broken_pages_take_time_in_proportion():
    start = time.process_time()
    text = html.main_text("<div class=a>some words " * 100_000 + "</p>" * 100_000, None)
    assert text.count("some words") == 100_000
    assert time.process_time() - start < 60


def test_roles_are_repaired_at_the_lowest_cost(spark):
    """Conversations invented for the test."""
    rng = random.Random(4)
    names = ["system", "user", "assistant", "User ", None, "bot"]
    turns = [(c, t, rng.choice(names), f"{c}.{t}") for c in range(60) for t in range(rng.randint(1, 6))]
    turns += [(99, t, names[1 + t % 2], None) for t in range(3000)] + [(None, None, None, None)]
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, action string").repartition(6)
    got = defaultdict(list)
    for r in roles.format_chats(df).collect():
        got[r.conv_id].append(r)
    code = {"system": 1, "user": 2, "assistant": 3}
    for conv, rs in got.items():
        rs.sort(key=lambda r: (r.turn is not None, r.turn))
        given = [code.get((r or "").strip().lower(), 0) for _, _, r, _ in sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] or 0))]
        chosen = [code[r.role] for r in rs]
        best = {0: 0.0}
        for role in given:
            best = {after: min(c + roles.STEPS[role][before, after] for before, c in best.items()) for after in range(4)}
        cost, before = 0.0, 0
        for role, after in zip(given, chosen, strict=True):
            cost += roles.STEPS[role][before, after]
            before = after
        assert cost + roles.END[before] == min(c + roles.END[s] for s, c in best.items())
        text = "".join(r.rendered for r in rs)
        assert re.fullmatch(r"(system )?(user assistant )+", "".join(f"{x} " for x in re.findall(r"<\|(system|user|assistant)\|>", text)))
        assert text.count("<|end|>") == len(re.findall(r"<\|(?:system|user|assistant)\|>", text))
    assert roles.format_chats(df.limit(0)).count() == 0


def test_rows_given_twice(spark, documents):
    twice = documents.union(documents).union(spark.createDataFrame([(None, "no id " * 50, None, None, None)] * 2, DOCS))
    n = twice.count()
    assert jaccard.ngram_groups(twice).count() == licenses.license_scan(twice).count() == n
    assert lines.drop_lines(twice, lines.keep_bitmaps(twice)).count() == n
    assert repeats.remove_repeats(twice, repeats.repeated_passages(twice)).count() == mixing.mix_sources(twice).count() == n
