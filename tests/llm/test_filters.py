"""Line dedup, near duplicates, benchmark passages, quality rules: against plain versions on small rows."""

import random
import re
from itertools import combinations

from parley.llm import decontaminate, line_dedup, near_dup, quality_rules
from tests.llm.conftest import ODD, SCHEMA


def _prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def test_line_dedup_equals_comparing_all_runs(documents):
    rng = random.Random(1)
    pool = [_prose(rng, rng.choice([1, 3, 6, 14])) for _ in range(12)]
    texts = ["\n".join(rng.choice(pool + [""]) for _ in range(rng.randrange(9))) for _ in range(40)] + ODD
    got = {r.doc_id: r for r in line_dedup.remove_repeats(documents(texts)).collect()}
    seen = set()
    for d, text in enumerate(texts):
        lines = (text or "").split("\n")
        full = [i for i, x in enumerate(lines) if x.strip()]
        gone = set()
        for a in range(len(full)):
            for b in range(a, len(full)):
                run = tuple(lines[i].strip() for i in full[a : b + 1])
                if sum(len(x.split()) for x in run) >= line_dedup.MIN_WORDS:
                    if run in seen:
                        gone.update(range(full[a], full[b] + 1))
                    seen.add(run)
                    break  # longer runs consist of such ones
        for b in range(len(full)):  # runs that end at a line, for lines too close to a passage's end
            for a in range(b, -1, -1):
                run = tuple(lines[i].strip() for i in full[a : b + 1])
                if sum(len(x.split()) for x in run) >= line_dedup.MIN_WORDS:
                    if (run, "back") in seen:
                        gone.update(range(full[a], full[b] + 1))
                    seen.add((run, "back"))
                    break
        want = text if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
        assert got[d].text == want, d
        assert got[d].n_words == 7


def test_a_long_shared_passage_goes_from_all_but_the_first(documents):
    rng = random.Random(2)
    passage = _prose(rng, 60)
    texts = [f"{_prose(rng, 30, 9999)}\n{passage}\n{_prose(rng, 30, 9999)}" for _ in range(30)]
    rows = {r.doc_id: r.text for r in line_dedup.remove_repeats(documents(texts)).collect()}
    assert [d for d, t in rows.items() if passage in t] == [0]
    assert all(rows[d] == t.replace(passage + "\n", "") for d, t in enumerate(texts) if d)


def test_near_duplicates_equal_comparing_all_pairs(documents):
    rng = random.Random(3)
    base = [_prose(rng, 120, 9999) for _ in range(10)]
    texts = ODD + base
    for _ in range(80):
        words = rng.choice(base).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    prints = [near_dup.fingerprint_of(t, 4) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in near_dup.groups(documents(texts), 4, 4).collect()}
    assert {d: r.component_id for d, r in got.items()} == dict(enumerate(group))
    assert {d: r.fingerprint for d, r in got.items()} == {d: f"{p:016x}" for d, p in enumerate(prints)}
    assert len(set(group)) < len(texts) - 20
    kept = {r.doc_id for r in near_dup.keep_first(documents(texts), 4, 4).collect()}
    assert kept == set(group)


def test_tree_links_join_exactly_what_is_near():
    rng = random.Random(4)
    prints = sorted({rng.getrandbits(12) << 5 for _ in range(150)})
    parts = {p: p for p in prints}

    def union(a, b):
        x, y = parts[a], parts[b]
        for k, v in parts.items():
            if v == x:
                parts[k] = y

    for a, b in near_dup.spanning_links(prints, 1):
        union(a, b)
    found = dict(parts)
    parts = {p: p for p in prints}
    for a, b in combinations(prints, 2):
        if (a ^ b).bit_count() <= 1:
            union(a, b)
    assert all((found[a] == found[b]) == (parts[a] == parts[b]) for a, b in combinations(prints, 2))


def test_contamination_equals_searching_every_window(spark, documents):
    rng = random.Random(5)
    items = [_prose(rng, n, 60) for n in (3, 10, 14, 30)] + ["", None, "One-TWO"]
    texts = list(ODD)
    for _ in range(60):
        text = _prose(rng, rng.randrange(40), 60)
        if rng.random() < 0.5:
            text += " " + (rng.choice(items) or "").upper().replace(" ", ", ") + " " + _prose(rng, 5, 60)
        texts.append(text)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.contamination(documents(texts), benchmark).collect()}
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for d, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for i, item in enumerate(items):
            of = words(item)
            for k in range(max(1, len(of) - 9)) if of else []:
                window = of[k : k + 10]
                for at in range(len(w) - len(window) + 1):
                    if w[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(i))
        assert (got[d].n_words, got[d].n_hit, got[d].item_ids) == (len(w), len(hit), sorted(found)), d
    clean = {d for d, r in got.items() if not r.n_hit}
    assert {r.doc_id for r in decontaminate.remove_contaminated(documents(texts), benchmark).collect()} == clean


def test_near_matches_allow_other_words_between(spark, documents):
    benchmark = spark.createDataFrame([(1, "alpha b c d e f g h i omega")], "item_id long, text string")
    docs = documents(["alpha b c d x e f g h i omega", "alpha b c d e f g h i omega", "alpha", "b c d e f g h i " * 3])
    assert {(r.doc_id, r.exact) for r in decontaminate.matches(docs, benchmark).collect()} == {(1, True)}
    assert {(r.doc_id, r.exact) for r in decontaminate.matches(docs, benchmark, slack=1).collect()} == {(0, False), (1, True)}


def test_near_matches_need_most_of_the_words(spark, documents):
    item = "alpha b c d e f g h i omega"
    benchmark = spark.createDataFrame([(7, item), (8, "alpha and omega")], "item_id long, text string")
    filler = "and b c d e f g h i " * 3
    cases = {
        item: (["7"], []),
        "so alpha b c replaced e f g h i omega": ([], ["7"]),
        "alpha b c d e f g h omega": ([], ["7"]),  # one word less
        "alpha i h g f e d c b omega": ([], ["7"]),  # in another order
        "alpha x1 x2 x3 x4 x5 x6 x7 i omega": ([], []),  # only the rare words and one more
        filler + item + " " + filler + "alpha and omega": (["7", "8"], []),
        filler: ([], []),
    }
    got = {r.doc_id: r for r in decontaminate.contamination(documents(list(cases)), benchmark).collect()}
    assert [(got[i].item_ids, got[i].near_item_ids) for i in range(len(cases))] == list(cases.values())
    assert [got[i].n_hit for i in range(len(cases))] == [10, 0, 0, 0, 0, 13, 0]


def test_quality_rules_follow_each_source(spark):
    rng = random.Random(6)
    rows = []
    for i in range(900):
        source = "code" if i % 3 == 0 else "news"  # a source where symbols are usual, and one where they aren't
        words = [f"word{rng.randrange(10**6)}" + ("##" if source == "code" else "") for _ in range(100)]
        rows.append((i, " ".join(words), "en", source))
    rows.append((900, " ".join(f"word{i}##" for i in range(100)), "en", "news"))
    rows.append((901, "too short", None, None))
    rows += [(1000 + i, t, None, "odd") for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    assert len(got) == len(rows)
    assert all(got[i].kept for i in range(900))
    assert not got[900].kept and not got[900].base_failed and got[900].broken_rules == ["symbol_rate"]
    assert got[901].base_failed and not got[901].kept
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == {d for d, r in got.items() if r.kept}


def test_repeated_words_and_lines_are_counted_once():
    measure = quality_rules._measure("a b c a b c\nx\nx\n \n \nx #|")
    assert measure[:5] == (10, 11, 2, 1, 6)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_dup.groups(docs, 4, 4).count() == 0
    assert line_dedup.remove_repeats(docs).count() == 0
    assert decontaminate.contamination(docs, benchmark).count() == 0
    assert quality_rules.judge(docs).count() == 0


def test_rows_without_an_id_pass_the_filters(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(None, text, "en", "s"), (1, text, "en", "s"), (1, text, "en", "s")], "doc_id long, text string, lang string, source string")
    benchmark = spark.createDataFrame([(1, text)], "item_id long, text string")
    assert [r.doc_id for r in decontaminate.remove_contaminated(docs, benchmark).collect()] == [None]
    assert near_dup.keep_first(docs, 4, 4).count() == 3
    assert line_dedup.remove_repeats(docs).where("text = ''").count() == 0


def test_limits_change_steadily_with_the_size_of_a_group(spark):
    rng = random.Random(5)
    measures = list(quality_rules.LEAST_SPREAD)
    row = lambda source, high: ("en", source, False, *[high + rng.random() for _ in measures])
    rows = [row("large", 0) for _ in range(5000)]
    for n in (20, 199, 200, 201, 2000):
        rows += [row(f"s{n}", 10) for _ in range(n)]
    table = spark.createDataFrame(rows, ["lang", "source", "base_failed", *measures])
    limits = {r.g_source: r.max_word_length for r in quality_rules.group_limits(table).collect()}
    assert limits["s20"] > limits["s199"] > limits["s201"] > limits["s2000"] > limits["large"]  # from the language's to their own
    assert max(limits[f"s{n}"] for n in (199, 200, 201)) - min(limits[f"s{n}"] for n in (199, 200, 201)) < 0.5


def test_line_dedup_keeps_columns_named_like_its_own(spark):
    text = "\n".join(f"line {i} of a passage that stands in both documents" for i in range(9))
    rows = [(i, f"start {i}\n{text}", i, i, i, i, i) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cuts long, cut_id long, cleaned long, row long, new long")
    got = sorted(map(tuple, line_dedup.remove_repeats(docs).collect()))
    assert got == [(0, rows[0][1], 0, 0, 0, 0, 0, 0), (1, "start 1", 1, 1, 1, 1, 1, 9)]
