"""The corpus operators against brute-force versions in plain Python."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelstat.llm import queries, toxicity
from reelstat.llm.exact_dedup import add_documents, open_index
from reelstat.llm.near_dedup import link_near_duplicates
from reelstat.llm.passage_dedup import drop_repeated_passages
from reelstat.llm.personal_data import find_personal_data, rule_spans
from reelstat.session import new_run_folder
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
BLANKS = " \t\n\x0b\x0c\r"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def same(got, want):
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


@pytest.fixture(params=FOLDERS)
def folder(request):
    return f"{data_root()}/{request.param}"


def table(spark, folder, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]


def test_exact_copies(spark, folder):
    docs = [(i, (t or "").translate(UPPER)) for i, t in table(spark, folder, "documents", "doc_id", "text")]
    groups = defaultdict(list)
    for i, t in docs:
        groups[t].append(i)
    want = [(i, max(groups[t]), len(groups[t]), i == max(groups[t]), sha(t)) for i, t in docs]
    same(queries.exact_copies(spark, folder).collect(), want)


def test_index_remembers_earlier_batches(spark):
    path = new_run_folder(spark, "index")
    first = spark.createDataFrame([(1, "One"), (2, "one"), (3, None)], "doc_id bigint, text string")
    second = spark.createDataFrame([(9, "ONE"), (8, "new")], "doc_id bigint, text string")
    index = open_index(spark, path, 4)
    assert {r.doc_id for r in add_documents(first, index, 4).where("kept").collect()} == {2, 3}
    assert {r.doc_id for r in add_documents(second, index, 4).where("kept").collect()} == {8}
    assert {r.doc_id for r in add_documents(second, index, 4).where("kept").collect()} == {8}


def test_common_lines(spark, folder):
    docs = table(spark, folder, "documents", "doc_id", "text")
    key = lambda line: line.strip(BLANKS).translate(UPPER)
    seen = Counter(k for _, t in docs for k in {key(x) for x in (t or "").split("\n")} if k)
    want = []
    for i, t in docs:
        lines = (t or "").split("\n")
        kept = [x for x in lines if seen[key(x)] < 10]
        want.append((i, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    same(queries.common_lines(spark, folder).collect(), want)


def test_benchmark_leaks(spark, folder):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(UPPER))
    windows = defaultdict(set)
    for item, text in table(spark, folder, "benchmark", "item_id", "text"):
        w = words(text)
        for at in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[at : at + 10])].add(str(item))
    want = []
    for i, text in table(spark, folder, "documents", "doc_id", "text"):
        w, hit, items = words(text), set(), set()
        for span in {len(k) for k in windows}:
            for at in range(len(w) - span + 1):
                if found := windows.get(tuple(w[at : at + span])):
                    hit |= set(range(at, at + span))
                    items |= found
        want.append((i, len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    same(queries.benchmark_leaks(spark, folder).collect(), want)


def test_source_mix(spark, folder):
    rows = queries.source_mix(spark, folder).collect()
    assert len(rows) == len(table(spark, folder, "documents", "doc_id"))
    sources = defaultdict(list)
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        sources[r.source].append(r)
    total = sum(r.size for r in rows)
    assert sum(rs[0].target for rs in sources.values()) == pytest.approx(1.5 * total)
    for rs in sources.values():
        assert rs[0].source_size == sum(r.size for r in rs)
        assert abs(sum(r.taken for r in rs) - rs[0].target) <= 2 * max(r.size for r in rs)
    same(queries.source_mix(spark, folder).collect(), [tuple(r) for r in rows])


def test_near_copies(spark, folder):
    docs = table(spark, folder, "documents", "doc_id", "text")
    sets = {}
    for i, t in docs:
        w = [x for x in re.split(r"[ \t\n\x0b\x0c\r]+", (t or "").translate(UPPER)) if x]
        sets[i] = {tuple(w[a : a + 5]) for a in range(max(1, len(w) - 4))} if w else set()
    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    shared = Counter((a, b) for ids in holders.values() for a in ids for b in ids if a < b)
    for (a, b), n in shared.items():
        if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    same(queries.near_copies(spark, folder).collect(), [(i, len(sets[i]), find(i), find(i) == i) for i, _ in docs])


def test_a_large_group_of_near_copies_is_one_component(spark):
    # Made-up texts: 400 copies of 200 words, each with one word of its own.
    words = [f"w{i}" for i in range(200)]
    texts = [(i, " ".join([*words[: i % 200], f"own{i}", *words[i % 200 + 1 :]])) for i in range(400)]
    found = link_near_duplicates(spark.createDataFrame([*texts, (900, ""), (901, None)], "doc_id bigint, text string"))
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {*((i, 0) for i, _ in texts), (900, 900), (901, 901)}


def test_families_that_share_a_passage_stay_apart(spark):
    # Made-up texts: 12 families of 12 near copies, all around the same 150 words.
    passage = [f"shared{i}" for i in range(150)]
    texts = []
    for i in range(144):
        own = [f"family{i % 12}x{j}" for j in range(60)]
        own[i // 12 * 4] = f"only{i}"
        texts.append((i, " ".join(passage + own)))
    found = link_near_duplicates(spark.createDataFrame(texts, "doc_id bigint, text string"))
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(i, i % 12) for i, _ in texts}


def test_personal_data(spark, folder):
    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    }
    want = {}
    for i, text in table(spark, folder, "documents", "doc_id", "text"):
        spans, counts = [], []
        for order, (kind, (pattern, valid)) in enumerate(rules.items()):
            found = [m.span() for m in re.finditer(pattern, text or "") if valid(m.group())]
            counts.append(len(found))
            spans += [(a, order, f"{kind}:{a}:{b}") for a, b in found]
        want[i] = (*counts, sha(",".join(s[2] for s in sorted(spans))), {s[2] for s in spans})
    rows = queries.personal_spans(spark, folder).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert tuple(r)[1:6] == want[r.doc_id][:5]
        assert want[r.doc_id][5] <= set(r.spans.split(","))


def test_toxicity_on_held_out_rows(spark):
    folder = f"{data_root()}/sf0.1"
    labels = dict(table(spark, folder, "labels", "doc_id", "toxic"))
    rows = queries.toxic_documents(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    judged = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    good, bad = [s for s, t in judged if t], [s for s, t in judged if not t]
    assert sum((a > b) + (a == b) / 2 for a in good for b in bad) / len(good) / len(bad) > 0.9


def test_toxic_words_late_in_long_texts_are_learnt(spark):
    # Made-up texts; "nastyword" stands for any offending word.
    calm = "plain words in a calm text " * 2600
    rows = [(i, calm + ("ends with nastyword here" if i % 2 else "ends with nothing here")) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = toxicity.score_toxicity(docs, docs.selectExpr("doc_id", "doc_id % 2 as toxic")).collect()
    for r in found:
        start = len(calm) + len("ends with ")
        assert r.predicted == r.doc_id % 2 and r.spans == ([[start, start + len("nastyword")]] if r.doc_id % 2 else [])


def test_weighted_sequences_count_as_that_many():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 6, (40, toxicity.LENGTH))
    tags = (words == 5) & (np.arange(40) < 20)[:, None]
    weight = np.where(np.arange(40) < 20, 1, 8)
    got = toxicity.train_tagger(words, tags, weight, 6)
    want = toxicity.train_tagger(np.repeat(words, weight, 0), np.repeat(tags, weight, 0), np.ones(weight.sum()), 6)
    assert all(np.allclose(g, w) for g, w in zip(got, want))


def test_page_text(spark, folder):
    pages = dict(table(spark, folder, "pages", "page_id", "html"))
    for r in queries.page_text(spark, folder).collect():
        article = re.search(r"(?s)<article>(.*?)</article>", pages[r.page_id] or "")
        blocks = re.split(r"</?(?:p|h1)>", re.sub(r"<br>", " ", re.sub(r"</?b>", "", article[1]))) if article else []
        want = "\n".join(b for b in (" ".join(html.unescape(b).split()) for b in blocks) if b)
        assert (r.text, r.n_chars) == (want, len(want))


def test_repeated_passages_keep_the_first_occurrence(spark):
    # Made-up texts that share one passage.
    passage = " ".join(f"Shared sentence number {i} has these words." for i in range(9))
    rows = [(1, f"First start. {passage} First end."), (2, f"Other start. {passage} Other end."), (3, None), (4, "Clean. Short.")]
    got = {r.doc_id: r for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[1].text == rows[0][1] and got[3].text == "" and got[4].text == rows[3][1]
    assert got[2].text.split() == "Other start. Other end.".split()
    (start, end), = got[2].removed
    assert rows[1][1][start:end].strip() == passage


def test_empty_documents(spark, tmp_path):
    folder = f"{data_root()}/sf0.001"
    for name in ("documents", "pages", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (
        queries.repeated_passages, queries.page_text, queries.common_lines, queries.benchmark_leaks, queries.source_mix,
        queries.exact_copies, queries.near_copies, queries.personal_spans, queries.toxic_documents, queries.document_quality,
    ):
        assert query(spark, str(tmp_path)).count() == 0, query.__name__


def test_learnt_spans_add_secrets_and_leave_prose_alone(spark):
    # Made-up addresses, keys and prose; none belongs to anyone.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'Prose with unremarkablewords{"abcdefgh"[i % 8]}. Write to u{i}@mail.example.com, token = "{key(i)}" here.') for i in range(200)]
    rows += [(500, f'Nothing names "{key(500)}" here.'), (501, "Only extraordinarilylong words."), (502, None)]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [s.value for s in found[500].extra] == [f'"{key(500)}"']
    assert [s.value for s in found[3].extra] == [f'"{key(3)}"']
    assert found[501].extra == [] and found[502].extra == []


def test_rare_secrets_are_learnt_among_very_many_other_words(spark):
    # Made-up keys and words; six named keys stand among 120,000 long words.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    words = [" ".join("extraordinarilylong"[: 14 + (i + j) % 6] for j in range(400)) for i in range(300)]
    rows = [(i, f"{text} token = {key(i)} here." if i % 50 == 0 else text) for i, text in enumerate(words)]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert {i: [s.value for s in r.extra] for i, r in found.items() if r.extra} == {i: [key(i)] for i in range(0, 300, 50)}


def test_a_phone_number_before_other_digits_is_found_whole(spark):
    # Made-up numbers and addresses; none belongs to anyone.
    rows = [(i, f"Call +1 ({200 + i}) 555-{1000 + 7 * i} today, room {i} 12 of {1900 + i % 90}.") for i in range(300)]
    rows += [(500, "Call +1 (826) 555-4081 190.137.223.204 today."), (501, "Seats 12 14 16 18 20 22 are free.")]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[500].phone == [] and [s.value for s in found[500].ip] == ["190.137.223.204"]
    assert [tuple(s) for s in found[500].extra] == [(5, 22, "+1 (826) 555-4081")]
    assert found[501].extra == []


def test_what_adjoins_a_number_tells_where_it_ends(spark):
    # Made-up numbers and addresses; half of the numbers have an extension.
    rows = [(i, f"Call +1 ({200 + i}) 555-{1000 + 7 * i}{'-12' * (i % 2)} today.") for i in range(400)]
    rows += [(500, "Call +1 (826) 555-4081 190.137.223.204 today."), (501, "Call +1 (826) 555-4081-12 190.137.223.204 today.")]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [s.value for s in found[500].extra] == ["+1 (826) 555-4081"]
    assert [s.value for s in found[501].extra] == ["+1 (826) 555-4081-12"]


def test_spans_at_the_edges_of_texts_and_runs(spark):
    # Made-up addresses and words; none belongs to anyone.
    rows = [
        (1, "abcdefg1 abcdefg abcdef1 abcdefghijklm\tabcdefghijklmn"), (2, "v1.2.3.4.5.6.7.8x12.3.4.5"),
        (3, "a@b.c_d@e.f @ x"), (3, "\n é😀bcdefg9"), (4, ""), (5, None), (None, " "),
    ]
    spans = rule_spans(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = [tuple([(s.start, s.end, s.value) for s in r[kind]] for kind in ("email", "ip", "proposed")) for r in spans.collect()]
    assert sorted(found) == sorted([
        ([], [], [(0, 8, "abcdefg1"), (39, 53, "abcdefghijklmn")]),
        ([], [(1, 8, "1.2.3.4"), (9, 16, "5.6.7.8"), (17, 25, "12.3.4.5")], [(0, 25, "v1.2.3.4.5.6.7.8x12.3.4.5")]),
        ([(0, 5, "a@b.c"), (5, 11, "_d@e.f")], [], []),
        ([], [], [(2, 11, "é😀bcdefg9")]),
        *[([], [], [])] * 3,
    ])


def test_only_texts_with_a_match_are_split(spark):
    spans = rule_spans(spark.createDataFrame([(1, "plain")], "doc_id bigint, text string"))
    plan = spans._jdf.queryExecution().analyzed().toString()
    # The function is applied to the matches found, if there are any.
    assert set(re.findall(r"(\w+)\(zip_with\(split\(", plan)) == {"lambdafunction"}
