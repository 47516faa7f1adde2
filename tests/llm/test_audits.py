"""Filter audit, linked fingerprints and source divergence against brute-force versions.

All texts here are made up for the tests.
"""

import collections
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlint.llm import filter_audit, fuzzy_prints, term_divergence

DOCS = "doc_id long, text string, lang string, source string, words int, mask string, n long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def documents(spark, rows):
    """Documents with three more columns whose names the operators also use inside."""
    return spark.createDataFrame([(*row, 1, "x", None) for row in rows], DOCS)


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def rows():
    """Null, empty, very long and repeated texts, repeated ids and null groups."""
    draw = random.Random(1)
    words = ["Élan", "élan", "the", "The", "A", "B", "river", "été", "x1y", "$5", "漢字", "C|D", "sea", "İ"]
    rows = []
    for i in range(150):
        text = " ".join(draw.choices(words, weights=range(len(words), 0, -1), k=draw.choice([3, 40, 120])))
        rows.append((i, text, draw.choice(["en", "de", None]), draw.choice(["s1", "s2", "s3", None])))
    rows += [(200 + i, rows[i % 7][1], rows[i % 5][2], "s1") for i in range(40)]
    rows += [(300, None, "en", "s1"), (301, "", None, None), (302, " \n\x0b", "fr", "s9"), (303, "word word " * 20000, "en", "s2")]
    rows += [rows[3], rows[3], (None, rows[4][1], "en", "s1"), (None, "only here", "de", "s1"), (304, "12 34", "fr", "s8")]
    return rows


def test_filter_orders_equal_a_run_of_each_order(spark, rows):
    draw = random.Random(2)
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 240, 2)] + [(4, 1, 1), (None, 1, 1)]
    marks = collections.defaultdict(lambda: [False, False])
    for i, quality, toxic in labels:
        if i is not None:
            marks[i] = [marks[i][0] or quality == 1, marks[i][1] or toxic == 1]
    order_of = lambda i: (i is None, i or 0)
    first = {}
    for i, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", (True, 1)), order_of(i))
    parts = collections.defaultdict(list)
    for i, text, lang, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": order_of(i) > first[text],
        }
        parts[lang or ""].append(({f for f in fails if fails[f]}, *(marks[i] if i is not None else (False, False))))
    expected, shares = {}, collections.Counter()
    for part, docs in parts.items():
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                earlier = sum(name in d[0] and bool(d[0] & set(order[: step - 1])) for d in docs)
                alone = sum(d[0] == {name} for d in docs)
                lost = sum(d[1] for d in gone), sum(d[2] for d in gone)
                expected[part, "".join(order), step] = [len(left), len(gone), earlier, alone, *lost]
                shares[part, name] += len(gone)
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_orders(filter_audit.failed_filters(documents(spark, rows), table), "ABCDE").collect()
    assert len(found) == len(expected) == 600 * len(parts)
    for r in found:
        assert list(r[3:9]) == expected[r.part, r.filter_order, r.step]
        assert r.shapley == shares[r.part, r.filter_order[r.step - 1]]
    none = filter_audit.failed_filters(documents(spark, []), table)
    assert filter_audit.audit_orders(none, "ABCDE").count() == 0


def simhash(text):
    import xxhash

    words = WORD.findall(ascii_lower(text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints):
    """Component number of each fingerprint, from all pairs."""
    found = list(range(len(prints)))
    for i, j in itertools.combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 4 and found[i] != found[j]:
            found = [found[i] if c == found[j] else c for c in found]
    return found


def test_linked_documents_equal_all_pairs(spark, rows):
    base = [f"w{i}" for i in range(400)]
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 400, 10)]
    rows = [row for row in rows if row[0] != 303] + [(500 + i, text, "en", "s1") for i, text in enumerate(near)]
    prints = {text: simhash(text) for _, text, *_ in rows}
    distinct = sorted(set(prints.values()))
    number = dict(zip(distinct, components(distinct)))
    smallest = {}
    for i, text, *_ in rows:
        if i is not None:
            smallest[number[prints[text]]] = min(i, smallest.get(number[prints[text]], i))
    expected = [(i, f"{prints[text]:016x}", smallest.get(number[prints[text]])) for i, text, *_ in rows]
    found = fuzzy_prints.linked_documents(documents(spark, rows)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert len(set(number.values())) < len(distinct)
    assert fuzzy_prints.linked_documents(documents(spark, [])).count() == 0


def test_prints_within_four_bits_share_a_bucket():
    draw = random.Random(3)
    patterns = fuzzy_prints.error_patterns()
    assert (patterns[:, 0] >= 0).all()
    pairs = []
    for _ in range(20000):
        one = draw.getrandbits(64)
        pairs += [one, one ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(1, 5)))]
    owners, keys = fuzzy_prints.bucket_keys(np.array(pairs, np.uint64), patterns)
    buckets = collections.defaultdict(set)
    for owner, key in zip(owners.tolist(), keys.tolist()):
        buckets[owner].add(key)
    assert all(buckets[i] & buckets[i + 1] for i in range(0, len(pairs), 2))


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_prints, "BLOCK_PRINTS", 8)
    draw = random.Random(4)
    prints = list({draw.getrandbits(10) << 30 for _ in range(150)} | {draw.getrandbits(42) << 22 for _ in range(100)})
    table = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "print long")
    classes = list(range(len(prints)))
    at = {p: i for i, p in enumerate(prints)}
    for a, b in fuzzy_prints.print_links(table).collect():
        i, j = classes[at[a % 2**64]], classes[at[b % 2**64]]
        classes = [i if c == j else c for c in classes]
    expected = components(prints)
    assert len(set(classes)) == len(set(expected)) == len(set(zip(classes, expected))) > 50


def test_divergence_equals_one_term_at_a_time(spark, rows, monkeypatch):
    monkeypatch.setattr(term_divergence, "LISTED_TERMS", 4)
    monkeypatch.setattr(term_divergence, "HELD_COUNTS", 9)
    counts, inside = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, text, lang, source in rows:
        terms = TERM.findall(ascii_lower(text or ""))
        counts[lang or "", source or ""].update(terms)
        inside[lang or ""].update(set(terms))
    expected = []
    for lang, documents_with in inside.items():
        kept = [t for t, n in documents_with.items() if n >= 3]
        groups = {source: c for (of, source), c in counts.items() if of == lang}
        whole = sum(groups.values(), collections.Counter())

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        f = lambda p, q: (p - q) ** 2 // q
        q = shares(whole)
        for source, count in groups.items():
            p = shares(count)
            pairs = [(-sum(f(p[t], r[t]) for t in kept), o.encode()) for o, c in groups.items() if o != source for r in [shares(c)]]
            listed = [(-f(p[t], q[t]), t.encode()) for t in kept if count[t] and p[t] > q[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(listed)[:4])):
                expected += [(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(values, 1)]
    found = term_divergence.source_divergence(documents(spark, rows)).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert {"pair", "term"} == {r.part for r in found} and any(r.lang == "fr" and r.value == 0 for r in found)
    assert term_divergence.source_divergence(documents(spark, [])).count() == 0


def test_shares_of_very_large_counts_are_exact(spark):
    n, total = 3 * 10**13, 7 * 10**16 + 1
    found = spark.range(1).select(F.expr(term_divergence.share(f"{n}L", f"{total}L"))).first()[0]
    assert found == 1 + 10**9 * (n + 1) // total


def test_linked_documents_name_a_component_by_its_smallest_id(spark):
    table = documents(spark, [(7, "one two three four", "en", "s1"), (3, "ONE two  three four", "de", None), (5, None, "en", "s1")])
    found = {r.doc_id: r.component_id for r in fuzzy_prints.linked_documents(table).collect()}
    assert found == {3: 3, 5: 5, 7: 3}
