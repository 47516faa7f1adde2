"""References, common causes and merged accounts against brute force.  All records are made up."""

import collections
import itertools
import random
from fractions import Fraction

from ledgerlint.catalog import Catalog, TableSpec
from ledgerlint.operators.graph import components
from ledgerlint.operators.rules import Rule
from ledgerlint.plans.causes import common_causes
from ledgerlint.plans.merge import close_names, merge_accounts
from ledgerlint.plans.references import reference_rules


def test_components_of_random_links(spark):
    draw = random.Random(1)
    links = [(f"n{draw.randrange(300):03d}", f"n{draw.randrange(300):03d}") for _ in range(170)] + [(f"p{i:02d}", f"p{i + 1:02d}") for i in range(40)]
    found = {}
    for a, b in links:
        one, other = found.setdefault(a, a), found.setdefault(b, b)
        found = {n: min(one, other) if c in (one, other) else c for n, c in found.items()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    result = components(spark.createDataFrame(links, "a string, b string")).collect()
    assert sorted(map(tuple, result)) == sorted((n, c) for n, c in found.items() if n in linked)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_references_to_the_smallest_key(spark):
    tables = {
        "units": spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "code string, number int"),
        "all_units": spark.createDataFrame([(c,) for c in "ABCDEF"], "code string"),
        "orders": spark.createDataFrame(
            [(i, "AB"[i % 2] if i % 50 else "X", i % 3 + 1 if i else None, None, 0.5) for i in range(100)],
            "id long, unit string, number long, nothing string, amount double",
        ),
    }
    rule = lambda params: Rule(1, "r", "orders", "unit", "ref_integrity", "info", params, "manual", None, 1)
    rules = [rule('{"column": "unit", "ref_table": "units", "ref_column": "code"}'), rule("{}")]
    found = {tuple(r) for r in reference_rules(tables, rules).collect()}
    assert found == {("orders", "unit", "units", "code", 100, 2, True), ("orders", "number", "units", "number", 99, 0, False)}
    assert reference_rules(tables, rules, least_percent=99).where("column_name = 'unit'").count() == 0


def test_causes_have_the_greatest_excess(spark):
    draw = random.Random(2)
    rows = [(f"K{i % 90}", draw.choice(["x", "y", None]), draw.choice("abcd"), "same", 1.0) for i in range(100)]
    table = spark.createDataFrame(rows, "id string, source string, kind string, constant string, amount double")
    faults = [(1, "t", r[0], "kind") for r in rows if r[1] is None and draw.random() < 0.8] + [(2, "t", r[0], "amount") for r in rows if r[2] == "c"]
    violations = spark.createDataFrame(faults + [(1, "t", None, "kind")], "rule_id long, table_name string, record_id string, column_name string")
    catalog = Catalog(spark, frames={"t": table}, specs={"t": TableSpec("t", "id")})
    expected = set()
    for rule, named in ((1, "kind"), (2, "amount")):
        keys = {k for r, _, k, _ in faults if r == rule}
        bad = [r for r in rows if r[0] in keys]
        for place, column in ((1, "source"), (2, "kind"), (3, "constant")):
            every, faulty = (collections.Counter(r[place] for r in some) for some in (rows, bad))
            best = max(faulty, key=lambda v: (faulty[v] - Fraction(every[v] * len(bad), 100), v is not None, [-ord(x) for x in v or ""]))
            if column != named and faulty[best] * 100 > every[best] * len(bad):
                expected.add((rule, "t", column, best, every[best], faulty[best], 100, len(bad)))
    found = common_causes(violations, catalog).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) >= 2


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        corner, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
    return row[-1]


def test_merged_accounts_equal_all_pairs(spark):
    draw = random.Random(3)
    columns = ["customer_id", "customer_name", "email", "status"]
    rows = []
    for i in range(160):
        name = "".join(draw.choices("abé", k=draw.randrange(1, 7)))
        email = draw.choice(["shared@x.example"] * 4 + [" Shared@x.example\t", "other@x.example", None, ""])
        rows.append((f"C{draw.randrange(130):03d}", draw.choice([name, name.upper(), f" {name} ", None, " "]), email, draw.choice(["Active", None, " "])))
    rows += [("L1", "z" * 3000, "long@x.example", None), ("L2", "z" * 2999 + "y", "long@x.example", None), ("L3", "z" * 2998 + "xy", "long@x.example", None)]
    clean = [((r[2] or "").strip().lower(), (r[1] or "").strip().lower()) for r in rows]
    groups = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        same = all(clean[i]) and all(clean[j]) and clean[i][0] == clean[j][0] and abs(len(clean[i][1]) - len(clean[j][1])) < 2
        if groups[i] != groups[j] and (rows[i][0] == rows[j][0] or same and edits(clean[i][1], clean[j][1]) <= 1):
            groups = [groups[i] if g == groups[j] else g for g in groups]
    expected = []
    for group in set(groups):
        members = [r for r, g in zip(rows, groups) if g == group]
        first = [min(((r[0], r[k]) for r in members if (r[k] or "").strip()), default=(None, None))[1] for k in (1, 2, 3)]
        expected.append((min(r[0] for r in members), sorted({r[0] for r in members}), *first))
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    found = [tuple(r) for r in merge_accounts(table).collect()]
    assert sorted(found) == sorted(expected) and 5 < len(found) < 130
    assert merge_accounts(table.limit(0)).count() == 0


def test_names_are_hashed_once_for_each_character(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ledgerlint.plans.merge.new_work_dir", lambda spark, purpose: f"{tmp_path}/{purpose}")
    names = ["abcd", "abxd", "abd", "zz"]
    texts = spark.createDataFrame([(i, "one@x.example", name) for i, name in enumerate(names)], "id long, email string, name string")
    links = {frozenset(link) for link in close_names(texts).collect()}
    assert links == {frozenset(pair) for pair in ((0, 1), (0, 2), (1, 2))}
    assert spark.read.parquet(f"{tmp_path}/name-keys").count() == sum(len(name) + 1 for name in names)
