"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts and vectors here are made up for the tests.
"""

import collections
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlint.llm import fingerprints, fixity, language, mixing, near_copies, packing, quality, sharding, toxicity, vectors

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, key int"


def documents(spark, rows):
    """Documents with two more columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, lang, source, None, "x", 1) for i, t, lang, source in rows], DOCS)


def prose(seed, words=60, vocabulary=4000):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty and very long texts, repeated rows and null sources."""
    rows = [(i, prose(i), "en", f"s{i % 3}") for i in range(30)]
    rows += [(30, None, None, None), (31, "", "en", "s0"), (32, " \n\t ", None, "s1"), (33, "word " * 30000, "en", None)]
    rows += [rows[3], rows[3], (34, rows[4][1], "en", "s2"), (35, "x", "en", "s2")]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def empty(spark):
    return documents(spark, [])


def test_awards_follow_the_highest_quotient():
    weights, won = [5.0, 2.0, 1.0, 0.3], [0, 0, 0, 0]
    for n in range(400):
        assert mixing.awarded_blocks(weights, n) == won
        best = max(range(4), key=lambda i: (weights[i] / (2 * won[i] + 1), -i))
        won[best] += 1
    quotas = [mixing.shard_quotas(weights, s, 50) for s in range(8)]
    assert all(sum(q) == 50 for q in quotas)
    assert [sum(x) for x in zip(*quotas)] == won


def test_targets_stop_at_three_times_a_source():
    assert mixing.target_words([5, 2, 1], [10, 500, 490]) == [30, pytest.approx(970 * 2 / 3), pytest.approx(970 / 3)]


def test_mix_takes_each_sources_target(spark, odd):
    weights = lambda sources: [float(len(sources) - i) for i in range(len(sources))]
    rows = mixing.mix_sources(odd, weights, block_words=4).collect()
    assert len(rows) == odd.count()
    by_source = collections.defaultdict(list)
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        by_source[r.source].append(r)
    for source in by_source.values():
        assert abs(sum(r.taken for r in source) - source[0].target) <= 8
        assert sum(r.size for r in source) == source[0].source_size
    again = mixing.mix_sources(odd.repartition(7), weights, block_words=4).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_mixed_documents_keep_their_columns(spark, odd, empty):
    mixed = mixing.mixed_documents(odd, lambda s: [1.0] * len(s), block_words=4)
    assert mixed.columns == odd.columns and mixed.count() > 0
    assert mixing.mixed_documents(empty, lambda s: []).count() == 0


def test_tree_moves_rows_only_into_the_new_shard(spark, odd):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    rows = sharding.shard_documents(many, 40).collect()
    assert all(r.grown_shard in (r.shard, 40) for r in rows)
    assert all(r.size == 18 and r.text_crc32 == zlib.crc32("é".encode()) for r in rows)
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(slots) == 40 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 2 * min(map(len, slots.values()))
    odd_rows = sharding.shard_documents(odd, 3).collect()
    assert len({(r.shard, r.slot) for r in odd_rows}) == odd.count()


def test_weights_decide_shares_and_confine_movement(spark):
    light, heavy = [[[1.0, 1.0]], [[1.0, 1.0]]], [[[1.0, 1.0]], [[1.0, 3.0]]]
    ids = spark.range(8000)
    rows = ids.select(sharding.tree_shard(F.col("id"), light), sharding.tree_shard(F.col("id"), heavy)).collect()
    assert all(a == b for a, b in rows if b in (0, 1))
    assert abs(sum(b == 3 for _, b in rows) / 8000 - 0.5) < 0.03


def test_best_fit_takes_the_tightest_room():
    draw = random.Random(1)
    lengths = [draw.randrange(1, 101) for _ in range(500)]
    rooms, expected = [], 0
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= n]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - n)
        else:
            rooms.append(100 - n)
            expected += 1
    placed = packing.best_fit(lengths, 100)
    assert 1 + max(s for s, _ in placed) == expected
    filled = collections.defaultdict(list)
    for n, (sequence, offset) in zip(lengths, placed):
        filled[sequence].append((offset, n))
    for pieces in filled.values():
        end = 0
        for offset, n in sorted(pieces):
            assert offset == end
            end += n
        assert end <= 100


def test_packing_is_an_exact_round_trip(spark, odd, empty):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    vocabulary = packing.read_vocabulary(f"{folder}/byte_bpe_50k.tiktoken")
    model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    special = documents(odd.sparkSession, [(90, "a  b \n c <|endoftext|> it's 12 größer\n\nEnd ", "en", "s"), (91, " lead", "en", "s")])
    docs = odd.unionAll(special)
    pieces = collections.defaultdict(list)
    sequences = collections.defaultdict(int)
    for r in packing.pack_documents(docs, vocabulary).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id] += r.length
    assert max(sequences.values()) <= 1024
    for doc_id, text in {(r.doc_id, r.text) for r in docs.collect()}:
        ids = np.array(model.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        for r in pieces[doc_id]:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        assert sum(r.length for r in {(r.piece): r for r in pieces[doc_id]}.values()) == len(ids)
    assert packing.pack_documents(empty, vocabulary).count() == 0


def test_packing_does_not_depend_on_how_rows_are_stored(spark):
    vocabulary = packing.read_vocabulary(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken")
    lengths = sorted(random.Random(7).choices(range(1, 400), k=1200))
    docs = documents(spark, [(i, "word " * n, "en", "s") for i, n in enumerate(lengths)])
    pieces = packing.pack_documents(docs.repartitionByRange(8, "doc_id"), vocabulary).collect()
    at_once = 1 + max(s for s, _ in packing.best_fit([r.length for r in pieces], 1024))
    assert len({r.sequence_id for r in pieces}) <= 1.01 * at_once + 1


def test_alignment_equals_plain_dynamic_programming():
    def share(a, b):
        best = [0] * (len(b) + 1)
        for x in a:
            corner = 0
            for j, y in enumerate(b, 1):
                corner, best[j] = best[j], corner + 1 if x == y else max(best[j], best[j - 1])
        return best[-1] / (len(a) + len(b) - best[-1])

    draw = random.Random(2)
    for _ in range(500):
        a = [draw.randrange(20) for _ in range(draw.randrange(2, 40))]
        b = [x for x in a if draw.random() > 0.1] + [draw.randrange(20)]
        exact, found = share(a, b), near_copies.aligned_share(np.array(a), np.array(b), 0.8)
        assert (found >= 0.8) == (exact >= 0.8) and (exact < 0.8 or found == pytest.approx(exact))


def test_near_copies_are_grouped_and_others_left_alone(spark, empty):
    passage = prose(999, 60)
    rows = [(i, prose(i, 200), "en", "s") for i in range(40)]
    rows += [(100 + i, rows[i][1].replace(rows[i][1].split()[50], "changed", 1), "en", "s") for i in range(20)]
    rows += [(200 + i, rows[0][1].upper(), "en", "s") for i in range(30)]
    rows += [(300 + i, passage + " " + prose(1000 + i, 60), "en", "s") for i in range(40)]
    rows += [(400, None, "en", "s"), (401, "", "en", "s"), (402, "two words", "en", "s"), (403, "two  words", "en", "s")]
    found = {r.doc_id: r.class_id for r in near_copies.near_copies(documents(spark, rows)).collect()}
    expected = {i: i for i, *_ in rows}
    expected |= {100 + i: i for i in range(20)} | {200 + i: 0 for i in range(30)} | {403: 402}
    assert found == expected
    assert near_copies.near_copies(empty).count() == 0
    assert near_copies.one_of_each(documents(spark, rows)).count() == len(set(expected.values()))


@pytest.mark.parametrize("block_texts", [256, 8])
def test_classes_equal_those_of_all_pairs(spark, monkeypatch, block_texts):
    """Edits of one text at likenesses around the threshold, in one block and in many."""
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block_texts)
    draw, base = random.Random(5), prose(5, 300).split()
    texts = []
    for _ in range(70):
        words = list(base)
        for _ in range(draw.randrange(2, 7)):
            words[draw.randrange(len(words))] = f"edit{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    numbers = {w: i for i, w in enumerate(sorted({w for t in texts for w in t.split()}))}
    sequences = [np.array([numbers[w] for w in t.split()]) for t in texts]
    expected = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if near_copies.aligned_share(sequences[i], sequences[j], 0.965) >= 0.965:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if c == high else c for c in expected]
    found = near_copies.near_copies(documents(spark, [(i, t, "en", "s") for i, t in enumerate(texts)]), 0.965).collect()
    assert 1 < len(set(expected)) < len(texts)
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(expected))


def test_copies_with_changed_words_are_found(spark):
    """At least nine of ten copies in which 1 to 5 % of all words were changed."""
    rows, draw = [], random.Random(12)
    for i in range(300):
        words = prose(i, 250).split()
        rows.append((i, " ".join(words), "en", "s"))
        for at in draw.sample(range(250), 250 * (1 + i % 5) // 100):
            words[at] = f"edit{draw.randrange(10**6)}"
        rows.append((1000 + i, " ".join(words), "en", "s"))
    found = {r.doc_id: r.class_id for r in near_copies.near_copies(documents(spark, rows)).collect()}
    assert all(found[i] == i for i in range(300))
    for share in range(5):
        assert sum(found[1000 + i] == i for i in range(share, 300, 5)) >= 0.9 * 60


def test_unspaced_scripts_and_ids_with_several_texts(spark):
    draw = random.Random(13)
    chinese = "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(600))
    rows = [(1, chinese, "zh", "s"), (2, chinese[:300] + "新" + chinese[301:], "zh", "s")]
    rows += [(3, prose(3), "en", "s"), (3, prose(4), "en", "s"), (4, prose(3) + " more", "en", "s"), (5, prose(4) + " more", "en", "s")]
    for order in (rows, rows[::-1]):
        found = {r.doc_id: r.class_id for r in near_copies.near_copies(documents(spark, order)).collect()}
        assert found == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3}


def test_one_of_each_tells_rows_apart_by_text_not_by_id(spark):
    a, b, c, d = (prose(i, 100) for i in range(4))
    rows = [(None, a), (None, b), (None, b), (5, c), (5, c), (3, c), (3, d), (7, b)]
    kept = near_copies.one_of_each(documents(spark, [(i, t, "en", "s") for i, t in rows]))
    assert kept.columns == documents(spark, []).columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(a, None), (b, 7), (c, 3), (d, 3)])


def test_texts_that_meet_in_one_crowded_bucket_only_are_compared(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 8)
    texts = [prose(i, 100) for i in range(60)]
    texts += [text.rsplit(" ", 1)[0] + " changed" for text in texts[20:40]]
    members = [(i, i, 100, [7] + [100 * i + band for band in range(1, near_copies.BANDS)], 0, 7) for i in range(len(texts))]
    members = spark.createDataFrame(members, "doc long, class long, n_words long, keys array<long>, band int, key long")
    members = members.withColumn("size", F.lit(len(texts)))
    docs = documents(spark, [(i, t, "en", "s") for i, t in enumerate(texts)])
    links = near_copies._links_between_classes(members, docs, 0.8).collect()
    assert {tuple(sorted(link)) for link in links} == {(i, i + 40) for i in range(20, 40)}


def test_chains_of_links_become_one_class(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 102), (102, 101)]
    found = {r.doc_id: r.class_id for r in near_copies.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in (100, 101, 102)}


def test_likeness_equals_the_shared_share_of_paragraphs(spark, odd):
    rows = [(i, "\n".join(prose(k, 9) for k in range(i, i + 2 + i % 7)), "en", "s") for i in range(40)]
    docs = documents(spark, rows).unionAll(odd.select(F.col("doc_id") + 1000, *odd.columns[1:]))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sets = {(r.doc_id): set(r.d) for r in texts.select("doc_id", fingerprints.paragraph_digests(F.col("text")).alias("d")).collect()}
    ordered = sorted(texts.collect(), key=lambda r: r.doc_id)
    found = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    by_text = collections.defaultdict(set)
    for row, after in zip(ordered, ordered[1:] + ordered[:1]):
        a, b = sets[row.doc_id], sets[after.doc_id]
        share = len(a & b) / len(a | b) if a | b else 1.0
        if row.doc_id != 1003:  # repeated rows follow one another
            assert found[row.doc_id].near_next == pytest.approx(share)
        by_text[row.text].add(found[row.doc_id].fingerprint)
        assert found[row.doc_id].n_chars == len(row.text)
    assert all(len(prints) == 1 for prints in by_text.values())


def test_an_edit_counts_the_same_at_both_ends_of_a_text(spark):
    rows = []
    for i in range(60):
        words, other = prose(i, 240).split(), prose(1000 + i, 70).split()
        rows.append((" ".join(words), " ".join(other + words[60:]), " ".join(words[:180] + other)))
    table = spark.createDataFrame(rows, "text string, first string, last string")
    sets = table.select(*[fingerprints.paragraph_digests(F.col(c)).alias(c) for c in table.columns]).collect()
    alike = lambda a, b: len(set(a) & set(b)) / len(set(a) | set(b))
    first, last = (np.mean([alike(r.text, r[c]) for r in sets]) for c in ("first", "last"))
    assert first == pytest.approx(last, abs=0.05) and first > 0.4


def test_audit_finds_exactly_the_damaged_records(spark):
    pages = spark.range(300).select(
        F.col("id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.repeat(F.lit("page "), (F.col("id") * 37 % 900).cast("int")).alias("html")
    )
    ours = fixity.archive_records(pages, pages_per_file=100)
    theirs = ours.where("record_id != 250").withColumn("record", F.when(F.col("record_id") == 42, F.lit(b"?")).otherwise(F.col("record")))
    found = {(r.record_id, r.finding) for r in fixity.audit_replicas(ours, theirs).collect()}
    assert found == {(42, "changed"), (250, "missing")}
    assert fixity.audit_replicas(ours, ours).count() == 0
    assert {r.finding for r in fixity.audit_replicas(ours.limit(0), ours).collect()} == {"extra"}


def test_a_record_left_out_of_a_rewritten_replica_is_one_finding(spark):
    pages = [(i, None, f"page {i} " * (i % 40 + 1)) for i in range(900)] + [(None, None, "no id"), (None, "a", "no id either"), (5, None, "page 5 " * 6)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    ours = fixity.archive_records(pages)
    rewritten = fixity.archive_records(pages.where("page_id is null or page_id != 17"))
    assert [(r.record_id, r.finding) for r in fixity.audit_replicas(ours, rewritten).collect()] == [(17, "missing")]
    once = fixity.archive_records(pages.where("page_id is not null").distinct())
    found = {(r.record_id, r.finding) for r in fixity.audit_replicas(ours, once).collect()}
    assert found == {(5, "missing"), (None, "missing")}
    assert fixity.audit_replicas(ours.limit(0), ours.limit(0)).count() == 0


def test_forward_sum_covers_all_segmentations():
    segmenter = language.Segmenter(["▁", "a", "b", "ab", "▁a", "ba"])
    probabilities = np.zeros((segmenter.none + 1, 1))
    probabilities[: segmenter.unknown, 0] = 0.1

    def ways(word):
        pieces = [p for p in ("▁", "a", "b", "ab", "▁a", "ba") if word.startswith(p)]
        return sum(0.1 * ways(word[len(p) :]) for p in pieces) if word else 1.0

    for word in ("a", "ab", "abba", "babab"):
        assert segmenter.log_likelihood([word], probabilities)[0, 0] == pytest.approx(np.log(ways("▁" + word)))


def test_long_pieces_take_part():
    segmenter = language.Segmenter(["▁", "x", "extraordinary", "▁extraordinary"])
    probabilities = np.full((segmenter.none + 1, 1), 1e-9)
    probabilities[:4], probabilities[segmenter.none] = 0.2, 0
    assert segmenter.log_likelihood(["extraordinary"], probabilities)[0, 0] == pytest.approx(np.log(0.2 + 0.04), abs=1e-6)


def test_languages_of_held_out_texts(spark, empty):
    words = {"en": "the and with house water over their night", "de": "der und mit haus wasser über ihre nacht schön"}
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices(words[lang].split(), k=12)), lang, "s") for i in range(80) for lang in [("en", "de")[i % 2]]]
    pieces = language.read_pieces(os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model")
    languages, probabilities = language.learn_languages(documents(spark, rows[:50]), pieces)
    test = documents(spark, rows[50:] + [(900, None, None, None), (901, "12 !!", None, None), (902, "", "en", "s")])
    found = {r.doc_id: r for r in language.identify_languages(test, pieces, languages, probabilities).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows[50:])
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"} and all(0 <= r.score <= 1 for r in found.values())
    assert language.documents_in_known_languages(empty, pieces).count() == 0


def test_unlearned_languages_and_random_letters_are_left_out(spark):
    words = {
        "en": "the and with house water over their night",
        "de": "der und mit haus wasser über ihre nacht schön",
        "es": "el agua sobre noche ciudad nuestro pueblo hermoso",
    }
    draw = random.Random(9)
    text = lambda lang: " ".join(draw.choices(words[lang].split(), k=12))
    rows = [(i, text(lang), lang, "s") for i in range(2000) for lang in [("en", "de")[i % 2]]]
    rows += [(3000 + i, text("es"), None, "s") for i in range(20)] + [(3100, text("es"), "es", "s")]
    rows += [(4000 + i, " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12)), "en", "s") for i in range(20)]
    rows += [(5000, text("en") + " 4550997810720808 2353820953013749 9917263549812234", "en", "s")]
    pieces = language.read_pieces(os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model")
    kept = {r.doc_id for r in language.documents_in_known_languages(documents(spark, rows), pieces).collect()}
    assert kept == {*range(2000), 5000}


def test_languages_are_judged_by_all_texts(spark):
    # Without ids, a draw by id takes all texts or none.
    texts = {"en": "the night and the water over their house", "de": "die nacht und das wasser über ihrem haus"}
    rows = [(None, f"{texts[lang]} {lang}", lang, "s") for lang in texts for _ in range(9000)]
    pieces = language.read_pieces(os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model")
    assert language.documents_in_known_languages(documents(spark, rows), pieces).count() == 18000


def test_search_finds_the_nearest_vectors(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(1500, 12)) * draw.uniform(0.5, 2, (1500, 1))
    base[100:400] = base[0]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(base)]
    rows += [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [None] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in vectors.nearest_vectors(table, table.where("vec_id % 20 = 0"), chunk=100).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(float(base[r.query_id] @ base[r.vec_id]))
        found[r.query_id].append(r.vec_id)
    right = total = 0
    for q in range(0, 1500, 20):
        score = (base * base[q]).sum(1)
        score[q] = -np.inf
        best = np.lexsort((np.arange(1500), -score))[:20]
        assert len(found[q]) == 20
        right, total = right + len(set(best) & set(found[q])), total + 20
    assert right / total >= 0.9
    few = table.where("vec_id < 5")
    assert vectors.nearest_vectors(few, few).count() == 20
    assert vectors.nearest_vectors(table.limit(0), table).count() == 0


def test_search_keeps_its_recall_over_many_lists(spark):
    base = np.random.default_rng(8).normal(size=(20000, 48))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(base)], "vec_id long, embedding array<double>")
    found = vectors.nearest_vectors(table, table.where("vec_id % 200 = 0"), list_size=16).collect()
    right = 0
    for q in range(0, len(base), 200):
        score = base @ base[q]
        score[q] = -np.inf
        right += len(set(np.argsort(-score)[:20]) & {r.vec_id for r in found if r.query_id == q})
    assert right / (20 * 100) >= 0.9


def test_group_names_alone_do_not_make_a_text_toxic(spark, empty):
    draw = random.Random(5)
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        group = "muslims" if draw.random() < (0.6 if toxic else 0.02) else "people"
        rows.append((i, f"{prose(i, 12, 40)} {group} {'vile' if toxic and i % 2 else ''}", int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    fair = toxicity.fit_toxicity(table, fairness=100.0)
    plain = toxicity.fit_toxicity(table, fairness=0.0)
    neutral = ["we met muslims today", "we met christians today"]
    gap = lambda model: abs(np.subtract(*model.scorer()(neutral)))
    assert gap(fair) < 0.05 < gap(plain)
    scored = toxicity.score_toxicity(documents(spark, [(1, "so vile", "en", "s"), (2, None, None, None)]), fair).collect()
    assert scored[0].score > scored[1].score >= 0
    assert toxicity.score_toxicity(documents(spark, [(1, "a", "en", "s")]), toxicity.fit_toxicity(table.limit(0))).first().predicted == 0


def test_labeller_accuracies_are_recovered():
    draw = np.random.default_rng(6)
    good = draw.random(20000) < 0.7
    accuracy = np.array([0.95, 0.9, 0.8, 0.7, 0.85])
    right = draw.random((20000, 5)) < accuracy
    patterns, counts = np.unique(np.where(right == good[:, None], 1, -1), axis=0, return_counts=True)
    share, tables = quality.fit_labellers(patterns, counts.astype(float))
    assert share == pytest.approx(0.7, abs=0.03)
    assert tables[:, 1, 2] == pytest.approx(accuracy, abs=0.03)


def test_quality_agrees_with_held_back_labels(spark, data_dir, empty):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_quality(docs, quality.fit_quality(docs)).join(labels, "doc_id")
    agree = scored.groupBy("quality").agg(F.avg((F.col("accepted").cast("int") == F.col("quality")).cast("int")).alias("share")).collect()
    assert all(r.share > 0.95 for r in agree)
    assert quality.accepted_documents(docs).columns == docs.columns
    assert quality.accepted_documents(empty).count() == 0


def test_next_text_with_very_many_sections(spark):
    docs = spark.range(0, 6000, 2).selectExpr("id as doc_id", "concat('text ', id) as text")
    found = {r.doc_id: r.next.doc_id for r in fingerprints.with_next_text(docs, 1000).collect()}
    assert found == {i: (i + 2) % 6000 for i in range(0, 6000, 2)}
