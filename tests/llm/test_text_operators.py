"""The text operators on small hand-built rows, against plain versions of what they compute."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cuadra.llm import (
    decontamination, language, language_model, mixing, near_duplicates, nearest, sharding, token_files, toxicity, url_filter,
)

# An extra column named like ones the operators add must not disturb them.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string"


def words(rng, n, letters="abcdefgh"):
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


def made_up_rows():
    """Made-up documents: a hot source, copies, near copies, nulls, an empty and a long text."""
    rng = random.Random(4)
    base = words(rng, 120)
    rows = []
    for i in range(160):
        text = " ".join(words(rng, rng.randint(1, 60)))
        if i % 20 == 3:
            text = " ".join(base)
        if i % 20 == 7:
            near = list(base)
            near[i % 120] = f"new{i}"
            text = " ".join(near)
        rows.append((i, text, "en", None if i % 11 == 0 else "a" if i % 3 else f"s{i % 5}", len(text), "x", "y"))
    rows += [(200, None, None, None, None, None, None), (201, "", "en", "a", 0, "x", "y"), (202, "  \n ", "en", "b", 4, "x", "y")]
    return rows + [(203, " ".join(words(rng, 20_000)), "en", "b", 1, "x", "y"), rows[5], rows[5]]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_have_equal_rows_and_mixture(docs, rows, empty):
    got = sharding.interleave_shards(docs, 7).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in got) == [(s, i) for s in range(7) for i in range(sizes[s])]
    for source in {r.source for r in got}:
        each = [sum(r.shard == s and r.source == source for r in got) for s in range(7)]
        assert max(each) - min(each) <= len({r.source for r in got})
    texts = {r[0]: r[1] for r in rows}
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 8 for r in got)
    assert sharding.interleave_shards(empty, 7).count() == 0


def plain_targets(sizes, weights, share, repeats):
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, budget = {}, set(names), share * sum(sizes.values())
    while open_:
        level = budget / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > repeats * sizes[s]}
        for s in over or open_:
            target[s] = repeats * sizes[s] if over else weight[s] * level
            budget -= target[s]
        open_ -= over or set(open_)
    return target


def test_mix_meets_its_targets(docs, rows, empty):
    got = mixing.mix_sources(docs).collect()
    size = {r[0]: len(language_model.tokens(r[1])) - 1 for r in rows}
    assert sorted((r.doc_id, r.size) for r in got) == sorted((r[0], size[r[0]]) for r in rows)
    sizes, taken = Counter(), Counter()
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken in (0, r.size, 2 * r.size)
    want = plain_targets(sizes, (3, 1, 2), 1.5, 2)
    assert all(r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source] for r in got)
    largest = {s: max(r.size for r in got if r.source == s) for s in sizes}
    assert all(abs(taken[s] - want[s]) <= 2 * largest[s] for s in sizes)
    again = mixing.mix_sources(docs.repartition(3)).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))
    assert mixing.mix_sources(empty).count() == 0
    assert Counter(r.doc_id for r in mixing.mixed_documents(docs.dropDuplicates(["doc_id"])).collect()).most_common(1)[0][1] <= 2


def test_token_files_give_back_every_text(spark, docs, rows, empty):
    from tokenizers import Tokenizer

    odd = rows + [(300, "a   b \n\n c\t \td  ", None, None, 0, "", ""), (301, " lead <|endoftext|> it's ÜBER 12,5", None, None, 0, "", ""), (302, "a<|endoftext|>b c", None, None, 0, "", "")]
    tokenizer = Tokenizer.from_file(token_files.byte_level_vocabulary())
    want, at = [], 0
    for doc_id, text in sorted(((r[0], r[1] or "") for r in odd)):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [0], "<u4")
        want.append((doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert sorted(map(tuple, token_files.store_tokens(spark, spark.createDataFrame(odd, SCHEMA)).collect())) == want
    assert token_files.store_tokens(spark, empty).count() == 0


def test_token_encoder_keeps_common_pieces_when_its_memory_fills():
    from tokenizers import Tokenizer

    path = token_files.byte_level_vocabulary()
    tokenizer, encoded = Tokenizer.from_file(path), []
    with open(path, encoding="utf-8") as f:
        encoder = token_files._Encoder(f.read(), most=8)
    plain = encoder._after_space
    encoder._after_space = lambda pieces: encoded.extend(pieces) or plain(pieces)
    for batch in range(20):
        texts = [f"see the rare{batch} and the odd{batch}", None, f" the  {batch}\n and", "the"]
        want = [tokenizer.encode(text or "", add_special_tokens=False).ids + [7] for text in texts]
        assert encoder.encode(pa.array(texts), 7).to_pylist() == want
    assert encoded.count("the") == 1 and encoded.count("and") == 1 and encoded.count("rare3") == 1


def test_language_model_counts_and_probabilities(docs, rows, empty):
    train = [r for r in rows if r[0] % 3]
    got = language_model.score_texts(docs, F.expr("doc_id % 3 != 0")).collect()
    seen = Counter(t for r in train for t in language_model.tokens(r[1]))
    n, v = sum(seen.values()), len(seen)
    texts = {r[0]: language_model.tokens(r[1]) for r in rows}
    assert len(got) == len(rows)
    for r in got:
        line = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(line), sum(seen[t] > 0 for t in line), n)
        assert r.base_score == pytest.approx(sum(math.log10((seen[t] + 0.5) / (n + 0.5 * (v + 1))) for t in line))
        assert r.score < 0
    copies = [r for r in got if r.doc_id % 20 == 3 and r.doc_id < 160]
    assert all(r.score > 0.5 * r.base_score for r in copies)
    assert language_model.score_texts(empty, F.lit(True)).count() == 0
    assert {r.n_known for r in language_model.score_texts(docs.limit(5), F.lit(False)).collect()} == {0}


def plain_chances(lines, mix):
    """A plain backoff model: the probability of a token after the one or two tokens before it."""
    n = Counter()
    for line in lines:
        padded = [language_model.END, *line]
        n.update((t,) for t in line)
        n.update(zip(padded, line))
        n.update(zip(padded, line, line[1:]))
    total, distinct = sum(c for k, c in n.items() if len(k) == 1), sum(len(k) == 1 for k in n)

    def chance(context, token):
        if not context:
            return (n[token,] + 0.5) / (total + 0.5 * (distinct + 1))
        a, b = mix[len(context) - 1]
        shorter = (1 + n[context] / a) ** -b
        return (1 - shorter) * n[*context, token] / max(1, n[context]) + shorter * chance(context[1:], token)

    return n, chance


@pytest.mark.parametrize("block_bytes", [1 << 10, 8 << 20])
def test_language_model_scores_equal_a_plain_backoff_model(docs, rows, block_bytes):
    mix = ((2.0, 0.3), (0.5, 0.4))
    _, chance = plain_chances([language_model.tokens(r[1]) for r in rows if r[0] % 3], mix)
    want = []
    for r in rows:
        line = [language_model.END, *language_model.tokens(r[1])]
        want.append((r[0], sum(math.log10(chance(tuple(line[max(0, at - 2):at]), line[at])) for at in range(1, len(line)))))
    got = sorted((r.doc_id, r.score) for r in language_model.score_texts(docs, F.expr("doc_id % 3 != 0"), mix, block_bytes).collect())
    assert [i for i, _ in got] == [i for i, _ in sorted(want)]
    assert [s for _, s in got] == pytest.approx([s for _, s in sorted(want)])


def test_language_model_probabilities_add_up_to_one(rows):
    n, chance = plain_chances([language_model.tokens(r[1]) for r in rows], ((1.0, 0.1), (0.5, 0.2)))
    known = [k[0] for k in n if len(k) == 1]
    for context in [(), *random.Random(1).sample([k for k in n if len(k) < 3 and k[-1] != language_model.END], 20)]:
        unseen = chance(context, "not a word")
        assert sum(chance(context, t) for t in known) + unseen == pytest.approx(1)


def similarity(a, b):
    runs = [Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) for w in (a.split(), b.split())]
    return sum((runs[0] & runs[1]).values()) / sum((runs[0] | runs[1]).values())


def test_near_duplicates_form_classes(docs, rows, empty):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    alike = [i for i in range(160) if i % 20 in (3, 7)]
    texts = {r[0]: r[1] for r in rows}
    assert min(similarity(texts[3], texts[i]) for i in alike) > 0.8
    assert {got[i] for i in alike} == {3}
    short = {i for i, t in texts.items() if t and len(t.split()) < 3}  # may repeat by chance
    assert all(got[i] == i for i in got if i not in alike and i not in short)
    assert near_duplicates.one_of_each(docs).where("doc_id % 20 in (3, 7) and doc_id < 160").count() == 1
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_pairs_near_the_threshold_are_decided_exactly(spark):
    rng, texts = random.Random(3), []
    for i in range(60):  # made-up pairs of similarity 0.77 to 0.82
        a = words(rng, 84 + i % 20)
        b = [f"new{i}" if at in (20, 50) else w for at, w in enumerate(a)]
        texts += [" ".join(a), " ".join(b)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {i: i - i % 2 if similarity(texts[i - i % 2], texts[i - i % 2 + 1]) >= 0.8 else i for i in range(120)}


def test_large_buckets_lose_no_link(spark):
    """With a window of one row, most links of a group are left to the comparison in blocks."""
    rng, size = np.random.default_rng(5), near_duplicates.BAND * near_duplicates.BANDS
    middle, signs = rng.integers(0, 256, (3, size)), []
    for i in range(150):  # made-up signatures around three centres, at about 0.8 from each other
        signs.append(np.where(rng.random(size) < 0.1, rng.integers(0, 256, size), middle[i % 3]).astype(np.uint8))
    least = size * (0.8 + 0.2 / 256)
    group = list(range(150))
    for i in range(150):
        for j in range(i):
            bands = (signs[i] == signs[j]).reshape(near_duplicates.BANDS, -1).all(axis=1)
            if bands.any() and (signs[i] == signs[j]).sum() >= least and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    signed = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(signs)], "id long, signature binary")
    got = {r.id: r.class_id for r in near_duplicates.linked_classes(signed, window=1).collect()}
    assert 1 < len(set(group)) and [got.get(i, i) for i in range(150)] == group


def test_signatures_estimate_similarity():
    rng, off = random.Random(9), []
    for n in (6, 60, 600):
        for _ in range(25):
            a = words(rng, n)
            b = [w if rng.random() > 0.03 else "other" for w in a]
            signs = [np.frombuffer(near_duplicates.dart_signature(near_duplicates.shingles(t, near_duplicates._WordHashes(), 5)), np.uint8) for t in (a, b)]
            off.append((signs[0] == signs[1]).mean() - similarity(" ".join(a), " ".join(b)))
    assert abs(np.mean(off)) < 0.01 and max(map(abs, off)) < 0.12


def test_leaks_with_other_numbers_and_names(spark, docs, empty):
    # made-up questions
    item = "yesterday Tom bought 12 apples for 3.50 dollars and gave his sister 12 of them before the long trip"
    texts = [
        (1, "Some words first. Well, " + item + " and more."),
        (2, "yesterday Ann bought 7 apples for 1,250 pesos and gave his sister 7 of them before the long trip"),
        (3, "apples for 9 dollars and gave his uncle 5 of them, which is another story about 12 apples"),
        (4, None), (5, ""), (1, "Some words first. Well, " + item + " and more."),
    ]
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    leaks = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), bench)
    assert sorted((r.doc_id, r.item_id) for r in leaks.collect()) == [(1, 1), (2, 1)]
    twice = spark.createDataFrame([(["5", "5"], ["7", "7"]), (["5", "5"], ["7", "8"]), (["5", "6"], ["7", "7"])], "a array<string>, b array<string>")
    assert [r[0] for r in twice.select(decontamination.consistent(twice.a, twice.b)).collect()] == [True, False, False]
    assert decontamination.find_leaks(empty, bench).count() == 0
    assert decontamination.clean_documents(docs, bench).count() == docs.count()


def test_values_of_a_copy_correspond_over_all_its_runs(spark):
    # made-up questions; in the second text Tom becomes both Ann and Eva, in runs far apart
    filler = "walked along the river until the old mill came into sight and then"
    item = f"then Tom {filler} sat down with Tom {filler} slept"
    texts = [(1, f"then Ann {filler} sat down with Ann {filler} slept"), (2, f"then Ann {filler} sat down with Eva {filler} slept".replace("river", "lake"))]
    texts += [(3, "so " + item.replace("mill", "barn"))]
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: r.windows for r in decontamination.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), bench).collect()}
    assert found[1] == len(item.split()) - 7 and 3 in found and found.get(2, 0) < found[1]


def test_leaks_of_short_runs_and_items(spark):
    # made-up questions
    bench = spark.createDataFrame([(1, "which of these seven green rivers is longest"), (2, "Name the tallest mountain"), (3, "What is 12 times 3")], "item_id long, text string")
    texts = [(i, "word " * i + "which of these seven green rivers is longest " + "end " * 9) for i in range(8)]
    texts += [(10, "so: name the tallest mountain. Then"), (11, "what is 12 times 3?"), (12, "what is 12 times 4?"), (13, "name the mountain")]
    leaks = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), bench)
    assert sorted((r.doc_id, r.item_id) for r in leaks.collect()) == [(i, 1) for i in range(8)] + [(10, 2), (11, 3)]


def test_leaks_with_other_names_at_the_start_of_sentences(spark):
    # made-up questions
    item = "Tom has 5 apples. Tom buys 3 more. Tom eats 2. Ann brings 4 pears. How many are left?"
    texts = [(1, item.replace("Tom", "Maria").replace("Ann", "Lucy")), (2, "Tom has a garden. Ann brings water. How many trees are left?")]
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    leaks = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), bench)
    assert [(r.doc_id, r.item_id) for r in leaks.collect()] == [(1, 1)]


def test_severity_of_held_out_texts(spark, docs, empty):
    rng = random.Random(2)
    bad = ["zzfool", "zzscum", "zzrot", "zzvile", "zzdung", "zzpest", "zzbilge"]  # made-up insults
    texts, labels = [], []
    for i in range(600):
        line, toxic = words(rng, 40), int(i % 4 == 0)
        marked = rng.sample(bad, rng.randint(2, 7)) if toxic else []
        for at, w in zip(rng.sample(range(40), len(marked)), marked):
            line[at] = w
        texts.append((i, " ".join(line)))
        labels.append((i, None, toxic))
    table = spark.createDataFrame(texts, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    model = toxicity.fit_severity(table, known.where("doc_id < 400"))
    got = {r.doc_id: r for r in toxicity.grade_documents(table, model).collect()}
    assert [i for i in range(400, 600) if got[i].toxic != (i % 4 == 0)] == []
    marks = {i: len(set(bad) & set(t.split())) for i, t in texts if i >= 400 and i % 4 == 0}
    mean = lambda ids: np.mean([got[i].severity for i in ids])
    assert mean([i for i in marks if marks[i] <= 2]) < mean([i for i in marks if 2 < marks[i] <= 5]) < mean([i for i in marks if marks[i] > 5])
    assert not any(r.toxic for r in toxicity.grade_documents(docs, model).collect())
    assert toxicity.without_toxic(docs, toxicity.fit_severity(docs, known.limit(0))).count() == docs.count()
    assert toxicity.grade_documents(empty, model).count() == 0


def test_language_of_held_out_documents(spark, sf001, docs):
    got = language.document_languages(spark, sf001)
    lang = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    held = got.where("held_out").join(lang, "doc_id").where("lang is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in held)
    prototypes = language.learn_languages(docs)
    odd = {r[0]: r[1] for r in docs.where("doc_id >= 200").select("doc_id", language.language_column(docs.text, prototypes)["lang_pred"]).collect()}
    assert odd == {200: "und", 201: "und", 202: "und", 203: "en"}
    assert language.learn_languages(docs.limit(0)) == {}
    assert language.LetterProfiles(64, 1).vectors(["a", "\u4e2d", "I 2025", "2025", "", None])[1].tolist() == [True] * 3 + [False] * 3


def test_neighbours_reach_the_exact_ones(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 16))
    table = (centres[rng.integers(0, 12, 3000)] + 0.4 * rng.normal(size=(3000, 16))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(table)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [1.0, 2.0]), (5250, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), list_size=100).collect()
    unit = table.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        near = unit @ unit[q]
        near[q] = -2
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert [r.score for r in mine] == pytest.approx([near[r.vec_id] for r in mine])
        hits += len({r.vec_id for r in mine} & set(np.argsort(-near)[:5].tolist()))
    assert len(got) == 300 and hits / 300 >= 0.9
    same = spark.createDataFrame([(i, [1.0, 2.0, 4.0]) for i in range(200, 0, -1)] + [(7, [1.0, 2.0, 4.0])], "vec_id long, embedding array<float>")
    copies = nearest.nearest_neighbours(same, same.where("vec_id in (2, 100)"), list_size=10).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in copies] == [(2, i) for i in (1, 3, 4, 5, 6)] + [(100, i) for i in (1, 2, 3, 4, 5)]
    few = vectors.where("vec_id < 3 or vec_id >= 5000")
    assert nearest.nearest_neighbours(few, few.where("vec_id = 0")).count() == 2
    assert nearest.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_neighbours_are_found_among_many_lists(spark):
    table = np.random.default_rng(8).normal(size=(6000, 32)).astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<float>")
    got = nearest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), list_size=10).collect()
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    near = unit[::50] @ unit.T
    near[np.arange(120), np.arange(0, 6000, 50)] = -2
    exact = {(50 * q, int(i)) for q, row in enumerate(np.argsort(-near, axis=1)[:, :5]) for i in row}
    assert len(got) == 600 and len(exact & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(exact)


def test_centres_are_found_along_links_and_chosen_by_distance():
    rng = np.random.default_rng(9)
    unit = lambda m: m / np.linalg.norm(m, axis=1, keepdims=True)
    centres, asked = unit(rng.normal(size=(3000, 16))), unit(rng.normal(size=(100, 16)))
    links = nearest.link_centres(centres)
    found, far = nearest.search_centres(centres, links, asked, 24)
    exact = np.argsort(-(asked @ centres.T), axis=1)[:, :24]
    assert np.mean([len(set(a) & set(b)) / 24 for a, b in zip(found.tolist(), exact.tolist())]) > 0.9
    assert far == pytest.approx(np.linalg.norm(asked[:, None] - centres[found], axis=2), abs=1e-6)
    held = [(row, {int(lists[2])}) for row, lists in enumerate(found)]  # a neighbour in each third list
    assert nearest.enough_ratio(centres, links, asked, held, 1.0, 24) == (pytest.approx(max(far[:, 2] / far[:, 0])), 24)
    held[0] = (0, {int(np.argmin(asked[0] @ centres.T))})  # in the farthest list
    assert nearest.enough_ratio(centres, links, asked, held, 0.99, 24)[1] == 24 < nearest.enough_ratio(centres, links, asked, held, 1.0, 24)[1]


def test_url_parts_rules_and_verdicts(spark):
    urls = [
        ("http://WWW.Example.com/en/a?x=1", "www.example.com", "/en/a", "www.example.com/en/"),
        ("https://blog.example.com/en/b#t", "blog.example.com", "/en/b", "example.com/en/"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("http://a.net/es/1", "a.net", "/es/1", "net/es/"),
        ("http://a.net/esx", "a.net", "/esx", None),
        ("http://a.com", "a.com", "", None), ("a.com/en/", "", "", None), (None, "", "", None), ("", "", "", None),
        ("x://y://b.com/q", "y:", "//b.com/q", None),
    ]
    pages = spark.createDataFrame([(i, u[0], "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, trees=3).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(urls))] == [u[1:] for u in urls]
    assert [got[i].verdict for i in range(4)] == ["allow", "block", "allow", "block"]
    assert {r.verdict for r in got.values()} <= {"allow", "block"}
    assert {r.verdict for r in url_filter.judge_urls(pages.where("page_id >= 4")).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_pipeline_over_a_small_folder(spark, rows, tmp_path):
    """Every stage takes copies, nulls, an empty and a long text; made-up labels and questions."""
    import corpus_pipeline

    kept = {r[0]: r for r in rows}
    spark.createDataFrame(list(kept.values()), SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    leaked = kept[203][1].split()[500:520]
    spark.createDataFrame([(1, " ".join(leaked))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    toxic, near, leaks, mixed = left
    assert toxic == set(kept) and len(near & {i for i in range(160) if i % 20 in (3, 7)}) == 1
    assert near - leaks == {203} and mixed <= leaks
    index = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert index.count() == docs.count()
