"""Clusters, hard negatives and secrets on small rows, against plain versions of what they compute."""

import hashlib
import math
import random
import re

import numpy as np
import pytest

from cuadra.llm import centroids, hard_negatives, secret_scan
from cuadra.operators.merge import live_parts

VECTORS = "vec_id long, embedding array<float>, label int, cluster string, score string"


def made_up_vectors(n, size, seed=5):
    """Clustered vectors with ties, copies and rows that can't take part."""
    rng = np.random.default_rng(seed)
    middles = rng.normal(0, 0.3, (5, size))
    rows = []
    for i in range(n):
        v = (middles[i % 5] + rng.normal(0, 0.1, size)).astype(np.float32).tolist()
        rows.append((i, rows[-1][1] if i % 9 == 8 else v, int(rng.integers(0, 3)), "x", "y"))
    bad = [None, [], [0.5] * (size - 1), [None] + [0.1] * (size - 1), [math.nan] + [0.1] * (size - 1), [math.inf] + [0.1] * (size - 1)]
    return rows + [(n + i, v, 1, "x", "y") for i, v in enumerate(bad)] + [(n + 10, [0.0] * size, None, None, None)]


def whole(v, scale):
    return [math.floor(float(x) * scale) for x in v]


def usable(v, size):
    return v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)


def plain_clusters(rows, k, rounds, scale, size):
    kept = [(i, whole(v, scale)) for i, v, *_ in rows if usable(v, size)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in start[:k]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        groups = [[] for _ in centres]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    found = [(i, *nearest(v)) for i, v in kept]
    return sorted((
        i, n, d, sum(e for _, e, m in found if m == n), sum(e for _, e, _ in found), hashlib.sha256(",".join(map(str, centres[n])).encode()).hexdigest()
    ) for i, d, n in found)


@pytest.mark.parametrize("n, size", [(300, 12), (3, 12), (1, 12)])
def test_clusters_equal_a_plain_version(spark, n, size):
    rows = made_up_vectors(n, size)
    rows += rows[:2]  # repeated rows count each
    got = centroids.cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(4), k=7, size=size, lead=4)
    assert sorted(map(tuple, got.collect())) == plain_clusters(rows, 7, 3, 64, size)


def test_clusters_of_no_vectors(spark):
    got = centroids.cluster_vectors(spark.createDataFrame([], VECTORS))
    assert got.count() == 0 and got.columns[:3] == ["vec_id", "cluster", "distance"]


def test_bound_never_loses_the_nearest_centroid():
    rng = np.random.default_rng(1)
    v, centres = rng.integers(-90, 90, (2000, 20)), rng.integers(-90, 90, (9, 20))
    axes = np.linalg.qr(rng.normal(size=(20, 5)))[0]
    cluster, distance = centroids.nearest_centroids(v, *centroids.rotated(v, axes), centres, axes)
    exact = ((v[:, None, :] - centres) ** 2).sum(axis=2)
    assert (distance == exact.min(axis=1)).all() and (cluster == exact.argmin(axis=1)).all()


@pytest.mark.parametrize("most", [0, 1, 150, 40_000, 1_000_000])
def test_packed_products_are_exact(most):
    rng = np.random.default_rng(most)
    a, b = rng.integers(-most, most + 1, (7, 30)), rng.integers(-most, most + 1, (11, 30))
    assert (hard_negatives.packed_products(a, b) == a @ b.T).all()


def plain_negatives(rows, every, size):
    kept = [(i, whole(v, 256), label) for i, v, label, *_ in rows if usable(v, size) and label is not None]
    out = []
    for a, v, label in kept:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, m) for i, w, m in kept if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(s, i) for s, i, m in scored if m != label and 50 * -p <= 100 * -s <= 95 * -p][:3]
            out.extend((a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits, 1))
    return sorted(out)


@pytest.mark.parametrize("n, block", [(260, 40), (260, 10_000), (2, 10)])
def test_hard_negatives_equal_a_plain_version(spark, n, block):
    from pyspark.sql import functions as F

    rows = made_up_vectors(n, 10)
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows + rows[:3], VECTORS).repartition(3), F.col("vec_id") % 7 == 0, block=block)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, 7, 10)


def test_hard_negatives_of_no_vectors(spark):
    from pyspark.sql import functions as F

    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") > 0).count() == 0


def plain_spans(text):
    """The three default rules by plain search: all matches first, then the short ones dropped."""
    text, found = text or "", []
    for place, (kind, pattern, group, least) in enumerate([
        ("assign", r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32),
    ]):
        found += [(m.start(), place, m.end(), kind) for m in re.finditer(pattern, text) if len(m.group(group)) >= least]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def made_up_secrets():
    """Invented credentials in invented texts, with short values, overlaps and wide characters."""
    rng = random.Random(8)
    parts = [
        "password = hunter2hunter2", "token: short", "Api_Key='abcDEF123456'", "secret : token=abcdefgh1", "AKIA" + "Z9" * 6, "AKIAZ9", "AKIAAKIA" + "B" * 8,
        "0123456789abcdef" * 2, "deadbeef", "f" * 40 + "token=" + "0a" * 20, "\U0001f511 é", "plain words", "\n", "passwd=\"x\" ", "apikey==========",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(200)]
    return texts + [None, "", "\U0001f511token=12345678", "word " * 50_000 + "token=abcdefgh", *texts[:3]]


def test_secrets_equal_plain_searches(spark, tmp_path):
    texts = made_up_secrets()
    docs = spark.createDataFrame([(i, t, "b", "s") for i, t in enumerate(texts)], "doc_id long, text string, blob string, spans string").repartition(4)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for r in secret_scan.document_secrets(spark, str(tmp_path)).collect():
        spans = plain_spans(texts[r.doc_id])
        assert r.spans == spans and r.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in spans.split(",")) for k in ("assign", "access", "hex")]


def test_ledger_scans_only_new_texts_and_rules(spark, tmp_path):
    """Made-up credentials in three versions of a file."""
    ledger = str(tmp_path / "ledger")
    rows = [("a@1", "token=abcdefgh"), ("b@1", "token=abcdefgh"), ("a@2", "removed")]
    versions = spark.createDataFrame(rows, "path string, text string")

    def scanned():
        return spark.read.parquet(live_parts(spark, ledger)[-1].path).select("rules").collect()

    first = {r.path: len(r.spans) for r in secret_scan.scan_versions(versions, "path", ledger).collect()}
    assert first == {"a@1": 1, "b@1": 1, "a@2": 0} and len(scanned()) == 2
    later = versions.union(spark.createDataFrame([("a@3", "removed, 0123456789")], versions.schema))
    assert secret_scan.scan_versions(later, "path", ledger).count() == 4 and len(scanned()) == 1
    rules = (*secret_scan.RULES[:2], secret_scan.Rule("hex", 2, "[0-9a-f]{10,}", 0, 10))
    newer = {r.path: [s.rule for s in r.spans] for r in secret_scan.scan_versions(later, "path", ledger, rules).collect()}
    assert newer == {"a@1": ["assign:1"], "b@1": ["assign:1"], "a@2": [], "a@3": ["hex:2"]}
    assert [r.rules for r in scanned()] == [["hex:2"]] * 3


def test_secrets_of_no_versions(spark, tmp_path):
    assert secret_scan.scan_versions(spark.createDataFrame([], "path string, text string"), "path", str(tmp_path / "l")).count() == 0
