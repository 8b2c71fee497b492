"""Word runs, hard negatives and URL verdicts against brute-force versions. All texts, vectors and URLs here are made up for the tests."""

import hashlib
import math
import random

import numpy as np

from uptake.llm import negatives, runs, urls


def all_runs(s, least):
    """Every stretch with a smallest period, by trying all periods from the smallest."""
    found = {}
    for period in range(1, len(s) // 2 + 1):
        i = 0
        while i + period < len(s):
            j = i
            while j + period < len(s) and s[j] == s[j + period]:
                j += 1
            if j + period - i >= max(least, 2 * period):
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_brute_force():
    rng = random.Random(4)
    for _ in range(400):
        s = [rng.randrange(rng.choice((1, 2, 3))) for _ in range(rng.randint(0, 50))]
        least = rng.choice((2, 5, 12))
        assert [tuple(r) for r in runs.find_runs(np.array(s, np.int64), least).tolist()] == all_runs(s, least)


def test_common_beginnings():
    s = np.array([0, 1, 0, 1, 0, 2, 0, 1, 0])
    a, b = np.triu_indices(len(s), 1)
    want = [next((k for k in range(len(s) - j) if s[i + k] != s[j + k]), len(s) - j) for i, j in zip(a, b, strict=True)]
    assert runs.SuffixTree(s).common(a, b).tolist() == want


def test_collapsed_documents(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "é\u00a0x  " * 30, "a b " * 3000, "go " * 12, "go " * 11]
    for _ in range(60):
        line = [rng.choice("abcdefgh") for _ in range(rng.randint(1, 9))]
        before, after = ([rng.choice("abcdefgh") for _ in range(rng.randint(0, 30))] for _ in range(2))
        texts.append(" ".join(before + line * rng.randint(1, 5) + after))
    texts.append(texts[-1])
    docs = spark.createDataFrame([(k, t, 7, "own") for k, t in enumerate(texts)], "doc_id long, text string, start int, collapsed string")
    found = {r.doc_id: r for r in runs.run_digests(docs).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        s = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        s = [w for w in s if w]
        want = all_runs(s, 12)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        longest = min(want, key=lambda r: (-r[1], r[0], r[2]), default=None)
        r = found[k]
        assert r.n_runs == len(want) and (r.start, r.length, r.period) == (longest or (None,) * 3)
        assert r.exponent_milli == (longest and 1000 * longest[1] // longest[2])
        assert r.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % run for run in want).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(" ".join(w for i, w in enumerate(s) if i not in gone).encode()).hexdigest()
    assert runs.run_digests(docs.where("doc_id < 0")).count() == 0


def brute_negatives(rows, positives, keep, least, most):
    valid = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(valid[a][1], valid[b][1], strict=True))
    found = []
    for anchor in (i for i in valid if i % 10 == 0):
        order = sorted((i for i in valid if i != anchor), key=lambda i: (-score(anchor, i), i))
        for positive in [i for i in order if valid[i][0] == valid[anchor][0]][:positives]:
            p = score(anchor, positive)
            near = [i for i in order if valid[i][0] != valid[anchor][0] and least * p <= 100 * score(anchor, i) <= most * p][:keep]
            found += [(anchor, positive, k + 1, i, p, score(anchor, i)) for k, i in enumerate(near)]
    return sorted(found)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "WINDOW", 16)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 12))
    x = centres[rng.integers(0, 6, 300)] + 0.4 * rng.standard_normal((300, 12))
    x[50:80], x[90] = x[50], 0
    rows = [(k, v.tolist(), int(k) % 4) for k, v in enumerate(x.astype(np.float32))]
    rows += [(400, None, 1), (410, [math.nan] * 12, 1), (420, rows[3][1], None), (430, [None] * 12, 0), (440, [], 2), rows[50], rows[0]]
    table = spark.createDataFrame([(*r, "own", 1) for r in rows], "vec_id long, embedding array<float>, label int, score string, block int")
    found = negatives.hard_negatives(table, anchors="vec_id % 10 = 0", positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == brute_negatives(dict((r[0], r) for r in rows).values(), 3, 4, 30, 90)
    assert negatives.hard_negatives(table.where("vec_id < 0")).count() == 0


def test_hard_negatives_over_many_lanes(spark, monkeypatch):
    monkeypatch.setattr(negatives, "WINDOW", 8)
    monkeypatch.setattr(negatives, "LANE_BYTES", 2000)
    rng = np.random.default_rng(5)
    x = rng.standard_normal((250, 6)) * np.where(np.arange(250) % 9, 1, 400)[:, None]
    x[100:160] = x[100]
    rows = [(k, v.tolist(), int(k) % 3) for k, v in enumerate(x.astype(np.float32))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = negatives.hard_negatives(table, anchors="vec_id % 10 = 0", positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == brute_negatives(rows, 3, 4, 30, 90)


def test_lanes_bound_what_a_search_hands_over(spark):
    """The matches handed over do not grow with the number of shuffle partitions."""
    rng = np.random.default_rng(6)
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(rng.standard_normal((3000, 4)).astype(np.float32))]
    measured = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").select("vec_id", "label", "embedding").mapInArrow(lambda b: negatives._measured(b, np.eye(4), 256), negatives._ROW)
    packed = negatives.windows(measured)
    asked = measured.where("vec_id < 20").selectExpr("*", f"array({-negatives.ANY}) as low", f"array({negatives.ANY}) as high")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        assert negatives.best_matches(asked, packed, True, 5).count() == 20 * 5
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_vectors_are_stored_one_by_one(spark):
    """A stored row stays small, since a reader holds thousands of rows at a time."""
    rows = spark.range(3000).selectExpr("id as vec_id", "1 as label", "array(float(id), float(1)) as embedding")
    packed = negatives.windows(rows.select("vec_id", "label", "embedding").mapInArrow(lambda b: negatives._measured(b, np.eye(2), 256), negatives._ROW))
    assert spark.read.parquet(*packed.inputFiles()).count() == 3000
    assert packed.selectExpr("sum(size(ids))").first()[0] == 3000


def test_score_bounds_hold_and_rule_out():
    rng = np.random.default_rng(3)
    directions = np.linalg.qr(rng.standard_normal((8, 8)))[0]
    angles = lambda v: np.arccos(np.clip(v @ directions.T / np.linalg.norm(v, axis=1, keepdims=True), -1, 1))
    anchors, rows = 100 * rng.standard_normal((50, 8)), 300 * directions[0] + 5 * rng.standard_normal((20, 8))
    norms, near = np.linalg.norm(rows, axis=1), angles(rows)
    low, high = negatives.score_bounds(np.linalg.norm(anchors, axis=1), angles(anchors), np.array([norms.min(), norms.max()]), near.min(0), near.max(0))
    scores = anchors @ rows.T
    assert (low <= scores.min(1)).all() and (scores.max(1) <= high).all()
    # Bounds of rows in one direction are far tighter than those from norms alone.
    assert np.mean(high - low) < 0.5 * np.mean(2 * np.linalg.norm(anchors, axis=1) * norms.max())


def test_names_split_into_words():
    known = {"free": 50, "casino": 20, "bets": 10, "a": 90, "in": 80}
    counts = {(i, j - i): math.log10(known["freecasinobets"[i:j]] / 1000) for i in range(14) for j in range(i, 15) if "freecasinobets"[i:j] in known}
    assert urls.split_name("freecasinobets", counts, 3.0) == ["free", "casino", "bets"]
    assert urls.split_name("zzqx", {}, 3.0) == ["zzqx"]
    assert urls.split_name("", {}, 3.0) == []


def test_url_verdicts(spark):
    rules = (urls.Rule("net/", True), urls.Rule("good.net/en/", False), urls.Rule("org/fr/", False))
    texts = " ".join(["free casino win news garden daily weather music"] * 5)
    names = ["free-casino.com", "casino-win.com", "win-casino.com", "daily-news.com", "garden-news.com", "daily-weather.com", "music-garden.com", "weather-news.com"]
    pages = [(k, f"http://{name}/page/{k}", f"<p class='casino'>{texts}</p>") for k, name in enumerate(names * 4)]
    odd = {
        100: (None, "", "", None), 101: ("no host", "", "", None), 102: ("ftp://A.Good.NET/en/x?q#f", "a.good.net", "/en/x", "good.net/en/"),
        103: ("http://x.net/EN/", "x.net", "/EN/", "net/"), 104: ("http://x.net", "x.net", "", None), 105: ("http://notgood.net/en/", "notgood.net", "/en/", "net/"),
        106: ("a://b.org/fr/://c", "b.org", "/fr/://c", "org/fr/"), 107: ("://?/", "", "", None), 108: ("http://" + "k" * 5000 + "/\n", "k" * 5000, "/\n", None),
        109: ("http://freecasinowin.com/", "freecasinowin.com", "/", None), 110: ("http://dailygardenmusic.com/", "dailygardenmusic.com", "/", None),
    }
    pages += [(k, url, None) for k, (url, *_) in odd.items()]
    table = spark.createDataFrame([(*p, "own", 1) for p in pages + pages[-1:]], "page_id long, url string, html string, rule string, id int")
    rows = urls.judge_urls(table, rules).collect()
    found = {r.page_id: r for r in rows}
    assert len(rows) == len(pages) + 1
    assert all(found[k][1:4] == tuple(want) for k, (_, *want) in odd.items())
    assert [found[k].verdict for k in (102, 103, 105, 106, 109, 110)] == ["allow", "block", "block", "allow", "block", "allow"]
    assert all((found[k].verdict == "block") == ("casino" in name) for k, name in enumerate(names))
    assert urls.judge_urls(table.where("page_id < 0"), rules).count() == 0
    assert {r.verdict for r in urls.judge_urls(table.where("page_id = 110")).collect()} == {"allow"}


