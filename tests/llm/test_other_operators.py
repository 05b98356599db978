"""URL rules, chat views, vector search and vector groups on small made-up rows."""

import math
import random

from pyspark.sql import functions as F

from tabwise.llm.chat_views import rotate_perspectives
from tabwise.llm.components import connected_components
from tabwise.llm.top_scores import top_scores
from tabwise.llm.url_rules import PAGE_RULES, judge_urls
from tabwise.llm.vector_dedup import band_layout, link_vectors


def judge(url, rules):
    """One address at a time, by the plain reading of the rules."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0]) + len(r[1]), len(r[0]), r[2]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_url_rules(spark):
    rules = PAGE_RULES + [("a.example.net", "/en/x", "block"), ("a-b.net", "/", "allow"), ("example.net", "/", "allow")]
    hosts = ["net", "example.net", "a.example.net", "b.a.EXAMPLE.net", "xexample.net", "a-b.net", "ab.net", "z.org", "org.", "é.com", "example.com:80", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ["", "/", "/en/", "/en/xy?q=/de/", "/de/#a", "?x=/en/", "/fr/1"]] + [None, "", "example.net/en/", "a://b://c/"]
    pages = spark.createDataFrame([(i, u, "k") for i, u in enumerate(urls + urls[:5])], "page_id long, url string, key string")
    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls) + 5
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == judge((urls + urls[:5])[r.page_id], rules)
    assert judge_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.verdict for r in judge_urls(pages, none).collect()} == {"allow"}


def test_chat_views(spark):
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", None), (1, 3, "ann", "Bye"),
        (2, 0, "system", "alone"), (None, 0, "ann", "lost"), (3, None, None, "who"), (3, 1, "cy", "me"),
    ]
    frame = spark.createDataFrame([(*t, "z") for t in turns], "conv_id long, turn long, role string, text string, speaker string")
    found = {(r.conv_id, r.speaker): r for r in rotate_perspectives(frame).collect()}
    assert set(found) == {(1, "ann"), (1, "bob"), (None, "ann"), (3, "cy")}
    ann = found[1, "ann"]
    assert ann.text == (
        "<|system|>\nBe brief.<|end|>\n<|assistant|>\nHi < |end|><|end|>\n<|user|>\nbob: <|end|>\n<|assistant|>\nBye<|end|>\n"
    )
    assert [ann.text[s.start : s.start + s.length] for s in ann.trained] == ["Hi < |end|><|end|>", "Bye<|end|>"]
    assert found[3, "cy"].text.startswith("<|user|>\nwho<|end|>\n<|assistant|>\nme")

    parts = rotate_perspectives(frame, turns_per_part=2).where("conv_id = 1 AND speaker = 'ann'").orderBy("part").collect()
    system = "<|system|>\nBe brief.<|end|>\n"
    assert [p.n_turns for p in parts] == [2, 2] and all(p.text.startswith(system) for p in parts)
    assert parts[0].text + parts[1].text[len(system) :] == ann.text
    assert [[p.text[s.start : s.start + s.length] for s in p.trained] for p in parts] == [["Hi < |end|><|end|>"], ["Bye<|end|>"]]
    assert rotate_perspectives(frame.limit(0)).count() == 0


def vectors(n, dims=16):
    """Random vectors; a third lies close to one of a few centres."""
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(3)]
    near = lambda c: [x + rng.gauss(0, 0.1) for x in c]
    return [near(centres[i % 9 // 3]) if i % 3 == 0 else [rng.gauss(0, 1) for _ in range(dims)] for i in range(n)]


def test_top_scores(spark):
    rows = [(i, [int(1024 * x) for x in v]) for i, v in enumerate(vectors(600))] + [(700, [0] * 16), (5, None), (None, [1] * 16), (701, [3, 4])]
    rows += [(702, rows[7][1]), (702, rows[7][1])]  # a repeated row
    found = top_scores(spark.createDataFrame(rows, "vec_id long, components array<long>"), F.col("vec_id") % 100 == 0, k=5, block_rows=200)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    usable = [(i, v) for i, v in rows if i is not None and v]
    for q, query in usable:
        if q % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in usable if i != q and len(v) == len(query))
            assert got[q] == scores[:5]


def test_vector_groups(spark):
    rows = [(i, v, i % 2) for i, v in enumerate(vectors(300))]
    rows += [(300, rows[3][1], 1), (301, rows[3][1], 1), (302, rows[3][1], None), (303, None, 1), (304, [0.0] * 16, 1), (305, [float("nan")] * 16, 1), (306, [1.0, None], 1), (307, [], 1)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, band int")

    def usable(v, label):
        return label is not None and v and None not in v and all(map(math.isfinite, v)) and any(v)

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))

    links = {i: 0 for i, _, _ in rows}
    group = {i: i for i in links}
    for i, a, la in rows:
        for j, b, lb in rows:
            if i < j and la == lb and usable(a, la) and usable(b, lb) and cosine(a, b) >= 0.98:
                links[i] += 1
                links[j] += 1
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    assert sum(links.values()) > 1000
    # small blocks make several of each crowded group
    for block in (2048, 10):
        found = link_vectors(frame, group_rows=block).collect()
        assert len(found) == len(rows)
        assert all(r.n_links <= links[r.vec_id] for r in found)
        assert sum(r.n_links for r in found) >= 0.99 * sum(links.values())
        assert sum(r.component_id == group[r.vec_id] for r in found) >= 0.99 * len(rows)
    assert link_vectors(frame.limit(0)).count() == 0


def test_bands_miss_one_link_in_a_million():
    for rows in (10, 50_000, 10**9):
        bits, bands = band_layout(rows, 0.98)
        assert (1 - (1 - math.acos(0.98) / math.pi) ** bits) ** bands <= 1e-6


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (103, 101), (100, 100)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 103: 100}
