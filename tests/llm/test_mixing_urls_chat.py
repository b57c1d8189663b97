"""Source mixing, address verdicts and chat windows on small made-up tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from llm_rows import frame, words
from roadlake.llm import mixing
from roadlake.llm.chat_format import format_conversations, read_windows
from roadlake.llm.url_rules import judge_urls


def plain_targets(sizes):
    """Share 150% of all words by weight, round after round, until no source exceeds twice its size."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    target, rest = {}, 1.5 * sum(sizes.values())
    while over := [
        n for n in names if n not in target and rest * weight[n] > 2 * sizes[n] * sum(weight[m] for m in names if m not in target)
    ]:
        target |= {n: 2 * sizes[n] for n in over}
        rest = 1.5 * sum(sizes.values()) - sum(target.values())
    open_weight = sum(weight[n] for n in names if n not in target)
    return {n: target.get(n, rest * weight[n] / open_weight if open_weight else 0) for n in names}


@pytest.mark.parametrize("group_rows", [20, 20_000])
def test_mix(spark, odd_rows, no_docs, monkeypatch, group_rows):
    monkeypatch.setattr(mixing, "GROUP_ROWS", group_rows)
    rows = [(i, words(i, 5 + i % 90), "en", "abcde"[min(4, i % 9)]) for i in range(100, 700)] + odd_rows[:6]
    docs = frame(spark, rows)
    found = mixing.mix_sources(docs).collect()
    sizes, taken = Counter(), defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 2
    expected = plain_targets(sizes)
    for r in found:
        assert r.target == pytest.approx(expected[r.source]) and r.source_size == sizes[r.source]
    for source, target in expected.items():
        assert abs(taken[source] - target) <= max(0.02 * target, 5)
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in found}
    assert Counter(r.doc_id for r in mixing.mixed_documents(docs).collect()) == Counter({r.doc_id: r.copies for r in found})
    assert mixing.mix_sources(no_docs).count() == 0


def test_urls(spark):
    pages = [(i, f"http://w{i % 7}.Example.NET/{'en' if i % 2 else 'xx'}/{i}") for i in range(60)]
    pages += [
        (100, None), (101, "example.net/en/"), (102, "x://A.b.example.com/de/1?q#f"), (103, "ftp://org/fr/"),
        (104, "http://notexample.com/de/1"), (105, "http://other.test/xx/1"), (106, "http://net"), (106, "http://net"),
    ]
    table = spark.createDataFrame([(*p, "html", "x") for p in pages], "page_id long, url string, html string, verdict string")
    found = {r.page_id: tuple(r)[1:5] for r in judge_urls(table).collect()}
    assert judge_urls(table).count() == len(pages)
    assert found[1] == ("w1.example.net", "/en/1", "example.net/en/", "allow")
    assert found[2] == ("w2.example.net", "/xx/2", "net/", "block")
    assert found[100] == found[101] == ("", "", None, "allow")
    assert found[102] == ("a.b.example.com", "/de/1", "example.com/de/", "block")
    assert found[103] == ("org", "/fr/", "org/fr/", "allow")
    assert found[104][2] is None
    assert found[105] == ("other.test", "/xx/1", None, "block")  # learned: /xx/ was always blocked
    assert found[106] == ("net", "", None, "allow")
    assert judge_urls(table.limit(0)).count() == 0


def test_urls_with_deep_paths_and_hosts(spark):
    pages = [(i, f"http://h{i}.net/2021/05/{'a/b/casino' if i % 2 else 'c'}/{i}") for i in range(40)]
    pages += [(i, f"http://bets.a.b.c.d.example.com/{'de' if i % 2 else 'xx'}/{i}") for i in range(40, 80)]
    pages += [(100, "http://other.test/2022/11/x/y/casino/7"), (101, "http://bets.p.q.r.s.test/1"), (102, "http://other.test/2022/z")]
    table = spark.createDataFrame(pages, "page_id long, url string")
    found = {r.page_id: (r.verdict, r.because) for r in judge_urls(table).collect()}
    assert found[100] == ("block", ["path:casino"])
    assert found[101] == ("block", ["host:bets"])
    assert found[102] == ("allow", None)


def test_chat_windows(spark):
    # Made-up turns, among them texts that look like the template's own marks.
    tricky = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|> \\<|", None, "", "<", "|x", "a\nb"]
    turns = [(1, i, ("user", "assistant")[i % 2], tricky[i % 8]) for i in range(30)]
    turns += [(2, 0, "system", "be brief"), *((2, i, ("user", "assistant")[i % 2], words(i, 7 * i % 50)) for i in range(1, 40))]
    turns += [(None, None, None, None), (3, 1, "assistant", words(9, 500)), (3, 1, "assistant", words(9, 500))]
    table = spark.createDataFrame([(*t, 9) for t in turns], "conv_id long, turn long, role string, text string, window int")
    windows = read_windows(format_conversations(table, budget=100, history=30)).orderBy("conv_id", "window").collect()
    said, learned = defaultdict(list), defaultdict(list)
    for w in windows:
        said[w.conv_id] += [(t.role, t.text) for t in w.turns]
        learned[w.conv_id] += w.learned
        if w.conv_id == 2 and w.window:
            assert w.text.startswith("<|turn|>system<|text|>be brief<|end|>") and w.context_turns >= 1
        assert len(w.text.split()) <= 100 or len(w.turns) == 1
    for conv_id in (None, 1, 2, 3):
        expected = [(r or "", t or "") for c, _, r, t in turns if c == conv_id]
        assert said[conv_id] == expected
        assert learned[conv_id] == [t for r, t in expected if r == "assistant"]
    assert format_conversations(table.limit(0)).count() == 0


def plain_verdict(tokens, judged):
    """The verdict of the surest rule among all combinations of a page's tokens; allow without any."""
    best = (0.0,)
    for size in range(1, len(tokens) + 1):
        for part in map(set, combinations(sorted(tokens), size)):
            verdicts = Counter(verdict for known, verdict in judged if part <= known)
            for verdict, count in verdicts.items():
                if count / verdicts.total() >= 0.9:
                    best = max(best, (count / verdicts.total(), count, verdict))
    return best[-1] if len(best) > 1 else "allow"


def test_mined_verdicts_equal_all_combinations(spark):
    rng = random.Random(5)
    path = lambda: "/".join(rng.sample("abcdefg", rng.randint(1, 4)))
    urls = [f"http://{rng.choice(['x.net', 'x.org/fr', 'example.net/en', 'y.test', 'z.test'])}/{path()}" for _ in range(90)]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    tokens = {
        r.page_id: {f"host:{x}" for x in r.host.split(".")} | {f"path:{x}" for x in r.path.split("/") if x} for r in found
    }
    judged = [(tokens[r.page_id], r.verdict) for r in found if r.rule]
    assert 20 < len(judged) < 80
    for r in found:
        if not r.rule:
            assert r.verdict == plain_verdict(tokens[r.page_id], judged)
            assert set(r.because or ()) <= tokens[r.page_id]


def test_pages_that_share_a_long_path_are_mined_quickly(spark):
    # With each combination of 40 shared words a rule of its own, this would never end.
    shared = "/".join(f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40))
    pages = [(i, f"http://site.net/{shared}/{i}") for i in range(30)] + [(99, "http://other.test/wordaz/1")]
    found = {r.page_id: (r.verdict, r.because) for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string")).collect()}
    assert found[99] == ("block", ["path:wordaz"])
