"""Repeated passages against a comparison of every run of 51 words, on invented texts."""

from __future__ import annotations

import random
import re

from quayside.llm import substring_dedup
from tests.llm.conftest import prose


def corpus():
    """Copies, near copies, passages of 49 to 70 words in foreign surroundings, and one doc_id with two texts."""
    pick = random.Random(11)
    shared = [prose(100 + n, length) for n, length in enumerate((49, 50, 51, 52, 55, 60, 70))]
    rows = [(i, prose(i, pick.randint(60, 200))) for i in range(40)]
    for i in range(40, 90):
        rows.append((i, "  ".join([prose(i, pick.randint(0, 30)), pick.choice(shared), prose(i + 500, pick.randint(0, 30)), pick.choice(shared)])))
    rows += [(i, rows[i % 5][1]) for i in range(90, 120)] + [(i, rows[i % 7][1] + " more") for i in range(120, 130)]
    return [*rows, (3, rows[50][1]), (3, rows[50][1]), (None, rows[0][1]), (130, None), (131, ""), (132, prose(1, 30)), (133, prose(1, 30))]


def brute_force(rows):
    """For every document its words that lie in a run of 51 that another doc_id has, and those that an earlier one has."""
    places, holders = {}, {}
    for i, text in rows:
        if i is not None:
            words = list(re.finditer(r"[^\x20\x09-\x0D]+", text or ""))
            places[i, text] = words
            for k in range(len(words) - 50):
                holders.setdefault(tuple(w[0] for w in words[k : k + 51]), set()).add(i)
    found, cut = {}, {}
    for (i, text), words in places.items():
        runs = [(k, holders[tuple(w[0] for w in words[k : k + 51])]) for k in range(len(words) - 50)]
        found[i, text] = {w for k, held in runs if len(held) > 1 for w in range(k, k + 51)}
        cut[i, text] = {w for k, held in runs if min(held) < i for w in range(k, k + 51)}
    return places, found, cut


def test_passages_equal_a_full_comparison(spark):
    rows = corpus()
    places, found, cut = brute_force(rows)
    table = spark.createDataFrame([(i, t, 1, 2, 3, 4) for i, t in rows],
                                  "doc_id bigint, text string, _repeats int, passages int, version int, owner int").repartition(6)
    got = {}
    for r in substring_dedup.repeated_passages(table).collect():
        text = next(t for i, t in places if i == r["doc_id"] and r["n_words"] == len(re.findall(r"\S+", (t or "").encode()[r["start"] : r["end"]].decode())))
        inside = {k for k, w in enumerate(places[r["doc_id"], text]) if r["start"] <= len(text[: w.start()].encode()) < r["end"]}
        got.setdefault(r["doc_id"], []).append(len(inside))
        assert r["removed"] == (r["first_doc_id"] < r["doc_id"]) and r["n_words"] > 50
    counted = {}
    for (i, _), words in found.items():
        counted[i] = counted.get(i, 0) + len(words)
    assert {i: sum(n) for i, n in got.items()} == {i: n for i, n in counted.items() if n}
    left = {(r["doc_id"], r["text"]) for r in substring_dedup.remove_repeats(table).collect()}
    kept_words = sorted((-1 if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in left)
    expected = [(i, [w[0] for k, w in enumerate(words) if k not in cut[i, t]]) for (i, t), words in places.items()]
    expected = [(i, w) for i, w in expected if w or i in (130, 131)] + [(-1, re.findall(r"\S+", rows[0][1]))]
    assert kept_words == sorted(expected)
