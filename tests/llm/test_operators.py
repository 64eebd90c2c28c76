"""Corpus operators against plain versions, on small odd tables and on none."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import (decontamination, jaccard_join, language_id, license_scan, ngram_lm, packing, quality_rules, sharding,
                          substring_dedup, url_filter)
from quayside.llm.components import connected_components
from tests.llm.conftest import prose


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_language_model_against_plain_counts(documents, nothing, odd_rows):
    got = sorted(map(tuple, ngram_lm.score_documents(documents).collect()), key=str)
    counts, running = Counter(), 0
    for i, text in odd_rows:
        if i is None or zlib.crc32(str(i).encode()) % 10:
            counts.update([*words(fold(text)), None])
            running += len(words(text)) + 1
    base = lambda w: math.log10((counts[w] + 0.1) / (running + 0.1 * (len(counts) + 1)))
    want = sorted(((i, i is not None and zlib.crc32(str(i).encode()) % 10 == 0, len(words(t)) + 1, sum(counts[w] > 0 for w in [*words(fold(t)), None]),
                    running, sum(map(base, [*words(fold(t)), None]))) for i, t in odd_rows), key=str)
    assert [g[:5] for g in got] == [w[:5] for w in want]
    assert np.allclose([g[5] for g in got], [w[5] for w in want]) and all(g[6] < 0 for g in got)
    assert ngram_lm.score_documents(nothing).count() == 0


def test_mixture_prefers_the_estimate_that_predicts(spark):
    weights = ngram_lm.learn_mixture([(5, 60, 20, 1000), (2, -1, 40, 1000)])
    assert weights[5, 0] > 0.95 and weights[2, 1] > 0.95 and np.allclose(weights.sum(axis=1), 1)


def test_language_model_prefers_seen_order(spark):
    rows = [(i, "red fox runs home") for i in range(2, 60)] + [(1000, "red fox runs home"), (1001, "home runs fox red")]
    got = {r["doc_id"]: r["score"] for r in ngram_lm.score_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[1000] > got[1001] + 2


def test_licences_against_plain_search(documents, nothing, odd_rows, spark):
    found = {r["doc_id"]: r for r in license_scan.scan(documents).collect()}
    for i, text in odd_rows:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))
        at = sorted(k for p, _ in license_scan.PHRASES for k in range(len(own)) if own[k : k + len(p.split())] == p.split())
        row = found[i]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (len(own), len(at), *((at[0], at[-1]) if at else (None, None)))
    assert found[20]["base_labels"] == "apache,cc-by" and found[20]["labels"] == "apache,apache-2.0,cc-by,cc-by-4.0"
    notices = [(i, prose(i, 30) + "\n" + n.text.title() + ". " + prose(i + 50, 30)) for i, n in enumerate(license_scan.NOTICES)]
    labels = {r["doc_id"]: r["labels"].split(",") for r in license_scan.scan(spark.createDataFrame(notices, "doc_id int, text string")).collect()}
    assert all(n.label in labels[i] for i, n in enumerate(license_scan.NOTICES))
    assert license_scan.scan(nothing).count() == 0


def test_every_notice_of_a_text_is_found(spark):
    pairs = [(a, b) for a in license_scan.NOTICES for b in license_scan.NOTICES if a.label < b.label]
    rows = [(i, prose(i, 30) + "\n" + a.text + "\n" + prose(i + 500, 30) + "\n" + b.text) for i, (a, b) in enumerate(pairs)]
    labels = {r["doc_id"]: r["labels"].split(",") for r in license_scan.scan(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [(a.label, b.label) for i, (a, b) in enumerate(pairs) if not {a.label, b.label} <= set(labels[i])] == []


def test_notices_with_added_words_are_found(spark):
    rows, want = [], []
    for seed in range(400):
        chosen = random.Random(seed)
        notice = chosen.choice(license_scan.NOTICES)
        text = notice.text
        for i, phrase in enumerate(notice.required):
            text = text.replace(phrase, f"<{i}>")
        own = text.split()
        for word in prose(seed, license_scan.SLACK).split():
            own.insert(chosen.randrange(len(own) + 1), word)
        text = " ".join(own)
        for i, phrase in enumerate(notice.required):
            text = text.replace(f"<{i}>", phrase)
        # The notice's own words stand elsewhere in the text too.
        rows.append((seed, " ".join(chosen.sample(notice.text.split() * 3, 12)) + prose(seed + 1, 40) + " " + text))
        want.append(notice.label)
    got = {r["doc_id"]: r["labels"].split(",") for r in license_scan.scan(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [(i, label) for i, label in enumerate(want) if label not in got[i]] == []


def test_no_notice_reaches_into_the_next_text(spark):
    notice = next(n for n in license_scan.NOTICES if n.label == "gpl")
    first, second = notice.text.split(" under ")
    rows = spark.createDataFrame([(1, first), (2, "under " + second.replace("general", "")), (3, None)], "doc_id int, text string").coalesce(1)
    assert {r["labels"] for r in license_scan.scan(rows).collect()} == {""}


def test_urls(spark):
    model = url_filter.train(url_filter.labelled_urls(spark))
    urls = ["http://www.Example.com/en/1?x=1", "http://a.example.com/en/1", "https://sub.net/es/", "https://net.org/es/", "ftp://x.com", "x.com/en/", None,
            "http://lucky-casino-bets.org/win", "http://village-school.org/news"]
    got = {r["page_id"]: r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), model).collect()}
    assert [got[i]["rule"] for i in range(7)] == ["www.example.com/en/", "example.com/en/", "net/es/", None, None, None, None]
    assert (got[0]["host"], got[0]["path"], got[5]["host"], got[6]["path"]) == ("www.example.com", "/en/1", "", "")
    assert [got[i]["verdict"] for i in (0, 1, 2, 7, 8)] == ["allow", "block", "block", "block", "allow"]
    assert "Python" not in url_filter.judge_urls(spark.createDataFrame([(1, "a")], "page_id int, url string"), model)._jdf.queryExecution().toString()


def test_languages_on_held_out_texts(spark, documents, nothing):
    # Two invented languages that differ in their syllables.
    text = lambda i: prose(i, 60) if i % 2 else prose(i, 60).translate(str.maketrans("ktmrslb", "pdnvzgw"))
    rows = spark.createDataFrame([(i, text(i), "odd" if i % 2 else "even") for i in range(80)], "doc_id bigint, text string, lang string")
    model = language_id.train(rows.where("doc_id < 40"))
    got = language_id.identify(rows.where("doc_id >= 40"), *model).collect()
    assert all(r["lang_pred"] == ("odd" if r["doc_id"] % 2 else "even") and 0 <= r["score"] <= 1 for r in got) and len(got) == 40
    odd = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(documents, *model).collect()}
    assert {odd[i] for i in (4, 5, 6, 13)} == {"und"} and odd[12] != "und"
    assert language_id.identify(documents, *language_id.train(nothing)).where("lang_pred <> 'und'").count() == 0


def test_shards(spark, nothing, documents, odd_rows):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    got = sharding.assign_shards(rows, 3, [1, 1, 2]).collect()
    share = Counter(r["shard"] for r in got)
    assert abs(share[2] - 3000) < 250 and all(r["size"] == 10 and r["grown_shard"] in (r["shard"], 3) for r in got)
    for shard in share:
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(share[shard]))
    assert sharding.assign_shards(documents, 24).count() == len(odd_rows) and sharding.assign_shards(nothing, 24).count() == 0


@pytest.mark.parametrize("length, percent", [(3, 90), (5, 80)])
def test_similarity_components_against_all_pairs(spark, documents, nothing, odd_rows, length, percent):
    rows = list(odd_rows)
    for i in range(100, 160):  # copies of one text with ever more changed words, so that some only link through others
        changed = prose(1, 120).split(" ")
        for k in range((i - 100) // 6):
            changed[(k * 37 + i) % 120] = f"w{i}"
        rows.append((i, " ".join(changed)))
    sets = {}
    for i, text in rows:
        own = words(fold(text))
        sets[i] = {tuple(own[k : k + length]) for k in range(len(own) - length + 1)} if len(own) >= length else {tuple(own)} - {()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in filter(None, sets):
            for b in filter(None, sets):
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                    group[a] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in filter(None, sets)):
            break
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = jaccard_join.similarity_components(table, length, percent).collect()
    assert len(got) == len(rows) and {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}
    kept = jaccard_join.keep_one_of_each(documents, length, percent)
    assert kept.columns == documents.columns and {1, 4, 5, 7, None} <= {r["doc_id"] for r in kept.collect()} and kept.where("doc_id IN (2, 3)").count() == 0
    assert jaccard_join.similarity_components(nothing, length, percent).count() == 0


def test_components_of_a_chain(spark):
    chain = spark.range(50).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["component"] for r in connected_components(chain).collect()} == {0}


def test_large_sets_of_one_phrase_are_parted(spark, monkeypatch):
    """Long texts that one shared phrase chained to a group leave it, so that only near copies are compared in full."""
    monkeypatch.setattr(jaccard_join, "GROUP_SHINGLES", 10_000)
    texts = [prose(100 + n, 6000) for n in range(5)]
    rows = [*enumerate(texts), (5, texts[2] + " more"), (6, prose(3, 50)), (7, prose(3, 50) + " more")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    groups = spark.createDataFrame([(n, 0) for n in range(6)] + [(6, 6), (7, 6)], "node bigint, component bigint")
    parted = jaccard_join._narrowed(documents, jaccard_join._describe(documents, 5), groups, 5, 80)
    assert sorted(map(tuple, parted.collect())) == [(2, 2), (5, 2), (6, 6), (7, 6)]


def test_packing_round_trip(spark, documents, nothing, odd_rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i, t) for i, t in odd_rows if i != 7] + [(30, "a  b  c   d\n\n e 's it's  "), (31, "é é     x\t y 12 34,  5 ")]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id bigint, text string"), path).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in rows:
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [t for p in own for t in p["ids"]] == ids and all(p["length"] & (p["length"] - 1) == 0 and p["length"] <= 1024 for p in own)
        assert all(p["ids_crc32"] == zlib.crc32(np.array(p["ids"], "<u4").tobytes()) and p["doc_tokens"] == len(ids) for p in own)
    assert len({p["sequence_id"] for p in pieces}) == len(pieces) and packing.pack(nothing, path).count() == 0


def test_quality_statistics_against_plain_counts(documents, odd_rows):
    got = {r["doc_id"]: r for r in quality_rules.text_statistics(documents).collect()}
    for i, text in odd_rows:
        own, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
        windows = Counter(tuple(own[k : k + 8]) for k in range(len(own) - 7))
        twice = {k + j for k in range(len(own) - 7) if windows[tuple(own[k : k + 8])] > 1 for j in range(8)}
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice))


def test_quality_rules_learn_and_carry_columns(spark, documents, nothing):
    # Invented junk: every third text has symbols after its words.
    rows = spark.createDataFrame([(i, prose(i, 50).replace(" ", "*** ") if i % 3 == 0 else prose(i, 50), i) for i in range(300)], "doc_id bigint, text string, kept int")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(150)] + [(None, 1, None), (3, None, None)], "doc_id bigint, quality int, toxic int")
    kept = quality_rules.keep_good(rows, labels)
    assert kept.columns == rows.columns and {r["doc_id"] for r in kept.collect()} == {i for i in range(300) if i % 3}
    assert quality_rules.judge(documents, labels.limit(0)).where("kept").count() > 3
    assert quality_rules.judge(nothing, labels).count() == 0


def test_repeated_passages_are_cut_once(documents, nothing, odd_rows):
    found = substring_dedup.repeated_passages(documents).collect()
    assert {(r["doc_id"], r["removed"]) for r in found} == {(1, False), (2, True), (3, True), (8, False), (9, True)}
    left = {r["doc_id"]: r["text"] for r in substring_dedup.remove_repeats(documents).collect()}
    texts = dict(odd_rows)
    middle = " ".join(prose(2, 70).split(" ")[20:50])
    assert middle in left[8] and middle not in left[9] and left[9].startswith(prose(6, 50)[:200]) and 2 not in left
    assert all(left[i] == texts[i] for i in (1, 4, 5, 6, 7, 8, None, 10, 11, 12)) and substring_dedup.remove_repeats(nothing).count() == 0


def test_quality_rules_learn_word_beginnings(spark):
    # Invented: bad texts have many words that begin alike and end differently, a few good texts have one.
    marked = lambda i, n: " ".join(f"żółć{prose(1000 + 7 * i + k, 1)}" for k in range(n))
    rows = [(i, prose(i, 50) + " " + marked(i, 6 if i % 5 == 0 else i % 10 == 1)) for i in range(300)]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id bigint, quality int, toxic int")
    kept = quality_rules.keep_good(spark.createDataFrame(rows, "doc_id bigint, text string"), labels)
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(300) if i % 5}


def test_first_holder_keeps_a_passage_with_common_phrases(spark):
    # Document 1 holds every phrase of the passage, but no 51 words of it in a row.
    passage = prose(20, 80).split(" ")
    scattered = " ".join(" ".join([*passage[k : k + 20], *prose(100 + k, 12).split(" ")]) for k in range(0, 80, 10))
    rows = [(1, scattered), (2, prose(21, 30) + " " + " ".join(passage) + " " + prose(22, 30)), (3, prose(23, 30) + " " + " ".join(passage) + " " + prose(24, 30))]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = {r["doc_id"]: r["text"] for r in substring_dedup.remove_repeats(table).collect()}
    assert left == {1: scattered, 2: rows[1][1], 3: prose(23, 30) + " " + prose(24, 30)}
    found = {r["doc_id"]: r for r in substring_dedup.repeated_passages(table).collect()}
    assert {i: (r["n_words"], r["first_doc_id"], r["removed"]) for i, r in found.items()} == {2: (80, 2, False), 3: (80, 2, True)}
    assert all(dict(rows)[i].encode()[r["start"] : r["end"]].decode() == " ".join(passage) for i, r in found.items())


def test_shorter_repeats_are_no_passages(spark):
    shared = lambda i: prose(500 + i // 2, 48)
    rows = [(i, prose(600 + i, 40) + " " + shared(i) + " " + prose(700 + i, 40)) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert substring_dedup.repeated_passages(table).count() == 0
    assert {r["doc_id"]: r["text"] for r in substring_dedup.remove_repeats(table).collect()} == dict(rows)


def fewest_edits(a, b):
    """Edits between ``a`` and the part of ``b`` nearest to it."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j - 1] + (x != y), before[j] + 1, row[j - 1] + 1))
    return min(row)


def test_alignment_against_plain_edit_distance():
    for seed in range(20):
        a, b = prose(seed, 6).encode(), (prose(seed + 1, 2) + prose(seed, 6)[2:] + "x").encode()
        width = len(a) - 3
        edits, _ = decontamination.align(np.frombuffer(a, np.uint8), np.arange(4), width, np.frombuffer(b, np.uint8), -len(a) - 4, len(a) + len(b) + 8)
        assert edits.tolist() == [fewest_edits(a[i : i + width], b) for i in range(4)]


def test_parts_of_an_item_at_every_offset(spark):
    item = re.sub("[^a-z]", "", prose(60, 70))
    windows = [item[i : i + decontamination.WINDOW] for i in range(len(item) - decontamination.WINDOW + 1)]
    rows, want = [], set()
    for i, window in enumerate(windows):
        chosen = random.Random(i)
        part = list(window)
        for _ in range(chosen.choice([0, 0, 3, 6, 7, 9])):
            at = chosen.randrange(len(part))
            part[at : at + 1] = chosen.choice(["", "q", part[at] + "w"])
        text = "".join(part)
        rows.append((i, prose(i + 900, 30) + "\n" + text + "\n" + prose(i + 1900, 30)))
        near = "".join(re.findall("[^\\W_]", rows[-1][1]))[max(0, len(re.sub("\\W", "", prose(i + 900, 30))) - 20) :][: len(text) + 40]
        if min(fewest_edits(w, near) for w in windows[max(0, i - 4) : i + 5]) <= 6:
            want.add(i)
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id int, text string"), spark.createDataFrame([(1, item)], "item_id int, text string"))
    got = {r["doc_id"] for r in found.collect()}
    assert want == got and 0 < len(want) < len(rows)


def test_leaks(spark, documents, nothing):
    items = [(1, prose(70, 45).capitalize() + "."), (2, prose(71, 45)), (3, "too short"), (4, None), (5, prose(72, 9))]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    edited = items[1][1].split(" ")
    edited[20] = "zz"
    texts = [(1, prose(80, 60) + "\n" + items[0][1].upper().replace("É", "é") + " " + prose(81, 60)), (2, prose(82, 30) + " " + " ".join(edited)), (3, prose(83, 300)),
             (4, "é " + items[4][1]), (5, None), (6, items[0][1])]
    rows = spark.createDataFrame(texts, "doc_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_leaks(rows, benchmark).collect()}
    assert set(found) == {(1, 1), (2, 2), (4, 5), (6, 1)} and found[6, 1]["start"] == 0 and found[1, 1]["edits"] == 0
    assert {r["doc_id"] for r in decontamination.remove_leaks(rows, benchmark).collect()} == {3, 5}
    assert decontamination.find_leaks(documents, benchmark).count() == decontamination.find_leaks(nothing, benchmark).count() == 0
    assert decontamination.remove_leaks(documents, benchmark.limit(0)).count() == documents.count()


def test_leaks_in_capitals_with_accents(spark):
    item = prose(90, 60).replace("mi", "ñé")
    # İ and the Kelvin sign take another number of bytes in lower case.
    before = "İ \u212a " + prose(91, 20) + " "
    rows = spark.createDataFrame([(1, before + item.upper() + " " + prose(92, 20)), (2, prose(93, 100))], "doc_id bigint, text string")
    found = decontamination.find_leaks(rows, spark.createDataFrame([(1, item)], "item_id int, text string")).collect()
    assert [(r["doc_id"], r["start"], r["end"], r["edits"]) for r in found] == [(1, len(before.encode()), len((before + item).encode()), 0)]
