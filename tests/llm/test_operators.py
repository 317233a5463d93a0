"""Each operator against a plain version of its definition, on small made-up rows
with NULLs, empty and long texts, repeated rows, empty tables and columns whose
names clash with results."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from mailsift.llm import (bpe, decontaminate, hosts, jaccard_join, licenses, quality, suffix_dedup, token_counts,
                          toxicity, warc)

DOCS = "doc_id long, text string, n_words string, score string, kept string"


def made_up_texts(seed: int, n: int = 60) -> list[str | None]:
    """Random words; some texts copy, extend or edit earlier ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "One two", "x" * 3000, "ab " * 500, "line one is here\n" * 12]
    while len(texts) < n:
        old = rng.choice(texts[3:])
        kind = rng.random()
        if kind < 0.5:
            texts.append(" ".join(rng.choices(words, k=rng.choice([5, 40, 150]))))
        elif kind < 0.65:
            texts.append(old)
        elif kind < 0.85:
            parts = old.split(" ")
            parts[rng.randrange(len(parts))] = "EDIT"
            texts.append(" ".join(parts))
        else:
            texts.append(" ".join(rng.choices(words, k=30)) + " " + old)
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts(3)


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)], DOCS).repartition(3)


def by_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    return {r[0]: tuple(r[1:]) for r in rows}


def test_quality_signals(docs, texts):
    got = by_id(quality.report_quality(docs), "n_words", "n_repeat_words", "n_dup_lines", "base_failed", "kept")
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        hit = {j for k in range(len(words) - 4) if seen[tuple(words[k:k + 5])] > 1 for j in range(k, k + 5)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        failed = len(words) < 10 or 100 * len(hit) > 20 * len(words)
        assert got[i][:4] == (len(words), len(hit), len(lines) - len(set(lines)), failed)
        assert not (failed and got[i][4])


def test_order_of_rules_never_changes_verdicts(docs):
    verdicts = [by_id(quality.judge_quality(docs, rules), "kept") for rules in (quality.RULES, quality.RULES[::-1])]
    assert verdicts[0] == verdicts[1]


def test_rules_run_by_rejections_per_cost(spark):
    def slow(signals):
        return sum(range(20_000)) < 0

    rules = (quality.Rule("slow_and_useless", slow), quality.Rule("fast_and_strict", lambda s: True))
    order = quality.by_rejection_per_cost(spark.createDataFrame([("a",)] * 20, "text string"), rules)
    assert [r.name for r in order] == ["fast_and_strict", "slow_and_useless"]


def test_benchmark_words(spark, docs, texts):
    items = [(0, " ".join(texts[20].split()[3:18])), (1, "Two"), (2, None), (3, "."), (10, " ".join(texts[30].split()[:7]))]
    got = by_id(decontaminate.mark_contaminated(docs, spark.createDataFrame(items, "item_id long, text string")), "n_words", "n_hit", "items")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, t in items:
            item_words = words(t)
            size = min(10, len(item_words))
            for k in range(len(item_words) - size + 1 if size else 0):
                for at in range(len(own) - size + 1):
                    if own[at:at + size] == item_words[k:k + size]:
                        hit.update(range(at, at + size))
                        found.add(str(item))
        assert got[i] == (len(own), len(hit), sorted(found))


def test_empty_benchmark_hits_nothing(spark, docs):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.mark_contaminated(docs, empty).where("contaminated or n_hit <> 0").isEmpty()


def test_byte_pairs_equal_the_tokenizers_library(docs, texts):
    path = bpe.vocabulary_path("word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), bpe.encoder(path)
    odd = ["ΑΣ Σ ς İ Kelvin K", "it's 1234 we'll", "a<|endoftext|>B <|startoftext|>", "é \x1c \x85 　 日本語", "?!" * 400,
           "ab" * 2000, "the" * 150]
    for text in [*odd, *filter(None, texts)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)
    got = by_id(bpe.encode_texts(docs, path), "token_ids", "decoded")
    assert got[0] == ([], "") and got[3] == (own.encode("one"), "one</w>")


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(5)
    plain, bad = [f"word{k}" for k in range(400)], ["nastyone", "nastytwo", "nastythree"]  # made-up insults
    rows = []
    for i in range(900):
        toxic = int(rng.random() < 0.15)
        rows.append((i, " ".join(rng.choices(plain, k=60) + (rng.choices(bad, k=3) if toxic else [])), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_from_labels(table.where("doc_id < 600"), table.select("doc_id", "toxic").where("doc_id < 600"))
    scored = toxicity.score_toxicity(table.where("doc_id >= 600"), model)
    right = scored.where("(score >= 0.7) = (toxic = 1)").count()
    assert right >= 0.97 * scored.count()
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r["score"] < 0.7 for r in toxicity.score_toxicity(odd, model).collect())


def test_toxicity_without_labels(spark, docs):
    model = toxicity.fit_from_labels(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs, model).where("score >= 0.5").isEmpty()


def test_url_verdicts(spark):
    link = '<a href="{}">x</a>'.format
    pages = [("https://Good.org/fr/1?x", link("https://friend.test/a")), ("http://bad.net/x", ""), ("https://friend.test/a", None),
             ("https://fan.test/", link("//bad.net/y")), ("no scheme", ""), (None, None), ("http://bad.net", ""), ("http://a.example.net/en/x", "")]
    got = hosts.judge_urls(spark.createDataFrame(pages, "url string, html string"),
                           [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]).collect()
    found = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got}
    assert found == {
        "https://Good.org/fr/1?x": ("good.org", "/fr/1", "org/fr/", "allow"), "http://bad.net/x": ("bad.net", "/x", "net/", "block"),
        "https://friend.test/a": ("friend.test", "/a", None, "allow"), "https://fan.test/": ("fan.test", "/", None, "block"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://bad.net": ("bad.net", "", None, "block"),
        "http://a.example.net/en/x": ("a.example.net", "/en/x", "example.net/en/", "allow")}


@pytest.mark.parametrize("length, anchor_windows", [(24, 1500), (25, 0), (400, 1500)])
def test_repeated_bytes(docs, texts, length, anchor_windows):
    got = by_id(suffix_dedup.remove_repeats(docs, length, anchor_windows=anchor_windows), "n_bytes", "n_removed", "n_spans", "kept")
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                gone[k:k + length] = True
        kept = np.frombuffer(d, np.uint8)[~gone].tobytes()
        assert got[i] == (len(d), gone.sum(), (np.diff(np.append(0, gone.astype(int))) == 1).sum(), kept)


@pytest.mark.parametrize("length, words, anchor_windows", [(40, 5, 1500), (40, 5, 0), (30, 8, 1500), (400, 51, 1500)])
def test_repeated_words(docs, texts, length, words, anchor_windows):
    got = by_id(suffix_dedup.remove_repeats(docs, length, anchor_windows=anchor_windows, words=words), "n_removed", "n_spans", "kept")
    data = [(t or "").encode() for t in texts]
    found = [list(re.finditer(rb"[^\x20\x09-\x0D]+", d)) for d in data]
    runs = Counter(tuple(m.group() for m in ms[k:k + words]) for ms in found for k in range(len(ms) - words + 1))
    seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    few = {s for s, n in seen.items() if n > 1 and len(re.findall(rb"(?<=[\x20\x09-\x0D])[^\x20\x09-\x0D]+(?=[\x20\x09-\x0D])", s)) < words}
    for i, (d, ms) in enumerate(zip(data, found)):
        gone, places = np.zeros(len(d), bool), [0, *[m.start() for m in ms[1:]], len(d)]
        for k in range(len(ms) - words + 1):
            if runs[tuple(m.group() for m in ms[k:k + words])] > 1:
                gone[places[k]:places[k + words]] = True
        for k in range(len(d) - length + 1):
            if d[k:k + length] in few:
                gone[k:k + length] = True
        kept = np.frombuffer(d, np.uint8)[~gone].tobytes()
        assert got[i] == (gone.sum(), (np.diff(np.append(0, gone.astype(int))) == 1).sum(), kept)


def brute_groups(sets):
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return group


def test_near_duplicates(docs, texts):
    words = [(t or "").encode().lower().split() for t in texts]
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in words]
    want = {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, brute_groups(sets)))}
    assert by_id(jaccard_join.near_duplicates(docs), "n_shingles", "component_id") == want
    # The same when no neighbourhood may be joined in one task.
    assert by_id(jaccard_join.near_duplicates(docs, region_shingles=0), "n_shingles", "component_id") == want


def test_voronoi_regions_lose_no_link():
    rng = np.random.default_rng(1)
    bases = [rng.integers(0, 5000, 40) for _ in range(30)]
    sets = []
    for _ in range(400):
        s = bases[rng.integers(30)].copy()
        s[:rng.integers(0, 12)] = rng.integers(0, 5000)
        sets.append(np.unique(s).astype(np.uint64))
    assert jaccard_join.linked_groups(sets).tolist() == brute_groups([set(s.tolist()) for s in sets])


def test_many_near_copies_are_joined_in_little_time():
    rng = np.random.default_rng(2)
    base = np.arange(400, dtype=np.uint64)
    sets = []
    for k in range(4000):  # each copy has 5 to 119 new shingles; about half are too many for a link
        new = rng.choice(400, rng.integers(5, 120), replace=False)
        copy = base.copy()
        copy[new] = rng.integers(1000, 20_000, len(new))
        sets.append(np.unique(copy))
    began = time.process_time()
    groups = jaccard_join.linked_groups(sets)
    assert time.process_time() - began < 20
    some = [set(s.tolist()) for s in sets[:300]]
    assert jaccard_join.linked_groups(sets[:300]).tolist() == brute_groups(some)
    linked = {(a, b) for a, b in combinations(range(300), 2) if 100 * len(some[a] & some[b]) >= 75 * len(some[a] | some[b])}
    assert linked and all(groups[a] == groups[b] for a, b in linked)


def test_a_region_too_large_for_a_task_is_joined_by_blocks(spark):
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join([*words[:k], "new", *words[k + 1:]]) for k in range(40)] + [" ".join(words), "w1 w2 w3 w4 w5 w6"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (t.split() for t in texts)]
    found = by_id(jaccard_join.near_duplicates(docs, region_shingles=800), "component_id")
    assert found == {i: (g,) for i, g in enumerate(brute_groups(sets))}


def test_token_counts_are_best_splits():
    pieces = {"▁a": -2.0, "▁": -3.0, "a": -2.5, "b": -2.6, "ab": -3.0, "▁ab": -4.1, "bab": -5.0}
    trie = token_counts.PrefixTrie(pieces, -9.0, max_nodes=12)

    def best(word):
        if not word:
            return 0.0, 0
        options = [(best(word[n:]), pieces[word[:n]], 1) for n in range(1, len(word) + 1) if word[:n] in pieces]
        n = len(word[0].encode())
        options.append((best(word[1:]), n * -9.0, n))
        return max((round(rest[0] + score, 9), rest[1] - tokens) for rest, score, tokens in options)

    for word in ["▁ab", "▁abab", "▁abbab", "▁é", "▁aéb", "▁bbbb", "▁ababab"]:
        assert trie.count(word) == -best(word)[1]


def test_a_unigram_model_keeps_its_own_scores(spark, scratch):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2 as proto

    rng = np.random.default_rng(3)
    letters = "abcd"
    pieces = {"▁", *letters, *("".join(rng.choice(list("▁" + letters if k == 0 else letters)) for k in range(n))
                               for n in rng.integers(2, 6, 60))}
    model = proto.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = proto.TrainerSpec.UNIGRAM, True
    model.normalizer_spec.name = "identity"
    kinds = proto.ModelProto.SentencePiece
    model.pieces.add(piece="<unk>", score=0, type=kinds.UNKNOWN)
    for b in range(256):
        model.pieces.add(piece=f"<0x{b:02X}>", score=0, type=kinds.BYTE)
    for piece in sorted(pieces):
        model.pieces.add(piece=piece, score=-float(rng.uniform(2, 12)), type=kinds.NORMAL)
    path = os.path.join(scratch, "made_up.model")
    with open(path, "wb") as f:
        f.write(model.SerializeToString())
    texts = [" ".join("".join(rng.choice(list("abcdé"), rng.integers(1, 12))) for _ in range(20)) for _ in range(30)]
    texts.append("".join(rng.choice(list("abcdé"), 5_000)))
    got = by_id(token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path), "n_tokens")
    library = SentencePieceProcessor(model_file=path)
    assert got == {i: (len(library.encode(t)),) for i, t in enumerate(texts)}


def test_long_words_need_no_more_nodes():
    trie = token_counts.PrefixTrie({"ab": -1.0, "b": -2.0}, -9.0)
    assert trie.count("ab" * 100_000) == 100_000 and len(trie.best) <= token_counts.SHARED_LETTERS + 1


def test_token_counts_of_whole_texts(docs, texts):
    got = by_id(token_counts.count_tokens(docs), "n_tokens")
    trie = token_counts.PrefixTrie(*token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    assert got == {i: (sum(trie.count("▁" + w) for w in (t or "").split()),) for i, t in enumerate(texts)}


def test_archives_round_trip(spark, scratch):
    rows = [(5, "http://a/\n", "<p>é</p>"), (3, None, "<p>é</p>"), (9, "http://b", None), (7, "http://c", ""), (None, "http://d", ""), (8, "u", "x" * 100_000)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch + "/warc")
    got = {r["page_id"]: r for r in warc.read_records(index, scratch + "/warc", with_payload=True).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        5: ("revisit", 3), 3: ("response", None), 9: ("revisit", 7), 7: ("response", None), None: ("revisit", 7), 8: ("response", None)}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert got[page]["payload_bytes"] == len(payload)
        assert got[page]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[page]["payload"] == (payload if got[page]["record_type"] == "response" else b"")
    one = warc.read_records(index.where("page_id = 8"), scratch + "/warc").collect()
    assert [r["page_id"] for r in one] == [8]


def test_licenses_come_from_notices_and_folders(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "no notice here"), ("a/b/COPYING.txt", "Licensed under CC BY-NC 4.0."),
             ("a/y.py", None), ("z.py", "the work is the work"), (None, "Released under the MIT License."),
             ("a/b/own.py", "code\nLicensed under the Apache License, Version 2.0\nmore code")]
    got = {r["path"]: (r["license"], r["found_in"]) for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.py": ("CC-BY-NC-4.0", "a/b/COPYING.txt"), "a/b/COPYING.txt": ("CC-BY-NC-4.0", "a/b/COPYING.txt"),
                   "a/y.py": ("MIT", "a/LICENSE"), "z.py": (None, None), "a/b/own.py": ("Apache-2.0", "a/b/own.py")}


@pytest.mark.parametrize("copies", [1, 3000])
def test_common_words_around_a_notice_do_not_hide_it(spark, copies):
    files = [("a.txt", "The text is released under the MIT License"), ("b.txt", "All files here are licensed under the Apache License, Version 2.0."),
             *[(f"{k}.txt", "all of the files here are text and this is what the text is") for k in range(6)]]
    corpus = (spark.range(copies).crossJoin(spark.createDataFrame(files, "name string, text string"))
              .selectExpr("concat(id, '/', name) AS path", "text"))
    found = licenses.scan_licenses(corpus).groupBy("license").count().collect()
    assert {r["license"]: r["count"] for r in found} == {"MIT": copies, "Apache-2.0": copies, None: 6 * copies}


def test_standard_license_files_and_wrapped_headers(spark):
    bsd = ["Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:",
           "* Redistributions of source code must retain the above copyright notice, this\n  list of conditions and the following disclaimer.",
           "* Redistributions in binary form must reproduce the above copyright notice,\n  this list of conditions and the following disclaimer in the documentation\n"
           "  and/or other materials provided with the distribution.",
           "* Neither the name of Example Labs nor the names of its contributors may be used to\n  endorse or promote products derived from\n"
           "  this software without specific prior written permission.",
           "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"\nAND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE\n"
           "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE\nDISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE\n"
           "FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL\nDAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR\n"
           "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER\nCAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,\n"
           "OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE\nOF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."]
    owner = "Copyright (c) 2020, Example Labs\nAll rights reserved.\n\n"  # made up for the test
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\n"
           "in the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
           "copies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:\n\n"
           "The above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software.\n")
    gnu = ("                    GNU GENERAL PUBLIC LICENSE\n                       Version {}\n\n Everyone is permitted to copy and distribute verbatim copies\n"
           " of this license document, but changing it is not allowed.\n")
    header = ("#!/bin/sh\n#\n# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
              "# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any later version.\n#\necho done\n")
    files = {"BSD-3-Clause": ("b3/LICENSE", owner + "\n\n".join(bsd)), "BSD-2-Clause": ("b2/LICENSE", owner + "\n\n".join(bsd[:3] + bsd[4:])),
             "MIT": ("m/LICENSE", "MIT License\n\n" + owner + mit), "GPL-2.0": ("g2/COPYING", gnu.format("2, June 1991")),
             "GPL-3.0": ("g3/COPYING", gnu.format("3, 29 June 2007"))}
    rows = [*files.values(), *[(path.split("/")[0] + "/src/x.py", "x = 1") for path, _ in files.values()], ("run.sh", header),
            ("b.py", "# " + (owner + "\n\n".join(bsd)).replace("\n", "\n# ") + "\n\nx = 1"), *[(f"t/{k}.txt", "the use of the software and this text") for k in range(200)]]
    found = {r["path"]: r["license"] for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    expected = {p: name for name, (path, _) in files.items() for p in (path, path.split("/")[0] + "/src/x.py")}
    assert {p: name for p, name in found.items() if name} == expected | {"run.sh": "GPL-2.0", "b.py": "BSD-3-Clause"}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (quality.report_quality(docs), suffix_dedup.remove_repeats(docs), jaccard_join.near_duplicates(docs),
                   token_counts.count_tokens(docs), hosts.judge_urls(pages, [("net/", "block")]),
                   decontaminate.mark_contaminated(docs, docs.withColumnRenamed("doc_id", "item_id")),
                   licenses.scan_licenses(spark.createDataFrame([], "path string, text string"))):
        assert result.isEmpty()
