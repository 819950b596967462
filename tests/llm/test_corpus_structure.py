"""Phrases, shards and prefix trees against brute-force versions, on small made-up rows that include odd ones."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from usagemart.llm import collocations, prefix_tree, sharding


def phrases_by_hand(rows, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[at:at + size]) for at in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        candidates = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= 30}
        ranked = []
        for phrase, a in candidates.items():
            inside = lambda longer: any(longer[at:at + len(phrase)] == phrase for at in range(len(longer) - len(phrase) + 1))
            if any(len(longer) > len(phrase) and inside(longer) and 100 * n >= 80 * a for longer, n in candidates.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


def test_phrases_match_counting_by_hand(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_WORDS", 700)
    rng = random.Random(3)
    words = ["New", "york", "of", "the", "a\x01b", "a\x00", "a", "é", "日本", "b"]
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choice(words) + rng.choice(["", "", "", ".", "\t", "\n", ", "]) for _ in range(rng.randrange(60)))) for _ in range(400)]
    rows += [("en", "in New York City today")] * 40 + [("en", None), ("xx", ""), ("xx", " .\n"), ("en", "the of " * 2000)]
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, phrase string").repartition(5)
    for top in (2000, 7):
        got = sorted(map(tuple, collocations.collocations(docs, top=top).collect()))
        assert got == phrases_by_hand(rows, top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_filter_keeps_every_frequent_pair(spark):
    pairs = spark.range(5000).select(F.xxhash64("id").alias("pair"))
    bits = collocations.pair_filter(pairs)
    codes = pairs.toPandas()["pair"].to_numpy().view("uint64")
    assert collocations.in_filter(bits, codes).all()
    assert collocations.in_filter(bits, codes * 3 + 1).mean() < 0.05


@pytest.mark.parametrize("copies, singles", [(0, 0), (3, 0), (700, 300)])
def test_shards_are_level_and_keep_copies_together(spark, monkeypatch, copies, singles):
    monkeypatch.setattr(sharding, "ROWS_PER_TASK", 100)
    texts = ["hot"] * copies + [f"pair {at // 2}" for at in range(copies)] + [f"single {at}" for at in range(singles)]
    docs = spark.createDataFrame([(at % 900, text, "x") for at, text in enumerate(texts)], "doc_id long, text string, row string").repartition(3)
    rows = sharding.balanced_shards(docs, F.array(F.xxhash64("text")), shards=4).collect()
    assert sorted((row.doc_id, row.text) for row in rows) == sorted((at % 900, text) for at, text in enumerate(texts))
    slots, shards_of = defaultdict(list), defaultdict(set)
    for row in rows:
        slots[row.shard].append(row.slot)
        shards_of[row.text].add(row.shard)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    sizes = [len(slots[shard]) for shard in range(4)]
    assert max(sizes) - min(sizes) <= 1
    pairs = [len(found) for text, found in shards_of.items() if text.startswith("pair")]
    assert sum(n > 1 for n in pairs) <= 1 + 0.1 * len(pairs)


def test_rows_follow_neighbours_through_several_keys(spark):
    # a made-up chain: each row shares one key with the next, in four separate chains of 50
    docs = spark.range(200).select("id", F.when(F.col("id") % 7 != 0, F.lit("x")).alias("shard"))
    keys = F.array("id", F.when(F.col("id") % 50 < 49, F.col("id") + 1))
    rows = {row.id: row.shard for row in sharding.balanced_shards(docs, keys, shards=4).collect()}
    cut = sum(rows[at] != rows[at + 1] for at in range(199) if at % 50 < 49)
    assert cut < 100 and sorted(Counter(rows.values()).values()) == [50] * 4  # 147 of 196 are cut at random


def tree_by_hand(conversations):
    """Rows of the tree from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[tuple(conversations[conv_id][:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, result = Counter(), Counter(), []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = sum(saved[child] for child in children[node]) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(conv_id) for conv_id in members[node] if len(conversations[conv_id]) == len(node))
        result.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]), leaves[node], saved[node],
                       hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(result, key=str)


@pytest.mark.parametrize("turns_per_range", [3, 40, 100_000])
def test_tree_matches_prefixes_by_hand(spark, monkeypatch, turns_per_range):
    monkeypatch.setattr(prefix_tree, "PIECE", 2)
    rng = random.Random(turns_per_range)
    original, rows = {}, []
    for conv_id in [*range(0, 60), *range(100, 112)]:
        turns = [(rng.choice(["user", None]), rng.choice(["ä", "b", None])) for _ in range(rng.choice([1, 2, 3, 12]))]
        if 20 <= conv_id < 40:  # many equal conversations
            turns = [("user", "b")] * 2
        original[conv_id] = [(role or "", text or "") for role, text in turns]
        rows += [(conv_id, at or None, role, text, "x") for at, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rebuilt = {}
    for conv_id, turns in original.items():
        h = zlib.crc32(str(conv_id).encode()) % 9
        rebuilt[conv_id] = original.get(conv_id - conv_id % 5, [])[:h] + turns[h:]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    got = prefix_tree.prefix_tree(prefix_tree.branched(prefix_tree.sequences(table)), turns_per_range)
    assert sorted(map(tuple, got.collect()), key=str) == tree_by_hand(rebuilt)
    assert prefix_tree.prefix_tree(prefix_tree.sequences(table.limit(0))).count() == 0


def test_a_task_holds_few_words_at_once():
    # made-up texts in which every word is new
    texts = [" ".join(f"w{number}" for number in range(start, start + 1000)) for start in range(0, 2_500_000, 1000)]
    batches = pa.table({"lang": ["en"] * len(texts), "text": texts}).to_batches(500)
    most = 0
    for _, lang, words, ids in collocations.shards(batches):
        assert len(lang) == len(ids) >= len(words)
        most = max(most, len(ids))
    assert most < 1_100_000


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_counts_do_not_depend_on_where_sorted_records_are_cut(monkeypatch, size):
    monkeypatch.setattr(collocations, "MIN_COUNT", 4)
    rng = random.Random(size)
    rows = Counter((rng.choice(["en", "", "d\0"]), *rng.choices([b"a", b"a\0", b"a\1", b"ab", "é".encode()], k=rng.randrange(1, 5))) for _ in range(400))
    key = lambda lang, first, *others: b"\0".join(map(collocations.escaped, [first, lang.encode(), *others]))
    keys, n = zip(*sorted((key(*row), count) for row, count in rows.items()))
    wanted, got = Counter(), Counter()
    for (lang, *words), count in rows.items():
        wanted.update({(lang, b" ".join(words[:length]), length): count for length in range(1, len(words) + 1)})
    for start in range(0, len(keys), size):
        for *state, count in collocations.states(pa.array(keys[start:start + size]), np.array(n[start:start + size])):
            got[tuple(state)] += count
    frequent = lambda counts: {state: count for state, count in counts.items() if count >= 4}
    assert frequent(got) == frequent(wanted)
    assert size < 1000 or len(got) < len(wanted)  # rare states are left out at once
