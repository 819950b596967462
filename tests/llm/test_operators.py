"""The text operators against brute-force versions, on small made-up rows that include odd ones."""

import base64
import hashlib
import random
import re
import time
import tracemalloc

import numpy as np
import pytest

from usagemart.llm import bpe, decontamination, linking, near_documents, pseudonyms, quality, repeats, tables, toxicity, urls, warc

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north ocean plain quarry ridge shore tidal".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    passage, long = prose(rng, 40), prose(rng, 3000)
    near = prose(rng, 300).split()
    changed = near[:100] + ["other"] + near[101:]
    rows = [None, "", " \n\t", "one", passage, passage + " " + prose(rng, 30), prose(rng, 20) + "\n" + passage, long, long,
            " ".join(near), " ".join(changed), "é日本 " * 40, "#" * 300, "a b c d e " * 30, "line one is here\nline one is here\n\nend"]
    return dict(enumerate(rows)) | {99: passage}


@pytest.fixture(scope="module")
def docs(spark, texts):
    # the extra columns carry names that the operators use themselves
    rows = [(i, text, "x", i) for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, id long").repartition(3)


def test_decontamination(spark, docs, texts):
    items = {7: texts[4], 8: "one", 10: None, 11: ""}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contamination(decontamination.search_documents(docs, table)).collect()}
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    for i, text in texts.items():
        tokens, hit, ids = split(text), set(), set()
        for item, wanted in items.items():
            wanted = split(wanted)
            for start in range(max(1, len(wanted) - 12) if wanted else 0):
                window = wanted[start:start + 13]
                for at in range(len(tokens) - len(window) + 1):
                    if tokens[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        ids.add(str(item))
        row = found[i]
        assert (row.n_words, row.n_hit, row.n_items) == (len(tokens), len(hit), len(ids))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(tokens))
    assert decontamination.search_documents(docs.limit(0), table).count() == 0
    assert decontamination.search_documents(docs, table.limit(0)).where("size(items) > 0").count() == 0


def test_near_documents(docs, texts):
    rows = {r.doc_id: r for r in near_documents.near_duplicates(docs).collect()}
    assert len(rows) == len(texts)
    assert rows[8].class_id == 7 and rows[10].class_id == 9 and rows[99].class_id == 4 and rows[1].class_id == 0
    assert rows[5].class_id == 5 and sum(r.kept for r in rows.values()) == len({r.class_id for r in rows.values()})
    assert near_documents.near_duplicates(docs.limit(0)).count() == 0


def test_copies_are_grouped_through_an_original_with_a_middle_id(spark):
    # made-up texts: each copy is similar to the original, but hardly any to another copy
    rng = random.Random(8)
    original = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    rows = []
    for i in range(61):
        tokens = list(original)
        for at in rng.sample(range(5, 295), 5) if i != 30 else []:
            tokens[at] = f"c{i}x{at}"
        rows.append((i, " ".join(tokens)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.class_id for r in near_documents.near_duplicates(table).collect()} == {0}


def test_quality(docs, texts):
    entries = quality.ledger(quality.measurements(docs))
    rows = {r.doc_id: r for r in entries.withColumn("kept", quality.passes("prose-1")).collect()}
    for i, text in texts.items():
        tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(tokens[k:k + 5]) for k in range(len(tokens) - 4)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)} if len(windows) < 400 else None
        assert (rows[i].n_words, rows[i].word_chars) == (len(tokens), sum(map(len, tokens)))
        assert repeated is None or rows[i].n_repeat_words == len(repeated)
    assert rows[14].n_dup_lines == 1 and not rows[12].kept and rows[9].kept
    report = {r.rule: r for r in quality.ablations(entries, "prose-1").collect()}
    assert report["too_few_words"].failed == sum(r.n_words < 10 for r in rows.values())


def test_bpe_equals_the_library(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    definition = bpe.tokenizer_definition()
    library, own = tokenizers.Tokenizer.from_str(definition), bpe.Transducer(definition)
    rng = random.Random(1)
    odd = ["a" * 5000, " " * 3000, "<|endoftext|>x <|endoftext|>", "👩‍👧" * 300, "a\x1cb\x85c² 'll", "".join(rng.choice("abt he.'s\n é日") for _ in range(4000))]
    own.window = 2 * own.lookahead + 20
    for text in odd:
        assert own.encode_text(text) == library.encode(text, add_special_tokens=False).ids
    for row in bpe.encode_documents(docs, definition).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids) and row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_finished_queries_leave_no_shuffle_files(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {name for name in blocks.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}
    before = files()
    table = tables.stored(spark.range(1000).repartition(3, "id"), "made-up")
    for _ in range(50):  # they are deleted in the background
        if not (left := files() - before):
            break
        time.sleep(0.2)
    assert not left and table.count() == 1000


def test_texts_are_compared_like_a_full_alignment():
    # made-up words, some of them replaced or moved
    rng, seen = random.Random(3), set()
    for _ in range(300):
        a = [b"%d" % rng.randrange(40) for _ in range(rng.randrange(1, 90))]
        b, at = list(a), rng.randrange(len(a))
        for _ in range(rng.randrange(3)):
            b[rng.randrange(len(b))] = b"new"
        b = b[at:] + b[:at] if rng.random() < 0.3 else b
        x, y = (near_documents.labelled_runs([b" ".join(words)])[0] for words in (a, b))
        row = [0] * (len(y) + 1)
        for item in x.tolist():  # longest common subsequence
            row, last = [0], row
            for j, other in enumerate(y.tolist()):
                row.append(last[j] + 1 if item == other else max(last[j + 1], row[j]))
        expected = linking.near(set(x.tolist()), set(y.tolist())), 5 * row[-1] >= 4 * (len(x) + len(y) - row[-1])
        assert near_documents.compare(near_documents.Items(x), near_documents.Items(y)) == expected
        seen.add(expected)
    assert seen == {(False, False), (True, False), (True, True)}


def test_repeats(docs, texts):
    seen, expected = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = set()
        for start in range(len(data) - 99):
            string = data[start:start + 100]
            if string in seen:
                gone.update(range(start, start + 100))
            seen.add(string)
        expected[i] = bytes(byte for at, byte in enumerate(data) if at not in gone)
    for row in repeats.remove_repeats(docs, with_text=True).collect():
        assert bytes(row.kept) == expected[row.doc_id]


def test_warc_round_trip(spark, scratch):
    pages = {1: "<p>é" * 30000, 2: "short\r\n\r\nWARC/1.1\r\n", 3: None, 4: "", 5: "short\r\n\r\nWARC/1.1\r\n"}
    table = spark.createDataFrame([(i, None if i == 2 else f"http://x/{i}", html) for i, html in pages.items()], "page_id long, url string, html string")
    warc.write_archives(table, scratch + "/archives")
    rows = {r.page_id: r for r in warc.read_payloads(spark, scratch + "/archives").collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {1: None, 2: 5, 3: 4, 4: None, 5: None}
    for i in (1, 4, 5):
        assert bytes(rows[i].payload) == (pages[i] or "").encode()
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1((pages[i] or "").encode()).digest()).decode()


def test_archives_keep_every_row(spark, scratch):
    long, other = "<p>é" * 30000, "<b>x" * 40000
    # repeated rows and ids, short and long, and pages without an id
    pages = [(1, long), (1, long), (1, other), (2, "short"), (2, "short"), (2, "other"), (3, long), (None, long), (None, "alone"), (None, "alone")]
    table = spark.createDataFrame([(i, f"http://x/{i}", html) for i, html in pages], "page_id long, url string, html string").repartition(3)
    warc.write_archives(table, scratch + "/archives")
    rows = warc.read_payloads(spark, scratch + "/archives").collect()
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    order = lambda row: tuple((value is not None, value) for value in row)
    largest = {html: max((i for i, same in pages if same == html and i is not None), default=None) for _, html in pages}
    expected = [(i, digest(html), None if largest[html] in (i, None) else largest[html]) for i, html in pages]
    assert sorted([(r.page_id, r.payload_digest, r.refers_to) for r in rows], key=order) == sorted(expected, key=order)
    assert all((r.payload is None) == (r.record_type == "revisit") == (r.refers_to is not None) for r in rows)


def test_archives_of_an_empty_table(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch + "/archives")
    assert warc.read_payloads(spark, scratch + "/archives").isEmpty()


def test_urls(spark):
    made_up = ["http://A.net/x", "http://a.net", "https://www.example.net/en/1", "x://EXAMPLE.com/de/?q", "http://b.org/fr/1", "no url", None, "http://casino-jackpot.info/1", "http://gardenclub.info/en/2"]
    table = spark.createDataFrame(list(enumerate(made_up)), "page_id long, url string")
    rows = [r for r in sorted(urls.judge(table, urls.train(urls.labelled_urls(spark))).collect())]
    assert [r.rule for r in rows] == ["net/", None, "example.net/en/", "example.com/de/", "org/fr/", None, None, None, None]
    assert [r.verdict for r in rows[:5:2]] == ["block", "allow", "allow"] and [r.verdict for r in rows[-2:]] == ["block", "allow"]
    assert (rows[3].host, rows[3].path, rows[5].host, rows[6].path) == ("example.com", "/de/", "", "")


def test_pseudonyms(spark):
    # made-up personal data
    found = ["4111 1111 1111 1111", "2024-02-29", "10.2.3.4", "+1 (171) 555-2028", "a.b@mail.example.org", "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"]
    left = ["4111111111111112", "2023-02-30", "999.1.1.1", "plain", "", None]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(found + left + found)], "doc_id long, text string")
    texts = [r.text for r in sorted(pseudonyms.pseudonymise(table, "key").collect(), key=lambda r: r.doc_id)]
    assert texts[6:12] == left and texts[:6] == texts[12:] and not set(texts[:6]) & set(found)
    shape = lambda text: re.sub(r"\d", "9", text)
    assert [shape(t) for t in (texts[0], texts[1], texts[3])] == [shape(found[0]), shape(found[1]), shape(found[3])]
    pairs = spark.range(50).selectExpr("id div 10 as l", "id % 10 as r")
    from pyspark.sql import functions as F
    moved = pairs.select(pseudonyms.permuted(F.col("l"), F.col("r"), F.lit(5), F.lit(10), "key", F.lit("t")).alias("p")).distinct()
    assert moved.count() == 50


def test_pseudonyms_of_other_phone_and_date_forms(spark):
    # made-up personal data
    phones = ["171-555-2028", "171.555.2028", "+1 171 555 2028", "+44 20 7946 0958", "020 7946 0958", "+442079460958", "01 23 45 67 89", "030/1234567", "+45 12 34 56 78"]
    dates = ["29.02.2024", "02/29/2024", "29/02/2024", "2024/02/29", "29-02-2024", "2024-02-29"]
    left = ["30.02.2024", "13/13/2024", "1.2.3", "12-34", "3.14159", "1,171.555"]
    table = spark.createDataFrame([(i, f"on {v}, then") for i, v in enumerate(phones + dates + left)], "doc_id long, text string")
    rows = sorted(pseudonyms.pseudonymise(table, "key").collect(), key=lambda r: r.doc_id)
    assert [r.found for r in rows] == [["phone"]] * len(phones) + [["date"]] * len(dates) + [[]] * len(left)
    new = [r.text[3:-6] for r in rows]
    assert new[-len(left):] == left and not set(new[:-len(left)]) & set(phones + dates)
    assert [re.sub(r"\d", "9", v) for v in new] == [re.sub(r"\d", "9", v) for v in phones + dates + left]
    digits = [re.sub(r"\D", "", v) for v in new]
    assert digits[0] == digits[1] == digits[2][1:] and digits[3] == digits[5] and digits[3][2:] == digits[4][1:] and digits[3][:2] == "44"
    day, month, year = new[len(phones)].split(".")
    assert new[len(phones):-len(left)] == [f"{day}.{month}.{year}", f"{month}/{day}/{year}", new[len(phones) + 2], f"{year}/{month}/{day}", f"{day}-{month}-{year}", f"{year}-{month}-{day}"]


def test_toxicity_learns_words(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.choice([10, 60, 200])) + (" vilest " + prose(rng, 5) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(600, ""), (601, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.train(docs, labels)).join(labels, "doc_id", "left").select("*", toxicity.held_out().alias("held_out")).collect()
    held = [r for r in scored if r.held_out and r.toxic is not None]
    assert len(scored) == 602 and sum(r.predicted == r.toxic for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in scored)


def test_training_reads_whole_texts(spark, monkeypatch):
    # one long made-up text with different words: each must be in some window
    words = [f"w{number}" for number in range(3000)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "short"), (3, None), (4, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, 0), (4, None)], "doc_id long, toxic int")
    seen = []
    monkeypatch.setattr(toxicity, "fit", lambda windows, labels, documents: seen.extend(windows) or toxicity.fresh({}))
    toxicity.train(docs, labels)
    assert {word.decode() for window in seen for word in window} >= set(words)


def test_repeated_words_are_exact_in_texts_of_many_different_words():
    # 8192 ** 5 is a power of two past 64 bits, so numbers of windows must be renamed in between
    assert quality.repeated_words(np.arange(8192), 8192) == 0
    assert quality.repeated_words(np.concatenate([np.arange(8192), np.arange(5)]), 8192) == 10


def test_training_memory_is_bounded_by_few_windows_at_a_time(monkeypatch):
    # made-up windows in which every word is new
    windows = [[b"word%d" % (number * toxicity.WINDOW + place) for place in range(toxicity.WINDOW)] for number in range(4000)]
    monkeypatch.setattr(toxicity, "EPOCHS", 2)
    tracemalloc.start()
    net = toxicity.fit(windows, [number % 2 for number in range(4000)], [number // 4 for number in range(4000)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert not net.vocabulary and peak < 80e6
