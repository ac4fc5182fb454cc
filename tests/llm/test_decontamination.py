import random
import time

import pyarrow as pa

from cohortlab.llm.decontamination import TilingConfig, batch_leaks, benchmark_leaks, drop_leaking, load_items, tiled_words


def test_benchmark_items_in_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    texts = {r.item_id: " ".join(r.text.lower().split()) for r in items.collect()}
    want = {
        (r.doc_id, i)
        for r in docs.collect()
        for i, text in texts.items()
        if f" {text} " in f" {' '.join((r.text or '').lower().split())} "
    }
    leaks = benchmark_leaks(docs, items).collect()
    assert want and {(r.doc_id, r.item_id) for r in leaks if r.coverage == 1} == want
    kept = {r.doc_id for r in drop_leaking(docs, items).collect()}
    assert kept == {r.doc_id for r in docs.collect()} - {r.doc_id for r in leaks}


def test_reordered_and_odd_texts(spark):
    item = [f"i{k}" for k in range(40)]
    swapped = item[20:] + ["other"] + item[:20]
    texts = {
        1: " ".join(swapped),
        2: " ".join(item[:29]),
        3: " ".join(item[:30]),
        4: None,
        5: "",
        6: " ".join(item[:10] * 50),
        7: " ".join(x for k in range(0, 40, 4) for x in [*item[k : k + 4], "gap"]),
        8: "filler " * 20_000 + " ".join(item).upper(),
    }
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "two words")], "item_id long, text string")
    leaks = {r.doc_id: (r.item_id, r.tiled_words) for r in benchmark_leaks(docs, items).collect()}
    assert leaks == {1: (1, 40), 3: (1, 30), 8: (1, 40)}
    assert {r.doc_id for r in drop_leaking(docs, items).collect()} == {2, 4, 5, 6, 7}
    assert benchmark_leaks(docs, items.limit(0)).count() == 0
    assert benchmark_leaks(docs.limit(0), items).count() == 0
    assert benchmark_leaks(docs, items, TilingConfig(coverage=0.2)).count() == 5


def test_longest_match_is_marked_first():
    # A 7-word match overlaps a 9-word one by 4 item words; the 3 words left are too short for a tile.
    assert tiled_words([(-7, 0, 0), (-9, 50, 3)], 20, 5) == 9
    assert tiled_words([(-9, 0, 0), (-9, 50, 3)], 20, 3) == 12


def tiled_by_search(text, item, least):
    """Words covered when the longest match of unmarked words is looked for again after each marking."""
    text_free, item_free, width = [True] * len(text), [True] * len(item), min(least, len(item))
    while True:
        best = (width - 1, 0, 0)
        for t in range(len(text)):
            for i in range(len(item)):
                k = 0
                while t + k < len(text) and i + k < len(item) and text_free[t + k] and item_free[i + k] and text[t + k] == item[i + k]:
                    k += 1
                if k > best[0]:
                    best = (k, t, i)
        length, t, i = best
        if length < width:
            return item_free.count(False)
        text_free[t : t + length] = item_free[i : i + length] = [False] * length


def test_random_texts_against_repeated_search(spark):
    """Made-up items that share phrases, and texts put together from pieces of them in any order."""
    rng = random.Random(3)
    phrases = [[rng.choice("abcdefgh") for _ in range(rng.randrange(4, 9))] for _ in range(12)]
    items = {i: sum(rng.choices(phrases, k=rng.randrange(1, 5)), []) for i in range(40)}
    texts = {}
    for d in range(60):
        words = list(items[rng.randrange(40)])
        cut = rng.randrange(len(words))
        texts[d] = words[cut:] + rng.choices("abcdefghxyz", k=rng.randrange(3)) + words[:cut] + rng.choice(phrases)
    want = {
        (d, i, tiled)
        for d, text in texts.items()
        for i, item in items.items()
        if len(item) >= 5 and (tiled := tiled_by_search(text, item, 5)) >= 0.75 * len(item)
    }
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items() if len(t) >= 5], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.tiled_words) for r in benchmark_leaks(docs, benchmark).collect()}
    assert len(want) > 60 and got == want


def test_phrase_shared_by_many_items():
    """20,000 made-up questions with one opening, and a text that repeats the opening."""
    opening, config = "which of the following is", TilingConfig()
    items = load_items(list(range(20_000)), [f"{opening} q{i} a{i} b{i} c{i} d{i} e{i}" for i in range(20_000)], config)
    texts = pa.record_batch({"text": [f"{opening} " * 720, f"{opening} " * 50 + "q7 a7 b7 c7 d7 e7"]})
    start = time.monotonic()
    assert batch_leaks(texts, items, config) == [(1, 7, 11)]
    assert time.monotonic() - start < 1
