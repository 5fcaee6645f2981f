"""Each text operator against a brute-force version on small tables, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shiftbook.llm import decontamination, personal_data, repeated_bytes, toxicity
from shiftbook.llm.components import connected_components
from shiftbook.llm.gated_network import HIDDEN, GatedModel
from shiftbook.llm.host_rules import judge_documents
from shiftbook.llm.language_model import ENDINGS, score_documents, trained_model
from shiftbook.llm.lexicon import EXACT, MISSPELLED, LexiconAutomaton
from shiftbook.llm.packing import pack_documents, plan_sequences
from shiftbook.llm.personal_data import find_personal_data, redact_personal_data
from shiftbook.llm.repeated_bytes import (
    byte_units,
    earlier_strings,
    named,
    remove_repeated_bytes,
    split_contexts,
    suffix_order,
)
from shiftbook.llm.repeated_words import remove_repeated_words
from shiftbook.llm.repeats import occurrences
from shiftbook.llm.sharding import curve_index, shard_documents
from shiftbook.llm.simhash import VantageTree, fingerprint, near_duplicates

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, word STRING, spans INT"
WORDS = "amber basil cedar delta ember fjord grove heath inlet jetty knoll larch meadow north".split()


def made_up_texts() -> list[str | None]:
    """Invented texts: copies, shared passages, short, empty, missing and long ones."""
    chance = random.Random(4)
    texts: list[str | None] = [" ".join(chance.choices(WORDS, k=chance.randint(1, 150))) for _ in range(60)]
    passage = " ".join(chance.choices(WORDS, k=45))
    texts += [f"{a} {passage} {b}" for a, b in zip(texts[:12], texts[12:24], strict=True)]
    texts += texts[:8] + [texts[30] + " coda"]
    texts += ["", None, "  \n\t ", "Ünï çødé 𝄞 " * 30, "a" * 400, "one two", " ".join(chance.choices(WORDS, k=6000))]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", f"s{k % 3}", 0, "clash", 1) for k, t in enumerate(made_up_texts())]
    rows.append((len(rows), "no source or language", None, None, None, None, None))
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_suffix_order_equals_sorting():
    chance = np.random.default_rng(2)
    for size in [*range(1, 30), 500, 501, 502]:
        for kinds in (1, 2, 50):
            symbols = chance.integers(1, kinds + 1, size)
            expected = sorted(range(size), key=lambda k: symbols[k:].tolist())
            assert suffix_order(symbols.astype(np.int64)).tolist() == expected


def test_ranks_of_rows_with_large_values():
    chance = np.random.default_rng(3)
    columns = [chance.choice(np.array([0, 5, 2**40, 2**41]), 200) for _ in range(3)]
    rows = list(zip(*(c.tolist() for c in columns), strict=True))
    ranks = {row: k for k, row in enumerate(sorted(set(rows)), 1)}
    assert named(*columns).tolist() == [ranks[row] for row in rows]


def test_only_strings_that_may_repeat_are_sorted(monkeypatch):
    """Of 50 made-up contexts, two share a passage of 12 bytes; the others aren't sorted."""
    chance = random.Random(4)
    contents = [chance.randbytes(40) for _ in range(50)]
    contents[30] = contents[30][:5] + contents[7][20:32] + contents[30][17:]
    shard = pd.DataFrame({"doc_id": range(50), "version": 0, "start": 100, "content": contents})
    sorted_symbols = []
    monkeypatch.setattr(repeated_bytes, "suffix_order", lambda s: sorted_symbols.append(len(s)) or suffix_order(s))
    found = earlier_strings(shard, 10)
    assert found.to_numpy().tolist() == [[30, 0, 105, 12]]
    assert max(sorted_symbols) < 40
    assert earlier_strings(shard.drop(index=30), 10).empty



@pytest.mark.parametrize(
    ("remove", "units", "size", "joiner"),
    [
        (lambda d: remove_repeated_words(d, 20), lambda t: t.encode().split(), 20, b" "),
        (lambda d: remove_repeated_bytes(d, 100), lambda t: [bytes([b]) for b in t.encode()], 100, b""),
    ],
)
def test_repeats_equal_brute_force(docs, texts, empty, remove, units, size, joiner):
    seen: set = set()
    expected = {}
    for doc_id in sorted(texts):
        parts = units(texts[doc_id])
        gone = [False] * len(parts)
        for k in range(len(parts) - size + 1):
            window = tuple(parts[k : k + size])
            if window in seen:
                gone[k : k + size] = [True] * size
            seen.add(window)
        kept = joiner.join(p for p, g in zip(parts, gone, strict=True) if not g)
        expected[doc_id] = (len(parts), sum(gone), hashlib.sha256(kept).hexdigest())
    found = {r[0]: (r[1], r[2], r["kept_sha256"]) for r in remove(docs).collect()}
    assert found == expected
    assert sum(n for _, n, _ in found.values()) > 500
    assert remove(empty).count() == 0


def test_a_line_that_many_texts_share(spark):
    """Its contexts don't meet in one shard, and what repeats around it is still found."""
    chance = random.Random(5)
    line = " this made-up line stands in each of the texts here "
    rows = [(k, " ".join(chance.choices(WORDS, k=30)) + line + " ".join(chance.choices(WORDS, k=30))) for k in range(300)]
    rows += [(1000 + k, f"{k} {text[100:]}") for k, text in rows[:40]]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(3)
    usual, split = (
        sorted(map(tuple, remove_repeated_bytes(docs, shard_rows=n).collect())) for n in (10**6, 20)
    )
    assert usual == split and sum(r[2] > 100 for r in split) == 40
    contexts = spark.range(500).selectExpr("id AS doc_id", "if(id < 400, -1, id) AS anchor")
    for broadcast_rows in (0, 10):
        dealt, crowded = split_contexts(contexts, 50, broadcast_rows)
        assert (dealt.count(), crowded.count()) == (100, 400)
    found = occurrences(docs.withColumn("version", F.lit(0)), byte_units, 100, 32).groupBy("anchor", "apart")
    together = found.count().orderBy(F.desc("count")).first()
    assert together["count"] <= 2 * 3  # two per batch


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_repeats_in_rows_with_equal_ids(spark, remove):
    """Repeated rows keep their text; different texts with one id are judged apart."""
    chance = random.Random(8)
    first, second, other = (" ".join(chance.choices(WORDS, k=80)) for _ in range(3))
    rows = [(1, first), (1, first), (1, "short"), (1, f"{other} {second}"), (2, second), (2, f"{other} b"), (None, None)]
    for parts in (1, 5):
        docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(parts)
        found = sorted((r[0] or 0, r[1], r[2]) for r in remove(docs).collect())
        count = (lambda t: len(t.split())) if remove is remove_repeated_words else len
        gone = [0, 0, 0, 0, count(second), count(other) + (remove is remove_repeated_bytes)]
        expected = [(i or 0, count(t or ""), n) for (i, t), n in zip(rows, [*gone, 0], strict=True)]
        assert found == sorted(expected)


def test_near_duplicates_equal_brute_force(docs, texts, empty):
    marks = {k: fingerprint(t.encode(), 3) for k, t in texts.items()}
    group = {k: k for k in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if (marks[a] ^ marks[b]).bit_count() <= 2 and group[a] > group[b]:
                    group[a] = group[b]
                    changed = True
    found = near_duplicates(docs, shard_size=10).collect()  # small shards: a deep tree
    assert {r.doc_id: r.component_id for r in found} == group
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == marks
    assert near_duplicates(empty).count() == 0


def test_a_deep_tree_stays_even():
    """Random fingerprints, far more leaves than the sample can tell apart."""
    chance = np.random.default_rng(1)
    values = chance.integers(0, 2**64, 2**20, np.uint64)
    _, shards, home = VantageTree(values[:2000], 16).shards(values, 0)
    sizes = np.bincount(np.unique(shards[home], return_inverse=True)[1])
    assert home.sum() == len(values) and len(sizes) > 0.99 * 2**16
    assert sizes.max() < 4 * len(values) / 2**16


def test_fingerprint_hash_is_sparks(spark):
    expected = spark.range(1).select(F.xxhash64(F.lit("one two"))).first()[0]
    assert fingerprint(b"One  TWO", 3) == expected % 2**64


def test_components_of_a_long_chain(spark):
    links = spark.range(0, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.union(spark.createDataFrame([(900, 950), (950, 920)], "a BIGINT, b BIGINT"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {k: 0 for k in range(201)} | {900: 900, 920: 900, 950: 900}


def test_packing_round_trip(docs, texts, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = pack_documents(docs, capacity=256).collect()
    held = defaultdict(list)
    for p in pieces:
        held[p.sequence_id].append((p.offset, p.length))
    for parts in held.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    found = {(p.doc_id, p.piece): (p.start, p.length, p.ids_crc32) for p in pieces}
    expected = {}
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 256):
            part = np.array(ids[k : k + 256], "<u4").tobytes()
            expected[doc_id, k // 256] = (k, len(part) // 4, zlib.crc32(part))
    assert found == expected and len(pieces) == len(expected)
    assert pack_documents(empty).count() == 0


def test_plan_wastes_little():
    chance = random.Random(1)
    counts = Counter(min(2048, int(chance.lognormvariate(6, 1)) + 1) for _ in range(50_000))
    plan = plan_sequences(dict(counts), 2048)
    assert dict(plan.used) == dict(counts)
    assert plan.sequences <= 1.002 * sum(n * c for n, c in counts.items()) / 2048


def test_lexicon_automaton_equals_edit_distance():
    terms = ["wrench", "bolt", "gasket*"]
    automaton = LexiconAutomaton(terms)

    def near(word, term):
        row = list(range(len(word) + 1))
        for k, letter in enumerate(term, 1):
            before, row[0] = row[0], k
            for i, other in enumerate(word, 1):
                before, row[i] = row[i], min(row[i] + 1, row[i - 1] + 1, before + (letter != other))
        return row

    chance = random.Random(3)
    for _ in range(3000):
        word = list(chance.choice(["wrench", "bolt", "gaskets", "gasketry"]))
        for _ in range(chance.randint(0, 2)):
            word[chance.randrange(len(word))] = chance.choice(["", "w", "t", "k", "ee"])
        word = "".join(word)
        whole = [near(word, "wrench")[-1], 0 if word == "bolt" else 9, min(near(word, "gasket"))]
        expected = {0: EXACT, 1: MISSPELLED}.get(min(whole), 0)
        assert automaton.match(word) == expected, word


def test_toxicity_on_held_out_rows(spark, empty):
    """Made-up texts in which two invented words stand for abuse."""
    chance = random.Random(8)
    rows = []
    for k in range(400):
        words = chance.choices(WORDS, k=40)
        toxic = k % 4 == 0
        if toxic:
            words[chance.randrange(40)] = chance.choice(["zurvling", "quobbert"])
        rows.append((k, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT")
    odd = [(1000, "you zurvlng", 0), (1001, 'they wrote "zurvling" there', 0), (1002, None, None), (1003, "", None)]
    given = table.union(spark.createDataFrame(odd, table.schema))
    scored = toxicity.score_toxicity(given, table.where("doc_id % 5 != 0"))
    found = {r.doc_id: (r.score, r.predicted) for r in scored.collect()}
    assert all(found[k][1] == toxic for k, _, toxic in rows if k % 5 == 0)
    assert found[1000][0] > found[1002][0] == found[1003][0]
    assert found[0][0] > found[1001][0]
    assert toxicity.score_toxicity(empty, table).count() == 0
    assert toxicity.score_toxicity(table, empty.selectExpr("text", "spans AS toxic")).where("predicted = 1").count() == 0


def test_quotation_needs_a_pair_of_marks():
    """Made-up sentences around the invented word "zurvling"."""
    cases = {
        'they shouted "what a zurvling you are" at him': True,
        "a 'zurvling' is a bird": True,
        "un « zurvling » dit-il": True,
        "„so ein zurvling“, sagte er": True,
        "the word zurvling is old": True,
        "you're such a zurvling and i don't care": False,
        '"hello" you zurvling "bye"': False,
        'he is 6" tall, zurvling, and 5" wide': False,
        "the dogs' owner is a zurvling": False,
        "zurvling": False,
    }
    for text, expected in cases.items():
        start = text.index("zurvling")
        assert toxicity.quoted(text, start, start + 8) == expected, text


def test_labelled_texts(spark):
    """Made-up rows with clashing columns, repeated ids and labels without a document."""
    rows = [(k, f"text {k}", 7) for k in range(1000)] + [(None, "no id", 7)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT")
    labels = [(k, k % 2) for k in range(2000)] + [(None, 1), (3, None), (4, 5)]
    labels = spark.createDataFrame(labels, "doc_id BIGINT, toxic INT")
    every = {(r.text, r.toxic) for r in toxicity.labelled_texts(docs, labels).collect()}
    assert every == {(f"text {k}", k % 2) for k in range(1000)}
    few = {(r.text, r.toxic) for r in toxicity.labelled_texts(docs, labels, sample=200).collect()}
    assert few < every and 50 < len(few) < 150


def test_equal_texts_count_as_toxic_if_any_is(spark):
    rows = [(k, f"amber zurvling {WORDS[k % 9]}" if k % 2 else f"amber {WORDS[k % 9]}", k % 2) for k in range(60)]
    rows += [(k + 100, text, 0) for k, text, _ in rows]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(table, table).collect()}
    assert all(found[k] == k % 2 for k in range(60))


def test_leaks_with_edits(spark, empty):
    chance = random.Random(6)
    vocabulary = [a + b for a in WORDS for b in WORDS]
    items = [(k, " ".join(chance.choices(vocabulary, k=chance.randint(12, 45)))) for k in range(80)]
    rows, expected = [], set()
    for k, text in items:
        words = text.split()
        for _ in range(int(0.15 * len(words))):
            words[chance.randrange(len(words))] = chance.choice(vocabulary)
        around = chance.choices(vocabulary, k=100)
        rows.append((k, " ".join([*around[:50], *words, *around[50:]]).upper()))
        rows.append((1000 + k, " ".join(around)))
        expected.add((k, k))
    rows += [(5000, None), (5001, ""), (5002, "amber")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    table = spark.createDataFrame([*items, (900, None), (901, "")], "item_id BIGINT, text STRING")
    leaks = decontamination.find_leaks(docs, table)
    found = {(r.doc_id, r.item_id) for r in leaks.collect()}
    assert found <= expected and len(found) >= 0.95 * len(expected)
    blocks = decontamination.find_leaks(docs, table, block_bytes=5000).collect()
    assert {(r.doc_id, r.item_id) for r in blocks} == found
    assert decontamination.find_leaks(empty, table).count() == 0
    assert decontamination.find_leaks(docs, table.limit(0)).count() == 0


def test_recall_of_short_items():
    """Made-up items of 5 to 11 words, with as many words replaced as the limit allows."""
    chance = random.Random(1)
    vocabulary = [a + b for a in WORDS for b in WORDS]
    for size in range(5, 12):
        items = [(k, " ".join(chance.choices(vocabulary, k=size))) for k in range(100)]
        index = decontamination.ItemIndex(items, 0.8, 0.99)
        found = 0
        for k, text in items:
            words = text.split()
            for _ in range(size // 5):
                words[chance.randrange(size)] = chance.choice(vocabulary)
            around = chance.choices(vocabulary, k=60)
            found += any(leak[0] == k for leak in index.find(" ".join([*around[:30], *words, *around[30:]])))
        assert found >= 95, size


def test_edited_leaks_next_to_exact_ones(spark):
    """A made-up list of benchmark items, every other one with a fifth of its words replaced."""
    chance = random.Random(12)
    vocabulary = [a + b for a in WORDS for b in WORDS]
    items = [(k, " ".join(chance.sample(vocabulary, 20))) for k in range(40)]
    words = []
    for k, text in items:
        part = text.split()
        if k % 2 == 0:
            for at in (2, 7, 12, 17):
                part[at] = "replaced"
        words += part
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id BIGINT, text STRING")
    leaks = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id BIGINT, text STRING"))
    assert {r.item_id: r.edits for r in leaks.collect()} == {k: 4 * (k % 2 == 0) for k in range(40)}


def test_model_gradient_and_batches():
    model = GatedModel(70, 3)
    chance = np.random.default_rng(0)
    model.weights[:] = chance.normal(0, 0.3, len(model.weights))
    texts = [np.append(chance.integers(1, 74, n), 0) for n in (5, 70, 1, 33)]
    assert np.allclose(model.score(texts), [model.score([t])[0] for t in texts], atol=1e-3)
    total = sum(
        np.exp(model.log_probabilities(np.full((1, HIDDEN), 0.3, np.float32), np.array([t]))[0]) for t in range(74)
    )
    assert total == pytest.approx(1, abs=1e-4)
    learned = GatedModel(70, 3)
    before = learned.score(texts).sum()
    learned.train(texts * 40)
    assert learned.score(texts).sum() > before + 20


def test_model_gradient_equals_small_differences():
    model = GatedModel(70, 3)
    chance = np.random.default_rng(1)
    model.weights[:] = chance.normal(0, 0.3, len(model.weights))
    states = chance.uniform(-1, 1, (200, HIDDEN)).astype(np.float32)
    targets = chance.integers(0, 74, 200)
    shapes = {name: shape for name, shape in model.shapes.items() if name != "inputs"}
    flat = np.zeros(sum(int(np.prod(s)) for s in shapes.values()), np.float32)
    gradient = model.split(flat, shapes)
    by_state = model.log_probabilities(states, targets, gradient)

    def slope(part, by_part):
        step = chance.normal(0, 1e-2, part.shape).astype(np.float32)
        sums = []
        for sign in (1, -1):
            part += sign * step
            sums.append(-model.log_probabilities(states, targets).sum(dtype=np.float64))
            part -= sign * step
        assert sums[0] - sums[1] == pytest.approx(2 * (step * by_part).sum(), rel=0.05, abs=0.02)

    slope(states, by_state)
    for name, by_part in gradient.items():
        if name != "state":
            slope(model.parts[name], by_part)


def test_model_learns_from_many_texts_at_once(monkeypatch):
    """Much text takes few wide steps, little text still takes many."""
    windows = []
    run = GatedModel.run
    monkeypatch.setattr(GatedModel, "run", lambda self, t, *a, **k: windows.append(t.size) or run(self, t, *a, **k))
    texts = [np.append(np.random.default_rng(k).integers(1, 74, 499), 0) for k in range(400)]
    GatedModel(70, 3).train(texts)
    assert len(windows) < 60 and sum(windows) >= 200_000
    windows.clear()
    GatedModel(70, 3).train(texts[:10])
    assert len(windows) > 30 and sum(windows) >= 5000


def test_model_learns_from_every_training_text(spark):
    """Each text has a word of its own, whose weights only that text can change."""
    places = {f"w{k}".encode(): k + 1 for k in range(200)}
    rows = [(k, f"w{k} " * 5) for k in range(200)]
    weights = trained_model(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), places, 1200)
    before = GatedModel(200, ENDINGS).parts["inputs"]
    after = GatedModel(200, ENDINGS, weights).parts["inputs"]
    assert (np.abs(after - before).max(axis=1)[1:201] > 1e-6).all()


def test_base_score_equals_counting(docs, texts, empty):
    found = score_documents(docs, F.col("doc_id") % 4 != 0).collect()
    counts = Counter()
    for k, t in texts.items():
        if k % 4:
            counts.update([*t.encode().lower().split(), None])
    total = sum(counts.values())
    for r in found:
        tokens = [*texts[r.doc_id].encode().lower().split(), None]
        logs = [np.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens]
        assert r.base_score == pytest.approx(sum(logs))
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert r.train_tokens == total and r.score < 0
    assert len(found) == len(texts)
    assert score_documents(empty, F.lit(True)).count() == 0


def test_curve_steps_to_neighbours(spark):
    cells = spark.range(4096).withColumn("grid", F.col("id").cast("int"))
    axes = "array(grid & 7, shiftright(grid, 3) & 7, shiftright(grid, 6) & 7, shiftright(grid, 9) & 7)"
    order = [r.grid for r in cells.withColumn("place", curve_index(axes, 4, 3)).orderBy("place").collect()]
    places = np.array([[g >> 3 * k & 7 for k in range(4)] for g in order])
    assert (np.abs(np.diff(places, axis=0)).sum(axis=1) == 1).all()


def test_source_cuts_count_every_row(spark):
    """Eighths of 40,000 sources are exact, whatever the number of rows."""
    docs = spark.range(40_000).selectExpr(
        "CAST(NULL AS BIGINT) AS doc_id", "'a' AS text", "format_string('%05d', id) AS source", "'en' AS lang"
    )
    cells = shard_documents(docs).groupBy("cell").count()
    assert sorted(r["count"] for r in cells.collect()) == [4999] + 6 * [5000] + [5001]


def test_shards_are_even(docs, texts, empty):
    shards = defaultdict(list)
    for r in shard_documents(docs, shards=7).collect():
        shards[r.shard].append(r.slot)
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 16, zlib.crc32(texts[r.doc_id].encode()))
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert sorted(shards) == list(range(7))
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert shard_documents(empty).count() == 0


def test_a_filter_on_any_column_skips_shards(spark):
    """Made-up sources that begin alike and languages, in random order."""
    chance = random.Random(9)
    rows = [
        (k, "x" * chance.randint(1, 500), f"https://www.site.example/{chance.randrange(16):02}", chance.choice(["de", "en"]))
        for k in range(4000)
    ]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING, lang STRING")
    found = {r.doc_id: r.shard for r in shard_documents(docs, shards=40).collect()}

    def read(chosen) -> float:
        return len({found[r[0]] for r in rows if chosen(r)}) / 40

    assert np.mean([read(lambda r, k=k: r[2].endswith(f"{k:02}")) for k in range(16)]) < 0.5
    assert read(lambda r: r[3] == "de") < 0.8 and read(lambda r: r[0] < 400) < 0.5
    assert read(lambda r: len(r[1]) < 50) < 0.5


def test_personal_data_by_form(spark, empty):
    """Made-up addresses and numbers, among them near misses and hostile runs."""
    rows = [
        "a@b.c_d@e.f g@h", "1.2.3.4.5.6.7.8 300.1.1.1 001.2.3.004", "+1 (222) 333-4444 x +12",
        "4111 1111 1111 1111 and 4111111111111112", "é𝄞 me@x.org, you@y.org", "x@" * 50, "1" * 30000, "", None,
    ]
    forms = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(?:\.[0-9]+){3}",
        "card": r"[0-9](?:[\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def holds(kind, match):
        digits = [int(c) for c in match if c.isdigit()]
        if kind == "ip":
            return all(int(p) <= 255 for p in match.split("."))
        if kind == "card":
            doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
            return 13 <= len(digits) <= 19 and (sum(doubled) + sum(digits[::-2])) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id BIGINT, text STRING")
    for r in find_personal_data(docs).collect():
        expected = [
            (kind, m.start(), m.end())
            for kind, form in forms.items()
            for m in re.finditer(form, rows[r.doc_id] or "")
            if holds(kind, m[0])
        ]
        assert [(s.kind, s.start, s.end) for s in r.base] == expected
    redacted = {r.doc_id: r.text for r in redact_personal_data(docs).collect()}
    assert redacted[4] == "é𝄞 [email], [email]" and redacted[8] is None and redacted[7] == ""
    assert personal_data.find_personal_data(empty).count() == 0


def test_redaction_of_rows_with_equal_ids(spark):
    # Invented addresses.
    rows = [(1, "write to a@b.example now", 7), (1, "plain", 8), (1, "plain", 8), (None, "x é +1 555 010 9999 y", 9), (2, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, spans INT")
    found = {tuple(r) for r in redact_personal_data(docs).collect()}
    assert found == {(1, "write to [email] now", 7), (1, "plain", 8), (None, "x é [phone] y", 9), (2, None, 1)}
    assert redact_personal_data(docs).count() == 5


def test_redaction_of_many_and_overlapping_spans(spark):
    """Made-up addresses and numbers, thousands of them in one text."""
    parts = [(f"é{k}@b.example ", "é[email] ") if k % 3 else ("𝄞 +1.2.3.4.5.6.7.8.9 ", "𝄞 [phone] ") for k in range(4000)]
    docs = spark.createDataFrame([(1, "".join(p[0] for p in parts) + "end")], "doc_id BIGINT, text STRING")
    assert redact_personal_data(docs).first().text == "".join(p[1] for p in parts) + "end"


def test_patterns_reveal_unknown_identifiers(spark):
    """Made-up numbers: "reach" stands before phones, so what else follows it is found."""
    rows = [(k, f"call reach: +1 555 010{k:04d} now") for k in range(40)]
    rows += [(100, "call reach: 01055501990 now"), (102, "call reach: 010555019 now"), (101, "invoice 0105550199123 paid")]
    rows = [(k, t.replace("+1 555 ", "+1555")) for k, t in rows]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    more = {r.doc_id: [s.value for s in r.more] for r in find_personal_data(docs, confidence=0.8).collect()}
    assert more[100] == ["01055501990"] and more[101] == more[102] == []
    assert all(not more[k] for k in range(40))


def test_host_rules(docs, texts, empty):
    for r in judge_documents(docs).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(again), len(lines) - len(set(lines)),
        )
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
        assert not (r.kept and r.base_failed)
    assert judge_documents(empty).count() == 0


def test_a_bad_host_loses_its_documents_and_a_small_one_does_not(spark):
    good = " ".join(f"w{k}" for k in range(60))
    rows = [(k, "short" if k % 10 else good, "bad") for k in range(200)]
    rows += [(1000 + k, good, f"fine{k % 9}") for k in range(400)] + [(5000, "short", "tiny"), (5001, good, "tiny")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")
    kept = {r.doc_id: r.kept for r in judge_documents(docs).collect()}
    assert not any(kept[k] for k in range(200))
    assert all(kept[1000 + k] for k in range(400)) and kept[5001]


def test_pages_of_one_domain_share_a_host(spark):
    """Invented addresses: each page has its own, and only their host tells the bad ones."""
    good = " ".join(f"w{k}" for k in range(60))
    rows = [(k, "short" if k % 10 else good, f"HTTPS://bad.example/{k}?a=b") for k in range(200)]
    rows += [(1000 + k, good, f"https://fine{k % 9}.example:80/{k}") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")
    kept = {r.doc_id: r.kept for r in judge_documents(docs).collect()}
    assert all(kept[k] == (k >= 1000) for k in kept)
