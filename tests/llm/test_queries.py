"""The queries over whole tables: folds and digests, on made-up documents."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

from shiftbook.llm import queries

WORDS = "amber basil cedar delta ember fjord grove heath inlet jetty knoll larch meadow north".split()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Invented texts; "zurvling" stands for abuse, and each third text holds an address."""
    folder = tmp_path_factory.mktemp("documents")
    chance = random.Random(2)
    rows = []
    for k in range(300):
        words = chance.choices(WORDS, k=30)
        if k % 4 == 0:
            words[chance.randrange(30)] = "zurvling"
        if k % 3 == 0:
            words[chance.randrange(30)] = f"é{k}@mail.example, +1 555 010 {k:04}"
        rows.append((k, " ".join(words)))
    rows += [(1000, None), (1001, "")]
    spark.createDataFrame(rows, "doc_id BIGINT, text STRING").write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int("zurvling" in (text or ""))) for k, text in rows]
    spark.createDataFrame(labels, "doc_id BIGINT, toxic INT").write.parquet(f"{folder}/labels.parquet")
    return str(folder), dict(rows)


def test_toxicity_fold(spark, tables):
    folder, texts = tables
    found = {r.doc_id: r for r in queries.toxicity(spark, folder).collect()}
    assert set(found) == set(texts)
    for doc_id, text in texts.items():
        assert found[doc_id].held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert found[doc_id].predicted == ("zurvling" in (text or "")) == (found[doc_id].score >= 0.5)


def test_personal_data_digests(spark, tables):
    folder, texts = tables
    found = {r.doc_id: r for r in queries.personal_data_spans(spark, folder).collect()}
    assert set(found) == set(texts)
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for doc_id, text in texts.items():
        spans = [
            f"{kind}:{m.start()}:{m.end()}" for kind, form in forms.items() for m in re.finditer(form, text or "")
        ]
        row = found[doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.spans.split(",")[: len(spans)] == (spans or [""])[: len(spans)]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (bool(spans), 0, 0, bool(spans))


def test_address_rules(spark, scratch):
    """Invented addresses; the last ones are left to the model."""
    urls = {
        "https://www.Example.net/en/a?b": ("www.example.net", "/en/a", "example.net/en/", "allow"),
        "http://a.net/x#/en/": ("a.net", "/x", "net/", "block"),
        "ftp://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "x://y.org/fr/?z": ("y.org", "/fr/", "org/fr/", "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "http://a.net": ("a.net", "", None, None),
        "no address": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = list(enumerate(urls))
    spark.createDataFrame(rows, "page_id BIGINT, url STRING").write.parquet(f"{scratch}/pages.parquet")
    found = {r.page_id: r for r in queries.judged_addresses(spark, str(scratch)).collect()}
    for page_id, url in rows:
        host, path, rule, verdict = urls[url]
        row = found[page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule), url
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
