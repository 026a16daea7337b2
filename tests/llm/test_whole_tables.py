"""Whole-table corpus queries and the training-data pipeline on small tables made here, against plain re-computation."""

import hashlib
import os
import random
import re

import pytest
import tiktoken.load
import xxhash

import corpus_pipeline
from mallpulse.llm import queries

#: A made-up credential; no real service issued it.
SECRET = "q7Zr9LmX2vTb8KpW4sNd"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with copies, a benchmark passage, a credential, odd texts and poor ones; labels tell good and poor apart."""
    draw = random.Random(9)
    vocabulary = ["".join(draw.choices("abcdefghiklmnoprstu", k=draw.randint(2, 9))) for _ in range(900)]
    def prose():
        return ". ".join(" ".join(draw.choices(vocabulary, k=12)).capitalize() for _ in range(15)) + "."
    passage = prose()
    sums = ["", " Total = 4071.", " Room Q7 costs 85 = cheap."]  # so that figures and signs also occur in good texts
    texts = {i: prose() + sums[i % 3] if i % 2 else "BUY $$$ NOW | " * draw.randint(20, 60) for i in range(1, 80)}
    texts |= {101: texts[1], 103: texts[1], 105: f"{prose()} {passage} {prose()}", 107: f"{prose()} password = {SECRET} {prose()}", 200: None, 202: "", 204: " \n"}
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(1, 80)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), texts


def test_substring_digests(spark, tables):
    folder, texts = tables
    starts = {}
    for i, text in texts.items():
        for at in range(len(words(text)) - 34):
            starts.setdefault(tuple(words(text)[at:at + 35]), []).append((i, at))
    cut = {(i, at + k) for places in starts.values() if len(places) > 1 for i, at in places for k in range(35)}
    kept = {i: [w for k, w in enumerate(words(t)) if (i, k) not in cut] for i, t in texts.items()}
    got = {r["doc_id"]: tuple(r)[1:4] for r in queries.repeated_substrings_removed(spark, folder).collect()}
    assert got == {i: (len(words(t)), len(words(t)) - len(kept[i]), sha256(" ".join(kept[i]))) for i, t in texts.items()}


def test_fingerprint_digits(spark, tables):
    folder, texts = tables
    def fingerprint(text):
        found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(found[i:i + 4]) for i in range(max(len(found) - 3, 1))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return format(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)), "016x")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in queries.near_duplicate_groups(spark, folder).collect()}
    assert {i: f for i, (f, _) in got.items()} == {i: fingerprint(t) for i, t in texts.items()}
    assert [got[i][1] for i in (1, 101, 103, 200, 202, 204)] == [1, 1, 1, 200, 200, 200]


def test_secret_columns(spark, tables):
    folder, texts = tables
    got = {r["doc_id"]: r for r in queries.secret_spans(spark, folder).collect()}
    at = texts[107].index("password")
    span = f"assign:{at}:{at + len('password = ' + SECRET)}"
    assert got.keys() == texts.keys()
    assert (got[107]["n_assign"], got[107]["n_access"], got[107]["n_hex"], got[107]["base_sha256"]) == (1, 0, 0, sha256(span))
    assert span in got[107]["spans"].split(",") and got[200]["base_sha256"] == sha256("") and got[200]["spans"] == ""


def test_pipeline_keeps_clean_documents_and_no_secret(spark, tables):
    folder, texts = tables
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    clean = {i for i in texts if i % 2 and i not in (101, 103, 105)}
    assert clean <= rows.keys() and not rows.keys() & {101, 103, 105} and not any(i % 2 == 0 for i in rows if i < 80)
    assert all(r["intact"] for r in rows.values())
    ranks = tiktoken.load.load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pieces = {rank: piece for piece, rank in ranks.items()}
    decoded = {i: b"".join(pieces[t] for t in r["ids"]).decode() for i, r in rows.items()}
    assert SECRET not in decoded[107] and all(decoded[i] == texts[i] for i in clean - {107})
