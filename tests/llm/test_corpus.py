"""Chat examples, archives, model scores and the pipeline."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import zlib
from collections import Counter
from math import log2

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedwarden.llm.archives import arc_records, gzip_member, read_arc, read_warc, write_warc
from feedwarden.llm.chat import format_examples, read_turns, written_conversations
from feedwarden.llm.licenses import scan_licenses
from feedwarden.llm.model_scores import quality_scores, score_documents
from feedwarden.llm.repetition import judge_repetition
from feedwarden.llm.staging import stage

MARKS = ["</s>", "[INST]", "\\", "<s>", "[/INST]", "a", "\n", "é", "<", "[", "/s>", "<\\s>"]


def test_chat_examples_hold_the_turns_before_a_reply(spark):
    # A made-up conversation.
    rows = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Bye"), (1, 3, "assistant", "So long"),
            (1, 4, "user", None)]
    found = format_examples(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    examples = found.withColumn("turns", read_turns(F.col("text"))).orderBy("example").collect()
    assert [r["text"][r["loss_start"]:r["loss_end"]] for r in examples] == ["Hello", "So long", ""]
    assert [[t["text"] for t in r["turns"]] for r in examples] == [
        ["Hi", "Hello"], ["Hi", "Hello", "Bye", "So long"], ["Hi", "Hello", "Bye", "So long", ""]]


def test_conversations_are_read_back_exactly(spark):
    # Made-up turns that are full of the template's own marks.
    pick = random.Random(4)
    rows = [(i % 30, i, pick.choice(["user", "assistant", "tool</s>"]), "".join(pick.choices(MARKS, k=pick.randint(0, 9))))
            for i in range(300)] + [(None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    found = {r["conv_id"]: r for r in written_conversations(turns).collect()}
    for conv in {r[0] for r in rows}:
        said = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        replies = "".join(text for role, text in said if role == "assistant")
        sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
        r = found[conv]
        assert (r["n_turns"], r["turns_sha256"]) == (len(said), sha("".join(f"{a}\n{b}\n" for a, b in said)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(replies), sha(replies))
    assert written_conversations(turns.where("false")).count() == 0


def test_turns_without_a_conversation_stand_alone(spark):
    # Made-up turns.
    rows = [(None, i, "assistant", f"reply {i}") for i in range(5)] + [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    found = format_examples(turns).withColumn("turns", read_turns(F.col("text"))).collect()
    assert sorted([t["text"] for t in r["turns"]] for r in found) == [["Hi", "Hello"], *([f"reply {i}"] for i in range(5))]
    written = written_conversations(turns).collect()
    assert sorted((r["conv_id"] or 0, r["n_turns"], r["loss_chars"]) for r in written) == [(0, 1, 7)] * 5 + [(1, 2, 5)]


def arc_file(version: int, fields: str, blocks: list[bytes]) -> bytes:
    about = f"{version} 0 test\nfields\n".encode()
    head = f"filedesc://test 0.0.0.0 20000101000000 text/plain {len(about)}\n".encode() + about
    return head + b"".join(f"\nhttp://example.org/{version}/{i} 192.0.2.1 2000010100000{i} {fields}{len(b)}\n".encode() + b
                           for i, b in enumerate(blocks))


def test_arc_files_become_warc_files(spark, tmp_path):
    raw, http = bytes(range(256)) * 8, b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
    files = spark.createDataFrame([
        (arc_file(1, "image/png ", [raw, http + raw, b""]),),
        (arc_file(2, "text/html 200 - - 0 test.arc ", [http, b"\r\n\r\nWARC/1.1\r\n\r\n", b"short", b"short"]),),
        (None,)], "content binary")
    write_warc(read_arc(files), f"{tmp_path}/warc")
    found = {r["uri"].removeprefix("http://example.org/"): r for r in read_warc(spark, f"{tmp_path}/warc").collect()}
    assert {k: r["record_type"] for k, r in found.items() if r["record_type"] != "response"} == {"1/0": "revisit"}
    assert found["1/0"]["refers_to"] == found["1/1"]["record_id"] and found["1/0"]["payload_bytes"] == len(raw)
    assert found["1/0"]["payload_digest"] == hashlib.sha1(raw).hexdigest()
    assert bytes(found["1/1"]["payload"]) == raw and found["1/1"]["date"] == "2000-01-01T00:00:01Z"
    assert bytes(found["2/1"]["payload"]) == b"\r\n\r\nWARC/1.1\r\n\r\n" and len(found) == 7


def test_each_archived_record_can_be_read_alone(spark, tmp_path):
    files = spark.createDataFrame([(arc_file(1, "text/html ", [b"one\0", b"", b"\0\r\n\r\ntwo"]),)], "content binary")
    write_warc(read_arc(files), f"{tmp_path}/warc")
    records = []
    for path in (tmp_path / "warc").glob("part-*"):
        rest = path.read_bytes()
        while rest:
            member = zlib.decompressobj(wbits=31)
            records.append(member.decompress(rest))
            rest = member.unused_data
    assert len(records) == 3
    assert all(r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records)


def test_members_of_large_records_end_with_zero():
    for size in (0, 1, (1 << 24) - 1, 1 << 24):
        member = gzip_member(bytes(size))
        assert member[-1] == 0 and gzip.decompress(member) == bytes(size)


def test_cut_arc_file_is_an_error(spark):
    files = spark.createDataFrame([(arc_file(1, "text/html ", [b"page"])[:-1],)], "content binary")
    with pytest.raises(Exception, match="is cut off"):
        read_arc(files).count()


def test_scores_tell_good_documents_from_poor_ones(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality_scores(spark, folder).join(labels, "doc_id").select("score", "quality").collect()
    good, poor = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    pick = random.Random(6)
    assert sum(pick.choice(good) < pick.choice(poor) for _ in range(5000)) > 4000


def test_scores_of_odd_rows(odd_documents, no_documents):
    target = odd_documents.where("doc_id = 1").select("doc_id")
    found = score_documents(odd_documents, target).collect()
    assert len(found) == odd_documents.count()
    assert all((r["score"] is None) == (r["n_words"] == 0) for r in found)
    nothing = score_documents(odd_documents, target.where("false")).where("n_words > 0").collect()
    assert len({round(r["target_loss"], 6) for r in nothing}) == 1
    assert score_documents(no_documents, target).count() == 0


def test_scores_follow_from_exact_counts(spark):
    # Made-up texts of common and rare words, some of them in the target.
    pick = random.Random(8)
    texts = {i: [f"w{int(pick.paretovariate(0.4)) % 10 ** 6}" for _ in range(pick.randint(1, 300))] for i in range(60)}
    good = {i for i in texts if i % 3 == 0}
    counts = {}
    for name, chosen in (("target", good), ("all", set(texts))):
        words = Counter(w for i in chosen for w in ["", *texts[i]])
        counts[name] = words, Counter(p for i in chosen for p in zip(["", *texts[i]], texts[i]))
    vocabulary = len({w for t in texts.values() for w in t})
    n_target, n_all = (sum(len(texts[i]) for i in chosen) for chosen in (good, texts))

    def loss(i, name, without_own, scale):
        words, pairs = counts[name]
        own_words, own_pairs = Counter(["", *texts[i]]), Counter(zip(["", *texts[i]], texts[i]))
        total = 0.0
        for a, b in zip(["", *texts[i]], texts[i]):
            pair, before, word = ((n - own * without_own) * scale for n, own in (
                (pairs[a, b], own_pairs[a, b]), (words[a], own_words[a]), (words[b], own_words[b])))
            total -= log2((pair + 20 * (word + 1) / (n_target + vocabulary)) / (before + 20))
        return total / len(texts[i])

    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id bigint, text string")
    found = score_documents(docs.repartition(5), docs.where("doc_id % 3 = 0").select("doc_id")).collect()
    assert {r["doc_id"]: (r["target_loss"], r["background_loss"]) for r in found} == {
        i: pytest.approx((loss(i, "target", i in good, 1), loss(i, "all", True, n_target / n_all))) for i in texts}


def test_pipeline_keeps_clean_documents_and_one_of_each_group(spark, tmp_path):
    pick = random.Random(7)
    # Made up: four different texts, an exact copy with other spaces, a near copy, and junk.
    texts = [" ".join(f"w{pick.randrange(10 ** 6)}" for _ in range(100)) for _ in range(4)]
    rows = [*enumerate(texts), (10, texts[0].replace(" ", "  ")), (11, texts[1] + " more"), (12, "junk " * 50),
            (13, None), (None, "too short")]
    docs = stage(spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("row", F.lit("x")), "docs")
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply(spark, docs, str(tmp_path)), "docs")
        assert docs.columns == ["doc_id", "text", "row"], name
    assert {r["doc_id"] for r in docs.collect()} == {10, 1, 2, 3}
    pieces = corpus_pipeline.pack_documents(spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in pieces.select("doc_id").collect()} == {10, 1, 2, 3}


def test_rows_are_matched_however_files_are_split(spark, tmp_path, monkeypatch):
    # Made up: every other document is too short to keep.
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(100 if i % 2 else 2))) for i in range(40)]
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(40, "doc_id").write.parquet(f"{tmp_path}/docs")
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)

    def judge_then_split_smaller(docs, id_col):
        verdicts = stage(judge_repetition(docs, id_col=id_col), "verdicts")
        spark.conf.set(size, "1")
        return verdicts

    monkeypatch.setattr(corpus_pipeline, "judge_repetition", judge_then_split_smaller)
    try:
        kept = corpus_pipeline.drop_poor_documents(spark, spark.read.parquet(f"{tmp_path}/docs"), str(tmp_path)).collect()
    finally:
        spark.conf.set(size, before)
    assert sorted(r["doc_id"] for r in kept) == [i for i in range(40) if i % 2]


def test_odd_archive_records_keep_their_payloads_or_are_put_aside():
    # Made up: plain newlines after the header, a content type with a space, an impossible date.
    page = b"HTTP/1.0 200 OK\nA: b\n\nbody one\r\n\r\nbody two"
    lines = ["http://a b/ 1.2.3.4 20010203040506 text/html; charset=x", "http://c/ 1.2.3.4 20019903040506 text/html"]
    about = b"1 0 x\nURL IP-address Archive-date Content-type Archive-length\n"
    content = b"filedesc://x 0 20010203040506 text/plain %d\n" % len(about) + about + b"".join(
        b"\n%s %d\n%s" % (line.encode(), len(page), page) for line in lines)
    good, bad = arc_records(content)
    assert (good["uri"], good["mime"], good["date"]) == ("http://a b/", "text/html; charset=x", "2001-02-03T04:05:06Z")
    assert good["payload"] == b"body one\r\n\r\nbody two" and good["problem"] is None
    assert bad["problem"] and bad["uri"].startswith("http://c/")


def test_licences_of_one_family_are_told_apart(spark):
    # Made-up notices around real licence names.
    notices = {"This is licensed under the GNU Affero General Public License, version 3 or later.": "AGPL-3.0",
               "See the GNU Affero General Public License version 3.": "AGPL-3.0",
               "It is licensed under the GNU General Public License, version 3.": "GPL-3.0",
               "// SPDX-License-Identifier: LGPL-3.0-or-later": "LGPL-3.0", "# SPDX-License-Identifier: ISC": "ISC",
               "under a Creative Commons Attribution 4.0 International licence": "CC-BY-4.0", "GNU make version 3": None}
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id bigint, text string")
    assert [r["license"] for r in scan_licenses(docs).orderBy("doc_id").collect()] == list(notices.values())
