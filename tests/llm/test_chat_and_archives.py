"""Exact round trips of chat formatting and web archives, damaged ones included."""

from __future__ import annotations

import glob
import hashlib
import os
import tempfile

from filingframe.llm import chat, warc


def test_conversations_read_back_as_they_were(spark):
    # Turns made up for the test, with the template's own marks in them.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", r"<\s> and <\\s> [\/INST]"),
             (2, 1, "assistant", "second"), (2, 0, "system", None), (2, 2, "tool:[x]", "12:a\nb"),
             (3, 0, None, ""), (3, 1, "assistant", "ends in <"), (3, 1, "assistant", "ends in <"),
             (4, 0, "user", "<<SYS>><</SYS>>[TURN]1:a[/TURN]"), (5, 0, "assistant", "é🙂 </s>")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    out = chat.conversation_digests(chat.format_conversations(rows)).collect()
    assert len(out) == 5
    for r in out:
        own = sorted((t[1], t[2] or "", t[3] or "") for t in turns if t[0] == r.conv_id)
        loss = "".join(text for _, role, text in own if role == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(loss), digest(loss))
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for _, role, text in own))
    assert chat.format_conversations(rows.limit(0)).count() == 0


def pages(spark):
    long = "<p>" + "x" * 200
    return spark.createDataFrame([(3, "u", long), (1, "a b", long), (2, None, "short"), (4, "u", "short"),
                                  (5, "u", None), (6, "u", "é\r\n\r\nWARC/1.1\r\n" * 30)],
                                 "page_id long, url string, html string")


def test_archives_read_back(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="filingframe-test-"), "archives")
    warc.write_archives(pages(spark), path)
    rows = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    html = {r.page_id: (r.html or "").encode() for r in pages(spark).collect()}
    assert {i: (r.payload_bytes, r.payload_digest) for i, r in rows.items()} == {
        i: (len(b), hashlib.sha256(b).hexdigest()) for i, b in html.items()}
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {3: 1}
    assert all(r.payload == html[i] for i, r in rows.items() if i != 3)


def test_records_after_damage_are_salvaged(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="filingframe-test-"), "archives")
    warc.write_archives(pages(spark).coalesce(1), path)
    (name,) = glob.glob(f"{path}/part-*")
    with open(name, "rb") as f:
        whole = f.read()
    good = [x for x in warc.salvage(whole)]
    for i, lost in enumerate(good):
        # Bytes corrupted on purpose in the middle of one record.
        middle = (lost.start + lost.end) // 2
        found = list(warc.salvage(whole[:middle] + b"\0\0\0\0" + whole[middle + 4:]))
        kept = [x.start for x in found if not x.problem]
        assert kept == [x.start for j, x in enumerate(good) if j != i]
        (gap,) = (x for x in found if x.problem)
        assert gap.start <= lost.start and gap.end >= lost.end
    cut = list(warc.salvage(whole[:good[-1].end - 5]))
    assert len([x for x in cut if not x.problem]) == len(good) - 1 and cut[-1].problem


def test_plain_records_are_salvaged():
    digest = hashlib.sha256(b"payload").hexdigest()
    one, two = (warc.record("response", i, "u", b"payload", digest, None, "2020-01-01T00:00:00Z") for i in (1, 2))
    found = list(warc.salvage(one[:-9] + two + b"rubbish"))
    assert [(x.start, x.problem is None) for x in found] == [
        (0, False), (len(one) - 9, True), (len(one) - 9 + len(two), False)]
    assert list(warc.salvage(b"")) == []
