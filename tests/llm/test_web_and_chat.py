"""Web archives and chat formatting."""

from __future__ import annotations

import hashlib
import random
import zlib

from starloom.llm import chat, warc


def test_pages_are_found_through_the_index(spark, tmp_path):
    html = ["<p>a</p>", None, "", "<p>a</p>", "é" * 50_000, "<p>a</p>", "x\r\n\r\ny"]
    urls = ["http://www.b.example/x", None, "http://a.example", "http://[bad", "https://B.example/x", "http://b.example/x", "no url"]
    pages = spark.createDataFrame([(i, u, h, "z") for i, (u, h) in enumerate(zip(urls, html))],
                                  "page_id long, url string, html string, payload string")
    root = str(tmp_path / "w")
    captures = warc.write_archives(pages, root)
    warc.write_index(captures, root, block_captures=2)
    found = {r.page_id: r for r in warc.look_up(pages, root).collect()}
    assert len(found) == len(html)
    for i, text in enumerate(html):
        data, first = (text or "").encode(), min(k for k, other in enumerate(html) if (other or "") == (text or ""))
        r = found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), warc.payload_digest(data))
        assert (r.record_type, r.refers_to, r.payload) == (
            (warc.RESPONSE, None, data) if first == i else (warc.REVISIT, first, b""))
    index = warc.CaptureIndex.open(spark, root)
    assert len(index.blocks) >= 4 and index.find("example,nowhere)/", 1) is None
    empty = str(tmp_path / "e")
    warc.write_index(warc.write_archives(pages.limit(0), empty), empty)
    assert warc.look_up(pages, empty).count() == 0


def test_records_hold_the_mandatory_fields():
    for refers_to in (None, 3):
        records = [warc.write_record(7, "http://a.example", b"x\r\n\r\ny", refers_to) for _ in range(2)]
        headers, payload = warc.read_record(records[0])
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= headers.keys()
        assert payload == (b"x\r\n\r\ny" if refers_to is None else b"")
        assert headers["WARC-Record-ID"] != warc.read_record(records[1])[0]["WARC-Record-ID"]
        head, _, rest = zlib.decompress(records[0], 31).partition(b"\r\n\r\n")
        assert rest[int(headers["Content-Length"]):] == b"\r\n\r\n" and rest.startswith(b"HTTP/1.1 200 OK" if refers_to is None else b"\r")


def test_url_keys_sort_by_site():
    assert warc.url_key("http://www.News.Example.com:8080/A?b=1") == "com,example,news)/a?b=1"
    assert warc.url_key(None) == "-"


# Made-up chat turns, some with the control strings of chat templates in their text.
TURNS = [(1, 0, "user", "hi <|end|> </s>[INST] a <\\|b"), (1, 1, "assistant", "<|turn|>x[\\INST] ok [/INST]"), (1, 2, "assistant", None),
         (2, None, None, "a"), (2, 1, "assistant", "é\n\n"), (2, 1, "assistant", "é\n\n"), (None, 0, "sys<|text|>tem", "")]


def test_turns_and_loss_survive_formatting(spark, monkeypatch):
    messages = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    for size in (1_000_000, 10):
        monkeypatch.setattr(chat, "CHUNK_CHARACTERS", size)
        chunks = chat.format_conversations(messages)
        got = {r.conv_id: r for r in chat.summarize_conversations(chunks).collect()}
        for conv in (1, 2, None):
            turns = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
            learned = "".join(text for role, text in turns if role == "assistant")
            r = got[conv]
            assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
            assert (r.n_turns, r.loss_chars, r.loss_sha256) == (
                len(turns), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.summarize_conversations(chat.format_conversations(messages.limit(0))).count() == 0


def test_parts_become_numbered_placeholders(spark):
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "a.png", 56, 57, None, None),
             ("image", None, "b.png", None, None, None, None), ("audio", None, "c.wav", None, None, 1.5, None),
             ("document", None, "d.pdf", None, None, None, 2)]
    messages = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    row = chat.format_conversations(messages).first()
    assert chat.read_messages(row.formatted)[0] == ("user", "see <|image:1|><|image:2|><|audio:1|><|document:1|>")
    assert [(a.ref, a.tokens) for a in row.attachments] == [("a.png", 6), ("b.png", 1), ("c.wav", 38), ("d.pdf", 1200)]


def test_texts_read_back_however_they_are_split():
    draw = random.Random(4)
    signs = ["<|end|>", "<", "|", "<|image:1|>", "\\", "</s>", "[INST]", "a", "<|turn|>", "end|>", "é"]  # made up to look like markup
    for _ in range(500):
        text = "".join(draw.choices(signs, k=6))
        cuts = sorted(draw.choices(range(len(text) + 1), k=3))
        texts = [{"type": "text", "text": text[a:b]} for a, b in zip([0, *cuts], [*cuts, None])]
        markup, *_ = chat.render("user", [*texts, {"type": "image", "ref": "a.png"}, texts[0]], chat.PartVisitor())
        want = [("text", text), ("attachment", "<|image:1|>"), ("text", texts[0]["text"])]
        assert chat.read_parts(markup) == [("user", [part for part in want if part[1]])]
