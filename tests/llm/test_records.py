"""Long conversations and archive records, on small rows that the tests build."""

from hashlib import sha256

from tillroll.llm import chat, warc


def test_long_conversations_keep_their_history(spark):
    """Made-up turns: each piece after the first begins with the question that its first answer needs."""
    turns = [(1, 0, "system", "be brief")] + [(1, i, "assistant" if i % 2 == 0 else "user", f"turn {i}") for i in range(1, 2_100)]
    turns += [(2, 0, "system", "be kind"), (2, 5_000, "user", "why"), (2, 9_000, "assistant", "because")]
    windows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    firsts = {(w.conv_id, w.piece): w for w in windows if w.window == 0}
    for piece in (1, 2):
        shown, repeated = chat.read_turns(firsts[1, piece].text), firsts[1, piece].repeated
        assert [t[:2] for t in shown[:1] + shown[repeated - 1:repeated + 1]] == [
            ("system", "be brief"), ("user", f"turn {piece * 1_024 - 1}"), ("assistant", f"turn {piece * 1_024}")]
    assert [t[1] for t in chat.read_turns(firsts[2, 8].text)] == ["be kind", "why", "because"]
    new = [t[1] for w in sorted(windows, key=lambda w: (w.piece, w.window)) if w.conv_id == 1 for t in chat.read_turns(w.text)[w.repeated:]]
    assert new == [t[3] for t in turns if t[0] == 1] and all(w.tokens <= 2_048 for w in windows)


def test_payload_figures_come_from_the_payload():
    """The record is damaged on purpose: its payload no longer matches its header."""
    page = {"key": 1, "url": None, "payload": "whole text", "digest": sha256(b"whole text").hexdigest(), "refers_to": None}
    read = warc.read_record(warc.record(page).replace(b"whole text", b"other text"))
    assert read["payload_digest"] == sha256(b"other text").hexdigest() and read["payload_bytes"] == 10
    assert warc.read_record(warc.record(page | {"refers_to": 0}))["payload_digest"] == page["digest"]
