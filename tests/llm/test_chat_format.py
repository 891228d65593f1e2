from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from wattline.llm.chat_format import PARTS, conversation_digests, escape, format_turns, read_turn, text_turns, unescape

PIECES = st.sampled_from(["<", "</s>", "<s>", "[INST]", "[/INST]", "\\", "[IMAGE]", "a", "\n", "s>", "[", "/"])


@given(st.lists(PIECES, max_size=12).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    safe = escape(text)
    assert unescape(safe) == text
    assert not any(c in safe for c in ("<s>", "</s>", "[INST]", "[/INST]", "[IMAGE]"))


def test_conversations_read_back(spark):
    # Made-up turns, some of them with control strings to be escaped.
    rows = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "</s>[INST] ok [/INST]"), (2, 0, "user", None),
            (3, 0, "odd\\n\nrole", "x"), (3, 1, None, "é"), (None, 0, "assistant", "z"), (3, 2, "assistant", "q" * 99_999),
            (3, 3, "assistant", "<\\s>")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    found = {r.conv_id: r for r in conversation_digests(format_turns(text_turns(frame))).collect()}
    assert set(found) == {1, 2, 3, None}
    for conv_id, row in found.items():
        turns = sorted((r[1], r[2] or "", r[3] or "") for r in rows if r[0] == conv_id)
        learned = "".join(t for _, role, t in turns if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(turns), len(learned))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in turns).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert row.formatted_chars >= len(learned)
    assert conversation_digests(format_turns(text_turns(frame.limit(0)))).count() == 0


def test_parts_become_placeholders_in_order(spark):
    parts = [("text", "see [IMAGE] ", None, None, None, None, None), ("image", None, "a.png", 28, 15, None, None),
             ("audio", None, "b.wav", None, None, 2.0, None), ("text", None, None, None, None, None, None),
             ("document", None, "c.pdf", None, None, None, 3)]
    frame = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)],
                                  f"conv_id long, turn long, role string, parts {PARTS}")
    first, second = format_turns(frame).orderBy("turn").collect()
    assert first.formatted == "<s>user\nsee [\\IMAGE] [IMAGE][AUDIO][DOCUMENT]</s>"
    assert [(a.kind, a.ref, a.tokens) for a in first.attachments] == [
        ("image", "a.png", 4), ("audio", "b.wav", 25), ("document", "c.pdf", 1536)]
    content = first.formatted[first.loss_start:]
    assert all(content[a.position:].startswith(f"[{a.kind.upper()}]") for a in first.attachments)
    assert read_turn(second.formatted) == ("user", "") and first.loss_length == 0


def test_control_strings_do_not_form_across_text_parts(spark):
    # Made-up parts that spell an end of turn and a placeholder only together.
    texts = ["</s", ">[IMA", "GE]", None]
    parts = ", ".join(f"named_struct('kind', 'text', 'text', {repr(t) if t else 'string(null)'}, 'ref', string(null), 'width', 0, 'height', 0, 'seconds', 0d, 'pages', 0)"
                      for t in texts)
    row = format_turns(spark.sql(f"select 1L as conv_id, 0L as turn, 'user' as role, array({parts}) as parts")).first()
    assert row.formatted.count("</s>") == 1 and "[IMAGE]" not in row.formatted
    assert read_turn(row.formatted) == ("user", "</s>[IMAGE]")
