from __future__ import annotations

import os
import random

import pytest
from made_docs import docs_of
from tokenizers import Tokenizer

from wattline.llm.packing import OpenSequences, TokenIds, cut_points, pack, pack_documents, token_pieces, token_sequences

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_the_whole_text():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    known, rng = TokenIds(TOKENIZER), random.Random(1)
    assert known.by_rank
    parts = ["a", "don't", " ", " ", "\n", "\t", "é", " ", "12", "!?", "<|endoftext|>", "'s", "word", " ", "\x1f"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert known.of(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_other_tokenizers_are_used_as_they_are():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = TokenIds(path)
    assert not known.by_rank
    assert known.of("Hello  WORLD").tolist() == Tokenizer.from_file(path).encode("Hello  WORLD", add_special_tokens=False).ids


def test_placement_equals_a_plain_best_fit():
    rng = random.Random(4)
    for room in (1, 3, 50):
        sequences, free, made = OpenSequences(64, room), {}, 0
        for _ in range(2000):
            length = rng.randint(1, 64)
            number, offset = sequences.place(length)
            fitting = [left for left in free.values() if left >= length]
            if fitting:
                assert free[number] == min(fitting) == 64 - offset
            else:
                if len(free) >= room:  # one of the fullest has closed; which one does not matter until it is used
                    least = min(free.values())
                    gone = [k for k, left in free.items() if left == least]
                    free.pop(next(k for k in gone if k not in sum(sequences.by_free.values(), [])))
                assert (number, offset) == (made, 0)
                made += 1
                free[number] = 64
            free[number] -= length
            if not free[number]:
                del free[number]


def test_only_the_first_piece_is_shorter():
    assert cut_points(5, 8) == [(0, 5)] and cut_points(8, 8) == [(0, 8)]
    assert cut_points(17, 8) == [(0, 1), (1, 8), (9, 8)] and cut_points(16, 8) == [(0, 8), (8, 8)]


def test_fullest_closes_first():
    sequences = OpenSequences(10, 2)
    assert [sequences.place(n) for n in (6, 8, 9, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6)]
    assert sequences.place(2) == (3, 0)  # sequence 1 had closed for sequence 2


@pytest.mark.parametrize("room,per_task", [(1, 10), (1024, 1_000_000)])
def test_sequences_have_no_gaps_and_give_back_all_tokens(spark, room, per_task):
    rng = random.Random(3)
    texts = [None, "", "x", "same", "same", "y " * 9000] + ["word " * rng.randint(1, 700) for _ in range(80)]
    docs = docs_of(spark, texts, ids="1", offset="'clash'")
    pieces = token_pieces(docs, TOKENIZER, 512, with_ids=True).cache()
    placed = pack(pieces, 512, room, per_task)
    whole = {r.sequence_id: r.ids for r in token_sequences(pieces, placed).collect()}
    rows = placed.collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    back = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        own = whole[row.sequence_id][row.offset:row.offset + row.length]
        assert len(own) == row.length and len(back.setdefault(row.doc_id, [])) == row.start
        back[row.doc_id] += own
    assert back == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    for sequence, ids in whole.items():
        assert len(ids) == sum(r.length for r in rows if r.sequence_id == sequence) <= 512
    if room > 1:
        assert len(whole) <= sum(map(len, whole.values())) / 512 * 1.05 + 1


def test_empty_table(spark):
    assert pack_documents(docs_of(spark, ["x"]).limit(0), TOKENIZER).count() == 0
