import random
import struct
import zlib
from collections import Counter

from tokenizers import Tokenizer, decoders, models, pre_tokenizers, trainers

from churnwise.llm.packing import Ids, best_fit, bins, evolve, load_tokenizer, pack


def test_ids_equal_the_tokenizers_own():
    own, ids = Tokenizer.from_str(load_tokenizer()), Ids(load_tokenizer(), 2)
    for text in ["It's a  test", "a\n\n b", "x\n", "\ty", " lead", "é\xa0b", "a<|endoftext|>b c", "", "don't I'll 've", "日本 語，テ", "12 345a ½ \x1c y",
                 "a\t b", "10\u00a0 km", "a  b\tc", "a\u3000 b", "a\x85 b", "a \u2028b", "a\r\nb", "a\tb", "a\u00a0b ", "\x1c b", "\u200b b"]:
        expected = own.encode(text, add_special_tokens=False).ids + [2]
        assert ids(text) == struct.pack(f"<{len(expected)}I", *expected)


def test_white_space_of_two_kinds_is_split_like_the_tokenizer_does():
    # A small tokenizer and its texts, made up for the test.
    own = Tokenizer(models.BPE())
    own.pre_tokenizer, own.decoder = pre_tokenizers.ByteLevel(add_prefix_space=False), decoders.ByteLevel()
    trainer = trainers.BpeTrainer(vocab_size=400, special_tokens=["<end>"], initial_alphabet=pre_tokenizers.ByteLevel.alphabet(), show_progress=False)
    own.train_from_iterator(["a b km the km b a"] * 50, trainer)
    ids = Ids(own.to_str(), 0)
    spaces = " \t\n\r\x0b\x0c\x1c\x85\u00a0\u2003\u2028\u3000\u200b"
    for text in ["a\t b", "10\u00a0 km", "a  b\tkm", *[f"a{x}{y}b{x}" for x in spaces for y in ["", *spaces]]]:
        expected = own.encode(text, add_special_tokens=False).ids + [0]
        assert ids(text) == struct.pack(f"<{len(expected)}I", *expected), repr(text)


def least_bins(counts, capacity):
    """Lower bound on the sequences needed: pieces over half the capacity can't share one, and small ones only fill what is left."""
    least = 0
    for small in range(capacity // 2 + 1):
        alone = sum(n for s, n in counts.items() if s > capacity - small)
        large = {s: n for s, n in counts.items() if capacity - small >= s > capacity / 2}
        room = sum((capacity - s) * n for s, n in large.items())
        rest = sum(s * n for s, n in counts.items() if small <= s <= capacity / 2) - room
        least = max(least, alone + sum(large.values()) + max(0, -(-rest // capacity)))
    return least


def test_search_keeps_every_piece_and_comes_close_to_the_least():
    rng = random.Random(1)
    counts = Counter(rng.randint(1, 100) for _ in range(3000))
    start, found = best_fit(counts, 100, rng), evolve([], counts, 100, 10, 1)[0]
    assert bins(found) <= bins(start) and bins(found) <= 1.01 * least_bins(counts, 100)
    used = Counter()
    for pattern, times in found:
        assert sum(pattern) <= 100 and times > 0
        for size in pattern:
            used[size] += times
    assert used == counts


def test_round_trip(make):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice("the of and stone river".split()) for _ in range(rng.randint(0, 90)))) for i in range(60)]
    rows += [(60, None), (61, ""), (5, rows[5][1]), (None, "no id"), (62, "long " * 700)]
    got = pack(make(rows), load_tokenizer(), capacity=64).collect()
    assert {r.doc_id for r in got} == {i for i, _ in rows}
    places = {}
    for r in got:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    ids = Ids(load_tokenizer(), 2)
    long = sorted((r for r in got if r.doc_id == 62), key=lambda r: r.piece)
    whole = ids("long " * 700)
    assert sum(r.length for r in long) == len(whole) // 4 and all(r.length == 64 for r in long[1:])
    assert all(r.ids_crc32 == zlib.crc32(whole[4 * r.start:4 * (r.start + r.length)]) for r in long)
    assert pack(make([]), load_tokenizer()).count() == 0
