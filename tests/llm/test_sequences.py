"""Token ids, id files, packing, source mixing and chat format: exact round trips."""

import random
import tempfile
from array import array

import numpy as np
import pytest

from tests.llm.rows import no_documents, odd_documents
from tiffin.llm.chat import format_conversations, read_formatted
from tiffin.llm.id_files import EliasFano, read_id_files, write_id_files
from tiffin.llm.mixing import mix_sources, n_words, source_targets
from tiffin.llm.packing import balanced, pack_documents
from tiffin.llm.tokens import PlainEncoder, WordEncoder, encoder, tokenizer_definition

# Made up: blank runs, blanks at the edges, and text that looks like a special token.
TEXTS = ["  a  b ", " x", "x ", "\n\n a", "it's  I'M  x", "a ́b", "", None, "\x1c a\x85 b",
         "A  b <|endoftext|> c", "foo\n", "foo\n bar", "İ ΑΣ Σ", "a   b c", "x" * 100 + " y"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_quick_encoders_give_the_same_ids(name):
    definition = tokenizer_definition(name)
    texts = [*TEXTS, " " * 1_500_000 + "x y" + "\n" * 1_200_000, "H\u0331 h\u0331 I\u0307"]
    assert type(encoder(definition)) is not PlainEncoder
    for _ in range(2):
        assert encoder(definition).encode(texts) == PlainEncoder(definition).encode(texts)


def test_latin_words_are_not_normalized_and_split_one_by_one(monkeypatch):
    definition = tokenizer_definition("word_bpe_49k.json")
    # Made up: contractions, digits and marks side by side, accents as one or two characters.
    text = ("IT'S we'Ll ''s 'ßt a1b22c $$x_y--z! naïve ÀÉÎ×÷ µm ª½ Straße's E\u0301tude ÉTÉ'S... "
            "\u212bngstro\u0308m сло́во's 語1 \x7f~ " + "é" * 90 + " " + "ab1" * 40)
    plain, seen = PlainEncoder(definition).encode([text, text.lower()]), []
    words = WordEncoder(definition)
    encode = PlainEncoder.encode
    monkeypatch.setattr(PlainEncoder, "encode", lambda self, x: seen.extend(x) or encode(self, x))
    assert words.encode([text, text.lower()]) == plain
    assert "語1" in seen
    assert not [x for x in seen if x.isascii() and x.isprintable() or x in ("naïve", "straße's")]


def test_elias_fano_reads_back_anywhere():
    draw = np.random.default_rng(1)
    for count, largest in ((1, 5), (700, 3), (5000, 90_000), (900, 10**9)):
        values = np.sort(draw.integers(0, largest, count))
        coded = EliasFano.encode(values)
        assert (coded.select(0, count) == values).all()
        for k in draw.integers(0, count, 20):
            assert coded.select(int(k))[0] == values[k]


def test_id_files_round_trip(spark):
    definition = tokenizer_definition("word_bpe_49k.json")
    path = tempfile.mkdtemp(prefix="ids-") + "/files"
    write_id_files(odd_documents(spark), definition, 1, path)
    found = read_id_files(spark, path).orderBy("start").collect()
    texts = sorted(((r.doc_id, r.text) for r in odd_documents(spark).collect()),
                   key=lambda r: (r[0] is not None, r[0]))
    ids = PlainEncoder(definition).encode([t for _, t in texts])
    assert [r.doc_id for r in found] == [i for i, _ in texts]
    assert [bytes(r.ids) for r in found] == [x + array("I", [1]).tobytes() for x in ids]
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    empty = tempfile.mkdtemp(prefix="ids-") + "/files"
    write_id_files(no_documents(spark), definition, 1, empty)
    assert read_id_files(spark, empty).count() == 0


def test_balanced_sequences_are_full():
    draw = random.Random(4)
    lengths = [draw.randint(1, 1023) for _ in range(800)]
    placed = balanced(lengths, 1024)
    filled: dict[int, int] = {}
    for piece, start, length, sequence, offset in sorted(placed, key=lambda x: x[3:]):
        assert filled.get(sequence, 0) == offset
        filled[sequence] = offset + length
    assert max(filled.values()) <= 1024 and len(filled) == -(-sum(lengths) // 1024)
    for k, length in enumerate(lengths):
        parts = sorted((s, n) for p, s, n, _, _ in placed if p == k)
        assert [s for s, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]]
        assert sum(n for _, n in parts) == length


def test_packing_keeps_every_id(spark):
    definition = tokenizer_definition("byte_bpe_50k.json")
    docs = odd_documents(spark).where("doc_id > 1")
    rows = pack_documents(docs, definition).collect()
    ids = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids.get(r.doc_id, b"")) // 4 and r.length == len(r.ids) // 4
        ids[r.doc_id] = ids.get(r.doc_id, b"") + bytes(r.ids)
    texts = {r.doc_id: r.text for r in docs.collect()}
    expected = PlainEncoder(definition).encode(list(texts.values()))
    assert ids == {d: x + bytes(4) for d, x in zip(texts, expected, strict=True)}
    assert pack_documents(no_documents(spark), definition).count() == 0


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 100), (None, 0)],
                                  "source string, source_size long")
    found = {r.source: r.target for r in source_targets(sizes).collect()}
    # Weights 1, 2, 3 and 1: b is full at 30; the other 180 go 1 to 3.
    assert found == pytest.approx({"a": 45.0, "b": 30.0, "c": 135.0, None: 0.0})


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(9)
    rows = [(k, draw.choice("aaaabc"), draw.randint(0, 300)) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mix_sources(docs).collect()
    assert found == mix_sources(docs).collect()
    for source in "abc":
        own = [r for r in found if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 600
        assert max(r.copies for r in own) <= 3
    odd = mix_sources(odd_documents(spark).withColumn("size", n_words())).collect()
    assert len(odd) == 11 and all(0 <= r.copies <= 3 for r in odd)
    assert mix_sources(no_documents(spark).withColumn("size", n_words())).count() == 0


def test_chats_read_back(spark):
    # Made-up turns that imitate control marks, with nulls, ties and equal roles in a row.
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", None, "", "a <||b <|im_next|>", "<|", "\n"]
    draw = random.Random(6)
    rows = [(c, draw.randint(0, 4), draw.choice(["user", "assistant", "assistant", None, "a\nb"]),
             draw.choice(texts), "clash") for c in range(60) for _ in range(6)]
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in read_formatted(format_conversations(turns)).collect()}
    for c in range(60):
        own = sorted((t, r or "", x or "") for i, t, r, x, _ in rows if i == c)
        assert [(t.role, t.text) for t in found[c].turns] == [x[1:] for x in own]
        assert found[c].learned == [x for _, r, x in own if r == "assistant"]
    assert format_conversations(turns.limit(0)).count() == 0
