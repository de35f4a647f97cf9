"""Token ids of whole texts."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache

# Words kept per Python worker, at most about 80 MB; a full memory starts anew.
REMEMBERED_WORDS = 400_000
LONGEST_REMEMBERED = 64
TEXTS_AT_ONCE = 256

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Python also splits at these controls, tokenizers don't.
_CONTROLS = re.compile(r"[\x1c-\x1f]")
_BLANKS = re.compile(r"[^\S\x1c-\x1f]+")

# How lower-casing vocabularies split a text, and the same for words of Latin letters,
# which no other normalization changes.
_LOWER_CASED = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"}]}
_WORD_PARTS = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {
        "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
     "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
_LATIN_WORD = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_LATIN_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")

# How byte-level vocabularies split a text: contractions, letters, digits, other marks, blanks.
_BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A long run of blanks; before a word, the last one belongs to the word.
_LONG_BLANKS = re.compile(
    r"([^\S\x1c-\x1f]{1000,})(?:(?=[^\S\x1c-\x1f][\S\x1c-\x1f])|\Z)")


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class PlainEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; special tokens are plain text."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text; none for a null or an empty text."""
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(
            [x or "" for x in texts], add_special_tokens=False)]


class WordEncoder(PlainEncoder):
    """For tokenizers that drop blanks: each word is encoded once and then remembered.

    Where the definition splits words in the known way, only the parts of Latin words
    go to the tokenizer's model, without normalizing and splitting each of them again.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        parsed = json.loads(definition)
        self.has_parts = (parsed["normalizer"] == _LOWER_CASED
                          and parsed["pre_tokenizer"] == _WORD_PARTS)
        # The model's own spelling of letters that take two bytes.
        self.spelling = {ord(x): self.tokenizer.pre_tokenizer.pre_tokenize_str(x)[0][0]
                         for x in map(chr, range(0xdf, 0x100))} if self.has_parts else {}
        normalizer = self.tokenizer.normalizer
        self.any_case = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.known: dict[str, bytes] = {}

    def drops_blanks(self) -> bool:
        first, second, both = super().encode(["a", "b", " a \n b "])
        return first + second == both

    def words(self, text: str) -> list[str]:
        if self.any_case:
            # A-Z may only change first where no letter could then join a following accent.
            low = text.encode().translate(LOWER).decode()
            if unicodedata.is_normalized("NFC", low) and unicodedata.is_normalized("NFC", text):
                text = low
        return _BLANKS.split(text) if _CONTROLS.search(text) else text.split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        out = []
        for k in range(0, len(texts), TEXTS_AT_ONCE):
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            split = [self.words(x or "") for x in texts[k:k + TEXTS_AT_ONCE]]
            new = set().union(*split).difference(self.known)
            self.learn(new)
            out += [b"".join(map(self.known.__getitem__, x)) for x in split]
            for x in [x for x in new if len(x) > LONGEST_REMEMBERED]:
                del self.known[x]
        return out

    def learn(self, words: set[str]) -> None:
        """Remember the ids of new words, and of their parts."""
        known, tokenize, others = self.known, self.tokenizer.model.tokenize, []
        for word in words:
            if not (self.has_parts and _LATIN_WORD.fullmatch(word)):
                others.append(word)
                continue
            ids = []
            for part in _LATIN_PARTS.findall(word.lower()):
                own = known.get(part)
                if own is None:
                    spelt = part if part.isascii() else part.translate(self.spelling)
                    own = array("I", [x.id for x in tokenize(spelt)]).tobytes()
                    if len(part) <= LONGEST_REMEMBERED:
                        known[part] = own
                ids.append(own)
            known[word] = b"".join(ids)
        known.update(zip(others, super().encode(others), strict=True))


class ByteEncoder:
    """For byte-level vocabularies whose ids are in the order of their merges."""

    def __init__(self, definition: dict) -> None:
        import tiktoken

        # Printable bytes stand for themselves in the vocabulary, the others from U+0100 on.
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(x): x for x in own} | {
            chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in own)}
        special = {x["content"] for x in definition["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): k
                 for token, k in definition["model"]["vocab"].items() if token not in special}
        self.split, self.whole = (
            tiktoken.Encoding("byte level", pat_str=x, mergeable_ranks=ranks, special_tokens={})
            for x in (_BYTE_LEVEL, r"(?s).+"))

    @staticmethod
    def fits(definition: dict) -> bool:
        model, split = definition["model"], definition["pre_tokenizer"] or {}
        if not (model["type"] == "BPE" and definition["normalizer"] is None
                and split.get("type") == "ByteLevel" and split["use_regex"]
                and not split["add_prefix_space"] and not model.get("end_of_word_suffix")
                and not model.get("ignore_merges")):
            return False
        pairs = (x.split(" ") if isinstance(x, str) else x for x in model["merges"])
        made = [model["vocab"]["".join(x)] for x in pairs]
        return made == sorted(made)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text; none for a null or an empty text."""
        return [self._one(x or "") for x in texts]

    def _one(self, text: str) -> bytes:
        try:
            return self.split.encode_to_numpy(text, disallowed_special=()).tobytes()
        except ValueError:
            # The pattern gives up on very long runs of blanks; these are split off here.
            parts = _LONG_BLANKS.split(text)
            return b"".join((self.whole if k % 2 else self.split).encode_to_numpy(
                x, disallowed_special=()).tobytes() for k, x in enumerate(parts))


@lru_cache(maxsize=2)
def encoder(definition: str) -> PlainEncoder | ByteEncoder:
    """The quickest encoder for a definition, one per Python worker; all give the same ids."""
    parsed = json.loads(definition)
    if ByteEncoder.fits(parsed):
        return ByteEncoder(parsed)
    words = WordEncoder(definition)
    return words if words.drops_blanks() else PlainEncoder(definition)
