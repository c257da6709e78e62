"""Token ids of whole texts, with each distinct word encoded once per worker.

Public tokenizers cut a text at white space first, so a text's ids are those of its words in order,
each taken with the white space before it if the tokenizer keeps white space. A worker remembers the
ids of the words it has met, up to a bound, in flat arrays ordered by the words' hashes, and looks up the
distinct words of a slice of texts at once. The rare text whose words need more context is encoded whole, so results always equal the
tokenizer's own.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a Spark task has one core

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cardinal.llm.texts import Texts

KEPT_NUMBERS = 6_000_000  # words and ids that a worker remembers, about 45 MB
KEPT_MARKS = 50_000
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(rf"( ?[{_LETTERS}]*)([.,;:!?#$%&*]*)")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """What the encoders of both libraries share: looking up the distinct words of a slice."""

    spaces_count = False  # whether the white space before a word has a part in its ids
    fold = False  # whether A-Z and a-z always have the same ids
    size = 0  # of the vocabulary

    def __init__(self):
        self._forget()

    def _forget(self) -> None:
        # The first entry, hash 0, stands for no word; a search always ends at an entry.
        self.hashes = np.zeros(1, np.uint64)  # of the known words, ascending
        self.heads = np.zeros(1, np.int32)  # where each word's ids begin
        self.sizes = np.full(1, -1, np.int32)  # and how many there are, -1 if they depend on the text around it
        self.ids = np.zeros(0, "<u4")

    def _learn(self, hashes: np.ndarray, words: list[bytes | None]) -> None:
        """Remember the ids of new words, given in the order of their hashes."""
        sizes = np.array([-1 if ids is None else len(ids) // 4 for ids in words], np.int32)
        used = np.maximum(sizes, 0)
        at = np.searchsorted(self.hashes, hashes)
        self.heads = np.insert(self.heads, at, len(self.ids) + np.cumsum(used) - used)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.ids = np.concatenate((self.ids, np.frombuffer(b"".join(ids or b"" for ids in words), "<u4")))

    def encode_text(self, text: str) -> list[int]:
        raise NotImplementedError

    def encode_word(self, word: str) -> bytes | None:
        """The word's ids as 32-bit integers; none if they depend on what stands around it."""
        bare = word.strip(" \t\n\v\f\r")
        if bare and (bare[0].isspace() or bare[-1].isspace()):
            return None  # other white space at an end may belong to the next word's
        return array("I", self.encode_text(word)).tobytes()

    def _spans(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word begins and ends, and the first word of each text."""
        if not self.spaces_count:
            return texts.starts, texts.ends, texts.first
        last = np.maximum(np.concatenate(([0], texts.ends))[texts.first[1:]], texts.bounds[:-1])
        rest = np.flatnonzero(last < texts.bounds[1:])  # texts that end in white space
        ends = np.insert(texts.ends, texts.first[rest + 1], texts.bounds[rest + 1])
        first = texts.first + np.searchsorted(rest, np.arange(texts.count + 1))
        starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        return starts, ends, first

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin and end."""
        starts, ends, first = self._spans(texts)
        distinct, where, word = np.unique(texts.hashes(starts, ends, self.fold), return_index=True,
                                          return_inverse=True)
        if len(self.hashes) + len(self.ids) > KEPT_NUMBERS:
            self._forget()
        data = texts.data.tobytes()
        at = np.searchsorted(self.hashes, distinct, "right") - 1
        new = np.flatnonzero(self.hashes[at] != distinct)
        if len(new):
            spans = zip(starts[where[new]].tolist(), ends[where[new]].tolist())
            self._learn(distinct[new], [self.encode_word(data[begin:end].decode("utf-8", "replace"))
                                        for begin, end in spans])
            at = np.searchsorted(self.hashes, distinct, "right") - 1
        whole = self.sizes[at] < 0
        lengths = np.maximum(self.sizes[at], 0)[word]
        begins = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        ids = self.ids[np.repeat(self.heads[at][word] - begins[:-1], lengths) + np.arange(begins[-1])]
        bounds = begins[first]
        if not whole.any():
            return ids, bounds
        parts = [ids[bounds[i]:bounds[i + 1]] for i in range(texts.count)]
        for i in np.unique(np.searchsorted(first, np.flatnonzero(whole[word]), "right") - 1):
            text = data[texts.bounds[i]:texts.bounds[i + 1]].decode("utf-8", "replace")
            parts[i] = np.array(self.encode_text(text), "<u4")
        return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))


class VocabularyEncoder(Encoder):
    """A byte-level tokenizer of the ``tokenizers`` library, without added begin or end tokens."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.size = self.tokenizer.get_vocab_size()
        self.marks: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        steps = [s["type"] for s in settings["pre_tokenizer"].get("pretokenizers", [settings["pre_tokenizer"]])]
        if steps not in (["ByteLevel"], ["Split", "ByteLevel"]):
            raise ValueError(f"{path}: only byte-level tokenizers that cut at white space are supported")
        self.spaces_count = steps == ["ByteLevel"]
        self.fold = "Lowercase" in json.dumps(settings["normalizer"])
        shown = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = filter(re.compile(f"[ {_LETTERS}]").match, map(chr, range(0x20, 0x100)))
        self.shown = str.maketrans({c: shown.pre_tokenize_str(c)[0][0] for c in letters})

    def encode_text(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_word(self, word: str) -> bytes | None:
        """Plain words go straight to the merge rules: letters, then marks, as the tokenizer cuts them."""
        plain = _PLAIN.fullmatch(word)
        if not plain or plain[1] == " ":
            return super().encode_word(word)
        letters, marks = plain.groups()
        ids = b""
        if letters:
            letters = (letters.lower() if self.fold else letters).translate(self.shown)
            ids = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        if marks:
            if marks not in self.marks:
                if len(self.marks) > KEPT_MARKS:
                    self.marks.clear()
                self.marks[marks] = array("I", [t.id for t in self.model.tokenize(marks)]).tobytes()
            ids += self.marks[marks]
        return ids


class PieceEncoder(Encoder):
    """A ``sentencepiece`` model applied word by word."""

    def __init__(self, path: str):
        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        self.size = self.model.get_piece_size()

    def encode_text(self, text: str) -> list[int]:
        return self.model.encode(text)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file; a worker keeps the last one."""
    return PieceEncoder(path) if path.endswith(".model") else VocabularyEncoder(path)
