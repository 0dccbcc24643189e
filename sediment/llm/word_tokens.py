"""Token ids of whole texts for vocabularies that drop white space.

Where a tokenizer file only cleans characters one by one, then splits words and
forgets the space between them, a text's ids are its words' ids in a row.  Most
words recur, so each worker remembers the ids of the words it has met.  New
words of plain Latin letters run on ``tiktoken`` if the file's merges are shown
to follow from the order of its ids; all others, and all texts of any other
file, get their ids from the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from sediment.llm.tokens import byte_letters

WORD_END = "</w>"
# Stands for the end of a word in ranks; words that hold it go to the library.
END_MARK = "\0"
# Letters that no clean-up changes but for their case.
PLAIN_WORD = re.compile("[!-~\u00a1-\u024f]+")
LONGEST_WORD = 64
MOST_WORDS = 1_000_000
LONG_TEXT = 1 << 20


def drops_spaces(spec: dict) -> bool:
    """Whether a tokenizer file encodes words apart from each other."""

    def steps(part: dict | None, inner: str) -> list[dict]:
        return [] if part is None else part[inner] if part["type"] == "Sequence" else [part]

    cleaners = steps(spec.get("normalizer"), "normalizers")
    splitters = steps(spec.get("pre_tokenizer"), "pretokenizers")
    plain = all(
        c["type"] in ("NFC", "Lowercase") or (c["type"] == "Replace" and c["pattern"].get("Regex") == r"\s+" and c["content"] == " ")
        for c in cleaners
    )
    # An inverted split that removes what lies between its matches; no match
    # of these patterns holds white space.
    first = splitters[0] if splitters else {}
    apart = first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert")
    words = apart and r"[^\s" in first["pattern"].get("Regex", "") and " " not in first["pattern"]["Regex"]
    added = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or set(t["content"]) & set(" \n")) for t in spec.get("added_tokens", []))
    return bool(plain and words and added and not spec.get("post_processor"))


def parts(text: str, limit: int = LONG_TEXT) -> Iterator[str]:
    """A long text cut at spaces."""
    at = 0
    while len(text) - at > limit and (cut := text.find(" ", at + limit)) >= 0:
        yield text[at:cut]
        at = cut
    yield text[at:]


def word_ranks(spec: dict) -> dict[bytes, int] | None:
    """Ids by token bytes if ranks alone give the encoding of a word, else None."""
    from tokenizers.models import BPE

    model = spec["model"]
    byte_level = any(p["type"] == "ByteLevel" and not p["add_prefix_space"] for p in (spec.get("pre_tokenizer") or {}).get("pretokenizers", []))
    if model.get("type") != "BPE" or model.get("end_of_word_suffix") != WORD_END or not byte_level:
        return None
    letters = byte_letters()
    marked = lambda token: token.removesuffix(WORD_END) + END_MARK if token.endswith(WORD_END) else token
    added = {t["content"] for t in spec.get("added_tokens", [])}
    vocab = {marked(t): i for t, i in model["vocab"].items() if t not in added}
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    merges = [(c, END_MARK) for c in letters] + [(marked(a), marked(b)) for a, b in pairs]
    made = [vocab.get(a + b, -1) for a, b in merges]
    # Base letters and ends first, then merges, all in the order of their ids.
    ends, later = made[: len(letters)], made[len(letters) :]
    if min(made) < 0 or max(ends) > min(later) or any(a >= b for a, b in zip(later, later[1:])):
        return None
    bpe = BPE(vocab | {END_MARK: len(vocab) + len(added)}, merges)
    if any([x.id for x in bpe.tokenize(t)] != [i] for t, i in vocab.items()):
        return None
    ranks = {bytes(letters.get(c, 0) for c in t): i for t, i in vocab.items()}
    return ranks if len(ranks) == len(vocab) else None


@dataclass(frozen=True)
class WordFile:
    """A tokenizer file, read and examined once for all workers."""

    content: str
    split: str | None
    ranks: dict[bytes, int] | None

    @classmethod
    def load(cls, path: str) -> "WordFile":
        with open(path, encoding="utf-8") as f:
            content = f.read()
        spec = json.loads(content)
        if not drops_spaces(spec):
            return cls(content, None, None)
        return cls(content, spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"], word_ranks(spec))


class WordEncoder(dict):
    """Ids of words, as little-endian unsigned 32-bit integers."""

    def __init__(self, file: WordFile):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__()
        self.library = Tokenizer.from_str(file.content)
        self.library.no_truncation()
        self.library.no_padding()
        self.split = regex.compile(file.split) if file.split else None
        self.fast = tiktoken.Encoding("words", pat_str="[^\0]+\0", mergeable_ranks=file.ranks, special_tokens={}) if file.ranks else None
        added = [re.escape(t.content) for t in self.library.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)")

    def whole(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        plain = word.isprintable() if word.isascii() else PLAIN_WORD.fullmatch(word)
        if self.fast and plain and not self.added.search(word):
            tokens = [t + END_MARK for t in self.split.findall(word.lower())]
            ids = np.array(self.fast.encode_ordinary("".join(tokens)), "<u4").tobytes()
        else:
            ids = self.whole(word)
        if len(word) <= LONGEST_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode_bytes(self, text: str) -> bytes:
        """The ids of a whole text, without begin, end or padding tokens."""
        if not self.split:
            return self.whole(text)
        return b"".join([b"".join(map(self.__getitem__, part.replace("\n", " ").split(" "))) for part in parts(text)])


ENCODERS: dict[int, WordEncoder] = {}


def word_encoder(file: WordFile) -> WordEncoder:
    """One encoder per worker: that of the last file used."""
    key = hash(file.content)
    if key not in ENCODERS:
        ENCODERS.clear()
        ENCODERS[key] = WordEncoder(file)
    return ENCODERS[key]
