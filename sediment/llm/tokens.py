"""Token ids of whole texts, equal to those of the ``tokenizers`` library.

A byte-level BPE file whose tokens are numbered in the order of their merges,
and in which every token's own text encodes to that token, gives the same ids
by merging the lowest-numbered pair as by looking up the merge list.  Such a
file runs on ``tiktoken``, several times faster; any other file runs on
``tokenizers`` itself, and so does a text that spells out an added token.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

TOKENIZER_FILE = "byte_bpe_50k.json"
# The split pattern of byte-level BPE.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No token reaches across a single space between two other characters.
SAFE_BOUNDARY = re.compile(r"(?<=\S)(?= \S)")
LONG_TEXT = 1 << 20


def tokenizer_text(path: str | None = None) -> str:
    """The content of a tokenizer file; by default of ``TOKENIZER_FILE`` in
    the folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte:
    printable Latin-1 stands for itself, the others follow from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file, read and examined once for all workers."""

    content: str
    added: tuple[str, ...]
    ranks: dict[bytes, int] | None

    @classmethod
    def load(cls, path: str | None = None) -> "TokenizerFile":
        content = tokenizer_text(path)
        spec = json.loads(content)
        added = tuple(t["content"] for t in spec.get("added_tokens", []))
        return cls(content, added, merge_ranks(spec, content, added))


def merge_ranks(spec: dict, content: str, added: tuple[str, ...]) -> dict[bytes, int] | None:
    """Ids by token bytes if ranks alone give the file's encoding, else None."""
    from tokenizers import Tokenizer

    before = spec.get("pre_tokenizer") or {}
    byte_level = (
        spec["model"].get("type") == "BPE"
        and before.get("type") == "ByteLevel"
        and before.get("use_regex", True)
        and not before.get("add_prefix_space")
        and not spec.get("normalizer")
    )
    if not byte_level:
        return None
    vocab = {t: i for t, i in spec["model"]["vocab"].items() if t not in added}
    pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
    made = [vocab["".join(pair)] for pair in pairs]
    model = Tokenizer.from_str(content).model
    if any(a >= b for a, b in zip(made, made[1:])) or any([x.id for x in model.tokenize(t)] != [i] for t, i in vocab.items()):
        return None
    letters = byte_letters()
    return {bytes(letters[c] for c in t): i for t, i in vocab.items()}


class TextEncoder:
    """Encodes whole texts without begin, end or padding tokens."""

    def __init__(self, file: TokenizerFile):
        self.file, self.fast = file, None
        if file.ranks:
            import tiktoken

            self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=file.ranks, special_tokens={})

    @cached_property
    def tokenizer(self):
        """The library's own tokenizer, made only for texts that need it."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.file.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def parts(self, text: str) -> Iterator[str]:
        """A long text cut at safe boundaries."""
        at = 0
        while len(text) - at > LONG_TEXT and (cut := SAFE_BOUNDARY.search(text, at + LONG_TEXT)):
            yield text[at : cut.start()]
            at = cut.start()
        yield text[at:]

    def encode(self, text: str) -> list[int]:
        if self.fast is None or any(t in text for t in self.file.added):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        if len(text) <= LONG_TEXT:
            return self.fast.encode_ordinary(text)
        return [i for part in self.parts(text) for i in self.fast.encode_ordinary(part)]

    def encode_bytes(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return np.array(self.encode(text), "<u4").tobytes()


ENCODERS: dict[int, TextEncoder] = {}


def encoder(file: TokenizerFile) -> TextEncoder:
    """One encoder per worker: that of the last file used."""
    key = hash(file.content)
    if key not in ENCODERS:
        ENCODERS.clear()
        ENCODERS[key] = TextEncoder(file)
    return ENCODERS[key]
