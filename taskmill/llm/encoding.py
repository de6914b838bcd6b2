"""Fast exact encoding of whole texts with a public tokenizer file.

Both supported kinds of tokenizer treat a run of non-space characters (with at
most one space before it) on its own, so a text's ids are those of its pieces in
order. Each piece is encoded once a task and then looked up; the ids are the same
as those of encoding the whole text.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable

import numpy as np

# Unicode white space as the tokenizers' own patterns see it (U+001C to U+001F do not count).
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Precomposed Latin letters: a run of them is one word for every supported tokenizer.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
MEMO_PIECES = 600_000


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON text, checked to be of a supported kind; tasks get it by value."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    piece_pattern(text)
    return text


def piece_pattern(tokenizer: str) -> str:
    """The regular expression of pieces that can be encoded apart from each other."""
    spec = json.loads(tokenizer)
    before = spec["pre_tokenizer"]
    if before["type"] == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"] and not spec["normalizer"]:
        return rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
    if spec["model"].get("end_of_word_suffix") and before["type"] == "Sequence":
        return rf"[^{SPACE}]+"
    raise ValueError("this kind of tokenizer is not supported: its pieces depend on each other")


def make_encoder(tokenizer: str, plain_control: bool = False) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids (unsigned 32-bit). Call it inside a task.

    A control string such as ``<|endoftext|>`` gets its own id, as in the tokenizer's
    plain call; with ``plain_control`` it is encoded like any other text.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer)
    whole.encode_special_tokens = plain_control
    control = [] if plain_control else [t["content"] for t in json.loads(tokenizer)["added_tokens"]]
    lead = os.path.commonprefix(control)[:1]  # one quick look for it rules out nearly all texts
    model, split, normal = whole.model, whole.pre_tokenizer, whole.normalizer
    word = re.compile(f"( ?[{LETTERS}]+)([.,]?)").fullmatch

    def in_model(letter: str) -> str:
        """A letter as the model's vocabulary writes it."""
        return "".join(part for part, _ in split.pre_tokenize_str(normal.normalize_str(letter) if normal else letter))

    written = {ord(c): in_model(c) for c in map(chr, range(256)) if re.match(f"[ {LETTERS}]", c)}

    def packed(*ids: int) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    class Memo(dict):
        def __missing__(self, piece: str) -> bytes:
            found = word(piece)
            if found and found[2]:
                ids = self[found[1]] + self[found[2]]
            elif found:
                ids = packed(*[t.id for t in model.tokenize(piece.translate(written))])
            else:
                ids = packed(*whole.encode(piece, add_special_tokens=False).ids)
            self[piece] = ids
            return ids

    memo, pieces_of = Memo(), re.compile(piece_pattern(tokenizer)).findall

    def encode(text: str) -> np.ndarray:
        if control and lead in text and any(c in text for c in control):  # it ends the words beside it, so such a text is encoded in one go
            return np.array(whole.encode(text, add_special_tokens=False).ids, dtype="<u4")
        if len(memo) > MEMO_PIECES:
            memo.clear()
        return np.frombuffer(b"".join(map(memo.__getitem__, pieces_of(text))), dtype="<u4")

    return encode
