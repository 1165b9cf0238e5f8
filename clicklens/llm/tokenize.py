"""Token ids of whole texts by a vocabulary file of the ``tokenizers`` library.

A text is cut where white space follows other characters, and where a word ends
before ASCII punctuation. No pattern of the supported tokenizers joins characters
across such a place, so each distinct piece is encoded once for each worker, and
its ids serve every later copy.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Values that a worker remembers in each of two generations.
REMEMBERED = 700_000
#: Bytes of pieces and their ids in each generation, about, and those that each takes besides its characters.
REMEMBERED_BYTES, ENTRY_BYTES = 80 << 20, 200

#: A word, unless a character follows that might combine with its last letter; else all up to white space.
#: In lower case, \u0130 ends with a mark, which joins punctuation.
PIECE = re.compile(r"[ \n\t\r]?[^\W_]++(?<!\u0130)(?![^\x00-\x7f])|[ \n\t\r]*[^ \n\t\r]+|[ \n\t\r]+")
#: White space other than these four may stand beside them and form one token with them.
OTHER_SPACE = re.compile(r"[^\S \n\t\r]")

#: A word of letters, which no pattern of these tokenizers splits, with the space before it.
PLAIN_WORD = re.compile(r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+")
#: Made-up words that show whether a tokenizer does nothing but spell words for its model.
PROBES = ["a", " a", "Zebra", " Zebra", " ÉTÉ", "łódź", " sphinxes", "QUARTZ"]
#: Byte-level vocabularies write bytes as characters: printable ones as they are, others from 256 on.
_printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _printable)}

_loaded: dict[object, Callable] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file, by default in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ship_file(spark: SparkSession, path: str) -> Broadcast:
    """A vocabulary file (a few MB whatever the corpus) for every executor."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


class Remembered(dict):
    """Values by key, computed on first use. Of older entries, only those in use are kept."""

    def __init__(self, compute: Callable, most: int = REMEMBERED):
        super().__init__()
        self.compute, self.most, self.old = compute, most, {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.most:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


def once(key: object, make: Callable[[], Callable]) -> Callable:
    """``make()``, kept for all tasks of this worker; a new key replaces the old object."""
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = make()
    return _loaded[key]


def text_encoder(vocabulary: bytes) -> Callable[[list[str]], list[np.ndarray]]:
    """A function from texts to the ids of each, without special tokens.

    The strings of special tokens are ordinary text. ``vocabulary`` is a
    tokenizer file's content, of at most 65,536 ids.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary.decode("utf-8"))
    tokenizer.encode_special_tokens = True

    def whole(pieces: list[str]) -> list[bytes]:
        return [array("H", e.ids).tobytes() for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    model, space = tokenizer.model, chr(BYTE_CHARACTERS[ord(" ")])

    def by_model(piece: str) -> bytes:
        word = spell(piece)
        if word.isascii():  # of letters and a space, which is much faster than the general way
            word = word.replace(" ", space)
        else:
            word = word.encode("utf-8").decode("latin-1").translate(BYTE_CHARACTERS)
        return array("H", [t.id for t in model.tokenize(word)]).tobytes()

    for spell in (str, lambda piece: piece.strip().lower()):
        if [by_model(p) for p in PROBES] == whole(PROBES):
            plain = PLAIN_WORD.fullmatch
            break
    else:
        plain = re.compile("(?!)").match  # every piece takes all steps

    def ids_of(pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        rest = []
        for piece in pieces:
            if plain(piece):
                yield piece, by_model(piece)
            else:
                rest.append(piece)
        yield from zip(rest, whole(rest))

    young: dict[str, bytes] = {}
    old: dict[str, bytes] = {}
    held = 0

    def encode(texts: list[str]) -> list[np.ndarray]:
        nonlocal young, old, held
        if held >= REMEMBERED_BYTES:
            young, old, held = {}, young, 0
        cut = [[t] if OTHER_SPACE.search(t) else PIECE.findall(t) for t in texts]
        new = set().union(*cut).difference(young)
        held += sum(map(len, new)) * 2 + len(new) * ENTRY_BYTES
        young.update((piece, old[piece]) for piece in new if piece in old)
        young.update(ids_of([piece for piece in new if piece not in old]))
        return [np.frombuffer(b"".join(map(young.__getitem__, pieces)), "<u2") for pieces in cut]

    return encode
