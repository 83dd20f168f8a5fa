"""Token ids of texts by a public tokenizer file."""

from __future__ import annotations

import os
from array import array
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from loanbook.llm.texts import words

TOKENIZER = "word_bpe_49k.json"
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
_encoders: dict[str, "Encoder"] = {}


def tokenizer_path(name: str = TOKENIZER) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts word by word.

    Fits tokenizers that drop white space and never join pieces across it: a
    text's ids are then those of its words in turn, and each word is encoded once.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}

    def __call__(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        own = words(text)
        known = self.known
        if new := [w for w in set(own) if w not in known]:
            if len(known) > REMEMBERED:
                known.clear()
                new = list(set(own))
            found = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
            known.update((w, array("I", e.ids).tobytes()) for w, e in zip(new, found))
        return b"".join(map(known.__getitem__, own))


def shipped(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer's definition, a file of fixed size, for the workers."""
    return spark.sparkContext.broadcast(Path(path).read_text())


def encoder(definition: Broadcast) -> Encoder:
    """This worker's encoder for a shipped definition; it lives as long as the worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if (text := definition.value) not in _encoders:
        _encoders.clear()
        _encoders[text] = Encoder(text)
    return _encoders[text]
