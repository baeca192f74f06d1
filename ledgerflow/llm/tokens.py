"""Token counts of whole texts under a SentencePiece model.

Texts go to the tokenizer in Arrow batches and only their lengths come back. A long text is cut where
no piece of the vocabulary reaches across, so that its parts together have exactly the tokens of
the whole, and the encoder is called with about the same number of bytes each time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # how pieces write a space
PART = 50_000  # characters after which a text is cut at the next safe boundary
CALL = 1_000_000  # bytes in one call of the encoder, about


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model; ``path`` defaults to ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a SentencePiece model, or set TOKENIZER_DIR to the folder that holds piece_bpe_32k.model")
        path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return file.read()


@dataclass
class Boundaries:
    """Where texts may be cut: before a single space, or before a character that never joins another one.

    The encoder puts a space before every part. At a space it replaces the one left out;
    before a lone character it is a token of its own, which is taken off again.
    """

    cut: re.Pattern | None

    @classmethod
    def of(cls, model: SentencePieceProcessor) -> Boundaries:
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        # Texts are only cut for models that take them as they are, add one space in front, and have no piece with a space after a letter.
        as_is = model.normalize("  ｱ\t a ") == "   ｱ\t a ".replace(" ", SPACE)
        if not as_is or SPACE not in pieces or any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            return cls(None)
        joined = re.escape("".join(sorted({c for p in pieces if len(p) > 1 for c in p} | {" ", SPACE})))
        lone = f"|(?<=[^ {SPACE}])[^{joined}]" if any(map(model.is_byte, range(model.get_piece_size()))) else ""
        return cls(re.compile(f"(?<=[^ {SPACE}]) (?=[^ {SPACE}]){lone}"))

    def parts(self, text: str, size: int) -> Iterator[tuple[str, int]]:
        """The parts of ``text``, each with the tokens to take off its count."""
        start, extra = 0, 0
        while self.cut and len(text) - start > size and (at := self.cut.search(text, start + size)):
            yield text[start : at.start()], extra
            extra = int(at.group() != " ")
            start = at.start() + 1 - extra
        yield text[start:], extra


def token_counts(texts: list[str | None], model: SentencePieceProcessor, boundaries: Boundaries, part: int = PART, call: int = CALL) -> np.ndarray:
    """Tokens of each text, encoded in calls of about ``call`` bytes."""
    counts, owners, waiting, size = np.zeros(len(texts), np.int64), [], [], 0

    def encode() -> None:
        np.add.at(counts, owners, [len(ids) for ids in model.encode_as_numpy(waiting, num_threads=1)])

    for row, text in enumerate(texts):
        for piece, extra in boundaries.parts(text or "", part):
            counts[row] -= extra
            owners.append(row)
            waiting.append(piece)
            size += len(piece.encode())
            if size >= call:
                encode()
                owners, waiting, size = [], [], 0
    if waiting:
        encode()
    return counts


def count_tokens(text: Column, model: bytes) -> Column:
    """How many tokens ``text`` has under ``model`` (see :func:`read_model`), without any that mark its start or end.

    Null and empty texts have none. Nothing is cut off, however long a text is.
    """

    @F.arrow_udf("long")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = SentencePieceProcessor(model_proto=model)
        boundaries = Boundaries.of(encoder)
        for batch in batches:
            yield pa.array(token_counts(batch.to_pylist(), encoder, boundaries), pa.int64())

    return lengths(text)
