"""Encoding texts as SentencePiece ids, and decoding them again.

An Aho-Corasick automaton reports every vocabulary piece that ends at each character.
One pass over the text relaxes the best path at that position over those pieces.  For
unigram vocabularies a path's value is the sum of its piece scores.  Vocabularies made
by merging pairs store merge ranks instead; there the pass keeps the one path whose
neighbouring pieces the merge order would leave apart, so ids equal the tokenizer's own.
"""

from __future__ import annotations

import functools
import math
import os
import re
from array import array
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from churnlift.llm.common import text_bytes

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Encoded chunks and judged pairs that a worker remembers, and the longest chunk of a text it does so for.
_CACHED = 400_000
_CACHED_LENGTH = 100
_RESULT = pa.struct([("token_ids", pa.list_(pa.int32())), ("decoded", pa.string())])


def default_model() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceTokenizer:
    """Encoder and decoder over the pieces of one vocabulary."""

    def __init__(self, pieces: list[tuple[str, float]], raw: dict[int, int], unknown: int):
        """pieces: text and score by id ('' for ids that no text yields); raw: byte value by id."""
        self.pieces, self.raw, self.unknown = pieces, raw, unknown
        scores = [score for text, score in pieces if text and score > -1e8]
        self.merges = scores == sorted(scores, reverse=True) and all(s == int(s) for s in scores)
        self._build()

    @classmethod
    def load(cls, path: str) -> PieceTokenizer:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        raw = {i: int(model.id_to_piece(i)[1:-1], 16) for i in ids if model.is_byte(i)}
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        return cls([("", 0.0) if i in raw or i in special else (model.id_to_piece(i), model.get_score(i))
                    for i in ids], raw, model.unk_id())

    def __getstate__(self) -> tuple:
        return self.pieces, self.raw, self.unknown

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def _build(self) -> None:
        self.ids = {text: i for i, (text, _) in enumerate(self.pieces) if text}
        self.byte_ids = {value: i for i, value in self.raw.items()}
        self.surface = [bytes([self.raw[i]]) if i in self.raw else text.replace(SPACE, " ").encode()
                        for i, (text, _) in enumerate(self.pieces)]
        self.automaton = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.automaton.add_word(text, (i, len(text)))
        self.automaton.make_automaton()
        # Between chunks no piece can stand: none holds a line break, nor a space after another character.
        joined = any("\n" in t or SPACE in t.lstrip(SPACE) for t in self.ids)
        self.chunks = re.compile(r"(?s).+" if joined else rf"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
        self.apart: dict[int, bool] = {}   # by both piece ids
        self.encode_chunk = functools.lru_cache(_CACHED)(self._encode_chunk)

    def _apart(self, left: int, right: int) -> bool:
        """Whether merging the characters of two pieces in rank order ends in just these pieces."""
        a, b = self.pieces[left][0], self.pieces[right][0]
        parts = list(a + b)
        while len(parts) > 1:
            ranked = [(-self.pieces[self.ids[p + q]][1], i) for i, (p, q) in enumerate(zip(parts, parts[1:]))
                      if p + q in self.ids]
            if not ranked:
                break
            at = min(ranked)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts == [a, b]

    def _merge_path(self, chunk: str) -> list[int]:
        """Last piece of the encoding of each prefix, for vocabularies of merges.

        Of the pieces that end at a position, just one may follow the encoding before it.
        """
        last, apart, width = [-1] * (len(chunk) + 1), self.apart, len(self.pieces)
        if len(apart) > _CACHED:
            apart.clear()
        for end, (i, size) in self.automaton.iter(chunk):
            if last[end + 1] < 0:
                before = last[end + 1 - size]
                if before >= 0:
                    pair = before * width + i
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self._apart(before, i)
                    if not fits:
                        continue
                last[end + 1] = i
        return last

    def _score_path(self, chunk: str) -> list[int]:
        """Last piece of the best-scoring encoding of each prefix, for unigram vocabularies."""
        last, best, done = [-1] * (len(chunk) + 1), [0.0] + [-math.inf] * len(chunk), 0
        for end, (i, size) in [*self.automaton.iter(chunk), (len(chunk), (-1, 0))]:
            while done < end:     # a character of no piece costs more than any piece
                done += 1
                best[done] = max(best[done], best[done - 1] - 1e6)
            if size and best[end + 1 - size] + self.pieces[i][1] > best[end + 1]:
                last[end + 1], best[end + 1] = i, best[end + 1 - size] + self.pieces[i][1]
        return last

    def _encode_chunk(self, chunk: str) -> tuple[int, ...]:
        if self.merges and chunk in self.ids:
            return (self.ids[chunk],)
        last = self._merge_path(chunk) if self.merges else self._score_path(chunk)
        out, at = [], len(chunk)
        while at:
            if last[at] >= 0:
                out.append(last[at])
                at -= len(self.pieces[last[at]][0])
            else:
                at -= 1
                out.extend(self.byte_ids.get(b, self.unknown) for b in reversed(chunk[at].encode("utf-8", "replace")))
        return tuple(reversed(out))

    def encode(self, text: str) -> array:
        """Ids of the whole text; an empty text has none."""
        if not text:
            return array("i")
        chunks = self.chunks.findall(SPACE + text.replace(" ", SPACE))
        encode = self.encode_chunk if max(map(len, chunks)) <= _CACHED_LENGTH else self._encode_chunk
        return array("i", chain.from_iterable(map(encode, chunks)))

    def decode(self, ids: array) -> str:
        """The text of ids.  The space sign U+2581 of a text comes back as a space."""
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_texts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """doc_id, text, its token_ids, their number, and the text decoded from them.

    Null and empty texts have no tokens and decode to an empty text.  Repeated rows stay;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceTokenizer.load(model_path or default_model()))

    @arrow_udf(from_arrow_type(_RESULT))
    def apply(texts: pa.Array) -> pa.Array:
        tokenizer = shared.value
        offsets, ids, decoded = [0], array("i"), []
        for data in texts.to_pylist():
            found = tokenizer.encode(data.decode("utf-8", "replace"))
            ids.extend(found)
            offsets.append(len(ids))
            decoded.append(tokenizer.decode(found))
        tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
        return pa.StructArray.from_arrays([tokens, pa.array(decoded, pa.string())], names=["token_ids", "decoded"])

    return (docs.select("doc_id", "text", apply(text_bytes()).alias("t"))
            .select("doc_id", "text", "t.token_ids", F.size("t.token_ids").cast("bigint").alias("n_tokens"),
                    "t.decoded"))
