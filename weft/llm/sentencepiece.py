"""SentencePiece encoding as a shortest path through a weighted transducer.

A model file is compiled into three machines: the normaliser, the piece
lexicon with its byte fallback for characters that no piece covers, and a
junction rule.  Composed with a text they give a lattice of pieces, and the
tropical-semiring shortest path through it is the encoding.

For unigram models the weights are the negated piece scores and every
junction is allowed.  For BPE models a junction of two pieces is allowed only
if merging their joined characters gives these two pieces again; just one path
has only such junctions, and it is the one that the merges produce.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.caches import Memo

_BLANK = "▁"   # stands for a blank inside pieces
_UNIGRAM, _BPE = 1, 2


class PieceTransducer:
    """The compiled machines of one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.spec, self.kind = proto.normalizer_spec, proto.trainer_spec.model_type
        if self.kind not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        if self.spec.precompiled_charsmap:
            raise ValueError("models with a character map are not supported")
        kinds = proto.SentencePiece
        self.surface = [p.piece for p in proto.pieces]
        self.weight = {p.piece: (i, -p.score) for i, p in enumerate(proto.pieces)
                       if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.byte_of = {i: b for b, i in self.byte_ids.items()}
        self.unknown = proto.trainer_spec.unk_id
        # As in the library: ten more than the worst piece.
        self.fallback_weight = max((w for _, w in self.weight.values()), default=0.0) + 10
        # Every beginning of a piece, and whether it is one: the search goes on only as far as some piece does.
        self.lexicon = dict.fromkeys((p[:n] for p in self.weight for n in range(1, len(p))), False) | dict.fromkeys(self.weight, True)
        # Where no piece holds a blank after another character, words are encoded on their own.
        apart = not any(re.search(f"[^{_BLANK}]{_BLANK}", p) for p in self.weight)
        self.chunks = re.compile(f"{_BLANK}+[^{_BLANK}]*|[^{_BLANK}]+" if apart else "(?s).+")
        self.junctions = Memo(lambda pair: self._allowed(*pair), 1_000_000)
        self.edges: tuple[dict, dict] = {}, {}
        self.codes = Memo(lambda piece: array("i", self._ids(piece)).tobytes())
        self.memo = Memo(self._path)

    def normalize(self, text: str) -> str:
        if self.spec.remove_extra_whitespaces:
            text = re.sub(" +", " ", text.strip(" "))
        if text and self.spec.add_dummy_prefix:
            text = " " + text
        return text.replace(" ", _BLANK) if self.spec.escape_whitespaces else text

    def _merged(self, text: str, least: int = 1) -> list[str]:
        """The BPE merges of a short text until ``least`` parts are left: best score first, leftmost on ties."""
        parts = list(text)
        while len(parts) > least:
            pairs = [(self.weight[parts[i] + parts[i + 1]][1], i) for i in range(len(parts) - 1)
                     if parts[i] + parts[i + 1] in self.weight]
            if not pairs:
                break
            _, i = min(pairs)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edge(self, piece: str, side: int) -> list[tuple[float, str]] | None:
        """What stood at one end of a piece (0 left, 1 right) before each merge there, latest first.

        Every entry has the weight of the merge that ended it.  None for a piece
        that merges don't make, or not in the order of their weights.
        """
        known = self.edges[side].get(piece, 0)
        if known == 0:
            known = []
            if len(piece) > 1:
                halves = self._merged(piece, 2)
                inner = [self._edge(half, side) for half in halves] if len(halves) == 2 else [None]
                weight = self.weight[piece][1]
                if None in inner or any(self.weight[half][1] > weight for half in halves if len(half) > 1):
                    known = None
                else:
                    known = [(weight, halves[side]), *inner[side]]
            self.edges[side][piece] = known
        return known

    def _allowed(self, left: str, right: str) -> bool:
        """Whether the merges of both pieces together never cross the junction.

        Goes back through the merges at the junction.  What met there would
        have merged if that merge came before the one that really followed; of
        equal merges the one further left comes first.
        """
        ends, begins = self._edge(left, 1), self._edge(right, 0)
        if ends is None or begins is None:
            return self._merged(left + right) == ([left, right] if left else [right])
        weight, i, j, following = self.weight, 0, 0, (float("inf"), 0)
        while left:
            crossing = weight.get(left + right)
            if crossing and (crossing[1], 1) < following:
                return False
            if i < len(ends) and (j == len(begins) or ends[i][0] > begins[j][0]):
                following, left, i = (ends[i][0], 0), ends[i][1], i + 1
            elif j < len(begins):
                following, right, j = (begins[j][0], 2), begins[j][1], j + 1
            else:
                break
        return True

    def _ids(self, piece: str) -> list[int]:
        if piece in self.weight:
            return [self.weight[piece][0]]
        return [self.byte_ids.get(b, self.unknown) for b in piece.encode("utf-8", "replace")]

    def _arcs(self, text: str, i: int) -> list[str]:
        """Pieces that can start at position i, shortest first; a character without a piece falls back to bytes."""
        lexicon, arcs = self.lexicon, []
        for j in range(i + 1, len(text) + 1):
            whole = lexicon.get(piece := text[i:j])
            if whole:
                arcs.append(piece)
            elif whole is None:
                break
        return arcs if text[i] in self.weight else [text[i], *arcs]

    def _allowed_path(self, text: str) -> list[str]:
        """The path without a forbidden junction: all its weights are 0, so the first one found is the shortest."""
        junctions, arcs, dead, i, end = self.junctions, self._arcs, set(), 0, len(text)
        pieces, options, last = [], [], ""
        while i < end:
            here = arcs(text, i)
            while True:
                while here:
                    piece = here.pop()
                    if junctions[last, piece] and not (dead and (i, piece) in dead):
                        break
                else:       # nothing fits behind the last piece: go back and try a shorter one
                    piece, here = pieces.pop(), options.pop()
                    i -= len(piece)
                    last = pieces[-1] if pieces else ""
                    dead.add((i, piece))
                    continue
                break
            pieces.append(piece)
            options.append(here)
            i, last = i + len(piece), piece
        return pieces

    def _lightest_path(self, text: str) -> list[str]:
        """The path of least total weight, position by position."""
        best: list[tuple[float, str]] = [(0.0, "")] + [(float("inf"), "")] * len(text)
        for i in range(len(text)):
            for piece in self._arcs(text, i):
                cost = best[i][0] + (self.weight[piece][1] if piece in self.weight else self.fallback_weight)
                if cost < best[i + len(piece)][0]:
                    best[i + len(piece)] = (cost, piece)
        pieces, i = [], len(text)
        while i:
            pieces.append(best[i][1])
            i -= len(best[i][1])
        return pieces[::-1]

    def _path(self, text: str) -> bytes:
        """Piece ids of the shortest path, as 32-bit integers."""
        pieces = self._allowed_path(text) if self.kind == _BPE else self._lightest_path(text)
        return b"".join(map(self.codes.__getitem__, pieces))

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.memo.__getitem__, self.chunks.findall(self.normalize(text)))), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids; bytes that form no character become replacement characters."""
        ids = ids.tolist() if isinstance(ids, np.ndarray) else list(ids)
        if self.byte_of.keys().isdisjoint(ids):
            text = "".join([self.surface[i] for i in ids])
        else:
            text = b"".join([bytes([self.byte_of[i]]) if i in self.byte_of else self.surface[i].encode() for i in ids]
                            ).decode("utf-8", "replace")
        if self.spec.escape_whitespaces:
            text = text.replace(_BLANK, " ")
        return text[1:] if self.spec.add_dummy_prefix and text.startswith(" ") else text


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_pieces``, ``piece_ids`` and ``lossless``.

    ``lossless`` tells whether decoding the ids gives the text back; a text
    that itself holds the blank sign U+2581 is not.  Null and empty texts have
    no pieces and count as lossless.  The model file is read once, on the
    driver, and sent along with the tasks.
    """
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("body"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = PieceTransducer(shared.value)
        for batch in batches:
            texts = batch.column("body").to_pylist()
            ids = [machine.encode(text) for text in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(id_col), pa.array(np.diff(ends), pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids]))),
                pa.array([machine.decode(i) == text for i, text in zip(ids, texts)])],
                names=[id_col, "n_pieces", "piece_ids", "lossless"])

    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(encode, f"`{id_col}` {kind}, n_pieces long, piece_ids array<int>, lossless boolean")
