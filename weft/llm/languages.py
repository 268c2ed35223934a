"""Language identification with hyperdimensional profiles.

Every letter stands for a random vector of +1 and -1.  The vector of an n-gram
binds (multiplies) those of its letters, each permuted by its place, so that
the same letters in another order give an unrelated vector.  A text bundles
(adds) the vectors of its n-grams, and a language those of its texts.  A text
has the language whose prototype it meets at the smallest angle.

Vectors are made from a hash of the letter, so all tasks agree on them without
a shared table, and packed as bits: binding is then an exclusive or.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 8                    # 64-bit words of a packed vector, so 512 dimensions
TEXTS_PER_LANGUAGE = 2000    # about so many texts of each language teach its prototype
UNDETERMINED = "und"         # of texts without a letter
_PIECE = 1 << 17             # characters that are taken in at a time
_TEXTS = 64                  # texts that are bundled at a time
_GRAMS = 4096                # n-grams whose vectors are unpacked at a time


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _letter_words(letters: np.ndarray) -> np.ndarray:
    """Random bits of each letter: one row of packed words per letter (SplitMix64 of letter and place)."""
    z = (letters[:, None] * np.uint64(WORDS) + np.arange(1, WORDS + 1, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _gram_vectors(grams: np.ndarray) -> np.ndarray:
    """The bound vector of each three-letter code, as rows of +1 and -1."""
    letter = np.uint64(0x1FFFFF)
    bound = (np.roll(_letter_words(grams >> np.uint64(42)), 2, axis=1)
             ^ np.roll(_letter_words((grams >> np.uint64(21)) & letter), 1, axis=1) ^ _letter_words(grams & letter))
    return 1 - 2 * np.unpackbits(bound.view(np.uint8), axis=1).astype(np.float32)


def _grams(text: str) -> Iterator[np.ndarray]:
    """Codes of all three-letter runs of a text, piece by piece; what isn't a letter is one gap between words."""
    tail = np.zeros(1, np.uint64)
    for start in range(0, len(text), _PIECE):
        piece = text[start:start + _PIECE].lower()
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        codes = np.where(_is_letter()[codes], codes, np.uint64(0))
        codes = np.concatenate([tail, codes, np.zeros(int(start + _PIECE >= len(text)), np.uint64)])
        codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
        yield codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]
        tail = codes[-2:]


def _bundle(grams: np.ndarray, owners: np.ndarray, texts: int) -> np.ndarray:
    """Sum of the n-gram vectors of each text."""
    known, at = np.unique(grams, return_inverse=True)
    out = np.zeros((texts, WORDS * 64), np.float32)
    counts = np.bincount(owners * len(known) + at, minlength=texts * len(known)).reshape(texts, -1).astype(np.float32)
    for start in range(0, len(known), _GRAMS):
        out += counts[:, start:start + _GRAMS] @ _gram_vectors(known[start:start + _GRAMS])
    return out


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """The bundled vector of each text at unit length; zero where a text has no letter."""
    out = np.zeros((len(texts), WORDS * 64), np.float32)
    grams: list[np.ndarray] = []
    owners: list[int] = []
    held = first = 0

    def flush(end: int) -> None:
        if held:
            out[first:end] += _bundle(np.concatenate(grams), np.repeat(np.array(owners) - first, [len(g) for g in grams]),
                                      end - first)

    for i, text in enumerate(texts):
        for piece in _grams(text or ""):
            grams.append(piece)
            owners.append(i)
            held += len(piece)
            if held >= _PIECE:
                flush(i + 1)
                grams, owners, held, first = [], [], 0, i
        if i + 1 - first >= _TEXTS:
            flush(i + 1)
            grams, owners, held, first = [], [], 0, i + 1
    flush(len(texts))
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(length > 0, length, 1)


@dataclass
class LanguageProfiles:
    """The sorted ``names`` of the languages and their ``prototypes`` at unit length, one row each."""

    names: list[str]
    prototypes: np.ndarray


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
                    texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageProfiles:
    """Prototypes from about ``texts_per_language`` texts of each language, picked by a hash of the id.

    Rarer languages teach with all their texts.  Rows without a text or
    language teach nothing, repeated rows count each time, and a language
    whose texts hold no letter has no prototype.  The driver keeps one vector
    per language.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("body"), F.xxhash64(id_col).alias("key")).dropna()
    shares = {r["lang"]: min(1.0, texts_per_language / r["n"]) for r in
              known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not shares:
        return LanguageProfiles([], np.zeros((0, WORDS * 64)))
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]

    def bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = text_vectors(batch["body"].to_pylist())
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            for lang in sorted(set(langs)):
                yield pa.RecordBatch.from_pydict({"lang": [lang], "vector": [vectors[langs == lang].sum(axis=0).astype(float)]})

    picked = known.filter(F.pmod("key", F.lit(1 << 20)) < share * (1 << 20)).select("lang", "body")
    sums = (picked.mapInArrow(bundle, "lang string, vector array<double>")
            .select("lang", F.posexplode("vector").alias("place", "value"))
            .groupBy("lang", "place").agg(F.sum("value").alias("value")).collect())
    names = sorted(shares)
    prototypes = np.zeros((len(names), WORDS * 64))
    for r in sums:
        prototypes[names.index(r["lang"]), r["place"]] = r["value"]
    length = np.linalg.norm(prototypes, axis=1)
    return LanguageProfiles([n for n, x in zip(names, length) if x > 0], prototypes[length > 0] / length[length > 0, None])


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per row: id, ``lang_pred`` and ``score``, the cosine with that language's prototype (0 where negative).

    A null text, one without a letter, and every text when no language is known
    are ``und`` with score 0.  Of equally close languages the first by name counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)   # one vector per language
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles = shared.value
        names = np.array([*profiles.names, UNDETERMINED], dtype=object)
        for batch in batches:
            vectors = text_vectors(batch["body"].to_pylist())
            cosines = np.column_stack([vectors @ profiles.prototypes.T, np.full(len(vectors), -2.0)])
            best = np.where(vectors.any(axis=1), cosines.argmax(axis=1), len(names) - 1)
            score = np.clip(cosines[np.arange(len(best)), best], 0, 1)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(names[best], pa.string()), pa.array(score)],
                                             ["id", "lang_pred", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(identify, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
