"""Languages of documents, mixed ones included.

Each word gets a score for every language from its letter trigrams, after its script
has ruled out languages that aren't written in it.  A Viterbi pass with a penalty for
each switch then labels runs of words, and the language of most letters is the
document's.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrolake.llm.labelled import fold, train
from agrolake.llm.text_arrays import letters, slices
from agrolake.sources.tables import read_table

#: First code point of each script's range; a range ends where the next starts.
SCRIPTS = {
    "Latin": 0x0, "Greek": 0x370, "Cyrillic": 0x400, "Armenian": 0x530, "Hebrew": 0x590, "Arabic": 0x600,
    "Syriac": 0x700, "Devanagari": 0x900, "Bengali": 0x980, "Gurmukhi": 0xA00, "Gujarati": 0xA80, "Oriya": 0xB00,
    "Tamil": 0xB80, "Telugu": 0xC00, "Kannada": 0xC80, "Malayalam": 0xD00, "Sinhala": 0xD80, "Thai": 0xE00,
    "Lao": 0xE80, "Tibetan": 0xF00, "Myanmar": 0x1000, "Georgian": 0x10A0, "Hangul": 0x1100, "Ethiopic": 0x1200,
    "Khmer": 0x1780, "Latin extended": 0x1E00, "Greek extended": 0x1F00, "Kana": 0x3040, "Han": 0x3400,
    "Hangul syllables": 0xAC00, "others": 0xD7B0,
}
_STARTS = np.array(list(SCRIPTS.values()))
#: Trigrams are hashed to so many bits.
BITS = 17
#: Words are labelled in blocks of this size, all blocks of a batch side by side.
BLOCK = 64


@dataclass
class Model:
    """Log chance of each hashed trigram by language, and which languages a script allows."""

    languages: list[str]
    grams: np.ndarray
    barred: np.ndarray


def letter_words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Trigram of each letter, first trigram of each word, the words' starts and ends within
    their row, script, and the first word of each row."""
    rows = [(x or "") for x in texts.to_pylist()]
    offsets = np.concatenate([[0], np.cumsum([len(x) + 1 for x in rows], dtype=np.int64)])
    codes = np.frombuffer(("\n".join(rows) + "\n").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(codes) != offsets[-1]:  # lower case made some letter longer
        codes = np.frombuffer("\n".join([*("".join(c.lower()[0] for c in x) for x in rows), ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = letters(codes)
    shown = np.concatenate([[0], np.where(letter, codes, 0), [0]]).astype(np.uint32)
    edge = np.flatnonzero(np.diff(letter.astype(np.int8), prepend=0, append=0))
    starts, ends = edge[::2], edge[1::2]
    at = np.flatnonzero(letter)
    h = (shown[at] * np.uint32(0x9E3779B1) ^ shown[at + 1]) * np.uint32(0x85EBCA6B)
    h = ((h ^ h >> np.uint32(13)) + shown[at + 2]) * np.uint32(0xC2B2AE35)
    first = np.searchsorted(starts, offsets)
    lengths = ends - starts
    shift = np.repeat(offsets[:-1], np.diff(first))
    return (h >> np.uint32(32 - BITS), np.cumsum(lengths) - lengths, starts - shift, ends - shift,
            np.searchsorted(_STARTS, codes[starts], side="right") - 1, first)


def fit(sample: pa.Table, smoothing: float = 0.3, least_share: float = 0.002) -> bytes:
    """Counts trigrams and scripts by language.  A script bars languages that write less than
    ``least_share`` of their words in it, unless no language uses it."""
    known = sorted(set(sample.column("y").to_pylist()))
    counts, scripts = np.zeros((1 << BITS, len(known))), np.zeros((len(_STARTS), len(known)))
    for batch in sample.combine_chunks().to_batches():
        for part in slices(batch, "text"):
            grams, starts, _, ends, script, first = letter_words(part.column("text"))
            language = np.repeat([known.index(y) for y in part.column("y").to_pylist()], np.diff(first))
            of = np.repeat(language, np.diff(np.append(starts, len(grams))))
            for k in range(len(known)):
                counts[:, k] += np.bincount(grams[of == k], minlength=1 << BITS)
                scripts[:, k] += np.bincount(script[language == k], minlength=len(_STARTS))
    grams = np.log((counts + smoothing) / (counts.sum(0) + smoothing * (1 << BITS)))
    barred = scripts < least_share * np.maximum(scripts.sum(0), 1)
    barred[barred.all(1)] = False
    return pickle.dumps(Model(known, grams.astype(np.float32), barred))


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word when each switch within a row costs ``penalty``.

    Rows are cut into blocks that are solved side by side for every language a block may
    be entered with; a short pass over the blocks then picks the ways that fit together.
    The result is that of one pass over the whole row.
    """
    n, k = scores.shape
    lengths = np.diff(first)
    blocks = -(-lengths // BLOCK)
    first_block = np.concatenate([[0], np.cumsum(blocks)])
    total = int(first_block[-1])
    place = np.arange(n) - np.repeat(first[:-1], lengths) + np.repeat(first_block[:-1] * BLOCK, lengths)
    padded = np.zeros((total * BLOCK, k), np.float32)
    padded[place] = scores
    padded = padded.reshape(total, BLOCK, k)
    best = np.where(np.eye(k, dtype=bool), 0, -1e9).astype(np.float32)[None].repeat(total, 0)
    came = np.zeros((BLOCK, total, k, k), np.uint8)
    own = np.arange(k, dtype=np.uint8)
    for t in range(BLOCK):
        top = best.argmax(2)[..., None]
        jump = np.take_along_axis(best, top, 2) - np.float32(penalty)
        came[t] = np.where(jump > best, top, own)
        best = np.maximum(best, jump) + padded[:, t, None, :]
    order = np.argsort(-blocks, kind="stable")
    state, entered, left = np.zeros((len(lengths), k)), np.zeros((total, k), np.uint8), np.zeros(total, np.uint8)
    for b in range(int(blocks.max(initial=0))):
        rows = order[:np.searchsorted(-blocks[order], -b, side="left")]
        at = first_block[rows] + b
        ways = state[rows][:, :, None] + best[at]
        entered[at] = ways.argmax(1)
        state[rows] = ways.max(1)
    now = state.argmax(1).astype(np.uint8)
    entry = np.zeros(total, np.uint8)
    for b in range(int(blocks.max(initial=0)) - 1, -1, -1):
        rows = order[:np.searchsorted(-blocks[order], -b, side="left")]
        at = first_block[rows] + b
        left[at] = now[rows]
        now[rows] = entry[at] = entered[at, now[rows]]
    labels, now, every = np.zeros((total, BLOCK), np.uint8), left, np.arange(total)
    for t in range(BLOCK - 1, -1, -1):
        labels[:, t] = now
        now = came[t, every, entry, now]
    return labels.reshape(-1)[place]


def label_languages(docs: DataFrame, model: bytes, penalty: float = 12.0, spans: bool = True,
                    keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document, its main language ``lang_pred``, the share of
    letters in that language as ``score`` and, with ``spans``, runs of words of one language
    (``start`` and ``end`` in code points).

    A text without letters, a null one, or any text without a model is ``und`` with score 0.
    Of languages with as many letters, the first by name wins.  Repeated rows are labelled
    each; other columns of ``docs`` play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(docs[text].alias("_text"), *keep)
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("lang", T.StringType())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = pickle.loads(shared.value) if shared.value else Model([], np.zeros((1 << BITS, 0)), np.zeros((len(_STARTS), 0), bool))
        k = len(m.languages)
        for batch in batches:
            for part in slices(batch, "_text", max(1 << 16, (16 << 20) // max(k * k, 8))):
                n = part.num_rows
                grams, starts, begin, end, script, first = letter_words(part.column(0))
                shares = np.zeros((n, max(k, 1)))
                if k and len(starts):
                    scores = np.add.reduceat(m.grams[grams], starts, axis=0)
                    scores[m.barred[script]] -= 1000
                    label = viterbi(scores, first, penalty)
                    of = np.repeat(np.arange(n), np.diff(first))
                    shares = np.bincount(of * k + label, end - begin, n * k).reshape(n, k)
                total = shares.sum(1)
                main = [m.languages[i] if any_ else "und" for i, any_ in zip(shares.argmax(1), total > 0)]
                columns = [*part.columns[1:], pa.array(main, pa.string()), pa.array(shares.max(1) / np.maximum(total, 1))]
                names = [*part.schema.names[1:], "lang_pred", "score"]
                if spans:
                    found: list[list[dict]] = [[] for _ in range(n)]
                    if total.any():
                        cut = np.flatnonzero(np.append(True, (np.diff(of) != 0) | (np.diff(label) != 0)))
                        for a, b in zip(cut, np.append(cut[1:], len(of)) - 1):
                            found[of[a]].append({"start": begin[a], "end": end[b], "lang": m.languages[label[a]]})
                    columns.append(pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))))
                    names.append("spans")
                yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(run, T.StructType([
        *rows.schema.fields[1:], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
        *([T.StructField("spans", span)] if spans else [])]))


def learn_languages(docs: DataFrame, per_language: int = 1_000) -> bytes:
    """Model of the languages named in ``docs.lang``, from about ``per_language`` texts each,
    chosen by a hash of the id, so that rare languages are learned as well as common ones."""
    named = docs.filter("lang is not null and doc_id is not null and text is not null")
    sizes = named.groupBy(F.col("lang").alias("y")).agg(F.count("*").alias("_rows"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    sample = (named.select("doc_id", "text", F.col("lang").alias("y")).join(F.broadcast(sizes), "y")
              .filter(share * F.col("_rows") < per_language).select("doc_id", "text", "y"))
    return train(sample, fit)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document.  A quarter of the ids is held out from learning, so that
    its predictions show how well the model does on documents it hasn't seen."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = learn_languages(docs.filter(~held_out))
    return label_languages(docs, model, spans=False).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
