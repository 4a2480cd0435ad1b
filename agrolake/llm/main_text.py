"""Main text of web pages.

A bidirectional LSTM labels the leaf blocks of a page from their tag paths and words,
with the whole page as context.  It learns from the pages themselves: where markup is
explicit (an ``article``, a ``nav``, a class ``cookie-notice``), it says what a block
is.  In training the telling paths are often hidden, so that words and neighbours must
do; pages without such markup are then labelled the same way.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrolake.llm.block_labeller import BlockLabeller
from agrolake.llm.html_blocks import Element, blocks, down_to
from agrolake.llm.labelled import train
from agrolake.llm.text_arrays import flat_bytes, lower_ascii, mixed, run_hashes, slices, words
from agrolake.sources.tables import read_table

#: Names in tag paths that mark a block as part of the article, or as something else.
ARTICLE = frozenset("article main post entry story".split())
OTHER = frozenset(
    "head title nav menu footer header aside form button select dialog sidebar navigation breadcrumb breadcrumbs ad ads advert "
    "adverts advertisement banner sponsor sponsored promo cookie cookies consent notice popup modal newsletter subscribe "
    "share social related comment comments disqus".split())
_NAME = re.compile(r"[a-z0-9]+")
PATH, WORDS = 64, 32
#: Blocks with their innermost element.
Page = list[tuple[Element | None, str]]


def _told(outer: tuple[bool, int | None], element: Element) -> tuple[bool, int | None]:
    """Whether an element is inside an article, and what the markup down to it says: 1 for
    article text, 0 for other text, or nothing.  The innermost name counts, but a header inside an
    article belongs to it."""
    inside, said = outer
    names = set(_NAME.findall(f"{element.tag} {element.names}"))
    if names & ARTICLE and not names & OTHER:
        return True, 1 if said is None else said
    return inside, 0 if names & OTHER and not (inside and names == {"header"}) else said


def told(page: Page) -> list[int | None]:
    """What the markup says of each block."""
    known: dict[Element | None, tuple[bool, int | None]] = {None: (False, None)}
    return [down_to(element, known, _told)[1] for element, _ in page]


def _path_vector(outer: np.ndarray, element: Element) -> np.ndarray:
    """Names of all elements down to this one, hashed."""
    out = outer.copy()
    names = [n.encode() for n in _NAME.findall(f"{element.tag} {element.names}")]
    ends = np.cumsum([len(n) for n in names])
    keys = run_hashes(np.frombuffer(b"".join(names), np.uint8), ends - [len(n) for n in names], ends)
    for k in range(2):  # two places each, so that two names rarely look alike
        out[(mixed(keys + np.uint64(k)) % np.uint64(PATH)).astype(int)] = 1
    return out


def page_features(pages: list[Page]) -> np.ndarray:
    """One row per block: tag path, hashed words, and length."""
    flat = [b for page in pages for b in page]
    known: dict[Element | None, np.ndarray] = {None: np.zeros(PATH, np.float32)}
    paths = np.array([down_to(element, known, _path_vector) for element, _ in flat])
    data, offsets = flat_bytes(pa.array([text for _, text in flat], pa.string()))
    found = words(lower_ascii(data), offsets)
    counts = np.bincount(found.rows * WORDS + (found.hashes % np.uint64(WORDS)).astype(np.int64), minlength=len(flat) * WORDS)
    counts = np.sqrt(counts.reshape(-1, WORDS) / np.maximum(np.diff(found.first), 1)[:, None])
    size = np.log1p(np.diff(offsets))[:, None] / 8
    return np.concatenate([paths, counts, size], axis=1).astype(np.float32)


def side_by_side(rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences that follow each other as (time, sequence, ...), and the mask of real items."""
    mask = np.arange(lengths.max())[:, None] < lengths
    out = np.zeros((*mask.shape, *rows.shape[1:]), np.float32)
    out.swapaxes(0, 1)[mask.T] = rows
    return out, mask.astype(np.float32)


def fit(sample: pa.Table, longest: int = 60, passes: int = 12, hidden_paths: float = 0.3, at_once: int = 25) -> bytes:
    """A labeller trained on the sampled pages; of a page, up to ``longest`` blocks in a row teach."""
    draw = np.random.default_rng(3)
    batches = []
    pages = [p for html in sample.column("text").to_pylist() if (p := blocks(html))]
    for k in range(0, len(pages), at_once):
        some = []
        for page in pages[k:k + at_once]:
            start = draw.integers(max(len(page) - longest, 0) + 1)
            some.append(page[start:start + longest])
        known = np.array([-1 if y is None else y for page in some for y in told(page)], np.float32)
        x, lengths = page_features(some), np.array([len(p) for p in some])
        x[draw.random(len(x)) < hidden_paths, :PATH] = 0
        (x, mask), (y, _) = side_by_side(x, lengths), side_by_side(known, lengths)
        batches.append((x, mask, np.maximum(y, 0), mask * (y >= 0)))
    model = BlockLabeller(PATH + WORDS + 1)
    model.learn(batches, passes)
    return pickle.dumps(model)


def article_blocks(model: BlockLabeller, pages: list[Page]) -> list[np.ndarray]:
    """Whether each block of each page is main text.  Pages of like length go together."""
    lengths = np.array([len(p) for p in pages])
    out: list[np.ndarray] = [np.zeros(n, bool) for n in lengths]
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    while len(order):
        take = order[:max(1, np.searchsorted(lengths[order], 2 * lengths[order[0]] + 8, side="right"))][:512]
        x, mask = side_by_side(page_features([pages[i] for i in take]), lengths[take])
        for i, scores in zip(take, model.scores(x, mask).T):
            out[i] = scores[:lengths[i]] > 0
        order = order[len(take):]
    return out


def learn_blocks(pages: DataFrame, max_pages: int = 1_000) -> bytes:
    """Model from at most ``max_pages`` pages, chosen by a hash of the address."""
    chosen = (pages.filter("page_id is not null and html is not null").select("page_id").distinct()
              .orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages))
    return train(pages.select(F.col("page_id").alias("doc_id"), F.col("html").alias("text"))
                 .join(F.broadcast(chosen.withColumnRenamed("page_id", "doc_id")), "doc_id").filter("text is not null"), fit)


def main_text(pages: DataFrame, model: bytes, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` of every page and ``text``: its article's blocks in page order,
    joined by single spaces.

    Null, empty and text-free pages have an empty text, and so has every page without a
    model.  Repeated rows are read each; other columns of ``pages`` play no part.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    rows = pages.select(pages["html"].alias("_html"), *keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = pickle.loads(shared.value) if shared.value else None
        for batch in batches:
            for part in slices(batch, "_html"):
                found = [blocks(x) if x and labeller else [] for x in part.column(0).to_pylist()]
                kept = article_blocks(labeller, found)
                texts = [" ".join(text for (_, text), k in zip(page, keeps) if k) for page, keeps in zip(found, kept)]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(texts, pa.string())], [*part.schema.names[1:], "text"])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields[1:], T.StructField("text", T.StringType())]))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages")
    return main_text(pages, learn_blocks(pages)).withColumn("n_chars", F.length("text").cast("bigint"))
