"""Personal data in documents: known forms, and identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers are found by form.  They are the
seeds of a bootstrapped search: the words before a seed are a pattern, and a pattern is
trusted if nearly all that follows it anywhere are seeds.  What follows a trusted pattern
is personal data too, whatever its form, and a seed for other patterns, until no pattern
is added.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Container, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrolake.sources.staging import staged
from agrolake.llm.text_arrays import slices
from agrolake.sources.tables import read_table

#: Patterns or identifiers that are sent to all tasks at once.
AT_ONCE = 1_000_000
KINDS = ("email", "ip", "card", "phone")
#: Characters before the @ of an address.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A run of digits that no three more parts follow can't start an address later on either,
#: so it is passed over whole.
_IP = re.compile(r"[0-9]++((?:\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_WORD = re.compile(r"\S+")
#: A further group of an identifier that is written in groups, such as an account number.
_GROUP = re.compile(r" (?:[A-Z]+ )?[A-Z]*[0-9][A-Z0-9]*(?![^\s.,;:!?)])")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_known(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every e-mail address, IP address, card and phone number, by
    kind and then start."""
    found: list[tuple[str, int, int]] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            found.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    if not _DIGITS.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if m[1] and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _plain(word: str) -> str:
    return word.lower() if word.isalpha() else _DIGITS.sub("0", word.lower())


def pattern_before(text: str, start: int) -> str:
    """The two words before, in lower case, their digits written as 0."""
    size = 64
    while len(found := text[max(0, start - size):start].split()) < 3 and size < start:
        size *= 2
    return " ".join(map(_plain, found[-2:]))


def followers(text: str, known: list[tuple[str, int, int]], patterns: Container[str] | None = None,
              first_words: Container[str] | None = None) -> Iterator[tuple[str, int, int]]:
    """Pattern, start and end of what follows any of ``patterns`` (None: all), besides known
    spans: a word, or groups with digits.  Only what starts with one of ``first_words``, if given."""
    spans, k, reach = sorted((start, end) for _, start, end in known), 0, 0
    last = before = ""
    for m in _WORD.finditer(text):
        word, pattern = m[0], before
        last, before = _plain(word), f"{last} {_plain(word)}" if last else _plain(word)
        start, end = m.span()
        # Most words follow no pattern, which is seen without a closer look.
        if start < reach or patterns is not None and pattern not in patterns and word[0].isalnum():
            continue
        while start < end and not text[start].isalnum():
            start += 1
        while end > start and not text[end - 1].isalnum():
            end -= 1
        if first_words is not None and text[start:end] not in first_words:
            continue
        while k < len(spans) and spans[k][0] < end:
            reach, k = max(reach, spans[k][1]), k + 1
        if start == end or start < reach:
            continue
        if start > m.start():  # what parts it from the white space counts as a word
            pattern = " ".join([*pattern.split(" ")[-1:], _plain(text[m.start():start])]).lstrip(" ")
        if patterns is None or pattern in patterns:
            if _DIGITS.search(text, start, end):
                while (group := _GROUP.match(text, end)) and not (k < len(spans) and spans[k][0] < group.end()):
                    end = group.end()
            reach = end
            yield pattern, start, end


def _mentions(docs: DataFrame, text: str, find: Callable[[str], Iterable[tuple[str, int, int]]], limits: dict[str, int] | None = None) -> DataFrame:
    """Different pairs of ``pattern`` and ``instance`` that ``find`` gives for each text.  With
    ``limits``, a task may stop once it has written more different instances of a pattern."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written: dict[str, set[str]] = defaultdict(set)
        for batch in batches:
            for part in slices(batch, "_text"):
                pairs = set()
                for x in filter(None, part.column(0).to_pylist()):
                    for pattern, start, end in find(x):
                        if limits is None:
                            pairs.add((pattern, x[start:end]))
                        elif len(of := written[pattern]) <= limits[pattern] and x[start:end] not in of:
                            of.add(x[start:end])
                            pairs.add((pattern, x[start:end]))
                yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.string()) for i in (0, 1)], ["pattern", "instance"])

    return docs.select(docs[text].alias("_text")).mapInArrow(run, "pattern string, instance string").distinct()


def _blocks(table: DataFrame, key: str) -> Iterator[pa.Table]:
    """The rows of a written table, so many at a time that all tasks can hold them."""
    blocks = -(-table.count() // AT_ONCE)
    for k in range(blocks):
        yield table.filter(F.pmod(F.xxhash64(key), F.lit(blocks)) == k).toArrow()


def _known_places(text: str) -> Iterator[tuple[str, int, int]]:
    return ((pattern_before(text, start), start, end) for _, start, end in find_known(text))


def trusted_patterns(docs: DataFrame, text: str = "text", trust: float = 0.9) -> frozenset[str]:
    """Patterns that lead to personal data.

    Only different instances count, so copies of a text earn no trust.  A pattern's score
    is the share of seeds among all that follows it, held down by one other instance more;
    it is trusted at ``trust``.  What follows a trusted pattern is a seed for all others.

    The texts are read once for each block of patterns that might still be trusted.  A
    pattern with too many other instances in one task is refuted there, so that tasks
    write little, however common its words are.  Trusted patterns are held by all tasks.
    """
    spark = docs.sparkSession
    seeds, trusted = staged(_mentions(docs, text, _known_places).select("pattern", F.xxhash64("instance").alias("instance"), F.lit(False).alias("found")), "seeds"), set()
    others_per_seed = (1 - trust) / trust
    while True:
        # A pattern without any other instance still needs so many seeds.
        counts = seeds.groupBy("pattern").agg(F.count("*").alias("seeds"), F.count_if("found").alias("found"))
        open_ = staged(counts.withColumn("allowed", F.floor(F.col("seeds") * others_per_seed - 1 + 1e-9)).filter("allowed >= 0"), "open-patterns")
        added: set[str] = set()
        for block in _blocks(open_, "pattern"):
            limits = {p: allowed + found for p, allowed, found in zip(*(block.column(n).to_pylist() for n in ("pattern", "allowed", "found"))) if p not in trusted}
            if not limits:
                continue
            shared = spark.sparkContext.broadcast(limits)
            found = _mentions(docs, text, lambda x: followers(x, find_known(x), shared.value), shared.value)
            others = (found.select("pattern", F.xxhash64("instance").alias("instance")).join(seeds, ["pattern", "instance"], "left_anti")
                      .groupBy("pattern").agg(F.count("*").alias("others")))
            refuted = others.join(open_, "pattern").filter("others > allowed").select("pattern")
            added |= limits.keys() - set(refuted.toArrow().column(0).to_pylist())
        if not added:
            return frozenset(trusted)
        trusted |= added
        new = spark.sparkContext.broadcast(frozenset(added))
        identifiers = staged(_mentions(docs, text, lambda x: followers(x, find_known(x), new.value)).select("instance").distinct(), "identifiers")
        for block in _blocks(identifiers, "instance"):
            wanted = frozenset(block.column(0).to_pylist())
            sought = spark.sparkContext.broadcast((wanted, frozenset(x.split(" ")[0] for x in wanted)))
            again = _mentions(docs, text, lambda x: (f for f in followers(x, find_known(x), None, sought.value[1]) if x[f[1]:f[2]] in sought.value[0]))
            more = again.select("pattern", F.xxhash64("instance").alias("instance"), F.lit(True).alias("found"))
            seeds = staged(seeds.unionByName(more).groupBy("pattern", "instance").agg(F.min("found").alias("found")), "seeds")


def _spans(text: str, patterns: frozenset[str]) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    known = find_known(text)
    return known, [("context", start, end) for _, start, end in followers(text, known, patterns)] if patterns else []


def find_personal_data(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document, ``known`` spans (by kind, then start) and
    ``by_context`` spans, as arrays of (kind, start, end) in code points, ends exclusive.

    Null and empty texts hold none.  Repeated rows are searched each.  ``keep`` may name
    any columns but ``known`` and ``by_context``.  ``docs`` is read several times.
    """
    patterns = trusted_patterns(docs, text)
    rows = docs.select(docs[text].alias("_text"), *keep)
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                found = [_spans(x or "", patterns) for x in part.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], *(pa.array([[dict(zip(("kind", "start", "end"), x)) for x in row[k]] for row in found], spans) for k in (0, 1))],
                    [*part.schema.names[1:], "known", "by_context"])

    found = T._parse_datatype_string("known array<struct<kind:string,start:int,end:int>>, by_context array<struct<kind:string,start:int,end:int>>")
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields[1:], *found.fields]))


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns of ``docs``, with ``[KIND]`` written over every span of personal data in
    ``text``; spans that overlap become one.  A null text stays null, and repeated rows stay."""
    patterns, at = trusted_patterns(docs, text), docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                columns = part.columns
                columns[at] = pa.array([x and masked(x, sum(_spans(x, patterns), [])) for x in columns[at].to_pylist()], columns[at].type)
                yield pa.RecordBatch.from_arrays(columns, part.schema.names)

    return docs.mapInArrow(run, docs.schema)


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += text[done:start], f"[{kind.upper()}]"
        done = max(done, end)
    return "".join(parts) + text[done:]


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: how much of each kind, the spans as text
    (``kind:start:end``, joined by commas), and a digest of those known by form."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    written = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [F.expr(f"cast(size(filter(known, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.expr(written.format("known")), 256).alias("base_sha256"),
                        F.expr(written.format("concat(known, by_context)")).alias("spans"))
