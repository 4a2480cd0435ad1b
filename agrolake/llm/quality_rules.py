"""Rules on the wording of documents, judged host by host.

Each document is held against simple rules.  How often a host's documents break a rule
is drawn towards the rate of all hosts by a beta prior fitted to them, so that a host
of few documents isn't judged by chance.  Hosts that break a rule as often as the prior
expects, or more often, are held to it strictly.  The rarer a host breaks it, the further
its documents may go, up to a limit that counts as a clear failure everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.sources.staging import staged
from agrolake.sources.tables import read_table

#: Rules by name: SQL on the measures for how far a document goes, in multiples of what the
#: rule allows, and the multiple that is a clear failure at any host.
RULES = {
    "symbols": ("n_symbols / (0.1 * n_words)", 10.0),
    "lines": ("n_dup_lines / (0.3 * n_lines)", 2.0),
    "repeats": ("n_repeat_words / (0.3 * n_words)", 1.5),
    "word_length": ("greatest(2 * n_words / word_chars, word_chars / (15 * n_words))", 1.5),
}
_SPACES = r"' \t\n\u000B\u000C\r'"
#: Positions of 3-word windows whose hash occurs more than once, in order; then the number
#: of words that these windows cover.
_REPEATED = """transform(array(sort_array(transform(_windows, (h, i) -> struct(h, i)))), s ->
    sort_array(transform(filter(s, (e, j) -> (j > 0 and s[j - 1].h = e.h) or (j + 1 < size(s) and s[j + 1].h = e.h)), e -> e.i)))[0]"""
_COVERED = "aggregate(transform(_repeated, (p, j) -> if(j + 1 < size(_repeated), least(3, _repeated[j + 1] - p), 3)), 0L, (a, b) -> a + b)"


def measures(docs: DataFrame, keep: tuple[str, ...], text: str = "text") -> DataFrame:
    """The columns ``keep`` and counts of words, word characters, symbols, lines with a word,
    repeats of such lines, and words in 3-word windows that occur again."""
    return (
        docs.select(*keep, F.coalesce(docs[text], F.lit("")).alias("_text"))
        .withColumn("_words", F.expr(r"filter(split(_text, '[ \\t-\\r]+'), w -> w <> '')"))
        .withColumn("_lines", F.expr(rf"filter(split(_text, '\n'), l -> translate(l, {_SPACES}, '') <> '')"))
        .withColumn("_windows", F.expr("if(size(_words) < 3, cast(array() as array<bigint>), transform("
                                       "sequence(0, size(_words) - 3), i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])))"))
        .withColumn("_repeated", F.expr(f"if(size(array_distinct(_windows)) = size(_windows), cast(array() as array<int>), {_REPEATED})"))
        .select(*keep, *(F.expr(e).cast("bigint").alias(name) for name, e in {
            "n_words": "size(_words)",
            "word_chars": f"length(translate(_text, {_SPACES}, ''))",
            "n_symbols": "length(_text) - length(translate(_text, '#*$%&|<>', ''))",
            "n_lines": "size(_lines)",
            "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
            "n_repeat_words": _COVERED,
        }.items())))


def _degree(name: str) -> str:
    return f"if(n_words > 0, {RULES[name][0]}, 0)"


def host_limits(measured: DataFrame, host: str) -> DataFrame:
    """For every host, how far its documents may go in each rule (``limit_<rule>``), in
    multiples of what the rule allows.

    The prior of each rule is the beta distribution with the mean of the hosts' own rates,
    whose spread is what these differ by beyond chance.  Where hosts have one
    document each, nothing tells them apart, and all get the common limit.  The limit is the
    prior's mean over the host's shrunk rate, but at least 1 and at most the rule's clear failure.
    """
    hosts = measured.groupBy(host).agg(
        F.count("*").alias("_docs"), *(F.avg(F.expr(f"cast({_degree(name)} > 1 as double)")).alias(name) for name in RULES))
    hosts = staged(hosts, "host-rates")
    n = F.col("_docs").cast("double")
    seen = hosts.agg(F.count("*").alias("hosts"), F.sum(n).alias("docs"), F.sum(n * n).alias("squares"), *(F.avg(name).alias(name) for name in RULES), *(
        F.sum(n * F.col(name) ** power).alias(f"{name}_{power}") for name in RULES for power in (1, 2))).first()
    limits = []
    for name, (_, clear) in RULES.items():
        mean, pooled = seen[name] or 0.0, (seen[f"{name}_1"] or 0.0) / max(seen["docs"] or 0.0, 1.0)
        # Share of the variance of single documents that lies between hosts.  By chance alone,
        # the rates would differ as if each host but one were one more document.
        by_chance, room = seen["hosts"] - 1, (seen["docs"] or 0.0) - (seen["squares"] or 0.0) / max(seen["docs"] or 0.0, 1.0)
        between = 0.0
        if 0 < pooled < 1 and room > by_chance + 1e-9:
            apart = (seen[f"{name}_2"] - seen["docs"] * pooled ** 2) / (pooled * (1 - pooled))
            between = (apart - by_chance) / (room - by_chance)
        weight = min(max(1 / between - 1, 1.0), 1e6) if between > 0 else 1e6
        shrunk = (F.col(name) * F.col("_docs") + mean * weight) / (F.col("_docs") + weight)
        limit = F.least(F.lit(clear), F.greatest(F.lit(1.0), mean / shrunk)) if mean else F.lit(1.0)
        limits.append(limit.alias(f"limit_{name}"))
    return staged(hosts.select(host, *limits), "host-limits")


def judge_documents(docs: DataFrame, host: str = "source", keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document, its measures, ``base_failed`` (under 50 words,
    or more than half of them in repeats) and ``kept``.

    A null text has no words and fails.  Documents without a host are judged as one host's.
    Repeated rows are judged each.  ``keep`` may name any columns but those that are added.
    """
    measured = staged(measures(docs.withColumn("_host", F.coalesce(docs[host].cast("string"), F.lit(""))), (*keep, "_host"), text), "measures")
    at_fault = " or ".join(f"{_degree(name)} > limit_{name}" for name in RULES)
    return (measured.join(host_limits(measured, "_host"), "_host")
            .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
            .withColumn("kept", F.expr(f"not base_failed and not ({at_fault})"))
            .drop("_host", *(f"limit_{name}" for name in RULES)))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wording measures of every document and whether it, given its source's habits, is kept."""
    return judge_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
