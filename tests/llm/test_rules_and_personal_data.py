"""Quality rules and personal data on small made-up texts; no name or number here is real."""

import random
import re

import pytest

from agrolake.llm import personal_data as pd
from agrolake.llm import quality_rules as rules
from agrolake.llm.quality_rules import judge_documents


def _measures(text):
    text = text or ""
    words = text.encode().split()
    words = [w.decode() for w in words]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.encode().split()]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_measures_match_brute_force(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choice(["a", "b", "é", "🙂", "#", " ", " ", "\n", "\t", "\x0b", "\xa0"]) for _ in range(draw.randrange(200))) for _ in range(200)]
    texts += [None, "", "\n\n", "a b c a b c", "x " * 3000]
    docs = spark.createDataFrame([(i, t, f"s{i % 3}" if i % 5 else None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = {r["doc_id"]: tuple(r[n] for n in names) for r in judge_documents(docs).collect()}
    assert got == {i: _measures(t) for i, t in enumerate(texts)}
    assert judge_documents(docs.limit(0)).count() == 0


def test_only_white_space_is_left_out_of_words(spark):
    texts = ["fifty effects of\fform feeds", "f\nff f\nf\n\f\n\f", "".join(map(chr, range(1, 128)))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [tuple(r)[:3] + (r["n_dup_lines"],) for r in rules.measures(docs, ("doc_id",)).orderBy("doc_id").collect()] == [
        (0, 5, 23, 0), (1, 4, 5, 1), (2, 3, 121, 0)]


def test_only_habitual_faults_of_a_host_count(spark):
    clean, noisy = " ".join(f"word{i}" for i in range(80)), " ".join(f"word{i}#" for i in range(80))
    rows = [("bad", noisy)] * 40 + [("bad", clean)] * 2 + [("good", clean)] * 40 + [("good", noisy)] * 2 + [("few", noisy)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, text string")
    kept = {(rows[r["doc_id"]][0], rows[r["doc_id"]][1] == clean, r["kept"]) for r in judge_documents(docs).collect()}
    assert {k for k in kept if k[0] != "few"} == {("bad", False, False), ("bad", True, True), ("good", True, True), ("good", False, True)}


def test_hosts_are_held_to_rules_by_their_habits(spark):
    words = [f"word{i}" for i in range(80)]
    clean, mild, clear = " ".join(words), " ".join(words) + " #" * 20, " ".join(w + "##" for w in words)
    rows = [("half", mild)] * 45 + [("half", clean)] * 55 + [("good", clean)] * 200 + [("good", mild), ("good", clear)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, text string")
    kept = {(*rows[r["doc_id"]], r["kept"]) for r in judge_documents(docs).collect()}
    assert kept == {("half", mild, False), ("half", clean, True), ("good", clean, True), ("good", mild, True), ("good", clear, False)}


def test_hosts_of_one_document_get_the_common_limit(spark):
    clean, mild = " ".join(f"word{i}" for i in range(80)), " ".join(f"word{i}" for i in range(80)) + " #" * 12
    rows = [(i, f"host{i}", mild if i % 5 == 0 else clean, "own", 1.5) for i in range(400)]
    measured = rules.staged(rules.measures(spark.createDataFrame(rows, "doc_id long, source string, text string, _words string, _docs double"), ("source",)), "measures")
    limits = [r["limit_symbols"] for r in rules.host_limits(measured, "source").collect()]
    assert len(limits) == 400 and max(limits) < 1.01
    # Columns of the input that share names used inside play no part.
    kept = {r["kept"] for r in judge_documents(spark.createDataFrame(rows[:5], "doc_id long, source string, text string, n_words string, _docs double")).collect()}
    assert kept == {True, False}


def test_limits_match_a_plain_sum(spark):
    """The verdict's limits, from the formulas alone."""
    draw = random.Random(9)
    rows = [(host, draw.random() < share) for host, share in enumerate([0.02, 0.1, 0.1, 0.5, 0.9, 0.3]) for _ in range(draw.randrange(1, 60))]
    words = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(f"h{h}", words + " #" * 12 * broken) for h, broken in rows], "source string, text string")
    got = {r["source"]: r["limit_symbols"] for r in rules.host_limits(rules.measures(docs, ("source",)), "source").collect()}
    counts = {h: [b for k, b in rows if k == h] for h in {h for h, _ in rows}}
    n, pooled, mean = len(rows), sum(b for _, b in rows) / len(rows), sum(sum(b) / len(b) for b in counts.values()) / 6
    spread = sum(len(b) * (sum(b) / len(b) - pooled) ** 2 for b in counts.values()) / (pooled * (1 - pooled))
    between = (spread - 5) / (n - sum(len(b) ** 2 for b in counts.values()) / n - 5)
    weight = max(1 / between - 1, 1)
    for h, b in counts.items():
        assert abs(got[f"h{h}"] - min(10, max(1, mean / ((sum(b) + mean * weight) / (len(b) + weight))))) < 1e-9


def test_known_forms():
    cases = {
        "a.b@c.org, x@y x@y.z_q@r.st": [("email", 0, 9), ("email", 15, 20), ("email", 20, 27)],
        "1.2.3.4.5 256.1.1.1 9.9.9.9": [("ip", 0, 7), ("ip", 20, 27)],
        "4111 1111 1111 1111 4111111111111112": [],
        "4111-1111-1111-1111": [("card", 0, 19)],
        "+1 (202) 555-0100 +12": [("phone", 0, 17)],
    }
    for text, spans in cases.items():
        assert pd.find_known(text) == spans, text
    assert pd.find_known("1" * 200_000 + "@" + "a" * 200_000) == []


def test_context_finds_identifiers_of_unknown_form(spark):
    seeds = [(i, f"text {i} write to member u{i}@mail.example now") for i in range(60)]
    rows = seeds + [(100, "please write to member AB-778812 today"), (101, "it took about 778812 years"), (102, None), (102, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = pd.find_personal_data(docs)
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["by_context"]] for r in found.collect()}
    assert {k: v for k, v in spans.items() if v} == {100: [("context", 23, 32)]}
    clean = {r["doc_id"]: r["text"] for r in pd.redacted(docs).collect()}
    assert clean[100] == "please write to member [CONTEXT] today" and clean[5] == "text 5 write to member [EMAIL] now"
    assert pd.find_personal_data(docs.limit(0)).count() == 0


def test_found_identifiers_lead_to_further_patterns_and_forms(spark):
    forms = ["jane(at)corp.example", "DE00 3704 0044 0532 0130 00", "555 01 23 45", *(f"AB-{i}" for i in range(30))]
    rows = [f"write to member u{i}@mail.example now" for i in range(400)] + [f"write to member {x} now" for x in forms]
    rows += [f"his passport no {x} is valid" for x in forms] + ["her passport no XY-1 is valid"]
    rows += [f"please ask for v{i}@mail.example" for i in range(9)] + [f"please ask for {w}" for w in ("help", "more", "tea", "77123")]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    clean = {r["text"] for r in pd.redacted(docs).collect()}
    assert clean == {"write to member [EMAIL] now", "write to member [CONTEXT] now", "his passport no [CONTEXT] is valid",
                     "her passport no [CONTEXT] is valid", "please ask for [EMAIL]", "please ask for help", "please ask for more",
                     "please ask for tea", "please ask for 77123"}


def _trusted_by_brute_force(texts, trust=0.9):
    """Every pattern with all that follows it, counted anew in each turn."""
    known, other = set(), set()
    for text in texts:
        spans = pd.find_known(text)
        known |= {(pd.pattern_before(text, s), text[s:e]) for _, s, e in spans}
        # What a pattern is followed by may reach further than what another one is, so each is asked for alone.
        patterns = {pd.pattern_before(text, m.start()) for m in re.finditer(r"\w+", text)}
        other |= {(p, text[s:e]) for pattern in patterns for p, s, e in pd.followers(text, spans, {pattern})}
    trusted, identifiers = set(), set()
    while True:
        added = set()
        for pattern in {p for p, _ in known} | {p for p, x in other if x in identifiers}:
            seeds = {x for p, x in known if p == pattern} | {x for p, x in other if p == pattern and x in identifiers}
            rest = {x for p, x in other if p == pattern} - seeds
            if len(seeds) / (len(seeds) + len(rest) + 1) >= trust - 1e-12:
                added.add(pattern)
        if added <= trusted:
            return trusted
        trusted |= added
        identifiers |= {x for p, x in other if p in trusted}


@pytest.mark.parametrize("at_once", [pd.AT_ONCE, 3])
def test_trusted_patterns_match_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(pd, "AT_ONCE", at_once)
    draw = random.Random(6)
    long_word = "a very-long-" + "x" * 90 + " word"
    # Lead, and how often an identifier without a known form or a plain word follows it.
    leads = [("mail to", 0.03, 0), ("member no", 0.5, 0), (long_word, 0.3, 0), ("card (", 0, 0), ("ask for", 0.1, 0.3), ("see", 0, 0.05), ("rare lead", 0, 0)]
    texts = []
    for _ in range(900):
        lead, unknown, plain = draw.choice(leads[:6])
        what = draw.choices([f"ID-{draw.randrange(6)}", "".join(draw.choices("abcdefgh", k=3)), f"u{draw.randrange(300)}@mail.example"], [unknown, plain, 1 - unknown - plain])[0]
        texts.append(f"please {lead} {what} soon")
    texts += [f"rare lead v{i}@mail.example" for i in range(8)]
    expected = _trusted_by_brute_force(texts)
    docs = spark.createDataFrame([(t,) for t in [*texts, *texts[:50], None]], "text string").repartition(7)
    assert pd.trusted_patterns(docs) == expected
    assert {"mail to", "member no"} <= expected and not {"ask for", "rare lead"} & expected


def test_long_words_before_an_identifier_count_whole():
    word = "w" * 500
    assert pd.pattern_before(f"one {word}1 {word}2 x@y.z", 1008) == f"{word}0 {word}0" and pd.pattern_before("x", 0) == ""
    for text in (f"a {word} b7 ID-7 c", "ID-7", "one ID-7", "one (ID-7)", "(ID-7)", "one two (ID-7)"):
        start = text.index("ID-7")
        assert (pd.pattern_before(text, start), start, start + 4) in list(pd.followers(text, []))
