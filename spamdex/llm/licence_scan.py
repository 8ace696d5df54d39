"""Find licences in texts by their sentences.

A text's sentences are normalised and looked up among known licence sentences.
Sentences of free wording are known by a phrase in them that names a licence. The
identifiers found, in their order, are then matched against ordered rules.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamdex.llm.licence_texts import COMMONS, COMMONS_VERSIONS, GRANTS, LINKS, NAME_RULES, NAMES, RULES, SENTENCES, SPDX
from spamdex.sources.tables import DOCUMENTS, read_table

# Every known sentence holds one of these, so other texts need no closer look.
HINT = re.compile(
    r"(?<![^\W_])(?:licen[sc]ed?\b|permission|copyright|redistribut|rights\W+reserved|public\W+domain|as\W+is\b"
    r"|(?:released|distributed|available|published)\W+under\b|covered\W+by\b|subject\W+to\b)",
    re.I,
)
# After the end mark of a sentence or part of one, and after each line.
CUT = re.compile(r"(?<=[.:;!?])\s+|\n")
FOUND = "array<struct<licence: string, sentences: array<string>, start: int>>"


def normalised(sentence: str) -> str:
    """Letters and digits in lower case, all else one space; "licence" is spelt with an s."""
    return " ".join(re.findall(r"[^\W_]+", sentence.lower())).replace("licence", "license")


def _entries(text: str) -> list[tuple[str, str]]:
    return [(name, rest) for name, _, rest in (line.partition(": ") for line in text.splitlines() if line)]


KNOWN = {normalised(text): name for name, text in _entries(SENTENCES)}
LICENCE_RULES = [(licence, names.split()) for licence, names in _entries(RULES + NAME_RULES)]


def _phrases() -> dict[str, str]:
    """Normalised phrases that name a licence, and their identifiers; adds the rules of those that have none yet."""
    names = [(normalised(name), key) for key, name in _entries(NAMES)]
    for kind, long in _entries(COMMONS):
        for version in COMMONS_VERSIONS:
            key = f"cc-{kind.lower()}-{version.removesuffix('.0')}"
            names += [(normalised(f"{form} {version}"), key) for form in (f"CC {kind}", f"Creative Commons {long}")]
            LICENCE_RULES.append((f"CC-{kind}-{version}", [key]))
    found = {" ".join(f"{grant} {link} {name}".split()): key for grant in GRANTS for link in LINKS for name, key in names}
    for name in SPDX.split():
        found[normalised(f"SPDX-License-Identifier: {name}")] = f"spdx-{name}"
        LICENCE_RULES.append((name, [f"spdx-{name}"]))
    return found


PHRASES = _phrases()
PHRASE_STARTS = {p.split()[0] for p in PHRASES}
MOST_PHRASE_WORDS = max(len(p.split()) for p in PHRASES)
MOST_WORDS = max(len(s.split()) for s in KNOWN)
FIRST_WORDS = {s.split()[0] for s in KNOWN}


def phrases_in(words: list[str], starts: int) -> list[str]:
    """Identifiers of the phrases that begin in the first ``starts`` words, the longest at each place."""
    found, at = [], 0
    while at < starts:
        sizes = range(min(MOST_PHRASE_WORDS, len(words) - at), 1, -1) if words[at] in PHRASE_STARTS else ()
        size = next((n for n in sizes if " ".join(words[at : at + n]) in PHRASES), 0)
        if size:
            found.append(PHRASES[" ".join(words[at : at + size])])
        at += size or 1
    return found


def known_sentences(text: str) -> list[tuple[int, str]]:
    """(start, identifier) of the known licence sentences, in order.

    A known sentence may hold end marks itself, be broken over lines or stand
    beside lines that lack an end mark. So the text is cut at all of these, and
    runs of pieces near hints are looked up, longest first. Pieces that are in no
    known sentence are searched for phrases, which may end in the piece after.
    """
    bounds = [0, *(m.end() for m in CUT.finditer(text)), len(text)]
    words: dict[int, list[str]] = {}

    def words_of(piece: int) -> list[str]:
        if piece not in words:
            words[piece] = normalised(text[bounds[piece] : bounds[piece + 1]]).split()
        return words[piece]

    found, done = [], 0
    for hint in HINT.finditer(text):
        at = bisect_right(bounds, hint.start()) - 1
        if at < done:
            continue
        first, size = at, 0
        while first > done and (size := size + len(words_of(first - 1))) < MOST_WORDS:
            first -= 1
        for start in range(max(first, done), at + 1):
            if start < done or not words_of(start) or words_of(start)[0] not in FIRST_WORDS:
                continue
            run, best, last = [], 0, start
            while last < len(bounds) - 1 and len(run) + len(words_of(last)) <= MOST_WORDS:
                run += words_of(last)
                last += 1
                if name := KNOWN.get(" ".join(run)):
                    best, kind = last, name
            if best:
                found.append((bounds[start], kind))
                done = best
        for piece in range(max(at - 1, done), at + 1):
            after = words_of(piece + 1) if piece + 2 < len(bounds) else []
            own = words_of(piece)
            found += [(bounds[piece], name) for name in phrases_in(own + after[:MOST_PHRASE_WORDS], len(own))]
        done = max(done, at + 1)
    return found


def match_rules(found: list[tuple[int, str]]) -> list[tuple[str, list[str], int]]:
    """(licence, identifiers, start) of the rules that fit the sequence of identifiers, from left to right."""
    names, at, out = [name for _, name in found], 0, []
    while at < len(names):
        for licence, wanted in LICENCE_RULES:
            if names[at : at + len(wanted)] == wanted:
                out.append((licence, wanted, found[at][0]))
                at += len(wanted)
                break
        else:
            out.append(("unknown", [names[at]], found[at][0]))
            at += 1
    return out


def licences_in(text: Column | str) -> Column:
    """Array of the licences found: licence, its sentences' identifiers and where it starts."""

    @F.pandas_udf(FOUND)
    def scanned(texts: pd.Series) -> pd.Series:
        def scan(text: str | None) -> list[dict]:
            places = match_rules(known_sentences(text)) if text and HINT.search(text) else []
            return [{"licence": licence, "sentences": names, "start": start} for licence, names, start in places]

        return pd.Series([scan(t) for t in texts], dtype=object)

    return scanned(text)


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, licences (sorted, each once) and matches in their order.

    A known sentence that fits no rule gives the licence ``unknown``. Null and
    empty texts have no licences. Other columns of ``docs`` are not read.
    """
    found = docs.select("doc_id", licences_in("text").alias("matches"))
    return found.select("doc_id", F.array_sort(F.array_distinct("matches.licence")).alias("licences"), "matches")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in the ``documents`` table."""
    return scan_licences(read_table(spark, root, DOCUMENTS))
