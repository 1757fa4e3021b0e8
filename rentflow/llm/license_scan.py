"""Find license notices in texts by aligning them with known wordings."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.license_texts import CC_LICENSES, CC_PARTS, DOCUMENTS, FILLING, GRANTS, NAMES, NOTICES
from rentflow.llm.text_batches import text_runs
from rentflow.llm.workers import send_package

#: Share of a wording's words that must be found in order, and the room for extra words between them.
COVERAGE, ROOM = 0.85, 1.25
#: Extra words that may part the first or last word of a notice from the rest.
STRAY = 3

_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
_SENTENCE_END = re.compile(r"[^\w\s]*[.;!?][^\w\s]*\s")
_TEMPLATE_WORD = re.compile(r"(\{?)([^\W_]+(?:\.\d+)*)")

# A version written right behind "v" or a short name, as in GPLv3.
_GLUED = re.compile(r"([a-z]{3,4}|)v([0-9](?:\.[0-9]+)?)")
_NUMBER = re.compile(r"[0-9](?:\.[0-9]+)?")
#: Words that may stand between the grant and the license's name.
REACH = 14


def _short_templates() -> list[tuple[str, bool, list[str]]]:
    """Family, whether it has versions, and the words of its name; longer names first."""
    names = [(family, versions, name) for family, (spelled, versions) in NAMES.items() for name in spelled]
    for kind in CC_LICENSES:
        parts = kind.split("-")
        names += [(f"CC-{kind}", True, f"{start} {' '.join(parts).lower()}") for start in ("cc", "creative commons")]
        names += [(f"CC-{kind}", True, f"creative commons {' '.join(spelled)}") for spelled in product(*map(CC_PARTS.get, parts))]
    return sorted(((family, versions, name.split(" ")) for family, versions, name in names), key=lambda t: -len(t[2]))


def aligned(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of places that match, in order in both.

    Words that occur once in each are anchors; the longest run of them that rises in both stays.
    Between anchors, and at the ends, words may be unique again, so the gaps are aligned likewise.
    """
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        once, uses = Counter(text[a:b]), Counter(template[c:d])
        place = {word: at for at, word in enumerate(text[a:b], a) if once[word] == 1}
        anchors = _rising([(place[word], at) for at, word in enumerate(template[c:d], c) if uses[word] == 1 and word in place])
        pairs += anchors
        if anchors:
            ends = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, l) for (i, j), (k, l) in zip(ends, ends[1:])]
    return sorted(pairs)


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest selection in which the first members rise, too."""
    tops: list[int] = []
    piles: list[int] = []
    before = []
    for k, (value, _) in enumerate(pairs):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else None)
        tops[pile : pile + 1], piles[pile : pile + 1] = [value], [k]
    chosen, at = [], piles[-1] if piles else None
    while at is not None:
        chosen.append(pairs[at])
        at = before[at]
    return chosen[::-1]


def _compact(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The pairs without single words far before or behind the others, which match by chance."""

    def far(one, other):
        return other[0] - one[0] > other[1] - one[1] + STRAY

    first, last = 0, len(pairs)
    while last - first > 1 and far(pairs[first], pairs[first + 1]):
        first += 1
    while last - first > 1 and far(pairs[last - 2], pairs[last - 1]):
        last -= 1
    return pairs[first:last]


class LicenseFinder:
    def __init__(self, notices: dict[str, list[str]], documents: dict[str, list[str]]):
        self.templates, self.short = [], _short_templates()
        self.grants = set(GRANTS.split())
        self.filling = set(FILLING.split()) | {word for _, _, name in self.short for word in name}
        for whole, wordings in ((False, notices), (True, documents)):
            for name, texts in wordings.items():
                for text in texts:
                    marks, words = zip(*_TEMPLATE_WORD.findall(text.lower()))
                    self.templates.append((name, list(words), {at for at, mark in enumerate(marks) if mark}, whole))
        self.templates.sort(key=lambda t: -len(t[1]))
        # A text without any of these words misses too many words of every wording.
        telling = set()
        for _, words, *_ in self.templates:
            missing = 0
            for word, uses in sorted(Counter(words).items(), key=lambda w: (w[0] not in telling, -len(w[0]))):
                if missing > (1 - COVERAGE) * len(words):
                    break
                telling.add(word)
                missing += uses
        self.telling = Automaton()
        for word in telling | {"under", "spdx"}:
            self.telling.add_word(word, word)
        self.telling.make_automaton()

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """(license, share of the wording found, start, end); a notice inside a longer one is left out."""
        if next(self.telling.iter(text.lower()), None) is None:
            return []
        places = [(match[0].lower(), match.start(), match.end()) for match in _WORD.finditer(text)]
        words, found, taken = [p[0] for p in places], [], np.zeros(len(places) + 1, bool)
        vocabulary, mentions = set(words), True
        for name, template, needed, whole in self.templates:
            known, width, least = set(template), int(ROOM * len(template)) + 1, COVERAGE * len(template)
            if sum(word in vocabulary for word in template) < least:
                continue
            hits = np.concatenate([[0], np.cumsum([word in known for word in words])])
            stops = np.minimum(np.arange(len(words)) + width, len(words))
            dense = np.flatnonzero(hits[stops] - hits[:-1] >= least)
            # Each stretch holds every notice that begins within its first step as a whole; the best of neighbours counts.
            step, done, best = width // 8 + 1, 0, []
            for at in [*dense.tolist(), len(words) + width]:
                if best and at > best[0][0]:
                    first, last = best[0][0], best[-1][0]
                    done, share, best = max(done, last + 1), len(best) / len(template), []
                    if not taken[first : last + 1].any():
                        taken[first : last + 1] = True
                        found.append((name, share, places[first][1], places[last][2]))
                        mentions &= not whole
                if at < done or at >= len(words):
                    continue
                pairs = _compact([(at + i, j) for i, j in aligned(words[at : at + width + step], template)])
                done = at + step
                if len(pairs) >= least and len(pairs) > len(best) and needed <= {j for _, j in pairs}:
                    best = pairs
        # A license document only mentions the licenses that it names.
        found += self._named(text, places, taken) if mentions else []
        return sorted(found, key=lambda f: f[2])

    def _named(self, text: str, places: list[tuple[str, int, int]], taken: np.ndarray) -> list[tuple[str, float, int, int]]:
        """Short notices, which name licenses after words such as "licensed under"."""
        words, at = [], []  # words in their common form, and the place of each
        for k, (word, _, _) in enumerate(places):
            glued = _GLUED.fullmatch(word)
            parts = [part for part in glued.groups() if part] if glued and (not glued[1] or glued[1] in self.filling) else [word.replace("licence", "license")]
            words += parts
            at += [k] * len(parts)
        # No notice goes beyond the end of a sentence.
        ends = [bool(_SENTENCE_END.match(text, places[k][2])) and word not in ("v", "ver") for word, k in zip(words, at)]
        found = []
        for k, word in enumerate(words):
            if word == "under":
                start = next((j for j in range(k - 1, max(-1, k - 5), -1) if words[j] in self.grants), None)
            else:
                start = k if words[k : k + 3] == ["spdx", "license", "identifier"] else None
            if start is None or any(ends[start:k]):
                continue
            # "This program is" belongs to the notice.
            if words[max(0, start - 1) : start] in (["is"], ["are"]):
                start = next((j for j in (start - 3, start - 4) if j >= 0 and words[j] == "this" and not any(ends[j:start])), start)
            stop = next((j + 1 for j in range(k, len(words)) if ends[j]), len(words))
            found += self._names(words[start:stop], k - start, at[start:stop], places, taken)
        return found

    def _names(self, clause: list[str], lead: int, at: list[int], places: list[tuple[str, int, int]], taken: np.ndarray) -> list[tuple[str, float, int, int]]:
        """The licenses that a clause names, whose place lead holds "under" or "spdx"."""
        # The names may only be parted from the lead by words that such notices have.
        close = next((j for j in range(lead + 1, len(clause)) if not (clause[j] in self.filling or clause[j] in ("v", "ver", "identifier") or _NUMBER.fullmatch(clause[j]))), len(clause))
        clause = clause[: min(close, lead + REACH + 8)]
        vocabulary, found = set(clause[lead:]), []
        for family, versions, name in self.short:
            while vocabulary.issuperset(name):
                template = [*clause[: lead + 1], *name]
                pairs = dict((j, i) for i, j in aligned([word if not taken[at[i]] or i <= lead else "" for i, word in enumerate(clause)], template))
                own = [pairs.get(j, -1) for j in range(lead + 1, len(template))]
                if own[0] <= lead or own != list(range(own[0], own[0] + len(own))):
                    break
                first, last = own[0], own[-1]
                version, end = self._version(clause, first, last) if versions else (None, last)
                while end + 1 < len(clause) and clause[end] != "license" and clause[end + 1] == "license":
                    end += 1
                taken[at[first] : at[end] + 1] = True
                label = f"{family}-{version if '.' in version else version + '.0'}" if version else family
                found.append((first, end, label, len(pairs) / len(template)))
        # The first notice begins with the grant.
        found.sort()
        return [(label, share, places[at[first if k else 0]][1], places[at[end]][2]) for k, (first, end, label, share) in enumerate(found)]

    def _version(self, clause: list[str], first: int, last: int) -> tuple[str | None, int]:
        """The version behind a name, or in front of it ("version 2 of the"), and where the notice ends."""
        for k in range(last + 1, min(last + 5, len(clause))):
            if _NUMBER.fullmatch(clause[k]):
                return clause[k], k
            if clause[k] not in ("license", "version", "v", "ver"):
                break
        before = [word for word in clause[max(0, first - 4) : first] if word not in ("the", "gnu", "of")]
        if before and _NUMBER.fullmatch(before[-1]) and clause[first - 1] in ("of", "the", "gnu"):
            return before[-1], last
        return None, last


@cache
def _finder() -> LicenseFinder:
    return LicenseFinder(NOTICES, DOCUMENTS)


def find_licenses(docs: DataFrame) -> DataFrame:
    """License notices in whole texts: doc_id, license, coverage, start and end (code points, end exclusive).

    docs has doc_id and text; other columns are ignored. One row per notice, so a text without any
    has no row; null and empty texts have none. Letter case, punctuation and line breaks don't matter.
    """
    send_package(docs.sparkSession)

    def run(batches):
        finder = _finder()
        for part in text_runs(batches):
            rows = [
                (doc, *notice)
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())
                for notice in finder.find(text or "")
            ]
            if rows:
                kinds = {"doc_id": pa.int64(), "license": pa.string(), "coverage": pa.float64(), "start": pa.int64(), "end": pa.int64()}
                yield pa.record_batch({name: pa.array(values, kind) for (name, kind), values in zip(kinds.items(), zip(*rows))})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, license string, coverage double, start long, end long")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the documents."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
