"""Allow or block web addresses by rules for sites and by a weighted vocabulary.

A rule names a host and the start of a path; the longest rule that fits an
address decides.  Where none fits, an Aho-Corasick automaton finds every term
of the vocabulary in host and path in one pass.  A term counts once, and only
as a word of its own: no letter may touch it.  Strict terms weigh as much as
the limit, soft ones less, so an address is blocked by one strict term or by
several different soft ones.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

LIMIT = 2

#: Words that mark a site as adult, gambling, piracy, pill or link spam on their own.
STRICT = (
    "blackjack camgirl casino cialis escorts hentai milf phentermine poker porn porno roulette slots spam tramadol "
    "viagra warez xanax xxx"
).split()
#: Words that also occur in good addresses; two of them together mark a bad one.
SOFT = (
    "ads adult affiliate bet bets betting bonus cam cash cheap click clicks crack cracked dating diet download erotic "
    "farm free girls hack hot jackpot keygen loan loans lottery naked nude pharmacy pills popup promo replica sex sexy "
    "teen torrent track tracker tracking win winner x"
).split()
VOCABULARY: dict[str, int] = dict.fromkeys(STRICT, LIMIT) | dict.fromkeys(SOFT, 1)

VERDICT = "host string, path string, rule string, terms array<string>, weight long, verdict string"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class Rule:
    """``verdict`` for every address on ``host`` or a subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: str | None) -> tuple[str, str]:
    """The lower-cased host and the path as written; both empty without a ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


class RuleBook:
    """Finds the longest rule that fits: by host and path together, then by host."""

    def __init__(self, rules: Sequence[Rule]):
        self.by_host: dict[str, list[Rule]] = {}
        for rule in rules:
            self.by_host.setdefault(rule.host, []).append(rule)
        self.labels = max((rule.host.count(".") + 1 for rule in rules), default=0)

    def find(self, host: str, path: str) -> Rule | None:
        labels = host.rsplit(".", self.labels)[-self.labels :] if self.labels else []
        ends = (".".join(labels[i:]) for i in range(len(labels)))
        fitting = (rule for end in ends for rule in self.by_host.get(end, []) if path.startswith(rule.path))
        return max(fitting, key=lambda rule: (len(rule.name), len(rule.host)), default=None)


def automaton(vocabulary: dict[str, int]) -> ahocorasick.Automaton:
    """The matcher of all terms."""
    found = ahocorasick.Automaton()
    for term in vocabulary:
        found.add_word(term, term)
    if vocabulary:
        found.make_automaton()
    return found


def bounded_terms(matcher: ahocorasick.Automaton, text: str) -> list[str]:
    """The different terms that stand in ``text`` without a letter on either side, sorted."""
    if not len(matcher):
        return []
    padded = f"/{text}/"
    return sorted({
        term
        for last, term in matcher.iter(padded)
        if not padded[last + 1].isalpha() and not padded[last - len(term)].isalpha()
    })


def judge(url: Column, rules: Sequence[Rule] = (), vocabulary: dict[str, int] | None = None, limit: int = LIMIT) -> Column:
    """A struct for each address: ``host``, ``path``, ``rule``, ``terms``, ``weight`` and ``verdict``.

    ``rule`` names the rule that decided and is null where the vocabulary did.
    Null addresses and those without a host hold no terms and are allowed.
    Each row is judged by itself, so repeated rows agree, an empty table stays
    empty and other columns play no part.
    """
    weights = VOCABULARY if vocabulary is None else vocabulary

    @F.pandas_udf(VERDICT)
    def verdicts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        book, matcher = RuleBook(rules), automaton(weights)
        for urls in batches:
            rows = []
            for text in urls:
                host, path = host_and_path(text)
                rule, terms = book.find(host, path), bounded_terms(matcher, host + path.translate(_LOWER))
                weight = sum(weights[t] for t in terms)
                verdict = rule.verdict if rule else "block" if weight >= limit else "allow"
                rows.append((host, path, rule and rule.name, terms, weight, verdict))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in VERDICT.split(", ")])

    return verdicts(url.cast("string"))
