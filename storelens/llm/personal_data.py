"""Personal data found by weak supervision, without labelled texts.

Fixed patterns find emails, IP addresses, payment cards and telephone numbers.
Looser candidates (other long numbers, spelled-out emails, names) are judged by
labelers that vote for, against, or not at all: the patterns themselves,
gazetteers, and the words beside a candidate.  Expectation-maximisation over the
counts of vote patterns estimates how reliable each labeler is and how likely
each pattern means personal data.  A logistic span classifier learns from those
probabilities, so it also judges candidates on which no labeler voted.

Votes and features take few values, so what leaves the corpus is one count per
combination, whatever the number of texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.settle import settle

KINDS = ("email", "ip", "card", "phone", "number", "mail", "name")
BASE_KINDS = KINDS[:4]
SPANS = ("array<struct<start:int,end:int,kind:string,base:boolean,votes:string,features:string>>")

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9](?:[ ./()-]{0,2}[0-9]){6,}+")
_SPELLED = re.compile(r"\b[A-Za-z0-9._+-]{1,64}(?: at | ?\(at\) ?| ?\[at\] ?)[A-Za-z0-9-]{1,63}"
                      r"(?: dot | ?\(dot\) ?| ?\[dot\] ?|\.)[A-Za-z]{2,10}\b")

# Forms of address, common given names, and words that tend to stand before
# personal and before other numbers.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Don Doña".split()
GIVEN_NAMES = ("Anna Antonio Carlos Carmen David Elena Emma Hans James Jean John José Juan Julia Karl "
               "Laura Luis Maria Marie Mary Michael Paul Peter Pierre Robert Sarah Sophie Thomas").split()
PERSONAL = set("account bank call card cell contact credit customer email fax iban mail mobile name passport "
               "phone ssn tax tel telephone konto telefon handy ausweis teléfono correo cuenta compte carte".split())
IMPERSONAL = set("article build chapter commit doi figure hash invoice isbn issn item issue line model order page "
                 "part patent ref serial table total version".split())
_NAME = re.compile(r"\b(?:(?:%s)\.? [A-ZÀ-Þ][\w'-]+|(?:%s)(?= [A-ZÀ-Þ]))(?: [A-ZÀ-Þ][\w'-]+)?" % (
    "|".join(TITLES), "|".join(GIVEN_NAMES)))


def _luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """As a leftmost search for local part, @ and dotted domain, but in linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else max(free, start)
        at = text.find("@", max(at + 1, free))


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) that satisfy a fixed pattern, in order of start, then kind."""
    found = [(s, e, "email") for s, e in _emails(text)]
    found += [(*m.span(), "ip") for m in _IP.finditer(text)
              if all(len(n) < 4 and int(n or 0) <= 255 for n in (p.lstrip("0") for p in m[0].split(".")))]
    for m in _DIGITS.finditer(text):
        if 14 <= len(number := _digits(m[0])) <= 19 and _luhn(number):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2])))


def candidates(text: str | None) -> list[dict]:
    """All spans with their labelers' votes and features; base spans come first."""
    text = text or ""
    base = base_spans(text)
    taken = bytearray(len(text))
    for start, end, _ in base:
        taken[start:end] = b"x" * (end - start)
    more = []
    for kind, pattern in (("number", _NUMBER), ("mail", _SPELLED), ("name", _NAME)):
        for start, end in (m.span() for m in pattern.finditer(text)):
            if taken.find(b"x", start, end) < 0:
                more.append((start, end, kind))
                taken[start:end] = b"x" * (end - start)
    return [_described(text, *span, i < len(base)) for i, span in enumerate(base + more)]


def _described(text: str, start: int, end: int, kind: str, base: bool) -> dict:
    span, digits = text[start:end], _digits(text[start:end])
    before = re.findall(r"\w+", text[max(0, start - 40):start].lower())[-3:]
    personal, other = bool(PERSONAL & {*before}), bool(IMPERSONAL & {*before})
    torn = text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum()
    unsound = kind == "number" and (torn or 14 <= len(digits) <= 19)  # of a longer word, or a false card
    grouped = len(re.findall(r"[ ().-]+", span))
    votes = {
        "pattern": "+" if base else "-" if unsound else "0",
        "gazetteer": "+" if kind == "name" and span.split()[0].rstrip(".") in TITLES
        and any(w in GIVEN_NAMES for w in span.split()[1:]) else "0",
        "context": "+" if personal else "0",
        "other context": "-" if other else "0",
        "variety": "-" if digits and len(set(digits)) <= 2 else "0",
    }
    features = (kind + "-torn" * torn, f"digits{min(len(digits), 20) // 3}", f"groups{min(grouped, 4)}",
                "personal" if personal else "other" if other else "neutral")
    return {"start": start, "end": end, "kind": kind, "base": base,
            "votes": "".join(votes.values()), "features": " ".join(features)}


def vote_probabilities(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability of personal data for each pattern of votes, by expectation-maximisation.

    Labelers err independently, each at its own rate, and to abstain says
    nothing.  Rates are smoothed towards a labeler that is right four times in five.
    """
    keys = sorted(patterns)
    if not keys:
        return {}
    n = np.array([patterns[k] for k in keys], float)
    votes = np.array([["-0+".index(v) - 1 for v in k] for k in keys])
    trust = np.full(votes.shape[1], np.log(4.0))  # log-odds that a vote is right
    for _ in range(rounds):
        belief = 1 / (1 + np.exp(-votes @ trust))
        right = (n[:, None] * np.where(votes > 0, belief[:, None], 1 - belief[:, None]) * (votes != 0)).sum(axis=0)
        voted = (n[:, None] * (votes != 0)).sum(axis=0)
        trust = np.log((right + 4) / (voted - right + 1))
    return dict(zip(keys, belief.tolist()))


def train_classifier(examples: list[tuple[str, float, float]], steps: int = 400) -> set[str]:
    """Feature combinations that a logistic model takes for personal data.

    ``examples`` has (features, number of spans, expected number of personal ones).
    """
    names = sorted({w for f, _, _ in examples for w in f.split()})
    if not names:
        return set()
    x = np.array([[w in f.split() for w in names] for f, _, _ in examples], float)
    n = np.log1p(np.array([n for _, n, _ in examples]))  # a common form mustn't drown the others
    share = np.array([p / n for _, n, p in examples])
    weights, bias = np.zeros(len(names)), 0.0
    for _ in range(steps):
        error = n * (1 / (1 + np.exp(-(x @ weights + bias))) - share) / n.sum()
        weights -= 4 * (x.T @ error + 1e-3 * weights)
        bias -= 4 * error.sum()
    return {f for (f, _, _), score in zip(examples, x @ weights + bias) if score > 0}


def find_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``id``, ``spans``) per row: an array of (start, end, kind, base) in order of
    start, then kind, with positions in code points and exclusive ends.

    ``base`` spans satisfy a fixed pattern; the others are candidates that the
    classifier takes for personal data.  A null or empty text has none.
    """
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([candidates(t) for t in texts], dtype=object)

    found = settle(docs.select(F.col(id).alias("id"), spans(F.col(text)).alias("spans")), "spans")
    kinds = found.select(F.explode("spans").alias("s")).groupBy("s.votes", "s.features").count().collect()
    patterns: dict[str, int] = {}
    for r in kinds:
        patterns[r.votes] = patterns.get(r.votes, 0) + r["count"]
    likely = vote_probabilities(patterns)
    examples: dict[str, tuple[float, float]] = {}
    for r in sorted(kinds):
        n, p = examples.get(r.features, (0.0, 0.0))
        examples[r.features] = n + r["count"], p + r["count"] * likely[r.votes]
    accepted = train_classifier([(f, n, p) for f, (n, p) in examples.items()])
    rank = F.create_map(*[F.lit(x) for k in enumerate(KINDS) for x in reversed(k)])
    kept = F.filter("spans", lambda s: s.base | s.features.isin(*accepted) if accepted else s.base)
    ordered = F.array_sort(F.transform(kept, lambda s: F.struct(
        s.start.alias("start"), rank[s.kind].alias("rank"), s.end.alias("end"), s.kind.alias("kind"),
        s.base.alias("base"))))
    return found.select("id", F.transform(ordered, lambda s: F.struct(
        s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"), s.base.alias("base"))).alias("spans"))
