"""Personal data in texts: patterns, weak labelers and a classifier trained on their votes.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone
numbers; what they find always counts.  Looser patterns find further
candidates, such as written-out e-mail addresses.  Numbers that look like
personal data but fail a check, such as the one on card numbers, never count,
but show what other numbers look like.  Labelers vote on all of these, each
from its own view: the form, lists of known parts, the words before it, and
the characters around it.  Expectation-maximisation over the votes of the whole
corpus estimates how reliable each labeler is, and the resulting probabilities
train a logistic classifier, which sees a span's traits and surroundings, but
not the vote on its form, and decides about the looser candidates.

Votes and traits take few values, so the corpus comes down to a small table of
counts.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.storage import keeps_columns, releases_memory

KINDS = ("email", "ip", "card", "phone")
#: What stands before the @ of an e-mail address, and the rest from there on.
MAILBOX = string.ascii_letters + string.digits + "._%+-"
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
STRICT = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
LOOSE = {
    "email": re.compile(r"[A-Za-z0-9._%+-]{1,64}\x20?[(\[](?:at|AT)[)\]]\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[(\[](?:dot|DOT)[)\]])\x20?[A-Za-z0-9-]{1,63})+"),
    "ip": re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}(?:[\x20.-][0-9]{4}){3}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9+])(?:\+?[0-9]{1,3}\x20?)?(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"),
}
#: Endings of mail domains, leading digits of card issuers and first parts of addresses that belong to nobody.
COMMON_DOMAINS = {"com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "it", "nl", "eu", "us", "ch", "at", "be"}
CARD_ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "22", "23", "24", "25", "26", "27")
UNOWNED_ADDRESSES = {"0", "127", "255"}
#: Words before a span that speak for or against personal data.
CONTEXT_FOR = re.compile(r"\b(?:e-?mail|mail|contact|write|phone|tel|call|fax|mobile|card|visa|mastercard|credit|ip|host|login|from|telefon|tarjeta|carte|courriel|correo)\b", re.I)
CONTEXT_AGAINST = re.compile(r"\b(?:version|release|isbn|order|invoice|part|serial|section|figure|sample|example)\b", re.I)
CONTEXT_CHARACTERS = 40
LABELERS = ("form", "list", "context", "edges")
#: Traits of a span: its digits, three to a class, and whether anything stands between them.
TRAITS = ("digits", "grouped")
DIGIT_CLASSES = 8


class Span(NamedTuple):
    """Code points [start, end) of a text, and the votes on it: 1 for, -1 against, 0 no opinion.

    The first vote is on the form: 1 for strict spans, -1 for those that failed a check.
    """

    kind: str
    start: int
    end: int
    strict: bool
    votes: tuple[int, ...]
    traits: tuple[int, ...]

    @property
    def refuted(self) -> bool:
        return self.votes[0] < 0


def mail_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses that don't overlap, in time in proportion to the text.

    Starts from each @, since a pattern for whole addresses would try every
    place in a long run of letters.
    """
    free = 0
    for domain in MAIL_DOMAIN.finditer(text):
        at = domain.start()
        free = max(free, text.rfind("@", free, at) + 1)
        start = free + len(text[free:at].rstrip(MAILBOX))
        if start < at:
            yield start, domain.end()
            free = domain.end()


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in found.split("."))
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15


def _refuted(kind: str, found: str) -> bool:
    """Whether an invalid match looks enough like its kind to learn from."""
    return kind != "card" or 12 <= len(re.sub("[^0-9]", "", found)) <= 19


def _span(kind: str, text: str, start: int, end: int, form: int) -> Span:
    found = text[start:end]
    digits = re.sub("[^0-9]", "", found)
    if kind == "email":
        listed = found.rpartition(".")[2].strip(" )]").lower() in COMMON_DOMAINS
    elif kind == "ip":
        listed = re.split("[.:]", found)[0] not in UNOWNED_ADDRESSES
    elif kind == "card":
        listed = digits.startswith(CARD_ISSUERS)
    else:
        listed = len(digits) != 10 or digits[0] not in "01"
    before = text[max(0, start - CONTEXT_CHARACTERS):start]
    context = -1 if CONTEXT_AGAINST.search(before) else 1 if CONTEXT_FOR.search(before) else 0
    around = text[max(0, start - 1):start] + text[end:end + 1]
    edges = -1 if any(c.isalnum() or c in "/=_#" for c in around) else 1
    traits = min(len(digits) // 3, DIGIT_CLASSES - 1), int(len(digits) < len(found.lstrip("+")))
    return Span(kind, start, end, form > 0, (form, 1 if listed else -1, context, edges), traits)


def find_spans(text: str) -> list[Span]:
    """Strict spans, and looser and refuted candidates that touch none of them or each other, by start and then kind."""
    found, others = [], []
    has_digit = re.search("[0-9]", text) is not None
    for kind in KINDS:
        if kind == "email":
            found += [(kind, *place, 1) for place in mail_addresses(text)]
        elif has_digit and (kind != "phone" or "+" in text):
            for match in STRICT[kind].finditer(text):
                if _valid(kind, match[0]):
                    found.append((kind, *match.span(), 1))
                elif _refuted(kind, match[0]):
                    others.append((kind, *match.span(), -1))
    loose = []
    for kind in KINDS:
        if re.search(r"[(\[](?:at|AT)[)\]]", text) if kind == "email" else has_digit and (kind != "ip" or ":" in text):
            for match in LOOSE[kind].finditer(text):
                loose.append((kind, *match.span(), -1 if kind == "card" and not _valid(kind, match[0]) else 0))
    if loose or others:
        taken = bytearray(len(text))
        for _, start, end, _ in found:
            taken[start:end] = b"\1" * (end - start)
        for candidate in loose + others:
            _, start, end, _ = candidate
            if taken.find(1, start, end) < 0:
                taken[start:end] = b"\1" * (end - start)
                found.append(candidate)
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [_span(kind, text, start, end, form) for kind, start, end, form in found]


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that candidates with each row of votes are personal data.

    Expectation-maximisation over two hidden classes in which labelers vote
    independently.  It starts from the majority, and light pseudo-counts keep
    a labeler that never disagreed from being taken as certain.
    """
    sure = np.clip(0.5 + 0.2 * votes.sum(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        log_odds = np.log((counts @ sure + 1) / (counts @ (1 - sure) + 1)) * np.ones(len(votes))
        for labeler in votes.T:
            for vote in (-1, 0, 1):
                cast = labeler == vote
                yes = (counts[cast] @ sure[cast] + 1) / (counts @ sure + 3)
                no = (counts[cast] @ (1 - sure[cast]) + 1) / (counts @ (1 - sure) + 3)
                log_odds[cast] += np.log(yes / no)
        before, sure = sure, 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        if np.abs(sure - before).max() < 1e-6:
            break
    return sure


def features(kinds: list[str], votes: np.ndarray, traits: np.ndarray) -> np.ndarray:
    """What the classifier sees: votes but that on the form, the kind, and the kind with the vote of the lists and with each trait."""
    kind = np.array([[k == name for name in KINDS] for k in kinds], float).reshape(len(kinds), len(KINDS))
    known = np.concatenate([traits[:, :1] == np.arange(DIGIT_CLASSES), traits[:, 1:] > 0], axis=1)
    by_kind = (kind[:, :, None] * known[:, None, :]).reshape(len(kinds), len(KINDS) * known.shape[1])
    votes = votes[:, 1:]
    return np.concatenate([votes > 0, votes < 0, kind, kind * votes[:, :1], by_kind, np.ones((len(kinds), 1))], axis=1).astype(float)


def train_classifier(kinds: list[str], votes: np.ndarray, traits: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression on the estimated probabilities, by Newton's method."""
    known = features(kinds, votes, traits)
    weights = np.zeros(known.shape[1])
    if not len(kinds):
        return weights
    target = estimate_reliability(votes, counts)
    share = counts / counts.sum()
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(known @ weights, -30, 30)))
        slope = known.T @ (share * (guess - target)) + 1e-3 * weights
        curve = (known * (share * guess * (1 - guess))[:, None]).T @ known + 1e-3 * np.eye(len(weights))
        move = np.linalg.solve(curve, slope)
        weights -= move / max(1, np.abs(move).max())
    return weights


def fit_span_classifier(docs: DataFrame) -> np.ndarray:
    """Weights of the span classifier, from the labelers' votes on all texts of ``docs``.

    Null and empty texts add nothing, repeated rows count as often as they
    occur, and without any candidate all weights are zero.
    """
    names = ["kind", *LABELERS, *TRAITS]

    @releases_memory
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(s.kind, *s.votes, *s.traits) for text in batch.column("text").to_pylist() if text for s in find_spans(text)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int32() if i else pa.string()) for i in range(len(names))], names=names)

    cast = docs.select("text").mapInArrow(vote, "kind string, " + ", ".join(f"{n} int" for n in names[1:]))
    rows = cast.groupBy(*names).count().orderBy(*names).collect()  # one row per combination of votes and traits
    numbers = np.array([r[1:] for r in rows], float).reshape(-1, len(names))
    return train_classifier([r["kind"] for r in rows], numbers[:, :len(LABELERS)], numbers[:, len(LABELERS):-1], numbers[:, -1])


def add_spans(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``spans``, the personal data in each text, to all columns of ``docs``.

    A span has kind, start, end (code points, end exclusive) and strict,
    false where the classifier accepted a looser candidate; what failed a
    check is never among them.  A null or empty
    text has none.  An earlier column ``spans`` is replaced.
    """
    kept = [f for f in docs.schema if f.name != "spans"]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())]))

    @releases_memory
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(t) if t else [] for t in batch.column("text").to_pylist()]
            loose = [s for spans in found for s in spans if not s.strict and not s.refuted]
            votes = np.array([s.votes for s in loose], float).reshape(-1, len(LABELERS))
            traits = np.array([s.traits for s in loose], float).reshape(-1, len(TRAITS))
            score = features([s.kind for s in loose], votes, traits) @ weights
            accepted = {id(s) for s, x in zip(loose, score) if x > 0}
            rows = [[{"kind": s.kind, "start": s.start, "end": s.end, "strict": s.strict} for s in spans if s.strict or id(s) in accepted] for spans in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], names=[*batch.schema.names, "spans"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.select(*(f"`{f.name}`" for f in kept)).mapInArrow(
        find, f"{schema}, spans array<struct<kind: string, start: int, end: int, strict: boolean>>")


def redacted_text(text: str | None, spans: list) -> str | None:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    if not spans:
        return text
    parts, end = [], 0
    for span in spans:
        if span["start"] >= end:
            parts += [text[end:span["start"]], f"<{span['kind']}>"]
        end = max(end, span["end"])
    return "".join([*parts, text[end:]])


@keeps_columns("text")
def redact(docs: DataFrame) -> DataFrame:
    """Documents with personal data replaced in their texts; all columns stay as they are otherwise."""
    found, columns = add_spans(docs, fit_span_classifier(docs)), docs.columns

    @releases_memory
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [redacted_text(t, s) for t, s in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in columns], names=columns)

    return found.mapInArrow(replace, docs.schema)


def span_list(spans: str) -> F.Column:
    """SQL array of spans as text: kind:start:end, joined by commas."""
    return F.expr(f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')")
