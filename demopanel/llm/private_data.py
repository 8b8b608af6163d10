"""Private data in texts: fixed patterns, and a tagger for what they miss.

The patterns find e-mail and IP addresses, card and phone numbers that pass
their checks. A linear-chain conditional random field over word shapes adds
spans written in other ways, and secrets. Only words with a digit or an at sign
can carry a label, and values given to a name like "password"; every other word
ends the chain, so chains are short, and whole batches of them are decoded at
once. Letters of scripts written without spaces end a word like a space does.
"""

from __future__ import annotations

import functools
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from demopanel.llm.private_examples import EXAMPLES

KINDS = ("email", "ip", "card", "phone", "secret")
SPANS = "array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"
CHAINS_AT_ONCE = 4096

_LABELS = ("", *(f"{edge}{kind}" for kind in KINDS for edge in "BI"))  # no label, then begin and inside of each kind
_MARKED = re.compile(r"\{(\w+):([^}]*)\}")
# White space, and the letters and punctuation of Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_GAP = r"\s\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3001-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff01-\uff0f\uff1a-\uff20\U00020000-\U0003ffff"
_WORD = re.compile(f"(?<![^{_GAP}])[^{_GAP}0-9@]*+[0-9@][^{_GAP}]*+")
_ANY_WORD = re.compile(f"[^{_GAP}]+")
# Longer words are cut at the marks between the parts of an address, a list or a record.
LONG_WORD = 64
_PART = re.compile(r"""[^,;&|<>{}\[\]\s]+""")
_NAMED = re.compile(
    r"(?:pass(?:word|wd|phrase|wort)|pwd|kennwort|contraseña|mot de passe|secret|token|api[ _-]?key)[\"']?\s*[=:：]\s*(?=[^\s=:])", re.IGNORECASE
)
_CORE = re.compile(r"[+(]*\w(?:.*\w)?", re.DOTALL)

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does; saying so keeps the search linear in long runs.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?<![0-9]{2})(?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_OR_AT = re.compile("[0-9@]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    by_pattern: bool


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches found from their at signs, so that no run of letters is searched more than once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find; matches that fail their check are dropped."""
    found = [Span("email", start, end, True) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            found.append(Span("ip", *m.span(), True))
    for m in _CARD.finditer(text):
        if 14 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append(Span("card", *m.span(), True))
    if "+" in text:
        found += (Span("phone", *m.span(), True) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15)
    return found


def _shape(word: str) -> str:
    """The word with digits as 0, capitals as X and other letters as x; long words only by their runs."""
    shape = "".join("0" if c.isdigit() else "X" if c.isupper() else "x" if c.isalpha() else c for c in word.strip(".,;:!?\"'*#%&$|"))
    return shape if len(shape) <= 20 else re.sub(r"(.)\1+", r"\1\1", shape)


def _checksum(word: str) -> list[str]:
    """For a number as long as a card's, whether its check digit is right."""
    digits = _digits(word)
    return [f"check digit {_luhn(digits)}"] if 14 <= len(digits) <= 19 else []


def _features(words: list[str]) -> list[list[str]]:
    shapes = [_shape(w) for w in words]
    runs = [re.sub(r"(.)\1+", r"\1", s) for s in shapes]
    digits = [min(20, sum(c.isdigit() for c in w)) for w in words]
    around = ["", *shapes, ""]
    return [
        ["shape " + shapes[i], "runs " + runs[i], f"digits {digits[i]}", "letters " + "".join(sorted(set(runs[i])))[:6],
         f"long {len(words[i]) > 15}", "before " + around[i], "after " + around[i + 2], *_checksum(words[i]),
         *([] if _DIGIT_OR_AT.search(words[i]) else ["named", "word " + words[i].strip(".,;:!?\"'()").lower()])]
        for i in range(len(words))
    ]


def _named_values(text: str) -> Iterator[re.Match]:
    """Words without a digit or an at sign that are given to a name like "password", with the name if no space is between."""
    done = 0
    for name in _NAMED.finditer(text):
        start = name.end() if name[0][-1].isspace() else name.end() - len(name[0].split()[-1])
        word = _ANY_WORD.match(text, start)
        if word and len(word[0]) > LONG_WORD:
            word = _PART.match(text, start, word.end())
        if word and start >= done and not _DIGIT_OR_AT.search(word[0]):
            done = word.end()
            yield word


def _words(text: str) -> list[re.Match]:
    """The words that can carry a label, in order."""
    found = list(_named_values(text))
    for word in _WORD.finditer(text):
        parts = [word] if len(word[0]) <= LONG_WORD else _PART.finditer(text, *word.span())
        found += (part for part in parts if _DIGIT_OR_AT.search(part[0]))
    return sorted(found, key=lambda word: word.start())


def _chains(text: str) -> Iterator[list[re.Match]]:
    """Runs of neighbouring words that can carry a label."""
    chain: list[re.Match] = []
    for word in _words(text):
        if chain and not text[chain[-1].end() : word.start()].isspace():
            yield chain
            chain = []
        chain.append(word)
    if chain:
        yield chain


class Tagger:
    """A linear-chain conditional random field with one weight per feature and label."""

    def __init__(self, number: dict[str, int], weights: np.ndarray, steps: np.ndarray):
        self.number, self.weights, self.steps = number, weights, steps

    def _scores(self, chain: list[str]) -> np.ndarray:
        known = [[self.number[f] for f in word if f in self.number] for word in _features(chain)]
        return np.array([self.weights[ids].sum(0) for ids in known])

    def tag(self, chains: list[list[str]]) -> list[list[int]]:
        """The best labels of each chain, decoded together for chains of similar length."""
        found: list[list[int]] = [[]] * len(chains)
        order = sorted(range(len(chains)), key=lambda i: len(chains[i]))
        for first in range(0, len(order), CHAINS_AT_ONCE):
            part = order[first : first + CHAINS_AT_ONCE]
            for length in sorted({len(chains[i]) for i in part}):
                same = [i for i in part if len(chains[i]) == length]
                for i, labels in zip(same, self._viterbi(np.array([self._scores(chains[i]) for i in same]))):
                    found[i] = labels
        return found

    def _viterbi(self, scores: np.ndarray) -> list[list[int]]:
        best, back = scores[:, 0] + self.steps[0], []
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.steps[1:]
            back.append(ways.argmax(1))
            best = ways.max(1) + scores[:, t]
        labels = [best.argmax(1)]
        for choice in reversed(back):
            labels.append(choice[np.arange(len(choice)), labels[-1]])
        return np.array(labels[::-1]).T.tolist()


def read_examples(table: str) -> list[tuple[list[str], list[int]]]:
    """Chains of words with their labels, from lines that mark private data as {kind:text}."""
    rows = []
    for line in filter(None, table.splitlines()):
        spans, text, done = [], "", 0
        for m in _MARKED.finditer(line):
            text += line[done : m.start()]
            spans.append((m[1], len(text), len(text) + len(m[2])))
            text, done = text + m[2], m.end()
        text += line[done:]
        for chain in _chains(text):
            labels, before = [], None
            for word in chain:
                own = next((s for s in spans if word.start() < s[2] and s[1] < word.end()), None)
                labels.append(_LABELS.index(("I" if own == before else "B") + own[0]) if own else 0)
                before = own
            rows.append(([w[0] for w in chain], labels))
    return rows


def train(rows: list[tuple[list[str], list[int]]], epochs: int = 150, rate: float = 0.5, decay: float = 1e-3) -> Tagger:
    """Maximises the conditional likelihood of the labels by gradient ascent; the same rows give the same tagger."""
    features = [_features(words) for words, _ in rows]
    number = {f: i for i, f in enumerate(sorted({f for chain in features for word in chain for f in word}))}
    ids = [np.array([[number[f] for f in word] for word in chain]) for chain in features]
    count = len(_LABELS)
    weights, steps = np.zeros((len(number), count)), np.zeros((count + 1, count))
    # An inside label can only follow its own begin or inside label.
    for i, label in enumerate(_LABELS):
        if label[:1] == "I":
            steps[[j for j in range(count + 1) if j == 0 or _LABELS[j - 1][1:] != label[1:]], i] = -1e4
    for epoch in range(epochs):
        up, up_steps = -decay * weights, np.zeros_like(steps)
        for chain, (_, labels) in zip(ids, rows):
            scores = weights[chain].sum(1)
            ahead, behind = [scores[0] + steps[0]], [np.zeros(count)]
            for s in scores[1:]:
                ahead.append(np.logaddexp.reduce(ahead[-1][:, None] + steps[1:], 0) + s)
            for s in scores[:0:-1]:
                behind.append(np.logaddexp.reduce(steps[1:] + (s + behind[-1])[None, :], 1))
            behind.reverse()
            total = np.logaddexp.reduce(ahead[-1])
            error = -np.exp(np.array(ahead) + np.array(behind) - total)
            up_steps[0] += error[0]
            up_steps[0, labels[0]] += 1
            for t in range(1, len(labels)):
                up_steps[1:] -= np.exp(ahead[t - 1][:, None] + steps[1:] + (scores[t] + behind[t])[None, :] - total)
                up_steps[1 + labels[t - 1], labels[t]] += 1
            error[np.arange(len(labels)), labels] += 1
            np.add.at(up, chain, error[:, None, :])
        size = rate / np.sqrt(1 + epoch / 10)
        weights += size * up / 4
        steps += size * up_steps / 20
    return Tagger(number, weights, steps)


@functools.lru_cache(maxsize=2)
def tagger(examples: str) -> Tagger:
    """The tagger trained on such a table; each worker trains it once, which takes a few seconds at most."""
    return train(read_examples(examples))


def find_spans(texts: Iterable[str], examples: str = EXAMPLES) -> list[list[Span]]:
    """The private data of each text, by start, then by kind.

    Spans that the tagger adds never overlap those of the patterns.
    """
    found: list[list[Span]] = []
    chains: list[tuple[int, list[re.Match]]] = []
    for i, text in enumerate(texts):
        found.append([])
        if _DIGIT_OR_AT.search(text):
            found[i] = pattern_spans(text)
        chains += ((i, chain) for chain in _chains(text))
    labels = tagger(examples).tag([[w[0] for w in chain] for _, chain in chains])
    taken = [_Taken(spans) for spans in found]
    for (i, chain), tags in zip(chains, labels):
        text, at = chain[0].string, 0
        while at < len(tags):
            last = at
            while last + 1 < len(tags) and tags[at] and _LABELS[tags[last + 1]] == "I" + _LABELS[tags[at]][1:]:
                last += 1
            core = _CORE.search(text, chain[at].start(), chain[last].end()) if tags[at] else None
            if core and not taken[i].overlaps(*core.span()):
                found[i].append(Span(_LABELS[tags[at]][1:], *core.span(), False))
            at = last + 1
    return [sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end)) for spans in found]


class _Taken:
    """The places of a text that spans cover; looking one up takes few steps, however many there are."""

    def __init__(self, spans: list[Span]):
        spans = sorted((span.start, span.end) for span in spans)
        self.starts = [start for start, _ in spans]
        self.furthest = list(accumulate((end for _, end in spans), max))

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.furthest[before - 1] > start


def private_spans(text: Column) -> Column:
    """The private data of each text: kind, start, end (characters, end exclusive) and whether a pattern found it.

    Null counts as empty, and an empty text has none.
    """

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        found = find_spans(t.as_py() or "" for t in texts)
        return pa.array([[s._asdict() for s in x] for x in found], _SPANS_ARROW)

    # Spark would otherwise search again for each use of the column.
    return spans.asNondeterministic()(text)


_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))


def without_private_data(text: Column) -> Column:
    """The text with each span replaced by its kind in brackets; null stays null."""

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        given = texts.to_pylist()
        return pa.array([t if t is None else redact(t, s) for t, s in zip(given, find_spans(t or "" for t in given))], pa.string())

    return redacted(text)


def redact(text: str, spans: list[Span]) -> str:
    """Replaces spans, sorted by start; where some overlap, the first one names the kind."""
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done : span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join(parts) + text[done:]
