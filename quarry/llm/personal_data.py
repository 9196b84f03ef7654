"""Personal data in whole texts: fixed patterns, and a semi-Markov conditional random field.

Email addresses, IP addresses, card numbers and phone numbers in their usual
spelling are found by pattern. The random field then looks at what the
patterns leave over: it scores whole candidate spans by their digits, groups,
separators and surroundings, and dynamic programming over spans of bounded
length chooses boundaries and kinds together. It learns from the spans that
the patterns find in a sample of the documents with each kind, rewritten in the
unusual spellings it is meant to find.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.samples import sample_rows

KINDS = ["email", "ip", "card", "phone"]
#: Documents of each kind that the random field learns from.
SAMPLE_DOCUMENTS = 50
#: Longest span that the random field considers, in tokens.
MAX_TOKENS = 20

SPANS_TYPE = "struct<base: array<struct<kind: string, start: bigint, stop: bigint>>, spans: array<struct<kind: string, start: bigint, stop: bigint>>>"
_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))


class Span(NamedTuple):
    start: int
    kind: int
    stop: int


_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# the look-behind only stops repeated tries within one long number
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(re.findall("[0-9]", text))


def _octets(parts: Iterable[str]) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in parts)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, ordered by start and then kind."""
    found = [Span(a, 0, b) for a, b in _emails(text)]
    found += (Span(m.start(), 1, m.end()) for m in _IP.finditer(text) if _octets(m[0].split(".")))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14 and 14 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            found.append(Span(match.start(), 2, match.end()))
    if "+" in text:
        found += (Span(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15)
    return sorted(found)


_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[^\w\s]|[^\W0-9]")
#: Where a span may hide: seven or more digits among punctuation, or a spelled-out @.
_HINT = re.compile(r"(?<![0-9])[0-9](?:[\s().+/·_-]{0,3}[0-9]){6,}|\s@\s|[(\[{] ?(?:at|AT) ?[)\]}]")
_AT = {"@", "at", "AT"}
#: Characters read on either side of a hint.
_MARGIN = 60


def _windows(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """Surroundings of hints outside the spans already found, cut where those begin and end.

    Surroundings that meet are one window, so that no hint is cut.
    """
    free = 0
    for start, stop in [*((s.start, s.stop) for s in taken), (len(text), len(text))]:
        begin = upto = free
        for hint in _HINT.finditer(text, free, max(free, start)):
            if hint.start() - _MARGIN > upto:
                if upto > begin:
                    yield begin, upto
                begin = hint.start() - _MARGIN
            upto = min(start, hint.end() + _MARGIN)
        if upto > begin:
            yield begin, upto
        free = max(free, stop)


def _features(text: str, tokens: list[re.Match], first: int, last: int) -> list[str] | None:
    """What a span of tokens looks like as a whole; None where no span can be."""
    head, tail = tokens[first][0], tokens[last][0]
    if not (head.isalnum() or head in "+(") or not tail.isalnum():
        return None
    start, stop = tokens[first].start(), tokens[last].end()
    inner = [token[0] for token in tokens[first:last + 1]]
    groups = [token for token in inner if token.isdigit() and token.isascii()]
    n = sum(map(len, groups))
    marks = "".join(sorted({c for c in text[start:stop] if not c.isalnum()}))[:8]
    words = sum(token.isalpha() for token in inner)
    if any(token in _AT for token in inner[1:-1]):
        dots = sum(token in (".", "dot", "DOT") for token in inner)
        look = [f"at dots={min(dots, 3)}", f"at words={min(words, 6)}", f"at size={min(len(inner), 14)}"]
    elif n >= 7 and not words:
        look = [f"digits={min(n, 20)}", f"groups={len(groups)}", f"marks={marks}", f"first={head[:1] in '+('} {n}"]
        look += [f"luhn={luhn(''.join(groups))} {14 <= n <= 19}", f"octets={len(groups) == 4 and _octets(groups)}"]
        look.append("shape=" + "-".join(str(len(group)) for group in groups[:6]))
    else:
        return None
    before, after = text[start - 1:start], text[stop:stop + 1]
    joined = f"joined={before.isalnum() or before in tuple('.-+/=')} {after.isalnum() or after in tuple('-/=')}"
    return ["any", joined, *look]


class _Candidates(NamedTuple):
    """Candidate spans of one window, ordered by end."""

    n_tokens: int
    first: list[int]
    last: list[int]
    features: list[list[str]]
    bounds: list[tuple[int, int]]


def _candidates(text: str, begin: int, end: int) -> _Candidates:
    tokens = list(_TOKEN.finditer(text, begin, end))
    found = _Candidates(len(tokens), [], [], [], [])
    for last in range(len(tokens)):
        for first in range(max(0, last - MAX_TOKENS + 1), last + 1):
            if (features := _features(text, tokens, first, last)) is not None:
                found.first.append(first)
                found.last.append(last)
                found.features.append(features)
                found.bounds.append((tokens[first].start(), tokens[last].end()))
    return found


class SpanField:
    """Semi-Markov conditional random field; tokens outside spans score 0."""

    def __init__(self):
        self.weights: dict[str, np.ndarray] = {}

    def _scores(self, spans: _Candidates) -> np.ndarray:
        none = np.full(len(KINDS), -1.0)
        return np.array([sum((self.weights.get(f, none) for f in features), np.zeros(len(KINDS))) for features in spans.features])

    def _gradient(self, spans: _Candidates, gold: set[tuple[int, int, int]]) -> np.ndarray:
        """Observed less expected spans, by the forward and backward sums over all segmentations."""
        scores, n = self._scores(spans), spans.n_tokens
        forward, backward = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        forward[0] = backward[n] = 0
        total = np.logaddexp.reduce(scores, axis=1)
        ending, starting = [[] for _ in range(n)], [[] for _ in range(n)]
        for i, (first, last) in enumerate(zip(spans.first, spans.last)):
            ending[last].append(i)
            starting[first].append(i)
        for t in range(n):
            forward[t + 1] = np.logaddexp.reduce([forward[t], *(forward[spans.first[i]] + total[i] for i in ending[t])])
        for t in reversed(range(n)):
            backward[t] = np.logaddexp.reduce([backward[t + 1], *(backward[spans.last[i] + 1] + total[i] for i in starting[t])])
        around = forward[spans.first] + backward[np.array(spans.last) + 1] - forward[n]
        gradient = -np.exp(scores + around[:, None])
        for i, bounds in enumerate(spans.bounds):
            for kind in range(len(KINDS)):
                gradient[i, kind] += (*bounds, kind) in gold
        return gradient

    def fit(self, examples: list[tuple[str, list[Span]]], rounds: int = 12, rate: float = 0.3) -> SpanField:
        """Raises the likelihood of the spans of each text, with steps that shrink per feature."""
        windows = [(_candidates(text, 0, len(text)), {(s.start, s.stop, s.kind) for s in spans}) for text, spans in examples]
        windows = [(spans, gold) for spans, gold in windows if spans.first]
        squares: dict[str, np.ndarray] = {}
        for _ in range(rounds):
            for spans, gold in windows:
                steps: dict[str, np.ndarray] = {}
                for features, change in zip(spans.features, self._gradient(spans, gold)):
                    for f in features:
                        steps[f] = steps.get(f, 0) + change
                for f, step in steps.items():
                    squares[f] = squares.get(f, 1e-6) + step * step
                    self.weights[f] = self.weights.get(f, np.zeros(len(KINDS))) + rate * step / np.sqrt(squares[f])
        return self

    def decode(self, text: str, begin: int, end: int) -> list[Span]:
        """The likeliest spans within a window."""
        spans = _candidates(text, begin, end)
        if not spans.first or not self.weights:
            return []
        scores, chosen = self._scores(spans), [(0.0, -1)] * (spans.n_tokens + 1)
        i = 0
        for t in range(spans.n_tokens):
            best = (chosen[t][0], -1)
            while i < len(spans.last) and spans.last[i] == t:
                best = max(best, (chosen[spans.first[i]][0] + scores[i].max(), i))
                i += 1
            chosen[t + 1] = best
        found, t = [], spans.n_tokens
        while t > 0:
            i = chosen[t][1]
            if i < 0:
                t -= 1
                continue
            found.append(Span(spans.bounds[i][0], int(scores[i].argmax()), spans.bounds[i][1]))
            t = spans.first[i]
        return found


def _respelled(text: str, span: Span) -> Iterator[tuple[str, int | None]]:
    """Unusual spellings of a found span with their kind, and look-alikes that are none of the kinds."""
    digits = _digits(text)
    if span.kind == 0:
        local, _, domain = text.partition("@")
        for at in (" (at) ", " [at] ", "(at)", " @ "):
            yield local + at + domain, 0
            yield local + at + domain.replace(".", " dot "), 0
        yield f"{local} @ {domain.partition('.')[0]}", None
    elif span.kind == 1:
        yield text.replace(".", " . "), 1
        yield text.replace(".", "-"), None
        yield f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}", None
    elif span.kind == 2:
        groups = [digits[i:i + 4] for i in range(0, len(digits), 4)]
        yield ".".join(groups), 2
        yield "/".join(groups), 2
        wrong = digits[:-1] + str((int(digits[-1]) + 1) % 10)
        yield wrong, None
        yield ".".join(wrong[i:i + 4] for i in range(0, len(wrong), 4)), None
    else:
        area, rest = digits[-10:-7], f"{digits[-7:-4]}-{digits[-4:]}"
        yield f"({area}) {rest}", 3
        yield f"{area}-{rest}", 3
        yield f"00{digits[:-10]} {area} {rest}", 3
        yield digits, None
        yield digits[:8], None


def examples_of(texts: Iterable[str]) -> list[tuple[str, list[Span]]]:
    """Training windows: each pattern's span in its surroundings, in every other spelling."""
    examples = []
    for text in texts:
        for span in base_spans(text):
            before, after = text[max(0, span.start - 30):span.start], text[span.stop:span.stop + 30]
            for spelling, kind in _respelled(text[span.start:span.stop], span):
                whole = before + spelling + after
                gold = [] if kind is None else [Span(len(before), kind, len(before) + len(spelling))]
                examples.append((whole, gold))
    return examples


def fit_spans(
    documents: DataFrame, bound: int = SAMPLE_DOCUMENTS, id_column: str = "doc_id", text_column: str = "text",
) -> SpanField:
    """Learns from up to `bound` documents of each kind that the patterns find in any document."""

    @F.arrow_udf("array<string>")
    def kinds(texts: pa.Array) -> pa.Array:
        return pa.array([sorted({KINDS[s.kind] for s in base_spans(text.as_py() or "")}) for text in texts], pa.list_(pa.string()))

    # stored, as the sampler reads it once for each kind
    found = documents.select(F.col(id_column).alias("id"), F.explode(kinds(F.col(text_column))).alias("kind")).checkpoint()
    chosen = [row.id for row in sample_rows(found, "id", bound, F.col("kind")).select("id").distinct().collect()]
    texts = documents.where(F.col(id_column).isin(chosen)).where(F.col(text_column).isNotNull()).select(text_column)
    return SpanField().fit(examples_of(row[0] for row in texts.toLocalIterator()))


def find_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and these with the ones that the field adds."""
    base = base_spans(text)
    return base, sorted(base + [span for begin, end in _windows(text, base) for span in field.decode(text, begin, end)])


def personal_data(text: Column, field: SpanField, documents: DataFrame) -> Column:
    """struct(base, spans) of each text of `documents`: spans as (kind, start, stop) in code points.

    Both are ordered by start and then kind. `base` has the patterns' spans,
    `spans` also those of the random field. Null is an empty text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(field)

    def rows(found: list[Span]) -> list[dict]:
        return [{"kind": KINDS[span.kind], "start": span.start, "stop": span.stop} for span in found]

    @F.arrow_udf(SPANS_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        base, spans = zip(*(map(rows, find_spans(text.as_py() or "", shared.value)) for text in texts)) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(base, _SPAN), pa.array(spans, _SPAN)], names=["base", "spans"])

    return find(text)


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; null stays null."""

    @F.arrow_udf("string")
    def replace(texts: pa.Array, found: pa.Array) -> pa.Array:
        masked = []
        for whole, spans in zip(texts.to_pylist(), found.to_pylist()):
            parts, at = [], 0
            for span in spans or ():
                if span["start"] >= at:
                    parts += whole[at:span["start"]], f"<{span['kind']}>"
                at = max(at, span["stop"])
            masked.append(whole if whole is None else "".join(parts) + whole[at:])
        return pa.array(masked, pa.string())

    return replace(text, spans)
