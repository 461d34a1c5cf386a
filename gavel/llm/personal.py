"""Personal data by rules and a linear-chain conditional random field over word shapes.

Addresses and numbers of a person hold digits or an ``@``.  The operator finds
the runs of neighbouring words that do and leaves all other words alone, so its
cost hardly depends on what else a text says.  In each run, rules with checks
find the regular forms.  The random field labels every word of a run from its
shape, its neighbours' shapes and the word before the run, decoded by Viterbi
over many runs at once.  It adds forms that the rules miss if they pass the same
kind of check: phone numbers without a country code, card numbers with dots
between their groups and addresses at domains with accents.

The field is trained on ``EXAMPLES``, a small table labelled by hand, which
also holds what looks alike but is nobody's: dates, order and version numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.textblocks import row_blocks, utf8_parts, words

KINDS = ("email", "ip", "card", "phone")
FEATURES = 1 << 12
NEIGHBOURS = (-1, 0, 1)
STEPS = 120
DOUBT = 1.0                # what a word's score for a kind must gain over having none
WINDOW = 64                # words that are labelled together in a long run
OVERLAP = 20               # words that are read on both sides of them; no number has more parts
DECODED_WORDS = 1 << 14    # words that are decoded at once, about
CONTEXT_BYTES = 24         # last bytes read of the word before a run
SPANS = "array<struct<start:int,place:int,kind:string,end:int,base:boolean>>"

# Text, the personal data in it, and its kind.  All of it is made up.
EXAMPLES = (
    ("call 020 7946 0958 after six", "020 7946 0958", "phone"),
    ("phone (020) 7946 0123", "(020) 7946 0123", "phone"),
    ("or ring (0161) 496 0456 today", "(0161) 496 0456", "phone"),
    ("reach us at 0161 496 0789", "0161 496 0789", "phone"),
    ("call 555-867-5309 now", "555-867-5309", "phone"),
    ("my number is 212-555-0147", "212-555-0147", "phone"),
    ("tel 415.555.0132 ext", "415.555.0132", "phone"),
    ("phone: 303.555.0188", "303.555.0188", "phone"),
    ("call (212) 555-0199", "(212) 555-0199", "phone"),
    ("home (415) 555-0101 or work", "(415) 555-0101", "phone"),
    ("fax (303) 555 0122", "(303) 555 0122", "phone"),
    ("mobile 01 99 00 12 34", "01 99 00 12 34", "phone"),
    ("au 06 39 98 45 67 merci", "06 39 98 45 67", "phone"),
    ("tel 01.99.00.56.78", "01.99.00.56.78", "phone"),
    ("mobile 06.39.98.12.34 svp", "06.39.98.12.34", "phone"),
    ("Telefon 030 23125 014", "030 23125 014", "phone"),
    ("call 0049 30 23125 077", "0049 30 23125 077", "phone"),
    ("call 5558675309", "5558675309", "phone"),
    ("phone 2125550147 and", "2125550147", "phone"),
    ("tel 4155550132", "4155550132", "phone"),
    ("mobile 07700900123", "07700900123", "phone"),
    ("phone 07700900456", "07700900456", "phone"),
    ("call +1 (212) 555-0147", "+1 (212) 555-0147", "phone"),
    ("at +44 20 7946 0958 daily", "+44 20 7946 0958", "phone"),
    ("card 4111.1111.1111.1111 expires", "4111.1111.1111.1111", "card"),
    ("with 5500.0000.0000.0004 on file", "5500.0000.0000.0004", "card"),
    ("visa 4111/1111/1111/1111", "4111/1111/1111/1111", "card"),
    ("paid by 5500/0000/0000/0004", "5500/0000/0000/0004", "card"),
    ("card 4111 1111 1111 1111", "4111 1111 1111 1111", "card"),
    ("card 4111111111111111 ok", "4111111111111111", "card"),
    ("room 12 4111111111111111 due", "4111111111111111", "card"),
    ("12 5500000000000004 due", "5500000000000004", "card"),
    ("charged 4111111111111111 5500000000000004 twice", "4111111111111111 5500000000000004", "card"),
    ("write to anna@müller.example please", "anna@müller.example", "email"),
    ("mail info@café.example", "info@café.example", "email"),
    ("contact j.doe@bücher.example today", "j.doe@bücher.example", "email"),
    ("mail a.b@mail.example.com", "a.b@mail.example.com", "email"),
    ("from 10.0.0.12 on", "10.0.0.12", "ip"),
    ("host 192.168.100.200", "192.168.100.200", "ip"),
    ("on 2024-01-15 and", None, None),
    ("since 15.01.2024 or", None, None),
    ("from 2024-01-15 2024-02-20", None, None),
    ("between 15.01.2024 16.02.2025", None, None),
    ("the years 1914 1918 1939 1945", None, None),
    ("scores 10 12 14 16 18 20", None, None),
    ("row 1 2 3 4 5 6 7 8 9 10", None, None),
    ("7 7 7 7 7 7 7 7 7 7", None, None),
    ("call 1848 1849 1850 1851 1852", None, None),
    ("10001 10002 10003 10004 10005 10006", None, None),
    ("phone 123456 123457 123458 123459", None, None),
    ("values 100 200 300 400", None, None),
    ("sizes 12 345 678 901", None, None),
    ("order 2125550147 was sent", None, None),
    ("invoice 07700900123", None, None),
    ("id 4155550132 in", None, None),
    ("the 5558675309 people", None, None),
    ("number 83726150 of", None, None),
    ("order 123-456-7890", None, None),
    ("part 415.555.0132", None, None),
    ("isbn 978-3-16-148410-0", None, None),
    ("isbn 9783161484100", None, None),
    ("version 10.15.7.1024", None, None),
    ("release 2.10.3 of", None, None),
    ("code 1234-5678-9012", None, None),
    ("ref 1234.5678.9012.3456", None, None),
    ("total 1.234.567.890 dollars", None, None),
    ("at root@localhost and", None, None),
    ("thanks @someone for", None, None),
    ("at 10 @ 25 each", None, None),
)

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGE = ".,;:!?\"'"
# What a whole added span may look like, by the place of its kind.
_ADDED = (re.compile(r"[^@]+@[^@.]+(\.[^@.]+)+"), _IP, re.compile(r"[0-9]([\x20./-]?[0-9])+"),
          re.compile(r"[(+]?[0-9][\x20().0-9-]+[0-9]"))


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(d - 9 * (d > 9) for d in doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def plausible(kind: str, text: str) -> bool:
    """The check that a match of each kind must pass."""
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in text.split("."))
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


def rule_spans(run: str) -> list[tuple[int, int, int]]:
    """(start, place of the kind in ``KINDS``, end) of what the rules find, per kind from the left."""
    return sorted((m.start(), place, m.end())
                  for place, pattern in enumerate((_EMAIL, _IP, _CARD, _PHONE))
                  for m in pattern.finditer(run) if plausible(KINDS[place], m[0]))


def runs(column: pa.Array) -> Iterator[tuple[int, int, str, str]]:
    """(row, first code point, text, word before) of neighbouring words that can be part of personal data.

    Such a word has a digit or an ``@``, or only brackets, dots and dashes, as
    they stand between a number's parts.
    """
    telling, joining = np.zeros(256, np.int32), np.zeros(256, np.int32)
    telling[[*b"0123456789@"]] = 1
    joining[[*b"().-"]] = 1
    data, offsets = utf8_parts(column)
    for a, b in row_blocks(offsets):
        part = data[offsets[a]:offsets[b]]
        inner = offsets[a:b + 1] - offsets[a]
        starts, ends, before = words(part, inner)
        if not len(starts):
            continue
        told = np.add.reduceat(telling[part], starts) > 0
        active = told | (np.add.reduceat(joining[part], starts) == ends - starts)
        row = np.searchsorted(before, np.arange(len(starts)), side="right") - 1
        at = np.flatnonzero(active)
        if not len(at):
            continue
        cuts = np.flatnonzero((np.diff(at) > 1) | (np.diff(row[at]) > 0)) + 1
        points = np.append(0, np.cumsum((part & 0xC0) != 0x80))
        for group in np.split(at, cuts):
            if told[group].any():
                low, high, own = starts[group[0]], ends[group[-1]], int(row[group[0]])
                last = group[0] - 1
                ahead = part[max(starts[last], ends[last] - CONTEXT_BYTES):ends[last]] if last >= before[own] else part[:0]
                yield (a + own, int(points[low] - points[inner[own]]), part[low:high].tobytes().decode(),
                       ahead.tobytes().decode(errors="ignore"))


def _shape(word: str) -> int:
    """Letters become one letter, digits keep their number, other marks stay."""
    plain = re.sub(r"[^\W\d_]+", "a", word.strip(_EDGE))
    return crc32(re.sub(r"\d", "0", plain).encode()) % (FEATURES - 1) + 1


def _features(run: str, places: list[tuple[int, int]], before: str) -> list[int]:
    """The word before a run, then the shapes of the run's words."""
    context = crc32(b"before " + before.strip(_EDGE).lower().encode()) % (FEATURES - 1) + 1
    return [context, *(_shape(run[a:b]) for a, b in places)]


def _places(run: str) -> list[tuple[int, int]]:
    return [m.span() for m in _WORD.finditer(run)]


@dataclass(frozen=True)
class ShapeField:
    """Weights by (neighbour, shape, label), and transitions by (label, next label)."""

    shapes: np.ndarray
    steps: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """(run, word, label) scores of padded runs; words beyond a run's end have no kind."""
        padded = np.pad(features, ((0, 0), (1, 1)))
        n = features.shape[1]
        out = sum(self.shapes[i, padded[:, 1 + by:1 + by + n]] for i, by in enumerate(NEIGHBOURS))
        out[..., 1:] -= DOUBT
        out[features == 0, 1:] = -1e9
        return out

    def decode(self, features: np.ndarray) -> np.ndarray:
        """Best labels of padded runs.  A run starts and ends beside words without a kind."""
        score = self.scores(features)
        best, back = score[:, 0] + self.steps[0], []
        for at in range(1, score.shape[1]):
            ways = best[:, :, None] + self.steps
            back.append(ways.argmax(1))
            best = ways.max(1) + score[:, at]
        label = (best + self.steps[:, 0]).argmax(1)
        out = [label]
        for ways in reversed(back):
            label = ways[np.arange(len(label)), label]
            out.append(label)
        return np.stack(out[::-1], 1)


    def label(self, runs: list[list[int]]) -> list[np.ndarray]:
        """Best labels of runs of any length; long ones are decoded in overlapping windows."""
        out = [np.zeros(len(run), np.int8) for run in runs]
        windows = sorted((min(len(run), at + WINDOW + OVERLAP) - max(0, at - OVERLAP), i, at)
                         for i, run in enumerate(runs) for at in range(0, len(run), WINDOW))
        many = DECODED_WORDS // (WINDOW + 2 * OVERLAP)
        for low in range(0, len(windows), many):
            part = windows[low:low + many]
            found = self.decode(_padded([runs[i][max(0, at - OVERLAP):at + WINDOW + OVERLAP] for _, i, at in part]))
            for (n, i, at), labels in zip(part, found):
                skip = min(at, OVERLAP)
                out[i][at:at + WINDOW] = labels[skip:min(n, skip + WINDOW)]
        return out


def _padded(features: list[list[int]]) -> np.ndarray:
    out = np.zeros((len(features), max(map(len, features))), np.int64)
    for row, values in enumerate(features):
        out[row, :len(values)] = values
    return out


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis)) + top.squeeze(axis)


def train(features: list[list[int]], labels: list[list[int]]) -> ShapeField:
    """Fit by likelihood: forward and backward sums, adaptive steps."""
    size = len(KINDS) + 1
    field = ShapeField(np.zeros((len(NEIGHBOURS), FEATURES, size)), np.zeros((size, size)))
    if not features:
        field.shapes[:, :, 0] = 1.0
        return field
    x, y = _padded(features), _padded(labels)
    padded, n = np.pad(x, ((0, 0), (1, 1))), x.shape[1]
    chain = np.pad(y, ((0, 0), (1, 1)))
    paid = [np.full(p.shape, 1e-6) for p in (field.shapes, field.steps)]
    for _ in range(STEPS):
        score = field.scores(x)
        ahead = [score[:, 0] + field.steps[0]]
        for at in range(1, n):
            ahead.append(_log_sum(ahead[-1][:, :, None] + field.steps, 1) + score[:, at])
        behind = [np.broadcast_to(field.steps[:, 0], ahead[0].shape)]
        for at in range(n - 1, 0, -1):
            behind.append(_log_sum(field.steps + (behind[-1] + score[:, at])[:, None, :], 2))
        behind.reverse()
        total = _log_sum(ahead[-1] + behind[-1], 1)
        pull, turn = 1e-3 * field.shapes, 1e-3 * field.steps
        for at in range(n):
            gap = np.exp(ahead[at] + behind[at] - total[:, None])
            gap[np.arange(len(x)), y[:, at]] -= 1
            gap *= (x[:, at] > 0)[:, None]
            for i, by in enumerate(NEIGHBOURS):
                np.add.at(pull[i], padded[:, 1 + at + by], gap)
            if at:
                ways = np.exp(ahead[at - 1][:, :, None] + field.steps
                              + (score[:, at] + behind[at])[:, None, :] - total[:, None, None])
                turn += ways.sum(0)
        np.subtract.at(turn, (chain[:, 1:-2], chain[:, 2:-1]), 1)
        for value, slope, sum_ in zip((field.shapes, field.steps), (pull, turn), paid):
            sum_ += slope ** 2
            value -= 0.5 * slope / np.sqrt(sum_)
    return field


def fit_field(examples: Iterable[tuple[str, str | None, str | None]] = EXAMPLES) -> ShapeField:
    """Train on a small labelled table of (text, personal data in it, kind); without any, all words have no kind."""
    features, labels = [], []
    for text, value, kind in examples:
        for _, at, run, before in runs(pa.array([text])):
            places = _places(run)
            start = text.index(value) - at if value else len(run)
            end = start + len(value or "")
            features.append(_features(run, places, before))
            labels.append([0, *(KINDS.index(kind) + 1 if start < b and a < end else 0 for a, b in places)])
    return train(features, labels)


def _added(run: str, places: list[tuple[int, int]], labels: np.ndarray, base: list) -> Iterator[tuple[int, int, int]]:
    """Spans of equally labelled words that are in no rule's span and pass their kind's check.

    If all of them together don't pass, they may be card numbers in a row, which their check digits tell apart.
    """
    if not labels.any():
        return
    taken = bytearray(len(run))
    for start, _, end in base:
        taken[start:end] = b"\1" * (end - start)
    labels = np.where([1 in taken[start:end] for start, end in places], 0, labels)

    def passes(first: int, last: int, kind: int) -> tuple[int, int, int] | None:
        start, end = places[first][0], places[last - 1][1]
        text = run[start:end]
        start += len(text) - len(text.lstrip(_EDGE))
        end -= len(text) - len(text.rstrip(_EDGE))
        text = run[start:end]
        right = _ADDED[kind].fullmatch(text) and plausible(KINDS[kind], text)
        return (start, kind, end) if right else None

    cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(places)]
    for first, last in zip(cuts, cuts[1:]):
        kind = int(labels[first]) - 1
        if kind < 0:
            continue
        if last - first <= OVERLAP and (span := passes(first, last, kind)):
            yield span
            continue
        while KINDS[kind] == "card" and first < last:
            ends = range(first + 1, min(last, first + OVERLAP) + 1)
            to, span = next(((to, span) for to in ends if (span := passes(first, to, kind))), (first + 1, None))
            if span:
                yield span
            first = to


def _spans(texts: pa.Array, field: ShapeField) -> Iterator[tuple[int, int, int, int, bool]]:
    """(row, start, place of the kind, end, whether a rule found it), in no order."""
    held: list[tuple] = []
    size = 0

    def found() -> Iterator[tuple[int, int, int, int, bool]]:
        labels = field.label([_features(run, places, before) for _, _, run, before, places in held])
        for (row, at, run, _, places), own in zip(held, labels):
            base = rule_spans(run)
            yield from ((row, at + s, k, at + e, True) for s, k, e in base)
            yield from ((row, at + s, k, at + e, False) for s, k, e in _added(run, places, own[1:], base))

    for row, at, run, before in runs(texts):
        held.append((row, at, run, before, _places(run)))
        size += len(held[-1][-1])
        if size >= DECODED_WORDS:
            yield from found()
            held, size = [], 0
    yield from found()


def find_personal(docs: DataFrame, field: ShapeField) -> DataFrame:
    """(doc_id, spans) of every row of ``docs`` (doc_id, text).

    Spans are in code points, the end exclusive, sorted by start and kind;
    ``base`` marks those of the rules.  A null or empty text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    span = pa.struct([("start", pa.int32()), ("place", pa.int32()), ("kind", pa.string()),
                      ("end", pa.int32()), ("base", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[] for _ in range(batch.num_rows)]
            for row, start, place, end, base in _spans(batch.column(0), shared.value):
                out[row].append((start, place, KINDS[place], end, base))
            rows = [[dict(zip(("start", "place", "kind", "end", "base"), s)) for s in sorted(r)] for r in out]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, pa.list_(span))], ["doc_id", "spans"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("text", "doc_id").mapInArrow(find, f"doc_id {kind}, spans {SPANS}")


def mask_personal(docs: DataFrame, field: ShapeField) -> DataFrame:
    """``docs`` with the same columns; each span in ``text`` is replaced by its kind in brackets."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    place = docs.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans: dict[int, list] = {}
            for row, start, kind, end, _ in _spans(batch.column(place), shared.value):
                spans.setdefault(row, []).append((start, end, KINDS[kind]))
            texts = batch.column(place).to_pylist()
            for row, found in spans.items():
                text, parts, done = texts[row], [], 0
                for start, end, kind in sorted(found):
                    if start >= done:
                        parts += [text[done:start], f"[{kind}]"]
                    done = max(done, end)
                texts[row] = "".join([*parts, text[done:]])
            columns = list(batch.columns)
            columns[place] = pa.array(texts, batch.column(place).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(mask, docs.schema)
