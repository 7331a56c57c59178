"""Finding and masking personal data: e-mail and IP addresses, payment card and phone numbers.

Fixed patterns find what is written in the usual form. A linear-chain conditional random field over word
shapes adds what they miss, such as local phone numbers and card numbers with a wrong digit. It is
trained in a moment from the small labelled table below. Only words with a digit or ``@`` can carry a
label, so texts are decoded in short runs of such words, all runs of a batch at once.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quire.llm import textbytes

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # place in KINDS, start, end

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")

# Invented sentences: personal data in braces with its kind, and numbers that are none.
LABELLED = """
write to {email:anna.berg@post.example} today
mail {email:jo_81@mail.example.org} or call {phone:+44 20 7946 0958}
contact {email:info@büro.example} for help
send it to {email:root@localhost} please
reply to {email:müller77@firma.example.com} soon
my address is {email:x99@host} thanks
follow @daily_news on the site
the file a@2 was removed
server {ip:10.0.0.12} is down
ping {ip:192.168.4.250} and {ip:172.16.9.1} again
open {ip:10.20.30.40:8080} in the browser
host {ip:fe80:0:0:0:1a2b:3c4d:5e6f:1} replied
version 2.0.1 was released
version 3.11.4.2003 was released
license version 2.0 applies
licensed under 4.0 terms
see section 3.2.1 for details
card {card:4111 1111 1111 1112} expires soon
paid with {card:5500-0000-0000-0005} yesterday
number {card:4929123456781235} was charged
and {card:9807915762804490} then
the {card:7536784127813050} {card:4845168114407329} both
charge {card:371449635398432} now
with {card:6011000990139425} here
call {phone:(020) 7946 0018} after noon
phone {phone:555-014-7788} is free
tel {phone:030 1234567} in the office
fax {phone:01632 960 983} works
dial {phone:(212) 555-0142} now
call {phone:+1 (415) 555-0199} now
mobile {phone:07700 900461} please
on 2024-05-17 we met
at 12:30 on 3 May 2021
from 1999 to 2004 it grew
about 1,250,000 people came
order 123456 has shipped
token "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" is secret
password=18a0165473c0330cab was set
key = 4e07408562bedb8b60ce05c1decfe3ad16b72230
id 00012 and 00013 are free
chapter 12 of 24
pay 49.99 or 1.299,00 now
room 101 on floor 7
a 4x4 car with 16GB
the 100m run in 9.58 seconds
isbn 978-3-16-148410-0 in print
""".strip().splitlines()


def fixed_spans(text: str) -> list[Span]:
    """The spans of the usual forms, leftmost first and without overlap within a kind, in order of kind."""
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((0, start, free))
        at = text.find("@", max(at + 1, free))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and valid_card(m[0]):
            found.append((2, *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((3, *m.span()))
    return found


def valid_card(number: str) -> bool:
    """13 to 19 digits whose Luhn checksum is right."""
    digits = [int(c) for c in _NOT_DIGIT.sub("", number)][::-1]
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


# Labels: 0 for none, then for each kind one that begins and one that continues a span.
_LABELS = 1 + 2 * len(KINDS)
_PADDED_WORDS = 1 << 15
_MOST_DIGITS = 40  # of the longest addresses
_MARK = re.compile("[0-9@]")
_CORE = re.compile(r"[\w+(]")
_WORD = re.compile(r"\S+")


def core(word: str) -> tuple[int, int]:
    """Where a word begins and ends without the punctuation around it; the same place twice if nothing is left."""
    first = _CORE.search(word)
    begin, end = first.start() if first else len(word), len(word)
    while end > begin and not word[end - 1].isalnum():
        end -= 1
    return begin, end


def shape_features(word: str, before: str, after: str) -> list[str]:
    """Features of a word: its shape, how many digits it has, its marks, and the words beside it."""
    begin, end = core(word)
    word = word[begin:end]
    shape = re.sub("[0-9]+", "9", re.sub("[^\\W\\d_]+", "a", word))
    digits = sum(c.isdigit() for c in word)
    side = lambda w: re.sub("[0-9]+", "9", w.lower().strip(".,:;!?\"'()"))
    return ["bias", f"shape={shape[:12]}", f"digits={min(digits, 20)}", f"long={digits >= 13 and shape == '9'}",
            f"at={'@' in word[1:-1]}", f"dots={min(word.count('.'), 4)}", f"letters={'a' in shape}",
            f"first={word[:1] if word[:1] in '+(@0' else 'x'}", f"before={side(before)}", f"after={side(after)}"]


def marked_runs(text: str) -> Iterator[list[tuple[int, int, str, str]]]:
    """Runs of adjacent words with a digit or ``@``: (start, end, word before, word after) for each word."""
    run: list[tuple[int, int, str, str]] = []
    mark = _MARK.search(text)
    while mark:
        start = _word_start(text, mark.start())
        end = _WORD.match(text, mark.start()).end()
        last = start
        while last and text[last - 1].isspace():
            last -= 1
        if run and run[-1][1] < last:
            yield run
            run = []
        after = _WORD.search(text, end)
        run.append((start, end, text[_word_start(text, last) : last], after[0] if after else ""))
        mark = _MARK.search(text, end)
    if run:
        yield run


def _word_start(text: str, at: int) -> int:
    while at and not text[at - 1].isspace():
        at -= 1
    return at


class ChainModel:
    """A linear-chain conditional random field: weights per feature and label, and between neighbours."""

    def __init__(self, rounds: int = 300):
        runs, labels = [], []
        for line in LABELLED:
            text, spans = _unmark(line)
            for run in marked_runs(text):
                runs.append([shape_features(text[s:e], b, a) for s, e, b, a in run])
                labels.append([_label(spans, s, e) for s, e, _, _ in run])
        self.features = {f: i for i, f in enumerate(sorted({f for run in runs for word in run for f in word}))}
        self.weights = np.zeros((len(self.features) + 1, _LABELS))
        self.steps = np.zeros((_LABELS + 1, _LABELS))  # the last row leads into the first word
        self._fit([np.array([self._numbers(word) for word in run]) for run in runs], labels, rounds)

    def _numbers(self, features: list[str]) -> list[int]:
        """The weight row of each feature of a word; the last row for features without one."""
        return [self.features.get(f, len(self.features)) for f in features]

    def _index(self, runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers as (run, word, feature), padded with the last weight row, and the run lengths."""
        lengths = np.array([len(r) for r in runs])
        index = np.full((len(runs), lengths.max(), runs[0].shape[1]), len(self.features), np.int32)
        for i, run in enumerate(runs):
            index[i, : len(run)] = run
        return index, lengths

    def _fit(self, runs: list, labels: list, rounds: int) -> None:
        """Gradient ascent on the penalised log-likelihood, with forward and backward sums over all runs at once."""
        index, lengths = self._index(runs)
        n, width = index.shape[:2]
        inside = np.arange(width) < lengths[:, None]
        gold = np.zeros((n, width, _LABELS))
        gold_steps = np.zeros_like(self.steps)
        for i, run in enumerate(labels):
            gold[i, np.arange(len(run)), run] = 1
            np.add.at(gold_steps, ([_LABELS, *run[:-1]], run), 1)
        momentum, scale = [0.0, 0.0], [1e-8, 1e-8]
        for _ in range(rounds):
            score = self.weights[index].sum(2)
            ahead = np.zeros((n, width, _LABELS))
            behind = np.zeros((n, width, _LABELS))
            ahead[:, 0] = score[:, 0] + self.steps[-1]
            for j in range(1, width):
                ahead[:, j] = score[:, j] + np.logaddexp.reduce(ahead[:, j - 1, :, None] + self.steps[:-1], axis=1)
            for j in range(width - 2, -1, -1):
                on = np.logaddexp.reduce(self.steps[:-1] + (score[:, j + 1] + behind[:, j + 1])[:, None], axis=2)
                behind[:, j] = np.where(inside[:, j + 1, None], on, 0)
            total = np.logaddexp.reduce(ahead[np.arange(n), lengths - 1], axis=1)
            share = np.exp(ahead + behind - total[:, None, None]) * inside[..., None]
            by_word = np.zeros_like(self.weights)
            np.add.at(by_word, index, np.repeat((gold - share)[:, :, None], index.shape[2], axis=2))
            by_step = gold_steps.copy()
            by_step[-1] -= share[:, 0].sum(0)
            for j in range(1, width):
                pair = ahead[:, j - 1, :, None] + self.steps[:-1] + (score[:, j] + behind[:, j])[:, None]
                by_step[:-1] -= (np.exp(pair - total[:, None, None]) * inside[:, j, None, None]).sum(0)
            for k, (value, slope) in enumerate(((self.weights, by_word), (self.steps, by_step))):
                slope = slope - 0.05 * value
                momentum[k] = 0.9 * momentum[k] + 0.1 * slope
                scale[k] = 0.99 * scale[k] + 0.01 * slope**2
                value += 0.1 * momentum[k] / np.sqrt(scale[k] + 1e-6)
            self.weights[-1] = 0

    def decode(self, runs: list[np.ndarray]) -> list[np.ndarray]:
        """The likeliest labels of each run (Viterbi), for runs of similar length together."""
        out: list = [None] * len(runs)
        order = sorted(range(len(runs)), key=lambda i: len(runs[i]))
        at = 0
        while at < len(order):
            stop = at + 1  # shorter runs are padded to the longest, so few long ones go together
            while stop < len(order) and (stop + 1 - at) * len(runs[order[stop]]) <= _PADDED_WORDS:
                stop += 1
            some, at = order[at:stop], stop
            index, lengths = self._index([runs[i] for i in some])
            best = self.weights[index[:, 0]].sum(1) + self.steps[-1]
            ends, back = [best.argmax(1).astype(np.int8)], []
            for j in range(1, index.shape[1]):
                through = best[:, :, None] + self.steps[:-1]
                back.append(through.argmax(1).astype(np.int8))
                best = through.max(1) + self.weights[index[:, j]].sum(1)
                ends.append(best.argmax(1).astype(np.int8))
            for row, i in enumerate(some):
                path = [int(ends[lengths[row] - 1][row])]
                for j in range(lengths[row] - 2, -1, -1):
                    path.append(int(back[j][row, path[-1]]))
                out[i] = np.array(path[::-1], np.int8)
        return out

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """The spans that the model finds in each text, without tables of numbers that it takes for one long number."""
        runs = [(i, run) for i, text in enumerate(texts) for run in marked_runs(text)]
        found: list[list[Span]] = [[] for _ in texts]
        features = [np.array([self._numbers(shape_features(texts[i][s:e], b, a)) for s, e, b, a in run], np.int32) for i, run in runs]
        for (i, run), path in zip(runs, self.decode(features)):
            open_kind = -1
            for (start, end, _, _), label in zip(run, path.tolist()):
                kind, goes_on = (label - 1) // 2 if label else -1, label and label % 2 == 0
                inner = core(texts[i][start:end]) if kind >= 0 else (0, 0)
                if inner[0] < inner[1]:
                    place = (start + inner[0], start + inner[1])
                    if goes_on and open_kind == kind:
                        found[i][-1] = (kind, found[i][-1][1], place[1])
                    else:
                        found[i].append((kind, *place))
                open_kind = kind
        return [[s for s in spans if s[0] == 0 or sum(map(str.isdigit, text[s[1] : s[2]])) <= _MOST_DIGITS]
                for text, spans in zip(texts, found)]


@functools.cache
def trained_model() -> ChainModel:
    """The model fitted to the labelled table, once per worker process."""
    return ChainModel()


def _unmark(line: str) -> tuple[str, list[Span]]:
    text, spans = "", []
    for part in re.split(r"(\{\w+:[^}]*\})", line):
        if part.startswith("{"):
            kind, _, value = part[1:-1].partition(":")
            spans.append((KINDS.index(kind), len(text), len(text) + len(value)))
            part = value
        text += part
    return text, spans


def _label(spans: list[Span], start: int, end: int) -> int:
    for kind, first, last in spans:
        if start < last and end > first:
            return 1 + 2 * kind + (start > first)
    return 0


def all_spans(texts: list[str], model: ChainModel) -> list[tuple[list[Span], list[Span]]]:
    """Per text the spans of the fixed patterns, and these with those of the model that touch none of them."""
    out = []
    for text, added in zip(texts, model.spans(texts)):
        base = fixed_spans(text)
        more = [s for s in added if not any(s[1] < b[2] and s[2] > b[1] for b in base)]
        out.append((base, sorted(base + more)))
    return out


def span_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its spans: fixed_spans and spans as ``kind:start:end`` lists, and fixed counts by kind.

    Offsets count code points, ends are exclusive, and lists are ordered by kind and start. A NULL text is
    empty. Other columns are kept, unless a result column has their name.
    """
    made = {f"n_{k}": "long" for k in KINDS} | {"fixed_spans": "string", "fixed_sha256": "string", "spans": "string"}
    schema, others = textbytes.carried(docs, made, drop=(text,))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = trained_model()
        for batch in textbytes.row_slices(batches, text):
            found = all_spans([t or "" for t in batch.column(text).to_pylist()], model)
            fixed = [span_text(base) for base, _ in found]
            counts = [pa.array([sum(s[0] == k for s in base) for base, _ in found], pa.int64()) for k in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in others] + counts
                + [pa.array(fixed), pa.array([hashlib.sha256(f.encode()).hexdigest() for f in fixed]),
                   pa.array([span_text(every) for _, every in found])], [*others, *made])

    return docs.mapInArrow(run, schema)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in the text replaced by its kind, as in ``[email]``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = trained_model()
        for batch in textbytes.row_slices(batches, text):
            texts = batch.column(text).to_pylist()
            found = all_spans([t or "" for t in texts], model)
            masked = pa.array([_mask(t, spans) if spans else t for t, (_, spans) in zip(texts, found)], pa.string())
            yield batch.set_column(batch.schema.get_field_index(text), text, masked)

    return docs.mapInArrow(run, docs.schema)


def _mask(text: str, spans: list[Span]) -> str:
    parts, done = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]
