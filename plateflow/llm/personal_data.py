"""Personal data in texts: exact patterns, and a character-level tagger for other spellings.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers as they are
usually written. A bidirectional LSTM with CRF transitions reads every text as well and adds
what the patterns do not cover, such as national phone numbers. It is small and trained here, in
numpy, on text of the corpus with labelled spans put in. It reads texts in overlapping windows;
where windows overlap, the one that sees more context on both sides decides.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plateflow.llm import tables

KINDS = ("email", "ip", "card", "phone")
SCHEMA = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
          "spans string, n_added long")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A number is tried from its first digit only: from a later one it would end the same way.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """The check digit of card numbers."""
    total = sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses found from their ``@``, so that long runs of letters cost one pass."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` by kind and start."""
    found = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m.group().split(".")]
        if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m.group()) <= 15]
    return found


# --- the tagger -------------------------------------------------------------------------------

#: Characters that the tagger tells apart; all others are a letter, a capital or a mark.
_MARKS = " \n.@-+()/:_%=\""
N_CLASSES, HIDDEN, TAGS = len(_MARKS) + 5, 8, 1 + len(KINDS)
#: Window length, and the context on either side that another window decides.
WINDOW, CONTEXT = 160, 16
SLAB = 2048


def _class_table() -> np.ndarray:
    table = np.full(0x250, 0, np.uint8)  # lower-case and other letters
    for i in range(0x250):
        c = chr(i)
        if c in _MARKS:
            table[i] = 5 + _MARKS.index(c)
        elif i < 128 and not c.isalpha():
            table[i] = 2 if c.isdigit() else 3
        elif c.isupper():
            table[i] = 1
    return table


_CLASSES = _class_table()


def classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _CLASSES[np.minimum(points, len(_CLASSES) - 1)]


class Tagger:
    """Bidirectional LSTM with a CRF on top, for windows as columns of ``x[time, window]``.

    Parameters by name: ``in``, ``up`` and ``out`` of each direction, ``move`` between tags.
    """

    def __init__(self, seed: int = 0):
        r = np.random.default_rng(seed)
        self.p = {"move": np.zeros((TAGS, TAGS), np.float32)}
        for d in "fb":
            self.p["in" + d] = r.normal(0, 0.5, (N_CLASSES, 4 * HIDDEN)).astype(np.float32)
            self.p["up" + d] = r.normal(0, 0.3, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
            self.p["out" + d] = r.normal(0, 0.3, (HIDDEN, TAGS)).astype(np.float32)
            self.p["in" + d][:, HIDDEN:2 * HIDDEN] += 1  # remember by default

    def _run(self, x: np.ndarray, d: str, kept: list | None = None) -> np.ndarray:
        """Scores of one direction. Gates are i, f, o and the candidate; a logistic gate is
        computed as a hyperbolic tangent of half its input."""
        scale = np.repeat(np.float32([0.5, 0.5, 0.5, 1]), HIDDEN)
        table, up, out = self.p["in" + d] * scale, self.p["up" + d] * scale, self.p["out" + d]
        n = x.shape[1]
        h = c = np.zeros((n, HIDDEN), np.float32)
        scores = np.empty((len(x), n, TAGS), np.float32)
        for t in range(len(x)) if d == "f" else range(len(x) - 1, -1, -1):
            z = table.take(x[t], 0)
            z += h @ up
            np.tanh(z, out=z)
            gates = z[:, :3 * HIDDEN]
            gates *= 0.5
            gates += 0.5
            before = h, c
            c = gates[:, HIDDEN:2 * HIDDEN] * c + gates[:, :HIDDEN] * z[:, 3 * HIDDEN:]
            bent = np.tanh(c)
            h = gates[:, 2 * HIDDEN:] * bent
            np.matmul(h, out, out=scores[t])
            if kept is not None:
                kept.append((t, z, *before, bent, h))
        return scores

    def scores(self, x: np.ndarray) -> np.ndarray:
        return self._run(x, "f") + self._run(x, "b")

    def decode(self, x: np.ndarray) -> np.ndarray:
        """Best tags of each window. If no tag beats 0 anywhere even with the best transitions
        on either side, the best path is all 0 and needs no search."""
        scores, move = self.scores(x), self.p["move"]
        tags = np.zeros(x.shape, np.uint8)
        gain = 2 * max(0.0, float((move - move[0, 0]).max()))
        busy = np.flatnonzero((scores[:, :, 1:].max(2) - scores[:, :, 0] + gain > 0).any(0))
        if len(busy):
            s = scores[:, busy]
            best, back = s[0], np.zeros(s.shape, np.uint8)
            for t in range(1, len(s)):
                way = best[:, :, None] + move
                back[t] = way.argmax(1)
                best = way.max(1) + s[t]
            at, every = best.argmax(1), np.arange(len(busy))
            for t in range(len(s) - 1, -1, -1):
                tags[t, busy] = at
                at = back[t, every, at]
        return tags

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Negative log-likelihood for each character, and its gradients."""
        kept: dict[str, list] = {"f": [], "b": []}
        s = self._run(x, "f", kept["f"]) + self._run(x, "b", kept["b"])
        move, (steps, n, _) = self.p["move"], s.shape
        every = np.arange(n)

        def total(v: np.ndarray, axis: int) -> np.ndarray:
            top = v.max(axis, keepdims=True)
            return np.log(np.exp(v - top).sum(axis)) + top.squeeze(axis)

        ahead, behind = np.empty_like(s), np.zeros_like(s)
        ahead[0] = s[0]
        for t in range(1, steps):
            ahead[t] = total(ahead[t - 1][:, :, None] + move, 1) + s[t]
        for t in range(steps - 2, -1, -1):
            behind[t] = total((s[t + 1] + behind[t + 1])[:, None, :] + move, 2)
        whole = total(ahead[-1], 1)
        slope = np.exp(ahead + behind - whole[None, :, None])
        both = np.exp(ahead[:-1, :, :, None] + move + (s[1:] + behind[1:])[:, :, None, :] - whole[None, :, None, None])
        g = {"move": both.sum((0, 1))}
        np.subtract.at(g["move"], (y[:-1], y[1:]), 1)
        loss = whole.sum() - s[np.arange(steps)[:, None], every, y].sum() - move[y[:-1], y[1:]].sum()
        slope[np.arange(steps)[:, None], every, y] -= 1

        for d in "fb":
            up, out = self.p["up" + d], self.p["out" + d]
            g["in" + d], g["up" + d], g["out" + d] = (np.zeros_like(self.p[k + d]) for k in ("in", "up", "out"))
            dh = dc = np.zeros((n, HIDDEN), np.float32)
            for t, z, h0, c0, bent, h in reversed(kept[d]):
                i, f, o, new = (z[:, k * HIDDEN:(k + 1) * HIDDEN] for k in range(4))
                g["out" + d] += h.T @ slope[t]
                dh = dh + slope[t] @ out.T
                dc = dc + dh * o * (1 - bent * bent)
                dz = np.concatenate([dc * new * i * (1 - i), dc * c0 * f * (1 - f), dh * bent * o * (1 - o),
                                     dc * i * (1 - new * new)], 1)
                g["up" + d] += h0.T @ dz
                g["in" + d] += np.eye(N_CLASSES, dtype=np.float32)[x[t]].T @ dz
                dh, dc = dz @ up.T, dc * f
        return float(loss) / y.size, {k: v / y.size for k, v in g.items()}

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = 400, batch: int = 128, rate: float = 0.02,
              seed: int = 0) -> float:
        """Adam over random batches of the columns; returns the last batches' mean loss."""
        r = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        losses = []
        for step in range(1, steps + 1):
            chosen = r.integers(0, x.shape[1], batch)
            loss, g = self.gradients(x[:, chosen], y[:, chosen])
            losses.append(loss)
            for k, v in g.items():
                first[k] += 0.1 * (v - first[k])
                second[k] += 0.01 * (v * v - second[k])
                self.p[k] -= (rate * (1 - step / (steps + 1)) * first[k] / (1 - 0.9 ** step)
                              / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
        return float(np.mean(losses[-20:]))

    def tag(self, x: np.ndarray) -> np.ndarray:
        """Tags of a long run of characters, from overlapping windows."""
        inner = WINDOW - 2 * CONTEXT
        n = -(-len(x) // inner)
        padded = np.full(n * inner + 2 * CONTEXT, 5 + _MARKS.index("\n"), np.uint8)
        padded[CONTEXT:CONTEXT + len(x)] = x
        windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::inner]
        tags = [self.decode(np.ascontiguousarray(windows[i:i + SLAB].T))[CONTEXT:-CONTEXT].T.reshape(-1)
                for i in range(0, n, SLAB)]
        return np.concatenate([*tags, np.zeros(0, np.uint8)])[:len(x)]


def made_up_span(kind: str, r: random.Random) -> str:
    """A random span of a kind in one of the spellings people use; none is anyone's data."""
    def digits(n: int) -> str:
        return "".join(r.choice("0123456789") for _ in range(n))

    def word(n: int) -> str:
        return "".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(r.randint(2, n)))

    if kind == "email":
        name = r.choice([word(9), f"{word(7)}.{word(8)}", f"{word(8)}{digits(2)}", f"{word(8)}.{digits(2)}"])
        return f"{name}{r.choice(['@', '@', ' @ '])}{word(9)}{r.choice(['.', '.' + word(6) + '.'])}{word(3)}"
    if kind == "ip":
        return ".".join(str(r.randrange(256)) for _ in range(4))
    if kind == "card":
        return r.choice(["", " ", "-", "."]).join(digits(4) for _ in range(4))
    a, b, c = digits(3), digits(3), digits(4)
    return r.choice([f"+{digits(1)} ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"+{digits(2)} {a} {b} {c}"])


def labelled_windows(texts: list[str], n: int = 6000, length: int = 64, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows ``x, y`` of the texts; in two thirds a made-up span of known kind stands."""
    r = random.Random(seed)
    xs, ys = [], []
    for i in range(n):
        text = r.choice(texts) if texts else ""
        at = r.randrange(max(1, len(text)))
        text = text[at:at + length].ljust(length)
        x, y = classes(text), np.zeros(length, np.int64)
        if i % 3:
            tag = 1 + r.randrange(len(KINDS))
            span = made_up_span(KINDS[tag - 1], r)
            before = text[:r.randrange(length - 8)].rpartition(" ")[0]
            x = classes((before + " " + span + r.choice([" ", ". ", ", "]) + text)[:length])
            y[len(before) + 1:len(before) + 1 + len(span)] = tag
        elif any(kind for kind in base_spans(text)):
            continue  # holds a span without a label
        xs.append(x)
        ys.append(y)
    return np.stack(xs, 1), np.stack(ys, 1)


def _plausible(kind: str, span: str) -> bool:
    """Whether a tagged span can be of its kind: keys and serial numbers look alike to the
    tagger, but hold letters or fail the check digit."""
    digits = re.sub("[^0-9]", "", span)
    if kind == "email":
        return bool(re.fullmatch(r"[^\s@]+ ?@ ?[^\s@]+\.[^\s@]+", span))
    if kind == "card":
        return bool(re.fullmatch(r"[0-9][0-9 .-]+[0-9]", span)) and 13 <= len(digits) <= 19 and luhn(digits)
    return (kind == "phone" and bool(re.fullmatch(r"[+(]?[0-9][0-9 ().-]+[0-9]", span))
            and 10 <= len(digits) <= 15 and digits != span)


def added_spans(text: str, tags: np.ndarray, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Tagged spans that hold what their kind needs and overlap no span of the patterns."""
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    found = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if tags[a] and not any(s < b and a < e for _, s, e in base):
            span = text[a:b]
            a, b = a + len(span) - len(span.lstrip(" .,")), b - len(span) + len(span.rstrip(" .,"))
            if _plausible(KINDS[tags[a] - 1] if a < b else "email", text[a:b]):
                found.append((KINDS[tags[a] - 1], a, b))
    return found


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def find_personal_data(docs: DataFrame, sample_rows: int = 2000, seed: int = 0) -> DataFrame:
    """Spans of personal data in each row of ``docs``: ``n_email, n_ip, n_card, n_phone`` and
    ``base_sha256`` for those of the patterns, ``spans`` with those of the tagger as well
    (``kind:start:end`` in code points, end exclusive), ``n_added`` for the latter.

    The tagger is trained on a stretch of text of at most ``sample_rows`` documents. Empty texts have no
    spans.
    """
    docs = tables.texts(docs)
    chosen = tables.bounded_sample(docs.select("doc_id"), sample_rows, seed)
    stretch = "substring(text, 1 + cast(pmod(xxhash64(doc_id), greatest(1, length(text) - 2000)) as int), 2000)"
    sample = [r[0] for r in docs.join(chosen, "doc_id", "left_semi").selectExpr(stretch).collect()]
    tagger = Tagger(seed)
    tagger.train(*labelled_windows(sorted(filter(None, sample)), seed=seed), seed=seed)
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                texts = part.column("text").to_pylist()
                codes = [np.append(classes(t), np.uint8(5 + _MARKS.index("\n"))) for t in texts]
                tags = np.split(shared.value.tag(np.concatenate(codes)), np.cumsum([len(c) for c in codes])[:-1])
                rows = []
                for text, own in zip(texts, tags):
                    base = base_spans(text)
                    added = added_spans(text, own[:-1], base) if own.any() else []
                    count = [sum(s[0] == kind for s in base) for kind in KINDS]
                    rows.append((*count, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(base + added), len(added)))
                types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                    [c.split()[0] for c in SCHEMA.split(", ")])

    return docs.mapInArrow(run, SCHEMA)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(tables.documents(spark, tables_dir))
