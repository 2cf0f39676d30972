"""Personal data by patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers that are
written in full.  The field adds tokens that only their surroundings or another
place in the same document give away, such as a phone number repeated without
its prefix.

Nodes of the field are the tokens that hold a digit or an ``@``; all others are
outside any entity.  Neighbouring tokens share a chain potential.  Similar
tokens, wherever they stand, share a skip potential with one common node, so a
token repeated n times costs n edges.  Numbers are similar when they end in the
same digits, addresses when they name the same mailbox.  The common node has the
label of a token that a pattern found.  Loopy message passing over all
documents of a batch then gives every token its label.

The potentials are learned piece by piece, from counts over documents whose
tokens the patterns have labelled, and with them the tokens similar to those.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.sampling import about

KINDS = ("email", "ip", "card", "phone")
#: About as many documents are learned from; a larger table is sampled by its key.
TRAINING_ROWS = 20_000
ROUNDS = 8
#: A token joins an entity when its label is at least this likely.
SURE = 0.9
#: Tokens with fewer digits are never taken for the same number.
SAME_DIGITS = 6
#: Longer numbers are similar when they agree on so many last digits: a prefix may be missing.
LAST_DIGITS = 7
#: Shorter names before an @ are never taken for the same mailbox.
SAME_NAME = 3

Span = tuple[int, int, int]  # number of the kind, start, end

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that fails from its first digit fails from every later one too, so a
# match never begins inside one; this keeps long numbers linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_WITH_NODES = "[0-9@]"
#: Marks before or after a token that belong to the sentence.
_AROUND = "[]{}<>\"'.,;:!?"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """An address can only begin at the run of local characters before an @."""
    done, at = 0, text.find("@")
    while at >= 0:
        part = text[done:at]
        start = done + len(part.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield 0, start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Full e-mail, IP, card and phone spans in code points, by kind and start."""
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in m[0].split("."))):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            found.append((3, *m.span()))
    return found


@dataclass
class Tokens:
    """The nodes of one document. ``label`` is 0 outside pattern spans, else 1 + kind."""

    span: list[tuple[int, int]]
    shape: list[str]
    similar: list[list[str]]
    label: list[int]
    follows: list[bool]


def _shape(token: str) -> str:
    """Classes of characters with capped run lengths; tells a valid card number."""
    digits = _NOT_DIGITS.sub("", token)
    token = token.strip(_AROUND)
    runs = re.sub(r"[0-9]+", lambda m: f"<{min(len(m[0]), 20)}>", re.sub(r"[^\W\d_]+", "a", token))
    return (runs if len(runs) <= 40 else "long") + ("*" if 13 <= len(digits) <= 19 and luhn(digits) else "")


def _similar(token: str) -> list[str]:
    """Keys that the token shares with similar ones: last digits, and the plain name before an @."""
    digits, keys = _NOT_DIGITS.sub("", token), []
    if len(digits) >= SAME_DIGITS:
        keys.append(digits[-LAST_DIGITS:])
    name, at, _ = token.partition("@")
    name = "".join(filter(str.isalnum, name.partition("+")[0])).lower()
    if at and len(name) >= SAME_NAME:
        keys.append(name + "@")
    return keys


def tokenize(text: str, spans: list[Span]) -> Tokens:
    out = Tokens([], [], [], [], [])
    ordered, at, before = sorted(spans, key=lambda s: s[1:]), 0, -1
    for m in _TOKEN.finditer(text):
        start, end = m.span()
        while at < len(ordered) and ordered[at][2] <= start:
            at += 1
        covered = at < len(ordered) and ordered[at][1] < end
        out.span.append((start, end))
        out.shape.append(_shape(m[0]))
        out.similar.append(_similar(m[0]))
        out.label.append(1 + ordered[at][0] if covered else 0)
        out.follows.append(before >= 0 and start - before <= 2 and not text[before:start].strip())
        before = end
    return out


def _known(t: Tokens) -> dict[str, int]:
    """Labels that the patterns give to keys of similar tokens."""
    return {key: label for label, similar in zip(t.label, t.similar) if label for key in similar}


@dataclass
class Field:
    """Log potentials: of a shape for each label, of two neighbours, of two similar tokens."""

    shapes: dict[str, np.ndarray]
    unknown: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _ratio(counts: np.ndarray) -> np.ndarray:
    """How much more often two labels meet than by chance, as a logarithm."""
    joint = counts + counts.T + 0.5
    single = joint.sum(axis=1)
    return np.clip(np.log(joint * single.sum() / np.outer(single, single)), -5, 5)


def learn_field(docs: DataFrame, key: str = "doc_id", text_col: str = "text",
                rows: int = TRAINING_ROWS) -> Field:
    """Potentials from label counts over about ``rows`` texts.

    A table without any number or address gives a field that adds nothing.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    n = len(KINDS) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            column = batch.column("text")
            for text in column.filter(pc.match_substring_regex(column, _WITH_NODES)).to_pylist():
                t, last = tokenize(text, pattern_spans(text)), {}
                known = _known(t)
                labels = [label or next((known[key] for key in similar if key in known), 0)
                          for label, similar in zip(t.label, t.similar)]
                for k, (shape, label, similar) in enumerate(zip(t.shape, labels, t.similar)):
                    seen["shape", shape, label] += 1
                    if t.follows[k]:
                        seen["chain", "", labels[k - 1] * n + label] += 1
                    for key in similar:
                        if key in last:
                            seen["skip", "", last[key] * n + label] += 1
                        last[key] = label
        kind, name, value = zip(*seen) if seen else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(kind, pa.string()), pa.array(name, pa.string()), pa.array(value, pa.int64()),
             pa.array(seen.values(), pa.int64())], ["kind", "name", "value", "n"])

    counts = (about(texts, "key", rows).select("text")
              .mapInArrow(count, "kind string, name string, value long, n long")
              .groupBy("kind", "name", "value").agg(F.sum("n").alias("n")).collect())
    shapes: dict[str, np.ndarray] = {}
    pairs = {"chain": np.zeros(n * n), "skip": np.zeros(n * n)}
    for kind, name, value, many in counts:
        if kind == "shape":
            shapes.setdefault(name, np.full(n, 0.05))[value] += many
        else:
            pairs[kind][value] += many
    every = sum(shapes.values(), np.full(n, 0.05)) + np.eye(n)[0]
    chain, skip = (_ratio(pairs[k].reshape(n, n)) for k in ("chain", "skip"))
    # Similar tokens are one entity, also where too few were seen to teach it.
    skip = np.where(np.eye(n, dtype=bool), 5, np.minimum(skip, 0))
    return Field({s: np.log(c / c.sum()) for s, c in shapes.items()}, np.log(every / every.sum()), chain, skip)


def marginals(own: np.ndarray, edges: np.ndarray, potentials: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Label probabilities of every node by loopy sum-product message passing.

    ``own[node, label]``, ``edges[edge] = (u, v)`` and ``potentials[edge, label
    of u, label of v]`` are logarithms where they are weights.
    """
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    weights = np.concatenate([potentials, potentials.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(edges))
    sent = np.zeros((len(source), own.shape[1]))
    belief = own.copy()
    for _ in range(rounds):
        rest = (belief[source] - sent[back])[:, :, None] + weights
        top = rest.max(axis=1)
        new = top + np.log(np.exp(rest - top[:, None]).sum(axis=1))
        sent = 0.5 * (sent + new - new.max(axis=1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, target, sent)
    chance = np.exp(belief - belief.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def _certain(label: int) -> np.ndarray:
    return np.where(np.arange(len(KINDS) + 1) == label, 0.0, -12.0)


def _field_spans(field: Field, texts: list[str], spans: list[list[Span]]) -> list[list[Span]]:
    """Spans that the field adds to those of the patterns, for each text."""
    own, edges, kinds, where = [], [], [], []
    hubs: list[np.ndarray] = []
    every = [tokenize(t, s) for t, s in zip(texts, spans)]
    first_hub = sum(len(t.span) for t in every)
    for k, t in enumerate(every):
        same: dict[str, int] = {}
        known = _known(t)
        for i, (shape, label, similar) in enumerate(zip(t.shape, t.label, t.similar)):
            at = len(own)
            own.append(field.shapes.get(shape, field.unknown) if not label
                       else _certain(label))
            where.append((k, i))
            if t.follows[i]:
                edges.append((at - 1, at))
                kinds.append(0)
            for key in similar:
                if key not in same:
                    same[key] = first_hub + len(hubs)
                    hubs.append(_certain(known[key]) if key in known else np.zeros(len(KINDS) + 1))
                edges.append((at, same[key]))
                kinds.append(1)
    added: list[list[Span]] = [[] for _ in texts]
    if not edges:
        return added
    pairs = np.array(edges)
    pairs[pairs >= first_hub] += len(own) - first_hub
    chance = marginals(np.array(own + hubs), pairs,
                       np.stack([field.chain, field.skip])[kinds])[:len(own)]
    label = np.where(chance.max(axis=1) >= SURE, chance.argmax(axis=1), 0)
    for node in np.flatnonzero(label):
        k, i = where[node]
        t = every[k]
        if t.label[i]:
            continue
        start, end = t.span[i]
        word = texts[k][start:end]
        start += len(word) - len(word.lstrip(_AROUND))
        end -= len(word) - len(word.rstrip(_AROUND))
        last = added[k][-1] if added[k] else None
        if last and t.follows[i] and last[0] == label[node] - 1 and where[node - 1] == (k, i - 1) \
                and label[node - 1] == label[node] and not t.label[i - 1]:
            added[k][-1] = (last[0], last[1], end)
        else:
            added[k].append((int(label[node]) - 1, start, end))
    return added


_SPANS = "array<struct<kind: int, start: long, end: long>>"


def pii_finder(field: Field):
    """A column function of a text: struct of two span lists, ``base`` and ``added``.

    ``base`` has the pattern spans and ``added`` those of the field, which
    overlap none of them; kinds are positions in ``KINDS``, offsets are code
    points with an exclusive end.  A null or empty text has none.
    """

    @F.arrow_udf(f"base {_SPANS}, added {_SPANS}")
    def find(texts: pa.Array) -> pa.Array:
        some = pc.fill_null(pc.match_substring_regex(texts, _WITH_NODES), False)
        at = np.flatnonzero(np.asarray(some))
        words = texts.filter(some).to_pylist()
        base = [pattern_spans(t) for t in words]
        out = []
        for lists in (base, _field_spans(field, words, base)):
            counts = np.zeros(len(texts) + 1, dtype=np.int32)
            counts[at + 1] = [len(x) for x in lists]
            flat = np.array([s for x in lists for s in x], dtype=np.int64).reshape(-1, 3)
            out.append(pa.ListArray.from_arrays(pa.array(np.cumsum(counts, dtype=np.int32)), pa.StructArray.from_arrays(
                [pa.array(flat[:, 0].astype(np.int32)), pa.array(flat[:, 1]), pa.array(flat[:, 2])],
                names=["kind", "start", "end"])))
        return pa.StructArray.from_arrays(out, names=["base", "added"])

    return find


def masker(field: Field):
    """A column function that replaces every span with its kind in angle brackets; null stays null."""
    find = pii_finder(field).func

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        found, out = find(texts), texts.to_pylist()
        for k, (base, added) in enumerate(zip(found.field("base"), found.field("added"))):
            if not len(base) and not len(added):
                continue
            spans = sorted((s["start"], s["end"], s["kind"]) for s in [*base.as_py(), *added.as_py()])
            parts, done = [], 0
            for start, end, kind in spans:
                if start >= done:
                    parts += [out[k][done:start], f"<{KINDS[kind]}>"]
                done = max(done, end)
            out[k] = "".join([*parts, out[k][done:]])
        return pa.array(out, pa.string())

    return mask


def spans_text(spans: Column, kinds: tuple[str, ...]) -> Column:
    """kind:start:end of every span, joined by commas in their given order."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
