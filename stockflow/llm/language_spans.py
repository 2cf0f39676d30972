"""Languages of mixed text: script ranges, word scores and a Viterbi path.

A language is known by how often its words hold each group of three bytes.
For every word, the scripts of its letters leave some languages as candidates,
and each candidate gets the log-likelihood of the word's groups.  The best path
through the words of a text pays ``SWITCH`` for each change of language, which
labels runs of words instead of single words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.sampling import about
from stockflow.llm.words import Block, blocks, portions

#: Log-likelihood that a change of language costs.
SWITCH = 12.0
#: About as many texts are learned from; a larger table is sampled by its key.
TRAINING_ROWS = 20_000
GROUPS = 1 << 16
#: Texts whose words are labelled together.
PART_BYTES = 8_000_000
UNDETERMINED = "und"

#: Scripts by the word that names them in the names of their letters; all others share the last.
SCRIPTS = """LATIN GREEK CYRILLIC ARMENIAN HEBREW ARABIC SYRIAC THAANA DEVANAGARI BENGALI GURMUKHI GUJARATI ORIYA TAMIL
    TELUGU KANNADA MALAYALAM SINHALA THAI LAO TIBETAN MYANMAR GEORGIAN HANGUL ETHIOPIC KHMER MONGOLIAN KANA CJK
    OTHER""".split()
_ALSO = {"HIRAGANA": "KANA", "KATAKANA": "KANA", "KATAKANA-HIRAGANA": "KANA", "IDEOGRAPHIC": "CJK"}
#: A language uses a script that holds this share of its letters.
SCRIPT_SHARE = 0.01

#: The bit of each script number; 0 stands for no letter.
_BIT = np.array([0, *(1 << k for k in range(len(SCRIPTS)))], dtype=np.uint32)
#: Bytes of letters, lower case for A-Z; everything else separates them.
_SYMBOL = np.arange(256, dtype=np.uint32)
_SYMBOL[65:91] += 32
_SYMBOL[:65] = _SYMBOL[91:97] = _SYMBOL[123:128] = 0


@cache
def _letters() -> np.ndarray:
    """For each code point, 1 + the position of its script in ``SCRIPTS``; 0 if it is no letter or vowel sign."""
    number = {name: 1 + k for k, name in enumerate(SCRIPTS)}
    number |= {name: number[script] for name, script in _ALSO.items()}
    out = np.zeros(1 << 21, dtype=np.uint8)
    for start, end in ((0x3400, 0x4DC0), (0x4E00, 0xA000), (0x20000, 0x32400)):
        out[start:end] = number["CJK"]
    out[0xAC00:0xD7A4] = number["HANGUL"]
    for start, end in ((0x41, 0x5B), (0x61, 0x7B), (0xC0, 0x3400), (0xA000, 0xAC00), (0xD7B0, 0xD800),
                       (0xF900, 0xFFE0), (0x10000, 0x20000)):
        for code in range(start, end):
            if unicodedata.category(chr(code))[0] in "LM":
                names = unicodedata.name(chr(code), "OTHER").split()
                if names[0] not in ("COMBINING", "MODIFIER", "VARIATION"):
                    out[code] = next((number[n] for n in names if n in number), number["OTHER"])
    return out


def _scripts(block: Block) -> np.ndarray:
    """For each byte, the script number of the letter that begins there."""
    data, letters = block.data, _letters()
    out = np.where(data < 0x80, letters[:256][data], 0).astype(np.uint8)
    at = np.flatnonzero(data >= 0xC0)
    lead = data[at].astype(np.uint32)
    second, third, fourth = (data.take(at + k, mode="clip").astype(np.uint32) & 0x3F for k in (1, 2, 3))
    two = (lead & 0x1F) << 6 | second
    three = (lead & 0x0F) << 12 | second << 6 | third
    four = (lead & 0x07) << 18 | second << 12 | third << 6 | fourth
    out[at] = letters[np.where(lead < 0xE0, two, np.where(lead < 0xF0, three, four))]
    return out


def _groups(block: Block) -> np.ndarray:
    """For each byte, the number of the group it is the middle of; ``GROUPS`` for a separator."""
    s = _SYMBOL[block.data]
    out = np.full(len(s), GROUPS, dtype=np.uint32)
    mixed = (s[:-2] * np.uint32(961) + s[1:-1]) * np.uint32(1021) + s[2:]
    out[1:-1] = np.where(s[1:-1] > 0, (mixed * np.uint32(2654435769)) >> np.uint32(16), GROUPS)
    return out


@dataclass
class Model:
    """``weights[language, group]`` and a bit mask of each language's scripts."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


def learn(docs: DataFrame, key: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          rows: int = TRAINING_ROWS) -> Model:
    """Count byte groups and scripts of each language over about ``rows`` labelled texts.

    Rows without a text or language are left out; where none remains, no language is known.
    The driver gets one count for each language and group, whatever the
    number of texts.
    """
    labelled = docs.select(F.col(key).alias("key"), F.col(text_col).alias("text"),
                           F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sample = about(labelled, "key", rows).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, at = batch.column("lang").to_pylist(), 0
            for block in blocks(batch.column("text")):
                groups, scripts = _groups(block), _scripts(block)
                for k in range(len(block)):
                    part = slice(block.bounds[k], block.bounds[k + 1])
                    own = seen.setdefault(langs[at + k], np.zeros(GROUPS + 1 + len(SCRIPTS), np.int64))
                    own[:GROUPS + 1] += np.bincount(groups[part], minlength=GROUPS + 1)
                    own[GROUPS + 1:] += np.bincount(scripts[part], minlength=len(_BIT))[1:]
                at += len(block)
        for lang, own in seen.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "feature": at, "n": own[at]})

    counts = (sample.mapInArrow(count, "lang string, feature long, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    if not languages:
        return Model([], np.zeros((0, GROUPS + 1), np.float32), np.zeros(0, np.uint32))
    table = np.zeros((len(languages), GROUPS + 1 + len(SCRIPTS)))
    table[counts["lang"].map(languages.index), counts["feature"]] = counts["n"]
    seen, scripts = table[:, :GROUPS] + 0.05, table[:, GROUPS + 1:]
    weights = np.log(seen / seen.sum(axis=1, keepdims=True))
    weights -= weights.mean(axis=0)
    uses = scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=1, keepdims=True))
    return Model(languages, np.pad(weights, ((0, 0), (0, 1))).astype(np.float32),
                 (uses * _BIT[1:]).sum(axis=1).astype(np.uint32))


def best_path(scores: np.ndarray, first: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The label of every word. ``scores[word, label]``; text k has words first[k] to first[k + 1].

    All texts advance together, one word at a time, longest text first.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    best = np.zeros(len(scores), dtype=np.uint8)
    moved = np.zeros(scores.shape, dtype=bool)
    total = np.zeros((len(order), scores.shape[1]), dtype=np.float32)
    for t, n in enumerate(active):
        at, now = begin[:n] + t, total[:n]
        if t:
            top = now.argmax(axis=1)
            change = now[np.arange(n), top][:, None] - np.float32(switch)
            best[at], moved[at] = top, change > now
            np.maximum(now, change, out=now)
            now -= change
        now += scores[at]
    labels = np.zeros(len(scores), dtype=np.uint8)
    label = total.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        labels[at] = label[:n]
        label[:n] = np.where(moved[at, label[:n]], best[at], label[:n])
    return labels


def detector(model: Model, switch: float = SWITCH):
    """A column function of a text: struct of lang, score and spans.

    ``lang`` is the language with most letters on the best path, ``score``
    their share of all letters, and ``spans`` the runs of one language, from
    the first character of their first word to the last of their last.  A null
    text or one without a letter has language "und", score 0 and no spans.
    Letters of scripts that no learned language uses count for none.  A model
    without languages finds every text undetermined.
    """
    if not model.languages:
        spans = F.array().cast("array<struct<start: bigint, end: bigint, lang: string>>")
        return lambda text: F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), spans.alias("spans"))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])
    names = pa.array(model.languages)
    n_langs = len(model.languages)

    def label(texts: pa.Array) -> pa.Array:
        scores, first, letters, known, starts, ends = [], [np.zeros(1, np.int64)], [], [], [], []
        for block in blocks(texts):
            groups, script = _groups(block), _scripts(block)
            first.append(block.first[1:] + first[-1][-1])
            if not len(block.starts):
                continue
            own = np.stack([np.add.reduceat(w[groups], block.starts) for w in model.weights], axis=1)
            used = np.bitwise_or.reduceat(_BIT[script], block.starts)
            fits = (used[:, None] & model.scripts) > 0
            some = fits.any(axis=1)
            own[~fits & some[:, None]] = -1e4
            own[~some] = 0
            scores.append(own)
            known.append(some)
            letters.append(np.add.reduceat((script > 0).astype(np.int32), block.starts))
            place = np.cumsum((block.data & 0xC0) != 0x80)
            base = place[block.bounds[:-1]] + 1
            text = np.repeat(base, np.diff(block.first))
            starts.append(place[block.starts] - text)
            ends.append(place[block.ends - 1] + 1 - text)
        first = np.concatenate(first)
        n = len(first) - 1
        if not scores:
            scores, known, letters, starts, ends = ([np.zeros((0, n_langs), np.float32)], *[[np.zeros(0, np.int64)]] * 4)
        scores, known, letters, starts, ends = map(np.concatenate, (scores, known, letters, starts, ends))
        labels = best_path(scores, first, switch)
        text = np.repeat(np.arange(n), np.diff(first))
        held = np.bincount(text * n_langs + labels, letters * (known > 0), n * n_langs).reshape(n, n_langs)
        every = np.bincount(text, letters, n)
        lettered = every > 0
        for k in np.flatnonzero(~lettered):  # letters that belong to no script
            lettered[k] = any(map(str.isalpha, texts[int(k)].as_py() or ""))
        top = held.argmax(axis=1)
        score = held[np.arange(n), top] / np.maximum(every, 1)
        lang = pa.array(np.where(lettered, np.array(model.languages, dtype=object)[top], UNDETERMINED), pa.string())
        new = np.ones(len(labels), dtype=bool)
        new[1:] = (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])
        new &= lettered[text]
        begin = np.flatnonzero(new)
        stop = np.append(begin[1:], first[-1]) - 1
        stop = np.minimum(stop, first[text[begin] + 1] - 1)
        offsets = np.searchsorted(text[begin], np.arange(n + 1)).astype(np.int32)
        spans = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
            [pa.array(starts[begin]), pa.array(ends[stop]), names.take(pa.array(labels[begin]))], fields=list(span)))
        return pa.StructArray.from_arrays([lang, pa.array(score), spans], names=["lang", "score", "spans"])

    @F.arrow_udf("lang string, score double, spans array<struct<start: long, end: long, lang: string>>")
    def detect(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([label(part) for part in portions(texts, PART_BYTES)] or [label(texts)])

    return detect
