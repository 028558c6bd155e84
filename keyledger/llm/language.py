"""Language identification with one character language model per language.

Each model is an interpolated Kneser-Ney model of letters and word borders,
kept as sorted arrays of n-gram hashes.  A text gets the language whose model
needs the fewest nats per character; texts that even the best model finds far
stranger than held-back training texts are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.llm.texts import mixed, pieces
from keyledger.session import stored

ORDER = 4
BITS = np.uint64(16)
BYTES_AT_ONCE = 300_000
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool)


def part(order: int) -> np.uint64:
    """The bits that the last ``order`` symbols of a packed n-gram take."""
    return np.uint64((1 << 16 * order) - 1)


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every letter, and every border after a letter, packed with the three symbols before it; and its text.

    Letter case is ignored and whatever is no letter counts as a border.
    """
    texts = [t.lower() for t in texts]
    gap = "\n" * (ORDER - 1)
    codes = np.frombuffer((gap + gap.join(texts) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
    letter = letters()[codes]
    symbol = np.where(letter, codes & 0xFFFF, 0).astype(np.uint64)
    packed = symbol[ORDER - 1:].copy()
    for back in range(1, ORDER):
        packed |= symbol[ORDER - 1 - back:-back] << (BITS * np.uint64(back))
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + ORDER - 1
    text = np.minimum(np.repeat(np.arange(len(texts) + 1), [*sizes, 1])[:len(packed)], len(texts) - 1)
    told = letter[ORDER - 1:] | letter[ORDER - 2:-1]
    return packed[told], text[told]


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, gram, n) of each language's packed n-grams."""
    for batch in batches:
        table = batch.to_pandas()
        for lang, texts in table.groupby("lang")["text"]:
            texts = texts.tolist()
            for at in range(0, len(texts), 200):
                grams, n = np.unique(windows(texts[at:at + 200])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(grams.view(np.int64)),
                                                  pa.array(n)], ["lang", "gram", "n"])


@dataclass
class CharacterModel:
    """For each order: sorted n-gram hashes with their discounted shares, and sorted context hashes with what is left."""

    grams: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)

    @classmethod
    def fit(cls, grams: np.ndarray, n: np.ndarray) -> CharacterModel:
        counts = {ORDER: (grams, n)}
        for order in range(ORDER - 1, 0, -1):  # below the top, an n-gram counts once for each symbol seen before it
            counts[order] = np.unique(counts[order + 1][0] & part(order), return_counts=True)
        model = cls()
        for order in range(1, ORDER + 1):
            keys, n = counts[order]
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            context, which, kinds = np.unique(keys >> BITS, return_inverse=True, return_counts=True)
            total = np.bincount(which, weights=n)
            for held, hashes, values in ((model.grams, mixed(keys), (n - discount) / total[which]),
                                         (model.contexts, mixed(context), discount * kinds / total)):
                by = np.argsort(hashes)
                held.append((hashes[by], values[by]))
        return model

    def log_likelihood(self, grams: np.ndarray, symbols: int) -> np.ndarray:
        """Of the last symbol of each packed n-gram after the others; ``symbols`` are equally likely a priori."""
        chance = np.full(len(grams), 1 / symbols)
        for order in range(1, ORDER + 1):
            own = grams & part(order)
            chance = found(*self.grams[order - 1], mixed(own), 0) + found(
                *self.contexts[order - 1], mixed(own >> BITS), 1) * chance
        return np.log(chance)


def found(hashes: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
    return np.where(hashes[at] == wanted, values[at], default)


@dataclass
class LanguageModels:
    """A character model per language, and the nats per character beyond which a text is rejected."""

    models: dict[str, CharacterModel]
    symbols: int
    limit: float = float("inf")

    def judge(self, texts: list[str]) -> pd.DataFrame:
        """Per text: language, score (0 to 1), nats per character, and whether it is accepted."""
        names = list(self.models)
        grams, text = windows(texts)
        kinds, which = np.unique(grams, return_inverse=True)
        size = np.bincount(text, minlength=len(texts))
        nats = np.empty((len(texts), len(names)))
        for i, name in enumerate(names):
            known = self.models[name].log_likelihood(kinds, self.symbols)
            nats[:, i] = -np.bincount(text, weights=known[which], minlength=len(texts)) / np.maximum(size, 1)
        best = nats.argmin(1)
        least = nats[np.arange(len(texts)), best]
        told = size > 0
        return pd.DataFrame({
            "lang": np.where(told, np.array(names, object)[best], UNDETERMINED),
            "score": np.where(told, 1 / np.exp(least[:, None] - nats).sum(1), 0.0),
            "nats": least,
            "accepted": told & (least <= self.limit),
        })


def learn_languages(examples: DataFrame, per_language: int = 3000, spare: float = 1.25) -> LanguageModels:
    """Models from rows of ``id``, ``text`` and ``lang``; rows without text or language teach nothing.

    At most about ``per_language`` texts of each language are read, chosen by a
    hash of ``id``, so the models stay small at any size of the corpus.  One in
    eight is held back: the rejection limit is ``spare`` times the nats per
    character that all but one in a thousand of these stay under.
    """
    examples = examples.select("id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in examples.select("lang").groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModels({}, 1)
    share = F.create_map(*[x for k, n in sizes.items() for x in (F.lit(k), F.lit(min(1.0, per_language / n)))])
    steps = 1_000_000
    place = F.pmod(F.xxhash64(F.lit("language"), "id"), F.lit(steps))
    chosen = stored(examples.where(place < share[F.col("lang")] * steps), "language-examples")
    held_back = F.pmod(F.xxhash64(F.lit("held back"), "id"), F.lit(8)) == 0
    rows = (chosen.where(~held_back).select("lang", "text").mapInArrow(counted, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    if rows.empty:
        return LanguageModels({}, 1)
    symbols = len(np.unique(rows["gram"].to_numpy().view(np.uint64) & part(1))) + 1
    learned = LanguageModels({lang: CharacterModel.fit(*sorted_pairs(own)) for lang, own in rows.groupby("lang")}, symbols)
    nats = chosen.where(held_back).select(judged(F.col("text"), learned).alias("j")).where("j.lang <> 'und'")
    usual = nats.select(F.percentile_approx("j.nats", 0.999, 10_000)).first()[0]
    learned.limit = spare * usual if usual is not None else float("inf")
    return learned


def sorted_pairs(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    grams = rows["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], rows["n"].to_numpy()[order]


def judged(text: Column, learned: LanguageModels) -> Column:
    """A struct (lang, score, nats, accepted) for each text.

    A null text, or one without a letter, has the language ``und``, the score 0
    and is not accepted; so has every text if no language was learned.
    """

    names = ["lang", "score", "nats", "accepted"]

    @F.arrow_udf("lang string, score double, nats double, accepted boolean")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            told = [pd.DataFrame({"lang": "", "score": 0.0, "nats": 0.0, "accepted": False}, index=range(0))]
            for part in pieces(texts, BYTES_AT_ONCE):
                told.append(learned.judge(part.fill_null("").to_pylist()) if learned.models else pd.DataFrame(
                    {"lang": UNDETERMINED, "score": 0.0, "nats": 0.0, "accepted": False}, index=range(len(part))))
            columns = [np.concatenate([t[name].to_numpy() for t in told]) for name in names]
            kinds = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return judge(text)
