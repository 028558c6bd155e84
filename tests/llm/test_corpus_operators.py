"""Every corpus operator against brute force, an exact round trip or held-out accuracy, on small rows made here.

Most tables include nulls, empty texts, repeated rows, one long text and extra
columns named like the operators' own.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from keyledger.llm import (bpe, classifier, components, language, mixing, neighbours, ngram_lm, quality_rules, queries,
                           simhash, templates)

SYLLABLES = {"xx": "ka lo mi ren tu vas".split(), "yy": "böt sché ünd örl ig zwo".split()}


def prose(lang: str, words: int, seed: int) -> str:
    """Made-up words of one of two made-up languages."""
    own = random.Random(seed)
    return " ".join("".join(own.choices(SYLLABLES[lang], k=own.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    made = [prose("xx" if i % 2 else "yy", 5 + i, i) for i in range(60)]
    odd = [None, "", " \t\n", "One", "A b", "<|endoftext|> x", "a\n\nb  c\u00a0d \x1c e", "ß😀日本語 12,5!!", "x" * 5000, "na " * 3000]
    return made + odd + made[:5]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if t is None else "xx" if i % 2 else "yy", f"s{i % 3}" if i % 7 else None, "clash", -1)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "id long, text string, lang string, source string, words string, size int")


def test_encoding_equals_the_library_and_decodes_exactly(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    shared = bpe.share_vocabulary(spark, path)
    ids = docs.select("id", "text", bpe.encoded(F.col("text"), shared).alias("ids"))
    for row in ids.withColumn("back", bpe.decoded(F.col("ids"), shared)).collect():
        expected = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == expected
        assert row["back"] == (row["text"] or "")


def test_encoding_hands_back_a_large_batch_in_pieces(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        shared = SimpleNamespace(value=file.read())
    monkeypatch.setattr(F, "arrow_udf", lambda kind: lambda function: lambda column: function)
    texts = [prose("xx", 20_000, seed) for seed in range(20)] + [None, ""]
    most = bpe.AT_ONCE + max(len(t or "") for t in texts)
    assert sum(len(t or "") for t in texts) > 3 * most
    trips = list(bpe.round_trip(None, shared)(iter([pa.array(texts), pa.array([], pa.string())])))
    ids = list(bpe.encoded(None, shared)(iter([pa.array(texts)])))
    back = list(bpe.decoded(None, shared)(iter(ids)))
    for parts in ([t.field("text") for t in trips], back):
        assert [t for part in parts for t in part.to_pylist()] == [t or "" for t in texts]
        assert max(sum(map(len, part.to_pylist())) for part in parts) <= most
    assert [i for t in trips for i in t.field("ids").to_pylist()] == [i for part in ids for i in part.to_pylist()]
    assert len(ids) > 3


def test_long_words_merge_like_short_ones():
    own = bpe.Vocabulary(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read())
    words = [prose("yy", 1, i).encode() for i in range(300)] + [b"a" * n for n in range(1, 40)]
    assert own.merged_together(words) == [own.merged_alone(w) for w in words]


def expected_print(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicates_equal_all_pairs(docs, texts):
    prints = [expected_print(t) for t in texts]
    ids = least = list(range(len(texts)))
    for _ in ids:
        least = [min(least[j] for j in ids if (prints[i] ^ prints[j]).bit_count() <= 2) for i in ids]
    found = {r["id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert [found[i]["print"] & (1 << 64) - 1 for i in range(len(texts))] == prints
    assert [found[i]["component"] for i in range(len(texts))] == least


def test_tree_shards_lose_no_pair():
    own = np.random.default_rng(3)
    prints = own.integers(0, 1 << 63, 3000, dtype=np.uint64)
    near = prints[:1500] ^ (np.uint64(1) << own.integers(0, 63, 1500, dtype=np.uint64)) ^ np.uint64(1)
    prints = np.unique(np.concatenate([prints, near]))
    tree = simhash.VantageTree(prints[::5], 4)
    row, shard, guest = tree.shards(prints, 2)
    assert sorted(row[~guest]) == list(range(len(prints)))
    found = set()
    for s in np.unique(shard):
        here, home = row[shard == s], row[(shard == s) & ~guest]
        i, j = np.nonzero(np.bitwise_count(prints[here][:, None] ^ prints[home]) <= 2)
        found |= {frozenset(x) for x in zip(here[i].tolist(), home[j].tolist()) if x[0] != x[1]}
    i, j = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= 2, 1))
    assert found == {frozenset(x) for x in zip(i.tolist(), j.tolist())} and len(found) >= 1400


def test_cells_of_a_shard_lose_no_link():
    own = np.random.default_rng(4)
    prints = own.integers(0, 1 << 63, 3000, dtype=np.uint64)
    near = prints[:1000] ^ (np.uint64(1) << own.integers(0, 63, 1000, dtype=np.uint64))
    star = prints[7] ^ (np.uint64(1) << np.arange(63, dtype=np.uint64))  # all within two bits of each other
    prints = np.unique(np.concatenate([prints, near, star]))
    for guests in (0, 0.5, 1):
        rows = pd.DataFrame({"print": prints.view(np.int64), "guest": own.random(len(prints)) < guests})
        whole, cut = (simhash.shard_links(rows, 2, size) for size in (10_000, 100))
        assert sorted(map(tuple, whole.to_numpy())) == sorted(map(tuple, cut.to_numpy()))
        assert len(cut) > 700 or guests == 1 and not len(cut)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3), (39, 41), (41, 39)]
    found = {r["id"]: r["component"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(8, 40)} | {41: 7}


def test_mix_meets_targets_and_repeats(spark, docs):
    rows = [(i, "w " * (1 + i % 50), ["a", "b", "c", None][min(i % 9, 3)]) for i in range(4000)]
    mixed = mixing.mixed(spark.createDataFrame(rows, "id long, text string, source string"))
    found = {r["id"]: r for r in mixed.collect()}
    size = Counter()
    for _, text, source in rows:
        size[source] += len(text.split())
    order, weights = ["a", "b", "c", None], dict(zip(["a", "b", "c", None], (5, 2, 1, 5)))
    target, free = {}, set(order)
    while free:  # fill by weight, fix what is full, share what it leaves
        rest, total = sum(size.values()) - sum(target.values()), sum(weights[s] for s in free)
        full = {s for s in free if rest * weights[s] / total > 3 * size[s]}
        target |= {s: 3 * size[s] for s in full} or {s: rest * weights[s] / total for s in free}
        free = free - full if full else set()
    taken = Counter()
    for i, text, source in rows:
        row = found[i]
        assert math.isclose(row["target"], target[source]) and row["source_size"] == size[source]
        assert row["size"] == len(text.split()) and row["taken"] % row["size"] == 0 and row["taken"] <= 3 * row["size"]
        taken[source] += row["taken"]
    assert all(abs(taken[s] - target[s]) <= 50 for s in order)
    assert {r["id"]: r for r in mixed.collect()} == found
    assert mixing.mixed(docs).count() == docs.count()


def test_bands_of_the_mix_stay_small_whatever_the_quality(spark):
    """Texts of which a tenth of the words are distinct, beside texts of distinct words."""
    docs = spark.range(40_000).select("id", F.when(F.col("id") % 2 == 0, F.repeat(F.lit("a b "), 10)).otherwise("a b").alias("text"),
                                      F.lit("s").alias("source"))
    key = mixing.random_key(F.col("id"), F.size(mixing.words(F.col("text"))), F.lit(2))
    bands = docs.groupBy(mixing.band(key)).count().toPandas()["count"]
    assert bands.max() < 0.003 * 40_000 and bands.sum() == 40_000


def test_language_of_held_out_texts(spark, docs):
    learned = language.learn_languages(docs.where("id % 3 <> 0"))
    told = docs.select("id", "text", "lang", language.judged(F.col("text"), learned).alias("j")).collect()
    judged = [r for r in told if r["id"] % 3 == 0 and r["id"] < 60]
    assert all(r["j"]["lang"] == r["lang"] and r["j"]["accepted"] for r in judged)
    assert {r["j"]["lang"] for r in told if not re.search(r"[^\W\d_]", r["text"] or "")} == {"und"}
    assert all(0 <= r["j"]["score"] <= 1 for r in told)
    nothing = language.learn_languages(docs.where("false"))
    assert docs.select(language.judged(F.col("text"), nothing)["lang"]).distinct().collect() == [("und",)]


def test_quality_of_held_out_texts(spark, docs):
    rows = [(i, prose("xx", 80, i) if i % 3 else " ".join(w.upper() + "!!" for w in prose("xx", 80, i).split()), int(i % 3 > 0))
            for i in range(400)]
    labelled = spark.createDataFrame(rows, "id long, text string, label int")
    model = classifier.learn_quality(labelled.where("id < 300"))
    told = labelled.where("id >= 300").select("label", classifier.quality_score(F.col("text"), model).alias("p")).collect()
    assert all((r["p"] >= 0.7) == bool(r["label"]) for r in told)
    scores = [r[0] for r in docs.select(classifier.quality_score(F.col("text"), model)).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    unlearned = classifier.learn_quality(labelled.where("false"))
    assert docs.select(classifier.quality_score(F.col("text"), unlearned)).distinct().collect() == [(0.5,)]


def test_word_model_counts_and_probabilities(docs, texts):
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    seen = Counter(w for i, own in enumerate(tokens) if i % 4 for w in own)
    model = ngram_lm.learned_model(docs.where("id % 4 <> 0"))
    assert (model.tokens, model.words) == (seen.total(), len(seen))
    told = docs.select("id", ngram_lm.likelihood(F.col("text"), model).alias("t")).collect()
    for row in told:
        own = tokens[row["id"]]
        base = sum(math.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in own)
        assert (row["t"]["n_tokens"], row["t"]["n_known"]) == (len(own), sum(w in seen for w in own))
        assert math.isclose(row["t"]["base_score"], base, rel_tol=1e-9) and row["t"]["score"] < 0
    # after any words, the chances of all known tokens and of one unknown add up to 1
    known = ngram_lm.tokens_of(pa.array([t for i, t in enumerate(texts) if i % 4], pa.string()))[0] >> ngram_lm.HALF
    last = np.append(np.unique(known), 999).astype(np.uint32)
    for before in ((ngram_lm.SHORT_END, ngram_lm.SHORT_END), known[5:7], (12345, known[5]), (1, 2)):
        runs = np.stack([np.full(len(last), w, np.uint32) for w in before] + [last])
        assert math.isclose(model.chances(runs).sum(), 1, rel_tol=1e-6)


def kneser_ney(texts: list[list[str | None]], order: int):
    """The chance of a run's last word, by plain counting; None ends a text and stands before it."""
    counts = {order: Counter(tuple(([None] * (order - 1) + own)[i:i + order]) for own in texts for i in range(len(own)))}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter()
        for run, n in counts[length + 1].items():
            counts[length][run[1:]] += n if length > 1 and run[1] is None else 1
    lose, after = {}, {}
    for length, held in counts.items():
        n1, n2, n3, n4 = (max(sum(n == i for n in held.values()), 1) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        lose[length] = [0, *(min(max(i - (i + 1) * y * b / a, .1), i) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))]
        for run, n in held.items():
            after.setdefault((length, run[:-1]), []).append(n)

    def chance(run: tuple) -> float:
        if not run:
            return 1 / (len(counts[1]) + 1)
        own, follow = lose[len(run)], after.get((len(run), run[:-1]))
        if not follow:
            return chance(run[1:])
        n = counts[len(run)][run]
        return (n - own[min(n, 3)] + sum(own[min(m, 3)] for m in follow) * chance(run[1:])) / sum(follow)

    return chance


@pytest.mark.parametrize("order", [2, 3, 4])
def test_word_model_equals_plain_counting(docs, texts, order):
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    chance = kneser_ney([own for i, own in enumerate(tokens) if i % 4], order)
    model = ngram_lm.learned_model(docs.where("id % 4 <> 0"), order)
    assert len(model.frequent)  # pairs after frequent words are counted apart
    for row in docs.select("id", ngram_lm.likelihood(F.col("text"), model).alias("t")).collect():
        own = [None] * (order - 1) + tokens[row["id"]]
        expected = sum(math.log10(chance(tuple(own[i:i + order]))) for i in range(len(own) - order + 1))
        assert math.isclose(row["t"]["score"], expected, rel_tol=1e-9)


def test_files_of_last_words_do_not_grow_with_the_tokens(spark, monkeypatch):
    texts = [" ".join(f"w{(i * i + j * j * 7 + i * j) % 23}" for j in range(300)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    monkeypatch.setattr(ngram_lm, "TOKENS_PER_FILE", 600)
    model = ngram_lm.learned_model(docs)
    assert model.last_files == model.word_files < model.files
    tokens = [[*t.encode().split(), None] for t in texts]
    chance = kneser_ney(tokens, 3)
    for row in docs.select("id", ngram_lm.likelihood(F.col("text"), model).alias("t")).collect():
        own = [None, None, *tokens[row["id"]]]
        assert math.isclose(row["t"]["score"], sum(math.log10(chance(tuple(own[i:i + 3]))) for i in range(len(own) - 2)), rel_tol=1e-9)


def test_keys_in_order():
    random = np.random.default_rng(7)
    near = (np.uint64(2**63) + random.integers(0, 500, 3000).astype(np.uint64))  # differ in the lowest bits only
    for keys in (random.integers(0, 2**64, 3000, np.uint64), random.integers(0, 9, 3000).astype(np.uint64), near, near[:1], near[:0]):
        order, ordered = ngram_lm.in_order(keys)
        assert order.tolist() == np.argsort(keys, kind="stable").tolist() and ordered.tolist() == sorted(keys.tolist())


def test_word_model_of_an_empty_table(docs):
    model = ngram_lm.learned_model(docs.where("false"))
    assert model.tokens == 0
    assert docs.select(ngram_lm.likelihood(F.col("text"), model).alias("t")).where("isnan(t.score) or t.score > 0").count() == 0


def measures(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_measures_and_wording(spark, docs, texts):
    found = {r["id"]: r for r in quality_rules.judged(docs, docs.where("id between 20 and 50")).collect()}
    for i, text in enumerate(texts):
        row = found[i]
        own = measures(text)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == own
        assert row["base_failed"] == (own[0] < 20 or 100 * own[4] > 30 * own[0])
    assert all(found[i]["kept"] for i in range(20, 50)) and not found[69]["kept"]
    assert quality_rules.judged(docs.where("false"), docs.where("false")).count() == 0


def test_wording_counts_every_trusted_document(spark):
    docs = spark.range(25_000).select("id", F.concat(F.lit("word"), "id").alias("text"))
    assert set(quality_rules.wording_weights(docs, docs)) == {0.0}  # both models count the same texts
    assert quality_rules.judged(docs, docs).where("ratio <> 0").count() == 0


RULES = [("allow", "com/"), ("block", "shop.com/sale/"), ("allow", "www.shop.com/sale/")]


def page(i: int, body: str) -> str:
    return (f"<html><head><title>t{i}</title><style>p{{}}</style></head><body><nav><a href='/'>Home</a></nav>"
            f"<div class='cookie notice'>We bake</div>{body}<div id='comments'><p>First!</p></div><form>Mail<input></form>"
            f"<footer>&copy; {i}</footer></body></html>")


def test_page_text(spark):
    rows = [(i, "http://a.com/x", page(i, f"<article><h1>T&amp;{i}</h1><p>one<b>two</b>\n three<br>four<aside>no</aside></article>"))
            for i in range(5)]
    rows += [(10 + i, "http://b.com/x", page(i, f"<div class='body'><p>Long text number {i} of this host.<p>More &lt;b&gt;</div>"))
             for i in range(5)]
    rows += [(20, None, None), (21, None, ""), (22, "http://a.com/y", "plain < text"), (23, "http://a.com", page(1, "<article></article>"))]
    pages = spark.createDataFrame(rows, "id long, url string, html string").withColumn("host", F.lit("clash"))
    found = {r["id"]: r["text"] for r in templates.extracted(pages).collect()}
    assert [found[i] for i in range(5)] == [f"T&{i} onetwo three four" for i in range(5)]
    assert [found[10 + i] for i in range(5)] == [f"Long text number {i} of this host. More <b>" for i in range(5)]
    assert [found[i] for i in (20, 21, 22, 23)] == ["", "", "plain < text", ""]
    assert templates.extracted(pages.where("false")).count() == 0


def test_side_names_do_not_hide_what_encloses_the_article():
    article = "<article class='post comments-open'><h1>Title</h1><p>Text</article>"
    for body in (f"<body class='single no-sidebar'>{article}", f"<body class='sidebar'><div class='content has-header'>{article}</div>",
                 f"<div class='widget'>{article}</div><div class='ad'>Buy</div>", f"<form id='page'>{article}</form><form>Mail</form>",
                 "<div class='widget'><h1>Title</h1><div class='entry'>Text</div></div><div class='ad'>Buy</div>",
                 "<main class='search'><h1>Title</h1>Text<div class='share'>Share</div></main>"):
        assert templates.main_text(f"<html class='menu'>{body}</html>") == "Title Text"


def test_page_text_keeps_every_varying_part(spark):
    parts = [(prose("xx", 60, i), prose("yy", 40, i)) for i in range(6)]
    rows = [(i, "http://a.com/x", f"<div><h1>Title {i}</h1><div class='entry'>{a}</div></div>") for i, (a, b) in enumerate(parts)]
    rows += [(10 + i, "http://b.com/x", f"<div class='first'>{a}</div><div class='second'>{b}</div>") for i, (a, b) in enumerate(parts)]
    pages = spark.createDataFrame(rows, "id long, url string, html string")
    found = {r["id"]: r["text"] for r in templates.extracted(pages).collect()}
    for i, (a, b) in enumerate(parts):
        assert (found[i], found[10 + i]) == (f"Title {i} {a}", f"{a} {b}")


def test_texts_that_a_host_repeats_around_its_articles_are_left_out(spark):
    parts = [(prose("xx", 60, i), prose("yy", 40, i)) for i in range(6)]
    rows = [(i, "http://a.com/x", f"<p>Read <b>our</b> terms</p><div><p>{a}</p><p>{b}</div><p>Bye") for i, (a, b) in enumerate(parts)]
    same = " ".join(parts[0])  # one article on every page of a host is no template
    rows += [(10 + i, "http://b.com/x", f"<div><p>{same}</div><p>{i}") for i in range(6)]
    pages = spark.createDataFrame(rows, "id long, url string, html string")
    found = {r["id"]: r["text"] for r in templates.extracted(pages).collect()}
    for i, (a, b) in enumerate(parts):
        assert (found[i], found[10 + i]) == (f"{a} {b}", f"{same} {i}")


def test_neighbours_against_brute_force(spark):
    own = np.random.default_rng(1)
    centres = own.normal(size=(20, 16))
    vectors = (centres[own.integers(0, 20, 6000)] + own.normal(size=(6000, 16)) / 4).astype(np.float32)
    vectors[100:160] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(7000, None), (7020, [0.0] * 16), (7040, [None] + [1.0] * 15), (7060, [math.nan] * 16), (7080, [1.0])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<float>").withColumn("leaf", F.lit(1))
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(table, table.where("id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r)
    assert sorted(found) == list(range(0, 6000, 20))
    exact, hits = vectors.astype(float), []
    for q, own_rows in found.items():
        score = (exact * exact[q]).sum(1)
        score[q] = -np.inf
        best = np.lexsort((np.arange(6000), -score))[:20]
        hits.append(len({r["vec_id"] for r in own_rows} & set(best.tolist())))
        assert [r["rank"] for r in own_rows] == list(range(1, 21))
        assert all(r["score"] == score[r["vec_id"]] for r in own_rows)
        assert own_rows == sorted(own_rows, key=lambda r: (-r["score"], r["vec_id"]))
    assert sum(hits) >= 0.9 * 20 * len(found) and sum(h < 10 for h in hits) <= 0.03 * len(found)
    assert neighbours.nearest_neighbours(table.where("id >= 7000"), table.where("id >= 7000")).count() == 0


def test_queries_visit_leaves_until_these_hold_enough_vectors():
    vectors = np.random.default_rng(2).normal(size=(400, 4))
    tree = neighbours.MeansTree(vectors, 10)
    rows_of = np.bincount(tree.file(vectors), minlength=tree.leaves)
    for query in vectors[:50]:
        leaves = tree.visits(query, 1, rows_of, 60)
        assert rows_of[leaves].sum() >= 60 > rows_of[leaves[:-1]].sum()
        assert leaves == tree.visits(query, len(leaves))
    assert sorted(tree.visits(vectors[0], 1, rows_of, 1000)) == list(range(tree.leaves))


def test_pipeline_keeps_columns_and_digests(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("times", F.lit("clash"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns, name
    assert corpus_pipeline.run(spark, root).where("not exact").count() == 0
    held = queries.token_digests(spark, root).first()
    text = spark.read.parquet(f"{root}/documents.parquet").where(F.col("doc_id") == held["doc_id"]).first()["text"]
    assert held["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_stages_tell_rows_apart_whose_ids_repeat(spark):
    a, b, c, d = (prose("xx", 40, seed) for seed in range(4))
    rows = [(1, a, "s"), (1, a, "s"), (1, b, "s"), (2, b, "s"), (3, c, None), (None, c, "s"), (None, d, None), (None, d, "s"),
            (4, None, "s"), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("row", F.lit("clash"))
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(r["text"] for r in kept.collect()) == Counter([a, b, c, d, None])
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(1, a), (1, b), (3, c), (None, d), (4, None)}
    one_source = docs.withColumn("source", F.lit("s"))  # its target is its size, so each document is taken once
    taken = corpus_pipeline.target_mix(spark, one_source, "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in taken) == Counter((i, t) for i, t, _ in rows if t)
    assert corpus_pipeline.one_of_each_group(spark, docs.where("false"), "").count() == 0
    assert corpus_pipeline.target_mix(spark, docs.where("false"), "").count() == 0


def test_folds_follow_crc32(spark):
    from keyledger.llm.tables import fold
    found = spark.range(50).select("id", fold("id", 7).alias("f")).collect()
    assert all(r["f"] == zlib.crc32(str(r["id"]).encode()) % 7 for r in found)
