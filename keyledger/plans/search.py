"""Full-text search over the indexed posts, ranked by BM25."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.functions import json as J
from keyledger.plans import posts
from keyledger.session import stored
from keyledger.sources.topics import read_table

# How soon repeats of a word stop to count, and how much a document's length counts.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def ranked_documents(documents: DataFrame, words: list[str], best: int = 10) -> DataFrame:
    """Rows (query, rank, id, score): each word's ``best`` documents (id, text), ties by id.

    A word is a run of letters, digits and underscore in any case.  Documents
    without words take no part.
    """

    def times_in_own(word: str) -> Column:
        return F.size(F.filter("own", lambda o: o == word))

    own = F.transform(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{Nd}_]+"), F.lit(0)), F.lower)
    found = documents.select("id", own.alias("own")).select(
        "id", F.size("own").alias("size"),
        *(times_in_own(w).alias(f"times_{i}") for i, w in enumerate(words)))
    found = stored(found.where("size > 0"), "word-counts")
    total = found.agg(F.count("id").alias("n"), F.avg("size").alias("size"),
                      *(F.count_if(F.col(f"times_{i}") > 0).alias(f"with_{i}") for i in range(len(words)))).first()
    told = []
    for i, word in enumerate(words):
        holding = total[f"with_{i}"]
        rarity = F.log(F.lit(1 + (total["n"] - holding + 0.5) / (holding + 0.5)))
        times = F.col(f"times_{i}")
        length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("size") / F.lit(total["size"])
        score = (SATURATION + 1) * rarity * times / (times + SATURATION * length)
        told.append(F.when(times > 0, F.struct(F.lit(word).alias("query"), score.alias("score"))))
    matches = found.select("id", F.explode(F.array_compact(F.array(*told))).alias("match")).select("id", "match.*")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return matches.withColumn("rank", place).where(F.col("rank") <= best).select("query", "rank", "id", "score")


# Entry points -------------------------------------------------------------------------------

def post_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten most relevant indexed posts for each tracked term."""
    index = J.with_parsed(posts.latest_documents(read_table(spark, root, posts.TABLE)), "document")
    texts = index.select("id", J.string_at(F.col("__doc"), "$.text").alias("text")).where("text is not null")
    return ranked_documents(texts, posts.TRACKED_TERMS)


# The same results stated in SQL (DuckDB), which the tests compare with the plans -----------

POST_SEARCH_SQL = posts.INDEX_POSTS_SQL.replace("\nSELECT id,", "\n, latest AS (SELECT id,") + r"""
), words AS (
  SELECT id, list_transform(regexp_extract_all(json_extract_string(document, '$.text'), '[\p{L}\p{Nd}_]+'),
                            lambda w: lower(w)) AS words
  FROM latest WHERE json_type(document, '$.text') = 'VARCHAR'
), docs AS (SELECT id, words, len(words) AS size, avg(len(words)) OVER () AS mean, count(*) OVER () AS n FROM words WHERE len(words) > 0
), found AS (
  SELECT term AS query, id, size, mean, n, len(list_filter(words, lambda w: w = term)) AS f
  FROM docs, unnest(['bitcoin', 'usa', 'politics', 'sport', 'soccer']) AS t(term)
), scored AS (
  SELECT query, id, 2.2 * ln(1 + (n - k + 0.5) / (k + 0.5)) * f / (f + 1.2 * (0.25 + 0.75 * size / mean)) AS score
  FROM (SELECT *, count(*) OVER (PARTITION BY query) AS k FROM found WHERE f > 0)
)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, id) AS INTEGER) AS rank, id, score
FROM scored QUALIFY rank <= 10
"""
