"""Crawled pages as WARC archives, and the index of their captures in global order.

A payload that was stored before is written as a revisit that names the first
record with it.  The archives are written by Spark's text writer with the blank
lines that end a WARC record as separator, so a repeated task replaces its file
and any file system will do.  Each record begins with the id of its crawl, which
no payload can hold because it is made afterwards; the archives are split at it
again when they are read.

The index is an external merge: every archive gives a run of captures sorted by
url key and time.  Ranges of keys then go to one task each, which merges its
slices of all runs through a loser tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.time import utc_text
from keyledger.llm.urls import host_of
from keyledger.session import stored

END = "\r\n"
BLANK = END * 2
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SHARD_ROWS = 200_000
CAPTURES = """url_key string, captured timestamp, id long, url string, record_type string, payload_bytes long,
              payload_digest string, refers_to long"""


def opening(crawl: str) -> str:
    """The first two lines of every record of a crawl."""
    return f"WARC/1.1{END}WARC-Warcinfo-ID: <urn:uuid:{crawl}>{END}"


def record_name(id: Column) -> Column:
    return F.concat(F.lit("<urn:x-capture:"), F.coalesce(id.cast("string"), F.lit("")), F.lit(">"))


def lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field without a value is left out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit("")) for name, value in fields))


def url_key(url: Column) -> Column:
    """The url with its host's labels from the top domain down, so that a site's pages lie together; null gives an empty key."""
    host = host_of(url)
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://[^/?#]*(.*)$", 1)
    labels = F.array_join(F.reverse(F.split(host, "\\.")), ",")
    return F.when(host == "", F.coalesce(url, F.lit(""))).otherwise(F.concat(labels, F.lit(")"), rest))


def write_archives(pages: DataFrame, folder: str, crawl: str, least_bytes: int = 100) -> None:
    """Write one record for each of ``pages`` (id, url, payload: string, captured: timestamp) below ``folder``.

    ``crawl`` is a new UUID.  Of records with the same payload of at least
    ``least_bytes`` bytes, the one with the smallest id is a response and the
    others revisit it; all others are responses.  Times are kept to the second.  Rows that repeat the smallest
    id are all responses.  A null payload counts as empty, a null url or time
    leaves out its header, and line ends in a url are escaped.
    """
    payload = F.coalesce("payload", F.lit(""))
    pages = pages.select("id", "url", "captured", payload.alias("payload"), F.octet_length(payload).alias("size"),
                         F.sha2(payload.cast("binary"), 256).alias("digest"))
    repeated = (pages.where(F.col("size") >= least_bytes).groupBy("digest")
                .agg(F.min("id").alias("first"), F.count("digest").alias("times")).where("times > 1").drop("times"))
    pages = pages.join(stored(repeated, "repeated-payloads"), "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("id"), F.col("first").isNotNull())
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.col("size").cast("string"), F.lit(BLANK))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    records = pages.select(F.concat(F.lit(opening(crawl)), lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", record_name(F.col("id"))),
        ("WARC-Date", F.replace(utc_text(F.col("captured"), "Z"), F.lit(" "), F.lit("T"))),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Profile", F.when(revisit, REVISIT)),
        ("WARC-Refers-To", F.when(revisit, record_name(F.col("first")))),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ), F.lit(END), block).alias("value"))
    about = f"software: keyledger{END}format: WARC File Format 1.1{END}"
    info = (f"WARC/1.1{END}WARC-Type: warcinfo{END}WARC-Record-ID: <urn:uuid:{crawl}>{END}"
            f"Content-Type: application/warc-fields{END}Content-Length: {len(about)}{BLANK}{about}")
    records = records.union(pages.sparkSession.createDataFrame([(info,)], "value string").coalesce(1))
    records.write.option("lineSep", BLANK).option("compression", "gzip").text(folder)


def read_archives(spark: SparkSession, folder: str, crawl: str) -> DataFrame:
    """The records of a crawl: id, url, captured, record_type, payload_bytes, payload_digest, refers_to and payload.

    A revisit has no payload of its own (null); its size and digest are those of
    the payload it refers to.  A record that is not as long as it says stops the
    reading.
    """
    texts = spark.read.option("lineSep", opening(crawl)).text(folder)
    parts = texts.where("value like 'WARC-Type: re%'").select(F.split("value", BLANK, 3).alias("part"))
    head, http, rest = (F.col("part")[i] for i in range(3))

    def field(name: str, of: Column = head) -> Column:
        return F.nullif(F.regexp_extract(of, f"(?m)^{name}: ([^\\r\\n]*)", 1), F.lit(""))

    def id_in(name: str) -> Column:
        return F.nullif(F.regexp_extract(field(name), "^<urn:x-capture:(.*)>$", 1), F.lit("")).cast("long")

    body = F.substring(rest, F.lit(1), F.length(rest) - len(BLANK))
    whole = F.octet_length(http) + F.octet_length(rest) == field("Content-Length").cast("long")
    revisit = field("WARC-Type") == "revisit"
    payload = F.when(~whole, F.raise_error(F.concat(F.lit("damaged record "), field("WARC-Record-ID"))).cast("string")).when(
        ~revisit, body)
    return parts.select(
        id_in("WARC-Record-ID").alias("id"), field("WARC-Target-URI").alias("url"),
        field("WARC-Date").cast("timestamp").alias("captured"), field("WARC-Type").alias("record_type"),
        field("Content-Length", http).cast("long").alias("payload_bytes"),
        F.substring(field("WARC-Payload-Digest"), 8, 64).alias("payload_digest"),
        id_in("WARC-Refers-To").alias("refers_to"), payload.alias("payload"))


def merged(keys: list, runs: list[range]) -> Iterator[int]:
    """The places of all keys in order, from runs of places that are sorted each: a loser tree over the runs' heads.

    Each inner node keeps the loser of its match, so that a new head only plays
    the losers on its way to the top.  Of equal keys the earlier run goes first.
    """
    left = [iter(run) for run in runs]
    heads = [next(places, None) for places in left]
    losers: list[int | None] = [None] * len(runs)

    def beats(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and (heads[a] is not None or a < b)
        return (keys[heads[a]], a) < (keys[heads[b]], b)

    def champion(run: int, first: bool = False) -> int:
        node = (run + len(runs)) // 2
        while node:
            if first and losers[node] is None:
                losers[node] = run
                return run
            if beats(losers[node], run):
                losers[node], run = run, losers[node]
            node //= 2
        return run

    best = 0
    for run in range(len(runs)):
        best = champion(run, first=True)
    while runs and heads[best] is not None:
        yield heads[best]
        heads[best] = next(left[best], None)
        best = champion(best)


def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the slices of all runs that fall into one range of keys; each run's rows follow each other in order."""
    slices = pa.Table.from_batches(held) if (held := list(batches)) else None
    if slices is None or not len(slices):
        return
    run = slices["run"].to_pylist()
    cuts = [0, *(i for i in range(1, len(run)) if run[i] != run[i - 1]), len(run)]
    ids = slices["id"].to_pylist()
    keys = list(zip(slices["url_key"].to_pylist(), slices["captured"].cast(pa.int64()).fill_null(-2**63).to_pylist(),
                    [-2**63 if i is None else i for i in ids]))
    order = pa.array(merged(keys, [range(a, b) for a, b in zip(cuts[:-1], cuts[1:])]), pa.int64())
    yield from slices.drop_columns(["run", "place"]).take(order).combine_chunks().to_batches(max_chunksize=10_000)


def capture_histories(records: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """All captures ordered by url key, time and id over all partitions, from ``records`` as ``read_archives`` gives them.

    A response's size and digest are taken from its payload, not from its headers.
    """
    own = F.col("payload").isNotNull()
    entries = records.select(
        url_key(F.col("url")).alias("url_key"), "captured", "id", "url", "record_type",
        F.when(own, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(own, F.sha2(F.col("payload").cast("binary"), 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "refers_to")
    order = ["url_key", "captured", "id"]
    runs = stored(entries.sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("run"), F.monotonically_increasing_id().alias("place")), "capture-runs")
    return (runs.repartitionByRange(1 + runs.count() // shard_rows, *order).sortWithinPartitions("run", "place")
            .mapInArrow(merge_runs, CAPTURES))
