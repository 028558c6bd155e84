"""The jobs as named continuous queries.

Each ``*_job`` function builds the query writers of one job (not yet
started) over a topic stream: ``drain`` runs them over what is available and
stops, ``start`` keeps them running.  ``out_root`` holds the job's outputs and
checkpoints; on a cluster it must be a shared folder (see
``keyledger.session.run_dir``).  The batch transforms of ``keyledger.plans``
are reused unchanged wherever Spark can run them on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupStateTimeout

from keyledger.operators.latest import latest_by_key
from keyledger.plans import bank, colors, customers, drivers, posts, profiles, words
from keyledger.session import run_dir
from keyledger.sources.sinks import changelog_writer, format_log_line, in_key_partitions, write_batch_once
from keyledger.sources.store import folder_numbers
from keyledger.sources.topics import lines_as_records, numbered_lines, read_stream, read_table, stream_lines
from keyledger.streaming import state as S
from keyledger.streaming.runner import append_writer, batch_writer, console_writer, drain, drain_all

CLEAN_VOTES_SCHEMA = "partition INT, offset BIGINT, timestamp TIMESTAMP, user STRING, color STRING"
RECORD_SCHEMA = "key STRING, value STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
INDEX_SCHEMA = "id string, value string, timestamp timestamp, partition int, offset long, batch_id int"
RECORD_COLUMNS = ("key", "value", "partition", "offset", "timestamp")


def _out(out_root: str, name: str, part: str) -> str:
    return f"{out_root.rstrip('/')}/{name}/{part}"


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create the folder an intermediate topic lives in, so its reader can start before its writer."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def topic_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the records of a topic folder that another job writes, which may not exist yet."""
    ensure_folder(spark, path)
    reader = spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def ordered_topic(path: str):
    """A ``foreachBatch`` function that writes each batch to its own folder, sorted by source position.

    Batches follow each other in order, and a replayed batch adds nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        ordered = batch.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
        write_batch_once(ordered, f"{path}/batch_id={batch_id}")
    return write


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    """All changelog batches written by ``changelog_writer``, with their ``batch_id``."""
    return spark.read.parquet(path)


def current_from_changelog(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The table a changelog describes: each key's row from its latest batch."""
    log = read_changelog(spark, path)
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    return latest_by_key(log, keys, cols, order=("batch_id",))


# Words -----------------------------------------------------------------------------------------

def word_count_job(spark: SparkSession, source_root: str, out_root: str, name: str = "word_count",
                   files_per_batch: int | None = None) -> list[DataStreamWriter]:
    """Running word counts; each batch writes the changed (word, count) rows to the changelog."""
    lines = read_stream(spark, source_root, words.TABLE, max_files_per_trigger=files_per_batch)
    counts = words.word_counts(lines)
    return [batch_writer(counts, name, out_root, changelog_writer(_out(out_root, name, "changelog")))]


def line_ingest_job(spark: SparkSession, source_root: str, out_root: str, name: str = "line_records",
                    files_per_batch: int | None = None) -> list[DataStreamWriter]:
    """Append raw lines as keyless records to the named topic, in line order."""
    lines = read_stream(spark, source_root, words.TABLE, max_files_per_trigger=files_per_batch)
    records = words.raw_line_records(lines)
    return [batch_writer(records, name, out_root, ordered_topic(_out(out_root, name, "topic")), output_mode="append")]


def text_files_job(spark: SparkSession, folder: str, out_root: str, name: str = "text_files",
                   files_per_batch: int | None = None) -> list[DataStreamWriter]:
    """Append every line of a folder's text files to the topic as a keyless record, in line order.

    Files that arrive later are read once, also across a restart.
    """
    topic = _out(out_root, name, "topic")

    def write(batch: DataFrame, batch_id: int) -> None:
        records = lines_as_records(numbered_lines(batch))
        write_batch_once(records.repartitionByRange("file", "line").sortWithinPartitions("file", "line"),
                         f"{topic}/batch_id={batch_id}")

    return [batch_writer(stream_lines(spark, folder, files_per_batch), name, out_root, write, output_mode="append")]


def record_log_job(spark: SparkSession, source_root: str, out_root: str, topic: str = bank.TABLE,
                   name: str = "record_log_lines") -> list[DataStreamWriter]:
    """Print each received record as the consumer's log text on the console sink."""
    src = read_stream(spark, source_root, topic)
    lines = src.select(format_log_line(F.col("key"), F.col("value"), F.col("partition"), F.col("offset")).alias("line"))
    return [console_writer(lines, name, out_root)]


def read_state(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """The state a named query keeps (for example each customer's balance), read from its checkpoint."""
    from keyledger.streaming.runner import checkpoint_path
    return spark.read.format("statestore").load(checkpoint_path(out_root, name))


def register_profile_stream(spark: SparkSession, source_root: str, view: str = "user_profiles_stream") -> None:
    """Register the profile topic as a streaming view, so continuous queries can be written in SQL."""
    read_stream(spark, source_root, profiles.PROFILES).createOrReplaceTempView(view)


# The description query in Spark SQL over the streaming view; it plans the same as describe_profiles.
PROFILE_DESCRIPTIONS_STREAM_SQL = """
SELECT partition, offset,
  concat(firstname, ' ', upper(lastname), ' from ', countrycode, ' has a rating of ', CAST(rating AS STRING),
         ' stars. ', CASE WHEN rating < 2.5 THEN 'Poor' WHEN rating >= 2.5 AND rating <= 4.2 THEN 'Good'
                          ELSE 'Excellent' END) AS description
FROM user_profiles_stream
"""


def profile_descriptions_sql_job(spark: SparkSession, source_root: str, out_root: str,
                                 name: str = "profile_descriptions_sql") -> list[DataStreamWriter]:
    """The description stream declared as a persistent SQL query over a streaming view."""
    register_profile_stream(spark, source_root)
    return [append_writer(spark.sql(PROFILE_DESCRIPTIONS_STREAM_SQL), name, _out(out_root, name, "topic"), out_root)]


# Balances --------------------------------------------------------------------------------------

def _balance_batch(path: str, topic: str):
    write_changes = changelog_writer(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id)
        written = batch.sparkSession.read.parquet(f"{path}/batch_id={batch_id}")
        write_batch_once(bank.balance_records(written), f"{topic}/batch_id={batch_id}")
    return write


def bank_balance_job(spark: SparkSession, source_root: str, out_root: str, name: str = "bank_balance",
                     files_per_batch: int | None = None) -> list[DataStreamWriter]:
    """Per-customer balance state kept under the query's checkpoint, with a dead-letter table.

    The aggregate has no watermark: late records always count and nothing
    expires.  Each batch writes the changed customers to the changelog, then
    derives the balance topic's records (key = customerId, value = JSON) from
    what it wrote, so the stateful plan runs once per batch; both folders
    replace any earlier attempt of the same batch.
    """
    records = read_stream(spark, source_root, bank.TABLE, max_files_per_trigger=files_per_batch)
    classified = bank.classify_transactions(records)
    rejects = classified.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")
    state = bank.balances(classified.where(F.col("reason").isNull()))
    return [
        append_writer(rejects, f"{name}-rejects", _out(out_root, name, "rejects"), out_root),
        batch_writer(state, name, out_root,
                     _balance_batch(_out(out_root, name, "changelog"), _out(out_root, name, "balance_topic"))),
    ]


def rekey_transactions_job(spark: SparkSession, source_root: str, out_root: str, name: str = "rekey_transactions",
                           partitions: int = 16, files_per_batch: int | None = None) -> list[DataStreamWriter]:
    """Write transactions keyed by their customer to a topic partitioned by that key, in their order."""
    records = bank.rekeyed(read_stream(spark, source_root, bank.TABLE, max_files_per_trigger=files_per_batch))
    topic = _out(out_root, name, "topic")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(in_key_partitions(batch, partitions), f"{topic}/batch_id={batch_id}", ("key_partition",))

    return [batch_writer(records, name, out_root, write, output_mode="append")]


# Colours ---------------------------------------------------------------------------------------

def favorite_color_clean_job(spark: SparkSession, source_root: str, out_root: str,
                             name: str = "favorite_color", files_per_batch: int | None = None
                             ) -> list[DataStreamWriter]:
    """Stage 1: valid votes to the cleaned vote topic, unreadable votes to the dead-letter table."""
    votes = read_stream(spark, source_root, colors.TABLE, max_files_per_trigger=files_per_batch)
    return [
        append_writer(colors.clean_votes(votes), f"{name}-clean", _out(out_root, name, "clean_votes"), out_root),
        append_writer(colors.vote_rejects(votes), f"{name}-rejects", _out(out_root, name, "rejects"), out_root),
    ]


def favorite_color_count_job(spark: SparkSession, out_root: str, name: str = "favorite_color",
                             files_per_batch: int | None = None) -> list[DataStreamWriter]:
    """Stage 2: read the cleaned topic as a per-user table and count users per colour with retractions.

    A state function keeps each user's colour and emits what each batch of
    votes changes; the colour counts are a streaming sum of those deltas, written as a
    changelog.  Colours everyone left keep their row at 0.
    """
    reader = spark.readStream.schema(CLEAN_VOTES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    clean = reader.parquet(_out(out_root, name, "clean_votes"))
    updates = clean.select("user", F.col("color").alias("group"), "partition", "offset",
                           F.unix_micros("timestamp").alias("__ts"))
    deltas = updates.groupBy("user").applyInPandasWithState(
        S.regroup_deltas_state, S.GROUP_DELTA_OUTPUT, S.CURRENT_GROUP_STATE, "append", GroupStateTimeout.NoTimeout)
    counts = deltas.groupBy(F.col("delta_group").alias("color")).agg(F.sum("delta").cast("bigint").alias("count"))
    return [batch_writer(counts, f"{name}-counts", out_root,
                         changelog_writer(_out(out_root, name, "color_counts")))]


def favorite_color_job(spark: SparkSession, source_root: str, out_root: str, name: str = "favorite_color",
                       files_per_batch: int | None = None) -> list[DataStreamWriter]:
    """Both stages of the colour pipeline: clean votes to their topic, then counts from that topic."""
    ensure_folder(spark, _out(out_root, name, "clean_votes"))
    return [*favorite_color_clean_job(spark, source_root, out_root, name, files_per_batch),
            *favorite_color_count_job(spark, out_root, name, files_per_batch)]


# Posts -----------------------------------------------------------------------------------------

def index_job(records: DataFrame, out_root: str, name: str) -> list[DataStreamWriter]:
    """Upsert the documents of a post stream by id, one index version folder per batch, rejects set aside.

    The read position is saved only after the batch's writes succeed; a failed
    write fails the batch, which is replayed on restart; folders an earlier
    attempt completed are kept, so nothing is written twice.  An empty batch
    writes nothing.
    """
    index_path, dead_path = _out(out_root, name, "index"), _out(out_root, name, "rejects")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            with_id = posts.with_document_id(batch)
            docs = latest_by_key(with_id.where(F.col("id").isNotNull()), ["id"],
                                 ["value", "timestamp", "partition", "offset"])
            write_batch_once(docs, f"{index_path}/batch_id={batch_id}")
            write_batch_once(posts.index_rejects(batch), f"{dead_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return [batch_writer(records, name, out_root, write, output_mode="append")]


def index_posts_job(spark: SparkSession, source_root: str, out_root: str, name: str = "index_posts",
                    files_per_batch: int | None = None, source: str = posts.TABLE,
                    prepare=None) -> list[DataStreamWriter]:
    """Index the posts of a topic; ``prepare`` transforms the records first."""
    records = read_stream(spark, source_root, source, max_files_per_trigger=files_per_batch)
    return index_job(prepare(records) if prepare is not None else records, out_root, name)


def _compacted(index_path: str, batch_id: int) -> str:
    return f"{index_path}-compacted/upto={batch_id}"


def compacted_upto(spark: SparkSession, index_path: str) -> int | None:
    """The last batch that the newest compacted index holds; None before the first compaction."""
    return max(folder_numbers(spark, f"{index_path}-compacted", "upto"), default=None)


def index_versions(spark: SparkSession, index_path: str) -> DataFrame:
    """The stored document versions that count: the newest compacted index and the batches after it."""
    if not folder_numbers(spark, index_path, "batch_id"):
        return spark.createDataFrame([], INDEX_SCHEMA)
    batches = spark.read.parquet(index_path)
    done = compacted_upto(spark, index_path)
    if done is None:
        return batches
    return spark.read.parquet(_compacted(index_path, done)).withColumn("batch_id", F.lit(done)).unionByName(
        batches.where(F.col("batch_id") > done))


def _latest_versions(versions: DataFrame) -> DataFrame:
    return latest_by_key(versions, ["id"], ["value", "timestamp", "partition", "offset"],
                         order=("timestamp", "partition", "offset", "batch_id"))


def read_index(spark: SparkSession, index_path: str) -> DataFrame:
    """The index as (id, document): per id, the latest document over all batches."""
    return _latest_versions(index_versions(spark, index_path)).select("id", F.col("value").alias("document"))


def compact_index(spark: SparkSession, index_path: str) -> DataFrame:
    """Rewrite the versions stored so far as one per id, and return them.

    The running index job goes on writing its batches; readers take the compacted
    index and only the batches after it.  Older batch folders are no longer read
    and may be removed by whoever keeps the store.
    """
    versions = index_versions(spark, index_path)
    last = versions.agg(F.max("batch_id")).first()[0]
    if last is None:
        return _latest_versions(versions)
    write_batch_once(_latest_versions(versions.where(F.col("batch_id") <= last)), _compacted(index_path, last))
    return spark.read.parquet(_compacted(index_path, last))


def posts_by_term_job(spark: SparkSession, source_root: str, out_root: str, name: str = "posts_by_term",
                      files_per_batch: int | None = None) -> list[DataStreamWriter]:
    """Deliver tracked posts to one topic partition for each term, in their order."""
    raw = read_stream(spark, source_root, posts.TABLE, max_files_per_trigger=files_per_batch)
    delivered = posts.keyed_by_term(raw).select(*RECORD_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        order = ["term", "partition", "offset"]
        ordered = batch.withColumn("term", F.col("key")).repartitionByRange(*order).sortWithinPartitions(*order)
        write_batch_once(ordered, f"{_out(out_root, name, 'topic')}/batch_id={batch_id}", ("term",))

    return [batch_writer(delivered, name, out_root, write, output_mode="append")]


def tracked_ingest_job(spark: SparkSession, source_root: str, out_root: str, name: str = "tracked_ingest",
                       files_per_batch: int | None = None) -> list[DataStreamWriter]:
    """Land posts that mention a tracked term, keyless, in the ingest topic."""
    raw = read_stream(spark, source_root, posts.TABLE, max_files_per_trigger=files_per_batch)
    ingested = posts.keyless(posts.mentions_terms(raw)).select(*RECORD_COLUMNS)
    return [append_writer(ingested, name, _out(out_root, name, "topic"), out_root)]


def high_follower_job(spark: SparkSession, topic_path: str, out_root: str, name: str = "high_follower",
                      files_per_batch: int | None = None) -> list[DataStreamWriter]:
    """Pass on posts by authors with more than 10000 followers; set unreadable counts aside."""
    return _follower_filter(topic_stream(spark, topic_path, files_per_batch), out_root, name)


def _follower_filter(records: DataFrame, out_root: str, name: str) -> list[DataStreamWriter]:
    kept = posts.high_follower(records).select(*RECORD_COLUMNS)
    return [
        batch_writer(kept, name, out_root, ordered_topic(_out(out_root, name, "topic")), output_mode="append"),
        append_writer(posts.follower_rejects(records), f"{name}-rejects", _out(out_root, name, "rejects"), out_root),
    ]


def high_follower_posts_job(spark: SparkSession, source_root: str, out_root: str, name: str = "high_follower_posts",
                            files_per_batch: int | None = None) -> list[DataStreamWriter]:
    """The follower filter over the raw post topic."""
    raw = read_stream(spark, source_root, posts.TABLE, max_files_per_trigger=files_per_batch)
    return _follower_filter(raw, out_root, name)


def tracked_high_follower_job(spark: SparkSession, source_root: str, out_root: str,
                              files_per_batch: int | None = None) -> list[DataStreamWriter]:
    """Both stages of the post chain: tracked-term ingest to its topic, then the follower filter on it."""
    return [*tracked_ingest_job(spark, source_root, out_root, files_per_batch=files_per_batch),
            *high_follower_job(spark, _out(out_root, "tracked_ingest", "topic"), out_root, files_per_batch=files_per_batch)]


def tracked_post_index_job(spark: SparkSession, source_root: str, out_root: str,
                           files_per_batch: int | None = None) -> list[DataStreamWriter]:
    """Tracked-term ingest to its topic, then an index of that topic."""
    topic = topic_stream(spark, _out(out_root, "tracked_ingest", "topic"), files_per_batch)
    return [*tracked_ingest_job(spark, source_root, out_root, files_per_batch=files_per_batch),
            *index_job(topic, out_root, "tracked_post_index")]


def high_follower_index_job(spark: SparkSession, source_root: str, out_root: str,
                            files_per_batch: int | None = None) -> list[DataStreamWriter]:
    """The follower filter to its topic, then an index of that topic."""
    topic = topic_stream(spark, _out(out_root, "high_follower_posts", "topic"), files_per_batch)
    return [*high_follower_posts_job(spark, source_root, out_root, files_per_batch=files_per_batch),
            *index_job(topic, out_root, "high_follower_index")]


# Customers -------------------------------------------------------------------------------------

def customer_records_job(spark: SparkSession, source_root: str, out_root: str, name: str = "customer_records",
                         files_per_batch: int | None = None) -> list[DataStreamWriter]:
    """Customer records read as version 2 to their topic, refused ones to a dead-letter table."""
    records = read_stream(spark, source_root, customers.TABLE, max_files_per_trigger=files_per_batch)
    conformed = customers.conform_customers(records, nested=True)
    return [
        append_writer(customers.accepted(conformed, nested=True), name, _out(out_root, name, "topic"), out_root),
        append_writer(customers.rejected(conformed), f"{name}-rejects", _out(out_root, name, "rejects"), out_root),
    ]


def customer_v1_records_job(spark: SparkSession, source_root: str, out_root: str, name: str = "customer_v1_records",
                            files_per_batch: int | None = None) -> list[DataStreamWriter]:
    """Version-1 customer records that fit the flat schema to their topic, the others to a dead-letter table."""
    records = read_stream(spark, source_root, customers.TABLE, max_files_per_trigger=files_per_batch)
    conformed = customers.conform_customers(records.where("schema_version = 1"), nested=False)
    return [
        append_writer(customers.accepted(conformed, nested=False), name, _out(out_root, name, "topic"), out_root),
        append_writer(customers.rejected(conformed).drop("schema_version"), f"{name}-rejects",
                      _out(out_root, name, "rejects"), out_root),
    ]


# Profiles --------------------------------------------------------------------------------------

def profile_descriptions_job(spark: SparkSession, source_root: str, out_root: str,
                             name: str = "profile_descriptions", files_per_batch: int | None = None
                             ) -> list[DataStreamWriter]:
    """The descriptions as a new named stream (file sink: a restart never repeats output)."""
    src = read_stream(spark, source_root, profiles.PROFILES, max_files_per_trigger=files_per_batch)
    return [append_writer(profiles.describe_profiles(src), name, _out(out_root, name, "topic"), out_root)]


def _codes(spark: SparkSession, source_root: str, files_per_batch: int | None) -> DataFrame:
    src = read_stream(spark, source_root, profiles.PROFILES, max_files_per_trigger=files_per_batch)
    return src.where(F.col("countrycode").isNotNull())


def seen_once_job(spark: SparkSession, source_root: str, out_root: str, name: str = "distinct_country_codes",
                  files_per_batch: int | None = None) -> list[DataStreamWriter]:
    """Counts per code as a changelog with ``in_result``; a code's second record writes its delete."""
    counts = _codes(spark, source_root, files_per_batch).groupBy("countrycode").agg(F.count(F.lit(1)).alias("n"))
    flagged = counts.select("countrycode", "n", (F.col("n") == 1).alias("in_result"))
    return [batch_writer(flagged, name, out_root, changelog_writer(_out(out_root, name, "changelog")))]


def read_seen_once(spark: SparkSession, changelog_path: str) -> DataFrame:
    """Apply the seen-once changelog: the codes whose latest row is still in the result."""
    current = current_from_changelog(spark, changelog_path, ["countrycode"])
    return current.where(F.col("in_result")).select("countrycode")


def first_seen_job(spark: SparkSession, source_root: str, out_root: str, name: str = "first_seen_distinct",
                   files_per_batch: int | None = None) -> list[DataStreamWriter]:
    """Append each code once, at its first appearance; later records never change it."""
    codes = _codes(spark, source_root, files_per_batch).select(
        F.col("countrycode").alias("key"), "partition", "offset", "timestamp", F.unix_micros("timestamp").alias("__ts"))
    firsts = codes.groupBy("key").applyInPandasWithState(
        S.first_seen_state, S.FIRST_SEEN_OUTPUT, S.FIRST_SEEN_STATE, "append", GroupStateTimeout.NoTimeout)
    out = firsts.select(F.col("key").alias("countrycode"), "first_partition", "first_offset", "first_timestamp")
    return [append_writer(out, name, _out(out_root, name, "topic"), out_root)]


def once_changes_job(spark: SparkSession, source_root: str, out_root: str,
                     name: str = "country_code_once_changes", files_per_batch: int | None = None
                     ) -> list[DataStreamWriter]:
    """Entry and leave events of the seen-once table, so a sink can delete stale codes."""
    codes = _codes(spark, source_root, files_per_batch).select(
        F.col("countrycode").alias("key"), "partition", "offset", F.unix_micros("timestamp").alias("__ts"))
    changes = codes.groupBy("key").applyInPandasWithState(
        S.seen_once_changes_state, S.ONCE_OUTPUT, S.ONCE_STATE, "append", GroupStateTimeout.NoTimeout)
    out = changes.select(F.col("key").alias("countrycode"), "partition", "offset", "in_result")
    return [append_writer(out, name, _out(out_root, name, "topic"), out_root)]


def profiles_asof_job(spark: SparkSession, source_root: str, out_root: str,
                      name: str = "profiles_with_country_asof", lateness_seconds: int = 6 * 3600,
                      files_per_batch: int | None = None) -> list[DataStreamWriter]:
    """Enrich streaming profiles with the country name as of their time.

    Each micro-batch reads the country changelog as currently stored (a small
    table, joined through a checked broadcast).  A profile is settled once its
    time is ``lateness_seconds`` older than the newest record of either input:
    its name is then final.  The others wait for the next batch.  Settled and
    waiting rows of a batch are written together in one folder, so a replay finds
    either both or neither.  ``read_asof_output`` returns every profile.
    """
    prof = read_stream(spark, source_root, profiles.PROFILES, max_files_per_trigger=files_per_batch)
    topic = _out(out_root, name, "topic")

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = read_table(spark, source_root, profiles.COUNTRIES)
        rows = batch.select(*ASOF_WAITING)
        if batch_id > 0:
            rows = rows.unionByName(_waiting(spark, topic, batch_id - 1))
        rows = rows.persist()
        try:
            times = changes.select("timestamp").union(rows.select("timestamp"))
            newest = times.agg(F.max(F.unix_micros("timestamp"))).first()[0]
            final = F.unix_micros("timestamp") <= F.lit((newest or 0) - lateness_seconds * 1_000_000)
            settled = profiles.with_country_asof(rows.where(final), changes).withColumn("settled", F.lit(True))
            waiting = rows.where(~final).withColumn("settled", F.lit(False))
            write_batch_once(settled.unionByName(waiting, allowMissingColumns=True), f"{topic}/batch_id={batch_id}")
        finally:
            rows.unpersist()

    return [batch_writer(prof, name, out_root, write, output_mode="append")]


ASOF_WAITING = ("firstname", "lastname", "countrycode", "partition", "offset", "timestamp")


def _waiting(spark: SparkSession, topic: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(f"{topic}/batch_id={batch_id}").where(~F.col("settled")).select(*ASOF_WAITING)


def read_asof_output(spark: SparkSession, source_root: str, out_root: str,
                     name: str = "profiles_with_country_asof") -> DataFrame:
    """Every profile read so far: settled ones as written, those still waiting by the changelog as it is now."""
    topic = _out(out_root, name, "topic")
    written = spark.read.parquet(topic)
    last = written.agg(F.max("batch_id")).first()[0]
    settled = written.where("settled").select("partition", "offset", "firstname", "lastname", "countrycode", "countryname")
    if last is None:
        return settled
    changes = read_table(spark, source_root, profiles.COUNTRIES)
    return settled.unionByName(profiles.with_country_asof(_waiting(spark, topic, last), changes))


def latest_table_job(spark: SparkSession, source_root: str, out_root: str, table: str, keys: list[str],
                     value: str, order: tuple[str, ...] = ("timestamp", "partition", "offset"),
                     name: str | None = None, files_per_batch: int | None = None) -> list[DataStreamWriter]:
    """Keep a changelog topic as a table: per key, the value of its latest record, deletes included.

    The streaming aggregate keeps each key's latest (order, value) in state and
    writes changed keys to a changelog each batch; a null value is written
    too, so applying the changelog removes deleted keys (``read_latest_table``).
    """
    name = name or f"{table}_latest"
    src = read_stream(spark, source_root, table, max_files_per_trigger=files_per_batch)
    latest = src.groupBy(*keys).agg(
        F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias(value))
    return [batch_writer(latest, name, out_root, changelog_writer(_out(out_root, name, "changelog")))]


def read_latest_table(spark: SparkSession, changelog_path: str, keys: list[str], value: str) -> DataFrame:
    """Apply a latest-table changelog: each key's latest row, without keys whose value is deleted."""
    current = current_from_changelog(spark, changelog_path, keys)
    return current.where(F.col(value).isNotNull()).select(*keys, value)


# Drivers ---------------------------------------------------------------------------------------

def register_driver_stream(spark: SparkSession, source_root: str, view: str = "driver_locations") -> DataFrame:
    """Declare the typed driver stream, keyed by driverId, as a view other queries can read with SQL."""
    src = read_stream(spark, source_root, drivers.TABLE)
    typed = drivers.typed_locations(src).select(
        F.col("driverId").cast("string").alias("key"), "driverId", *drivers.TEXT_FIELDS, "partition", "offset")
    typed.createOrReplaceTempView(view)
    return typed


# Entry points that run a stream and return what it wrote ---------------------------------------

def stream_source(spark: SparkSession, root: str) -> DataFrame:
    """Read the post topic as a stream from the earliest record into a new topic copy, and return it."""
    out = run_dir(spark, "stream_source")
    src = read_stream(spark, root, posts.TABLE).select("key", "value", "topic", "partition", "offset", "timestamp")
    drain(append_writer(src, "stream_source", f"{out}/copy", out))
    return spark.read.parquet(f"{out}/copy")


def balance_changelog_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the balance query over the topic and return the per-batch changelog of customer states."""
    out = run_dir(spark, "balance_changelog_stream")
    drain_all(bank_balance_job(spark, root, out))
    return read_changelog(spark, _out(out, "bank_balance", "changelog")).select(
        "batch_id", "customerId", "customerName", "count", "balance", "transactionTimestamp")


def balance_topic_records(spark: SparkSession, root: str) -> DataFrame:
    """Run the balance query over the topic and return the records of its balance topic, batch by batch."""
    out = run_dir(spark, "balance_topic_records")
    drain_all(bank_balance_job(spark, root, out))
    return spark.read.parquet(_out(out, "bank_balance", "balance_topic")).select("batch_id", "key", "value")


def color_count_changelog_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run both stages of the colour job and return the changed counts, batch by batch."""
    out = run_dir(spark, "color_count_changelog_stream")
    drain_all(favorite_color_clean_job(spark, root, out))
    drain_all(favorite_color_count_job(spark, out))
    return read_changelog(spark, _out(out, "favorite_color", "color_counts")).select("batch_id", "color", "count")


# The same results stated in SQL (DuckDB), which the tests compare with the plans -----------

STREAM_SOURCE_SQL = 'SELECT key, value, topic, "partition", "offset", "timestamp" FROM post_feed'
