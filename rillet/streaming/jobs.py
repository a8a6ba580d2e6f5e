"""Streaming jobs: an input stream in, a restartable sink out.

Each ``run_*`` function takes a streaming DataFrame, an output folder and a
checkpoint folder.  With ``every`` (say "5 seconds") it runs live, with a
micro-batch at each interval, and returns the running query; without it drains
what the source holds and returns.  Calling it again with the same
checkpoint after more input has landed continues where the last run stopped:
nothing is lost and nothing is written twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.functions import java_split, ms_to_ts, null_text, utc_hour_bucket
from rillet.operators import joins, transforms
from rillet.streaming import carry, sinks
from rillet.streaming.runner import run, run_log
from rillet.streaming.tables import commit, read_committed


def window_word_counts(lines: DataFrame, size: str = "5 seconds", delay: str = "0 seconds") -> DataFrame:
    """Words per tumbling processing-time window of a stream of lines.

    ``arrival_ts`` is the processing time the line was received.  The
    watermark on it lets each window be emitted once, when it has closed, and
    its state be dropped.  Tokens are partially counted before the shuffle.
    """
    words = lines.withWatermark("arrival_ts", delay).select(
        "arrival_ts", F.explode(java_split("value", " ")).alias("word"))
    counted = words.groupBy(F.window("arrival_ts", size).alias("w"), "word").agg(
        F.count(F.lit(1)).alias("count"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "word", "count")


def run_window_word_count(lines: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Flagship job: windowed word counts appended to Parquet as windows close."""
    w = window_word_counts(lines).writeStream.outputMode("append").format("parquet").option("path", out)
    return run(w, checkpoint, every)


def run_to_parquet(df: DataFrame, out: str, checkpoint: str, partition_by: Sequence[str] = (),
                   every: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet; files become visible when a batch commits."""
    w = df.writeStream.outputMode("append").format("parquet").option("path", out)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return run(w, checkpoint, every)


def run_rolling(tallies: DataFrame, kind: str, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Running ``sum``, ``min`` or ``min_by`` per word, one row in the table ``rows`` under ``out`` per input row."""
    schema = "tally_id long, word string, count long, arrival_ts timestamp" if kind == "sum" else "tally_id long, word string, count int, arrival_ts timestamp"
    step = carry.rolling_step(kind, "word", "tally_id", "count", "arrival_ts")
    tallies = tallies.withColumn("count", F.col("count").cast("long")) if kind == "sum" else tallies
    return carry.run_carrying(tallies, "word", schema, step, out, checkpoint, every)


def run_routed(tallies: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Route tally rows to the tables ``even`` and ``main`` under ``out`` from one read per batch."""
    tagged = transforms.tag_even(tallies.select("tally_id", "word", "count"), "count")
    return run(tagged.writeStream.foreachBatch(sinks.routed_writer(out, ["even", "main"])), checkpoint, every)


def run_as_of_enrich(connected: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """As-of enrichment of events from the interleaved profile stream, into the table ``rows`` under ``out``."""
    flat = connected.select(
        "side", "guid", "arrival_ts", F.col("event.log_id").alias("log_id"),
        F.col("profile.update_id").alias("update_id"), F.col("profile.age").alias("age"),
        F.col("profile.city").alias("city"))
    schema = "guid long, arrival_ts timestamp, update_id long, age int, city string"
    return carry.run_carrying(flat, "guid", schema, carry.as_of_step("log_id", "guid"), out, checkpoint, every)


def run_enrich_lines(event_lines: DataFrame, profile_lines: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Parse two streams of lines, and print each event with the profile known at its arrival to the table ``rows`` under ``out``.

    Event lines are ``guid,event_id`` with a ``log_id``, profile lines ``guid,age,city`` with an ``update_id``; both have
    an ``arrival_ts``.  What is printed is guid, event_id, age and city joined by commas, nulls as ``null``.
    """
    events = transforms.line_fields(event_lines, ["guid", "event_id"], keep=["log_id", "arrival_ts"]).withColumn("side", F.lit("event"))
    profiles = transforms.line_fields(profile_lines, ["guid", "age", "city"], keep=["update_id", "arrival_ts"]).withColumn("side", F.lit("profile"))
    both = events.unionByName(profiles, allowMissingColumns=True).withColumn("guid", F.col("guid").try_cast("bigint"))
    enrich = carry.as_of_step("log_id", "guid", "event_id")

    def step(batch: DataFrame, carries: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows, known = enrich(batch, carries)
        return rows.select("log_id", F.concat_ws(",", *map(null_text, ["guid", "event_id", "age", "city"])).alias("line")), known

    return carry.run_carrying(both, "guid", "guid long, arrival_ts timestamp, update_id long, age string, city string", step, out, checkpoint, every)


def run_window_join(events: DataFrame, payments: DataFrame, out: str, checkpoint: str, size_ms: int = 20_000,
                    delay_ms: int = 20_000, every: str | None = None) -> StreamingQuery:
    """Pair events and payments per user and arrival window, each pair once, into the table ``rows`` under ``out``.

    A micro-batch goes through the batch join.  Only rows whose window is still open wait for the next one, in the table
    ``open``; so what is kept doesn't grow with the micro-batch.  A window has passed when the slower input is
    ``delay_ms`` beyond its end, and rows that come for it later are dropped.
    """
    sides = {"log_id": events, "pay_id": payments}
    both = [rows.select(F.lit(side).alias("side"), F.col(side).alias("id"), "guid", "arrival_ts") for side, rows in sides.items()]
    ends = F.unix_millis("arrival_ts") - F.pmod(F.unix_millis("arrival_ts"), F.lit(size_ms)) + size_ms

    def still_open(rows: DataFrame, seen: DataFrame) -> DataFrame:
        latest = [row[1] for row in seen.groupBy("side").agg(F.max(F.unix_millis("arrival_ts"))).collect()]
        return rows.where(ends > min(latest) - delay_ms) if len(latest) == len(sides) else rows

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            waiting = read_committed(batch.sparkSession, out, "open", batch.schema, with_batch=True).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
            rows = still_open(batch, waiting).withColumn("new", F.lit(True)).unionByName(waiting.withColumn("new", F.lit(False)))
            left, right = (rows.where(F.col("side") == side).withColumnsRenamed({"id": side, "new": f"new_{side}"}) for side in sides)
            pairs = joins.window_join(left, right, key="guid", left_ts="arrival_ts", right_ts="arrival_ts", size_ms=size_ms,
                                      left_cols=["log_id", "new_log_id"], right_cols=["pay_id", "new_pay_id"])
            pairs = pairs.where("new_log_id OR new_pay_id").drop("new_log_id", "new_pay_id")
            commit(out, batch_id, {"rows": pairs, "open": still_open(rows, rows).drop("new")})
        finally:
            batch.unpersist()

    return run(both[0].unionByName(both[1]).writeStream.foreachBatch(write), checkpoint, every)


def cogroup_stream(events: DataFrame, payments: DataFrame, size: str = "5 seconds",
                   delay: str = "2 seconds") -> DataFrame:
    """Event and payment ids per user and event-time window, on streams.

    Each input has its own watermark (2 s disorder bound), and the slower one
    closes windows.  One windowed aggregate in append mode emits each
    (user, window) once, when it closes; rows behind the watermark are dropped.
    """
    e = events.select("guid", ms_to_ts("time_stamp").alias("et"), F.col("log_id").alias("_l"),
                      F.lit(None).cast("bigint").alias("_p"))
    p = payments.select("guid", ms_to_ts("time_stamp").alias("et"), F.lit(None).cast("bigint").alias("_l"),
                        F.col("pay_id").alias("_p"))
    g = e.withWatermark("et", delay).unionByName(p.withWatermark("et", delay)).groupBy("guid", F.window("et", size).alias("w")).agg(
        F.sort_array(F.collect_list("_l")).alias("log_ids"), F.sort_array(F.collect_list("_p")).alias("pay_ids"))
    return g.select("guid", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "log_ids", "pay_ids")


def closed_window_counts_stream(events: DataFrame, keys: Sequence[str], size: str = "5 seconds",
                                delay: str = "2 seconds") -> DataFrame:
    """Event-time window counts with a disorder bound; late rows are dropped."""
    e = events.withColumn("et", ms_to_ts("time_stamp")).withWatermark("et", delay)
    g = e.groupBy(F.window("et", size).alias("w"), *keys).agg(F.count(F.lit(1)).alias("n"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "n")


def merged_window_counts_stream(inputs: Sequence[DataFrame], size: str = "5 seconds",
                                delay: str = "2 seconds") -> DataFrame:
    """Window counts over the union of inputs, each with its own watermark.

    Spark merges per-input watermarks by minimum (the default policy), so the
    slowest input holds back window closing, as a merged stream should.
    """
    marked = [i.withColumn("et", ms_to_ts("time_stamp")).withWatermark("et", delay).select("et") for i in inputs]
    u = marked[0]
    for m in marked[1:]:
        u = u.unionByName(m)
    g = u.groupBy(F.window("et", size).alias("w")).agg(F.count(F.lit(1)).alias("n"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")


def run_rolling_text(lines: DataFrame, out: str, checkpoint: str, max_bytes: int = 100 << 20, every: str | None = None) -> StreamingQuery:
    """Append lines to UTF-8 text files, rolling by time and size.

    Each micro-batch (one ``every`` interval, say "30 seconds", when run live) starts new files, and so does each task
    when its file has ``max_bytes``.  Only files listed in the sink's commit log are visible to readers.
    """
    w = sinks.number_files(lines, max_bytes).writeStream.format("text").partitionBy("file").option("path", out)
    return run(w, checkpoint, every)


def run_session_word_count(lines: DataFrame, out: str, checkpoint: str, silence_s: int = 1800, every: str | None = None) -> StreamingQuery:
    """Words per user session, written once when the session has closed.

    A line at most ``silence_s`` seconds after the user's last one still belongs to its session.  Session windows leave
    out their end, so they are a microsecond longer than the silence.  State holds a user's open session only.  A closed
    session arrives whole in one micro-batch, which counts its words in an ordinary aggregate and can be repeated.
    """
    session = F.session_window("arrival_ts", f"{silence_s * 1_000_000 + 1} microseconds").alias("w")
    closed = lines.withWatermark("arrival_ts", "0 seconds").groupBy("guid", session).agg(F.collect_list("value").alias("lines"))

    def write(batch: DataFrame, batch_id: int) -> None:
        end = F.timestamp_micros(F.unix_micros("w.end") - 1)
        line = batch.select("guid", F.col("w.start").alias("session_start"), end.alias("session_end"), F.explode("lines").alias("line"))
        words = line.select("guid", "session_start", "session_end", F.explode(java_split("line", " ")).alias("word"))
        commit(out, batch_id, {"sessions": words.groupBy(*words.columns).agg(F.count("*").alias("count"))})

    return run(closed.writeStream.foreachBatch(write), checkpoint, every)


def run_score_changes(changes: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Append each score change once to the table at ``out``, however often its batch is delivered.

    The ids of applied changes are state in the checkpoint.  A micro-batch becomes visible whole when it commits, and
    an input file holds whole producer batches, so none is ever half applied.
    """
    return run_to_parquet(changes.dropDuplicates(["change_id"]), out, checkpoint, every=every)


def current_scores(applied: DataFrame) -> DataFrame:
    """The score table after all applied changes: each student's last change, and how many there were."""
    last = F.max_by(F.struct("name", "gender", "score"), F.struct("change_id", -F.col("delivery_id"))).alias("last")
    return applied.groupBy("id").agg(last, F.count("*").alias("changes")).select("id", "last.*", "changes")


# Reference SQL (DuckDB dialect) for the streaming jobs' final results, which
# must equal these batch answers over the same tables.
WINDOW_WORD_COUNTS_SQL = """
WITH t AS (
  SELECT arrival_ts, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                          ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines),
u AS (SELECT epoch_us(arrival_ts) // 5000000 * 5000000 AS ws, unnest(toks) AS word FROM t)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, word, count(*) AS count
FROM u GROUP BY ws, word
"""

SESSION_WORD_COUNTS_SQL = """
WITH g AS (
  SELECT *, coalesce(arrival_ts > lag(arrival_ts) OVER (PARTITION BY guid ORDER BY arrival_ts, line_id) + INTERVAL 30 MINUTE, true) AS opens
  FROM user_lines),
s AS (SELECT *, sum(opens::INT) OVER (PARTITION BY guid ORDER BY arrival_ts, line_id) AS session FROM g),
b AS (
  SELECT guid, value, min(arrival_ts) OVER w AS session_start, max(arrival_ts) OVER w + INTERVAL 30 MINUTE AS session_end
  FROM s WINDOW w AS (PARTITION BY guid, session)),
u AS (
  SELECT guid, session_start, session_end,
         unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM b)
SELECT guid, session_start, session_end, word, count(*) AS count FROM u GROUP BY ALL
"""

CURRENT_SCORES_SQL = """
SELECT id, name, gender, score, changes FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY change_id DESC, delivery_id) AS place FROM student_scores)
JOIN (SELECT id, count(DISTINCT change_id) AS changes FROM student_scores GROUP BY id) USING (id)
WHERE place = 1
"""


def run_conformed(events: DataFrame, out: str, checkpoint: str,
                  schema, exprs: dict, partition_by: Sequence[str] = (),
                  extra: dict | None = None, every: str | None = None) -> StreamingQuery:
    """Conform a stream to a required schema; quarantine rejected rows.

    Accepted rows go to the table ``accepted`` under ``out`` (optionally partitioned, e.g. by an
    hourly ``bucket`` in ``extra``); rejected rows' ``log_id`` go to
    ``rejected``.  Both come from one read of the source and become visible together.
    """
    staged = events.withColumns(extra) if extra else events
    fields = {**exprs, **{k: F.col(k) for k in (extra or {})}}

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            accepted, rejected = transforms.conform(batch, schema, fields, keep=["log_id"])
            commit(out, batch_id, {"accepted": accepted, "rejected": rejected}, {"accepted": partition_by})
        finally:
            batch.unpersist()

    return run(staged.writeStream.foreachBatch(write), checkpoint, every)


def run_hourly_archive(events: DataFrame, out: str, checkpoint: str, arrival: str = "arrival_ts", every: str | None = None) -> StreamingQuery:
    """Archive a stream with its own schema into hourly arrival folders."""
    staged = events.withColumn("bucket", utc_hour_bucket(arrival))
    return run_to_parquet(staged, out, checkpoint, ["bucket"], every)


def process_function_outputs(topic: DataFrame) -> DataFrame:
    """The process-function job's three outputs from one read of the topic.

    Every message yields a ``raw`` row (its decoded line); a message whose
    first two comma fields parse (id a strict 32-bit integer) yields a
    ``main`` row with the integer id and upper-cased event, otherwise a
    ``rejected`` row with its raw line.  Keying by the id text happens before
    the parse, so ``7`` and ``007`` stay different keys.
    """
    from rillet.functions import decode_utf8, field, strict_int, upper_text

    line = decode_utf8("value")
    parts = java_split(line, ",")
    key_text = F.when(F.size(parts) >= 2, field(parts, 0))
    parsed_id = strict_int(key_text)
    none_i, none_s = F.lit(None).cast("int"), F.lit(None).cast("string")
    raw = F.struct(F.lit("raw").alias("tag"), line.alias("line"), none_i.alias("id"), none_s.alias("event"))
    main = F.struct(F.lit("main").alias("tag"), none_s.alias("line"), parsed_id.alias("id"),
                    upper_text(field(parts, 1)).alias("event"))
    rej = F.struct(F.lit("rejected").alias("tag"), line.alias("line"), none_i.alias("id"), none_s.alias("event"))
    second = F.when(parsed_id.isNotNull(), main).otherwise(rej)
    return topic.select("partition", "offset", F.explode(F.array(raw, second)).alias("o")).select(
        "partition", "offset", "o.tag", "o.line", "o.id", "o.event")


def run_process_function(topic: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Tee raw lines, parse and key pairs, quarantine failures: the tables ``raw``, ``main`` and ``rejected`` under ``out``."""
    writer = sinks.routed_writer(out, ["raw", "main", "rejected"])
    return run_log(process_function_outputs(topic).writeStream.foreachBatch(writer), checkpoint, every)


def run_event_ingest(topic: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Ingest topic messages into a typed event table, quarantining bad lines.

    Valid lines become (partition, offset, guid, session_id, event_id,
    event_time), with a null event_time where it lies outside the years 1 to
    9999, which a timestamp can't hold; invalid ones keep partition, offset and the raw value.  They go to the
    tables ``events`` and ``rejected`` under ``out``, together for each micro-batch and once.
    """
    from rillet.functions import decode_utf8

    parsed = transforms.parse_event_lines(topic.select("partition", "offset", "value",
                                                       decode_utf8("value").alias("line")))
    in_range = F.col("time_stamp").between(-62135596800000, 253402300799999)
    typed = parsed.select(
        "partition", "offset", "value", "guid", "session_id", "event_id",
        F.when(in_range, ms_to_ts("time_stamp")).alias("event_time"),
        F.when(F.col("is_valid"), F.lit("valid")).otherwise(F.lit("rejected")).alias("tag"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            valid = batch.filter(F.col("tag") == "valid").select("partition", "offset", "guid", "session_id", "event_id", "event_time")
            commit(out, batch_id, {"events": valid, "rejected": batch.filter(F.col("tag") == "rejected").select("partition", "offset", "value")})
        finally:
            batch.unpersist()

    return run_log(typed.writeStream.foreachBatch(write), checkpoint, every)
