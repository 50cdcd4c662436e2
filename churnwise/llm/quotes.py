"""Rebuilding conversations from messages that quote one another.

Replies in mail and forums repeat what they answer, each level behind one more
">".  Quoted passages are hashed in a normal form and matched with the messages
that wrote them, which tells what each message replies to.  Where several wrote
the same, the rest of the quote and the time decide.  The result holds
every message once, in reply order, without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.prefix import ranked
from churnwise.session import shuffle_partitions, work_dir

QUOTE = r"^(?:[ \t]?>)+[ \t]?"


def passages(messages: DataFrame) -> DataFrame:
    """Paragraphs by quote level, 0 for a message's own: (message_id, level, hash, chars).

    A paragraph ends at a blank line and where the level changes.  Case and
    white space don't count, so a quote may be wrapped differently.
    """
    lines = messages.select("message_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = lines.select("message_id", "place", F.regexp_count(F.regexp_extract("line", QUOTE, 0), F.lit(">")).alias("level"),
                         F.lower(F.trim(F.regexp_replace(F.regexp_replace("line", QUOTE, ""), r"\s+", " "))).alias("body"))
    order = Window.partitionBy("message_id").orderBy("place")
    begins = (F.col("body") == "") | ~F.lag("level").over(order).eqNullSafe(F.col("level"))
    lines = lines.withColumn("part", F.sum(begins.cast("int")).over(order)).filter("body != ''")
    bodies = F.array_sort(F.collect_list(F.struct("place", "body")))["body"]
    parts = lines.groupBy("message_id", "part").agg(F.min("level").alias("level"), F.array_join(bodies, " ").alias("passage"))
    return parts.select("message_id", "level", F.xxhash64("passage").alias("hash"), F.char_length("passage").alias("chars"))


def context(levels: Column, length: Column) -> Column:
    """Hash of the first `length` levels in an array of (level, hash, parts), counted from the first one."""
    return F.xxhash64(F.transform(F.slice(levels, 1, length), lambda x: F.struct(x["level"] - levels[0]["level"], x["hash"])))


def contexts(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hashes of several levels together: what each message wrote with what it quotes, and what it quotes.

    The first has (hash, message_id), one row for each number of levels, since
    replies may cut off the deepest ones.  The second has (hash, message_id,
    level, length): from each quoted level on all levels, the first two, and the
    first.  A level that is a single passage needs no hash of its own.
    """
    whole = found.groupBy("message_id", "level").agg(F.xxhash64(F.array_sort(F.collect_list("hash"))).alias("hash"), F.count("*").alias("parts"))
    levels = whole.groupBy("message_id").agg(F.array_sort(F.collect_list(F.struct("level", "hash", "parts"))).alias("levels")).checkpoint()
    useful = (F.col("length") > 1) | (F.col("levels")[0]["parts"] > 1)
    wrote = (levels.filter(F.col("levels")[0]["level"] == 0)
             .select("message_id", "levels", F.explode(F.sequence(F.lit(1), F.size("levels"))).alias("length")).filter(useful))
    quotes = levels.select("message_id", F.filter("levels", lambda x: x["level"] > 0).alias("levels")).filter(F.size("levels") > 0)
    quotes = quotes.select("message_id", "levels", F.explode(F.sequence(F.lit(1), F.size("levels"))).alias("start"))
    quotes = quotes.select("message_id", F.slice("levels", F.col("start"), F.size("levels")).alias("levels"))
    size = F.size("levels")
    quotes = quotes.select("message_id", "levels", F.explode(F.array_distinct(F.array(size, F.least(size, F.lit(2)), F.lit(1)))).alias("length")).filter(useful)
    key = context(F.col("levels"), F.col("length")).alias("hash")
    return wrote.select(key, "message_id"), quotes.select(key, "message_id", F.col("levels")[0]["level"].alias("level"), "length")


def latest_authors(wrote: DataFrame, quoted: DataFrame) -> DataFrame:
    """`quoted` with the latest earlier message in `wrote` that has the same hash, as `author`; rows without one are left out.

    Both are sorted together by hash and message_id and cut into slices, so a
    passage that very many wrote or quote takes several tasks.  Each slice is
    told the last author before it.
    """
    rows = quoted.withColumn("author", F.lit(None).cast(wrote.schema["message_id"].dataType)).unionByName(
        wrote.withColumn("author", F.col("message_id")), allowMissingColumns=True)
    order = ["hash", "message_id", "author"]  # NULLs come first: no message quotes itself
    rows = rows.repartitionByRange(shuffle_partitions(rows.sparkSession), *order).withColumn("slice", F.spark_partition_id()).checkpoint()
    last = rows.filter("author IS NOT NULL").groupBy("slice").agg(F.max(F.struct("hash", "author")).alias("last"))
    last = rows.select("slice").distinct().join(last, "slice", "left")
    before = last.select("slice", F.max("last").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    here = F.last("author", ignorenulls=True).over(Window.partitionBy("slice", "hash").orderBy("message_id", "author").rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("here", here).filter("author IS NULL").join(F.broadcast(before), "slice")
    earlier = F.when(F.col("before.hash") == F.col("hash"), F.col("before.author"))
    return rows.withColumn("author", F.coalesce("here", earlier)).filter("author IS NOT NULL").select(*quoted.columns, "author")


def reply_links(messages: DataFrame) -> DataFrame:
    """(message_id, reply_to) for each message that quotes an earlier one.

    A message replies to the author of its least deeply quoted passages that
    are known.  Many messages may have written the same: the one that also
    quotes the same as stands below those passages comes first, by the number of
    levels that agree, then the one of whom most is quoted, then the latest.
    """
    found = passages(messages).checkpoint()
    wrote, quoted = contexts(found)
    wrote = wrote.unionByName(found.filter("level = 0").select("hash", "message_id"))
    quoted = quoted.withColumn("chars", F.lit(0)).unionByName(
        found.filter("level > 0").select("hash", "message_id", "level", F.lit(0).alias("length"), "chars"))
    said = latest_authors(wrote, quoted).groupBy("message_id", "level", "length", "author").agg(F.sum("chars").alias("chars"))
    return said.groupBy("message_id").agg(F.max(F.struct((-F.col("level")).alias("near"), "length", "chars", "author"))["author"].alias("reply_to"))


def conversations(messages: DataFrame) -> DataFrame:
    """Every message in its conversation: conversation_id, position (from 1), message_id, reply_to, depth, text.

    `messages` has message_id, which grows with time, and text.  A
    conversation is named by its first message and ordered by depth of reply,
    then by message_id; `text` has no quotes.  A message that quotes nothing
    known, or has a NULL or empty text, begins a conversation.  Rows with the
    same message_id are one message, the one whose text sorts first; rows with
    a NULL message_id can't be referred to and are left out.  Other columns are
    not read, and an empty table gives an empty result.
    """
    work_dir(messages.sparkSession)
    unique = messages.filter("message_id IS NOT NULL").groupBy("message_id").agg(F.min("text").alias("text")).checkpoint()
    links = reply_links(unique).checkpoint()
    # Every message points at an ancestor.  Each round doubles how far up those point that are not at the top yet.
    now = rising = links.select("message_id", F.col("reply_to").alias("up"), F.lit(1).alias("depth"))
    while True:
        above = now.select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        rising = rising.join(above, "up").select("message_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth")).checkpoint()
        if rising.isEmpty():
            break
        now = (now.unionByName(rising).groupBy("message_id").agg(F.max(F.struct("depth", "up")).alias("top"))
               .select("message_id", "top.up", "top.depth").checkpoint())
    own = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"(?m)^(?:[ \t]?>)+.*(?:\n|\z)", ""), F.lit(" \t\r\n"))
    placed = (unique.select("message_id", own.alias("text")).join(links, "message_id", "left")
              .join(now.select("message_id", "up", "depth"), "message_id", "left")
              .select(F.coalesce("up", "message_id").alias("conversation_id"), "message_id", "reply_to", F.coalesce("depth", F.lit(0)).alias("depth"), "text"))
    placed = ranked(placed, [], [F.col("conversation_id"), F.col("depth"), F.col("message_id")], rank_col="nth")
    starts = placed.filter("depth = 0").select("conversation_id", F.col("nth").alias("start"))
    return placed.join(starts, "conversation_id").select(
        "conversation_id", (F.col("nth") - F.col("start") + 1).alias("position"), "message_id", "reply_to", "depth", "text")
