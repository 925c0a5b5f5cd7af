"""Exact duplicates by an extendible-hash index in shared files.

Every document becomes a small index entry under a 64-bit key of its text without
white space.  The directory starts with one bucket and doubles: a bucket with too
many entries splits on the next bit of the key, so each bucket is one range of keys
and the directory follows the data.  Buckets are files of their own in the shared
folder.  Texts that meet under one key are compared byte for byte; different ones are
chained, i.e. numbered within their key.

Only DataFrame functions are used.  A text with any number of copies is fine: copies
are counted and compared by partial aggregation, and never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from promolens.llm.storage import saved, table
from promolens.session import run_dir

WHITESPACE = " \t\n\x0b\x0c\r"
#: Entries a bucket holds before it splits.
CAPACITY = 50_000
#: The directory doubles at most this often, so it never exceeds 65,536 slots.
DEEPEST = 16


def _keyed(docs: DataFrame, key_bits: int) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return (docs.select("doc_id", text.alias("text"), F.translate(text, WHITESPACE, "").alias("bare"))
            .withColumn("key", F.shiftright(F.xxhash64("bare"), 64 - key_bits)))


def _chains(keyed: DataFrame) -> DataFrame | None:
    """Numbers (key, bare, chain) of the different texts under each shared key, if any."""
    compared = keyed.groupBy("key").agg(F.min("bare").alias("low"), F.max("bare").alias("high"))
    shared = saved(compared.where("low <> high").select("key"), "shared_keys")
    if shared.isEmpty():
        return None
    texts = keyed.join(shared, "key", "left_semi").select("key", "bare").distinct()
    return texts.withColumn("chain", F.row_number().over(Window.partitionBy("key").orderBy("bare")))


def directory(entries: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """(slot, depth, bucket): the bucket of each 16-bit key prefix in use.

    ``depth`` is the number of leading key bits that name the bucket: the fewest that
    leave at most ``capacity`` entries in it, or all 16.
    """
    slots = entries.groupBy("slot").agg(F.count("*").alias("n"))
    splits = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(DEEPEST))).alias("depth"))
    splits = splits.withColumn("prefix", F.expr(f"slot div cast(pow(2, {DEEPEST} - depth) as bigint)"))
    fitting = (splits.groupBy("depth", "prefix").agg(F.sum("n").alias("held"))
               .where((F.col("held") <= capacity) | (F.col("depth") == DEEPEST)))
    return (splits.join(fitting, ["depth", "prefix"]).groupBy("slot")
            .agg(F.min(F.struct("depth", "prefix")).alias("first"))
            .select("slot", F.col("first.depth").alias("depth"),
                    F.concat(F.lit("b"), F.expr("right(lpad(bin(first.prefix), 16, '0'), first.depth)")).alias("bucket")))


def write_index(docs: DataFrame, path: str, capacity: int = CAPACITY, key_bits: int = 64) -> None:
    """Write the index of ``docs`` to the new folder ``path``, one subfolder per bucket.

    Entries: doc_id, key, chain, sha256 of the text without white space, characters of
    the original text.
    """
    keyed = _keyed(docs, key_bits)
    chains = _chains(keyed)
    if chains is None:
        keyed = keyed.withColumn("chain", F.lit(0))
    else:
        keyed = keyed.join(chains, ["key", "bare"], "left").withColumn("chain", F.coalesce("chain", F.lit(0)))
    entries = saved(keyed.select("doc_id", "key", "chain", F.sha2("bare", 256).alias("sha256"),
                                 F.char_length("text").alias("characters"),
                                 F.shiftrightunsigned("key", 64 - DEEPEST).alias("slot")), "index_entries")
    (entries.join(F.broadcast(directory(entries, capacity)), "slot").drop("slot", "depth")
     .hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path))


def exact_duplicates(docs: DataFrame, capacity: int = CAPACITY, key_bits: int = 64) -> DataFrame:
    """Each row's group of equal texts: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal when they agree after deleting ASCII white space; null counts as
    empty.  The row with the most characters stays, and of those the one with the
    smallest doc_id; a missing doc_id comes last.  Repeated rows are counted in
    ``group_size``, and all rows equal to the one that stays are marked ``kept``.
    Other columns are ignored.  ``key_bits`` shortens the keys, to test chaining.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "duplicate_index")
    write_index(docs, path, capacity, key_bits)
    kind = docs.schema["doc_id"].dataType.simpleString()
    index = spark.read.schema(f"doc_id {kind}, key bigint, chain int, sha256 string, characters int, "
                              "bucket string").parquet(path)
    text = ["bucket", "key", "chain"]
    order = F.struct((-F.col("characters")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    groups = saved(index.groupBy(*text).agg(F.min(order).alias("first"), F.count("*").alias("group_size")), "groups")
    return index.join(groups, text).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
         & (-F.col("characters") == F.col("first.shorter"))).alias("kept"),
        F.col("sha256").alias("text_sha256"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts in the documents table, ignoring white space."""
    return exact_duplicates(table(spark, folder, "documents"))


#: The same groups stated as SQL.
EXACT_DUPLICATES_SQL = r"""
with bare as (
    select doc_id, length(coalesce(text, '')) as characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') as bare
    from documents)
select doc_id, keep_id, group_size, doc_id = keep_id as kept, sha256(bare) as text_sha256
from (select *, first_value(doc_id) over (partition by bare order by characters desc, doc_id) as keep_id,
             count(*) over (partition by bare) as group_size from bare)
"""
