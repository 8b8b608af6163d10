"""Jobs over the tables of a folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demopanel.llm import (
    byte_bpe, exact, filter_audit, language, licenses, packing, private_data, quality, repetition, reply_trees,
    simhash, token_counts, vectors,
)
from demopanel.llm.chat_template import read_turns, unescape
from demopanel.sources.sinks import materialize

SHINGLE_WORDS, MAX_DISTANCE = 4, 4
SEQUENCE_TOKENS, END_ID = 1024, 2
LEAST_COSINE = 0.93


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document, decodes the ids again, and returns digests of both."""
    bpe = byte_bpe.ByteBpe(spark, _tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = _read(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    decoded = encoded.select("doc_id", "ids", bpe.decode(F.col("ids")).alias("bytes"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups all documents whose 4-word-shingle fingerprints are linked by 4 or fewer differing bits."""
    groups = simhash.near_duplicates(_read(spark, folder, "documents"), SHINGLE_WORDS, MAX_DISTANCE)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def _fold(folds: int) -> Column:
    """The fold of each row by a checksum of its doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _piece_table(spark: SparkSession, docs: DataFrame) -> DataFrame:
    bpe = byte_bpe.ByteBpe(spark, _tokenizer_file("byte_bpe_50k.tiktoken"))
    pieces = packing.token_pieces(docs, bpe, END_ID, SEQUENCE_TOKENS)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))


def pack_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Where each piece of the given documents goes in sequences of 1024 tokens."""
    return packing.pack(_piece_table(spark, docs), SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into sequences of 1024 tokens."""
    return pack_documents(spark, _read(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents for quality; those of one fold in three teach nothing and serve as a test."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    labels = _read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(docs, labels.where(_fold(3) != 1))
    scored = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of private data in all documents."""
    docs = _read(spark, folder, "documents").select("doc_id", private_data.private_spans(F.col("text")).alias("found"))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    by_pattern = "filter(found, s -> s.by_pattern)"
    return docs.select(
        "doc_id",
        *(F.expr(f"size(filter(found, s -> s.by_pattern and s.kind = '{kind}'))").cast("bigint").alias(f"n_{kind}")
          for kind in ("email", "ip", "card", "phone")),
        F.sha2(F.expr(joined.format(by_pattern)), 256).alias("base_sha256"),
        F.expr(joined.format("found")).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of texts that are equal but for white space."""
    digest = F.sha2(exact.without_white_space(F.col("text")), 256).alias("text_sha256")
    found = exact.exact_duplicates(_read(spark, folder, "documents").select("doc_id", "text", digest))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts the language of all documents; those of one fold in four teach nothing and serve as a test."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", F.col("lang").alias("label"))
    counts = language.fit(docs.where(_fold(4) != 2))
    found = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), language.language(F.col("text"), spark, counts).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Finds known licences and licence notices in all documents."""
    return licenses.find_licenses(_read(spark, folder, "documents"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups all vectors of equal label that are linked by a cosine of 0.93 or more."""
    return vectors.near_duplicate_vectors(_read(spark, folder, "embeddings"), LEAST_COSINE)


def tokens_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of each line of all documents, each document being encoded as a whole."""
    bpe = byte_bpe.ByteBpe(spark, _tokenizer_file("byte_bpe_50k.tiktoken"))
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n")
    counts = token_counts.tokens_per_part(bpe, lines, "\n")
    return _read(spark, folder, "documents").select("doc_id", F.posexplode(counts).alias("line", "n_tokens"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """How five usual document filters overlap in each source, in every order in which they could be applied."""
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = _read(spark, folder, "documents").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.monotonically_increasing_id().alias("number"),
        text.alias("text"), F.filter(F.split(text, "[ \\t-\\r]+"), lambda word: word != "").alias("words"),
    ).select(
        "doc_id", "part", "number", F.sha2("text", 256).alias("digest"),
        (F.size("words") < 200).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
    )
    measured = materialize(measured, "measured_documents")
    # Written first, so that Spark can split the join where one text has many of the rows.
    repeated = measured.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    repeated = materialize(repeated.where("copies > 1").drop("copies"), "repeated_texts")
    labels = _read(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    documents = measured.join(repeated, "digest", "left").join(labels, "doc_id", "left").withColumn("E", F.col("doc_id") > F.col("first_id"))
    return filter_audit.audit_filters(documents, "part", "ABCDE", ["good", "toxic"])


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """The strongest repetition of each document, with digests of all of them and of the text without them.

    Repetitions have 24 or more words and 3 or more periods. The strongest one has
    the most periods; of equally strong ones the first counts, then the shortest period.
    """
    found = docs.select("doc_id", repetition.periodic_runs(F.col("text"), 24, 3).alias("found")).select("doc_id", "found.*")
    strongest = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"] / run["period"]).alias("periods"), run["start"].alias("start"), run["period"].alias("period"), run["length"].alias("length"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("strongest", strongest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Formats conversations as chats, reads them back, and returns digests of their turns and of the learned texts.

    Turns follow each other by number, those without a number last; of equal
    numbers, by role and text.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), F.asc_nulls_last("role"), F.asc_nulls_last("text"))
    messages = conversations.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(in_order).alias("message_id"), "role", "text", F.lit(None).cast("double").alias("score"))
    messages = messages.withColumn("parent_id", F.col("message_id") - 1)

    @F.arrow_udf("struct<turns:array<string>,learned:string>")
    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        found = []
        for text, learned in zip(texts.to_pylist(), spans.to_pylist()):
            turns = [f"{role}\n{said}\n" for role, said in read_turns(text)]
            found.append({"turns": turns, "learned": "".join(unescape(text[span["start"] : span["end"]]) for span in learned)})
        return pa.array(found, pa.struct([("turns", pa.list_(pa.string())), ("learned", pa.string())]))

    chats = reply_trees.format_conversations(messages)
    return chats.withColumn("found", read("formatted", "learned")).select(
        F.col("tree_id").alias("conv_id"), F.size("found.turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join("found.turns", ""), 256).alias("turns_sha256"),
        F.length("found.learned").cast("bigint").alias("loss_chars"), F.sha2("found.learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
