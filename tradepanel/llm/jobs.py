"""Corpus jobs: each takes a session and the folder that holds the tables."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepanel.llm import chat_format, decontamination, hard_negatives, language_id, language_model, near_duplicates, packing, personal_data, quality, secret_scan, token_counts, url_rules, whitening
from tradepanel.sources.tables import read_table


def bucket(column: str, count: int):
    """A stable number from 0 to count - 1 for each key, to hold rows out by."""
    return F.crc32(F.col(column).cast("string")) % count


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = bucket("doc_id", 4) == 2
    found = language_id.identify_languages(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    return personal_data.find_personal_data(read_table(spark, folder, "documents"), with_text=False)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.judge_quality(read_table(spark, folder, "documents"), with_text=False)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens in as few sequences of 2048 as possible."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the passage."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, by runs of two words."""
    return near_duplicates.find_near_duplicates(read_table(spark, folder, "documents"), words=2)


#: Host, path, verdict.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by PAGE_RULES."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages"), rules)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the transcripts.

    conversations: a row for each turn (conv_id, turn, role, text). A digest needs
    its conversation in order, so each is read by one task, message by message.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    events = conversations.select(F.col("conv_id").alias("conversation"), place.alias("message"), F.lit(0).alias("sequence"), F.lit("message").alias("kind"), "role", "text")

    def digest(batches):
        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        now, turns, loss, counts = None, None, None, [0, 0, 0]

        def close():
            return dict(zip(schema.names, (now[0], counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2])))

        for batch in batches:
            rows = []
            for conversation, formatted, start, end in zip(*(batch[name].to_pylist() for name in ("conversation", "formatted", "loss_start", "loss_end"))):
                if (conversation,) != now:
                    rows += [close()] if now else []
                    now, turns, loss, counts = (conversation,), sha256(), sha256(), [0, 0, 0]
                for role, text in chat_format.parse(formatted):
                    turns.update(f"{role}\n{text}\n".encode())
                    counts[0] += 1
                if start is not None:
                    trained = chat_format.unescape(formatted[start:end])
                    loss.update(trained.encode())
                    counts[1] += len(trained)
                counts[2] += len(formatted)
            yield pa.RecordBatch.from_pylist(rows, schema)
        if now:
            yield pa.RecordBatch.from_pylist([close()], schema)

    ordered = chat_format.format_conversations(events).repartition("conversation").sortWithinPartitions("conversation", "message")
    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = bucket("doc_id", 7) == 2
    found = language_model.score_texts(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and places."""
    return secret_scan.find_secrets(read_table(spark, folder, "documents"), with_text=False)


def vector_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, some of which are given another label first."""
    vectors = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", label), lambda vec_id: vec_id % 50 == 0)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in up to 32 whitened components, a row for each."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", whitening.on_grid(F.col("embedding"), 64, 1_000_000).alias("vector"))
    fitted = whitening.fit_whitening(vectors, 32)
    rows = whitening.whiten(vectors, fitted).select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>")
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))
