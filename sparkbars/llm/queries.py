"""Corpus jobs: each takes ``(spark, table_dir)``, runs over whole tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm.collocations import collocations
from sparkbars.llm.conversations import format_conversations, read_conversations
from sparkbars.llm.copied_paragraphs import copied_paragraphs
from sparkbars.llm.decontamination import benchmark_hits
from sparkbars.llm.mixing import mix_sources
from sparkbars.llm.near_duplicates import near_duplicates
from sparkbars.llm.neighbours import nearest_neighbours
from sparkbars.llm.quality import score_quality
from sparkbars.llm.repeated_passages import repeated_passages
from sparkbars.llm.secrets import find_secrets
from sparkbars.llm.sharding import shard_documents
from sparkbars.llm.toxicity import fit_lexicon, toxicity_score


def _table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/{name}.parquet")


def _held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all ids, which no label is learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def _covered(spans: str) -> Column:
    return F.expr(f"aggregate({spans}, 0L, (n, s) -> n + s.stop - s.start)").alias("n_removed")


def near_duplicate_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_duplicates(_table(spark, table_dir, "documents"), shingle=4, percent=80)


def toxic_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    docs = _table(spark, table_dir, "documents")
    lexicon = fit_lexicon(docs, _table(spark, table_dir, "labels").where(~_held_out()))
    return docs.select("doc_id", _held_out().alias("held_out"), toxicity_score(lexicon).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def benchmark_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Words and items of the benchmark that occur in each document."""
    hits = benchmark_hits(_table(spark, table_dir, "documents"), _table(spark, table_dir, "benchmark"))
    digest = F.sha2(F.concat_ws(",", "items"), 256)
    return hits.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of each document go into the training mix."""
    return mix_sources(_table(spark, table_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """The shard of every document; no shard is over 64 MB."""
    return shard_documents(_table(spark, table_dir, "documents"))


def repeated_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bytes of each document that repeat a 200-byte string found elsewhere."""
    found = repeated_passages(_table(spark, table_dir, "documents"), length=200)
    return found.select(
        "doc_id",
        "n_bytes",
        _covered("spans"),
        F.size("spans").cast("long").alias("n_spans"),
        "kept_sha256",
    )


def secrets_in_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Credentials in every document: counts of the three common kinds, and where all of them stand."""

    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"

    found = find_secrets(_table(spark, table_dir, "documents"))
    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    base = "filter(spans, s -> s.kind IN ('assign', 'access', 'hex'))"
    return found.select("doc_id", *counts, F.sha2(F.expr(listed(base)), 256).alias("base_sha256"), F.expr(listed("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, table_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality of every document, its source as host and the language as the path below; a fifth of the labels is held out."""
    labels = _table(spark, table_dir, "labels").where(~_held_out())
    return score_quality(_table(spark, table_dir, "documents"), labels, levels=("source", "lang"))


def shared_paragraphs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Paragraphs of each document that an earlier document, or an earlier part of it, has as well."""
    found = copied_paragraphs(_table(spark, table_dir, "documents"))
    return found.select("doc_id", "n_bytes", _covered("spans"), F.size("spans").cast("long").alias("n_spans"), "spans")


def phrase_collocations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return collocations(_table(spark, table_dir, "documents"), support=100, top=2_000)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and sum up what reading them back gives: all turns, and what a model learns to write."""
    read = read_conversations(format_conversations(turns))
    said = F.expr("array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')")
    learnt = F.array_join("learnt", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
