"""Queries that run each operator on a full table and return one verifiable row per input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tremorline.llm import chat, language, mixing, packing, secret_scan, sharding, warc
from tremorline.llm.capture_index import build_capture_histories
from tremorline.llm.embedding_duplicates import find_embedding_duplicates
from tremorline.llm.frames import read_corpus
from tremorline.llm.graph_search import build_index, search
from tremorline.llm.near_duplicates import find_near_duplicates
from tremorline.session import materialize_with_count, create_scratch_folder
from tremorline.sources.inputs import ensure_min_parallelism

SOURCE_WEIGHTS = (1, 2, 3)


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC, read the records back, and return their merged capture index."""
    archive_dir = create_scratch_folder(spark, "archives").path
    warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    index = build_capture_histories(
        warc.read_archives(spark, archive_dir, payloads=False)
    )
    record_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(*record_cols, "url_key", "capture_number", "position")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan = mix_plan(ensure_min_parallelism(read_corpus(spark, data_dir)))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def mix_plan(documents: DataFrame) -> DataFrame:
    """Plan a data mix with `SOURCE_WEIGHTS` assigned to the sources round-robin."""
    sizes = mixing.compute_document_sizes(documents)
    return mixing.plan_mix(
        sizes, mixing.assign_round_robin_weights(sizes, SOURCE_WEIGHTS)
    )


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language classifier training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents not held out."""
    documents = ensure_min_parallelism(read_corpus(spark, data_dir))
    model = language.train_model(documents.filter(~held_out()))
    return language.identify_languages(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        array_join("languages.lang", ",").alias("languages"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum.

    When a document is split, only its first piece may have fewer than 1024 tokens.
    """
    documents = read_corpus(spark, data_dir)
    pieces = packing.chunk_documents(
        ensure_min_parallelism(documents), short_first=True
    )
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    return packing.pack_pieces(
        pieces.drop("ids"), packing.choose_stream_count(documents)
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain `text` turns and return digests of the content recoverable from the output."""
    with_parts = turns.withColumn("parts", chat.text_parts(col("text")))
    multi_section_ids, count = materialize_with_count(
        chat.find_multi_section_conversations(turns)
    )

    def compute_digests(df: DataFrame, gather: bool) -> DataFrame:
        return chat.digest_conversations(chat.format_conversations(df), gather)

    if not count:
        return compute_digests(with_parts, gather=False)
    join_cond = with_parts.conv_id.eqNullSafe(multi_section_ids.conv_id)
    single_section, multi_section = (
        with_parts.join(multi_section_ids, join_cond, how) for how in ("anti", "semi")
    )
    return compute_digests(single_section, gather=False).union(
        compute_digests(multi_section, gather=True)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest other `embeddings` rows for each row whose id is divisible by 50."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % 50 == 0).withColumn(
        "query_id", col("vec_id")
    )
    return search(build_index(vectors), queries, k=5, exclude_own_row=True)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to eight shuffled shards and return each one's stored shard and slot."""
    sharded = sharding.shuffle_into_shards(read_corpus(spark, data_dir))
    stored = sharding.write_shards(
        sharded, (create_scratch_folder(spark, "shards") / "rows").path
    )
    return stored.select(
        "doc_id",
        sharding.record_size(col("text")).alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches and cluster within its label, at cosine similarity >= 0.93."""
    return find_embedding_duplicates(
        read_corpus(spark, data_dir, "embeddings"), label="label"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.85."""
    return find_near_duplicates(
        ensure_min_parallelism(read_corpus(spark, data_dir)), threshold=0.85
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext findings, and all findings' spans."""
    scanned = secret_scan.find_secrets(read_corpus(spark, data_dir))
    plaintext_secrets = F.filter("secrets", lambda secret: size(secret.encodings) == 0)

    def count_secrets(kind: str) -> Column:
        return size(
            F.filter(plaintext_secrets, lambda secret: secret.kind == kind)
        ).cast("long")

    def format_spans(secrets: Column) -> Column:
        spans = transform(secrets, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            count_secrets(rule.kind).alias(f"n_{rule.kind}")
            for rule in secret_scan.RULES
        ),
        sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
