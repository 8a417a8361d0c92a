"""Pipeline from raw documents to packed training sequences. Part of `tremorline.llm`.

Each stage takes `(spark, docs, sf_dir)`. All but the last preserve the input columns,
including any extra ones, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from tremorline.llm import language, mixing, near_duplicates, packing, secret_scan
from tremorline.llm.frames import read_corpus
from tremorline.llm.queries import mix_plan
from tremorline.session import materialize, release
from tremorline.sources.inputs import ensure_min_parallelism


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the languages labeled in the corpus.

    Drops texts that are null or have no letters, and drops every row if no document has a `lang`.
    A document's own label, null or not, is left unchanged and is not used as a filter condition.
    """
    docs = ensure_min_parallelism(docs)
    return language.filter_by_language_score(docs, language.train_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (five-word shingle similarity >= 0.8).

    Duplicate rows are kept once. Texts without words and rows with a null id are all kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded credentials and update `n_chars`. Other rows are unchanged."""
    redacted_df = secret_scan.redact_secrets(
        docs.select("text", struct("*").alias("row"))
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    is_redacted = col("text") != col("row.text")
    return redacted_df.select(
        inline(array(when(is_redacted, updated_row).otherwise(col("row"))))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using source weights that cycle through 1, 2, 3, capped at 3 epochs.

    Upsampled documents keep their ids. Null counts as one source; texts without words are dropped.
    """
    return mixing.apply_mix(docs, mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into 1024-token sequences.

    Returns each piece with its token `ids`. A null or empty text yields only the EOS token.
    """
    return packing.pack_pieces(
        packing.chunk_documents(docs), packing.choose_stream_count(docs)
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_copies),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
