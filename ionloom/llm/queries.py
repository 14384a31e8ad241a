"""Queries that run the operators with production settings over the full tables of a corpus folder.

The folder contains `documents`, `pages`, `benchmark`, `conversations` and `embeddings` as `<table>.parquet`.
Large outputs are reported as checksums; call the operators directly to get texts, spans and ids.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ionloom.llm.arrays import list_to_ragged
from ionloom.llm.chat import format_conversations, text_parts
from ionloom.llm.chat_digests import conversation_digests
from ionloom.llm.decontamination import find_contamination
from ionloom.llm.embedding_dedup import embedding_components
from ionloom.llm.exact_dedup import find_exact_duplicates
from ionloom.llm.hard_negatives import mine_hard_negatives
from ionloom.llm.jaccard_join import jaccard_clusters
from ionloom.llm.language import fit_language_model, identify_languages
from ionloom.llm.likelihood import fit_recurrent_model, score_documents
from ionloom.llm.main_text import extract_main_text
from ionloom.llm.packing import pack_documents
from ionloom.llm.repeats import remove_repeated_substrings
from ionloom.llm.resampling import NgramFeatures, resample
from ionloom.llm.token_files import read_token_files, write_token_files
from ionloom.llm.tokens import resolve_tokenizer_path
from ionloom.sources.files import literal_path
from ionloom.staging import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 2


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{folder}/{name}.parquet"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard threshold of 0.8 over five-word shingles."""
    return jaccard_clusters(read_corpus_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(
        read_corpus_table(spark, folder, "pages").select("page_id", "url", "html")
    )


def stored_token_ids(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as ORC token files, then read them back and return each document's offset and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, folder, "documents"),
        output_dir,
        tokenizer_path,
        END_ID,
    )
    checksum = F.arrow_udf(_crc32_of_ids, "long")("ids")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document fall within a benchmark 10-gram, and which items they match."""
    contamination = find_contamination(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )
    return contamination.select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def chat_audit(
    spark: SparkSession,
    folder: str,
    extra_turns: DataFrame | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return counts and digests for every conversation, including any `extra_turns`, from the chat template output."""
    turns = read_corpus_table(spark, folder, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    turns = turns if extra_turns is None else turns.unionByName(extra_turns)
    tokenizer_path = resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    return conversation_digests(
        format_conversations(turns, text_parts(F.col("text")), tokenizer_path)
    )


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the bytes and spans removed from each document when all repeated 200-byte substrings are dropped."""
    return remove_repeated_substrings(
        read_corpus_table(spark, folder, "documents")
    ).select(
        *("doc_id", "n_bytes", "n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` quarter of the documents."""
    documents = read_corpus_table(spark, folder, "documents")
    held_out = _is_held_out(4)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and connected component at a cosine similarity threshold of 0.9."""
    return embedding_components(read_corpus_table(spark, folder, "embeddings"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under models trained without the `held_out` seventh of the documents."""
    documents = read_corpus_table(spark, folder, "documents")
    held_out = _is_held_out(7)
    model = fit_recurrent_model(documents.filter(~held_out))
    return score_documents(documents, model).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        *("base_score", "score"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in 4,096-token windows that match the corpus's source mixture."""
    return checksummed_pieces(
        read_corpus_table(spark, folder, "documents"), tokenizer_dir
    ).drop("ids")


def checksummed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack `documents` and return each piece with its token `ids` and their checksum."""
    return pack_documents(
        documents, resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir), END_ID
    ).select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset", "source", "ids"),
    )


def copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as kept."""
    return find_exact_duplicates(
        read_corpus_table(spark, folder, "documents"), keep="largest"
    )


def negative_triples(
    spark: SparkSession, folder: str, embeddings: DataFrame | None = None
) -> DataFrame:
    """Mine five hard negatives for each of five positives per anchor, using every hundredth id as an anchor.

    `embeddings` defaults to the corpus table of that name.
    """
    embeddings = (
        read_corpus_table(spark, folder, "embeddings")
        if embeddings is None
        else embeddings
    )
    return mine_hard_negatives(embeddings, F.col("vec_id") % 100 == 0)


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight against the benchmark's unigrams, and its rank if in the 10% sample."""
    documents = read_corpus_table(spark, folder, "documents")
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return resample(documents, benchmark, NgramFeatures(max_words=1), seed=2024).drop(
        "n_words"
    )


def _is_held_out(n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def _crc32_of_ids(lists: pa.Array) -> pa.Array:
    ids, offsets = list_to_ragged(lists)
    ids = ids.astype("<i4", copy=False)
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())],
        pa.int64(),
    )
