"""Queries that run the operators with standard settings on the corpus tables in a directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tallyplate.llm import bpe, chat_markup, sentence_pieces
from tallyplate.llm.alignment import TokenizerPair, align_tokens
from tallyplate.llm.byte_level import ByteVocabulary
from tallyplate.llm.chat import format_conversations
from tallyplate.llm.decontamination import find_benchmark_items
from tallyplate.llm.embedding_dedup import group_similar_vectors
from tallyplate.llm.language_id import predict_languages
from tallyplate.llm.language_model import score_with_language_model
from tallyplate.llm.language_profiles import train_profiles
from tallyplate.llm.quality import score_quality, train_quality_model
from tallyplate.llm.simhash import group_near_duplicates
from tallyplate.llm.spelling import group_spellings, extract_letter_runs
from tallyplate.llm.substring_dedup import remove_duplicate_substrings
from tallyplate.llm.token_links import count_links, summarize_alignments
from tallyplate.llm.toxicity import score_toxicity, train_severity_model
from tallyplate.sources import materialize
from tallyplate.sources.tables import table_path

VOCABULARY_FILE = "word_bpe_49k.json"
BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
QUALITY_CUTOFF = 0.3
MIN_SPELLING_LENGTH = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark`, `embeddings` or `conversations` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the BPE vocabulary from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return bpe.Vocabulary(resolve_tokenizer_path(tokenizer_dir, VOCABULARY_FILE))


def load_default_piece_model(
    tokenizer_dir: str | None = None,
) -> sentence_pieces.PieceModel:
    """Load the SentencePiece model from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return sentence_pieces.PieceModel(
        resolve_tokenizer_path(tokenizer_dir, PIECE_MODEL_FILE)
    )


def load_default_tokenizer_pair(tokenizer_dir: str | None = None) -> TokenizerPair:
    """Load the byte-level vocabulary as tokenizer A and the SentencePiece model as tokenizer B."""
    byte_vocabulary = ByteVocabulary(
        resolve_tokenizer_path(tokenizer_dir, BYTE_VOCABULARY_FILE)
    )
    return TokenizerPair(byte_vocabulary, load_default_piece_model(tokenizer_dir))


def held_out(num_folds: int = 5, fold: int = 0) -> Column:
    """Return a boolean column marking the documents held out from training for evaluation."""
    document_fold = crc32(col("doc_id").cast("string")) % num_folds
    return document_fold.eqNullSafe(fold).alias("held_out")


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each document is toxic, and its expected severity from 0 to 3."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = _labels(spark, data_dir, "toxic")
    model = train_severity_model(documents, labels, split_flags_into=3)
    return score_toxicity(documents, model).drop("document")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a bigram model trained on six sevenths of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = held_out(7, 2)
    scores_df = score_with_language_model(documents, ~is_held_out)
    return scores_df.select("doc_id", is_held_out, *scores_df.columns[1:])


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings at a cosine similarity threshold of 0.95 and flag one to keep per group."""
    return group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, match count, and closest item and distance."""
    documents = read_corpus_table(spark, data_dir, "documents")
    matches_df = find_benchmark_items(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    closest_match = get("matches", 0)
    return matches_df.select(
        "doc_id",
        "contaminated",
        size("matches").cast("bigint").alias("n_matches"),
        closest_match["item_id"].alias("item_id"),
        closest_match["distance"].alias("distance"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and whether it meets `QUALITY_CUTOFF`."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(
        documents, _labels(spark, data_dir, "quality").where(~held_out())
    )
    predicted = (col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", held_out(), "score", predicted
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Return digests of each conversation's turns and loss mask, parsed from its formatted text."""
    return chat_markup.audit(
        format_conversations(conversations, chat_markup.render, turnwise=True)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely language of each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions_df = predict_languages(
        documents, train_profiles(documents.where(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out(), "lang_pred", "score", "agreement"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return _compute_token_digests(
        bpe.encode(documents, load_default_vocabulary(), decode_again=True), " "
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate spans of 35+ words, and hash the remaining text."""
    deduplicated_df = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), window=35
    )
    # Skip single spaces: they are the most common separator and need no replacement.
    normalized_text = regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    text_digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", text_digest)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its group at Hamming distance 2."""
    documents = read_corpus_table(spark, data_dir, "documents")
    groups_df = group_near_duplicates(documents, shingle_words=3, max_distance=2)
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's byte-level to SentencePiece alignment and how typical it is."""
    documents = read_corpus_table(spark, data_dir, "documents")
    tokenizers = load_default_tokenizer_pair()
    alignments_df = materialize(align_tokens(documents, tokenizers), "alignments")
    return summarize_alignments(
        alignments_df, count_links(alignments_df, tokenizers), tokenizers
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the documents to the canonical spelling it may be a variant of."""
    words_df = extract_letter_runs(
        read_corpus_table(spark, data_dir, "documents"), MIN_SPELLING_LENGTH
    )
    return group_spellings(words_df, MIN_SPELLING_LENGTH)


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = load_default_piece_model()
    return _compute_token_digests(
        sentence_pieces.encode(documents, model, decode_again=True), ","
    )


def _compute_token_digests(encoded_df: DataFrame, separator: str) -> DataFrame:
    serialized_ids = array_join(col("ids").cast("array<string>"), separator)
    return encoded_df.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", col(label_column).alias("label")
    )
