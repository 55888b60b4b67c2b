"""Convert raw documents to token ids: filter by language, deduplicate, decontaminate and encode.

Each stage reads the full output of the previous stage. All stages except the last preserve the
input schema, including any columns beyond `doc_id`, `text`, `lang` and `n_chars`. Stages can run
independently, so each one limits the Arrow batch size used to send text to Python workers.
"""

import argparse
import hashlib
import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from tallyplate.llm import bpe
from tallyplate.llm.decontamination import drop_contaminated
from tallyplate.llm.language_id import drop_unknown_languages
from tallyplate.llm.language_profiles import train_profiles
from tallyplate.llm.queries import (
    VOCABULARY_FILE,
    read_corpus_table,
    load_default_vocabulary,
    resolve_tokenizer_path,
)
from tallyplate.llm.simhash import drop_near_duplicates
from tallyplate.llm.substring_dedup import remove_duplicate_substrings
from tallyplate.llm.tasks import limit_arrow_batch_size
from tallyplate.session import get_session
from tallyplate.sources import (
    VersionedFolder,
    current_version,
    files,
    replacing,
    scratch_folder,
)
from tallyplate.sources.tables import table_path

MIN_LANGUAGE_AGREEMENT = 0.5
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIN_REPEAT_WORDS = 35

# Stored alongside a stage's Parquet files to record the input version and settings used.
_STAGE_CONFIG_FILE = "_recipe.json"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null or letterless text, or where no language matches half the words.

    Language profiles are trained on the labelled documents, and null `lang` values are filled in.
    If no document is labelled, a warning is issued and every text containing a letter is kept.
    Duplicate rows are kept or dropped together. Long texts are not truncated, ties resolve to the
    most frequent language, and empty input produces empty output.
    """
    limit_arrow_batch_size(spark)
    return drop_unknown_languages(docs, train_profiles(docs), MIN_LANGUAGE_AGREEMENT)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group, and a repeated row once.

    A null id comes last. Null and empty texts are all of one group. All of a long text counts, and
    an empty table stays empty.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 35 or more words, and drop documents with no words left.

    Duplicate rows of that length are therefore dropped. `n_chars` is recomputed for modified texts.
    All other documents, including those with null or empty text, are unchanged. Long texts are not
    truncated, and empty input produces empty output.
    """
    limit_arrow_batch_size(spark)
    deduped = remove_duplicate_substrings(docs, window=MIN_REPEAT_WORDS)
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("document.n_chars")).otherwise(length("text"))
    document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    filtered = deduped.where(is_unchanged | (col("n_removed") < col("n_words")))
    return filtered.select(document.alias("document")).select("document.*")


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or near match of a benchmark item, or a remnant of one.

    Substring deduplication can remove part of an item, so the original documents in `sf_dir` are
    also searched. Null and empty texts are kept, and duplicate rows are kept or dropped together.
    Long texts are not truncated, and empty input produces empty output.
    """
    limit_arrow_batch_size(spark)
    original_docs = read_corpus_table(spark, sf_dir, "documents")
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), original_docs
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its `doc_id`, token `ids` and token count.

    `decoded_sha256` is the hash of the decoded tokens, which lets consumers verify that they use
    the same vocabulary. Null or empty text yields no tokens, and duplicate rows are each encoded.
    Long texts are not truncated, and empty input produces empty output.
    """
    limit_arrow_batch_size(spark)
    return bpe.encode(docs, load_default_vocabulary(), decode_again=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage's output is written as Parquet under the stage name, in `output_dir` or a scratch
    directory, and read back by the next stage. Reusing an `output_dir` resumes after the last
    stage completed with the current settings, so changing the vocabulary only reruns encoding.
    Raises `FileExistsError` if the input has changed since the previous run.
    """
    base_dir = output_dir or scratch_folder(spark, "corpus")
    settings = _settings()
    docs = read_corpus_table(spark, sf_dir, "documents")
    input_version = None
    if output_dir:
        _validate_input_signatures(spark, sf_dir, output_dir)
    for name, stage in STAGES:
        path = files.child(base_dir, name)
        config = json.dumps({"input": input_version, "settings": settings.get(name)})
        if _read_stage_config(spark, path) != config:
            result = stage(spark, docs, sf_dir)
            with replacing(spark, path) as version:
                result.write.parquet(version, mode="append")
                files.write_new_file(
                    spark, files.child(version, _STAGE_CONFIG_FILE), config.encode()
                )
        version = current_version(spark, path)
        docs = spark.read.parquet(version)
        input_version = version.rpartition("/")[2]
    return docs


def _settings() -> dict[str, dict]:
    """Return the settings that affect each stage's output, keyed by stage name."""
    vocabulary = Path(resolve_tokenizer_path(None, VOCABULARY_FILE)).read_bytes()
    return {
        "language_id": {"min_agreement": MIN_LANGUAGE_AGREEMENT},
        "simhash_near_dedup": {
            "shingle_words": SHINGLE_WORDS,
            "max_distance": MAX_BIT_DISTANCE,
        },
        "substring_dedup": {"window": MIN_REPEAT_WORDS},
        "bpe_encoding": {"vocabulary_sha256": hashlib.sha256(vocabulary).hexdigest()},
    }


def _read_stage_config(spark: SparkSession, path: str) -> str | None:
    if not VersionedFolder(spark, path).has_version():
        return None
    config_path = files.child(current_version(spark, path), _STAGE_CONFIG_FILE)
    return (
        files.read_text(spark, config_path)
        if files.exists(spark, config_path)
        else None
    )


def _validate_input_signatures(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> None:
    input_paths = (table_path(sf_dir, name) for name in ("documents", "benchmark"))
    signatures = "".join(
        f"{files.get_path_signature(spark, path)}\n" for path in input_paths
    )
    manifest_path = files.child(output_dir, "input.txt")
    files.publish(spark, manifest_path, signatures)
    if files.read_text(spark, manifest_path) != signatures:
        raise FileExistsError(
            f"{output_dir} holds the stages of other input; see {manifest_path}"
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder that holds the documents and the benchmark"
    )
    parser.add_argument(
        "output_dir", help="where every stage is stored, and resumed from"
    )
    options = parser.parse_args()
    session = get_session("corpus pipeline")
    run(session, options.data_dir, options.output_dir)
    for stage_name, _ in STAGES:
        print(current_version(session, files.child(options.output_dir, stage_name)))
