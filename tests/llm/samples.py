"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE\x00two three four\x1cfive",
    "Ünï ΣΊΣΥΦΟΣ İ é 漢字 🌶",
    "12 + 30 = 42",
    "x" * 30_000,
    "again " * 3000,
]

# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "document result score claim copy node digest id text_hash spans cut matches contaminated "
    "n_words n_removed lang_pred ids label learn section component_id block a.b"
).split()


def random_text(
    rng: random.Random,
    num_words: int,
    alphabet: str = "aeioklmnrst",
    max_word_length: int = 8,
) -> str:
    """Generate space-separated random words from the given alphabet."""
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, max_word_length)))
        for _ in range(num_words)
    )
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Build documents with conflicting columns in up to three partitions. Ids default to 0..n-1."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": doc_ids, "text": pa.array(texts, pa.string())})
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(3))


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Every odd text, then a repeated row, a repeated id and a null id."""
    texts = [*EDGE_CASE_TEXTS, "one", "another text under the same id", "no id at all"]
    return make_documents_df(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 3, 3, None])


def make_labels_df(spark: SparkSession, labels: list) -> DataFrame:
    """Build a DataFrame with one `label` per `doc_id`, with ids starting at 0."""
    ids = pa.array(range(len(labels)), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "label": pa.array(labels, pa.int32())})
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return df.select(
        "*", *[lit("other").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )
