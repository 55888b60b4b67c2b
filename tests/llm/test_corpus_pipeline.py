"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyplate.llm import queries, tasks
from tallyplate.sources import current_version
from tests.llm import samples
from tests.support import assert_same_rows, collect_rows

RNG = random.Random(0)
LONG, PASSAGE, ITEM, *OWN = (
    samples.random_text(RNG, size) for size in (9000, 60, 20, 9, 9, 9, 9)
)
TEXTS = {
    1: LONG,
    2: LONG,
    3: f"{LONG} more",
    4: f"{OWN[0]}\n{PASSAGE}",
    5: f"{PASSAGE} {samples.random_text(RNG, 90)} {ITEM.upper()}",
    6: " ".join(PASSAGE.split()[:36]),
    7: "1234 ?!",
    8: None,
    9: f" {OWN[1]}\n\n{OWN[2]}",
    None: OWN[3],
}


def write_corpus(corpus_dir, rows, benchmark_text=ITEM):
    fields = [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string())]
    fields += [
        ("n_chars", pa.int64()),
        *((name, pa.string()) for name in samples.CONFLICTING_COLUMN_NAMES),
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(fields)), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def row(doc_id, text, lang="xx"):
    row = {"doc_id": doc_id, "text": text, "lang": lang, "n_chars": len(text or "")}
    return row | dict.fromkeys(samples.CONFLICTING_COLUMN_NAMES, "other")


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        row(doc_id, text, None if doc_id == 9 else "xx")
        for doc_id, text in TEXTS.items()
    ]
    corpus_pipeline.run(
        spark, write_corpus(corpus_dir, [*rows, rows[0]]), str(corpus_dir / "out")
    )
    paths = [
        current_version(spark, corpus_dir / "out" / name)
        for name, _ in corpus_pipeline.STAGES
    ]
    return list(map(pq.read_table, paths))


def test_each_stage_drops_expected_documents(stored):
    assert [table.sort_by("doc_id")["doc_id"].to_pylist() for table in stored] == [
        [1, 1, 2, 3, 4, 5, 6, 9, None],
        [1, 4, 5, 6, 9, None],
        [1, 4, 5, 9, None],
        [1, 4, 9, None],
        [1, 4, 9, None],
    ]


def test_preserves_columns_and_updates_length_of_trimmed_documents(stored):
    expected = [row(1, LONG), row(4, OWN[0]), row(9, TEXTS[9]), row(None, OWN[3])]
    assert stored[-2].sort_by("doc_id").to_pylist() == expected


def test_encodes_remaining_documents(stored):
    documents, encoded = (table.sort_by("doc_id") for table in stored[-2:])
    ids = (
        queries.load_default_vocabulary()
        .encode(documents["text"].combine_chunks())
        .to_pylist()
    )
    assert encoded["ids"].to_pylist() == ids
    assert encoded["n_tokens"].to_pylist() == list(map(len, ids))


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    assert collect_rows(corpus_pipeline.run(spark, write_corpus(tmp_path, []))) == []


def test_benchmark_item_fragmented_by_substring_dedup_is_fully_removed(spark, tmp_path):
    item = samples.random_text(random.Random(1), 59)
    rows = [row(1, f"{OWN[0]} {item}"), row(2, " ".join([OWN[1], *item.split()[:36]]))]
    encoded = corpus_pipeline.run(spark, write_corpus(tmp_path, rows, item))
    expected_ids = (
        queries.load_default_vocabulary().encode(pa.array([OWN[1]])).to_pylist()
    )
    assert collect_rows(encoded.select("doc_id", "ids")) == [(2, *expected_ids)]


def run_stage(spark, corpus_dir, stage_name, rows):
    data_dir = write_corpus(corpus_dir, rows)
    documents = queries.read_corpus_table(spark, data_dir, "documents")
    return dict(corpus_pipeline.STAGES)[stage_name](spark, documents, data_dir)


def test_language_id_does_not_empty_unlabelled_corpus(spark, tmp_path):
    rows = [row(n, text, None) for n, text in enumerate([*OWN, "42", None])]
    with pytest.warns(UserWarning, match="no language was learned"):
        assert (
            run_stage(spark, tmp_path, "language_id", rows).toArrow().to_pylist()
            == rows[:-2]
        )


def test_drops_mostly_foreign_text_regardless_of_confidence(spark, tmp_path):
    rows = [
        row(1, OWN[0]),
        row(2, "zyzzy wuzzy", "yy"),
        row(3, OWN[0] + " 漢字" * 40, None),
    ]
    filtered_df = run_stage(
        spark, tmp_path, "language_id", [*rows, row(4, f"{OWN[0]} 漢字", None)]
    )
    assert_same_rows(
        collect_rows(filtered_df.select("doc_id", "lang")),
        [(1, "xx"), (2, "yy"), (4, "xx")],
    )


# Nine edge-case texts, a duplicate row, a duplicate id, a null id and a duplicated 60-word row.
EDGE_CASE_ROWS = [row(*pair) for pair in enumerate(samples.EDGE_CASE_TEXTS)]
EDGE_CASE_ROWS += [
    EDGE_CASE_ROWS[3],
    row(3, OWN[0]),
    row(None, OWN[1]) | {"n_chars": None},
]
EDGE_CASE_ROWS += [row(9, PASSAGE)] * 2


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", {0, 1, 2, 6}),
        ("simhash_near_dedup", {1, 2, 9, 13}),
        ("substring_dedup", {8, 12, 13}),
        ("benchmark_decontamination", set()),
    ],
)
def test_filter_stages_handle_edge_case_rows(
    spark, tmp_path, large_facts, name, dropped
):
    expected = [
        tuple(row.values()) for n, row in enumerate(EDGE_CASE_ROWS) if n not in dropped
    ]
    assert_same_rows(
        collect_rows(run_stage(spark, tmp_path, name, EDGE_CASE_ROWS)), expected
    )


def test_encodes_all_edge_case_rows(spark, tmp_path):
    encoded = run_stage(spark, tmp_path, "bpe_encoding", EDGE_CASE_ROWS).select(
        "doc_id", "ids"
    )
    ids = queries.load_default_vocabulary().encode(
        pa.array([row["text"] for row in EDGE_CASE_ROWS])
    )
    assert_same_rows(
        collect_rows(encoded),
        zip([row["doc_id"] for row in EDGE_CASE_ROWS], ids.to_pylist()),
    )


@pytest.mark.parametrize(
    ("own_limit", "most"), [(None, tasks.LARGE_BLOCK_BYTES), ("1m", 2 << 20)]
)
def test_arrow_batch_size_respects_default_or_configured_limit(spark, own_limit, most):
    session = spark.newSession()
    if own_limit:
        session.conf.set(tasks.BATCH_BYTES_SETTING, own_limit)
    docs = session.range(5000, numPartitions=1).selectExpr(
        "id doc_id", "repeat('a ', 2000) text"
    )
    corpus_pipeline.encode_tokens(session, docs, "")
    batches = tasks.map_blocks(
        docs, lambda batch: [{"n": [batch.nbytes]}], "n bigint", 1 << 30
    )
    sizes = [size for (size,) in collect_rows(batches)]
    assert max(sizes) <= most and sum(sizes) >= 5000 * 4000


@pytest.fixture
def started(monkeypatch):
    """Replace the stages with three stubs that each drop one document, and record their calls."""
    stage_calls = []

    def make_stub_stage(doc_id):
        def stage(spark, docs, sf_dir):
            stage_calls.append(doc_id)
            return docs.where(docs.doc_id != doc_id)

        return f"without_{doc_id}", stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stub_stage, range(3))))
    return stage_calls


def test_setting_change_reruns_stage_and_downstream_stages_even_after_failure(
    spark, tmp_path, monkeypatch, power_cut, started
):
    dirs = write_corpus(tmp_path, [row(n, "text") for n in range(4)]), str(
        tmp_path / "out"
    )
    corpus_pipeline.run(spark, *dirs)
    monkeypatch.setattr(
        corpus_pipeline, "_settings", lambda: {"without_1": {"window": 2}}
    )
    power_cut(after_commit=True)
    with pytest.raises(OSError, match="power cut"):
        corpus_pipeline.run(spark, *dirs)
    assert collect_rows(corpus_pipeline.run(spark, *dirs).select("doc_id")) == [(3,)]
    assert started == [0, 1, 2, 1, 2]


def test_vocabulary_change_affects_only_encoding_settings(tmp_path, monkeypatch):
    before = corpus_pipeline._settings()
    (tmp_path / queries.VOCABULARY_FILE).write_text("{}")
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    after = corpus_pipeline._settings()
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    assert after.keys() <= {*stage_names}
    assert [name for name in stage_names if before.get(name) != after.get(name)] == [
        "bpe_encoding"
    ]


@pytest.mark.parametrize("after_commit", [False, True])
def test_resumed_run_skips_committed_stages(
    spark, tmp_path, power_cut, started, after_commit
):
    dirs = write_corpus(tmp_path, [row(n, "text") for n in range(4)]), str(
        tmp_path / "out"
    )
    power_cut(after_commit, spared=1)
    with pytest.raises(OSError, match="power cut"):
        corpus_pipeline.run(spark, *dirs)
    for _ in range(2):
        assert collect_rows(corpus_pipeline.run(spark, *dirs).select("doc_id")) == [
            (3,)
        ]
    assert started == ([0, 1, 2] if after_commit else [0, 1, 1, 2])

    write_corpus(tmp_path, [row(9, "other input")])
    with pytest.raises(FileExistsError, match="other input"):
        corpus_pipeline.run(spark, *dirs)
