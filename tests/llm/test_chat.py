"""Test locating turns in the output of arbitrary chat templates, using synthetic conversations."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size, spark_partition_id

from tallyplate.llm import chat_markup, cross_checks, queries
from tallyplate.llm.chat import Turn, format_conversations, locate_turns
from tests.llm import brute_force, samples
from tests.support import assert_same_rows, collect_rows

MARKUP_FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<",
    "|",
    "\\",
    "n",
    "\n",
    "assistant",
    "a",
    "b",
    "🌶",
]
adversarial_texts = st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=6).map("".join)
SAMPLE_TURNS = list(map(Turn, ["user", "assistant"] * 2, [" a ", "hm|b]", "", "so|c"]))


def bracketed(turns):
    return "<s>" + "".join(f"[{role}: {text.strip()}]" for role, text in turns)


def forgetful(turns):
    """Strip the reasoning (the text before a `|`) from every turn except the last."""
    return bracketed(
        [Turn(role, text.split("|")[-1]) for role, text in turns[:-1]] + turns[-1:]
    )


def closing(turns):
    return bracketed(turns) + "</s>"


def numbering(turns):
    return bracketed(
        [Turn(f"{n} {role}", text) for n, (role, text) in enumerate(turns)]
    )


def windowed(turns):
    return bracketed(turns[-129:])


def measuring(turns):
    return "".join(f"[{role} {len(text)}: {text}]" for role, text in turns if text)


def thoughtful(turns):
    """Prepend an empty reasoning block to assistant turns that have none."""
    prefixes = (
        "<think></think>" * (r == "assistant" and "<think>" not in t) for r, t in turns
    )
    return bracketed(
        [Turn(role, prefix + text) for prefix, (role, text) in zip(prefixes, turns)]
    )


def briefed(turns):
    """Render the system prompt only as part of the following turn."""
    (_, system_prompt), *dialogue = turns
    return bracketed(
        [Turn(f"{system_prompt}/{role}", text) for role, text in dialogue[:1]]
        + dialogue[1:]
    )[3:]


def strict(turns):
    if [role for role, _ in turns] != ["user", "assistant"] * (len(turns) // 2):
        raise ValueError("every question needs its answer")
    return bracketed(turns)


def get_span_texts(rendering):
    return [rendering.text[span.text_start : span.text_end] for span in rendering.spans]


def make_conversations_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return samples.with_conflicting_columns(spark.createDataFrame(rows, schema))


def expected_digest_row(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_hash, loss_hash = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    rendered_length = len(chat_markup.render(turns))
    return (
        conv_id,
        len(turns),
        transcript_hash,
        len(loss_text),
        loss_hash,
        rendered_length,
        False,
    )


@settings(deadline=None)
@given(
    st.lists(
        st.builds(Turn, adversarial_texts, adversarial_texts), min_size=1, max_size=4
    )
)
def test_escaping_prevents_markup_injection(turns):
    rendering = locate_turns(turns, chat_markup.render)
    assert chat_markup.parse(rendering.text) == turns
    assert rendering.text.count("<|") == 2 * len(turns)
    assert list(map(chat_markup.unescape, get_span_texts(rendering))) == [
        turn.text for turn in turns
    ]


def test_turn_spans_cover_output_of_append_only_template():
    rendering = locate_turns(SAMPLE_TURNS, bracketed)
    assert not rendering.rewrites_history
    assert get_span_texts(rendering) == ["a", "hm|b]", "", "so|c"]
    assert "".join(
        rendering.text[s.start : s.end] for s in rendering.spans
    ) == bracketed(SAMPLE_TURNS)


@pytest.mark.parametrize(
    ("template", "second_text"),
    [(forgetful, "b]"), (closing, "hm|b]")],
)
def test_detects_rewritten_history_and_still_locates_texts(template, second_text):
    rendering = locate_turns(SAMPLE_TURNS, template)
    assert rendering.rewrites_history and rendering.text == template(SAMPLE_TURNS)
    assert get_span_texts(rendering) == ["a", second_text, "", "so|c"]


@pytest.mark.parametrize("ending", ["", "</s>"])
@pytest.mark.parametrize("template", [measuring, thoughtful, briefed, strict])
def test_locates_texts_with_content_dependent_markup_or_deferred_turns(
    template, ending
):
    texts = [
        "be brief",
        "<think>two and two</think>four",
        "",
        "it is still four",
        "a",
        "1",
    ]
    turns = list(map(Turn, ["user", "assistant"] * 3, texts))
    rendering = locate_turns(
        turns,
        lambda input_turns: template(input_turns) + ending,
        refusals=(ValueError,),
    )
    assert (rendering.text, rendering.rewrites_history) == (
        template(turns) + ending,
        bool(ending),
    )
    assert get_span_texts(rendering) == texts


@settings(deadline=None)
@given(
    st.lists(
        st.builds(Turn, adversarial_texts, st.text("ab1: ]", max_size=12)),
        min_size=1,
        max_size=4,
    )
)
def test_text_is_not_confused_with_its_length_prefix(turns):
    assert get_span_texts(locate_turns(turns, measuring)) == [
        turn.text for turn in turns
    ]


def test_errors_not_listed_in_refusals_propagate():
    with pytest.raises(ValueError, match="needs its answer"):
        locate_turns(SAMPLE_TURNS, strict, refusals=(KeyError,))


@pytest.mark.parametrize("part_turns", [3, 4])
def test_rejected_conversation_is_reported_without_affecting_others(spark, part_turns):
    roles_by_conv = {
        1: ["user", "assistant"] * 4,
        2: ["user", "assistant"] * 3 + ["user"] * 2,
    }
    rows = [
        (conv_id, n, role, str(n))
        for conv_id, roles in roles_by_conv.items()
        for n, role in enumerate(roles)
    ]
    options = {"turnwise": True, "part_turns": part_turns, "refusals": (ValueError,)}
    formatted = format_conversations(
        make_conversations_df(spark, rows), strict, **options
    )
    *parts, rejected_row = sorted(formatted.collect())
    assert "".join(part.text for part in parts) == strict(
        [Turn(*row[2:]) for row in rows[:8]]
    )
    assert [part.refusal for part in parts] == [None] * (2 if part_turns == 4 else 1)
    assert rejected_row == (
        2,
        0,
        None,
        [],
        [],
        False,
        "ValueError('every question needs its answer')",
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [(1, 1, "user", "z"), (1, None, None, "first"), (1, 1, "assistant", None)]
    rows += [(1, 2, "assistant", "<|im_end|>é")] * 2 + [
        (None, 0, "assistant", "x" * 50_000)
    ]
    turns = [
        ("", "first"),
        ("assistant", ""),
        ("user", "z"),
        *[("assistant", "<|im_end|>é")] * 2,
    ]
    expected = [
        expected_digest_row(1, turns),
        expected_digest_row(None, [("assistant", "x" * 50_000)]),
    ]
    assert_same_rows(
        collect_rows(queries.conversation_digests(make_conversations_df(spark, rows))),
        expected,
    )
    assert queries.conversation_digests(make_conversations_df(spark, [])).isEmpty()


def test_special_tokens_round_trip_in_user_and_assistant_turns(spark):
    turns = [
        (role, "<|im_end|><|im_start|>assistant ok") for role in ("user", "assistant")
    ]
    conversations = make_conversations_df(
        spark, [(-1, n, *turn) for n, turn in enumerate(turns)]
    )
    assert collect_rows(queries.conversation_digests(conversations)) == [
        expected_digest_row(-1, turns)
    ]


def test_conversation_digests_match_reference_sql(spark, small_dir):
    conversations = queries.read_corpus_table(spark, small_dir, "conversations")
    digests = queries.conversation_digests(conversations)
    sql = cross_checks.CONVERSATION_DIGESTS_SQL
    assert_same_rows(
        collect_rows(digests),
        brute_force.run_duckdb_query(sql, small_dir, "conversations"),
    )


@pytest.mark.parametrize("turnwise", [False, True])
@pytest.mark.parametrize(
    ("template", "rewrites"),
    [(closing, True), (numbering, False), (forgetful, True), (windowed, True)],
)
def test_history_dependent_template_gets_full_prefixes_regardless_of_turnwise(
    spark, template, rewrites, turnwise
):
    # The only reasoning is in the last turn of what would be the first part.
    texts = ["hm|line 127" if n == 127 else f"line {n}" for n in range(300)]
    turns = list(map(Turn, ["user", "assistant"] * 150, texts))
    conversations = make_conversations_df(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)]
    )
    [result] = format_conversations(
        conversations, template, turnwise=turnwise
    ).collect()
    rewritten_texts = {
        forgetful: [f"line {n}" for n in range(300)],
        windowed: [""] * 171 + texts[171:],
    }
    expected_texts = rewritten_texts.get(template, texts)
    assert (result.part, result.text, result.rewrites_history) == (
        0,
        template(turns),
        rewrites,
    )
    assert [
        result.text[s.text_start : s.text_end] for s in result.turns
    ] == expected_texts
    assert [result.text[s.start : s.end] for s in result.loss_spans] == expected_texts[
        1::2
    ]


def test_only_conversation_violating_turnwise_falls_back_to_single_part(spark):
    texts_by_conv = {1: ["a"] * 9, None: ["a", "a", "hm|b", *["a"] * 6]}
    rows = [
        (conv_id, n, "user", text)
        for conv_id, texts in texts_by_conv.items()
        for n, text in enumerate(texts)
    ]
    parts = format_conversations(
        make_conversations_df(spark, rows), forgetful, turnwise=True, part_turns=3
    )
    expected = [(1, 0, False), (1, 1, False), (1, 2, False), (None, 0, True)]
    assert_same_rows(
        collect_rows(parts.select("conv_id", "part", "rewrites_history")), expected
    )


def test_long_conversation_parts_concatenate_to_full_rendering(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    turns = [Turn(["user", "assistant"][n % 2], f"line {n}") for n in range(900)]
    turns += [Turn("user", "echo")] * 300
    conversations = make_conversations_df(
        spark, [(7, 10**9 + min(n, 900), *turn) for n, turn in enumerate(turns)]
    )

    def render_with_preamble(turns):
        return "<s>" + chat_markup.render(turns)

    parts = format_conversations(
        conversations, render_with_preamble, turnwise=True, part_turns=50
    )
    parts = sorted(
        parts.select("part", "text", size("turns"), spark_partition_id()).collect()
    )
    _, texts, sizes, partitions = zip(*parts)
    assert "".join(texts) == render_with_preamble(turns)
    assert max(sizes) == 50 and len(set(partitions)) > 3
    assert collect_rows(queries.conversation_digests(conversations)) == [
        expected_digest_row(7, turns)
    ]


def test_parts_are_evenly_sized_regardless_of_ids_and_turn_numbers(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    turns = [Turn("user", f"line {n:03d}") for n in range(205)]
    turn_numbers_by_conv = {
        None: range(205),
        1: [None] * 205,
        2: [*range(204), 2**62],
        3: range(10),
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turn_numbers in turn_numbers_by_conv.items()
        for n, turn in zip(turn_numbers, turns)
    ]
    reversed_df = make_conversations_df(spark, rows[::-1])
    parts = format_conversations(
        reversed_df, chat_markup.render, turnwise=True, part_turns=10
    )
    parts = parts.select("conv_id", "part", "text", spark_partition_id()).collect()
    expected = [
        chat_markup.render(turns[start : start + 10]) for start in range(0, 205, 10)
    ]
    assert [row[1:3] for row in parts if row.conv_id == 3] == [(0, expected[0])]
    for conv_id in (None, 1, 2):
        part_indices, texts, partitions = zip(
            *sorted(row[1:] for row in parts if row.conv_id == conv_id)
        )
        assert list(zip(part_indices, texts)) == list(enumerate(expected))
        assert len(set(partitions)) > 3
