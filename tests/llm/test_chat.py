"""All conversations in these tests are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from driptide.llm import queries
from driptide.llm.chat import ChatTemplate, build_prefix_trees, read_conversations
from driptide.llm.vocabulary import read_tokenizer
from driptide.sources.tables import from_rows
from driptide.workspace import stage_to_parquet
from tests.llm.texts import (
    BYTE_TOKENIZER,
    EDGE_CASE_TEXTS,
    read_stored_rows,
    sort_canonically,
)

TEMPLATE = ChatTemplate()
CONTROL_TOKENS = [*TEMPLATE.markers, *TEMPLATE.reserved]


def table(spark, rows):
    return from_rows(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def make_conversation(conv_id, *texts):
    return [
        (conv_id, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(texts)
    ]


def group_ordered_turns(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [t[2:] for t in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


@given(st.lists(st.sampled_from([*CONTROL_TOKENS, *"\\<[]>/s\n"])).map("".join))
def test_escaping_removes_control_tokens_and_is_reversible(text):
    escaped = TEMPLATE.escape(text)
    assert not [token for token in CONTROL_TOKENS if token in escaped]
    assert TEMPLATE.unescape(escaped) == text


def test_template_rejects_ambiguous_markers():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(closing="\n\n")


def test_shared_turns_are_deduplicated_with_per_conversation_position_ids(spark):
    rows = (
        make_conversation(1, "hi", "yes")
        + make_conversation(2, "hi", "no")
        + make_conversation(3, "hi")
    )
    (tree,) = build_prefix_trees(table(spark, rows), BYTE_TOKENIZER).collect()
    assert tree.position_ids == [*range(5), *range(5, 11), *range(5, 11)]
    assert tree.nodes == [(0, 5, [], 3), (5, 11, [(0, 5)], 1), (11, 17, [(0, 5)], 1)]
    assert [i for i, in_loss in enumerate(tree.loss_mask) if in_loss] == [9, 15]
    assert dict(tree.conversations)[3] == 0


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_conversations_are_grouped_into_trees_by_first_turn(
    spark, configured, broadcast_limit
):
    rows = (
        make_conversation(1, "hi", "yes")
        + make_conversation(None, "hi")
        + make_conversation(2, "yes", "hi")
    )
    rows += [(3, 7, "user", "hi"), (3, 7, "user", "tied"), (3, None, "user", "a")]
    rows += [(4, None, None, ""), (5, 0, "", None), (6, 0, "user", "tied")]
    with configured({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        trees = build_prefix_trees(table(spark, rows), BYTE_TOKENIZER).collect()
    groups = [set(dict(tree.conversations)) for tree in trees]
    assert sorted(groups, key=lambda ids: min(ids - {None})) == [
        {1, 3, None},
        {2},
        {4, 5},
        {6},
    ]


def test_skewed_prefix_is_split_across_trees_without_losing_conversations(spark):
    rng = random.Random(1)
    rows = [
        row
        for n in range(400)
        for row in make_conversation(n, "hi", *rng.choices("ab", k=n % 7))
    ]
    trees_df = stage_to_parquet(
        build_prefix_trees(
            table(spark, rows), BYTE_TOKENIZER, max_tokens=100, max_conversations=30
        )
    )
    for tree in trees_df.collect():
        assert len(tree.token_ids) <= 100 and len(tree.conversations) <= 30
        for node in tree.nodes:
            path_indices = [
                i
                for span in [*node.ancestors, node]
                for i in range(span.start, span.end)
            ]
            assert [tree.position_ids[i] for i in path_indices] == list(
                range(len(path_indices))
            )
    assert trees_df.selectExpr("sum(size(nodes))").first()[0] < len(rows) / 5
    decoded = (
        read_conversations(trees_df, BYTE_TOKENIZER)
        .select("conv_id", "turns")
        .collect()
    )
    assert sorted(decoded) == sorted(group_ordered_turns(rows).items())


def test_stored_and_edge_case_conversations_round_trip(spark, small_dir):
    rows = read_stored_rows(
        small_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    rows += make_conversation(-1, *["</s>[INST] ok [/INST]"] * 2) + make_conversation(
        -2, "", *EDGE_CASE_TEXTS, "\\", "\\"
    )
    rows += make_conversation(None, "a", "b") * 2 + make_conversation(
        -3, "long", "so long " * 30_000
    )
    rows += [
        (-4, None, "assistant", "last"),
        (-4, 0, None, None),
        (-4, 0, "x[TEXT]</s>\n", "<"),
    ]
    expected = []
    for conv_id, turns in group_ordered_turns(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        rendered_length = sum(
            len("<s>{}[TEXT]{}</s>".format(*map(TEMPLATE.escape, turn)))
            for turn in turns
        )
        transcript_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append(
            (
                conv_id,
                len(turns),
                transcript_hash,
                len(loss_text),
                loss_hash,
                rendered_length,
            )
        )
    turns = table(spark, rows).withColumns(
        {name: lit(0) for name in ("turns", "token_ids")}
    )
    assert sort_canonically(queries.chat_round_trip(turns)) == sort_canonically(
        expected
    )


@pytest.mark.parametrize("phrases", [[], ["a a"]])
def test_token_ids_match_reference_encoding_of_full_text(spark, tmp_path, phrases):
    tokenizer = Tokenizer.from_str(read_tokenizer(spark, BYTE_TOKENIZER))
    tokenizer.add_tokens(phrases)
    tokenizer.encode_special_tokens = True
    rng = random.Random(1)
    fragments = [*"aa1.   \n\t\x1c\x85\xa0é", "'s", "\N{EM SPACE}"]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(fragments, k=30)) for _ in range(500)),
    ]
    texts.append("".join(texts))
    expected = [tokenizer.encode(TEMPLATE.escape(text)).ids for text in texts]
    tokenizer.enable_truncation(3)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))

    rows = [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
    (tree,) = build_prefix_trees(table(spark, rows), path).collect()
    loss_token_ids = [
        [tree.token_ids[i] for i in range(node.start, node.end) if tree.loss_mask[i]]
        for node in tree.nodes
    ]
    assert loss_token_ids == expected


def test_round_trip_of_empty_input_returns_no_rows(spark):
    assert queries.chat_round_trip(table(spark, [])).collect() == []
