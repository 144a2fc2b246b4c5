"""Test chat formatting and the prefix trie against reference implementations. All turns are synthetic."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import col

from tastegrid.llm import prefix_trie as tries
from tastegrid.llm import queries
from tastegrid.llm.bpe import ByteBpe
from tastegrid.llm.chat_template import ChatTemplate
from tastegrid.llm.chat_trees import format_chats
from tastegrid.llm.range_minima import FIELDS, LEFT, RIGHT, SparseTable
from tastegrid.plans.staging import create_small_table
from tests.llm import brute_force, made_up
from tests.llm.brute_force import in_any_order
from tests.support import collect_sorted_rows

ROWS = made_up.make_shared_prefix_turns()
TURNS_BY_CONVERSATION = brute_force.group_turns_by_conversation(ROWS)


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_file(queries.BYTE_RANKS_FILE)


@pytest.fixture(scope="module")
def flat_format(bpe):
    """Return a function that encodes one conversation as token ids and a loss mask, without prefix sharing."""
    encode = brute_force.load_tiktoken_encoding(queries.BYTE_RANKS_FILE).encode_ordinary
    opening_id, separator_id, closing_id = range(len(bpe.tokens), len(bpe.tokens) + 3)

    def format_turns(turns):
        ids, mask = [], []
        for role, text in turns:
            ids += [opening_id, *encode(role), separator_id, *encode(text), closing_id]
            mask += (
                [False] * (len(encode(role)) + 2)
                + [role == "assistant"] * len(encode(text))
                + [False]
            )
        return ids, mask

    return format_turns


def test_escaping_covers_all_control_strings_and_round_trips(spark):
    template = ChatTemplate()
    fragments = ["<", "\\", "/s>", "[", "INST]", "</s>", "/", "\n"]
    texts_df = create_small_table(
        spark,
        [("".join(text),) for text in itertools.product(fragments, repeat=4)],
        "text string",
    )
    escaped_col = template.escaped(col("text"))
    for text, escaped, unescaped in texts_df.select(
        "text", escaped_col, template.unescaped(escaped_col)
    ).collect():
        assert unescaped == text
        assert not any(control in escaped for control in template.controls)
        assert escaped == text or any(
            control in text.replace("\\", "") for control in template.controls
        )


@pytest.mark.parametrize(
    "markers",
    [("<a", "<ab", "[c"), ("<a", "<b", "<"), ("<a", "<b", "[<"), ("<a", "<b", "[\\")],
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(*markers)


@pytest.mark.parametrize(
    "max_tokens, branch_size", [(100_000, 1000), (60, 1000), (100_000, 4)]
)
def test_each_conversation_attends_to_exactly_its_own_tokens(
    spark, bpe, flat_format, max_tokens, branch_size
):
    trees = format_chats(
        made_up.create_conversations_df(spark, ROWS),
        bpe,
        max_tokens=max_tokens,
        branch_size=branch_size,
    )
    actual_by_path, weighted_loss = {}, 0
    for sequence in trees.sequences.collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        positions = np.frombuffer(sequence.position_ids, "<u4")
        mask = np.frombuffer(sequence.loss_mask, bool)
        assert len(ids) == sequence.n_tokens and (
            len(ids) <= max_tokens or len(sequence.ends) == 1
        )
        assert [node.start for node in sequence.nodes] == [
            0,
            *(node.end for node in sequence.nodes[:-1]),
        ]
        weighted_loss += sum(
            node.n_convs * mask[node.start : node.end].sum() for node in sequence.nodes
        )
        for path_id, last_node_index in sequence.ends:
            node = sequence.nodes[last_node_index]
            attended_indices = np.concatenate(
                [np.arange(*span) for span in [*node.ancestors, (node.start, node.end)]]
            )
            assert positions[attended_indices].tolist() == list(
                range(len(attended_indices))
            )
            actual_by_path[path_id] = (
                ids[attended_indices].tolist(),
                mask[attended_indices].tolist(),
            )

    expected = {
        conv_id: flat_format(turns) for conv_id, turns in TURNS_BY_CONVERSATION.items()
    }
    assert {
        conv_id: actual_by_path[path_id] for conv_id, path_id in trees.members.collect()
    } == expected
    assert weighted_loss == sum(sum(mask) for _, mask in expected.values())


def test_deduplicates_shared_prefix_turns(spark, bpe, flat_format):
    sequences = format_chats(
        made_up.create_conversations_df(spark, ROWS), bpe, max_tokens=100_000
    ).sequences.collect()
    prefixes = {
        tuple(turns[: depth + 1])
        for turns in TURNS_BY_CONVERSATION.values()
        for depth in range(len(turns))
    }
    assert len(sequences) == sum(len(prefix) == 1 for prefix in prefixes)
    assert sum(row.n_tokens for row in sequences) == sum(
        len(flat_format(prefix[-1:])[0]) for prefix in prefixes
    )


def test_shared_system_prompt_splits_into_branches_regardless_of_plan(
    spark, tight_spark, bpe
):
    rows = [
        row
        for i in range(200)
        for row in [(i, 0, "system", "Be brief."), (i, 1, "user", str(i))]
    ]
    default_df, low_limits_df = (
        format_chats(
            made_up.create_conversations_df(session, rows, n_partitions),
            bpe,
            branch_size=16,
        ).sequences
        for session, n_partitions in ((spark, 2), (tight_spark, 5))
    )
    assert collect_sorted_rows(default_df) == collect_sorted_rows(low_limits_df)
    branch_stats = default_df.selectExpr("spark_partition_id()", "size(ends)").collect()
    assert (
        sorted(size for _, size in branch_stats) == [8, *[16] * 12]
        and len({partition_id for partition_id, _ in branch_stats}) > 3
    )


def test_custom_template_includes_closing_marker_in_loss_mask(spark, bpe):
    template = ChatTemplate(
        "<|start|>", "<|said|>", "<|end|>", (), ("bot",), learn_closing=True
    )
    rows = [(1, 0, "me", "a<|end|>"), (1, 1, "bot", "</s>")]
    (row,) = (
        format_chats(made_up.create_conversations_df(spark, rows), bpe, template)
        .read_back()
        .collect()
    )
    assert (
        row.formatted
        == r"<|start|>me<|said|>a<\|end|><|end|><|start|>bot<|said|></s><|end|>"
    )
    assert row.learned == ["</s><|end|>"]


def test_edge_case_conversations_round_trip(either_spark):
    rows = [*ROWS, *made_up.make_edge_case_turns()]
    report = queries.chat_format_report(
        made_up.create_conversations_df(either_spark, rows)
    ).collect()
    expected = [
        (conv_id, *brute_force.chat_digests(turns))
        for conv_id, turns in brute_force.group_turns_by_conversation(rows).items()
    ]
    assert in_any_order(row[:5] for row in report) == in_any_order(expected)


@pytest.mark.parametrize("size", [1, 2, 7, 64])
def test_sparse_table_extend_stops_at_first_lcp_below_depth(size):
    lcps = np.random.default_rng(size).integers(0, 4, size)
    gaps = np.ones((len(FIELDS), size), np.int64)
    gaps[0] = lcps
    starts, depths = (axis.ravel() for axis in np.indices((size + 1, 5)))
    initial_aggregates = np.pad([depths], ((0, len(FIELDS) - 1), (0, 0)))
    for direction in (LEFT, RIGHT):
        aggregates, stops = SparseTable(gaps).extend(
            initial_aggregates, starts, direction
        )
        for start, depth, stop, totals in zip(starts, depths, stops, aggregates.T):
            candidate_lcps = lcps[start:] if direction == RIGHT else lcps[:start][::-1]
            matched_lcps = candidate_lcps[
                : np.argmin([*(candidate_lcps >= depth), False])
            ]
            assert stop == start + direction * len(matched_lcps)
            assert (totals[FIELDS.index("n")], totals[FIELDS.index("ends")]) == (
                len(matched_lcps),
                np.sum(matched_lcps == depth),
            )


@pytest.mark.parametrize("block_size", [4, 11])
def test_trie_matches_reference_with_multiple_block_levels(
    tight_spark, monkeypatch, block_size
):
    monkeypatch.setattr(tries, "BLOCK_SIZE", 8)
    monkeypatch.setattr(tries, "PREFIXES_AT_ONCE", 5)
    trie = tries.build_prefix_trie(
        made_up.create_conversations_df(tight_spark, ROWS), block_size=block_size
    )
    nodes = (
        trie.with_end_digests()
        .selectExpr("* EXCEPT (first_rank, n_ends)", "first_rank", "n_ends")
        .collect()
    )
    assert in_any_order(node[:-2] for node in nodes) == in_any_order(
        brute_force.trie_nodes(TURNS_BY_CONVERSATION)
    )

    turns_by_rank = [
        TURNS_BY_CONVERSATION[conv_id]
        for _, conv_id in collect_sorted_rows(trie.members, "rank", "conv_id")
    ]
    for node in nodes:
        prefix, members = (
            TURNS_BY_CONVERSATION[node.conv_id][: node.depth],
            turns_by_rank[node.first_rank :][: node.n_convs],
        )
        assert all(turns[: node.depth] == prefix for turns in members)
        assert [turns == prefix for turns in members] == [
            i < node.n_ends for i in range(node.n_convs)
        ]


def test_trie_handles_edge_case_and_empty_conversations(spark):
    rows = [
        *ROWS,
        *made_up.make_edge_case_turns(),
        *((8000 + i, turn, "user", "on") for i in range(3) for turn in range(90 + i)),
    ]
    conv_ids_df = create_small_table(
        spark, [(-77,), (9001,), (7777,), (7777,), (None,)], "conv_id long"
    )
    report_df = queries.prefix_trie_report(
        made_up.create_conversations_df(spark, rows), conv_ids_df
    ).drop("n_ends")
    expected = brute_force.trie_nodes(
        {-77: [], 7777: [], **brute_force.group_turns_by_conversation(rows)}
    )
    assert in_any_order(report_df.collect()) == in_any_order(expected)


@pytest.mark.parametrize(
    "report", [queries.chat_format_report, queries.prefix_trie_report]
)
def test_empty_input_returns_no_rows(spark, report):
    assert report(made_up.create_conversations_df(spark, [])).collect() == []
