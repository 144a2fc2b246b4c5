"""Format conversations for training as prefix trees, so that shared turns are computed once.

Spark reduces each conversation to a path of digests, then deduplicates and sorts the paths, which gives the
depth-first order of the trees. The turns of each distinct conversation are then partitioned by tree. Each task
streams through its turns, tokenizes them and writes only those not shared with the previous conversation. Very
large trees, such as those under a common system prompt, are split into branches across tasks to limit skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, takewhile
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, transform

from tastegrid.llm.bpe import CHUNK_BYTES, ByteBpe
from tastegrid.llm.chat_template import ChatTemplate
from tastegrid.llm.dialogues import (
    STEP_BYTES,
    TURN_ORDER,
    build_conversation_paths,
    select_turns,
)
from tastegrid.llm.records import SizedRecord, map_records, iter_records
from tastegrid.llm.segments import ID_TYPE, Encoder, make_cached_encoder
from tastegrid.llm.texts import iter_chunks
from tastegrid.plans.joins import lookup
from tastegrid.plans.limits import num_chunks, get_shuffle_partitions
from tastegrid.plans.ranking import with_index
from tastegrid.plans.staging import stage
from tastegrid.plans.tiles import MAX_TASKS

MAX_TOKENS = 8192
BRANCH_SIZE = 256
TASK_BYTES = 128 << 20

SEQUENCE_SCHEMA = """sequence_id long, n_tokens int, ids binary, position_ids binary, loss_mask binary,
    nodes array<struct<start int, end int, n_convs long, ancestors array<struct<start int, end int>>>>,
    ends array<struct<path_id long, node int>>"""


@dataclass(frozen=True)
class ChatTrees:
    """Training ``sequences`` and a ``members (conv_id, path_id)`` mapping. Identical conversations share a path.

    A sequence stores ``ids`` and ``position_ids`` as little-endian 32-bit integers, and one ``loss_mask`` byte per
    token. Its ``nodes`` are its turns in depth-first order. A token attends to the intervals in its node's
    ``ancestors`` and to earlier tokens of its node, and keeps its position from the original conversations.
    Weighting a node's loss by ``n_convs`` gives the loss of the unmerged conversations. ``ends`` holds the last
    node of each path. ``vocabulary`` maps each token ID to its bytes; the three markers come last.
    """

    sequences: DataFrame
    members: DataFrame
    template: ChatTemplate
    vocabulary: Sequence[bytes]

    def read_back(self) -> DataFrame:
        """Decode each path as the model sees it, from the tokens that its last turn attends to.

        Returns ``path_id``, ``sequence_id``, ``n_tokens``, the ``formatted`` text, the ``turns`` parsed from it,
        and ``learned``, the unescaped spans that contribute to the loss.
        """
        schema = "path_id long, sequence_id long, n_tokens long, parts array<string>"
        paths = map_records(
            self.sequences, partial(_decode_paths, vocabulary=self.vocabulary), schema
        )
        learned = transform(
            F.filter("parts", lambda _, index: index % 2 == 1), self.template.unescaped
        )
        paths = paths.withColumns(
            {"formatted": array_join("parts", ""), "learned": learned}
        ).drop("parts")
        return paths.withColumn("turns", self.template.turns(col("formatted")))

    def per_conversation(self, by_path: DataFrame) -> DataFrame:
        """Expand a DataFrame with one row per ``path_id`` to one row per ``conv_id``."""
        return lookup(self.members, stage(by_path), "path_id").selectExpr(
            "conv_id", "* EXCEPT (conv_id, path_id)"
        )


def format_chats(
    conversations: DataFrame,
    bpe: ByteBpe,
    template: ChatTemplate = ChatTemplate(),
    max_tokens: int = MAX_TOKENS,
    branch_size: int = BRANCH_SIZE,
) -> ChatTrees:
    """Merge conversations with a common prefix into sequences of at most ``max_tokens``.

    A tree that exceeds this limit, or about ``branch_size`` distinct conversations, continues in a new sequence
    that repeats the ancestor turns. Nothing is truncated: a longer conversation gets its own sequence, which takes
    tens of times its size in task memory. The result does not depend on row order or partitioning.

    See :func:`select_turns` for the handling of nulls, ties, duplicate rows and extra columns. An empty text
    produces a turn with only the markers and role, and an empty input produces no sequences.
    """
    if max_tokens < 1 or branch_size < 1:
        raise ValueError("max_tokens and branch_size must be at least 1")
    spark = conversations.sparkSession
    turns = select_turns(conversations)
    paths = build_conversation_paths(turns)
    distinct_paths = paths.df.groupBy("path").agg(
        expr("min(conv_id) AS conv_id"),
        expr("count(1) AS n_convs"),
        expr("max(aggregate(sizes, 0L, (total, size) -> total + size + 64)) AS size"),
    )
    indexed = with_index(distinct_paths, ["path"], "path_id")

    # A full block of paths within one tree forms a branch. The tree's partial blocks at either end form another.
    tree = f"substring(path, 1, {STEP_BYTES})"
    block = f"path_id DIV {branch_size}"
    is_full_block = f"count(1) OVER (PARTITION BY {tree}, {block}) = {branch_size}"
    branch = f"xxhash64({tree}, IF({is_full_block}, {block}, -1)) AS branch"
    routes = stage(
        indexed.df.selectExpr("conv_id", branch, "path_id", "n_convs", "size"),
        total="nvl(sum(size), 0)",
    )

    n_partitions = min(
        max(
            get_shuffle_partitions(spark),
            num_chunks(routes.metrics["total"], TASK_BYTES),
        ),
        MAX_TASKS,
    )
    sorted_turns = (
        lookup(turns, routes.select("* EXCEPT (size)"), "conv_id")
        .repartition(n_partitions, "branch")
        .sortWithinPartitions("branch", "path_id", *TURN_ORDER)
        .select(
            "branch",
            "path_id",
            "n_convs",
            col("role").isin(list(template.learned_roles)).alias("is_learned"),
            *(template.escaped(col(name)).alias(name) for name in ("role", "text")),
        )
    )
    vocabulary = [
        *bpe.tokens.to_pylist(),
        *(marker.encode() for marker in template.markers),
    ]
    tokenize = partial(
        _tokenize_turns,
        encode=make_cached_encoder(bpe.encode_texts),
        first_marker=len(bpe.tokens),
        learn_closing=template.learn_closing,
    )
    sequences = map_records(
        sorted_turns,
        lambda batches: _build_sequences(tokenize(batches), max_tokens),
        SEQUENCE_SCHEMA,
    )
    members = lookup(
        paths.df.select("conv_id", "path"), indexed.select("path", "path_id"), "path"
    ).drop("path")
    return ChatTrees(sequences, members, template, vocabulary)


class _TokenizedTurn(NamedTuple):
    ids: bytes
    mask: bytes


@dataclass
class _Node:
    turn: _TokenizedTurn
    number: int
    start: int
    position: int
    ancestors: list[tuple[int, int]]
    n_convs: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.turn.mask)

    def child(self, turn: _TokenizedTurn, number: int, start: int) -> _Node:
        """Create a child node, merging ancestor intervals that are adjacent in the sequence."""
        is_adjacent = bool(self.ancestors) and self.ancestors[-1][1] == self.start
        last_interval = (self.ancestors[-1][0] if is_adjacent else self.start, self.end)
        ancestors = [
            *self.ancestors[: len(self.ancestors) - is_adjacent],
            last_interval,
        ]
        return _Node(
            turn, number, start, self.position + len(self.turn.mask), ancestors
        )


@dataclass
class _SequenceBuilder:
    """Builds a prefix tree depth-first. ``trail`` holds the nodes of the most recently added conversation."""

    nodes: list[_Node] = field(default_factory=list)
    trail: list[_Node] = field(default_factory=list)
    ends: list[tuple[int, int]] = field(default_factory=list)

    @property
    def n_tokens(self) -> int:
        return self.nodes[-1].end if self.nodes else 0

    def shared(self, turns: list[_TokenizedTurn]) -> int:
        """Return the number of leading turns shared with the most recently added conversation."""
        return sum(
            takewhile(
                bool, (node.turn == turn for node, turn in zip(self.trail, turns))
            )
        )

    def add(self, path_id: int, n_convs: int, turns: list[_TokenizedTurn]) -> None:
        del self.trail[self.shared(turns) :]
        for turn in turns[len(self.trail) :]:
            node_args = turn, len(self.nodes), self.n_tokens
            node = (
                self.trail[-1].child(*node_args)
                if self.trail
                else _Node(*node_args, position=0, ancestors=[])
            )
            self.nodes.append(node)
            self.trail.append(node)
        for node in self.trail:
            node.n_convs += n_convs
        self.ends.append((path_id, self.trail[-1].number))

    def record(self) -> SizedRecord:
        ids, mask = (
            b"".join(parts) for parts in zip(*(node.turn for node in self.nodes))
        )
        offsets = np.repeat(
            [n.position - n.start for n in self.nodes],
            [len(n.turn.mask) for n in self.nodes],
        )
        positions = (np.arange(self.n_tokens) + offsets).astype(ID_TYPE).tobytes()
        nodes = [
            (node.start, node.end, node.n_convs, node.ancestors) for node in self.nodes
        ]
        return 2 * len(ids) + len(mask), (
            self.ends[0][0],
            self.n_tokens,
            ids,
            positions,
            mask,
            nodes,
            self.ends,
        )


def _tokenize_turns(
    batches: Iterator[pa.RecordBatch],
    encode: Encoder,
    first_marker: int,
    learn_closing: bool,
) -> Iterator[tuple[tuple[int, int, int], _TokenizedTurn]]:
    """Yield each row's ``(branch, path_id, n_convs)`` and tokens. Duplicate texts in a chunk are encoded once."""
    opening, separator, closing = (
        np.array(first_marker + n, ID_TYPE).tobytes() for n in range(3)
    )
    for chunk in iter_chunks(batches, size=CHUNK_BYTES):
        dict_arrays = [chunk[name].dictionary_encode() for name in ("role", "text")]
        roles, texts = (
            encode(values.dictionary).take(values.indices).to_pylist()
            for values in dict_arrays
        )
        path_keys = zip(
            *(chunk[name].to_pylist() for name in ("branch", "path_id", "n_convs"))
        )
        for path_key, role, text, is_learned in zip(
            path_keys, roles, texts, chunk["is_learned"].to_pylist()
        ):
            header_len = len(role) // ID_TYPE.itemsize + 2
            body_len = len(text) // ID_TYPE.itemsize
            mask = (
                bytes(header_len)
                + bytes([is_learned]) * body_len
                + bytes([is_learned and learn_closing])
            )
            yield path_key, _TokenizedTurn(
                b"".join([opening, role, separator, text, closing]), mask
            )


def _build_sequences(
    rows: Iterator[tuple[tuple[int, int, int], _TokenizedTurn]], max_tokens: int
) -> Iterator[SizedRecord]:
    builder, prev_branch = _SequenceBuilder(), None
    for (branch, path_id, n_convs), path_rows in groupby(rows, itemgetter(0)):
        turns = [turn for _, turn in path_rows]
        prefix_len = builder.shared(turns) if branch == prev_branch else 0
        total_tokens = builder.n_tokens + sum(
            len(turn.mask) for turn in turns[prefix_len:]
        )
        if builder.nodes and (not prefix_len or total_tokens > max_tokens):
            yield builder.record()
            builder = _SequenceBuilder()
        builder.add(path_id, n_convs, turns)
        prev_branch = branch
    if builder.nodes:
        yield builder.record()


def _decode_paths(
    batches: Iterator[pa.RecordBatch], vocabulary: Sequence[bytes]
) -> Iterator[SizedRecord]:
    """Yield each path's text as ``parts`` that are alternately excluded from and included in the loss."""
    token_bytes = np.array(vocabulary, object)
    for sequence_id, _, ids, positions, mask, nodes, ends in iter_records(batches):
        ids = np.frombuffer(ids, ID_TYPE)
        positions = np.frombuffer(positions, ID_TYPE)
        mask = np.frombuffer(mask, bool)
        for end in ends:
            node = nodes[end["node"]]
            attended = np.concatenate(
                [
                    np.arange(span["start"], span["end"])
                    for span in [*node["ancestors"], node]
                ]
            )
            ordered = np.empty_like(attended)
            ordered[positions[attended]] = attended
            segments = np.split(
                token_bytes[ids[ordered]], np.flatnonzero(np.diff(mask[ordered])) + 1
            )
            parts = [b"".join(segment.tolist()) for segment in segments]
            yield sum(map(len, parts)), (
                end["path_id"],
                sequence_id,
                len(attended),
                parts,
            )
