"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import tiktoken

from tastegrid.llm.bpe import SPLIT_PATTERN


def in_any_order(rows) -> Counter:
    return Counter(map(tuple, rows))


def tokenize_lowercase(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def tokenize_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_phrase_positions(text: str | None, phrase: str) -> list[int]:
    words = tokenize_lowercase(text)
    phrase_words = phrase.split()
    return [
        i
        for i, word in enumerate(words)
        if word == phrase_words[0] and words[i : i + len(phrase_words)] == phrase_words
    ]


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text."""
    costs = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_costs, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (text_char != pattern_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return min(costs)


def remove_duplicate_passages(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return ``(doc_id, original word count, remaining words)`` after removing windows seen under a smaller id."""
    tokenized = [(doc_id, tokenize_whitespace(text)) for doc_id, text in rows]
    windows = [
        [tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)]
        for _, words in tokenized
    ]
    min_doc_ids: dict[tuple, int] = {}
    for (doc_id, _), doc_windows in zip(tokenized, windows):
        if doc_id is not None:
            min_doc_ids.update(
                {
                    window: min(doc_id, min_doc_ids.get(window, doc_id))
                    for window in doc_windows
                }
            )
    result = []
    for (doc_id, words), doc_windows in zip(tokenized, windows):
        starts = [
            i
            for i, window in enumerate(doc_windows)
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        duplicate_positions = {
            position
            for start in starts
            for position in range(start, start + window_size)
        }
        result.append(
            (
                doc_id,
                len(words),
                tuple(
                    word for i, word in enumerate(words) if i not in duplicate_positions
                ),
            )
        )
    return result


def shingles(text: str | None, width: int = 5) -> Counter:
    words = tokenize_lowercase(text)
    return Counter(
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    )


def weighted_jaccard(a: Counter, b: Counter) -> float:
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection / (a.total() + b.total() - intersection)


def components(nodes, edges) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def find_duplicate_clusters(
    rows: list[tuple], threshold: float = 0.8
) -> dict[int, int]:
    doc_shingles = [
        (doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    shingles_with_sizes = [
        (doc_id, counts, counts.total()) for doc_id, counts in doc_shingles
    ]
    edges = [
        (id_a, id_b)
        for (id_a, counts_a, size_a), (id_b, counts_b, size_b) in combinations(
            shingles_with_sizes, 2
        )
        if min(size_a, size_b) / max(size_a, size_b) >= threshold
        and weighted_jaccard(counts_a, counts_b) >= threshold
    ]
    return components([doc_id for doc_id, _ in doc_shingles], edges)


def unit_vectors(rows: list[tuple]) -> dict[int, np.ndarray]:
    """Normalize the valid vectors in ``(vec_id, embedding, ...)`` rows, casting to float32 first to match storage."""
    vectors = {
        row[0]: np.array(row[1] or [], np.float32).astype(float)
        for row in rows
        if row[0] is not None
    }
    return {
        key: vec / np.linalg.norm(vec)
        for key, vec in vectors.items()
        if np.isfinite(vec).all() and vec.any()
    }


def nearest(vectors: dict[int, np.ndarray], query_id: int, k: int) -> list[int]:
    return sorted(
        vectors.keys() - {query_id},
        key=lambda vec_id: (-(vectors[vec_id] @ vectors[query_id]), vec_id),
    )[:k]


def forest_logits(forest, rows: dict[int, list[float]]) -> dict[int, float]:
    """Compute each row's logit by traversing every tree from root to leaf."""
    logits = dict.fromkeys(rows, forest.base)
    for features, thresholds, leaves in zip(
        forest.features.tolist(), forest.thresholds.tolist(), forest.leaves
    ):
        for row_id, values in rows.items():
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if values[features[node]] > thresholds[node] else 1
                )
            logits[row_id] += leaves[node - len(features)]
    return logits


def factorization_machine_logit(model, terms: np.ndarray) -> float:
    """Compute a factorization machine's logit from explicit pairwise interactions of in-vocabulary terms."""
    term_mask = np.isin(model.vocabulary, terms)
    machine = model.machine
    interactions = (
        machine.factors[:, term_mask].T * machine.signs @ machine.factors[:, term_mask]
    )
    return (
        machine.bias
        + machine.weights[term_mask].sum()
        + np.triu(interactions, 1).sum() / max(1, len(terms))
    )


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value: str) -> bool:
        terms = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        ]
        return sum(term - 9 * (term > 9) for term in terms) % 10 == 0

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    if not re.search("[0-9@]", text or ""):
        return []
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def load_tiktoken_encoding(filename: str) -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], filename).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        filename, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_packed(chunks, capacity: int) -> int:
    """Assert that sequences have no gaps or overlaps and fit within capacity. Return the sequence count."""
    sequence_lengths: dict[int, int] = {}
    for sequence_id, offset, length in sorted(
        (row["sequence_id"], row["offset"], row["length"]) for row in chunks
    ):
        assert offset == sequence_lengths.get(sequence_id, 0)
        sequence_lengths[sequence_id] = offset + length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def sha256(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def nulls_first_key(value) -> tuple:
    return value is not None, value


def group_turns_by_conversation(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Return each conversation's ``(role, text)`` pairs in turn order."""
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((nulls_first_key(turn), role or "", text or ""))
    return {
        conv_id: [turn[1:] for turn in sorted(conv_turns)]
        for conv_id, conv_turns in turns.items()
    }


def chat_digests(turns: list[tuple[str, str]]) -> tuple:
    """Return the count and digest of the turns, followed by the length and digest of the assistant text."""
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(*(f"{role}\n{text}\n" for role, text in turns)),
        len(assistant_text),
        sha256(assistant_text),
    )


def trie_nodes(conversations: dict[int, list]) -> list[tuple]:
    """Return one tuple per prefix trie node.

    The fields are the node's smallest conversation id, its depth, its parent's smallest conversation id, the member,
    child and leaf counts, the bytes saved by prefix sharing, and a digest of the conversation ids that end at the node.
    """
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in members if prefix)
    nodes = []
    for prefix, conv_ids in members.items():
        subtree = [path for path in members if path[: len(prefix)] == prefix]
        saved_bytes = sum(
            (len(members[path]) - 1) * len(path[-1][1].encode())
            for path in subtree
            if path
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        counts = (
            len(conv_ids),
            child_counts[prefix],
            sum(not child_counts[path] for path in subtree),
        )
        nodes.append(
            (
                conv_ids[0],
                len(prefix),
                members[prefix[:-1]][0] if prefix else None,
                *counts,
                saved_bytes,
                sha256(terminal_ids),
            )
        )
    return nodes


def merkle_leaf(row: tuple) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def merkle_levels(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(
            [
                sha256(*levels[-1][start : start + 16])
                for start in range(0, len(levels[-1]), 16)
            ]
        )
    return levels


def merkle_proof(levels: list[list[str]], leaf_index: int) -> list[tuple[str, str]]:
    sibling_groups = [
        (level, leaf_index >> 4 * i, (leaf_index >> 4 * i) // 16 * 16)
        for i, level in enumerate(levels[:-1])
    ]
    return [
        ("".join(level[start:index]), "".join(level[index + 1 : start + 16]))
        for level, index, start in sibling_groups
    ]


def postorder(levels: list[list[str]], index: int = 0) -> list[str]:
    children = (
        range(16 * index, min(16 * index + 16, len(levels[-2])))
        if len(levels) > 1
        else ()
    )
    return [
        *(node for child in children for node in postorder(levels[:-1], child)),
        levels[-1][index],
    ]


def merkle_manifest(rows: list[tuple]) -> tuple[list[tuple], list[list]]:
    """Build a Merkle manifest from ``(doc_id, source, ...)`` rows.

    Return the ``(row, leaf, subroot, proof)`` entries and the trees: one per source, then the top-level tree.
    """
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            nulls_first_key(row[1]),
            nulls_first_key(row[0]),
            merkle_leaf(row),
        ),
    ):
        rows_by_source[row[1]].append(row)
    source_trees = [
        merkle_levels(list(map(merkle_leaf, source_rows)))
        for source_rows in rows_by_source.values()
    ]
    top_tree = merkle_levels([tree[-1][0] for tree in source_trees])
    entries = [
        (
            row,
            tree[0][leaf_index],
            tree[-1][0],
            merkle_proof(tree, leaf_index) + merkle_proof(top_tree, source_index),
        )
        for source_index, (source_rows, tree) in enumerate(
            zip(rows_by_source.values(), source_trees)
        )
        for leaf_index, row in enumerate(source_rows)
    ]
    return entries, [*source_trees, top_tree]


def audit_manifest(rows: list[tuple], get_received_row) -> list[tuple]:
    """Verify ``get_received_row(row)`` against each row's Merkle proof.

    Return the id, leaf, subroot, root, proof digest, recomputed root and whether the two roots match for each row.
    """
    entries, trees = merkle_manifest(rows)
    report, root = [], trees[-1][-1][0]
    for row, leaf, subroot, proof in entries:
        node = merkle_leaf(get_received_row(row))
        for left, right in proof:
            node = sha256(left, node, right)
        report.append(
            (
                row[0],
                leaf,
                subroot,
                root,
                sha256(*(a + b for a, b in proof)),
                node,
                node == root,
            )
        )
    return report
