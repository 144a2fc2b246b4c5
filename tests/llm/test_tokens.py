import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import normalizers

from tastegrid.llm import segments
from tastegrid.llm.bpe import ByteBpe
from tastegrid.llm.packing import best_fit, pack_sequences
from tastegrid.llm.tokens import split_into_pieces, load_tokenizer, tokenize
from tastegrid.plans.staging import create_small_table
from tests.llm import brute_force, made_up

FRAGMENTS = [
    *" \n\t  \x1c\x85.,!'aaet1é東🙂",
    "  ",
    "'s",
    "'ll",
    " the",
    "===",
    "<|endoftext|>",
    "é",
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
)


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def make_edge_case_rows() -> list[tuple]:
    rng = np.random.default_rng(0)
    return [
        (n, "".join(rng.choice(FRAGMENTS, 40))) for n in range(300)
    ] + made_up.make_edge_case_documents()


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def vocabulary(request):
    return ByteBpe.from_file(request.param), brute_force.load_tiktoken_encoding(
        request.param
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(texts=EDGE_CASE_TEXTS)
def test_encode_by_segment_matches_tiktoken(vocabulary, texts):
    bpe, reference = vocabulary
    encoded = segments.encode_by_segment(pa.array(texts, pa.string()), bpe.encode_texts)
    assert list(map(ids_of, encoded.to_pylist())) == list(
        map(reference.encode_ordinary, texts)
    )


def test_pretokenization_matches_tiktoken_for_every_code_point():
    bpe = ByteBpe.from_file("byte_bpe_50k.tiktoken")
    reference = brute_force.load_tiktoken_encoding("byte_bpe_50k.tiktoken")
    # 's is a single token after a letter, number or whitespace, but not after any other character.
    texts = [
        "'s".join(map(chr, range(start, start + 2048)))
        for start in range(0, 0x110000, 2048)
        if start != 0xD800
    ]
    for text, packed in zip(texts, bpe.encode_texts(pa.array(texts)).to_pylist()):
        assert (
            packed == np.array(reference.encode_ordinary(text), "<u4").tobytes()
        ), hex(ord(text[0]))


def test_document_encoding_matches_tiktoken_and_round_trips(spark, vocabulary):
    (bpe, reference), rows = vocabulary, make_edge_case_rows()
    actual = bpe.decode(
        bpe.encode(made_up.create_documents_df(spark, rows, partitions=24))
    ).collect()
    assert brute_force.in_any_order(
        (row.doc_id, bytes(row.decoded), *ids_of(row.ids)) for row in actual
    ) == (
        brute_force.in_any_order(
            (doc_id, (text or "").encode(), *reference.encode_ordinary(text or ""))
            for doc_id, text in rows
        )
    )


def test_rejects_invalid_token_ids_and_vocabularies(vocabulary):
    with pytest.raises(IndexError):
        vocabulary[0].decode_ids(pa.array([b"\xff\xff\xff\x00"]))
    with pytest.raises(ValueError, match="whole"):
        vocabulary[0].decode_ids(pa.array([b"\x00"]))
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})


@pytest.mark.parametrize("change", [None, "normalizer", "added tokens"])
def test_chunks_contain_tokenizer_ids_followed_by_eos(spark, change):
    tokenizer = load_tokenizer("word_bpe_49k.json")
    rows = [*make_edge_case_rows(), (500, "a " * 63), (501, "a " * 64)]
    rows.append((502, "in new york node.js"))
    if change == "normalizer":
        tokenizer.normalizer = normalizers.Prepend("start ")
    elif change == "added tokens":
        tokenizer.add_tokens(["new york", "node.js"])
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, n // 64, n, len(ids[n : n + 64]), *ids[n : n + 64])
            for n in range(0, len(ids), 64)
        ]
    actual = split_into_pieces(
        tokenize(made_up.create_documents_df(spark, rows), tokenizer), 64, 1
    ).collect()
    assert brute_force.in_any_order(
        (*row[:4], *ids_of(row.ids)) for row in actual
    ) == brute_force.in_any_order(expected)


@given(st.lists(st.integers(1, 20), max_size=40))
def test_best_fit_selects_fullest_bin_with_capacity(lengths):
    bin_loads = {}
    for item_index, (length, bin_id, offset) in enumerate(
        zip(lengths, *best_fit(np.array(lengths), 20))
    ):
        assert offset == max(
            (load for load in bin_loads.values() if load + length <= 20), default=0
        )
        assert offset == bin_loads[bin_id] if offset else bin_id == item_index
        bin_loads[bin_id] = offset + length


@pytest.mark.parametrize(
    ("lengths", "most_sequences"),
    [
        ([1] * 700, 8),
        ([60] * 300, 300),
        (list(range(1, 41)) * 20, 169),
        ([100, 100, 1], 3),
        ([], 0),
    ],
    ids=["crumbs", "unmergeable", "mixed", "full", "none"],
)
def test_multilevel_packing_merges_underfilled_bins_across_groups(
    tight_spark, lengths, most_sequences
):
    """Packing only within groups of 32 would give 22 sequences for length-1 items and about 176 for mixed lengths."""
    rows = [(length, "mine", -1) for length in lengths]
    items_df = create_small_table(
        tight_spark, rows, "length int, item string, offset int"
    )
    packed_rows = pack_sequences(
        items_df.repartition(3), capacity=100, group_size=32
    ).collect()
    assert sorted((row.length, row.item) for row in packed_rows) == sorted(
        (length, "mine") for length in lengths
    )
    assert brute_force.assert_packed(packed_rows, 100) <= most_sequences


def test_packing_leaves_no_mergeable_bins(spark):
    lengths = [(length,) for length in [*range(51, 91)] * 4 + [*range(3, 50)] * 2]
    packed_df = pack_sequences(
        create_small_table(spark, lengths, "length int"), capacity=100, group_size=16
    )
    assert (
        sum(
            sorted(
                load
                for _, load in packed_df.groupBy("sequence_id").sum("length").collect()
            )[:2]
        )
        > 100
    )


def test_null_token_ids_produce_eos_only_chunk(spark):
    (chunk,) = split_into_pieces(
        create_small_table(spark, [(1, None)], segments.IDS_SCHEMA), 64, 1
    ).collect()
    assert ids_of(chunk.ids) == [1]


def test_packing_rejects_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 lengths"):
        pack_sequences(
            create_small_table(spark, [(None,), (0,), (11,), (10,)], "length long"),
            capacity=10,
        )
