"""Predefined corpus queries over a folder with the Parquet tables ``documents``, ``labels`` and ``embeddings``.

The conversation and manifest reports take their inputs as DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit

from tastegrid.llm.bpe import ByteBpe
from tastegrid.llm.chat_trees import format_chats
from tastegrid.llm.examples import score_documents
from tastegrid.llm.identifiers import RULES
from tastegrid.llm.licenses import scan_licenses
from tastegrid.llm.manifest import Manifest
from tastegrid.llm.near_duplicates import find_duplicate_classes
from tastegrid.llm.neighbors import HashIndex
from tastegrid.llm.packing import CAPACITY, pack_sequences
from tastegrid.llm.pii import extract_pii
from tastegrid.llm.prefix_trie import build_prefix_trie
from tastegrid.llm.quality import fit_quality
from tastegrid.llm.substrings import remove_repeated_spans
from tastegrid.llm.tokens import split_into_pieces, load_tokenizer, tokenize
from tastegrid.llm.toxicity import fit_toxicity
from tastegrid.llm.vector_duplicates import find_duplicate_vectors
from tastegrid.plans.limits import get_parallelism

# Hold out 20% of the documents from training, so their labels can be used to evaluate a classifier.
HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
BASE_KINDS = ("email", "ip", "card", "phone")
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning them if there are too few input splits to use all cores."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    if docs.rdd.getNumPartitions() >= get_parallelism(spark):
        return docs
    return docs.repartition(get_parallelism(spark), expr("xxhash64(doc_id)"))


def read_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read ``(doc_id, label)`` from one column of ``labels``, excluding held-out documents."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return labels.where(f"NOT {HELD_OUT}").select(
        "doc_id", col(label_col).alias("label")
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces of ``ids`` that fit in a sequence, each with an ``ids_crc32`` checksum."""
    pieces = split_into_pieces(
        tokenize(docs, load_tokenizer(WORD_TOKENIZER_FILE)), CAPACITY, END_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and best match score, plus the positions of exact base phrase matches."""

    def format_labels(notices_col: str) -> str:
        return f"array_join(sort_array(array_distinct({notices_col}.label)), ',')"

    base_expr = f"filter(notices, notice -> notice.edits = 0 AND notice.phrase IN {BASE_PHRASES}) AS base"
    return (
        scan_licenses(read_documents(spark, folder))
        .selectExpr("*", base_expr)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.word) AS first_word",
            "array_max(base.word) AS last_word",
            f"{format_labels('base')} AS base_labels",
            f"{format_labels('notices')} AS labels",
            "coalesce(array_max(notices.score), 0D) AS score",
            "array_join(transform(notices, n -> concat_ws(':', n.label, n.start, n.end, n.edits)), ',') AS spans",
        )
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is good prose. Scores of at least 0.3 are classified as good."""
    docs = read_documents(spark, folder)
    return _to_predictions(
        score_documents(
            docs, fit_quality(docs, read_training_labels(spark, folder, "quality"))
        ),
        QUALITY_THRESHOLD,
    )


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level token count, and digests of its token ids and decoded bytes."""
    bpe = ByteBpe.from_file(BYTE_RANKS_FILE)
    return bpe.encode_and_decode(read_documents(spark, folder)).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's link count (same label, cosine >= 0.98), connected component and ``kept`` flag."""
    return find_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is toxic. Scores of at least 0.5 are classified as toxic."""
    docs = read_documents(spark, folder)
    return _to_predictions(
        score_documents(
            docs, fit_toxicity(docs, read_training_labels(spark, folder, "toxic"))
        ),
        TOXICITY_THRESHOLD,
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 50-word passages and return each document's removed word count and a digest of what remains."""
    normalized_text = r"trim(regexp_replace(coalesce(text, ''), '[\\x09-\\x0D ]{2,}|[\\x09-\\x0D]', ' '))"
    deduplicated = remove_repeated_spans(read_documents(spark, folder))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII and secrets as ``kind:start:end``, plus counts and a digest of base rule matches."""

    def format_spans(spans_col: str) -> str:
        by_kind = ", ".join(
            f"filter({spans_col}, span -> span.kind = '{kind}')" for kind in RULES
        )
        return f"array_join(transform(concat({by_kind}), span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pii_spans = extract_pii(read_documents(spark, folder)).spans()
    base_expr = (
        f"filter(spans, span -> span.by_rule AND span.kind IN {BASE_KINDS}) AS base"
    )
    return pii_spans.selectExpr("*", base_expr).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class (five-word shingles, threshold 0.8) and whether it is kept."""
    return find_duplicate_classes(read_documents(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbors by cosine similarity for each embedding whose id is divisible by 50."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    return (
        HashIndex.build(embeddings)
        .search(embeddings.where("vec_id % 50 = 0"), k=5)
        .neighbors
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 4,096-token training sequences and return the position of each piece."""
    return pack_sequences(
        build_training_pieces(read_documents(spark, folder)).drop("ids")
    )


def chat_format_report(conversations: DataFrame) -> DataFrame:
    """Return counts and digests of each conversation's model input and loss targets, decoded from its tokens."""
    trees = format_chats(conversations, ByteBpe.from_file(BYTE_RANKS_FILE))
    transcript_expr = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    return trees.per_conversation(
        trees.read_back().selectExpr(
            "path_id",
            "bigint(size(turns)) AS n_turns",
            f"sha2({transcript_expr}, 256) AS turns_sha256",
            "bigint(length(array_join(learned, ''))) AS loss_chars",
            "sha2(array_join(learned, ''), 256) AS loss_sha256",
            "bigint(length(formatted)) AS formatted_chars",
            "n_tokens",
            "sequence_id",
        )
    )


def prefix_trie_report(
    conversations: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Return every node of the conversation prefix trie. Cache savings assume one token per byte."""
    nodes = build_prefix_trie(conversations, conv_ids).with_end_digests()
    structure_cols = (
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
    )
    return nodes.selectExpr(
        *structure_cols, "saved_bytes AS saved_tokens", "ends_sha256", "n_ends"
    )


def manifest_audit_report(docs: DataFrame, received: DataFrame) -> DataFrame:
    """Report each row's Merkle proof and whether its ``received`` copy verifies against the root of ``docs``."""
    manifest = Manifest.build(docs)
    siblings_expr = (
        "array_join(transform(proof, run -> concat(run.left, run.right)), '')"
    )
    return manifest.audit(received).select(
        "doc_id",
        "leaf",
        "subroot",
        lit(manifest.root).cast("string").alias("root"),
        expr(f"sha2({siblings_expr}, 256) AS proof_sha256"),
        "folded_root",
        "verified",
    )


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {threshold}D) AS predicted",
    )
