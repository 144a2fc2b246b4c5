"""Fuzzy matching of short license notices, tolerant of typos and corrupted characters.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, so any match must contain at least one seed exactly.
An Aho-Corasick automaton finds all seeds in a single pass over the text, and only the windows around those hits are
verified with a bounded edit distance. The scan requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tastegrid.llm.texts import CASE_FOLD_TABLE, SPACE, select_id_and_text, map_chunks

# Maps phrases that name or grant a license to license labels.
NOTICES = {
    "all rights reserved": "reserved",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc by": "cc-by",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "attribution sharealike": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "attribution noncommercial": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "attribution noderivatives": "cc-by-nd",
    "cc0": "public-domain",
    "released into the public domain": "public-domain",
}

# Short names such as "MIT" must match exactly, because a single edit could turn them into a common word.
SHORT_NAME = regex.compile(r"( [^ ]{1,3} (?=[^ ]+ $))?(.*)")

SCAN_SCHEMA = """doc_id long, n_words long, notices array<struct<
                 label: string, phrase: string, start: long, end: long, word: long, edits: int, score: double>>"""


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = NOTICES, characters_per_edit: int = 9
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the matched ``notices``, sorted by position, for every input row.

    Texts and phrases are normalized to words separated by single spaces, with A-Z case-folded. A word is a run of
    characters other than ASCII punctuation, control characters and whitespace. A phrase allows one edit per
    ``characters_per_edit`` characters, but none in a name of up to three letters followed by a single word, as in
    "MIT license".

    Each match has a ``label``, a ``phrase``, ``start`` and ``end`` offsets in code points of the original text,
    the index of its first ``word``, the number of ``edits``, and a ``score`` (the unedited fraction of the phrase).
    Every exact occurrence of a phrase's words is reported with zero edits.

    Null text is treated as empty. A long text uses tens of times its size in memory. Other columns are not read,
    and empty input returns no rows.
    """
    finder = NoticeFinder(notices, characters_per_edit)

    def scan_batch(batch: pa.RecordBatch) -> dict:
        word_counts, matches = zip(
            *map(
                finder.scan,
                batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist(),
            )
        )
        return {"n_words": word_counts, "notices": matches}

    return map_chunks(select_id_and_text(docs), scan_batch, SCAN_SCHEMA)


@dataclass(frozen=True)
class Notice:
    """A license phrase. ``spaced`` has a space around each word, so a match that ends mid-word costs an edit."""

    phrase: str
    label: str
    spaced: str
    most_edits: int

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Yield each seed and its end offset in ``spaced``."""
        n_seeds = self.most_edits + 1
        for start, end in pairwise(
            len(self.spaced) * i // n_seeds for i in range(n_seeds + 1)
        ):
            yield self.spaced[start:end], end

    def verify(self, text: str, start: int) -> tuple[int, int, int] | None:
        """Return ``(edits, start, end)`` for the best match near a candidate start offset, or ``None``."""
        if start >= 0 and text.startswith(self.spaced, start):
            return 0, start, start + len(self.spaced)
        window_start = max(0, start - self.most_edits)
        window_end = start + len(self.spaced) + self.most_edits
        exact_prefix, fuzzy_suffix = map(
            regex.escape, SHORT_NAME.fullmatch(self.spaced).groups("")
        )
        for edits in range(1, self.most_edits + 1):
            if match := regex.search(
                f"{exact_prefix}(?:{fuzzy_suffix}){{e<={edits}}}",
                text[window_start:window_end],
            ):
                return edits, window_start + match.start(), window_start + match.end()
        return None


class NoticeFinder:
    def __init__(self, notices: Mapping[str, str], characters_per_edit: int) -> None:
        if not notices or characters_per_edit < 2:
            raise ValueError(
                "there must be a notice, and at least two characters per edit"
            )
        self._seeds = ahocorasick.Automaton()
        for phrase, label in notices.items():
            words = phrase.encode().translate(CASE_FOLD_TABLE).split()
            if not words:
                raise ValueError(f"the notice {phrase!r} has no words")
            padded_phrase = _join_and_pad(words)
            notice = Notice(
                phrase,
                label,
                padded_phrase,
                (len(padded_phrase) - 2) // characters_per_edit,
            )
            for seed, end in notice.seeds():
                self._seeds.add_word(seed, [*self._seeds.get(seed, []), (notice, end)])
        self._seeds.make_automaton()

    def scan(self, raw_text: bytes) -> tuple[int, list[dict]]:
        """Return the word count and notice matches for a text."""
        case_folded = raw_text.translate(CASE_FOLD_TABLE)
        words = case_folded.split()
        text = _join_and_pad(words)
        candidates = {
            (notice, last + 1 - end)
            for last, hits in self._seeds.iter(text)
            for notice, end in hits
        }
        matches = {
            (notice, match)
            for notice, start in candidates
            if (match := notice.verify(text, start))
        }
        return len(words), _resolve_matches(matches, case_folded) if matches else []


def _join_and_pad(words: list[bytes]) -> str:
    return b" ".join([b"", *words, b""]).decode(errors="replace")


def _resolve_matches(
    matches: set[tuple[Notice, tuple[int, int, int]]], case_folded: bytes
) -> list[dict]:
    """Map matches to original offsets, dropping fuzzy matches that overlap a better match of the same notice."""
    is_word_char = (
        np.frombuffer(
            case_folded.decode(errors="replace").encode("utf-32-le"), np.uint32
        )
        != SPACE
    )
    original_offsets = np.flatnonzero(is_word_char)
    word_indices = np.cumsum(np.diff(original_offsets, prepend=-2) > 1) - 1
    normalized_offsets = np.arange(len(original_offsets)) + word_indices + 1

    covered_positions: dict[Notice, set[int]] = {}
    resolved = []
    for notice, (edits, start, end) in sorted(matches, key=lambda match: match[1]):
        start_idx, end_idx = np.searchsorted(normalized_offsets, [start, end]).tolist()
        if edits and not covered_positions.setdefault(notice, set()).isdisjoint(
            range(start_idx, end_idx)
        ):
            continue
        covered_positions.setdefault(notice, set()).update(range(start_idx, end_idx))
        resolved.append(
            {
                "label": notice.label,
                "phrase": notice.phrase,
                "start": original_offsets[start_idx],
                "end": original_offsets[end_idx - 1] + 1,
                "word": word_indices[start_idx],
                "edits": edits,
                "score": 1 - edits / (len(notice.spaced) - 2),
            }
        )
    return sorted(resolved, key=lambda match: (match["start"], match["phrase"]))
