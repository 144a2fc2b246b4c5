"""Chat template that defines turn delimiters and escapes control strings in message content."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as ``opening``, role, ``separator``, text, ``closing``.

    These markers and the ``reserved`` strings are the control strings. Within a role or text, a control string is
    escaped by inserting a backslash after its first character, even if it already has backslashes there. Nothing else
    changes, so removing one backslash always restores the original. The loss mask covers the texts of the
    ``learned_roles``, plus their closing markers if ``learn_closing`` is set.
    """

    opening: str = "[INST]"
    separator: str = "[/INST]"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<|endoftext|>")
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_closing: bool = False

    def __post_init__(self) -> None:
        controls = self.controls
        if min(map(len, controls)) < 2 or any(
            a.startswith(b) for a, b in permutations(controls, 2)
        ):
            raise ValueError(
                "a control string needs two characters, and must not begin with another"
            )
        first_chars = {control[0] for control in controls}
        if any(
            "\\" in control or first_chars & set(control[1:]) for control in controls
        ):
            raise ValueError(
                "a control string must hold no backslash, nor inside it the first character of one"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    @property
    def controls(self) -> tuple[str, ...]:
        return *self.markers, *self.reserved

    def escaped(self, text: Column) -> Column:
        """The text without any control string."""
        return regexp_replace(text, self._leads(""), r"$0\\")

    def unescaped(self, text: Column) -> Column:
        """Reverse the escaping applied by :meth:`escaped`."""
        first_char_pattern = self._leads(r"\\")
        return regexp_replace(text, rf"({first_char_pattern})\\", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of structs with the unescaped ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            role = substr(
                substring_index(turn, self.separator, 1), lit(len(self.opening) + 1)
            )
            text = substring_index(turn, self.separator, -1)
            return struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, _quote_regex(self.closing)), ""), parse_turn
        )

    def _leads(self, required_escapes: str) -> str:
        """A pattern for the first character of a control string that has the ``least`` or more backslashes."""
        return "|".join(
            rf"{_quote_regex(control[0])}(?={required_escapes}\\*+{_quote_regex(control[1:])})"
            for control in self.controls
        )


def _quote_regex(literal: str) -> str:
    return rf"\Q{literal}\E"
