"""Chat template for serializing turns into one string, with escaping to prevent special-token injection."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``turn_start``, role, ``role_end``, text, ``turn_end``. Each marker is a single token.

    Within roles and texts, the markers and the ``reserved`` special tokens of other templates are escaped by inserting
    a backslash after their first character, and existing backslashes are doubled. The loss mask covers the text of
    ``trained_roles`` turns, plus the closing marker if ``train_turn_end`` is set.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_turn_end: bool = False

    def __post_init__(self):
        if len(set(self.markers)) < 3 or any(
            len(token) < 2 or "\\" in token for token in self.markers + self.reserved
        ):
            raise ValueError(
                "markers must differ, and control strings need two characters and no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The three markers in the order they appear in a turn."""
        return self.turn_start, self.role_end, self.turn_end

    def escape(self, text: Column) -> Column:
        """Escape ``text`` so that it contains no markers or reserved tokens."""
        token_pattern = "|".join(map(re.escape, self.markers + self.reserved))
        return F.regexp_replace(
            F.replace(text, F.lit("\\"), F.lit("\\\\")),
            f"(?s)(?={token_pattern})(.)",
            r"$1\\",
        )

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``. Also works on a concatenation of escaped strings."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turns, each a struct of ``role`` and ``text``."""
        turn_start, role_end, turn_end = map(re.escape, self.markers)
        turn_pattern = F.lit(f"(?s){turn_start}(.*?){role_end}(.*?){turn_end}")
        roles, texts = (
            F.transform(
                F.regexp_extract_all(formatted, turn_pattern, group), self.unescape
            )
            for group in (1, 2)
        )
        return F.zip_with(
            roles,
            texts,
            lambda role, text: F.struct(role.alias("role"), text.alias("text")),
        )
