"""Byte-pair vocabularies in the JSON format of the public ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass


def byte_characters() -> list[str]:
    """The printable character that stands for each of the 256 bytes.

    Printable Latin-1 characters stand for themselves; every other byte takes
    the next free character from U+0100 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


@dataclass
class MergeTable:
    """What merging needs: ids of single bytes and the ranked merges of id pairs."""

    tokens: list[str]
    first_ids: list[int]                       # id of each byte
    last_ids: list[int]                        # id of each byte at the end of a word
    merges: dict[tuple[int, int], tuple[int, int]]   # pair -> (rank, merged id)
    special: re.Pattern | None                 # captures special strings inside a text
    special_ids: dict[str, int]

    @classmethod
    def parse(cls, content: str) -> MergeTable:
        whole = json.loads(content)
        model = whole["model"]
        ids = dict(model["vocab"])
        suffix = model.get("end_of_word_suffix") or ""
        special = {t["content"]: t["id"] for t in whole["added_tokens"]}
        tokens = [""] * (max([*ids.values(), *special.values()]) + 1)
        for token, i in (ids | special).items():
            tokens[i] = token
        merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            merges.setdefault((ids[left], ids[right]), (rank, ids[left + right]))
        characters = byte_characters()
        return cls(tokens, [ids[c] for c in characters], [ids[c + suffix] for c in characters],
                   merges,
                   re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
                   if special else None, special)
