"""Document fingerprints from spot signatures, in SQL functions only.

Common words are anchors, and so is the start of a text, line or sentence. The
content words that follow an anchor form a chain, and the set of all chains
describes a text: navigation bars and lists, which have few anchors, hardly
count, running prose does. Two texts are compared by the Jaccard coefficient of
their sets. Sets whose lengths lie too far apart for a wanted likeness are told
apart by length before any chain is compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent words of English, French, German and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au dans de des du elle en est et il la le les pour par qui que sur un une "
    "das dem den der die ein eine ist mit nicht sich und von zu "
    "con del el los las no para por se su y"
).split()

WORD = r"[\p{L}\p{N}]++"
GAP = r"[^\p{L}\p{N}.]++"                # a full stop stands for the start of a sentence
STARTS = ".!?;:\n"


def alternatives(words: list[str]) -> str:
    """A pattern for any of the words, tried by first letter and longest first."""
    by_letter: dict[str, list[str]] = {}
    for word in sorted(set(words), key=lambda w: (w[0], -len(w), w)):
        by_letter.setdefault(word[0], []).append(word[1:])
    return "(?:" + "|".join(f"{a}(?:{'|'.join(rest)})" for a, rest in by_letter.items()) + ")"


def chain_pattern(length: int) -> str:
    """Matches up to the next anchor and captures it and the content words after it.

    Of several anchors in a row only the last one, next to a content word,
    counts, so a run of common words is read once however long it is.
    """
    anchor = rf"(?:\.|{alternatives(COMMON_WORDS)})"
    chain = ""
    for _ in range(length - 1):
        chain = f"(?:{GAP}(?:{anchor}{GAP})*+({WORD}){chain})?"
    return (rf"(?s).*?(?<![\p{{L}}\p{{N}}])({anchor}){GAP}"
            rf"(?:(?!{anchor}{GAP})(?=({WORD}){chain})|\z)|.+")


def with_signatures(rows: DataFrame, names: dict[str, str], length: int = 2) -> DataFrame:
    """Add the set of chains of whole texts, as sorted 64-bit hashes.

    ``names`` maps each text column to the name of its set. The last chains of a
    text may be shorter than ``length`` words; an anchor that ends a text is a
    chain of its own. A null text counts as empty; a text without a word has an
    empty set.
    """
    nothing = F.array(F.lit(""), F.lit(":" * length), F.lit("." + ":" * length))

    def chains(text: str) -> Column:
        words = F.rtrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(STARTS + " "))
        marked = F.concat(F.lit(" . "), F.regexp_replace(words, f"[{STARTS}]+", " . "), F.lit(" "))
        listed = F.regexp_replace(marked, chain_pattern(length),
                                  ":".join(f"${i + 1}" for i in range(length + 1)) + ";")
        return F.array_except(F.split(listed, ";"), nothing)

    return rows.withColumns({new: F.array_sort(F.transform(chains(text), lambda c: F.xxhash64(c)))
                             for text, new in names.items()})


def fingerprint(signatures: Column) -> Column:
    """The signatures as one string of hexadecimal digits; equal sets have equal strings."""
    return F.array_join(F.transform(signatures, lambda s: F.hex(s)), "-")


def likeness(one: Column, other: Column, least: float = 0.0) -> Column:
    """Jaccard coefficient of two sets of signatures; two empty sets are alike.

    Where only a likeness of ``least`` or more matters, sets whose lengths rule
    it out get 0 without being compared.
    """
    short, long = F.least(F.size(one), F.size(other)), F.greatest(F.size(one), F.size(other))
    shared = F.size(F.array_intersect(one, other))
    return (F.when(long == 0, 1.0).when(short < long * least, 0.0)
            .otherwise(shared / (short + long - shared)))
