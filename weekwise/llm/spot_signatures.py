"""Document fingerprints from spot signatures.

A spot is a common word (an anchor); its signature is the chain of the next content
words, those that are not anchors themselves. Running text is full of anchors, whereas menus,
tables and link lists have few, so the signatures follow what a document says. Where no anchor stands among the last
GAP words, as in languages without anchors here, every word starts a chain. So one word more or less changes only the
signatures near it. The fingerprint is the set of all signatures.

Two sets can only be alike to a degree of ``t`` if the smaller has at least ``t`` times the members of the
larger. If only likenesses from ``t`` on matter, sets whose lengths are too far apart for that are not intersected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHAIN = 3  # content words in a signature
GAP = 10  # words without an anchor after which every word starts a chain

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "the of and to in is that for it was as are on be with this "
    "der die das und ist nicht von den mit ein eine zu im auf für "
    "le la les un une des et est que pour dans du au sur "
    "el los las una y en por con para se del es de"
).split()


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "signatures", chain: int = CHAIN) -> DataFrame:
    """Add the column ``name``: the distinct signatures of ``text`` as a sorted array of 32-bit hashes.

    Words are compared in lower case and without punctuation. A text without any anchor has a signature for
    each of its words; a text without words (null, empty, blank) has none. At the end of a text chains
    are shorter. Equal texts have equal fingerprints.
    """
    words, content, anchors = (f"{name}_{part}" for part in ("words", "content", "anchors"))
    split = docs.withColumn(
        words, F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), lambda w: w != "")
    )
    placed = split.withColumns(
        {
            content: F.filter(words, lambda w: ~w.isin(ANCHORS)),
            anchors: F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(ANCHORS), i))),
        }
    )

    def chain_at(start: Column) -> Column:
        return F.hash(*[F.get(content, start + k) for k in range(chain)])

    def starts(i: Column, k: Column) -> Column:
        """Content words that start a chain: the one after the anchor numbered k at position i, and those from GAP words on up to the next anchor."""
        after = i - k  # before the anchor stand so many content words
        end = F.coalesce(F.get(anchors, k + 1) - k - 1, F.size(content))
        return F.when(end > after + GAP, F.concat(F.array(after), F.sequence(after + GAP, end - 1))).otherwise(F.array(after))

    before = F.coalesce(F.get(anchors, F.lit(0)), F.size(content))  # content words before the first anchor
    leading = F.when(before > 0, F.sequence(F.lit(0), before - 1)).otherwise(F.array().cast("array<int>"))
    chains = F.transform(F.concat(leading, F.flatten(F.transform(anchors, starts))), chain_at)
    return placed.withColumn(name, F.sort_array(F.array_distinct(chains))).drop(words, content, anchors)


def likeness(one: Column, other: Column, least: float = 0.0) -> Column:
    """Jaccard likeness of two fingerprints; two empty fingerprints are alike (1).

    With ``least``, likenesses under it are 0, and pairs whose lengths rule it out are not intersected.
    """
    smaller, larger = F.least(F.size(one), F.size(other)), F.greatest(F.size(one), F.size(other))
    shared = F.size(F.array_intersect(one, other))
    jaccard = shared / (F.size(one) + F.size(other) - shared)
    return (
        F.when(one == other, 1.0)
        .when((smaller == 0) | (smaller < larger * F.lit(least)), 0.0)
        .otherwise(F.when(jaccard >= least, jaccard).otherwise(0.0))
    )


def as_text(signatures: Column) -> Column:
    """A fingerprint as one string: its signatures in hexadecimal, joined by dots."""
    return F.array_join(F.transform(signatures, lambda s: F.hex(s.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), ".")
