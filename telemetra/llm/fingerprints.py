"""Merkle fingerprints of documents: equal roots mean equal texts, differing branches show the edits.

A text's sections end at blank lines, their paragraphs at line breaks.  Each
paragraph has a digest, each section a digest of its paragraphs' digests, and the
root digests the sections.  Below the paragraphs stand short marks, one for
every ``MARK_CHARS`` characters from the paragraph's start, which tell how much
two documents share without their texts.

A fingerprint is ``root|sections|marks``: sections are separated by ``;`` and start
with their digest, followed by ``,`` and their paragraphs' digests; marks are separated by spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK_CHARS = 24


def with_fingerprint(documents: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column; a null text counts as empty.

    All rows and other columns stay as they are, repeated rows too.
    """
    def section(lines: Column) -> Column:
        digests = F.transform(F.split(lines, "\n", -1), lambda line: F.sha2(line, 256))
        return F.struct(F.sha2(F.array_join(digests, ""), 256).alias("digest"), digests.alias("paragraphs"))

    whole = F.coalesce(text, F.lit(""))
    sections = F.transform(F.split(whole, "\n\n", -1), section)
    listed = F.transform(f"{name}_sections", lambda s: F.concat(
        F.substring(s["digest"], 1, 16), F.lit(","),
        F.array_join(F.transform(s["paragraphs"], lambda p: F.substring(p, 1, 16)), ",")))
    # The dot stops at a line feed only, so blocks start anew with every paragraph.
    blocks = F.regexp_extract_all(whole, F.lit(f"(?d).{{1,{MARK_CHARS}}}"), F.lit(0))
    marks = F.transform(blocks, lambda block: F.substring(F.md5(block), 1, 6))
    root = F.sha2(F.array_join(F.transform(f"{name}_sections", lambda s: s["digest"]), ""), 256)
    return (documents.withColumn(f"{name}_sections", sections)
            .withColumn(name, F.concat_ws("|", root, F.array_join(listed, ";"), F.array_join(marks, " ")))
            .drop(f"{name}_sections"))


def likeness(a: Column, b: Column) -> Column:
    """How much of two documents is the same, from 0 to 1, by their fingerprints alone.

    Twice the shared distinct marks by the sum of both; 1 only for equal texts.
    """
    marks = [F.array_distinct(F.split(F.substring_index(x, "|", -1), " ")) for x in (a, b)]
    total = F.size(marks[0]) + F.size(marks[1])
    shared = F.size(F.array_remove(F.array_intersect(*marks), ""))
    equal = F.substring(a, 1, 64) == F.substring(b, 1, 64)
    return F.when(equal, 1.0).otherwise(F.least(2 * shared / total, 1 - 1 / (total + 1)))


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Where the paragraphs of two documents differ: ``section`` and ``paragraph`` numbers from 0.

    Sections with equal digests are passed over whole.
    """
    left, right = (F.split(F.split(x, r"\|")[1], ";") for x in (a, b))

    def differing(i: Column) -> Column:
        one, two = (F.split(F.coalesce(F.get(x, i), F.lit("")), ",") for x in (left, right))
        places = F.sequence(F.lit(1), F.greatest(F.size(one), F.size(two)) - 1)
        found = F.filter(places, lambda k: ~F.get(one, k).eqNullSafe(F.get(two, k)))
        return F.when(one[0] == two[0], F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(
            F.transform(found, lambda k: F.struct(i.alias("section"), (k - 1).alias("paragraph"))))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.greatest(F.size(left), F.size(right)) - 1), differing))
