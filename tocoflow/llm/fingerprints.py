"""Document fingerprints that tell which passages two versions of a text do not share.

A fingerprint is an invertible Bloom lookup sketch: every passage's digest is added
to one cell in each of three rows of cells. Subtracting the cells of two versions
cancels what they share. What is left is peeled: a cell with a single digest gives
it away, and taking that out of its other cells lays further ones bare. If too many
digests remain for that, both versions are sketched anew in more cells.

Everything is a built-in SQL function, so the texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A passage is a paragraph, that is a line; a longer one is cut about every 320 characters at the end of a
#: word. The first of a text is shorter, so that short texts have several.
PASSAGE = r"\A[^\n]{1,24}[^\n\s]*|[^\n]{1,320}[^\n\s]*"

#: Binary digits of the number of cells in a row: at first, and for each further try.
FIRST_BITS, MORE_BITS = 3, (4, 6, 8, 10, 12, 14, 16)

#: First of the digest bits that place a passage in each of the three rows.
PLACES = (16, 32, 48)

#: Turns of peeling before a larger sketch is tried; few sketches that can be peeled need as many.
PEEL_TURNS = 24


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once, however often it is read."""
    return F.transform(F.array(value), use)[0]


def _checksum(digest: Column) -> Column:
    return F.xxhash64(F.shiftright(digest, 16)).bitwiseAND(0xFFFF)


def passage_digests(text: Column) -> Column:
    """The distinct passages of a text as digests, whose last 16 bits check the others; none for a null text."""
    passages = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PASSAGE), F.lit(0))
    return F.array_distinct(F.transform(passages, lambda p: let(
        F.shiftleft(F.shiftright(F.xxhash64(p), 16), 16), lambda d: d.bitwiseOR(_checksum(d)))))


def sketch(digests: Column, bits: Column) -> Column:
    """Three rows of 2 ** bits cells (n, key): how many digests a cell holds and their exclusive or."""
    def halves(parts: Column, bit: Column) -> Column:
        def half(part: Column, wanted: int) -> Column:
            return F.filter(part, lambda d: F.call_function("shiftright", d, bit).bitwiseAND(1) == wanted)
        return F.flatten(F.transform(parts, lambda part: F.array(half(part, 0), half(part, 1))))

    def row(place: int) -> Column:
        parts = F.aggregate(F.sequence(bits - 1 + place, F.lit(place), F.lit(-1)), F.array(digests), halves)
        return F.transform(parts, lambda part: F.struct(F.size(part).alias("n"), F.aggregate(
            part, F.lit(0).cast("bigint"), lambda key, d: key.bitwiseXOR(d)).alias("key")))

    return F.array(*map(row, PLACES))


def sketch_text(cells: Column) -> Column:
    """A sketch as text, cell by cell."""
    return F.array_join(F.transform(F.flatten(cells), lambda c: F.concat(c["n"].cast("string"), F.lit(":"), F.lower(F.hex(
        c["key"])))), " ")


def _subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: F.zip_with(x, y, lambda c, d: F.struct(
        (c["n"] - d["n"]).alias("n"), c["key"].bitwiseXOR(d["key"]).alias("key"))))


def peel(cells: Column, bits: Column) -> Column:
    """(cells, added, removed): the digests that a difference of two sketches gives away, and the cells without them.

    ``removed`` are those of the first sketch only, ``added`` those of the second.
    """
    def turn(state: Column, _: Column) -> Column:
        bare = F.filter(F.flatten(state["cells"]), lambda c: (F.abs(c["n"]) == 1) & (
            _checksum(c["key"]) == c["key"].bitwiseAND(0xFFFF)))

        def side(keys: Column, n: int) -> Column:
            return F.array_distinct(F.transform(F.filter(keys, lambda k: k["n"] == n), lambda k: k["key"]))

        def without(keys: Column) -> Column:
            rest = _subtract(state["cells"], _subtract(sketch(keys["removed"], bits), sketch(keys["added"], bits)))
            return F.struct(rest.alias("cells"), F.concat(state["added"], keys["added"]).alias("added"),
                            F.concat(state["removed"], keys["removed"]).alias("removed"), F.lit(False).alias("stuck"))

        def judged(found: Column) -> Column:
            stuck = F.struct(state["cells"].alias("cells"), state["added"].alias("added"), state["removed"].alias("removed"),
                             F.lit(True).alias("stuck"))
            keys = F.struct(side(found, -1).alias("added"), side(found, 1).alias("removed"))
            return F.when(F.size(found) == 0, stuck).otherwise(let(keys, without))

        return F.when(state["stuck"], state).otherwise(let(bare, judged))

    none = F.array().cast("array<bigint>")
    start = F.struct(cells.alias("cells"), none.alias("added"), none.alias("removed"), F.lit(False).alias("stuck"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEEL_TURNS)), start, turn)


def differences(a: Column, a_cells: Column, b: Column, b_cells: Column) -> Column:
    """(added, removed): the digests that only the second and only the first of two versions has.

    The versions' own sketches are tried first. Where peeling leaves anything, both
    are sketched again, each time with more cells. Texts of many megabytes that share
    little may outgrow the largest sketch; their digests are compared one by one.
    """
    def judged(cells: Column, bits: Column) -> Column:
        return let(peel(cells, bits), lambda p: F.struct(
            F.exists(F.flatten(p["cells"]), lambda c: (c["n"] != 0) | (c["key"] != 0)).alias("open"),
            p["added"].alias("added"), p["removed"].alias("removed")))

    def larger(state: Column, bits: Column) -> Column:
        return F.when(state["open"], judged(_subtract(sketch(a, bits), sketch(b, bits)), bits)).otherwise(state)

    first = judged(_subtract(a_cells, b_cells), F.lit(FIRST_BITS))
    return F.aggregate(F.array(*map(F.lit, MORE_BITS)), first, larger, lambda state: F.when(state["open"], F.struct(
        F.array_except(b, a).alias("added"), F.array_except(a, b).alias("removed"))).otherwise(F.struct(
            state["added"].alias("added"), state["removed"].alias("removed"))))


def likeness(a: Column, b: Column, differing: Column) -> Column:
    """Share of the passages of two versions that both have, from 0 to 1; two texts without passages are alike."""
    together = F.size(a) + F.size(b)
    return F.when(together == 0, F.lit(1.0)).otherwise(1 - (F.size(differing["added"]) + F.size(differing["removed"])) / together)


def with_fingerprint(table: DataFrame, text: str, name: str) -> DataFrame:
    """Adds to a table the digests and cells of a text column, as ``{name}_digests`` and ``{name}_cells``.

    Equal texts have equal ones. A null text counts as empty.
    """
    digests = table.withColumn(f"{name}_digests", passage_digests(F.col(text)))
    return digests.withColumn(f"{name}_cells", sketch(F.col(f"{name}_digests"), F.lit(FIRST_BITS)))


def compare_versions(table: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """Adds ``name``, the likeness of two fingerprints of ``with_fingerprint``, and ``{name}_changes``, what differs."""
    changes = differences(*(F.col(f"{v}_{part}") for v in (a, b) for part in ("digests", "cells")))
    return table.withColumn(f"{name}_changes", changes).withColumn(
        name, likeness(F.col(f"{a}_digests"), F.col(f"{b}_digests"), F.col(f"{name}_changes")))
