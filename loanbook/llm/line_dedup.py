"""Removes lines that an earlier document already has, exactly or but for a few edits.

Lines within ``distance`` edits are found by a segment join: of distance + 1
segments of a line, one survives ``distance`` edits unchanged, so a near line
holds it near the same place. Each line files the hashes of its segments under
its length and looks up, for each length that is possible, the substrings that
could be such a segment. For one edit, the lines that meet are split on, so that
only those that agree in all but one small piece make a pair. Pairs are compared
by an edit distance that keeps one band of the table as bits of a number. All of
it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.shared import stored

#: Shorter lines repeat by chance and always stay.
LEAST_CHARS = 40
#: For one edit, lines that share a segment are told apart by this many smaller pieces.
_PIECES = 16


def _lookups(distance: int) -> list[tuple[int, int, int]]:
    """(length difference, segment, shift) of the substrings that a line looks up."""
    found = []
    for less in range(distance + 1):
        for i in range(distance + 1):
            low, high = max(-i, less - (distance - i)), min(i, less + (distance - i))
            found += [(less, i, shift) for shift in range(low, high + 1)]
    return found


def _segment(line: Column, size: Column, distance: int, less: int, i: int, shift: int) -> Column:
    """Hash of the substring where segment ``i`` of a line ``less`` characters shorter would lie, ``shift`` further on."""
    other, parts = size - less, distance + 1
    start = F.floor(other * i / parts).cast("int")
    end = F.floor(other * (i + 1) / parts).cast("int")
    return F.xxhash64(other, F.lit(i), F.substring(line, start + 1 + shift, end - start))


def edits(longer: Column, shorter: Column, distance: int) -> Column:
    """Edit distance of two strings if at most ``distance``, else some greater number.

    Only the diagonals within ``distance`` of the main one are kept. Bit k of
    ``up`` and ``down`` tells whether the table grows or shrinks towards row
    j - distance + k of column j; the distance is read off the diagonal that
    ends in the last cell. ``longer`` must not be the shorter one.
    """
    band = (1 << (2 * distance + 1)) - 1
    gap = F.length(longer) - F.length(shorter)
    bits = lambda x: x.bitwiseAND(F.lit(band).cast("long"))
    inverse = lambda x: bits(F.bitwise_not(x))

    def same(letters: Column, j: Column) -> Column:
        """Which rows of the band have the letter of column j."""
        found = F.lit(0).cast("long")
        for k in range(2 * distance + 1):
            at = j - distance + k
            found += F.when((at >= 0) & (F.get(letters["a"], at) == F.get(letters["b"], j)), F.lit(1 << k)).otherwise(F.lit(0))
        return found

    def step(state: Column, same: Column) -> Column:
        up, down = state["up"], state["down"]
        flat = bits((same.bitwiseAND(up) + up).bitwiseXOR(up).bitwiseOR(same).bitwiseOR(down))
        right, left = down.bitwiseOR(inverse(flat.bitwiseOR(up))), flat.bitwiseAND(up)
        above = F.shiftright(flat, 1)
        free = F.when(flat.bitwiseAND(state["end"]) == 0, 1).otherwise(0)
        return F.struct(
            left.bitwiseOR(inverse(above.bitwiseOR(right))).alias("up"),
            above.bitwiseAND(right).alias("down"),
            (state["edits"] + free).alias("edits"),
            state["end"].alias("end"),
        )

    start = F.struct(
        F.lit(band >> distance << distance).cast("long").alias("up"),
        F.lit(0).cast("long").alias("down"),
        gap.alias("edits"),
        F.call_function("shiftleft", F.lit(1).cast("long"), gap + distance).alias("end"),
    )
    steps = F.when(F.length(shorter) > 0, F.sequence(F.lit(0), F.length(shorter) - 1)).otherwise(F.array().cast("array<int>"))
    # As a lambda's argument, the letters are split once and not at every step.
    letters = F.array(F.struct(F.split(longer, "").alias("a"), F.split(shorter, "").alias("b")))
    matches = F.transform(letters, lambda own: F.transform(steps, lambda j: same(own, j)))[0]
    return F.aggregate(matches, start, step)["edits"]


def _keys(line: Column, size: Column, distance: int) -> list[Column]:
    """The line's own segments, distance + 1 of them, and then those it looks up."""
    own = [_segment(line, size, distance, 0, i, 0) for i in range(distance + 1)]
    return own + [_segment(line, size, distance, *at) for at in _lookups(distance) if at[0] or at[2]]


def _finer_keys(line: Column, size: Column) -> list[Column]:
    """Keys for one edit: the segment without it, and all of the other one but the piece that the edit is in."""

    def without(piece: int, less: int) -> Column:
        other = size - less
        start = F.floor(other * piece / _PIECES).cast("int")
        end = F.floor(other * (piece + 1) / _PIECES).cast("int")
        return F.xxhash64(other, F.lit(piece), F.substring(line, F.lit(1), start), F.substring(line, end + less + 1, other - end))

    return [without(piece, less) for less in (0, 1) for piece in range(_PIECES)]


def _meeting(firsts: DataFrame, distance: int) -> DataFrame:
    """(id): distinct lines that share a segment with another one; no pairs are made."""
    filed = firsts.select("id", F.posexplode("keys").alias("kind", "key"))
    shared = filed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.min("kind").alias("kind"))
    shared = shared.where((F.col("low") < F.col("high")) & (F.col("kind") <= distance)).select("key")
    return filed.join(shared, "key").select("id").distinct()


def _near_pairs(texts: DataFrame, distance: int) -> DataFrame:
    """(a, b): ids of distinct lines that could be within ``distance`` edits by the segments they share."""
    line, size = F.col("line"), F.length("line")
    keys, own = (_finer_keys(line, size), _PIECES) if distance == 1 else (_keys(line, size, distance), distance + 1)
    filed = texts.select("id", F.posexplode(F.array(*keys)).alias("kind", "key"))
    other = filed.where(F.col("kind") < own).select("key", F.col("id").alias("b"))
    # Two lines of equal length meet under both names; one order is enough.
    fits = (F.col("id") != F.col("b")) & ((F.col("kind") >= own) | (F.col("id") < F.col("b")))
    return filed.join(other, "key").where(fits).select(F.col("id").alias("a"), "b").distinct()


def repeated_lines(docs: DataFrame, distance: int = 1, least_chars: int = LEAST_CHARS) -> DataFrame:
    """(doc_id, dropped): the numbers, from 0, of each document's lines that go.

    A line of at least ``least_chars`` characters goes if an equal line comes
    before it, by doc_id and then line number, or if a line within ``distance``
    edits has its first place before its own. Documents that lose nothing have
    no row. Rows of ``docs`` with a NULL doc_id or text lose nothing and cost
    others nothing.
    """
    split = docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("n", "line"))
    named = split.where(F.length("line") >= least_chars)
    keys = F.array(*_keys(F.col("line"), F.length("line"), distance))
    lines = stored(named.select("doc_id", "n", F.xxhash64("line").alias("id"), F.hash("line").alias("check"), keys.alias("keys")), "lines")
    first = F.min(F.struct("doc_id", "n")).alias("first")
    firsts = stored(lines.groupBy("id", "check").agg(first, F.count("*").alias("times"), F.first("keys").alias("keys")), "firsts")
    places = firsts.join(_meeting(firsts, distance), "id").select("id", "first", "first.*")
    texts = stored(named.join(places, ["doc_id", "n"]).select("id", "first", "line"), "texts")
    pairs = _near_pairs(texts, distance)
    ends = [texts.select(F.col("id").alias(c), F.struct("first", "id", "line").alias(f"{c}_line")) for c in "ab"]
    both = pairs.join(ends[0], "a").join(ends[1], "b").select(
        F.greatest("a_line", "b_line").alias("late"), F.col("a_line.line").alias("x"), F.col("b_line.line").alias("y")
    )
    longer = F.length("x") >= F.length("y")
    far = edits(F.when(longer, F.col("x")).otherwise(F.col("y")), F.when(longer, F.col("y")).otherwise(F.col("x")), distance)
    near = both.where(far <= distance).select(F.col("late.id").alias("id"), F.lit(True).alias("near")).distinct()
    known = firsts.drop("keys").join(near, "id", "left").where("times > 1 OR near")
    gone = lines.select("doc_id", "n", "id", "check").join(known, ["id", "check"])
    gone = gone.where(F.col("near").isNotNull() | (F.struct("doc_id", "n") != F.col("first")))
    return gone.groupBy("doc_id").agg(F.collect_set("n").alias("dropped"))


def without_repeated_lines(docs: DataFrame, distance: int = 1, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``docs`` with the lines that ``repeated_lines`` names taken out of text, and their number as n_dropped.

    Every row stays, with an empty text if all its lines go; a NULL text stays NULL.
    """
    docs = docs.drop("n_dropped")
    gone = repeated_lines(docs, distance, least_chars)
    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_dropped"))
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda n: F.get(lines, n)), "\n"))
    joined = docs.join(gone.select(F.col("doc_id").alias("_doc"), F.col("dropped").alias("_dropped")), F.col("doc_id") == F.col("_doc"), "left")
    kept = [text.alias("text") if c == "text" else F.col(c) for c in docs.columns]
    return joined.select(*kept, F.coalesce(F.size("_dropped"), F.lit(0)).alias("n_dropped"))
