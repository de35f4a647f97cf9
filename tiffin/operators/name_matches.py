"""Match misspelt restaurant names to known ones by edit distance.

Two texts at most two edits apart share a piece: cut the known one into three,
and at least one piece stands unchanged in the other, at most two characters
away from its place. Names are joined on such pieces, and only those pairs are
compared in full, so no text is compared with every known name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
PIECES = MOST_EDITS + 1


def name_form(name: Column) -> Column:
    """Lower case, with single spaces and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def _piece(form: str, size: Column, number: int, moved: int) -> Column:
    """What stands where a known text of ``size`` characters has a piece, moved by some places."""
    first, last = (F.floor(size * k / PIECES).cast("int") for k in (number, number + 1))
    inside = (first + moved >= 0) & (last + moved <= F.length(form))
    return F.when(inside, F.struct(F.lit(number).alias("piece"), size.alias("size"),
                                   F.substring(F.col(form), first + moved + 1, last - first)
                                   .alias("text")))


def close_forms(forms: DataFrame, known: DataFrame) -> DataFrame:
    """All pairs of ``form`` and ``known_form`` at most two edits apart, with their distance."""
    near = range(-MOST_EDITS, MOST_EDITS + 1)
    places = F.array(*[_piece("form", F.length("form") + longer, k, moved)
                       for longer in near for k in range(PIECES) for moved in near])
    pieces = F.array(*[_piece("known_form", F.length("known_form"), k, 0) for k in range(PIECES)])
    pairs = (forms.select("form", F.explode(F.array_distinct(F.array_compact(places))).alias("key"))
             .join(known.select("known_form", F.explode(pieces).alias("key")), "key")
             .select("form", "known_form").distinct())
    return pairs.withColumn("distance", F.levenshtein("form", "known_form", MOST_EDITS)).where(
        F.col("distance") >= 0)


def restaurant_name_matches(lines: DataFrame, partners: DataFrame, listings: DataFrame
                            ) -> DataFrame:
    """The known restaurant that each unknown name in the order lines most likely means.

    One row per distinct ``restaurant`` text that is no exact name of a partner
    or listing, with its number of ``lines``. Names are compared without regard
    to case and white space. ``matched_form`` is the nearest known name within
    two edits, ``position`` the smallest one of a partner so named; all three are
    null when no name is that near or several are equally near.
    """
    names = partners.select("restaurant", "position").unionByName(
        listings.select("restaurant", F.lit(None).cast("bigint").alias("position")))
    known = names.groupBy(name_form(F.col("restaurant")).alias("known_form")).agg(
        F.min("position").alias("position"))
    texts = (lines.groupBy("restaurant").agg(F.count(F.lit(1)).alias("lines"))
             .join(names, "restaurant", "left_anti")
             .withColumn("form", name_form(F.col("restaurant"))))
    forms = texts.select("form").distinct()
    nearest = (close_forms(forms, known).groupBy("form", "distance")
               .agg(F.count(F.lit(1)).alias("_ties"), F.min("known_form").alias("known_form"))
               .groupBy("form").agg(F.min_by(F.struct("distance", "_ties", "known_form"),
                                             "distance").alias("best"))
               .where("best._ties = 1").select("form", "best.known_form", "best.distance"))
    return (texts.join(nearest.join(known, "known_form"), "form", "left")
            .select("restaurant", F.col("known_form").alias("matched_form"), "distance", "position",
                    "lines"))


def correct_names(lines: DataFrame, matches: DataFrame, partners: DataFrame) -> DataFrame:
    """The order lines, with matched partners' names replaced by the exact partner name."""
    exact = partners.select("position", F.col("restaurant").alias("_exact"))
    right = matches.where("position IS NOT NULL").join(exact, "position").select(
        "restaurant", "_exact")
    return lines.join(right, "restaurant", "left").select(*[
        F.coalesce("_exact", "restaurant").alias(x) if x == "restaurant" else F.col(x)
        for x in lines.columns])
