"""Groups of unclassified campaign labels, to propose new policy rules.

Labels are a campaign name in capitals, optionally followed by free-text notes
(lower or mixed case). Each unclassified label is reduced to a *stem*:

1. its leading run of words written without lower-case letters (the campaign
   name); a label with no such run uses all of its words;
2. upper-cased, blanks trimmed and collapsed, digit runs replaced by ``#``;
3. common Latin accents removed.

Labels with the same stem form a group, and each group proposes ``like_upper``
patterns for a rule. Together they match every label of the group: letters that
some of its labels write with an accent become ``_``, and labels that begin with
blanks get a pattern of their own. Every step is a built-in expression over the
whole label, so no pairs of labels are ever compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accented capitals and their plain letters, position by position.
ACCENTED = "ÁÀÂÃÄÅÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑÝ"
PLAIN = "AAAAAAEEEEIIIIOOOOOUUUUCNY"


def campaign_name(label: Column) -> Column:
    """The campaign name in capitals, blanks as they are."""
    words = F.split(F.ltrim(label), " ")
    # Position of the first word with a lower-case letter (0 when there is none).
    first_lower = F.array_position(F.transform(words, lambda w: w != F.upper(w)), F.lit(True))
    head = F.when(first_lower <= 1, words).otherwise(F.slice(words, 1, first_lower - 1))
    return F.rtrim(F.upper(F.array_join(head, " ")))


def with_stem(labels: DataFrame) -> DataFrame:
    """Adds ``stem``, the places of its accents, and whether the label has blanks in front or several in a row."""
    named = labels.withColumn("name", campaign_name(F.col("raw_group")))
    marked = named.withColumn("marked", F.regexp_replace(F.regexp_replace("name", " +", " "), "[0-9]+", "#"))
    stemmed = marked.withColumn("stem", F.translate("marked", ACCENTED, PLAIN))
    letters = F.arrays_zip(F.split("marked", "").alias("a"), F.split("stem", "").alias("b"))
    differs = F.transform(letters, lambda pair, k: F.when(pair["a"] != pair["b"], k))
    return stemmed.select(
        "raw_group", "n", "stem", F.array_compact(differs).alias("accents"),
        F.col("raw_group").startswith(" ").alias("padded"), F.col("name").contains("  ").alias("spaced"),
    )


def like_pattern(stem: Column, accents: Column, spaced: Column) -> Column:
    """LIKE pattern for a stem: digit runs as ``%``, places of accents as ``_``, and a trailing ``%``."""
    def piece(letter, k):
        return (F.when(F.array_contains(accents, k), "_")
                .when(letter == "#", "%")
                .when((letter == " ") & spaced, " %")
                .when(letter.isin("%", "_", "\\"), F.concat(F.lit("\\"), letter))
                .otherwise(letter))
    return F.concat(F.array_join(F.transform(F.split(stem, ""), piece), ""), F.lit("%"))


def unmatched_label_groups(rows: DataFrame) -> DataFrame:
    """``rows`` has ``raw_group`` and ``policy``; one output row per stem of unclassified labels.

    ``padded_pattern`` is for labels that begin with blanks, NULL if there are
    none. Labels without any word form a group for which nothing is proposed.
    """
    unmatched = rows.where(F.col("policy").isNull() & F.col("raw_group").isNotNull())
    labels = with_stem(unmatched.groupBy("raw_group").agg(F.count(F.lit(1)).alias("n")))
    # One row per accent, so that a group collects no more places than its stem has letters; labels count once.
    by_place = labels.select("*", F.explode_outer("accents").alias("place"), F.coalesce(F.get("accents", F.lit(0)), F.lit(-1)).alias("first"))
    once = F.coalesce(F.col("place"), F.lit(-1)) == F.col("first")
    groups = by_place.groupBy("stem").agg(
        F.count_if(once).alias("n_labels"),
        F.sum(F.when(once, F.col("n"))).alias("n_accounts"),
        F.max(F.struct("n", "raw_group")).alias("top"),
        F.collect_set("place").alias("places"),
        F.max("padded").alias("padded"),
        F.max("spaced").alias("spaced"),
    )
    pattern = F.when(F.length("stem") > 0, like_pattern(F.col("stem"), F.col("places"), F.col("spaced")))
    return groups.select(
        "stem", "n_labels", "n_accounts", F.col("top.raw_group").alias("example_label"),
        F.lit("like_upper").alias("proposed_matcher"), pattern.alias("proposed_pattern"),
        F.when(F.col("padded"), F.concat(F.lit(" %"), pattern)).alias("padded_pattern"),
    )
