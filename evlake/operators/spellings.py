"""Different spellings of one value, which split every ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evlake.functions import quoted

SPELLED_COLUMNS = ("make", "model", "city", "county")


def _with_one_left_out(text: Column) -> Column:
    """The text, and the text without each of its characters.

    Two texts that differ in one inserted, deleted or replaced character share one of these.
    """
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    )
    return F.array_distinct(F.concat(F.array(text), F.when(F.length(text) > 0, shorter).otherwise(F.array().cast("array<string>"))))


def spelling_variants(df: DataFrame, columns: Sequence[str] = SPELLED_COLUMNS, times: int = 100) -> DataFrame:
    """Values that are likely another spelling of a more frequent value of their column.

    Values are compared in lower case, without outer spaces and with inner runs of spaces as one. A
    value's candidates have more rows (or as many, and smaller text) and are equal in this form, or
    differ in one character and have at least ``times`` its rows. The one with the fewest edits, then
    the most rows, then the smallest text is returned. Nulls are left out.

    Each distinct value is counted once. Candidates with one edit are found by an index of texts with
    one character left out, not by comparing all pairs.
    """
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(quoted(c)).alias("spelling")) for c in columns
    ])).alias("v")).select("v.*").where("spelling is not null").groupBy("column", "spelling").agg(F.count(F.lit(1)).alias("n"))
    form = F.regexp_replace(F.trim(F.lower("spelling")), " +", " ")
    forms = values.withColumn("form", form)
    best = Window.partitionBy("column", "form").orderBy(F.desc("n"), "spelling")
    ranked = forms.withColumns({
        "place": F.row_number().over(best), "top": F.first("spelling").over(best), "top_n": F.first("n").over(best)
    })
    same = ranked.where("place > 1").select("column", "spelling", F.col("top").alias("likely"), F.lit(0).alias("edits"), "n", F.col("top_n").alias("likely_n"))
    # Only the first value of a form can lack a candidate of the same form, and only first values are the best of theirs.
    tops = ranked.where("place = 1").select("column", "spelling", "form", "n", F.explode(_with_one_left_out(F.col("form"))).alias("part"))
    other = tops.select("column", "part", F.col("spelling").alias("likely"), F.col("form").alias("likely_form"), F.col("n").alias("likely_n"))
    near = tops.join(other, ["column", "part"]).where(
        (F.col("likely_n") >= times * F.col("n")) & (F.levenshtein("form", "likely_form") == 1)
        & ((F.col("likely_n") > F.col("n")) | (F.col("likely") < F.col("spelling")))
    )
    nearest = near.groupBy("column", "spelling", "n").agg(
        F.min(F.struct((-F.col("likely_n")).alias("less"), "likely")).alias("best")
    ).select("column", "spelling", "best.likely", F.lit(1).alias("edits"), "n", (-F.col("best.less")).alias("likely_n"))
    return same.union(nearest).select(
        "column", "spelling", F.col("likely").alias("likely_spelling"), "edits", F.col("n").alias("spelling_rows"),
        F.col("likely_n").alias("likely_rows"),
    )
