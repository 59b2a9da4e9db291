"""Line-first cleaning: drop bad lines, then drop documents that lost too much.

Every line is judged by itself with rules on punctuation, navigation and
boilerplate.  Lines that fail are removed, and a document is kept only if
enough of its text remains and it neither is too short nor repeats itself.
All of it runs as column expressions; no row leaves its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space; everything else belongs to words.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"

#: Signs that prose hardly uses; lines full of them are markup, tables or noise.
SYMBOLS = r"[#*$%&|<>]"
SIGNS = r"[#*$%&|<>{}\\^~=_]|[!?]{2,}"

#: Signs between the items of menus.
BARS = r"[|»›·•]"

#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    r"(?i)\b(?:accept (?:all )?cookies|cookie policy|privacy policy|terms of (?:use|service)|enable javascript"
    r"|all rights reserved|click here|read more|sign (?:in|up)|log in|subscribe (?:now|to)|share this|skip to content)\b"
)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def failed_line(line: Column, sign_share: float = 0.1) -> Column:
    """True for a line that breaks a rule.

    Punctuation: signs make up more than ``sign_share`` of its characters, or
    it lacks letters and digits altogether.  Navigation: three or more bars or
    dots part it into items of under 40 characters on average.  Boilerplate: it
    holds a phrase of page furniture and fewer than 200 characters.
    """
    length, bars = F.length(line), F.regexp_count(line, F.lit(BARS))
    return (
        (F.regexp_count(line, F.lit(SIGNS)) > length * sign_share)
        | ~line.rlike(r"[\p{L}\p{N}]")
        | ((bars >= 3) & (length < 40 * bars))
        | ((length < 200) & line.rlike(BOILERPLATE))
    )


def repeated_window_words(words: Column, size: int = 8) -> Column:
    """How many words lie in a window of ``size`` words that occurs at least twice in the array.

    ``size`` is a power of two.  Windows are compared by a 64-bit hash, made
    from the hashes of their halves.
    """

    def windows(hashes: Column, half: int) -> Column:
        """Hashes of all windows twice as long as those of ``hashes``, which have ``half`` words."""
        if half == size:
            return counted(hashes)
        starts = F.when(F.size(hashes) > half, F.sequence(F.lit(0), F.size(hashes) - half - 1))
        joined = F.transform(starts, lambda i: F.xxhash64(F.get(hashes, i), F.get(hashes, i + half)))
        return let(F.coalesce(joined, F.array().cast("array<bigint>")), lambda h: windows(h, 2 * half))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            ordered,
            lambda s: F.filter(
                s,
                lambda x, k: F.coalesce(x["h"] == F.get(s, k - 1)["h"], F.lit(False))
                | F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False)),
            ),
        )
        places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(
            places,
            start,
            lambda a, i: F.struct((i + size).alias("end"), (a["n"] + i + size - F.greatest(a["end"], i)).alias("n")),
            lambda a: a["n"],
        )

    def counted(hashes: Column) -> Column:
        twice = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(twice, covered(hashes)).otherwise(F.lit(0).cast("long"))

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: windows(h, 1))


def clean_lines(docs: DataFrame, text: str = "text", max_lost: float = 0.4, min_words: int = 20) -> DataFrame:
    """``docs`` with its measures, its cleaned text and the verdict.

    Added columns: ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in eight-word windows found twice or
    more), ``base_failed`` (under ``min_words`` words, or over 30 in 100 of
    them repeated), ``clean_text`` (lines that pass every rule), ``lost_share``
    (share of the characters of lines with words that were removed) and
    ``kept``.  Existing columns of these names are replaced.  A null or empty
    text has no words and is not kept; other columns and repeated rows pass
    through unchanged.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumn("_words", F.array_remove(F.split(body, f"{SPACE}+"), "")).withColumn(
        "_lines", F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD))
    )
    measured = split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": repeated_window_words(F.col("_words")),
        "clean_text": F.array_join(F.filter("_lines", lambda x: ~failed_line(x)), "\n"),
        "_length": F.length(F.array_join("_lines", "\n")),
    })
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    lost = F.when(F.col("_length") > 0, 1 - F.length("clean_text") / F.col("_length")).otherwise(F.lit(0.0))
    judged = measured.withColumns({"base_failed": failed, "lost_share": lost})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost)).drop(
        "_words", "_lines", "_length"
    )
