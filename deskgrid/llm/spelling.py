"""Words that are one edit apart, each with the common spelling it probably stands for.

Halves of a word are two chunks that do not overlap, so one edit leaves at
least one of them whole. The other word then holds it too, moved by one
place at most. So of two words, the shorter gives its two chunks, the
longer all its pieces of such a length near those places, and the words
that meet are compared. Common beginnings and endings bring very many words
together; there the rest of the words, with each letter left out in turn,
has to agree as well, which is so for any two words one edit apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskgrid.session import ensure_checkpoint_dir

RUN = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 7
MIN_COUNT = 2
# How many times as common a spelling must be to stand for another.
RATIO = 10
# Words that may have one chunk in common before the rest of the words must agree too.
CROWD = 100
# Keys of such chunks that are sent to every executor (some 16 MB); more are joined by a shuffle.
BROADCAST_KEYS = 500_000


def letter_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for each run of Latin letters in ``docs(doc_id, text)``, repeats included; A-Z become a-z."""
    runs = F.regexp_extract_all(F.translate(F.col("text").cast("string"), CAPITALS, SMALL), F.lit(RUN), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def word_counts(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)`` for the long and repeated ones among ``words(word)``."""
    long = words.where(F.length("word") >= min_length)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _half(n: Column) -> Column:
    """The length of both chunks of a word of ``n`` letters."""
    return F.floor(n / 2).cast("int")


def _keyed(pieces: DataFrame) -> DataFrame:
    """``(word, key, rest)`` of ``pieces(word, n, chunk_place, place)``.

    ``key`` tells the piece of ``word`` at ``place``, the length ``n`` of the
    word that has it as a chunk, and where; ``rest`` is what else there is.
    """
    size, at = _half(F.col("n")), F.col("place")
    rest = F.concat(F.substring("word", F.lit(1), at - 1), F.substring("word", at + size, F.length("word")))
    return pieces.select("word", F.xxhash64("n", "chunk_place", F.substring("word", at, size)).alias("key"), rest.alias("rest"))


def _shortened(rest: Column) -> Column:
    """``rest``, and it with each letter left out."""
    without = lambda i: F.concat(F.substring(rest, F.lit(1), i - 1), F.substring(rest, i + 1, F.length(rest)))
    return F.array_distinct(F.array_append(F.transform(F.sequence(F.lit(1), F.length(rest)), without), rest))


def near_pairs(words: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``(word, near)``, once for each two of the distinct ``words(word)`` that are exactly one edit apart.

    Words need two letters at least. ``crowd`` changes the work, never the result.
    """
    ensure_checkpoint_dir(words.sparkSession)
    length = F.length("word")
    chunk_places = lambda n: F.array(F.lit(1), n - _half(n) + 1)
    chunks = _keyed(
        words.select("word", length.alias("n"), F.explode(chunk_places(length)).alias("chunk_place")).withColumn("place", F.col("chunk_place"))
    )
    # The shorter word of a pair has as many letters as the longer one, or one less. Pieces further
    # than one place from a chunk's place can't match it and aren't made.
    shorter = words.select("word", F.explode(F.array(length, length - 1)).alias("n"))
    aligned = shorter.select("*", F.explode(chunk_places(F.col("n"))).alias("chunk_place"))
    grams = _keyed(
        aligned.select("*", F.explode(F.sequence(F.col("chunk_place") - 1, F.col("chunk_place") + 1)).alias("place"))
        .where((F.col("place") >= 1) & (F.col("place") + _half(F.col("n")) <= length + 1))
    )

    crowded = chunks.groupBy("key").count().where(F.col("count") > crowd).select("key", F.lit(True).alias("crowded")).checkpoint()
    if crowded.count() <= BROADCAST_KEYS:
        crowded = F.broadcast(crowded)
    also = F.transform(_shortened(F.col("rest")), lambda part: F.xxhash64("key", part))
    keys = F.explode(F.when(F.col("crowded"), also).otherwise(F.array("key")))
    spread = lambda side: side.join(crowded, "key", "left").select("word", keys.alias("key"))
    met = spread(chunks).join(spread(grams).withColumnRenamed("word", "near"), "key")
    ordered = (length < F.length("near")) | ((length == F.length("near")) & (F.col("word") < F.col("near")))
    return met.where(ordered & (F.levenshtein("word", "near", 1) == 1)).select("word", "near").distinct()


def common_spellings(counts: DataFrame, ratio: int = RATIO, crowd: int = CROWD) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each row of ``counts(word, n)``, whose words are distinct.

    ``n_near`` counts the words one edit away. ``form`` is the most common of
    them (ties: the first in code-point order) if it is at least ``ratio``
    times as common as the word, else null. ``root`` is where following
    forms ends. Extra columns are ignored.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    counts = counts.where("word is not null").select("word", "n").checkpoint()
    pairs = near_pairs(counts.select("word"), crowd).checkpoint()
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))
    best = both.join(counts.select(F.col("word").alias("near"), (-F.col("n")).alias("less")), "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct("less", "near")).alias("best")
    )
    found = counts.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    is_form = F.col("form_n") >= ratio * F.col("n")
    forms = found.select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n"),
    ).checkpoint()
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for words with a form.

    Each round follows twice as many forms as the one before. As forms are
    ever more common, there are no circles and few rounds.
    """
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = steps.join(onward, "root", "left").checkpoint()
        if steps.where("further is not null").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", F.coalesce("further", "root").alias("root"))
