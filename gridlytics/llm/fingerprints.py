"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often each occurs. For each of ``MARKS`` marks, gamma-distributed
values that depend only on the word and the mark turn the weight of every word into a sampling time, and
the earliest word of the whole text leaves the mark. Two texts have the same mark with a probability equal
to their generalised Jaccard similarity (sum of minima over sum of maxima), so the share of equal marks
estimates the likeness of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = 64
#: The marks are drawn in so many groups of rows: one aggregate of them all is too long for the JVM to compile.
PARTS = 2
#: Hexadecimal digits of a mark: different samples look alike once in 65,536 times.
DIGITS = 4
#: Sampling times are compared in steps of this size; they lie between -128 and 128.
TICK = 2.0**-39


def _uniform(bits: Column, low: int, width: int) -> Column:
    """A number between 0 and 1 from ``width`` of the given bits, counted from bit ``low``."""
    return (F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << width) - 1)) + 0.5) / float(1 << width)


def _sample(word: Column, weight: Column, mark: int) -> Column:
    """Sampling time of a word with the logarithm of its weight, and in the last 16 bits what it would leave as the mark.

    All its random numbers come from two hashes that depend only on the word and the mark.
    """
    first, second = (F.xxhash64(word.bitwiseXOR(F.lit(2 * mark + i).cast("long"))) for i in range(2))
    r = -F.log(_uniform(second, 0, 21) * _uniform(second, 21, 21))
    beta = _uniform(second, 42, 22)
    step = F.floor(weight / r + beta)
    time = F.log(-F.log(_uniform(first, 0, 32) * _uniform(first, 32, 32))) - r * (step - beta + 1)
    return F.shiftleft(F.floor(time / TICK), 16).bitwiseOR((first + step).bitwiseAND(F.lit(0xFFFF)))


def fingerprints(docs: DataFrame, key: list[str], texts: list[str], repeats: str | None = None) -> DataFrame:
    """One row per ``key`` with the fingerprint of each of the ``texts`` columns under its name.

    Texts of the same words have the same fingerprint; a null or empty text has an empty one.
    Rows with the same key count as one text, read from all of them; ``repeats`` may name a column
    that says how often each row occurs, and its weights are divided by that. ``docs`` should be
    partitioned by ``key``: then nothing else is shuffled, and long texts are counted word by word.
    """
    words = [F.transform(F.split(F.coalesce(t, F.lit("")), "[ \t\n\r\f\x0b]+"), lambda w, i=i: w) for i, t in enumerate(texts)]
    times = [F.col(repeats)] if repeats else []
    kinds = F.explode(F.array(*[F.struct(F.lit(i).alias("kind"), w.alias("words")) for i, w in enumerate(words)]))
    each = docs.select(*key, *[t.alias("times") for t in times], kinds.alias("of")).select(
        *key, *["times"] * bool(times), F.col("of.kind").alias("kind"), F.explode("of.words").alias("word"))
    counted = each.select(*key, *["times"] * bool(times), "kind", F.when(F.col("word") != "", F.xxhash64("word")).alias("word")).groupBy(
        *key, *["times"] * bool(times), "kind", "word").agg(F.count(F.lit(1)).alias("n"))

    # White space at either end of a text leaves an empty word, which has no weight.
    weight = F.when(F.col("word").isNotNull(), F.log(F.col("n") / F.col("times") if times else F.col("n")))
    dealt = counted.select(*key, "kind", "word", weight.alias("weight"), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    earliest = dealt.select(*key, "kind", "part", F.xxhash64("word", "part").alias("word"), "weight").groupBy(*key, "kind", "part").agg(
        *[F.min(_sample(F.col("word"), F.col("weight"), m)).alias(f"__{m}") for m in range(MARKS // PARTS)])
    digits = [F.lpad(F.lower(F.hex(F.col(f"__{m}").bitwiseAND(F.lit(0xFFFF)))), DIGITS, "0") for m in range(MARKS // PARTS)]
    own = lambda i, part: F.coalesce(F.max(F.when((F.col("kind") == i) & (F.col("part") == part), F.col("marks"))), F.lit(""))
    return earliest.select(*key, "kind", "part", F.when(F.col("__0").isNotNull(), F.concat(*digits)).alias("marks")).groupBy(
        *key).agg(*[F.concat(*[own(i, part) for part in range(PARTS)]).alias(t) for i, t in enumerate(texts)])


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity of two texts from their fingerprints: the share of equal marks."""
    marks = lambda x: F.regexp_extract_all(x, F.lit(f"(.{{{DIGITS}}})"), F.lit(1))
    equal = F.filter(F.zip_with(marks(a), marks(b), lambda x, y: x == y), lambda same: same)
    return F.when((a == "") & (b == ""), 1.0).otherwise(F.size(equal) / MARKS)
