"""Find secrets in texts: known forms, and strings too random to be language."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.frames import column, packed, unpacked

#: Known forms in the order of their kinds: pattern, and the pattern that a match must also meet.
FORMS = {
    "assign": (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
               r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$"""),
    "access": (r"AKIA[A-Z0-9]{16,}", None),
    "hex": (r"[0-9a-f]{24,}", None),
}
#: Strings that are tested for randomness; shorter ones say too little to tell a key from a word.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}"
#: Expected share of ordinary strings among those reported.
FALSE_SHARE = 0.01
#: Alphabets from the narrowest: pattern, size, chance that two letters of ordinary writing agree, chance
#: that its neighbours change between digits, capitals and small letters, and spread of its letters' places.
ENCODINGS = {
    "digits": (r"^[0-9]+$", 10, 0.18, 0.0, 2.9),
    "hex": (r"^(?:[0-9a-f]+|[0-9A-F]+)$", 16, 0.12, 0.25, 4.6),
    "base32": (r"^[A-Z2-7]+=*$", 32, 0.075, 0.15, 9.2),
    "base64": (r"^", 64, 0.065, 0.15, 18.5),
}


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches with their places: array<struct<start, end, found>>, in code points.

    The parts between matches and the matches alternate, so places are running
    sums of their lengths. Texts without a match are not taken apart.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("all"))

    def add(state, pair):
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["found"])
        one = F.struct(begin.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["all"], F.array(one)).alias("all"))

    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found,
                       lambda gap, one: F.struct(gap.alias("gap"), one.alias("found")))
    places = F.aggregate(pairs, start, add, lambda state: state["all"])
    return F.when(text.rlike(pattern), places).otherwise(start["all"])


def known_spans(text: Column) -> Column:
    """Spans (kind, start, end) of the known forms, by start, then kind as listed."""
    def of_kind(order, kind, pattern, also):
        found = matches(text, pattern)
        if also:
            found = F.filter(found, lambda m: m["found"].rlike(also))
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"),
                                                     m["end"].alias("end"), F.lit(kind).alias("kind")))

    return F.array_sort(F.concat(*[of_kind(i, kind, *form) for i, (kind, form) in enumerate(FORMS.items())]))


def _tail(z: Column) -> Column:
    """Chance that a standard normal exceeds z, by the logistic approximation."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.07056 * z * z * z)))


def randomness(strings: DataFrame) -> DataFrame:
    """Add `encoding` and `p_value` to rows with a string `found`.

    The hypothesis is ordinary writing in the inferred alphabet. Three tests
    look for more randomness than that allows: the chi-squared distance from
    equal use of the alphabet is too small, character classes change too
    often, and neighbours correlate no more than by chance. Their normal
    scores are joined with weights 3, 2 and 1; each grows with the root of the
    length, so short strings need clearer signs.
    """
    encoding = reduce(lambda rest, kind: F.when(F.col("found").rlike(ENCODINGS[kind][0]), kind).otherwise(rest),
                      reversed(ENCODINGS), F.lit(None))
    value = lambda i: reduce(lambda rest, kind: F.when(F.col("encoding") == kind, float(ENCODINGS[kind][i])).otherwise(rest),
                             ENCODINGS, F.lit(None))
    n = F.length("found").cast("double")
    letters = F.filter(F.split("found", ""), lambda c: c != "")
    counted = F.transform(F.array_distinct(letters), lambda c: F.length("found") - F.length(F.replace(F.col("found"), c, F.lit(""))))
    squares = F.aggregate(counted, F.lit(0.0), lambda total, c: total + c * c)
    kinds = F.regexp_count("found", F.lit(r"(?<=[0-9])(?=[^0-9])|(?<=[A-Z])(?=[^A-Z])|(?<=[a-z])(?=[^a-z])"))
    codes = F.transform(letters, lambda c: F.ascii(c).cast("double"))
    mean = F.aggregate(codes, F.lit(0.0), lambda total, c: total + c) / n
    spread = F.aggregate(codes, F.lit(0.0), lambda total, c: total + (c - F.col("mean")) * (c - F.col("mean")))
    together = F.aggregate(F.zip_with(F.slice("codes", 1, F.length("found") - 1), F.slice("codes", 2, F.length("found")),
                                      lambda a, b: (a - F.col("mean")) * (b - F.col("mean"))),
                           F.lit(0.0), lambda total, c: total + c)
    size, agree, change = value(1), value(2), value(3)
    pairs = n * (n - 1) / 2
    chi_squared = F.col("squares") * size / n - n
    # Ordinary writing repeats letters: its chi-squared exceeds that of random strings by pairs * (agree - 1 / size).
    usual = 2 * pairs * agree * size / n + size - n
    uniform = (usual - chi_squared) / (2 * size / n * F.sqrt(pairs * agree))
    runs = (F.col("kinds") - (n - 1) * change) / F.sqrt((n - 1) * F.greatest(change * (1 - change), F.lit(0.05)))
    serial = -F.abs(F.col("together") / F.greatest(F.col("spread"), F.lit(1.0))) * F.sqrt(n) + 1
    joined = (3 * uniform + 2 * runs + serial) / (14 ** 0.5)
    return (strings.withColumn("encoding", encoding).withColumn("squares", squares).withColumn("kinds", kinds)
            .withColumn("codes", codes).withColumn("mean", mean).withColumn("spread", spread)
            .withColumn("together", together).withColumn("p_value", _tail(joined))
            .drop("squares", "kinds", "codes", "mean", "spread", "together"))


def discovery_limits(tested: DataFrame, false_share: float = FALSE_SHARE, steps: int = 40) -> DataFrame:
    """The largest p-value to report for each length class (`size_class`, `limit`).

    Benjamini and Hochberg's rule, per class of lengths, as long strings give
    far smaller p-values than short ones: the limit is the greatest bound that
    holds at least bound * strings / false_share of them. Bounds are halvings
    of 1, so each class takes a histogram of a few rows, not a sort.
    """
    level = F.least(F.lit(steps), F.floor(-F.log2(F.greatest("p_value", F.lit(1e-300))))).cast("int")
    counts = tested.groupBy("size_class", level.alias("level")).agg(F.count("*").alias("n"))
    whole = Window.partitionBy("size_class")
    below = F.sum("n").over(whole.orderBy(F.desc("level")))
    bound = F.pow(F.lit(2.0), -F.col("level"))
    held = counts.withColumn("below", below).withColumn("all", F.sum("n").over(whole))
    return held.where(bound * F.col("all") <= false_share * F.col("below")).groupBy("size_class").agg(F.max(bound).alias("limit"))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `known`, spans of the known forms, and `random`, spans of further
    strings that the randomness tests single out: arrays of (start, order,
    end, kind), in code points with the end exclusive.

    A null text is empty; repeated rows are judged alike, texts are read whole
    and columns of the new names are replaced. Strings that touch a known span
    are left to it.
    """
    body = F.coalesce(column(text), F.lit(""))
    strings = packed(docs, found=F.regexp_extract_all(body, F.lit(CANDIDATE), F.lit(0))).select(
        F.explode(F.array_distinct("found")).alias("found")).distinct()
    size_class = F.floor(F.log2(F.length("found"))).cast("int")
    limits = discovery_limits(randomness(strings).withColumn("size_class", size_class))
    rows = packed(docs, known=known_spans(body), candidates=matches(body, CANDIDATE), id=F.monotonically_increasing_id())
    outside = F.filter("candidates", lambda c: ~F.exists("known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))
    # Only a row's first string carries the row, so that texts are not copied for each string.
    each = randomness(rows.select(F.struct("row", "known").alias("own"), "id", F.posexplode_outer(outside).alias("at", "one")).select(
        F.when(F.coalesce("at", F.lit(0)) == 0, F.col("own")).alias("own"), "id", "one.start", "one.end", "one.found")).withColumn(
        "size_class", size_class)
    # There is one limit for each doubling of the length, so the limits are always few.
    judged = each.join(F.broadcast(limits), "size_class", "left")
    span = F.when(F.col("p_value") <= F.col("limit"),
                  F.struct("start", F.lit(len(FORMS)).alias("order"), "end", F.lit("random").alias("kind")))
    found = (judged.select("id", "own", span.alias("span")).where("own is not null or span is not null").groupBy("id")
             .agg(F.first("own", ignorenulls=True).alias("own"), F.array_sort(F.collect_list("span")).alias("random")))
    return unpacked(found.select("own.row", "own.known", "random"), known=F.col("known"), random=F.col("random"))


def joined_spans(spans: Column) -> Column:
    """kind:start:end, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
