"""URL filtering by rules and, where no rule fits, by character language models.

Two smoothed Markov models learn from the URLs that the rules accept and reject.
Each predicts a character from up to two before it and falls back on shorter
contexts where longer ones were seen rarely. A URL's score is the difference of
the two log-likelihoods per character; the cut between accepted and rejected is
the one with the fewest errors on URLs kept back from training.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Characters the models tell apart; all others count as one, as does the edge of a URL.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789/.-_"
SYMBOLS = len(ALPHABET) + 2
#: Weight of the shorter context's prediction, in observations.
SMOOTHING = 2.0
#: One in so many URLs is kept back for the cut.
KEPT_BACK = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str = "url") -> Column:
    """What follows the first :// up to /, ? or #, with A-Z in lower case; '' if none."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(found, _UPPER, _LOWER)


def path_of(url: str = "url") -> Column:
    """What follows the host up to ? or #; '' if there is no ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (verdict, rule) that fits, as a struct, or null.

    A rule such as ``example.org/es/`` fits its host and all subdomains where
    the path starts with the rule's.
    """
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda one: len(one[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = (host == rule_host) | F.endswith(host, F.lit("." + rule_host))
        fits &= F.startswith(path, F.lit(slash + rest))
        found = F.when(
            fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
        ).otherwise(found)
    return found


def grams(text: Column) -> Column:
    """Codes of each character with the two before it; the edges count as characters."""
    known = F.transform(
        F.split(text, ""),
        lambda c: F.when(c == "", SYMBOLS - 1).otherwise(F.instr(F.lit(ALPHABET), c)),
    )
    edge = F.lit(SYMBOLS - 1)
    codes = F.concat(F.array(edge, edge), known, F.array(edge))
    third = F.slice(codes, F.lit(3), F.size(codes) - 2)
    second = F.slice(codes, F.lit(2), F.size(codes) - 2)
    first = F.slice(codes, F.lit(1), F.size(codes) - 2)
    pairs = F.zip_with(first, second, lambda a, b: a * SYMBOLS + b)
    return F.zip_with(pairs, third, lambda ab, c: ab * SYMBOLS + c)


def score_table(seen: DataFrame) -> DataFrame:
    """One row with an array: for each code, log P(accepted) - log P(rejected).

    ``seen`` has the columns verdict and gram, one row for each character.
    """
    spark = seen.sparkSession
    counts = seen.groupBy("gram").agg(
        F.count(F.when(F.col("verdict") == ALLOW, 1)).alias(ALLOW),
        F.count(F.when(F.col("verdict") == BLOCK, 1)).alias(BLOCK),
    )
    table = spark.range(SYMBOLS**3).select(F.col("id").cast("int").alias("gram"))
    table = table.join(counts, "gram", "left").na.fill(0)
    last = F.col("gram") % SYMBOLS
    pair = F.col("gram") % SYMBOLS**2
    before = F.floor(F.col("gram") / SYMBOLS)
    logs = []
    for name in (ALLOW, BLOCK):
        total = lambda *by: F.sum(name).over(Window.partitionBy(*by))
        shorter = (total(last) + 1) / (total(F.lit(0)) + SYMBOLS)
        for seen_here, context in (
            (total(pair), total(before % SYMBOLS)),
            (F.col(name), total(before)),
        ):
            shorter = (seen_here + SMOOTHING * shorter) / (context + SMOOTHING)
        logs.append(F.log(shorter))
    rows = table.select("gram", (logs[0] - logs[1]).alias("score"))
    return rows.agg(F.array_sort(F.collect_list(F.struct("gram", "score")))["score"].alias("scores"))


def best_cut(scored: DataFrame) -> DataFrame:
    """One row: the score from which on URLs are accepted with the fewest errors.

    ``scored`` has the columns verdict and score. Scores are counted in steps of
    0.01, and the cut lies halfway between two steps. There is none without scores.
    """
    steps = scored.groupBy(F.round("score", 2).alias("step")).agg(
        F.count(F.when(F.col("verdict") == ALLOW, 1)).alias(ALLOW),
        F.count(F.when(F.col("verdict") == BLOCK, 1)).alias(BLOCK),
    )
    below = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    above = Window.orderBy("step").rowsBetween(0, Window.unboundedFollowing)
    errors = F.coalesce(F.sum(ALLOW).over(below), F.lit(0)) + F.sum(BLOCK).over(above)
    lower = F.coalesce(F.lag("step").over(Window.orderBy("step")), F.col("step"))
    cuts = steps.select(((lower + F.col("step")) / 2).alias("cut"), errors.alias("errors"))
    return cuts.agg(F.min_by("cut", F.struct("errors", "cut")).alias("cut"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows (page_id, host, path, rule, score, verdict), one for each row of ``pages``.

    The longest fitting rule decides; ``rule`` names it. Other URLs are accepted if
    their score reaches the cut. Null URLs and those without :// have an empty
    host and path and are scored as such. Where the rules decide no URL, or all
    alike, every score is near 0 and URLs without a rule are accepted unless the
    rules rejected all they decided.
    """
    urls = pages.select("page_id", host_of().alias("host"), path_of().alias("path"))
    fitting = longest_rule(F.col("host"), F.col("path"), rules)
    urls = urls.select("*", fitting["rule"].alias("rule"), fitting["verdict"].alias("verdict"))
    text = F.translate(F.concat("host", "path"), _UPPER, _LOWER)
    kept_back = F.pmod(F.xxhash64("host", "path"), F.lit(KEPT_BACK)) == 0

    # each URL teaches once, however many pages have it
    ruled = urls.where("rule is not null").select("host", "path", "verdict").distinct()
    seen = ruled.where(~kept_back).select("verdict", F.explode(grams(text)).alias("gram"))
    scores = score_table(seen).scalar()

    def scored(rows: DataFrame) -> DataFrame:
        rows = rows.withColumns({"_scores": scores, "_grams": grams(text)})
        total = F.aggregate(
            "_grams", F.lit(0.0), lambda sum_, gram: sum_ + F.get(F.col("_scores"), gram)
        )
        return rows.withColumn("score", total / F.size("_grams")).drop("_scores", "_grams")

    cut = best_cut(scored(ruled.where(kept_back))).scalar()
    learned = F.when(F.col("score") >= F.coalesce(cut, F.lit(0.0)), ALLOW).otherwise(BLOCK)
    return scored(urls).select(
        "page_id", "host", "path", "rule", "score", F.coalesce("verdict", learned).alias("verdict")
    )
