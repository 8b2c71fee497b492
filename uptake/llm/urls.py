"""Filter pages by their URL: explicit rules first, then the words in the names of hosts and paths.

Hosts often join words ("freecasinobets"). Names are split into the likeliest
words by a Viterbi search over word frequencies that the pages' own texts give. A
multinomial naive Bayes model then judges the words of the whole URL. It learns
from the URLs themselves: those with a word from a short list of unwanted ones
are its examples of what to block, so it also finds the words that go with them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.sources.scratch import stored

UNWANTED = ("ads", "adult", "bet", "bets", "betting", "casino", "gambling", "pills", "porn", "sex", "spam", "viagra", "warez", "xxx")
#: Longest name that is split, the limit of a part of a host name, and the longest word looked for in it.
NAME, WORD = 63, 24
LETTERS = r"\p{L}+"
MARKUP = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>|&#?\w+;"


class Rule(NamedTuple):
    """Block or allow what lies under `place`: a host, a slash and the beginning of a path, such as ``example.net/en/``."""

    place: str
    block: bool


def host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, with A-Z in lower case; empty if there is none."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; empty if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(rules: Sequence[Rule]) -> Column:
    """Struct (place, block) of the longest rule that fits the columns `host` and `path`, or null.

    A rule fits its host and all hosts below it. The rules become one expression, which suits up to some hundreds.
    """
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.place), r.place)):
        name, _, below = rule.place.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith("/" + below)
        found = F.when(fits, F.struct(F.lit(rule.place).alias("place"), F.lit(rule.block).alias("block"))).otherwise(found)
    return found if rules else F.lit(None).cast("struct<place:string,block:boolean>")


def word_counts(pages: DataFrame) -> DataFrame:
    """(word, n): the words of the pages' texts, and those that hyphens or underscores set apart in URLs."""
    texts = F.regexp_extract_all(F.lower(F.regexp_replace("html", MARKUP, " ")), F.lit(LETTERS), F.lit(0))
    apart = F.regexp_extract_all(F.lower(F.concat(host(F.col("url")), F.lit(" "), path(F.col("url")))), F.lit(r"\p{L}+(?=[-_]\p{L})|(?<=\p{L}[-_])\p{L}+"), F.lit(0))
    both = F.concat(F.coalesce(texts, F.array()), apart)
    return pages.select(F.explode(both).alias("word")).where(F.length("word") <= WORD).groupBy("word").agg(F.count("*").alias("n"))


def split_name(name: str, known: dict[tuple[int, int], float], total: float) -> list[str]:
    """The likeliest words of a name. `known` has the log10 probability of the words in it, by start and length.

    An unknown word is the less likely the longer it is, so that one costs less than two.
    """
    best, back = [0.0], [0]
    for end in range(1, len(name) + 1):
        score, start = max((best[at] + known.get((at, end - at), 1 - total - (end - at)), at) for at in range(max(0, end - NAME), end))
        best.append(score)
        back.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[back[end] : end])
        end = back[end]
    return words[::-1]


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, words) for each row of `names` (name, distinct), by the frequencies in `counts` (word, n). Names over 63 letters stay whole."""
    total = float(np.log10(max(counts.agg(F.sum("n")).first()[0] or 0, 10)))
    short = names.where(F.length("name") <= NAME)
    starts = short.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start"))
    parts = starts.select("name", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(WORD), F.length("name") - F.col("start") + 1))).alias("size"))
    known = (
        parts.withColumn("word", F.substring("name", F.col("start"), F.col("size"))).join(counts, "word")
        .groupBy("name").agg(F.collect_list(F.struct((F.col("start") - 1).alias("start"), "size", (F.log10("n") - total).alias("p"))).alias("known"))
    )

    @F.arrow_udf("array<string>")
    def split(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for name, found in columns:
            yield pa.array(
                [split_name(n, {(e["start"], e["size"]): e["p"] for e in f or ()}, total) for n, f in zip(name.to_pylist(), found.to_pylist(), strict=True)],
                pa.list_(pa.string()),
            )

    words = F.when(F.length("name") <= NAME, split("name", "known")).otherwise(F.array("name"))
    return names.join(known, "name", "left").select("name", words.alias("words"))


def word_evidence(urls: DataFrame) -> tuple[DataFrame, float]:
    """How much more a word speaks for blocking than against, and the same for any URL before its words are read.

    `urls` has (id, word, blocked) for each word of each example. Counts get 1 added, so that no word decides alone.
    """
    counts = stored(urls.groupBy("word").agg(F.count_if("blocked").alias("bad"), F.count_if(~F.col("blocked")).alias("good")))
    size, bad, good = counts.agg(F.count("*"), F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    examples = urls.select("id", "blocked").distinct().agg(F.count_if("blocked"), F.count_if(~F.col("blocked"))).first()
    shift = float(np.log((good + size + 1) / (bad + size + 1)))
    return counts.select("word", (F.log(F.col("bad") + 1) - F.log(F.col("good") + 1) + shift).alias("weight")), float(np.log((examples[0] + 1) / (examples[1] + 1)))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = (), unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for each row of `pages` (page_id, url, html).

    The longest rule that fits decides (`rule`, `verdict`: block or allow).
    Without one, a URL is blocked if its words make that likelier than not
    (`score`, also given where a rule decides). A null URL, or one without
    ``://``, has an empty host and path and is judged by the share of blocked
    examples. If no URL holds an unwanted word, none is blocked but by rules.
    Repeated rows give repeated results. Other columns are not read.
    """
    text = F.lower(F.concat("host", F.lit(" "), "path"))
    urls = (
        pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
        .withColumn("names", F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).withColumn("id", F.xxhash64("names"))
    )
    # URLs that differ only in numbers share their names, so a busy host is judged a few times only.
    named = stored(urls.groupBy("id").agg(F.first("names").alias("names")).select("id", F.explode("names").alias("name")))
    split = stored(split_names(named.select("name").distinct(), word_counts(pages)))
    words = named.join(split, "name").select("id", F.explode("words").alias("word"))
    blocked = words.groupBy("id").agg(F.max(F.col("word").isin(list(unwanted))).alias("blocked"))
    examples = stored(words.join(blocked, "id"))
    weights, prior = word_evidence(examples)
    scores = examples.join(weights, "word").groupBy("id").agg(F.sum("weight").alias("weight"))
    judged = urls.join(stored(scores), "id", "left").withColumn("decides", longest_rule(rules))
    score = 1 / (1 + F.exp(-F.coalesce("weight", F.lit(0.0)) - prior))
    verdict = F.when(F.coalesce("decides.block", score > 0.5), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("decides.place").alias("rule"), verdict.alias("verdict"), score.alias("score"))
