"""URL filter: longest matching rule, else gradient-boosted trees on lexical features.

Everything runs as built-in Spark functions and Spark ML; no Python touches a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimekit.llm.exact import ascii_lower
from regimekit.llm.storage import stored

ALLOW, BLOCK = "allow", "block"
SAMPLE = 20_000  # most labelled URLs that the trees are grown on
FEATURES = [
    "length", "depth", "labels", "digit_ratio", "entropy", "parameters", "hyphens", "fragment",
    "suffix_urls", "suffix_blocked",
]


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, below a path prefix."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[Rule]) -> Column:
    """``name, verdict`` of the longest rule that fits the columns host and path, or null.

    The rules become one expression, so a list of up to some hundreds costs no
    join and no shuffle.
    """
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit(f".{rule.host}"))) & F.startswith(
            "path", F.lit(rule.path)
        )
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def _lexical(urls: DataFrame) -> DataFrame:
    """Adds the lexical features and the host's suffix, its last two labels."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.char_length(url), F.lit(1))
    shares = F.transform(
        F.array_distinct(F.split(url, "")),
        lambda c: F.when(c == "", 0.0).otherwise((size - F.char_length(F.replace(url, c, F.lit("")))) / size),
    )
    return urls.withColumns({
        "length": F.char_length(url).cast("double"),
        "depth": _count(F.col("path"), "/[^/]"),
        "labels": _count(F.col("host"), "[^.]+"),
        "digit_ratio": _count(url, "[0-9]") / size,
        "entropy": F.aggregate(shares, F.lit(0.0), lambda sum_, p: sum_ - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
        "parameters": _count(url, "[?&][^&=#]+="),
        "hyphens": _count(F.col("host"), "-"),
        "fragment": F.contains(url, F.lit("#")).cast("double"),
        "suffix": F.substring_index("host", ".", -2),
    })


def judge_urls(pages: DataFrame, rules: list[Rule], sample: int = SAMPLE) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_score`` for every row of ``pages``.

    Where a rule fits, ``verdict`` is that of the longest and ``block_score`` is
    null. The URLs with a rule are the labelled ones: at most about ``sample`` of
    them train the trees that judge all others, with counts and blocked shares
    of host suffixes taken over the whole table. If the labelled URLs know only
    one verdict, that is given to the rest; without any, the rest is allowed. A
    null URL has an empty host and path. Other columns play no part.
    """
    judged = pages.select("page_id", "url").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    judged = _lexical(judged.withColumn("found", matching_rule(rules)))
    blocked = (F.col("found.verdict") == BLOCK).cast("double")
    suffixes = stored(
        judged.groupBy("suffix").agg(
            F.log1p(F.count("*")).alias("suffix_urls"),
            # A suffix without labelled URLs is neither good nor bad.
            ((F.coalesce(F.sum(blocked), F.lit(0.0)) + 1) / (F.count("found") + 2)).alias("suffix_blocked"),
            F.count("found").alias("labelled"), F.coalesce(F.sum(blocked), F.lit(0.0)).alias("blocked"),
        ),
        "suffixes",
    )
    known = suffixes.agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")).first()
    judged = judged.join(suffixes.select("suffix", "suffix_urls", "suffix_blocked"), "suffix")
    out = ["page_id", "host", "path", F.col("found.name").alias("rule")]
    if not known["blocked"] or known["blocked"] == known["labelled"]:
        rest = BLOCK if known["blocked"] else ALLOW
        return judged.select(
            *out, F.coalesce("found.verdict", F.lit(rest)).alias("verdict"), F.lit(None).cast("double").alias("block_score")
        )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(6), "page_id"), 11) / F.lit(float(2**53))
    share = known["blocked"] / known["labelled"]
    training = stored(
        judged.filter(F.col("found").isNotNull() & (draw < min(1.0, sample / known["labelled"])))
        .select(*FEATURES, blocked.alias("label"), F.when(blocked == 1, 1 - share).otherwise(share).alias("weight")),
        "training",
    )
    trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, weightCol="weight", seed=1).fit(
        assembler.transform(training.coalesce(4))
    )
    scored = trees.transform(assembler.transform(judged)).withColumn("p", vector_to_array("probability")[1])
    return scored.select(
        *out,
        F.coalesce("found.verdict", F.when(F.col("p") >= 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"),
        F.when(F.col("found").isNull(), F.col("p")).alias("block_score"),
    )
