"""Judge web addresses: by rules where one fits, else by boosted trees that learned from the rest."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.repeated_lines import UPPER
from shoplake.llm.storage import cut_lineage

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """A verdict on a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


FEATURES = ["length", "host_length", "depth", "digit_ratio", "entropy", "n_parameters", "n_dashes", "n_labels", "suffix_blocked", "suffix_share"]
#: Pseudo-counts that draw the share of a rare suffix towards that of all addresses.
PRIOR = 20


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path. Both are empty for null and for text
    without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    part = lambda pattern: F.coalesce(F.regexp_extract(rest, pattern, 1), F.lit(""))
    return F.translate(part("^([^/?#]*)"), UPPER, UPPER.lower()), part("^[^/?#]*([^?#]*)")


def fitting_rule(host: Column | str, path: Column | str, rules: Sequence[Rule]) -> Column:
    """The longest of the ``rules`` that fits, as a struct of ``rule`` (its host and path)
    and ``verdict``; null if none does. The rules become part of the plan: they are a list
    that people keep, of some hundreds at most."""
    host, path = (F.col(c) if isinstance(c, str) else c for c in (host, path))
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in reversed(longest_first):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def suffix(host: Column | str) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def entropy(text: Column) -> Column:
    """Bits per character of a text, from how often each character occurs in it."""
    n = F.length(text)
    times = lambda c: n - F.length(F.replace(text, c, F.lit("")))
    bits = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda s, c: s + times(c) * F.log2(F.greatest(times(c), F.lit(1))))
    return F.when(n > 0, F.log2(F.greatest(n, F.lit(1))) - bits / n).otherwise(0.0)


def described(urls: DataFrame, suffixes: DataFrame, usual: float) -> DataFrame:
    """``urls (url, host, path, ...)`` with the vector ``features``: how the address is
    built, and how its ``suffixes (suffix, suffix_blocked, suffix_share)`` fare. A suffix
    that isn't among them is as good as the ``usual`` one."""
    url = F.coalesce("url", F.lit(""))
    columns = {
        "length": F.length(url),
        "host_length": F.length("host"),
        "depth": F.regexp_count("path", F.lit("/[^/]")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": entropy(url),
        "n_parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
        "n_dashes": F.regexp_count("host", F.lit("-")),
        "n_labels": F.size(F.split("host", r"\.")),
    }
    known = urls.join(suffixes, suffix(F.col("host")) == F.col("suffix"), "left").drop("suffix").fillna({"suffix_blocked": usual, "suffix_share": 0.0})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known.withColumns({k: c.cast("double") for k, c in columns.items()}))


def blocked_score(urls: DataFrame, labelled: DataFrame, max_training: int, seed: int) -> DataFrame:
    """``urls (url, host, path, ...)`` with ``score``, from 0 to 1: how much each is like the
    blocked ones among ``labelled (url, host, path, blocked)``."""
    total, blocked = labelled.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0))).first()
    if blocked in (0, total):
        return urls.withColumn("score", F.lit(float(blocked > 0)))
    usual = blocked / total
    share = (F.sum("blocked") + PRIOR * usual) / (F.count("*") + PRIOR)
    suffixes = cut_lineage(labelled.groupBy(suffix(F.col("host")).alias("suffix")).agg(share.alias("suffix_blocked"), (F.count("*") / total).alias("suffix_share")))
    sample = labelled.orderBy(F.xxhash64("url"), "url").limit(max_training)
    examples = cut_lineage(described(sample, suffixes, usual).select("features", "blocked"))
    model = GBTClassifier(labelCol="blocked", maxIter=20, maxDepth=4, seed=seed).fit(examples)
    return model.transform(described(urls, suffixes, usual)).withColumn("score", F.element_at(vector_to_array("probability"), 2))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None, max_training: int = 20_000, seed: int = 0) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for each of ``pages (page_id, url)``.

    The longest rule that fits decides. Where none does, boosted trees decide by how the
    address is built: its length, depth, digits, entropy and parameters, and how often
    addresses with its suffix are blocked. They learn from ``labelled (url, blocked)``, or
    else from the pages that rules decide; the suffixes are counted over all of these, and
    the trees grow on at most ``max_training``, chosen by a hash. ``score`` is their
    likelihood of a block, which takes 0.5.

    Null addresses and those without ``://`` have an empty host and path, fit no rule and
    are judged by the trees. With nothing to learn from, what no rule blocks is allowed.
    Repeated rows are judged alike. Other columns are ignored.
    """
    host, path = host_and_path("url")
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("found", fitting_rule("host", "path", rules))
    if labelled is None:
        known = urls.where("found is not null").select("url", "host", "path", (F.col("found.verdict") == BLOCK).cast("int").alias("blocked"))
    else:
        known = labelled.where("blocked is not null").select("url", host.alias("host"), path.alias("path"), F.col("blocked").cast("int").alias("blocked"))
    scored = blocked_score(urls, known, max_training, seed)
    verdict = F.coalesce("found.verdict", F.when(F.col("score") >= 0.5, BLOCK).otherwise(ALLOW))
    return scored.select("page_id", "host", "path", "found.rule", verdict.alias("verdict"), "score")
