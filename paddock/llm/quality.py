"""A text-quality classifier made of readable rules.

Shallow trees are grown on simple text statistics.  Every path from a root becomes a rule, a
conjunction such as ``upper > 0.12 AND distinct_words <= 0.4`` (Friedman and Popescu,
"Predictive Learning via Rule Ensembles", 2008).  A logistic regression with a lasso penalty
weighs the rules and drops most of them.  What is left is a sum of weights, compiled into one
Spark column expression, so scoring is plain SQL over the statistics.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import col

#: At most about this many labelled rows are learned from; more add time, not accuracy.
LEARNED_ROWS = 50_000
TREES, DEPTH, LASSO = 12, 3, 0.001
_SEED = 11


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; all are zero for an empty one."""
    chars, words = F.char_length(text), F.filter(F.split(text, r"\s+"), lambda w: w != "")
    lines = F.split(text, "\n")

    def share(letters: str) -> Column:
        return (chars - F.char_length(F.translate(text, letters, ""))) / F.greatest(chars, F.lit(1))

    return {
        "length": F.log1p(chars),
        "word_length": chars / F.greatest(F.size(words), F.lit(1)),
        "distinct_words": F.size(F.array_distinct(words)) / F.greatest(F.size(words), F.lit(1)),
        "repeated_words": F.regexp_count(text, F.lit(r"(?<!\S)(\S+)(?=\s\1(?!\S))")) / F.greatest(F.size(words), F.lit(1)),
        "distinct_lines": F.when(chars > 0, F.size(F.array_distinct(lines)) / F.size(lines)).otherwise(0.0),
        "line_length": F.log1p(chars / F.size(lines)),
        "upper": share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "digits": share("0123456789"),
        "punctuation": share(".,;:!?'\"()-"),
        "symbols": share("|{}[]<>=#*_~^\\/@$%&+"),
    }


#: Names of the statistics, in the order the trees number them.
STATISTICS = (
    "length",
    "word_length",
    "distinct_words",
    "repeated_words",
    "distinct_lines",
    "line_length",
    "upper",
    "digits",
    "punctuation",
    "symbols",
)


@dataclass(frozen=True)
class RuleEnsemble:
    """``weight`` of each rule, a SQL condition over the statistics, and the intercept."""

    intercept: float
    rules: dict[str, float]

    def score(self) -> Column:
        """The probability of label 1, between 0 and 1."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules.items():
            total = total + F.when(F.expr(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def path_rules(tree: str) -> list[str]:
    """The rule of every node below the root, read from a tree's printed form."""
    rules, conditions = [], []
    for line in tree.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            conditions = [c for c in conditions if c[0] < depth]
            conditions.append((depth, f"{STATISTICS[int(found[2])]} {found[3]} {float(found[4])!r}D"))
            rules.append(" AND ".join(c for _, c in conditions))
    return rules


def learn_rules(rows: DataFrame, label: str = "label") -> RuleEnsemble:
    """Learn from rows that hold the statistics and a 0/1 ``label``.

    Rows without a label are left out.  If all labels agree, or there are none, there is nothing
    to tell apart: the ensemble has no rules and scores every text with the share of label 1
    (a half without labels), kept off 0 and 1.
    """
    given = rows.select(*STATISTICS, col(label).cast("double").alias("label")).dropna()
    known = given.agg(F.count("*").alias("n"), F.sum("label").alias("good")).first()
    good = known["good"] or 0.0
    if not 0 < good < known["n"]:
        share = (good + 1) / (known["n"] + 2)
        return RuleEnsemble(_logit(share), {})
    learned = given.sample(min(1.0, LEARNED_ROWS / known["n"]), _SEED)
    data = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(learned).select("features", "label", *STATISTICS)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=_SEED, featureSubsetStrategy="0.6").fit(data)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in path_rules(tree.toDebugString)))
    if not rules:
        return RuleEnsemble(_logit(good / known["n"]), {})
    held = learned.select("label", F.array(*(F.expr(r).cast("double") for r in rules)).alias("held"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=60)
    model = lasso.fit(held.select("label", array_to_vector("held").alias("features")))
    weights = {rule: float(w) for rule, w in zip(rules, model.coefficients) if w}
    return RuleEnsemble(float(model.intercept), weights)


def _logit(share: float) -> float:
    return math.log(share / (1 - share))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (a struct of all columns but ``text``) and the statistics of every text, null counting as empty."""
    others = [col(c).alias(c) for c in docs.columns if c != text] or [F.lit(0).alias("none")]
    whole = docs.select(F.struct(*others).alias("row"), F.coalesce(col(text), F.lit("")).alias("text"))
    return whole.select("row", *(value.cast("double").alias(name) for name, value in text_statistics(F.col("text")).items()))
