"""Text quality scores from a sparse ensemble of rules over text statistics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIT_ROWS = 20_000  # labelled rows that a fit uses at most
TREES, DEPTH, PENALTY = 8, 3, 0.002


def text_statistics(text: Column) -> dict[str, Column]:
    """Named numbers about a text, all from built-in functions; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, " ")
    lines = F.split(text, "\n")

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / length

    return {
        "length": F.length(text).cast("double"),
        "word_length": length / F.size(words),
        "line_words": F.size(words) / F.size(lines),
        "upper_share": share(r"\p{Lu}"),
        "digit_share": share(r"[0-9]"),
        "symbol_share": share(r"[^\p{L}0-9\s.,]"),
        "stop_share": share(r"[.,]"),
        "new_words": F.size(F.array_distinct(words)) / F.size(words),
        "new_lines": F.size(F.array_distinct(lines)) / F.size(lines),
    }


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, is above, threshold) conditions with its weight."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        met = F.lit(True)
        for name, above, limit in self.conditions:
            met = met & (F.col(name) > limit if above else F.col(name) <= limit)
        return met


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` is a plain column expression over the statistics."""

    intercept: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.holds(), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _paths(node, names: list[str], above: tuple = ()) -> list[tuple]:
    """Conditions on the way to every node below the root of a fitted tree."""
    found = [above] if above else []
    if node.getClass().getSimpleName() == "InternalNode":
        name, limit = names[node.split().featureIndex()], node.split().threshold()
        found += _paths(node.leftChild(), names, (*above, (name, False, limit)))
        found += _paths(node.rightChild(), names, (*above, (name, True, limit)))
    return found


def fit_rules(labelled: DataFrame, names: list[str], label: str, seed: int = 7) -> RuleEnsemble:
    """Grow a forest, take every tree path as a rule and keep what a lasso logistic fit gives weight.

    ``labelled`` holds the columns ``names`` and a 0/1 ``label``; rows with a null label are left
    out. Without two classes to tell apart, the ensemble has no rules and a smoothed base rate.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(*names, F.col(label).cast("double").alias("label"))
    rows = rows.repartition(8).checkpoint()
    count, ones = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, count):
        odds = (ones + 1) / (count - ones + 1)
        return RuleEnsemble(float(rows.sparkSession.range(1).select(F.log(F.lit(odds))).first()[0]), ())
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(rows))
    rules = [Rule(c) for c in sorted({p for tree in forest.trees for p in _paths(tree._call_java("rootNode"), names)})]
    met = rows.select("label", *[r.holds().cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    columns = [f"r{i}" for i in range(len(rules))]
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False).fit(
        VectorAssembler(inputCols=columns, outputCol="features").transform(met).select("features", "label"))
    kept = tuple(Rule(r.conditions, float(w)) for r, w in zip(rules, lasso.coefficients) if w)
    return RuleEnsemble(float(lasso.intercept), kept)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id",
                text_col: str = "text", fit_rows: int = FIT_ROWS) -> RuleEnsemble:
    """Fit the rules on ``labels`` joined to their texts.

    Uses the ``fit_rows`` labels with the smallest hashes of their ids, so the sample does not
    depend on row order. Null ids and null labels are left out.
    """
    sample = labels.where(F.col(label).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label).alias("label")).orderBy(F.xxhash64("id"), "id", "label").limit(fit_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    stats = text_statistics(F.col("text"))
    return fit_rules(texts.select("label", *[c.alias(n) for n, c in stats.items()]), list(stats), "label")


def quality_scores(docs: DataFrame, ensemble: RuleEnsemble, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` plus ``quality_score`` (0 to 1; higher is better).

    Null and empty texts are scored from their statistics like any other. An existing
    ``quality_score`` column is replaced. Repeated rows and empty tables need no care.
    """
    stats = text_statistics(F.col(text_col))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "quality_score"]
    measured = docs.select(F.struct(*kept).alias("row"), *[c.alias(n) for n, c in stats.items()])
    return measured.select("row.*", ensemble.score().alias("quality_score"))
