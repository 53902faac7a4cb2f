"""An ordered list of readable quality rules, learned from labelled statistics.

Every text is described by a few counts.  Sequential covering then learns
rules such as "more than 0.2 symbols a word and fewer than 3 lines": each rule
is grown condition by condition on one part of the labelled rows, pruned on
the other part, and the rows it covers are set aside before the next one is
sought.  The list becomes one Spark conditional expression.  Statistics,
counts and verdicts are DataFrame functions throughout; the driver sees only
counts of labelled rows per combination of quantile bins.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.pinning import pin
from ..session import new_work_dir
from ..sources.tables import read_table
from .shared import BLANKS, fold_of, stored

#: What rules may look at, each computed from the counts of one text.
FEATURES = {
    "n_words": "cast(n_words as double)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines": "cast(n_dup_lines as double)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    """``feature`` above (or not above) ``threshold``."""
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _count(characters: str) -> Column:
    """How many of the special characters are in the class."""
    return F.length(F.regexp_replace("special", f"[^{characters}]+", "")).cast("long")


def _with_equal_neighbour(ordered: str, equal: Callable[[Column, Column], Column]) -> Column:
    """The items of the array column ``ordered`` that equal the one before or after them."""
    return F.filter(ordered, lambda item, i: F.coalesce(equal(item, F.get(ordered, i - 1)), F.lit(False))
                    | F.coalesce(equal(item, F.get(ordered, i + 1)), F.lit(False)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of each text: one row per row of ``docs``; a null text has no words.

    Words stand between blanks.  ``n_repeat_words`` counts the words inside
    three-word windows that occur twice or more in the text.  Equal windows are
    found by sorting: each window is one long, its hash above and its position
    below, with as few position bits as the text needs.  The few windows that
    agree in what is left of the hash are sorted again by the whole hash.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{BLANKS}]"))
    # What may count as a symbol, capital or mark is cut out once and counted there.
    words = pin(docs.select("doc_id", text.alias("text")),
                words=F.array_remove(F.split("text", f"[{BLANKS}]+"), ""), lines=lines,
                special=F.regexp_replace("text", r"[^#*$%&|<>\p{Lu}!?]+", ""))
    counted = words.select(
        "doc_id", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count(r"#*$%&|<>").alias("n_symbols"), _count(r"\p{Lu}").alias("n_capitals"),
        _count("!?").alias("n_marks"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    room = counted.withColumn(
        "room", F.pow(F.lit(2.0), F.ceil(F.log2(F.col("n_words") + 1))).cast("long"))

    def hashed(i: Column) -> Column:
        return F.xxhash64(F.get("words", i - 1), F.get("words", i), F.get("words", i + 1))
    windows = F.when(F.col("n_words") >= 3, F.transform(
        F.sequence(F.lit(1), F.greatest(F.col("n_words") - 2, F.lit(1)).cast("int")),
        lambda i: hashed(i).bitwiseAND(-F.col("room")).bitwiseOR(i.cast("long"))))
    ordered = pin(room, windows=F.coalesce(F.sort_array(windows), F.array().cast("array<bigint>")))
    alike = _with_equal_neighbour(
        "windows", lambda a, b: a.bitwiseXOR(b).bitwiseAND(-F.col("room")) == 0)
    places = F.transform(alike, lambda w: w.bitwiseAND(F.col("room") - 1).cast("int"))
    checked = pin(ordered, alike=F.sort_array(F.transform(
        places, lambda p: F.struct(hashed(p).alias("hash"), p.alias("place"))))).drop("words", "windows")
    starts = _with_equal_neighbour("alike", lambda a, b: a["hash"] == b["hash"])["place"]
    inside = F.array_distinct(F.flatten(F.transform(starts, lambda p: F.array(p, p + 1, p + 2))))
    return checked.withColumn("n_repeat_words", F.size(inside).cast("long")).drop("alike", "room")


def base_failed() -> Column:
    """Too short, or more than half of the words repeat."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def learn_rules(statistics: DataFrame, labels: DataFrame, bins: int = 12, max_rules: int = 12,
                max_conditions: int = 3, min_precision: float = 0.9) -> list[Rule]:
    """Rules that recognise rows labelled 0, best first; none where a class is missing.

    Every labelled row outside the held-out fold counts.  Thresholds are
    quantiles of the labelled rows.  The driver receives one count per occupied
    combination of bins, at most ``(bins + 1)`` to the power of the feature
    count, however many rows there are.
    """
    marks = (labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
             .where(F.col("quality").isin(0, 1) & (fold_of(F.col("doc_id")) != 0))
             .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    rows = (statistics.where(~base_failed()).select("doc_id", *[F.expr(e).alias(n) for n, e in FEATURES.items()])
            .join(marks, "doc_id")).cache()
    try:
        steps = [(i + 1) / (bins + 1) for i in range(bins)]
        cuts = []
        for quality in (0, 1):
            part = rows.where(F.col("quality") == quality)
            cuts.append(part.agg(*[F.percentile_approx(n, steps, 1000).alias(n)
                                   for n in FEATURES]).first())
        if any(c[0] is None for c in cuts):
            return []
        limits = {n: sorted(set(cuts[0][n]) | set(cuts[1][n])) for n in FEATURES}
        place = [sum(((F.col(n) > v).cast("int") for v in limits[n]), F.lit(0)).alias(n)
                 for n in FEATURES]
        cells = [tuple(r) for r in rows.select(*place, "quality", (F.xxhash64("doc_id") % 3 == 0).alias("prune"))
                 .groupBy(*FEATURES, "prune").agg(F.sum(1 - F.col("quality")), F.sum("quality"))
                 .collect()]
    finally:
        rows.unpersist()
    return _cover(cells, limits, max_rules, max_conditions, min_precision)


def _cover(cells: list[tuple], limits: dict[str, list[float]], max_rules: int,
           max_conditions: int, min_precision: float) -> list[Rule]:
    names = list(limits)

    def holds(cell: tuple, condition: tuple[int, bool, int]) -> bool:
        feature, above, cut = condition
        return (cell[feature] > cut) == above

    def count(part: list[tuple]) -> tuple[int, int]:
        return sum(c[-2] for c in part), sum(c[-1] for c in part)

    candidates = [(f, above, cut) for f, n in enumerate(names)
                  for cut in range(len(limits[n])) for above in (True, False)]
    rules: list[Rule] = []
    left = cells
    while len(rules) < max_rules:
        grow, prune = ([c for c in left if c[-3] == flag] for flag in (False, True))
        rule: list[tuple[int, bool, int]] = []
        inside = grow
        bad, good = count(inside)
        while good and bad and len(rule) < max_conditions:
            best_gain, best = 0.0, None
            for condition in candidates:
                part = count([c for c in inside if holds(c, condition)])
                if part[0]:
                    gain = part[0] * (math.log2(part[0] / sum(part)) - math.log2(bad / (bad + good)))
                    if gain > best_gain:
                        best_gain, best = gain, condition
            if best is None:
                break
            rule.append(best)
            inside = [c for c in inside if holds(c, best)]
            bad, good = count(inside)

        def worth(size: int) -> float:
            b, g = count([c for c in prune if all(holds(c, x) for x in rule[:size])])
            return (b - g) / (b + g) if b + g else -1.0
        if rule:
            rule = rule[:max(range(1, len(rule) + 1), key=lambda size: (worth(size), -size))]
        covered = [c for c in left if all(holds(c, x) for x in rule)]
        bad, good = count(covered)
        if not rule or bad < 5 or bad < min_precision * (bad + good):
            break
        rules.append(tuple(Condition(names[f], above, limits[names[f]][cut]) for f, above, cut in rule))
        left = [c for c in left if not all(holds(c, x) for x in rule)]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects a row, or null where none does."""
    chosen = None
    for number, rule in enumerate(rules, 1):
        condition = rule[0].column()
        for more in rule[1:]:
            condition = condition & more.column()
        chosen = F.when(condition, number) if chosen is None else chosen.when(condition, number)
    return (F.lit(None) if chosen is None else chosen).cast("int")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts and the verdict of the learned rules for every document."""
    statistics = stored(text_statistics(read_table(spark, tables_dir, "documents")),
                        f"{new_work_dir(spark, 'text-statistics')}/rows")
    rules = learn_rules(statistics, read_table(spark, tables_dir, "labels"))
    return statistics.withColumns({"base_failed": base_failed(), "rule": verdict(rules)}).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")
