"""Quality rules: a decision list learned from labelled text statistics.

Sequential covering grows one rule at a time: a conjunction of thresholds that
picks out low-quality documents among those no earlier rule covers.  Each rule
is pruned on rows it was not grown on.  The list becomes one Spark conditional
expression over the statistics, which people can read and change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.common import SPACES, held_out, join_documents, let, sized, stored, text_key

#: Words per window in which repeats are looked for.
WINDOW = 8


def repeated_words(words: Column) -> Column:
    """Number of words inside runs of ``WINDOW`` words found more than once in the array."""

    def covered(hashes: Column) -> Column:
        """Words under the windows whose hash another window shares."""
        places = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        shared = let(places, lambda p: F.array_sort(F.transform(
            F.filter(p, lambda s, i: (F.get(p, i + 1)["h"] == s["h"]) | (F.when(i > 0, F.get(p, i - 1)["h"]) == s["h"])),
            lambda s: s["i"],
        )))
        return let(shared, lambda at: F.aggregate(
            F.transform(at, lambda a, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - a, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n,
        ))

    windows = let(F.transform(words, lambda w: F.xxhash64(w)), lambda w: F.transform(
        F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(w, i, WINDOW))
    ))
    some = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(some).cast("long")


def text_statistics(text: Column) -> Column:
    """A struct of counts over the whole text; NULL counts as a text without words."""
    text = F.coalesce(text, F.lit(""))
    kept = lambda characters: F.char_length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.char_length(x)).alias("word_chars"),
        F.size(F.array_distinct(w)).cast("long").alias("n_distinct"),
        repeated_words(w).alias("n_repeat_words"),
    ))
    return let(counts, lambda c: F.struct(
        c["n_words"].alias("n_words"),
        c["word_chars"].alias("word_chars"),
        kept(r"#*$%&|<>").alias("n_symbols"),
        let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        c["n_repeat_words"].alias("n_repeat_words"),
        c["n_distinct"].alias("n_distinct"),
        kept("A-Z").alias("n_upper"),
    ))


def base_failed() -> Column:
    """Fixed rule: fewer than 20 words, or over 30% of them in repeated runs."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


#: What the learned thresholds apply to, as SQL over the statistics.
MEASURES = {
    "words": "double(n_words)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "characters_per_word": "word_chars / greatest(n_words, 1)",
    "upper_case_share": "n_upper / greatest(word_chars, 1)",
    "distinct_share": "n_distinct / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines": "double(n_dup_lines)",
}


@dataclass(frozen=True)
class Threshold:
    """A measure at or above (or below) a value."""

    measure: str
    above: bool
    value: float

    def column(self) -> Column:
        measure = F.expr(MEASURES[self.measure])
        return measure >= self.value if self.above else measure < self.value


Rule = tuple[Threshold, ...]


def all_of(rule: Rule) -> Column:
    """True for the rows that meet every threshold of the rule."""
    met = F.lit(True)
    for threshold in rule:
        met = met & threshold.column()
    return met


def decision(rules: list[Rule]) -> Column:
    """The decision list: the 1-based number of the first rule that rejects, or 0."""
    chosen = F
    for number, rule in enumerate(rules, 1):
        chosen = chosen.when(all_of(rule), number)
    return chosen.otherwise(0) if rules else F.lit(0)


def _cuts(rows: DataFrame) -> dict[str, list[float]]:
    """Values to try as thresholds: percentiles over all rows and over the bad ones."""
    steps = [0.01, 0.03, *(i / 20 for i in range(1, 20)), 0.97, 0.99]
    of = lambda sql: F.percentile_approx(F.expr(sql), steps, 1000)
    points = rows.agg(*(F.array(of(sql), of(f"if(bad, {sql}, null)")).alias(m) for m, sql in MEASURES.items())).first()
    return {m: sorted({v for part in points[m] for v in part or ()}) for m in MEASURES}


def _grow(rows: DataFrame, cuts: dict[str, list[float]], conditions: int) -> Rule:
    """Add the threshold that most raises the share of bad rows, weighted by how
    many bad rows stay, until none helps.

    ``rows`` has, for each measure, the number of cuts it reaches in ``bins``.
    """
    rule: Rule = ()
    while len(rule) < conditions:
        counts = (
            rows.where(all_of(rule)).select("bad", F.posexplode("bins").alias("measure", "bin"))
            .groupBy("measure", "bin").agg(F.count_if("bad").alias("bad"), F.count("*").alias("n")).collect()
        )
        bins = {(r["measure"], r["bin"]): (r["bad"], r["n"]) for r in counts}
        bad, n = (sum(v[i] for (m, _), v in bins.items() if m == 0) for i in (0, 1))
        best, chosen = 1e-9, None
        for number, (measure, values) in enumerate(cuts.items()):
            low_bad = low_n = 0
            for at, value in enumerate(values):
                more = bins.get((number, at), (0, 0))
                low_bad, low_n = low_bad + more[0], low_n + more[1]
                for above, b, c in ((True, bad - low_bad, n - low_n), (False, low_bad, low_n)):
                    gain = b * ((b + 1) / (c + 2) - (bad + 1) / (n + 2)) if c else 0
                    if gain > best:
                        best, chosen = gain, Threshold(measure, above, value)
        if chosen is None:
            break
        rule += (chosen,)
    return rule


def learn_rules(
    labelled: DataFrame, max_rules: int = 6, conditions: int = 3, precision: float = 0.95, min_rows: int = 3, sample_rows: int = 100_000
) -> list[Rule]:
    """Learn a decision list from rows of statistics with a boolean column ``bad``.

    Fits on at most about ``sample_rows`` rows, chosen by a hash of doc_id; two
    thirds grow rules, the rest prunes them.  A rule is kept if at least
    ``precision`` of the pruning rows it covers are bad, and at least
    ``min_rows`` of them; learning ends at the first rule that is not.  Without
    labelled rows the list is empty and rejects nothing.
    """
    share = min(1.0, sample_rows / max(1, labelled.count()))
    place = F.pmod(F.xxhash64("doc_id", F.lit("rules")), F.lit(1_000_000))
    sample = stored(labelled.where(place < int(share * 1_000_000)), "rule-sample")
    cuts = _cuts(sample)
    reached = lambda m: F.size(F.filter(F.array(*map(F.lit, cuts[m])), lambda cut: F.expr(MEASURES[m]) >= cut))
    if not any(cuts.values()):
        return []
    rows = stored(
        sample.withColumn("bins", F.array(*map(reached, cuts))).withColumn("grows", F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0),
        "rule-bins",
    )
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = rows.where(decision(rules) == 0)
        rule = _grow(left.where("grows"), cuts, conditions)
        if not rule:
            break
        # Prune: of the rule's beginnings, keep the one that does best on the other rows.
        shorter = [rule[:k] for k in range(1, len(rule) + 1)]
        tested = left.where("not grows").agg(*(
            F.struct(F.count_if(all_of(r) & F.col("bad")).alias("bad"), F.count_if(all_of(r)).alias("n")).alias(str(k))
            for k, r in enumerate(shorter)
        )).first()
        fit = [(t["bad"], -k, r) for k, (r, t) in enumerate(zip(shorter, tested)) if t["bad"] >= max(min_rows, precision * t["n"])]
        if not fit:
            break
        rules.append(max(fit, key=lambda x: x[:2])[2])
    return rules


def judge(docs: DataFrame, labels: DataFrame, **learning) -> DataFrame:
    """Statistics and verdict of every document.

    ``labels`` has doc_id and quality (1 good, 0 bad; NULL is ignored); only
    labels outside :func:`held_out` are learned.  Returns doc_id, text_key, the
    statistics, base_failed, ``rule`` (the rule that rejects, 0 for none) and
    kept, one row per input row.  Missing and empty texts have no words and
    fail the base rule.
    """
    rows = stored(
        docs.select("doc_id", text_key(F.col("text")).alias("text_key"), text_statistics(F.col("text")).alias("s"))
        .select("doc_id", "text_key", "s.*").withColumn("base_failed", base_failed()),
        "text-statistics",
    )
    marks = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        (F.min("quality") == 0).alias("bad")
    )
    rules = learn_rules(rows.where("not base_failed").join(marks, "doc_id"), **learning)
    rule = decision(rules).cast("int")
    return rows.withColumn("rule", rule).withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))


def keep_good(docs: DataFrame, labels: DataFrame, **learning) -> DataFrame:
    """The rows of ``docs`` that the rules keep."""
    rejected = judge(docs, labels, **learning).where("not kept").select("doc_id", "text_key").distinct()
    return join_documents(docs, sized(stored(rejected, "rejected")), "left_anti").select("row.*")
