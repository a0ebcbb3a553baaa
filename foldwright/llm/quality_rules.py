"""Per-document quality rule results, and the filtering policies applied to them.

Texts are scanned once. The results table stores their metrics and one failure bit per rule, so
evaluating another policy or ablating a rule only needs bitwise operations on a narrow table.
"""

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.llm.tasks import write_table
from foldwright.llm.text_measures import measure
from foldwright.sources import files


@dataclass(frozen=True)
class Rule:
    """A rule's failure bit, and a SQL predicate over the text metrics that is true on failure."""

    bit: int
    name: str
    fails_when: str


@dataclass(frozen=True)
class Policy:
    """A document is kept if it fails no ``hard`` rule and at most ``tolerance`` soft ones."""

    version: str
    hard: Collection[str]
    soft: Collection[str] = ()
    tolerance: int = 0


# Most thresholds come from Rae et al. (2021). When changing a rule, give it a new name and bit.
RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule(3, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(4, "few_letters", "100 * n_letter_words < 80 * n_words"),
    Rule(5, "shouting", "100 * n_upper_words > 50 * n_words"),
    Rule(6, "one_word_dominates", "100 * top_word_count > 30 * n_words"),
    Rule(7, "broken_encoding", "100 * n_broken_words > 2 * n_words"),
    Rule(8, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(9, "repeated_line_text", "100 * dup_line_chars > 20 * line_chars"),
    Rule(10, "mostly_bullets", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(11, "trailing_off", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(12, "few_sentences", "100 * n_sentence_lines < 12 * n_lines"),
    Rule(13, "too_long", "n_words > 100000"),
)

MINIMAL = Policy("v1", hard=("too_short", "repeated_phrases"))
STANDARD = Policy(
    "v2",
    hard=(
        *MINIMAL.hard,
        "odd_word_length",
        "many_symbols",
        "few_letters",
        "shouting",
        "one_word_dominates",
        "broken_encoding",
    ),
    soft=(
        "repeated_line_text",
        "mostly_bullets",
        "trailing_off",
        "few_sentences",
        "too_long",
    ),
    tolerance=1,
)
STRICT = Policy("v3", hard=(*STANDARD.hard, *STANDARD.soft, "repeated_lines"))


@dataclass(frozen=True)
class RuleResults:
    """One row per input row, with ``doc_id``, the text metrics and the ``failures`` bitmask."""

    rows: DataFrame
    rules: Sequence[Rule]

    @classmethod
    def record(cls, docs: DataFrame, path: str, rules: Sequence[Rule] = RULES) -> Self:
        """Evaluate all rules on each full text and write the results to a new directory.

        Rows are evaluated independently, regardless of id. A null or blank text has no words, so
        it fails ``too_short``. A rule that evaluates to null counts as passed.
        """
        bits = {rule.bit for rule in rules}
        names = {rule.name for rule in rules}
        if not (0 < len(rules) == len(bits) == len(names) and bits <= set(range(63))):
            raise ValueError(
                "Rules need distinct names and distinct bits from 0 to 62."
            )
        failures_expr = " | ".join(
            f"if({rule.fails_when}, {1 << rule.bit}L, 0L)" for rule in rules
        )
        results_df = write_table(
            measure(docs).withColumn("failures", F.expr(failures_expr)), f"{path}/rows"
        )
        files.write_json(
            docs.sparkSession, f"{path}/rules.json", list(map(asdict, rules))
        )
        return cls(results_df, rules)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load stored results along with the rule definitions that produced them."""
        rules = [Rule(**rule) for rule in files.read_json(spark, f"{path}/rules.json")]
        return cls(spark.read.parquet(f"{path}/rows"), rules)

    def mask(self, rule_names: Collection[str]) -> int:
        """Return the bitmask for the named rules."""
        if unknown := set(rule_names) - {rule.name for rule in self.rules}:
            raise ValueError(
                f"The ledger wasn't recorded with the rules {sorted(unknown)}."
            )
        return sum(1 << rule.bit for rule in self.rules if rule.name in rule_names)

    def verdicts(self, policy: Policy = STANDARD) -> DataFrame:
        """Return the results with a ``kept`` flag and the ``policy`` version added."""
        is_kept = F.expr(self._keeps(policy, "failures"))
        return self.rows.withColumns({"kept": is_kept, "policy": F.lit(policy.version)})

    def ablations(self, policy: Policy = STANDARD) -> DataFrame:
        """Count each rule's failures, and the documents and words recovered by disabling only it."""
        rule_bits = F.create_map(
            *[F.lit(value) for rule in self.rules for value in (rule.name, rule.bit)]
        )
        ablated_expr = "(failures & ~shiftleft(1L, bit))"
        regained_expr = f"{self._keeps(policy, ablated_expr)} AND NOT {self._keeps(policy, 'failures')}"
        return (
            self._by_failures()
            .select("*", F.explode(rule_bits).alias("rule", "bit"))
            .groupBy("rule")
            .agg(
                F.expr("sum(documents * getbit(failures, bit)) AS documents_failing"),
                F.expr(f"sum(if({regained_expr}, documents, 0)) AS documents_regained"),
                F.expr(f"sum(if({regained_expr}, words, 0)) AS words_regained"),
            )
        )

    def changes(self, before: Policy, after: Policy) -> DataFrame:
        """Count documents and words for each combination of outcomes under two policies."""
        return (
            self._by_failures()
            .groupBy(
                F.expr(f"{self._keeps(before, 'failures')} AS kept_before"),
                F.expr(f"{self._keeps(after, 'failures')} AS kept_after"),
            )
            .agg(F.expr("sum(documents) AS documents"), F.expr("sum(words) AS words"))
        )

    def _by_failures(self) -> DataFrame:
        aggregations = F.expr("count(*) AS documents"), F.expr("sum(n_words) AS words")
        return self.rows.groupBy("failures").agg(*aggregations)

    def _keeps(self, policy: Policy, failures_expr: str) -> str:
        hard_mask = self.mask(policy.hard)
        soft_mask = self.mask(policy.soft)
        return f"(({failures_expr} & {hard_mask}L) = 0 AND bit_count({failures_expr} & {soft_mask}L) <= {policy.tolerance})"
