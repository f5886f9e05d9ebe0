"""Rule-based quality filtering, backed by a ledger of text metrics and failure bitmasks.

`build_ledger` is the only step that reads the texts. It needs no shuffle and produces a few
metrics per document. Changing the policy, comparing two policy versions or ablating a rule is then
a bitwise operation on the stored ledger. Only built-in SQL functions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelight.llm.words import WORD_PATTERN, text_or_empty, extract_words

WINDOW_WORDS = 8


@dataclass(frozen=True)
class Rule:
    """A SQL failure condition on the text metrics, and the bit that records the failure.

    Stored ledgers rely on the bit, so a changed condition needs a new rule with an unused bit.
    """

    name: str
    bit: int
    fails_if: str


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A text must pass all of them to be kept."""

    version: int
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum({1 << rule.bit for rule in self.rules})

    def violations(self) -> Column:
        """Return a ledger row's failure bits, masked to this policy's rules."""
        return F.col("failed_bits").bitwiseAND(self.mask)


TOO_SHORT = Rule("too_short", 0, "n_words < 20")
REPETITIVE = Rule("repetitive", 1, "100 * n_repeat_words > 30 * n_words")
SYMBOL_HEAVY = Rule("symbol_heavy", 2, "100 * n_symbols > 30 * n_words")
UPPERCASE_HEAVY = Rule("shouting", 3, "100 * n_capitals > 60 * n_letters")
FEW_LETTERS = Rule("few_letters", 4, "100 * n_letters < 40 * word_chars")
ABNORMAL_WORD_LENGTH = Rule(
    "odd_words", 5, "word_chars NOT BETWEEN 1.5 * n_words AND 30 * n_words"
)
DUPLICATE_LINES = Rule("duplicate_lines", 6, "100 * n_dup_lines > 30 * n_lines")

BASE_POLICY = Policy(1, (TOO_SHORT, REPETITIVE))
STANDARD_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        SYMBOL_HEAVY,
        UPPERCASE_HEAVY,
        FEW_LETTERS,
        ABNORMAL_WORD_LENGTH,
    ),
)
STRICT_POLICY = Policy(3, (*STANDARD_POLICY.rules, DUPLICATE_LINES))
RULES = STRICT_POLICY.rules


def build_ledger(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Compute metrics over each full text and evaluate every rule on them.

    Returns one row per input row, including duplicates and rows with null keys. A null text is
    treated as empty, so all its metrics are zero. In addition to the key, the columns are:

    - ``n_words``, and ``word_chars``, their total length in code points;
    - ``n_letters``, ``n_capitals`` and ``n_symbols``, which counts characters in ``#*$%&|<>``;
    - ``n_lines``, the lines containing a word, and ``n_dup_lines``, those repeating an earlier one;
    - ``n_repeat_words``, the words in any 8-word window that occurs more than once;
    - ``failed_bits`` and ``checked_bits``, bitmasks of the failed and the evaluated rules.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62")
    flags = (
        F.when(F.expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules
    )
    texts = documents.select(
        F.col(key).alias("_key"), text_or_empty(text).alias("text")
    )
    # Spark inlines projections into later filters, but not generators, so metrics are computed once.
    metrics = texts.select(
        "_key", F.inline_outer(F.array(_compute_text_metrics(F.col("text"))))
    )
    return metrics.select(
        F.col("_key").alias(key),
        *metrics.columns[1:],
        sum(flags, F.lit(0).cast("long")).alias("failed_bits"),
        F.lit(sum(1 << bit for bit in bits)).cast("long").alias("checked_bits"),
    )


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``kept`` and ``policy_version``. Fails if the ledger never evaluated a policy rule."""
    return ledger.withColumns(
        {"kept": _passes_policy(policy), "policy_version": F.lit(policy.version)}
    )


def filter_by_policy(
    documents: DataFrame, policy: Policy = STANDARD_POLICY, *, text: str = "text"
) -> DataFrame:
    """Return the rows that pass the policy, unchanged, in one scan and without a shuffle."""
    rows = documents.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    ledger = build_ledger(rows, policy.rules, key="row")
    return apply_policy(ledger, policy).filter("kept").select("row.*")


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compute the effect of removing each rule: one row per rule, with zeros for an empty ledger.

    ``n_failed`` counts the documents that fail the rule. ``n_regained`` and ``words_regained``
    count the documents and words that would be kept without it. ``overlap_bits`` is the bitmask
    of the other rules that the failing documents also violate.
    """

    def sum_if(condition: Column, column: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    def compute_ablation(rule: Rule) -> Column:
        other_violations = policy.violations().bitwiseAND(~(1 << rule.bit))
        fails = ~_passes_policy(policy) & (policy.violations() != other_violations)
        return F.struct(
            F.lit(rule.name).alias("rule"),
            sum_if(fails, "n_documents").alias("n_failed"),
            sum_if(fails & (other_violations == 0), "n_documents").alias("n_regained"),
            sum_if(fails & (other_violations == 0), "n_words").alias("words_regained"),
            F.coalesce(F.bit_or(F.when(fails, other_violations)), F.lit(0)).alias(
                "overlap_bits"
            ),
        )

    ablations = F.array(*map(compute_ablation, policy.rules)).alias("rules")
    return _count_by_bitmask(ledger).agg(ablations).select(F.inline("rules"))


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count documents and words by ``kept_before`` (old policy) and ``kept_after`` (new policy)."""
    return (
        _count_by_bitmask(ledger)
        .groupBy(
            _passes_policy(old).alias("kept_before"),
            _passes_policy(new).alias("kept_after"),
        )
        .agg(
            F.sum("n_documents").alias("n_documents"), F.sum("n_words").alias("n_words")
        )
    )


def _passes_policy(policy: Policy) -> Column:
    is_checked = F.col("checked_bits").bitwiseAND(policy.mask) == policy.mask
    error = F.raise_error(f"The ledger lacks rules of policy version {policy.version}")
    return F.when(is_checked, policy.violations() == 0).otherwise(error)


def _count_by_bitmask(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("failed_bits", "checked_bits").agg(
        F.count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _compute_text_metrics(text: Column) -> Column:
    def length_without(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"{char_class}+", ""))

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.length(text) - length_without("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_letters": length_without(r"\P{L}"),
            "n_capitals": F.length(text) - length_without(r"\p{Lu}"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return _let(
        extract_words(text),
        lambda words: _let(lines_with_words, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. Most texts have no equal hashes and skip string comparison."""
    n_windows = F.size(words) - (WINDOW_WORDS - 1)
    hashes = _sliding_windows(words, lambda left, right: F.xxhash64(left, right))
    ngrams = _sliding_windows(
        words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    indexed = F.transform(
        ngrams, lambda ngram, i: F.struct(ngram.alias("words"), i.alias("at"))
    )
    return (
        F.when(n_windows < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_windows, 0)
        .otherwise(
            _let(
                _let(F.sort_array(indexed), _duplicate_window_starts),
                _count_covered_words,
            )
        )
    )


def _sliding_windows(
    items: Column, combine: Callable[[Column, Column], Column], width: int = 1
) -> Column:
    """Combine items spanning ``width`` words into one value per window by doubling the span."""
    if width == WINDOW_WORDS:
        return items

    def double_spans(spans: Column) -> Column:
        count = F.size(spans) - width
        return F.zip_with(
            F.slice(spans, 1, count), F.slice(spans, 1 + width, count), combine
        )

    return _sliding_windows(_let(items, double_spans), combine, 2 * width)


def _duplicate_window_starts(ordered: Column) -> Column:
    def has_duplicate(window: Column, index: Column) -> Column:
        before, after = (F.get(ordered, index + offset)["words"] for offset in (-1, 1))
        return (window["words"] == before) | (window["words"] == after)

    return F.sort_array(F.filter(ordered, has_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    covered_counts = F.transform(
        starts,
        lambda start, index: F.least(
            F.get(starts, index + 1) - start, F.lit(WINDOW_WORDS)
        ),
    )
    return F.aggregate(covered_counts, F.lit(0), lambda acc, x: acc + x)
