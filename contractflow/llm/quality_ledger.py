"""Text-quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements and
one bit per failed rule, so a new policy (a named set of rules) or an ablation
(what would a policy keep without one of its rules?) needs no second look at the
texts: both are bitwise operations on one integer column.

Everything here is built from DataFrame functions; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules in bit order. Each is a condition on the measurements that means "fails".
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "many_exclamations": "10 * n_exclamations > 5 * n_words",
    "duplicate_lines": "10 * n_dup_lines > 5 * n_lines",
    "word_length": "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 20 * n_words)",
}

#: Rules that a policy version applies. Add a version instead of changing one.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2026-03": ("few_words", "repeated_words", "many_symbols", "many_exclamations", "duplicate_lines", "word_length"),
}
CURRENT_POLICY = "2026-03"

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_exclamations", "n_lines")

_SPACE = r"[ \\t\\n\\x0B\\f\\r]"


def _removed(text: str, characters: str) -> str:
    return f"char_length({text}) - char_length(translate({text}, '{characters}', ''))"


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of each text to the rows of ``docs``.

    Words are runs of characters other than space and U+0009 to U+000D. A null text
    has no words. Window hashes carry the window's position in their low bits, so one
    sort of a plain integer array brings equal three-word windows together.
    """
    t = "__text"
    return (
        docs.withColumn(t, F.coalesce(F.col(text), F.lit("")))
        .withColumn("__parts", F.expr(f"split({t}, '{_SPACE}', -1)"))
        .withColumn("__words", F.expr("filter(__parts, w -> w != '')"))
        .withColumn("__lines", F.expr(f"filter(split({t}, '\\n', -1), l -> l rlike '[^ \\\\t\\\\n\\\\x0B\\\\f\\\\r]')"))
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumn("word_chars", (F.char_length(t) - F.size("__parts") + 1).cast("long"))
        .withColumn("n_symbols", F.expr(_removed(t, "#*$%&|<>")).cast("long"))
        .withColumn("n_exclamations", F.expr(f"char_length({t}) - char_length(replace({t}, '!', ''))").cast("long"))
        .withColumn("n_lines", F.size("__lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
        .withColumn("__bits", F.length(F.bin("n_words")))
        .withColumn(
            "__windows",
            F.expr(
                "sort_array(transform(slice(__words, 1, greatest(size(__words) - 2, 0)), (w, i) ->"
                " shiftleft(xxhash64(w, get(__words, i + 1), get(__words, i + 2)), __bits) | i))"
            ),
        )
        .withColumn(
            "__repeated",
            F.expr(
                "sort_array(transform(filter(__windows, (k, j) ->"
                " coalesce(shiftrightunsigned(k ^ get(__windows, j - 1), __bits) = 0, false)"
                " OR coalesce(shiftrightunsigned(k ^ get(__windows, j + 1), __bits) = 0, false)),"
                " k -> k & (shiftleft(1L, __bits) - 1)))"
            ),
        )
        .withColumn(
            "n_repeat_words",
            F.expr(
                "aggregate(transform(__repeated, (p, j) -> least(3L, get(__repeated, j + 1) - p)), 0L, (a, x) -> a + x)"
            ),
        )
        .drop(t, "__parts", "__words", "__lines", "__bits", "__windows", "__repeated")
    )


def _mask(rules: tuple[str, ...]) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def rule_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, all measurements and ``failed_rules``.

    Bit n of ``failed_rules`` is set if the n-th entry of ``RULES`` fails. Null and
    empty texts have zero words and fail ``few_words``. An empty table gives an empty
    ledger; columns other than ``key`` and ``text`` are not read.
    """
    measured = measure(docs.select(F.col(key), F.col(text).alias("__source")), "__source").drop("__source")
    failed = sum(
        (F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, condition in enumerate(RULES.values())),
        start=F.lit(0),
    )
    # A generated row keeps later filters from being pushed below, and thereby into, the expensive expressions.
    columns = [*MEASUREMENTS, "failed_rules"]
    entry = F.array(F.struct(*[F.col(c) for c in columns]))
    return measured.withColumn("failed_rules", failed.cast("long")).select(key, F.inline(entry))


def passes(policy: str, failed: str = "failed_rules") -> Column:
    """True where a ledger row fails none of the policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(_mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    One pass over the ledger counts each distinct failure pattern (at most two to the
    number of rules), and the rules are compared with those few rows.
    """
    mask = _mask(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("pattern")).agg(
        F.count(F.lit(1)).alias("docs")
    )
    bits = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(_mask((r,))).alias("bit")) for r in POLICIES[policy]])
    return (
        patterns.withColumn("r", F.explode(bits))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("pattern").bitwiseAND(F.col("r.bit")) != 0, F.col("docs"))), F.lit(0)).alias(
                "rejected"
            ),
            F.coalesce(F.sum(F.when(F.col("pattern") == F.col("r.bit"), F.col("docs"))), F.lit(0)).alias(
                "rejected_only_by_it"
            ),
        )
    )


def keep_good_documents(docs: DataFrame, policy: str = CURRENT_POLICY, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the policy accepts, with their columns unchanged."""
    columns = [F.col(f"__row.`{name}`").alias(name) for name in docs.columns]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row"))
    return rule_ledger(packed, key="__row", text=f"__row.`{text}`").where(passes(policy)).select(*columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measurements, failed rules and verdict of every document."""
    ledger = rule_ledger(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes("base")).alias("base_failed"),
        passes(CURRENT_POLICY).alias("kept"),
        "n_exclamations",
        "n_lines",
        "failed_rules",
    )
