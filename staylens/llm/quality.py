"""Document quality rules, evaluated once and stored as a bitmask of failures for later filtering.

Scanning the text is the only expensive step. Policies and ablations use only the bitmask, so stored
metrics can show the effect of dropping a rule without rescanning the corpus. Everything here is
Spark SQL, and computing the metrics requires no shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.errors import InvalidArgumentError
from staylens.llm.lexicon import filter_terms_sql, normalize_terms_sql, split_words_sql
from staylens.llm.running import with_document_struct, select_id_and_text

# Failure conditions. A rule's position is its bit in stored bitmasks, so add new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "abusive": "1000 * n_insults > 5 * n_words",
    # Learned term lists contain some false positives, so this rule uses a higher threshold.
    "learned_abuse": "n_learned_terms >= 2 AND 1000 * n_learned_words > 15 * n_words",
}

# Rules enforced by each policy version. Published versions must not change.
POLICIES = {
    "v1": ("too_short", "repeated_phrases"),
    "v2": (
        "too_short",
        "repeated_phrases",
        "symbols",
        "repeated_lines",
        "word_length",
        "few_letters",
        "shouting",
    ),
}
POLICIES["v3"] = (*POLICIES["v2"], "abusive")
POLICIES["v4"] = (*POLICIES["v3"], "learned_abuse")
BASE_POLICY = "v1"
CURRENT_POLICY = "v4"

# Common English terms of abuse. Several have harmless uses, so the rule checks their density.
INSULTS = tuple(
    """asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile jerk loser
    losers moron morons pathetic scum scumbag stupid trash worthless""".split()
)

_WHITESPACE_CHARS = r"\\x20\\x09-\\x0D"


def compute_quality_metrics(
    documents: DataFrame, insults: Sequence[str] = INSULTS, learned: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, quality metrics and the ``failed`` rule bitmask for each input row.

    Words are delimited by ASCII whitespace. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts words covered by word
    trigrams that occur more than once. ``n_learned_words`` counts occurrences of the terms in
    ``learned``, a list from ``learn_abusive_terms``; ``n_learned_terms`` counts distinct matches.

    Null or empty text has all-zero metrics and fails ``too_short``. Texts are not truncated. Null
    and duplicate ids pass through, other columns are ignored, and empty input returns no rows.
    """
    return _with_quality_metrics(
        select_id_and_text(documents), insults, learned, carried="doc_id"
    )


def filter_by_quality(
    documents: DataFrame,
    version: str = CURRENT_POLICY,
    insults: Sequence[str] = INSULTS,
    learned: Sequence[str] = (),
) -> DataFrame:
    """Return the rows that pass a policy, with all their columns, in one scan without a join."""
    metrics = _with_quality_metrics(
        with_document_struct(documents), insults, learned, carried="document"
    )
    return metrics.filter(passes_policy(version)).select("document.*")


def passes_policy(
    version: str, policies: Mapping[str, Sequence[str]] = POLICIES
) -> Column:
    """Return a predicate that is true for metrics rows that pass all of the policy's rules."""
    return F.col("failed").bitwiseAND(_policy_bitmask(version, policies)) == 0


def failed_rules() -> Column:
    """Decode the ``failed`` bitmask into an array of rule names."""
    names = ", ".join(f"'{name}'" for name in RULES)
    return F.expr(f"filter(array({names}), (name, bit) -> bit_get(failed, bit) = 1)")


def rule_ablation(
    metrics: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES
) -> DataFrame:
    """Measure each rule's effect on each ``policy`` from one aggregation over the bitmasks.

    ``failing`` counts documents that fail the ``rule``, and ``kept`` counts those that pass the
    policy. ``kept_if_toggled`` and ``words_if_toggled`` count the documents and words that would
    pass if the rule's ``enforced`` state were flipped. Empty input returns no rows.
    """
    variants = ", ".join(
        f"struct('{name}' policy, '{rule}' rule, {1 << bit}L bit, {_policy_bitmask(name, policies)}L mask)"
        for name in policies
        for bit, rule in enumerate(RULES)
    )
    return (
        metrics.groupBy("failed")
        .agg(F.expr("count(*) AS documents"), F.expr("sum(n_words) AS words"))
        .selectExpr("*", f"inline(array({variants}))")
        .groupBy("policy", "rule", F.expr("mask & bit <> 0 AS enforced"))
        .agg(
            F.expr("sum(if(failed & bit <> 0, documents, 0)) AS failing"),
            F.expr("sum(if(failed & mask = 0, documents, 0)) AS kept"),
            F.expr(
                "sum(if(failed & (mask ^ bit) = 0, documents, 0)) AS kept_if_toggled"
            ),
            F.expr("sum(if(failed & (mask ^ bit) = 0, words, 0)) AS words_if_toggled"),
        )
    )


def _policy_bitmask(version: str, policies: Mapping[str, Sequence[str]]) -> int:
    if version not in policies or not set(policies[version]) <= RULES.keys():
        raise InvalidArgumentError(
            f"{version} is not a policy made of the rules {list(RULES)}"
        )
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in policies[version])


def _with_quality_metrics(
    df: DataFrame, insults: Sequence[str], learned: Sequence[str], carried: str
) -> DataFrame:
    df = _with_columns_evaluated_once(
        df,
        [carried],
        words=split_words_sql("text"),
        lines=f"filter(split(text, '\\n'), line -> line RLIKE '[^{_WHITESPACE_CHARS}]')",
        # Usually a few percent of the text, so several character counts can share one full scan.
        unusual=rf"regexp_replace(text, '[\\p{{Ll}}{_WHITESPACE_CHARS}]+', '')",
    )
    matched_terms = filter_terms_sql(normalize_terms_sql("words"), [*insults, *learned])
    df = _with_columns_evaluated_once(df, df.columns, listed=matched_terms)
    df = _with_repeated_windows(df)
    covered_positions = (
        "flatten(transform(repeated, place -> sequence(place, place + 2)))"
    )
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": _char_count_sql("#*$%&|<>"),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"size(array_distinct({covered_positions}))",
        "n_capitals": _char_count_sql(r"\\p{Lu}"),
        "n_others": "length(unusual) - " + _char_count_sql(r"\\p{L}\\p{M}"),
        "n_insults": f"size({filter_terms_sql('listed', insults)})",
        "n_learned_words": f"size({filter_terms_sql('listed', learned)})",
        "n_learned_terms": f"size({filter_terms_sql('array_distinct(listed)', learned)})",
    }
    df = _with_columns_evaluated_once(
        df, [carried], **{name: f"bigint({sql})" for name, sql in metric_exprs.items()}
    )
    bitmask = " | ".join(
        f"if({sql}, {1 << bit}L, 0L)" for bit, sql in enumerate(RULES.values())
    )
    return (
        df.withColumn("n_letters", F.expr("word_chars - n_others"))
        .drop("n_others")
        .withColumn("failed", F.expr(bitmask))
    )


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add ``repeated``, the start positions of word trigrams that occur more than once.

    Sorting makes equal trigrams adjacent. Integers that pack a hash and a position sort much faster
    than strings, so only trigrams that share a hash are then sorted and compared as strings.
    """

    def duplicate_positions_sql(
        array: str, value_template: str, position_template: str
    ) -> str:
        previous = f"get({array}, i - 1)"
        current = f"get({array}, i)"
        is_duplicate = (
            f"{value_template.format(previous)} = {value_template.format(current)}"
        )
        indices = (
            f"filter(sequence(1, greatest(size({array}), 1)), i -> {is_duplicate})"
        )
        pair = f"array({position_template.format(previous)}, {position_template.format(current)})"
        return f"array_distinct(flatten(transform({indices}, i -> {pair})))"

    sort_key = "shiftleft(xxhash64(words[place], words[place + 1], third), 32) + place"
    phrase = (
        "concat_ws(' ', words[place], words[place + 1], words[place + 2]) AS phrase"
    )
    steps = {
        "numbers": f"transform(slice(words, 3, size(words)), (third, place) -> {sort_key})",
        "ordered": "sort_array(numbers)",
        "suspects": duplicate_positions_sql(
            "ordered", "shiftright({}, 32)", "int({} & 4294967295)"
        ),
        "windows": f"sort_array(transform(suspects, place -> struct({phrase}, place)))",
        "repeated": duplicate_positions_sql("windows", "{}.phrase", "{}.place"),
    }
    columns = df.columns
    for name, sql in steps.items():
        df = _with_columns_evaluated_once(df, columns, **{name: sql})
    return df


def _char_count_sql(characters: str) -> str:
    return f"length(regexp_replace(unusual, '[^{characters}]+', ''))"


def _with_columns_evaluated_once(
    df: DataFrame, keep: Sequence[str], **columns: str
) -> DataFrame:
    """Add columns via a generator so the optimizer cannot inline them into filters or lambdas."""
    fields = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    return df.selectExpr(*keep, f"inline(array(struct({fields})))")
