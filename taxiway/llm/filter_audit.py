"""Audit overlap between pipeline filters: removal counts for every ordering, and Shapley values.

Filters are modeled as players in a cooperative game, where a coalition's value is the number of
documents that fail any of its filters. The count removed by a step is the difference between two
coalition values. A filter's Shapley value is the potential of all filters minus the potential
without that filter (Hart and Mas-Colell 1989), where

    potential(S) = (value(S) + sum of potential(S without i) over the members i) / size(S)

Documents are only counted, grouped by the set of filters they fail. Those sets and the coalitions
are bitmasks, so everything after the aggregation is arithmetic on one small array per ``part``.
"""

import json
import math
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    from_json,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
)

from taxiway.operators.frames import evaluate_once
from taxiway.operators.joins import skew_join
from taxiway.sources.scratch import materialize

# Each group produces one row per ordering and step: 35,280 rows for seven filters.
MAX_FILTERS = 7


def compute_document_metrics(
    documents: DataFrame, group_key: Column, symbols: str = "#$%&*|"
) -> DataFrame:
    """Compute the per-row metrics used by common quality filters, without shuffling text.

    Returns ``doc_id``, ``part`` (the group key), ``n_words``, ``n_distinct_words``, ``n_chars``
    (code points), ``n_capitals`` (A-Z), ``has_symbol`` and ``is_copy``. Words are split on ASCII
    whitespace and are case-sensitive. ``is_copy`` marks duplicates: rows whose text has the same
    SHA-256 as a row with a smaller id in any group.

    Null texts and null group keys are treated as empty strings. Rows with a null id are excluded
    from duplicate detection, and identical rows do not mark each other as duplicates. Texts are
    never truncated, and empty input gives empty output. Other columns are ignored.
    """
    texts = documents.select(
        "doc_id",
        coalesce(group_key.cast("string"), lit("")).alias("part"),
        coalesce("text", lit("")).alias("text"),
    )
    escaped_symbols = "".join(rf"\x{{{ord(symbol):x}}}" for symbol in symbols)
    metrics = materialize(
        texts.withColumn(
            "words", regexp_extract_all("text", lit(r"[^ \t-\r]++"), 0)
        ).select(
            "doc_id",
            "part",
            size("words").cast("long").alias("n_words"),
            size(array_distinct("words")).cast("long").alias("n_distinct_words"),
            length("text").cast("long").alias("n_chars"),
            regexp_count("text", lit("[A-Z]")).cast("long").alias("n_capitals"),
            col("text").rlike(f"[{escaped_symbols}]").alias("has_symbol"),
            unhex(sha2("text", 256)).alias("digest"),
        )
    )
    duplicate_groups = (
        metrics.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
        .filter(col("original") < col("last"))
        .drop("last")
    )
    return (
        skew_join(metrics, duplicate_groups, "digest", "left")
        .withColumn("is_copy", coalesce(col("original") < col("doc_id"), lit(False)))
        .drop("digest", "original")
    )


def with_label_flags(
    df: DataFrame, labels: DataFrame, **conditions: Column
) -> DataFrame:
    """Add a flag per condition, true if any ``labels`` row with the same ``doc_id`` satisfies it.

    Flags are null for unlabeled rows. Duplicate labels do not cause join fan-out.
    """
    flags = labels.groupBy("doc_id").agg(
        *(bool_or(cond).alias(name) for name, cond in conditions.items())
    )
    return skew_join(df.drop(*conditions), flags, "doc_id", "left")


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    group_key: Column,
    loss_conditions: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``part`` holds the value of ``group_key``. ``fail_conditions`` maps each filter name to the
    condition under which a row fails it, and ``filter_order`` is those names joined by
    ``separator``. Each row has the step's ``filter`` and these row counts within the group:

    - ``kept`` and ``removed``: rows remaining after this step, and rows removed by it;
    - ``redundant``: rows that fail this filter but were removed by an earlier step;
    - ``unique_fails``: rows that fail only this filter;
    - one column per entry in ``loss_conditions``: rows removed by this step that satisfy it;
    - ``shapley``: rows removed by this filter, summed over all orderings. Divide by the number of
      orderings to get the filter's Shapley value.

    Null conditions are treated as false, and null group keys form their own group. Duplicate rows
    are each counted, and empty input gives empty output. Only the given expressions are selected,
    so input column names cannot cause collisions.
    """
    if not 1 <= len(fail_conditions) <= MAX_FILTERS:
        raise ValueError(f"an audit takes from 1 to {MAX_FILTERS} filters")
    loss_conditions, full_mask = loss_conditions or {}, (1 << len(fail_conditions)) - 1
    values_df = _compute_coalition_values(
        df,
        list(fail_conditions.values()),
        group_key,
        [lit(True), *loss_conditions.values()],
    )
    fail_counts = col("worths")[0]
    potentials_df = evaluate_once(
        values_df, potentials=_compute_potentials(fail_counts, len(fail_conditions))
    )
    steps = potentials_df.select(
        "*", inline(_enumerate_filter_steps(list(fail_conditions), separator))
    )
    prior_mask = col("before")
    filter_bit = col("member")

    def marginal_gain(values: Column, coalition: Column) -> Column:
        return values[coalition + filter_bit] - values[coalition]

    loss_cols = (
        marginal_gain(col("worths")[i], prior_mask).alias(name)
        for i, name in enumerate(loss_conditions, 1)
    )
    return steps.select(
        "part",
        "filter_order",
        "step",
        (col("total") - fail_counts[prior_mask + filter_bit]).alias("kept"),
        marginal_gain(fail_counts, prior_mask).alias("removed"),
        (fail_counts[filter_bit] - marginal_gain(fail_counts, prior_mask)).alias(
            "redundant"
        ),
        marginal_gain(fail_counts, full_mask - filter_bit).alias("unique_fails"),
        *loss_cols,
        marginal_gain(col("potentials"), full_mask - filter_bit).alias("shapley"),
        "filter",
    )


def _compute_coalition_values(
    df: DataFrame,
    fail_conditions: Sequence[Column],
    group_key: Column,
    categories: Sequence[Column],
) -> DataFrame:
    """Return each group's ``total`` and its coalition values per row category in ``worths``."""
    fail_mask = sum(
        when(cond, 1 << bit).otherwise(0) for bit, cond in enumerate(fail_conditions)
    )
    mask_counts = (
        df.select(
            group_key.alias("part"),
            fail_mask.alias("failed"),
            array(*categories).alias("kinds"),
        )
        .groupBy("part", "failed")
        .agg(
            array(*(count_if(col("kinds")[i]) for i in range(len(categories)))).alias(
                "counts"
            )
        )
        .groupBy("part")
        .agg(
            F.sum(col("counts")[0]).alias("total"),
            collect_list(struct("failed", "counts")).alias("tallies"),
        )
    )

    def build_values(category_index: int) -> Column:
        def count_failures(coalition: Column) -> Column:
            failing = F.filter(
                "tallies", lambda entry: entry["failed"].bitwiseAND(coalition) > 0
            )
            return _array_sum(
                transform(failing, lambda entry: entry["counts"][category_index])
            )

        return transform(
            sequence(lit(0), lit((1 << len(fail_conditions)) - 1)), count_failures
        )

    return evaluate_once(
        mask_counts, worths=array(*map(build_values, range(len(categories))))
    ).drop("tallies")


def _compute_potentials(coalition_values: Column, num_filters: int) -> Column:
    """Compute each coalition's potential, scaled by the number of orderings to keep it an integer.

    A coalition's bitmask is greater than those of its proper subsets, so iterating in ascending
    order computes the subsets first.
    """
    filter_bits = lit([1 << bit for bit in range(num_filters)])

    def append_potential(acc: Column, coalition: Column) -> Column:
        members = F.filter(filter_bits, lambda member: member.bitwiseAND(coalition) > 0)
        subset_sum = _array_sum(
            transform(members, lambda member: acc[coalition - member])
        )
        numerator = (
            math.factorial(num_filters) * coalition_values[coalition] + subset_sum
        )
        return array_append(acc, call_function("div", numerator, size(members)))

    initial = array(lit(0)).cast("array<long>")
    return aggregate(
        sequence(lit(1), lit((1 << num_filters) - 1)), initial, append_potential
    )


def _enumerate_filter_steps(names: Sequence[str], separator: str) -> Column:
    """Build an array of every step of every filter ordering.

    ``member`` is the bitmask of the step's filter, and ``before`` that of the preceding filters.
    """
    masks = {name: 1 << bit for bit, name in enumerate(names)}
    steps = [
        {
            "filter_order": separator.join(order),
            "step": position + 1,
            "filter": name,
            "member": masks[name],
            "before": sum(masks[earlier] for earlier in order[:position]),
        }
        for order in permutations(names)
        for position, name in enumerate(order)
    ]
    return from_json(
        lit(json.dumps(steps)),
        "array<struct<filter_order: string, step: int, filter: string, member: int, before: int>>",
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
