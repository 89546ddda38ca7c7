"""Data quality checks to run on a labelled table before model training or scoring."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import array, literal, quote, struct
from holdfast.operators.inputs import FeatureColumns
from holdfast.operators.joins import lookup_join
from holdfast.operators.reshape import (
    aggregate,
    melt,
    positions_to_names,
    with_blank_row,
)
from holdfast.sources.storage import checkpoint


def filter_funnel(df: DataFrame, filters: Mapping[str, str]) -> DataFrame:
    """Count the rows remaining and the rows dropped at each step of a sequence of named filters.

    Step 0, 'all', is the unfiltered table. Runs in a single scan, evaluating each row only up to its first failed filter.
    """
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN {step}"
        for step, condition in enumerate(filters.values(), start=1)
    )
    exit_steps_df = df.selectExpr(
        f"CASE {when_clauses} ELSE {len(filters) + 1} END AS exit_step"
    )
    step_structs = (
        struct(
            step_no=str(step),
            step_name=literal(name),
            n_rows=f"count_if(exit_step > {step})",
            n_dropped=f"count_if(exit_step > {step - 1}) - count_if(exit_step > {step})",
        )
        for step, name in enumerate(["all", *filters])
    )
    return exit_steps_df.selectExpr(f"{array(step_structs)} AS steps").selectExpr(
        "inline(steps)"
    )


def audit_inputs(labelled_df: DataFrame, inputs: FeatureColumns) -> DataFrame:
    """Report per input: null and invalid counts, rows where only it fails, and the mean label of valid and failing rows."""
    validity_df = labelled_df.selectExpr(
        "label",
        *(f"{inputs.is_valid(name)} AS {quote(name)}" for name in inputs.columns),
    )
    failure_count_expr = " + ".join(
        f"int({quote(name)} IS NOT TRUE)" for name in inputs.columns
    )
    failure_counts_df = with_blank_row(
        validity_df.selectExpr("*", f"{failure_count_expr} AS _faults")
    )
    report_df = aggregate(
        melt(failure_counts_df, inputs.columns, quote, keep=["label", "_faults"]),
        ["position"],
        n_null="count(_faults) - count(value)",
        n_invalid="count_if(NOT value)",
        n_sole_fault="count_if(_faults = 1 AND value IS NOT TRUE)",
        rate_valid="avg(IF(value, label, NULL))",
        rate_faulty="avg(IF(value, NULL, label))",
    )
    return positions_to_names(report_df, inputs.columns)


def key_fanout(df: DataFrame, key: str, n_tables: int) -> DataFrame:
    """Report key duplication and the row count from joining `n_tables` projections of the table on that key.

    Returns one row per value of `copies`. Rows with a null key, which the join drops, are reported under 0 copies.
    """
    key_counts_df = aggregate(df, [key], n_rows="count(1)")
    copies_df = key_counts_df.selectExpr(
        f"IF({quote(key)} IS NULL, 0L, n_rows) AS copies", "n_rows"
    )
    report_df = aggregate(
        copies_df, ["copies"], n_keys="count_if(copies > 0)", n_rows="sum(n_rows)"
    )
    return report_df.selectExpr(
        "*", f"n_keys * pow(copies, {n_tables:d}) AS joined_rows"
    )


def category_rates(labelled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n_rows`, `n_positive` and the positive `rate` for each non-null category of the given columns."""
    values_df = melt(
        labelled_df, columns, lambda column: f"string({quote(column)})", keep=["label"]
    )
    counts_df = aggregate(
        values_df.filter("value IS NOT NULL"),
        ["position", "value"],
        n_rows="count(1)",
        n_positive="count_if(label = 1)",
    )
    rates_df = counts_df.selectExpr(
        "position",
        "value AS category",
        "n_rows",
        "n_positive",
        "n_positive / n_rows AS rate",
    )
    return positions_to_names(rates_df, columns)


def find_unseen_categories(
    reference_df: DataFrame, incoming_df: DataFrame, inputs: FeatureColumns, id_col: str
) -> DataFrame:
    """Find categories in `incoming_df` that are not among the valid values in `reference_df`, each with a `reason`.

    The reason for a text is 'unseen_text'. For a code it is 'negative', 'above_maximum' (above all known codes) or
    'empty_slot' (below the maximum). `n_ids` counts the category's distinct `id_col` values and `first_id` is the lowest.
    """
    columns = inputs.categories
    valid_df = melt(
        reference_df,
        columns,
        lambda name: f"IF({inputs.is_valid(name)}, string({quote(name)}), NULL)",
    )
    known_levels_df = checkpoint(valid_df.filter("value IS NOT NULL").distinct())
    values_df = melt(
        incoming_df, columns, lambda name: f"string({quote(name)})", keep=[id_col]
    ).filter("value <> ''")
    unseen_df = aggregate(
        lookup_join(values_df, known_levels_df, ["position", "value"], "left_anti"),
        ["position", "value"],
        n_ids=f"count(DISTINCT {quote(id_col)})",
        first_id=f"min({quote(id_col)})",
    )
    max_codes_df = aggregate(
        known_levels_df, ["position"], highest="max(try_cast(value AS bigint))"
    )
    reason = f"""CASE WHEN position >= {len(inputs.codes)} THEN 'unseen_text'
                      WHEN try_cast(value AS bigint) < 0 THEN 'negative'
                      WHEN try_cast(value AS bigint) < highest THEN 'empty_slot'
                      ELSE 'above_maximum' END AS reason"""
    report_df = unseen_df.join(F.broadcast(max_codes_df), "position", "left")
    return positions_to_names(
        report_df.selectExpr(
            "position", "value AS category", reason, "n_ids", "first_id"
        ),
        columns,
    )
