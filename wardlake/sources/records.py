"""Detect CSV record boundaries when quoted fields span lines, without reading a whole file in one task.

A line's final quote state depends only on its initial state. Each block of lines is evaluated for both initial states,
then the state is propagated across the file's blocks to select the correct result for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardlake.functions.fields import has_open_quote
from wardlake.scratch import materialize, release_materialized

FILE_KEYS = ["source_file", "file_id"]

_BLOCK_KEYS = [*FILE_KEYS, "block"]


def assemble_records(lines: DataFrame, lines_per_block: int = 10_000) -> DataFrame:
    """Assemble lines into records with file keys, first ``line_no``, full ``line_text``, ``n_lines`` and ``is_closed``.

    Headers and blank lines between records are skipped. If a quote is still open at the end of a file, the lines of
    the unterminated record are returned individually, with ``is_closed`` set to false.
    """
    assigned_lines = _assign_lines_to_records(
        lines.filter(F.col("line_no") > 1), lines_per_block
    )
    is_single_line = (F.col("record") == F.col("line_no")) & ~F.col("ends_inside")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    multiline_records = (
        assigned_lines.filter(~is_single_line & F.col("is_closed"))
        .groupBy(*FILE_KEYS, "record", "is_closed")
        .agg(
            F.array_join(sorted_lines, "\n").alias("line_text"),
            F.count("*").alias("n_lines"),
        )
        .withColumnRenamed("record", "line_no")
    )
    single_lines = assigned_lines.filter(
        is_single_line & (F.trim("line_text") != "") | ~F.col("is_closed")
    )
    return multiline_records.unionByName(
        single_lines.withColumn("n_lines", F.lit(1)).drop("record", "ends_inside")
    )


def _assign_lines_to_records(lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Tag each line with its ``record`` start line. Arrays are indexed by initial state: 0 outside quotes, 1 inside."""
    line_text = F.col("line_text")
    end_states = F.array(
        has_open_quote(line_text), has_open_quote(F.concat(F.lit('"'), line_text))
    ).cast("array<int>")
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line_no")
    file_window = Window.partitionBy(*FILE_KEYS).orderBy("block")
    record_starts = [
        F.max(F.when(F.col("before")[state] == 0, F.col("line_no"))).over(block_window)
        for state in (0, 1)
    ]
    line_states = materialize(
        lines.select(
            *FILE_KEYS,
            "line_no",
            line_text,
            F.floor(F.col("line_no") / lines_per_block).alias("block"),
            end_states.alias("ends"),
        )
        .transform(_propagate_quote_state, block_window)
        .withColumn("starts", F.array(*record_starts))
        .drop("ends", "before")
    )

    initial_state = F.col("case")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_start = F.max(F.col("starts")[initial_state])
    block_states = (
        line_states.groupBy(*_BLOCK_KEYS)
        .agg(
            F.max_by("after", "line_no").alias("ends"),
            F.max_by("starts", "line_no").alias("starts"),
        )
        .transform(_propagate_quote_state, file_window)
        .withColumn("case", F.col("before")[0])
        .select(
            *_BLOCK_KEYS,
            initial_state,
            last_start.over(
                file_window.rowsBetween(Window.unboundedPreceding, -1)
            ).alias("carried"),
            F.when(
                F.last("after").over(full_file_window)[0] == 1,
                last_start.over(full_file_window),
            ).alias("left_open"),
        )
    )
    record_start = F.coalesce(F.col("starts")[initial_state], "carried")
    assigned_lines = materialize(
        line_states.join(block_states, _BLOCK_KEYS).select(
            *FILE_KEYS,
            "line_no",
            line_text,
            record_start.alias("record"),
            (F.col("after")[initial_state] == 1).alias("ends_inside"),
            (~record_start.eqNullSafe(F.col("left_open"))).alias("is_closed"),
        )
    )
    release_materialized(line_states)
    return assigned_lines


def _propagate_quote_state(steps: DataFrame, order: WindowSpec) -> DataFrame:
    """Compute the quote state ``before`` and ``after`` each step from its ``ends``, for both initial states.

    A step either resets the state to a constant, preserves it or toggles it. The current state is therefore
    determined by the last reset and the number of toggles since.
    """
    end_if_outside = F.col("ends")[0]
    end_if_inside = F.col("ends")[1]
    toggle_count = F.col("flips")
    reset_offset = F.last(
        F.when(end_if_outside == end_if_inside, end_if_outside - toggle_count),
        ignorenulls=True,
    ).over(order)
    states_after = F.array(
        *(
            F.pmod(
                F.coalesce(reset_offset, F.lit(state)) + toggle_count, F.lit(2)
            ).cast("int")
            for state in (0, 1)
        )
    )
    return (
        steps.withColumn(
            "flips", F.count_if(end_if_outside > end_if_inside).over(order)
        )
        .withColumn("after", states_after)
        .withColumn("before", F.coalesce(F.lag("after").over(order), F.lit([0, 1])))
        .drop("flips")
    )
