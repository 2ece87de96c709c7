"""Exact ntiles and quantiles for groups too large for a single task.

These are SQL builders rather than DataFrame functions, because the marts that use them are catalog
views. ``source`` is a table name or a parenthesised query. It is scanned more than once, so it must
be deterministic, such as a materialised table.
"""

from collections.abc import Mapping, Sequence

from lodgelens.functions.sql import literal

# Spark only applies a window group limit before the shuffle for limits under a thousand rows.
RANGE_BITS = 9
LARGE_GROUP_ROWS = 100_000
SKETCH_ACCURACY = 10_000


def ntile_sql(
    source: str,
    group_key: str,
    order_by: Sequence[str],
    num_tiles: int,
    output_column: str,
    range_bits: int = RANGE_BITS,
    landmarks: str | None = None,
) -> str:
    """Build SQL selecting ``group_key``, the other columns and a per-group ntile, with nulls last.

    A plain ``ntile`` window would sort each group in a single task. Instead, hash-sampled boundary
    keys range-partition each group into at most ``2 ** range_bits`` ranges of similar size, even
    when the leading sort columns tie. Rows are numbered within their range, after a header row that
    carries the row count of the preceding ranges. The boundaries can be sampled from ``landmarks``,
    a cheaper source with a similar key distribution.

    ``group_key`` remains a plain key in every step, so filters on it are pushed down to every scan.
    Catalyst prunes all steps from queries that do not use the ntile column.
    """
    sort_key = f"struct({', '.join(f'{column} IS NULL, {column}' for column in order_by)}) AS _key"
    strides = ", ".join(str(2**bit) for bit in reversed(range(range_bits)))
    # The first `_size % num_tiles` tiles hold one more row than the others.
    boundary_checks = [
        f"int(_place > {tile} * (_size div {num_tiles}) + least({tile}, _size % {num_tiles}))"
        for tile in range(1, num_tiles)
    ]
    return f"""
        WITH drawn AS (
            SELECT *, row_number() OVER (PARTITION BY {group_key} ORDER BY xxhash64(_key), _key) AS _lot
            FROM (SELECT {group_key}, {sort_key} FROM {landmarks or source})
        ), splitters AS (
            SELECT {group_key}, sort_array(collect_list(_key)) AS _splitters
            FROM drawn
            WHERE _lot < {2**range_bits}
            GROUP BY {group_key}
        ), ranged AS (
            SELECT {group_key}, _row, _key,
                   aggregate(array({strides}), 0, (passed, stride) ->
                       if(get(_splitters, passed + stride - 1) <= _key, passed + stride, passed)
                   ) AS _range
            FROM (SELECT {group_key}, struct(* EXCEPT ({group_key})) AS _row, {sort_key} FROM {source})
            LEFT JOIN splitters USING ({group_key})
        ), headed AS (
            SELECT {group_key}, _range, _row, _key, NULL AS _head FROM ranged
            UNION ALL
            SELECT {group_key}, _range, NULL, NULL, struct(
                       sum(_rows) OVER (PARTITION BY {group_key} ORDER BY _range) - _rows AS before,
                       sum(_rows) OVER (PARTITION BY {group_key}) AS size)
            FROM (SELECT {group_key}, _range, count(*) AS _rows FROM ranged GROUP BY ALL)
        ), numbered AS (
            SELECT {group_key}, _row, _head,
                   first(_head.before) OVER own_range + row_number() OVER own_range - 1 AS _place,
                   first(_head.size) OVER own_range AS _size
            FROM headed
            WINDOW own_range AS (
                PARTITION BY _range, {group_key} ORDER BY _key ROWS UNBOUNDED PRECEDING)
        )
        SELECT {group_key}, _row.*, {" + ".join(["1", *boundary_checks])} AS {output_column}
        FROM numbered
        WHERE _head IS NULL"""


def quantile_inputs_sql(
    source: str,
    group_by: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    large_group: int = LARGE_GROUP_ROWS,
    filtered_by: str | None = None,
) -> str:
    """Build SQL adding an input column for ``percentile(name, quantile)`` per ``name: quantile``.

    Spark's exact percentile keeps every distinct value of a group in memory. For each large group,
    a sketch first finds bounds guaranteed to contain the quantile, and all values are clamped to
    them. This preserves the quantile and leaves under 0.1 percent of the values distinct.
    Filters on ``filtered_by``, which must be a non-null key, are pushed down to every scan.
    """
    rank_margin = 2 / SKETCH_ACCURACY + 2 / large_group
    bound_quantiles = ", ".join(
        f"{literal(min(max(bound, 0.0), 1.0))}"
        for quantile in quantiles.values()
        for bound in (quantile - rank_margin, quantile + rank_margin)
    )
    clamped_columns = ", ".join(
        f"""CASE WHEN {value_column} < _ends[{2 * i}] THEN _ends[{2 * i}]
                 WHEN {value_column} > _ends[{2 * i + 1}] THEN _ends[{2 * i + 1}]
                 ELSE {value_column} END AS {name}"""
        for i, name in enumerate(quantiles)
    )
    keys = ", ".join(group_by)
    join_condition = " AND ".join(
        f"observed.{key} {'=' if key == filtered_by else '<=>'} large.{key}"
        for key in group_by
    )
    # Catalyst propagates a filter through only one join, so the outer one references both inner sides.
    pushdown_key = f"large.{filtered_by}" if filtered_by else "true"
    pushdown_condition = f"observed.{filtered_by} = _twin" if filtered_by else "true"
    return f"""
        WITH large_groups AS (
            SELECT {keys} FROM {source} GROUP BY {keys} HAVING count({value_column}) >= {large_group}
        ), sketches AS (
            SELECT {keys}, _twin, approx_percentile({value_column}, array({bound_quantiles}), {SKETCH_ACCURACY}) _ends
            FROM (SELECT observed.*, {pushdown_key} AS _twin
                  FROM {source} AS observed JOIN large_groups AS large ON {join_condition})
            GROUP BY {keys}, _twin
        )
        SELECT observed.*, {clamped_columns}
        FROM {source} AS observed LEFT JOIN sketches AS large ON {join_condition} AND {pushdown_condition}"""
