"""DuckDB SQL fragments shared by the `*_sql` modules.

Those modules define the expected output of the corresponding jobs independently of Spark. Tests
compare the two implementations; the jobs never run the reference queries.
"""

from __future__ import annotations


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def first_row_per_key(query: str, key: str, order_by: str) -> str:
    """Build a query that deduplicates on `key`, keeping the first row by `order_by`."""
    row_number = f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by})"
    return f"SELECT * FROM ({query}) QUALIFY {row_number} = 1"


def parse_date(text: str) -> str:
    format_check = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'"
    )
    return f"CASE WHEN {format_check} THEN try_cast({text} AS DATE) END"


def parse_period_start(text: str) -> str:
    candidates = (
        parse_date(f"({text} || '{suffix}')") for suffix in ("", "-01", "-01-01")
    )
    return f"coalesce({', '.join(candidates)})"


def parse_period_end(text: str) -> str:
    interval = f"""CASE length({text}) WHEN 4 THEN INTERVAL 1 YEAR WHEN 7 THEN INTERVAL 1 MONTH
               ELSE INTERVAL 1 DAY END"""
    return f"({parse_period_start(text)} + {interval} - INTERVAL 1 DAY)::DATE"


def parse_period(raw_text: str) -> str:
    text = f"trim({raw_text}, ' ')"
    hhmm_pattern = r"([01]\d|2[0-3]):[0-5]\d"

    def parse_minutes(pos: int) -> str:
        hours, minutes = (
            f"try_cast(substr({text}, {start}, 2) AS INT)" for start in (pos, pos + 3)
        )
        return f"coalesce({hours} * 60 + {minutes}, 0)"

    utc_minutes = f"{parse_minutes(12)} - if(substr({text}, 20, 1) = '-', -1, 1) * {parse_minutes(21)}"
    quarter_month = f"['-01', '-04', '-07', '-10'][try_cast(right({text}, 1) AS INT)]"
    return rf"""CASE
        WHEN regexp_full_match({text}, '\d{{4}}-Q[1-4]')
            THEN {parse_period_start(f"left({text}, 4) || {quarter_month}")}
        WHEN regexp_full_match({text}, '.{{10}}[T ]{hhmm_pattern}:[0-5]\d(Z|[+-]{hhmm_pattern})?')
            THEN {parse_date(f"left({text}, 10)")} + floor(({utc_minutes}) / 1440)::INT
        ELSE {parse_period_start(text)} END"""


def parse_number(text: str) -> str:
    format_check = (
        rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"CASE WHEN {format_check} THEN {finite_or_null(f'try_cast({text} AS DOUBLE)')} END"


def lag_difference(expr: str, offset: int) -> str:
    """Build the difference between `expr` and its value `offset` rows earlier.

    Like the window expressions below, this requires a named window `w` in the enclosing query.
    """
    return finite_or_null(f"{expr} - lag({expr}, {offset}) OVER w")


def pct_change(expr: str, offset: int) -> str:
    return finite_or_null(f"{expr} / nullif(lag({expr}, {offset}) OVER w, 0) - 1")


def centered_frame(expr: str, length: int) -> str:
    """Build a list of the trailing `length` values, each minus the current value.

    The result is null unless the window frame contains `length` non-null values.
    """
    frame = f"(w ROWS {length - 1} PRECEDING)"
    values = f"CASE WHEN count({expr}) OVER {frame} = {length} THEN list({expr}) OVER {frame} END"
    return f"list_transform({values}, lambda x: x - {expr})"


def frame_stddev(frame_column: str) -> str:
    return f"list_aggregate({frame_column}, 'stddev_pop')"


def frame_zscore(frame_column: str) -> str:
    return f"(0 - list_avg({frame_column})) / nullif({frame_stddev(frame_column)}, 0)"


def frame_percentile_rank(frame_column: str) -> str:
    n_smaller, n_equal = (
        f"len(list_filter({frame_column}, lambda x: x {op} 0))" for op in "<="
    )
    return f"({n_smaller} + ({n_equal} + 1) / 2) / len({frame_column})"
