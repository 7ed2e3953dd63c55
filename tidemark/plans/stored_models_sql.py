"""DuckDB reference queries for the jobs in `stored_models` that can be expressed in SQL."""


def _all_elements_match(
    array_expr: str, length: int, condition: str, lambda_var: str = "x"
) -> str:
    match_count = f"len(list_filter({array_expr}, lambda {lambda_var}: {condition}))"
    return f"len({array_expr}) = {length} AND {match_count} = {length}"


def _is_distribution(array_expr: str) -> str:
    return f"{_all_elements_match(array_expr, 3, 'isfinite(x) AND x >= 0')} AND abs(list_sum({array_expr}) - 1) <= 1e-6"


_FINITE = "isfinite(x)"
_POSITIVE = "isfinite(x) AND x > 0"

SMOOTHED_TRANSITIONS = f"""
WITH usable AS (
    SELECT * FROM hmm_models
    WHERE {_all_elements_match("centers", 4, _FINITE)} AND {_all_elements_match("scales", 4, _POSITIVE)}
      AND {_is_distribution("start_probs")}
      AND {_all_elements_match("transitions", 3, _is_distribution("line"), "line")}
      AND {_all_elements_match("means", 3, _all_elements_match("line", 4, _FINITE), "line")}
      AND {_all_elements_match("variances", 3, _all_elements_match("line", 4, _POSITIVE), "line")}
), lines AS (
    SELECT model_id, panel_id, unnest([0, 1, 2]) AS from_state,
           list_transform(unnest(transitions), lambda p: p + 0.001) AS raised FROM usable
)
SELECT model_id, panel_id, from_state, raised[1] / total AS to_0, raised[2] / total AS to_1,
       raised[3] / total AS to_2
FROM (SELECT *, raised[1] + raised[2] + raised[3] AS total FROM lines)
"""
