"""Map a model's unlabelled states to regimes, ordered from expansive to contractive.

The input is decoded rows with the unscaled features, a `raw_state` and the state `probs`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    lit,
    posexplode,
    sort_array,
)

from tidemark.operators.joins import BYTES_PER_NUMBER, join_skew_aware

# Labels for regimes 0, 1 and 2 in the exported transition matrices.
REGIME_LABELS = ("expansivo", "neutral", "contractivo")
STATES = len(REGIME_LABELS)

_ROW_LABELS = [f"from_{label}" for label in REGIME_LABELS]


def rank_states(decoded: DataFrame) -> DataFrame:
    """Return one row per panel with `ranking`, an array of its states in regime order.

    A state's `score` is the sum of the two mean liquidity z-scores over its `n_rows`. States are
    sorted by descending score, then ascending state number. States with no rows sort last.
    """

    def state_summary_sql(state: int) -> str:
        state_filter = f"filter (where raw_state = {state})"
        score = f"(avg(netliq_z252) {state_filter} + avg(gcb_z252) {state_filter})"
        return f"""named_struct(
            'unvisited', count(*) {state_filter} = 0, 'falling_score', -{score},
            'raw_state', {state}, 'n_rows', count(*) {state_filter}, 'score', {score})"""

    states = array(*(expr(state_summary_sql(state)) for state in range(STATES)))
    return decoded.groupBy("panel_id").agg(sort_array(states).alias("ranking"))


def state_scores(rankings: DataFrame) -> DataFrame:
    """Return one row per panel and state with its `n_rows`, `score` and `regime`."""
    states = rankings.select("panel_id", posexplode("ranking").alias("regime", "state"))
    return states.select(
        "panel_id", "state.raw_state", "state.n_rows", "state.score", "regime"
    )


def count_rows_by_regime(rankings: DataFrame) -> DataFrame:
    """Return the row count per panel and regime, omitting empty regimes."""
    return (
        state_scores(rankings)
        .filter("n_rows > 0")
        .select("panel_id", "regime", "n_rows")
    )


def relabel_states(decoded: DataFrame, rankings: DataFrame, n_panels: int) -> DataFrame:
    """Add each row's `regime`, and its panel's `states` in regime order."""
    states = rankings.select("panel_id", col("ranking.raw_state").alias("states"))
    joined = join_skew_aware(
        decoded, states, ["panel_id"], n_panels * (1 + STATES) * BYTES_PER_NUMBER
    )
    return joined.withColumn("regime", state_to_regime("raw_state"))


def state_to_regime(state_col: str) -> Column:
    """Map the state in `state_col` to its regime. Requires the output of `relabel_states`."""
    return expr(f"int(array_position(states, {state_col}) - 1)")


def array_argmax(probabilities: str) -> Column:
    """Return the zero-based index of an array's largest element, taking the first on ties."""
    return expr(f"int(array_position({probabilities}, array_max({probabilities})) - 1)")


def regime_probability_columns(probabilities: str, prefix: str) -> list[Column]:
    """Expand a relabelled row's array of state probabilities into `<prefix><regime>` columns."""
    return [expr(f"{probabilities}[states[{k}]] as {prefix}{k}") for k in range(STATES)]


def spread(array_expr: str, prefix: str, count: int = STATES) -> list[Column]:
    """Expand the first `count` array elements into columns `<prefix>0`, `<prefix>1` and so on."""
    return [expr(f"{array_expr}[{i}] as {prefix}{i}") for i in range(count)]


def transition_matrix(models: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return each panel's transition matrix with both axes labelled and in regime order."""
    rows = models.join(rankings, "panel_id").selectExpr(
        "panel_id",
        "transitions",
        "ranking.raw_state as states",
        "posexplode(ranking.raw_state) as (regime, state)",
    )
    return rows.select(
        "panel_id",
        lit(_ROW_LABELS)[col("regime")].alias("from_regime"),
        *(
            expr(f"transitions[state][states[{regime}]] as to_{label}")
            for regime, label in enumerate(REGIME_LABELS)
        ),
    )


def transition_row_order() -> Column:
    """Return a sort key that orders the rows of `transition_matrix` by regime."""
    return array_position(lit(_ROW_LABELS), col("from_regime"))


def cross_tabulate(df: DataFrame, *regime_cols: str) -> DataFrame:
    """Compute `n_rows` and the `share` of the panel for each combination of `regime_cols`."""
    counts = df.groupBy("panel_id", *regime_cols).agg(F.count("*").alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy("panel_id"))
    return counts.withColumn("share", col("n_rows") / total)
