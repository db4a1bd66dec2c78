"""SQL building blocks for the DuckDB statements of what each job returns.

Each job module keeps the SQL of what it computes next to its code. The
queries run in DuckDB over views named after the input tables and serve as
an independent statement of each result in tests.
"""

# First arrival per event_id (copies at the same instant are identical),
# keeping only trades with a country, trade and ts_ms.
TRADES_CTE = """
first_arrival AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn
    FROM trade_events) WHERE rn = 1),
trades AS (
  SELECT * FROM first_arrival
  WHERE country IS NOT NULL AND trade IS NOT NULL AND ts_ms IS NOT NULL)
"""


def floor_expr(expr: str, width: int) -> str:
    """SQL for the epoch-aligned floor of an integer expression."""
    return f"CAST(floor(({expr}) / {width}.0) * {width} AS BIGINT)"
