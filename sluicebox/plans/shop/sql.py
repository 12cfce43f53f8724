"""DuckDB SQL equivalents of the shop queries."""


def _rule_mining_sql(source_table: str, min_support: float) -> str:
    """Build the `itemsets` and unfiltered `rules` CTEs from the distinct (order_id, item) rows in `source_table`."""
    return f"""
    total AS (SELECT count(DISTINCT order_id) AS n FROM {source_table}),
    common AS (
        SELECT order_id, item FROM {source_table}, total
        QUALIFY count(*) OVER (PARTITION BY item) >= {min_support} * n
    ),
    held AS (
        SELECT order_id, [item] AS items FROM common
        UNION ALL
        SELECT order_id, grown FROM (
            SELECT held.order_id, list_append(items, item) AS grown, n
            FROM held JOIN common ON held.order_id = common.order_id AND item > items[-1], total
        ) QUALIFY count(*) OVER (PARTITION BY grown) >= {min_support} * n
    ),
    itemsets AS (SELECT items, count(*) AS basket_count FROM held GROUP BY items),
    sides AS (SELECT * FROM itemsets UNION ALL SELECT []::VARCHAR[], n FROM total),
    splits AS (
        SELECT a.items AS antecedent, list_filter(s.items, lambda x: NOT list_contains(a.items, x)) AS consequent,
               s.basket_count, s.basket_count / a.basket_count AS confidence
        FROM itemsets s JOIN sides a ON len(a.items) < len(s.items) AND list_has_all(s.items, a.items)
    ),
    rules AS (
        SELECT antecedent, consequent, splits.basket_count, splits.basket_count / n AS support, confidence,
               confidence / (c.basket_count / n) AS lift
        FROM splits JOIN itemsets c ON c.items = consequent, total
    )"""


_SAMPLE = """
    headers AS (SELECT DISTINCT * FROM shop_orders),
    sampled AS (
        SELECT * FROM headers
        QUALIFY row_number() OVER (ORDER BY md5(order_id || ':1'), order_id) <= round_even(count(*) OVER () / 4, 0)
    )"""

_BOUGHT = """
    bought AS (
        SELECT DISTINCT order_id, product_name AS item
        FROM order_products JOIN products USING (product_id) WHERE product_name IS NOT NULL
    )"""

_SAMPLE_BOUGHT = f"{_SAMPLE}, {_BOUGHT}, chosen AS (SELECT * FROM bought SEMI JOIN sampled USING (order_id))"

_GRID = """
    grid AS (
        SELECT * FROM unnest([0.005, 0.01, 0.05, 0.1, 0.2]::DOUBLE[]) s(min_support),
                      unnest([0.05, 0.1, 0.2, 0.3]::DOUBLE[]) c(min_confidence)
    )"""

_RULES_PER_THRESHOLD = """
SELECT min_support, min_confidence, antecedent, consequent, support, confidence, lift
FROM grid JOIN rules ON support >= min_support AND confidence >= min_confidence"""

_ALL_RULES = f"WITH RECURSIVE {_BOUGHT}, {_rule_mining_sql('bought', 0.005)}"

ORDER_SAMPLE = f"WITH {_SAMPLE} SELECT * FROM sampled"

SAMPLED_ORDER_LINES = f"""
WITH {_SAMPLE} SELECT order_products.*, order_dow FROM order_products JOIN sampled USING (order_id)"""

DESCRIBED_ORDER_LINES = """
SELECT order_products.*, user_id, order_dow, product_name, aisle, department
FROM order_products
LEFT JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
LEFT JOIN products USING (product_id)
LEFT JOIN aisles USING (aisle_id)
LEFT JOIN departments USING (department_id)"""

ORDER_BASKETS = f"WITH {_BOUGHT} SELECT order_id, list(item ORDER BY item) AS items FROM bought GROUP BY order_id"

BASKETS_CSV_RELOAD = ORDER_BASKETS

CUSTOMER_DEPARTMENT_BASKETS = """
SELECT user_id, list_sort(list_distinct(list(department) || list(order_dow::VARCHAR))) AS items,
       count(DISTINCT order_id) AS order_count
FROM order_products JOIN shop_orders USING (order_id) JOIN products USING (product_id)
JOIN departments USING (department_id)
WHERE department IS NOT NULL GROUP BY user_id"""

BASKET_STAGES_RESUME = f"""
WITH {_SAMPLE_BOUGHT},
    sizes AS (
        SELECT 'sample' AS stage, count(*) AS row_count FROM sampled
        UNION ALL SELECT 'lines', count(*) FROM order_products JOIN sampled USING (order_id)
        UNION ALL SELECT 'baskets', count(DISTINCT order_id) FROM chosen
    )
SELECT run_no, stage, if(run_no = 2 AND stage <> 'baskets', 'reused', 'built') AS action, row_count
FROM unnest([1, 2, 3]) runs(run_no), sizes WHERE run_no > 1 OR stage <> 'baskets'"""

BASKET_RULES_JOB = f"WITH RECURSIVE {_SAMPLE_BOUGHT}, {_rule_mining_sql('chosen', 0.005)}, {_GRID} {_RULES_PER_THRESHOLD}"

BASKET_WEEKDAY_RULES_JOB = f"""
WITH RECURSIVE {_SAMPLE_BOUGHT},
    dated AS (
        SELECT DISTINCT * FROM (
            SELECT order_id, unnest([item, order_dow::VARCHAR]) AS item FROM chosen JOIN sampled USING (order_id)
        ) WHERE item IS NOT NULL
    ),
    {_rule_mining_sql("dated", 0.005)}, {_GRID} {_RULES_PER_THRESHOLD}"""

FREQUENT_ITEMSETS = f"{_ALL_RULES} SELECT items, basket_count, basket_count / n AS support FROM itemsets, total"

ASSOCIATION_RULES = f"{_ALL_RULES} SELECT * FROM rules WHERE confidence >= 0.05"

RULE_COUNT_GRID = f"""
{_ALL_RULES}, {_GRID}
SELECT min_support, min_confidence,
       count(DISTINCT list_sort(antecedent || consequent)) FILTER (support IS NOT NULL) AS itemset_count,
       count(support) AS rule_count
FROM grid LEFT JOIN rules ON support >= min_support AND confidence >= min_confidence GROUP BY ALL"""

AISLE_RULES = f"""
WITH RECURSIVE visited AS (
        SELECT DISTINCT order_id, aisle AS item
        FROM order_products JOIN products USING (product_id) JOIN aisles USING (aisle_id) WHERE aisle IS NOT NULL
    ),
    {_rule_mining_sql("visited", 0.01)}
SELECT * FROM rules WHERE confidence >= 0.3"""

RULES_ON_UNSAMPLED_ORDERS = f"""
WITH RECURSIVE {_SAMPLE_BOUGHT}, {_rule_mining_sql("chosen", 0.005)},
    rest AS (
        SELECT list(item) AS basket
        FROM bought SEMI JOIN headers USING (order_id) ANTI JOIN sampled USING (order_id) GROUP BY order_id
    ),
    shares AS (
        SELECT items, count(basket) / nullif((SELECT count(*) FROM rest), 0) AS share
        FROM sides LEFT JOIN rest ON list_has_all(basket, items) GROUP BY items
    )
SELECT antecedent, consequent, support AS sample_support, confidence AS sample_confidence,
       s.share AS rest_support, s.share / nullif(a.share, 0) AS rest_confidence,
       rest_confidence / nullif(c.share, 0) AS rest_lift
FROM rules JOIN shares s ON s.items = list_sort(antecedent || consequent)
JOIN shares a ON a.items = antecedent JOIN shares c ON c.items = consequent
WHERE confidence >= 0.05"""

BASKET_RULE_SUGGESTIONS = f"""
{_ALL_RULES},
    baskets AS (SELECT order_id, list(item) AS basket FROM bought GROUP BY order_id),
    offers AS (
        SELECT order_id, consequent[1] AS item, max(confidence) AS confidence
        FROM held JOIN rules ON antecedent = items JOIN baskets USING (order_id)
        WHERE confidence >= 0.05 AND len(consequent) = 1 AND NOT list_contains(basket, consequent[1])
        GROUP BY ALL
    )
SELECT order_id,
       row_number() OVER (PARTITION BY order_id ORDER BY round(confidence, 9) DESC, item)::INT AS item_rank,
       item, confidence
FROM offers QUALIFY item_rank <= 3"""
